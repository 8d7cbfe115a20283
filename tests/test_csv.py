"""CSV folder combine against a brute-force Python combine and an exact round trip."""

from __future__ import annotations

import csv
import glob
import io
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vigilqc.operators import csv_combine as cc
from vigilqc.plans import csv_jobs


def py_records(body):
    if not body:
        return []
    body = body[1:] if body.startswith("\ufeff") else body
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r]


def py_combine(files):
    """Plain-Python combine: returns rows keyed like the job's output, plus headers."""
    rows, headers, inventory = [], {}, {}
    by_folder = {}
    for f in files:
        by_folder.setdefault(f["folder"], []).append(f)
    for folder, group in by_folder.items():
        header_file = None
        for f in sorted(group, key=lambda f: f["file_name"]):
            name = f["file_name"]
            if name == "combined.csv":
                inventory[f["file_id"]] = ("earlier_output", 0)
                continue
            if name.startswith("."):
                inventory[f["file_id"]] = ("hidden", 0)
                continue
            if not name.endswith(".csv"):
                inventory[f["file_id"]] = ("not_csv", 0)
                continue
            recs = py_records(f["body"])
            if not recs:
                inventory[f["file_id"]] = ("empty", 0)
                continue
            if header_file is None:
                header_file = name
                headers[folder] = (name, recs[0])
            inventory[f["file_id"]] = ("header_only" if len(recs) == 1 else "read", len(recs) - 1)
            for i, rec in enumerate(recs[1:], start=1):
                cols = tuple(rec[k] if k < len(rec) else None for k in range(7))
                rows.append((folder, name, i) + cols + (tuple(rec[7:]),))
    return rows, headers, inventory


def table_files(which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which, "csv_drop_files.parquet")
    return pq.read_table(path).to_pylist()


def as_tuple(r):
    return tuple(tuple(x) if isinstance(x, list) else x for x in r)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_combine_matches_brute_force(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = Counter(as_tuple(r) for r in csv_jobs.csv_folder_combine(spark, tables_dir).collect())
    want, _, _ = py_combine(table_files(which))
    assert got == Counter(want)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_inventory_matches_brute_force(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    files = table_files(which)
    _, headers, inventory = py_combine(files)
    got = {r.file_id: (r.status, r.is_header_source, r.data_records)
           for r in csv_jobs.csv_folder_inventory(spark, tables_dir).collect()}
    want = {}
    for f in files:
        status, n = inventory[f["file_id"]]
        source = headers.get(f["folder"], (None,))[0] == f["file_name"] and status in ("read", "header_only")
        want[f["file_id"]] = (status, source, n if status == "read" else 0)
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ragged_and_mismatched_headers(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    files = table_files(which)
    rows, headers, _ = py_combine(files)
    width = {folder: len(h) for folder, (_, h) in headers.items()}
    want_ragged = set()
    for f in files:
        if f["file_name"].endswith(".csv") and not f["file_name"].startswith(".") \
                and f["file_name"] != "combined.csv":
            for i, rec in enumerate(py_records(f["body"])[1:], start=1):
                if len(rec) != width[f["folder"]]:
                    want_ragged.add((f["folder"], f["file_name"], i, len(rec), width[f["folder"]]))
    got_ragged = {tuple(r) for r in csv_jobs.csv_ragged_rows(spark, tables_dir).collect()}
    assert got_ragged == want_ragged
    want_mismatch = set()
    for f in files:
        name = f["file_name"]
        if not name.endswith(".csv") or name.startswith(".") or name == "combined.csv":
            continue
        recs = py_records(f["body"])
        source, header = headers.get(f["folder"], (None, None))
        if recs and name != source and recs[0] != header:
            want_mismatch.add((f["folder"], name, tuple(recs[0]), tuple(header)))
    got_mismatch = {as_tuple(r) for r in csv_jobs.csv_header_mismatches(spark, tables_dir).collect()}
    assert got_mismatch == want_mismatch


# Made-up drop files for the test: every awkward case in one folder.
EDGE_FILES = [
    ("a.csv", "\ufeffid,name,note\r\n1,\"x, y\",\"say \"\"hi\"\"\"\r\n2, padded ,\r\n\r\n3,\"two\nlines\",c:\\dir\r\n"),
    ("b.csv", "name,id,note\n4,short\n5,long,row,extra1,extra2,extra3,extra4,extra5\nid,name,note\n"),
    ("c.csv", "id,name,note\n"),
    ("d.csv", ""),
    ("_x.csv", "id,name,note\n6,under,score\n"),
    (".hidden.csv", "id,name,note\n7,no,no\n"),
    ("e.CSV", "id,name,note\n8,no,no\n"),
    ("combined.csv", "id,name,note\n9,no,no\n"),
]


def edge_frame(spark):
    rows = [(i, "/landing/edge", name, body) for i, (name, body) in enumerate(EDGE_FILES)]
    return spark.createDataFrame(rows, "file_id long, folder string, file_name string, body string")


def test_edge_folder(spark, scratch_dir):
    files = edge_frame(spark)
    records = cc.csv_file_records(files)
    rows = {(r.file_name, r.record_no): as_tuple(r)[3:] for r in
            csv_jobs.combine_folders(records, scratch_dir + "/out").collect()}
    assert rows[("_x.csv", 1)][:3] == ("6", "under", "score")
    assert rows[("a.csv", 1)][:3] == ("1", "x, y", 'say "hi"')
    assert rows[("a.csv", 2)][:3] == ("2", " padded ", "")
    assert rows[("a.csv", 3)][:3] == ("3", "two\nlines", "c:\\dir")
    assert rows[("b.csv", 1)][:3] == ("4", "short", None)
    assert rows[("b.csv", 2)][7] == ("extra5",)
    assert rows[("b.csv", 3)][:3] == ("id", "name", "note")
    assert not any(name in ("c.csv", "d.csv", ".hidden.csv", "e.CSV", "combined.csv")
                   for name, _ in rows)
    header = cc.folder_headers(records).first()
    assert header.header_file == "_x.csv" and header.folder_header == ["id", "name", "note"]
    status = {r.file_name: r.status for r in cc.folder_inventory(files, records).collect()}
    assert status == {"a.csv": "read", "b.csv": "read", "c.csv": "header_only", "d.csv": "empty",
                      "_x.csv": "read", ".hidden.csv": "hidden", "e.CSV": "not_csv",
                      "combined.csv": "earlier_output"}


def test_written_csv_round_trips(spark, scratch_dir):
    files = edge_frame(spark)
    records = cc.csv_file_records(files)
    out = scratch_dir + "/combined"
    rows = csv_jobs.combine_folders(records, out).collect()
    written = glob.glob(out + "/combined/folder=*/*.txt")
    assert len(written) == 1
    with open(written[0], newline="", encoding="utf-8") as fh:
        parsed = list(csv.reader(fh))
    assert parsed[0] == ["id", "name", "note"]
    ordered = sorted(rows, key=lambda r: (r.file_name, r.record_no))
    expect = [[c for c in list(r)[3:10] if c is not None] + list(r.extra_cells) for r in ordered]
    assert parsed[1:] == expect


def test_reads_real_folders(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    os.makedirs(os.path.join(root, "edge", "sub"))
    for name, body in EDGE_FILES:
        with open(os.path.join(root, "edge", name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    with open(os.path.join(root, "edge", "sub", "z.csv"), "w") as fh:
        fh.write("id,name,note\n10,in,sub\n")
    got = {as_tuple(r)[1:] for r in csv_jobs.combine_folders_from_disk(
        spark, [os.path.join(root, "edge")], scratch_dir + "/out").collect()}
    want = {as_tuple(r)[1:] for r in csv_jobs.combine_folders(
        cc.csv_file_records(edge_frame(spark)), scratch_dir + "/out2").collect()}
    assert got == want
    with pytest.raises(FileNotFoundError):
        csv_jobs.combine_folders_from_disk(spark, [os.path.join(root, "missing")])


def test_records_of_many_files_come_in_small_batches():
    body = "a,b\n" + "x" * 300_000 + ",1\n"
    files = pa.RecordBatch.from_pydict({"file_id": list(range(40)), "folder": ["/f"] * 40, "file_name": ["n.csv"] * 40, "body": [body] * 39 + [None]})
    found = list(cc._parse_batches(iter([files])))
    assert max(batch.nbytes for batch in found) < 2_000_000
    rows = [tuple(row.values()) for batch in found for row in batch.to_pylist()]
    assert rows == [(i, "/f", "n.csv", n, cells) for i in range(39) for n, cells in enumerate(py_records(body))]
