"""Archives read back equal what was written; copies become revisits."""

import base64
import gzip
import hashlib

from vigilqc.llm import warc


def archive(spark, rows, folder, **options):
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(df, folder + "/out", captured_at="2024-01-02T03:04:05Z", **options)
    return warc.resolve_revisits(warc.read_archives(spark, folder + "/out"))


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


ROWS = [(3, "http://a/ b\r\nWARC-Type: x", "same é\r\n\r\nWARC/1.1\r\n", "x"), (2, "http://b", "same é\r\n\r\nWARC/1.1\r\n", "x"),
        (4, None, None, "x"), (5, "", "", "x"), (6, "http://c", "long " * 60000, "x"), (7, "http://d", "other\r\n\r\n", "x")]


def test_round_trip_and_revisits(spark, scratch_dir):
    found = {r["page_id"]: r for r in archive(spark, ROWS, scratch_dir, records_per_file=2).collect()}
    assert len(found) == len(ROWS)
    original = {3: 2, 5: 4}
    for page_id, _, html, _ in ROWS:
        r = found[page_id]
        assert r["payload_bytes"] == len((html or "").encode()) and r["payload_digest"] == sha1(html)
        assert (r["record_type"], r["refers_to"]) == (("revisit", original[page_id]) if page_id in original else ("response", None))


def test_page_with_several_payloads_keeps_each(spark, scratch_dir):
    rows = [(1, "u", "copied", "x"), (2, "v", "copied", "x"), (2, "v", "only here", "x"), (3, "w", "only here", "x"), (2, "v", "unique", "x")]
    found = archive(spark, rows, scratch_dir).collect()
    assert sorted((r["page_id"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found) == sorted([
        (1, sha1("copied"), "response", None, 6), (2, sha1("copied"), "revisit", 1, 6), (2, sha1("only here"), "response", None, 9),
        (3, sha1("only here"), "revisit", 2, 9), (2, sha1("unique"), "response", None, 6)])
    assert len({r["record_id"] for r in found}) == len(rows)


def test_short_payloads_stay_responses(spark, scratch_dir):
    found = archive(spark, ROWS, scratch_dir, least_bytes=5)
    assert {r["page_id"] for r in found.where("record_type = 'revisit'").collect()} == {3}


def test_payload_survives_and_empty_input(spark, scratch_dir):
    df = spark.createDataFrame([(1, "u", "a\r\n\r\nb\n")], "page_id long, url string, html string")
    warc.write_archives(df, scratch_dir + "/one")
    assert bytes(warc.read_archives(spark, scratch_dir + "/one").first()["payload"]) == b"a\r\n\r\nb\n"
    assert archive(spark, [], scratch_dir).count() == 0


def test_reads_files_of_separately_compressed_records():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <x>\r\nContent-Length: 7\r\n\r\nh\r\n\r\nab\r\n\r\n"
    parsed = list(warc.parse_records(gzip.compress(record) + gzip.compress(record)))
    assert [p[-1] for p in parsed] == [b"ab", b"ab"]
