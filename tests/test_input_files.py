"""Typed loads of CSV drops, XML case updates and JSON config, and strict loads. All input here is made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

import pytest

from vigilqc.operators import csv_combine as cc
from vigilqc.operators import prescriptions as rx
from vigilqc.operators.config import ConfigError
from vigilqc.operators.xml_cases import case_records
from vigilqc.plans import csv_jobs
from vigilqc.plans.strict_jobs import StrictInputError, strict_load
from vigilqc.sources import tables
from vigilqc.sources.config_files import config_from_json, read_configs


def typed(header, cells):
    """A record's typed values, or None if it is rejected."""
    if sorted(header) != sorted(rx.COLUMNS) or len(cells) != 7:
        return None
    row = dict(zip(header, cells))
    qty, day = row["qty"].strip(" "), row["ship_date"].strip(" ")
    if qty and not (re.fullmatch("-?[0-9]+", qty) and -2**63 <= int(qty) < 2**63):
        return None
    try:
        form = "%m/%d/%Y" if re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4}", day) else "%Y-%m-%d"
        assert not day or form == "%m/%d/%Y" or re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", day)
        row["ship_date"] = dt.datetime.strptime(day, form).date() if day else None
    except (AssertionError, ValueError):
        return None
    row["qty"] = int(qty) if qty else None
    return tuple(row[c] for c in rx.COLUMNS)


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_typed_load_takes_or_rejects_every_record(spark, which, request, scratch_dir):
    sf = request.getfixturevalue(which)
    want, total = set(), 0
    for r in cc.readable_files(tables.csv_drop_files(spark, sf)).collect():
        records = [c for c in csv.reader(io.StringIO(r.body.removeprefix("﻿"), newline="")) if c]
        for number, cells in enumerate(records[1:], 1):
            total += 1
            row = typed(records[0], cells)
            want |= {(r.folder, r.file_name, number, *row)} if row else set()
    got = csv_jobs.csv_drop_typed_load(spark, sf, scratch_dir).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert spark.read.parquet(f"{scratch_dir}/rejected").count() == total - len(got) > 0


def test_bad_cells_are_named(spark):
    header = "qty,rx_number,patient_ref,drug_code,ship_date,status,comment"
    lines = ["5,r,p,d,02/29/2024,s,", " -7 ,r,p,d, 2024-02-29 ,s,c", ",r,p,d,,s,", "5.0,r,p,d,,s,c", "9223372036854775808,r,p,d,,s,c",
             "5,r,p,d,02/30/2024,s,c", "5,r,p,d,2/3/2024,s,c", "5,r,p,d,,s", '"5\n",r,p,d,,s,c']
    files = [(1, "/a", "a.csv", "\n".join([header, *lines])), (2, "/a", "b.csv", header.replace("qty", "Qty") + "\n" + lines[0])]
    records = cc.csv_file_records(spark.createDataFrame(files, "file_id long, folder string, file_name string, body string"))
    found = {(r.file_name, r.record_no): r.reason for r in rx.judged_records(records).collect()}
    reasons = [None, None, None, "qty", "qty", "ship_date", "ship_date", "width", "qty"]
    assert found == {("a.csv", i): r for i, r in enumerate(reasons, 1)} | {("b.csv", 1): "header"}


def test_cases_of_any_namespace(spark):
    docs = ["""<x:caseUpdate xmlns:x="urn:a"><header><vendor> V </vendor><sent>2024-02-29T10:00:00</sent></header><header><vendor>W</vendor></header>
               <x:case id="1"><patientRef>P</patientRef><status/><status>open</status><note> a
 b </note><note> </note><b:note xmlns:b="urn:b">c</b:note>
               <event type="hold"><code>E</code><!-- c --><at>2024-02-30</at></event><event><at>2024-02-29</at></event></x:case>
               <case/><group><case id="deep"/></group><Case id="no"/></x:caseUpdate>""",
            "<caseUpdate><case id='1'></caseUpdate>", "<other><case id='1'/></other>", "", None, "<caseUpdate/>"]
    found = case_records(spark.createDataFrame(list(enumerate(docs)), "doc_id long, xml string")).orderBy("case_no").collect()
    day = dt.date(2024, 2, 29)
    assert [tuple(r) for r in found] == [
        (0, 1, "V", dt.datetime(2024, 2, 29, 10), "1", "P", None, ["a\n b", "c"], [("hold", "E", None), (None, None, day)]),
        (0, 2, "V", dt.datetime(2024, 2, 29, 10), None, None, None, [], [])]


def settings(**changes):
    details = {"qc_bucket": "b", "sheet_1": {"ACME": "One"}, "sheet_2": "Two", "acme_qc_table": "t", "acme_qc_columns": "qc_rule_no",
               "acme_qc_details": {"qa": {"csv_file_path": "r/{batch_id}", "qc_outbound_path": "o"}}} | changes
    return json.dumps({"conf_json": {"qc_details": {k: v for k, v in details.items() if v is not None}}})


def test_config_from_json(spark, scratch_dir):
    with open(scratch_dir + "/conf.json", "w") as file:
        file.write(settings())
    row = read_configs(spark, [(scratch_dir + "/conf.json", "ACME", "qa")]).first()
    assert tuple(row) == ("ACME", "qa", "b", "t", "qc_rule_no", "r/{batch_id}", "o", "PCD2_Exception_ACME", "One", "Two", "Newly Flagged Cases")
    assert config_from_json(settings(sheet_2={"ACME": "Two"}, sheet_3="Three"), "ACME", "qa").sheet_3 == "Three"
    for text, vendor, env in ((settings(), "OTHER", "qa"), (settings(), "ACME", "prod"), (settings(sheet_1={"X": "One"}), "ACME", "qa"), ("{}", "ACME", "qa")):
        with pytest.raises(ConfigError):
            config_from_json(text, vendor, env)


def test_strict_load_names_the_first_bad_value_and_writes_nothing(spark, scratch_dir):
    import os
    times = spark.createDataFrame([(3, "13:00"), (2, "2024"), (1, "01/02/2024 03:04:05 PM")], "entry_id long, ts_text string")
    docs = spark.createDataFrame([(1, "<a/>"), (5, "<a>"), (4, None)], "doc_id long, xml string")
    with pytest.raises(StrictInputError, match="timestamp 2: '2024'"):
        strict_load(times, docs, scratch_dir)
    with pytest.raises(StrictInputError, match="document 4: "):
        strict_load(times.where("entry_id = 1"), docs, scratch_dir)
    assert os.listdir(scratch_dir) == []
    assert strict_load(times.where("entry_id = 1"), docs.where("doc_id = 1"), scratch_dir) == {"timestamps": 1, "outlines": 2}
