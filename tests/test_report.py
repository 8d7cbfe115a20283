"""QC report: sections, naming, reruns, completion manifest and outbound publishing."""

from __future__ import annotations

import glob
import os

import pytest

from tests.oracle import assert_same, duck
from vigilqc.operators import config as cfgops
from vigilqc.operators import report as rep
from vigilqc.plans import report_jobs
from vigilqc.session import storage_root
from vigilqc.sources import tables


def test_report_run_matches_sql(spark, sf01):
    assert_same(report_jobs.qc_report_run(spark, sf01), duck(sf01), rep.QC_REPORT_RUN_SQL)


def test_default_paths_match_sql(spark, sf01):
    assert_same(report_jobs.qc_report_default_paths(spark, sf01), duck(sf01),
                rep.QC_REPORT_DEFAULT_PATHS_SQL)


def test_sections_hold_what_they_count(spark, sf01):
    rows = {r.section: r for r in report_jobs.qc_report_run(spark, sf01, "VESTRAL", "prod").collect()}
    root = storage_root(spark)
    written = rep.read_report(spark, root, rows["details"].report_path)
    assert {n: df.count() for n, df in written.items()} == {n: r.row_count for n, r in rows.items()}
    details = written["details"]
    assert details.columns == ["patient_id", "case_id", "qc_rule_no", "qc_rule", "drug_code",
                               "ship_date", "case_status", "payer_name", "dispense_qty"]
    again = {r.section: r.row_count for r in report_jobs.qc_report_run(spark, sf01, "VESTRAL", "prod").collect()}
    assert again == {k: v.row_count for k, v in rows.items()}
    files = glob.glob(f"{root.replace('file:', '')}/{rows['counts'].report_path}/runs/*/counts/*.csv")
    assert len(files) >= 1


def test_missing_config_and_bad_select_list_fail(spark, sf01):
    with pytest.raises(cfgops.ConfigError):
        report_jobs.qc_report_run(spark, sf01, "MEBRIK", "prod")
    with pytest.raises(cfgops.ConfigError):
        report_jobs.qc_report_run(spark, sf01, "TIRANDO", "prod")


def test_all_vendors_equal_single_runs(spark, sf01):
    every = {(r.vendor_id, r.section): (r.sheet_name, r.report_path, r.row_count)
             for r in report_jobs.qc_report_all_vendors(spark, sf01, "dev").collect()}
    conf = tables.qc_report_conf(spark, sf01)
    vendors = {c.vendor_id for c in cfgops.configs_for_env(conf, "dev")}
    assert {v for v, _ in every} == vendors
    for vendor in vendors:
        for r in report_jobs.qc_report_run(spark, sf01, vendor, "dev").collect():
            assert every[(vendor, r.section)] == (r.sheet_name, r.report_path, r.row_count)


def test_publish_requires_manifest_and_skips_self_copy(spark, sf01, scratch_dir):
    rows = report_jobs.qc_report_outbound_publish(spark, sf01, "dev").collect()
    copied = {r.vendor_id: r.copied for r in rows}
    assert copied["PALLUXRX"] is False and copied["VESTRAL"] is True
    assert not any("{batch_id}" in r.outbound_path for r in rows)
    for r in rows:
        assert rep.read_report(spark, storage_root(spark), r.outbound_path)[r.section].count() == r.row_count
    again = {(r.vendor_id, r.section): r.row_count for r in
             report_jobs.qc_report_outbound_publish(spark, sf01, "dev").collect()}
    assert again == {(r.vendor_id, r.section): r.row_count for r in rows}
    assert rep.publish_report(spark, "file:" + scratch_dir, "no/such/report", "out/x", True) is None


def _sections(spark, value):
    return dict.fromkeys(rep.SECTIONS, spark.createDataFrame([(i % 3, value) for i in range(60)], "qc_rule_no int, note string"))


CONFIG = type("Config", (), {"sheet_names": lambda self: dict.fromkeys(rep.SECTIONS, "s")})()


def _notes(spark, root, path):
    return {r.note for df in rep.read_report(spark, root, path).values() for r in df.collect()}


def test_failed_rerun_leaves_the_report_before_it(spark, scratch_dir, monkeypatch):
    rep.write_report(spark, _sections(spark, "first"), CONFIG, scratch_dir, "r")
    whole, calls = rep.write_section, []

    def broken(df, uri):
        calls.append(uri)
        if uri.endswith("counts"):
            raise OSError("made up for the test")
        return whole(df, uri)

    monkeypatch.setattr(rep, "write_section", broken)
    with pytest.raises(OSError):
        rep.write_report(spark, _sections(spark, "second"), CONFIG, scratch_dir, "r")
    assert calls and _notes(spark, scratch_dir, "r") == {"first"}


def test_the_run_that_began_last_is_the_report(spark, scratch_dir):
    early, late = rep.new_run(), rep.new_run()
    for run, note in ((late, "late"), (early, "early")):
        rep.write_report(spark, _sections(spark, note), CONFIG, scratch_dir, "r", run)
        rep.publish_report(spark, scratch_dir, "r", "out", True, run)
    assert _notes(spark, scratch_dir, "r") == _notes(spark, scratch_dir, "out") == {"late"}
    rep.publish_report(spark, scratch_dir, "r", "out", True)
    assert _notes(spark, scratch_dir, "out") == {"late"}


def test_two_jobs_at_once_both_succeed(spark, sf001):
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(2) as pool:
        a, b = pool.map(lambda _: report_jobs.qc_report_all_vendors(spark, sf001, "qa").collect(), range(2))
    assert sorted(a) == sorted(b) and a


def test_sections_with_computed_columns_sort(spark):
    from vigilqc.operators import qc
    df = spark.createDataFrame([(2, 1.5), (1, 2.0)], "qc_rule_no int, dispense_qty double")
    rows = qc.order_by_rule(df.selectExpr("qc_rule_no", "dispense_qty * 1.5")).collect()
    assert [r[0] for r in rows] == [1, 2]
