"""The weekly cycle writes what its separate jobs would, and a restart repeats nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import spark_rows
from vigilqc.operators import history as hist
from vigilqc.operators import report as rep
from vigilqc.operators import runs
from vigilqc.plans import weekly_cycle
from vigilqc.session import storage_root
from vigilqc.sources import tables

BATCH, RUN, DAY = "2025122901", dt.datetime(2025, 12, 29, 12), dt.date(2025, 12, 29)
HISTORIES = ("rule_count_hist", "weekly_exception_hist", "rule_week_hist")


def cycle(spark, sf, store):
    found = weekly_cycle.weekly_cycle(spark, lambda name: tables.read_table(spark, sf, name), tables.qc_report_conf(spark, sf),
                                      store, "prod", BATCH, RUN, DAY)
    return {r.vendor_id: r for r in found.collect()}


def test_cycle_resumes_after_a_failure(spark, sf001, scratch_dir, monkeypatch):
    recent = tables.flagged_case_hist(spark, sf001).where("process_datetime > TIMESTAMP_NTZ'2025-11-20'").select(*hist.FLAGGED_HISTORY_SCHEMA.fieldNames())
    hist.write_partitioned(recent, f"{scratch_dir}/flagged_case_hist", ["vendor_id", "process_datetime"])
    publish = rep.publish_report

    def broken(spark, root, path, *rest):
        if "korimed" in path:
            raise OSError("made up for the test")
        return publish(spark, root, path, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(rep, "publish_report", broken)
        with pytest.raises(weekly_cycle.CycleError, match="KORIMED$"):
            cycle(spark, sf001, scratch_dir)
    found = cycle(spark, sf001, scratch_dir)
    assert set(found) == {"VESTRAL", "KORIMED", "PALLUXRX"}
    before = {h: spark_rows(spark.read.parquet(f"{scratch_dir}/{h}")) for h in HISTORIES}
    assert cycle(spark, sf001, scratch_dir) == found
    assert {h: spark_rows(spark.read.parquet(f"{scratch_dir}/{h}")) for h in HISTORIES} == before

    qc = tables.vendor_qc_rows(spark, sf001)
    for vendor, row in found.items():
        table = qc.where(qc.vendor_id == vendor)
        assert row.snapshot_rows == hist.flagged_snapshot(table, BATCH, RUN).count()
        history = recent.union(hist.flagged_snapshot(table, BATCH, RUN).select(*recent.columns))
        assert row.newly_flagged_rows == runs.newly_flagged_cases(history, vendor).count()
        for name in HISTORIES:
            rows = spark.read.parquet(f"{scratch_dir}/{name}/load={vendor} {BATCH}".replace(" ", "%20"))
            assert rows.count() == row.counts_rows > 0
    path = f"qc-reports-prod.example.invalid/reports/prod/korimed/qc_korimed_{BATCH}"
    assert rep.read_report(spark, storage_root(spark), path)["details"].count() == found["KORIMED"].details_rows
