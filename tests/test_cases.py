"""Case timelines, resolution times, agreed loads and erasing a patient."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import assert_same, duck
from vigilqc.operators import cases, deadlines
from vigilqc.plans import case_jobs

R1, R2, R3, R4 = (dt.datetime(2024, 1, d, 6) for d in (1, 8, 15, 22))
HISTORY = "vendor_id string, patient_id long, case_id long, qc_rule_no int, process_datetime timestamp_ntz"


@pytest.mark.parametrize("job,sql", [
    (case_jobs.case_timeline, cases.CASE_TIMELINE_SQL), (case_jobs.exception_resolution_times, cases.EXCEPTION_RESOLUTION_TIMES_SQL),
    (case_jobs.load_deadline_check, deadlines.LOAD_DEADLINE_CHECK_SQL), (case_jobs.patient_erasure, cases.PATIENT_ERASURE_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, which, job, sql):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_episodes_of_exceptions(spark):
    # made-up flagged cases: case 1 comes back, case 2 stays open, case 3 is resolved by a run without case ids
    rows = [("A", 1, 1, 5, R1), ("A", 1, 1, 5, R1), ("A", 1, 1, 5, R3), ("A", 2, 2, 5, R3), ("A", 2, 2, 5, R4), ("A", 3, 3, 6, R1),
            ("A", 4, None, 6, R2), ("A", 5, 9, 6, None), ("B", 6, 1, 5, R2)]
    got = {tuple(r) for r in cases.exception_resolution_times(spark.createDataFrame(rows, HISTORY)).collect()}
    assert got == {("A", 5, 3, 2, 1, 1, 7.0), ("A", 6, 1, 1, 0, 0, 7.0), ("B", 5, 1, 0, 1, 0, None)}


def test_loads_against_their_deadlines(spark):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    # made-up loads: in time with a copied record, late, missing, not agreed, a rerun, and one not yet due
    qc = spark.createDataFrame([(1, "A", "2024010101", at(1, 5)), (1, "A", "2024010101", at(1, 5)), (2, "A", "2024010801", at(8, 5)),
                                (3, "A", "2024010801", at(8, 9)), (4, "A ", "2024010101", at(1, 5)), (5, "A", "2024010902", at(9, 5)),
                                (6, "A", "2024010801", at(20, 1))],
                               "record_id long, vendor_id string, batch_id string, loaded_at timestamp")
    schedule = spark.createDataFrame([("A", at(d, 0).date(), at(d, 6)) for d in (1, 8, 15, 22)], "vendor_id string, load_date date, due_at timestamp")
    got = {(r.vendor_id, r.load_date.day, r.records, r.late_records, r.status)
           for r in deadlines.load_deadline_check(qc, schedule, at(16, 0)).collect()}
    assert got == {("A", 1, 1, 0, "on_time"), ("A", 8, 2, 1, "late"), ("A", 15, 0, 0, "missing"), ("A ", 1, 1, 0, "unscheduled")}


def test_erasing_a_patient_again_removes_nothing(spark, scratch_dir):
    # made-up rows: patient 1 has case 10 in one table, which the other holds without a patient
    first = spark.createDataFrame([("A", 1, 10), ("A", 2, 10), ("A", None, None), ("B", 2, 20), ("B", 2, 20)], "vendor_id string, patient_id long, case_id long")
    second = spark.createDataFrame([("A", 10, None), ("A", 20, None), ("C", 30, 1)], "vendor_id string, case_id long, patient_id long")
    tables = {"first": first, "second": second}
    want = {("first", "A", 1, 2), ("first", "B", 0, 2), ("second", "A", 1, 1), ("second", "C", 1, 0)}
    for _ in range(2):  # a repeated run writes over the one before
        assert {tuple(r) for r in cases.erase_patient(spark, tables, scratch_dir + "/once", 1).collect()} == want
    cleaned = {name: spark.read.parquet(f"{scratch_dir}/once/{name}") for name in tables}
    assert not any(t.where("patient_id = 1").count() for t in cleaned.values())
    again = cases.erase_patient(spark, cleaned, scratch_dir + "/again", 1).collect()
    assert sum(r.removed_rows for r in again) == 0 and sum(r.kept_rows for r in again) == 5
