"""Run comparison on a small made-up history covering every matching rule, and labels."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from vigilqc.functions.labels import long_date_label, week_label
from vigilqc.operators import runs

R1, R2, R3 = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 8, 6), dt.datetime(2024, 1, 15, 6)
SCHEMA = "vendor_id string, patient_id long, case_id long, qc_rule_no int, process_datetime timestamp_ntz"

# made-up flagged-case snapshots: vendor A has runs r1 < r2 < r3
HISTORY = [
    ("A", 1, 100, 1, R3),                          # in r3 only: new
    ("A", 2, 200, 1, R2), ("A", 2, 200, 2, R3),    # r2 and r3 under different rules: not new
    ("A", 3, 300, 1, R1), ("A", 3, 300, 1, R3),    # r1 and r3, skipped r2: new
    ("A", 4, 400, 5, R3), ("A", 4, 400, 5, R3),    # twice in r3 only: new twice
    ("B", 5, 500, 1, R2), ("A", 5, 500, 1, R3),    # in another vendor's r2 only: new
    ("A", 6, None, 3, R2), ("A", 6, None, 3, R3),  # NULL case in r2 and r3: the r3 row is new
    ("A", 7, 700, 1, R2),                          # resolved: in r2, not in r3
    ("C", 8, 800, 1, R3), ("C", 9, None, 1, R3),   # one run only: only the NULL-case row is new
    ("A", 10, 1000, 1, None),                      # NULL run time: ignored
    ("B", 11, 1100, 4, R3),                        # vendor B: r2 then r3
]


def history(spark):
    return spark.createDataFrame(HISTORY, SCHEMA)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_newly_flagged_rules(spark):
    got = rows(runs.newly_flagged_all_vendors(history(spark)))
    assert got == Counter({("A", 1, 100, 1): 1, ("A", 3, 300, 1): 1, ("A", 4, 400, 5): 2,
                           ("A", 5, 500, 1): 1, ("A", 6, None, 3): 1, ("C", 9, None, 1): 1,
                           ("B", 11, 1100, 4): 1})
    assert rows(runs.newly_flagged_cases(history(spark), "C")) == Counter({("C", 9, None, 1): 1})


def test_bounds_snapshot_and_resolved(spark):
    h = history(spark)
    bounds = {r.vendor_id: (r.max_time, r.second_max_time) for r in runs.run_bounds(h).collect()}
    assert bounds == {"A": (R3, R2), "B": (R3, R2), "C": (R3, R3)}
    previous = rows(runs.run_snapshot(h, "previous"))
    assert sum(n for (v, *_), n in previous.items() if v == "A") == 3
    assert {(r.vendor_id, r.case_id) for r in runs.resolved_cases(h).collect()} == {("A", 700), ("B", 500)}


def test_backfill_latest_runs_equal_newly_flagged(spark):
    h = history(spark)
    back = runs.newly_flagged_backfill(h)
    latest = back.join(runs.run_bounds(h), "vendor_id").where(F.col("process_datetime") == F.col("max_time"))
    assert rows(latest.select("vendor_id", "patient_id", "case_id", "qc_rule_no")) == \
        rows(runs.newly_flagged_all_vendors(h))
    first_runs = rows(back.where(F.col("process_datetime") == R1))
    assert first_runs == Counter()


def test_streaks_count_back_from_the_latest_run(spark):
    got = {(r.vendor_id, r.case_id): r.streak for r in runs.case_flag_streaks(history(spark)).collect()}
    assert got[("A", 200)] == 2 and got[("A", 300)] == 1 and got[("A", 100)] == 1
    assert got[("C", 800)] == 1 and ("A", 700) not in got


def test_labels_match_strftime_every_day(spark):
    start = dt.date(1995, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range((dt.date(2034, 12, 31) - start).days + 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", week_label("d").alias("w"), long_date_label("d").alias("l")).collect()
    assert all(r.w == r.d.strftime("%W %Y") and r.l == r.d.strftime("%B %d, %Y") for r in got)
    assert {r.d: r.w for r in got if r.d in (dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 30))} \
        == {dt.date(2023, 1, 1): "00 2023", dt.date(2024, 1, 1): "01 2024", dt.date(2024, 12, 30): "53 2024"}
