"""Run-to-run comparison over the flagged case history.

The history holds one snapshot of flagged cases per vendor run, keyed by
``process_datetime``. Runs exist only through their rows, are ranked per vendor (never
across vendors), and NULL run times are ignored.

A case is newly flagged when it is in the vendor's latest run and absent from the run
right before it. The match is on ``case_id`` alone (rule and patient play no part),
uses plain equality so a NULL case never matches and is always reported, and keeps
repeated rows. With a single run, latest equals previous, so only NULL-case rows are
new. The anti joins are keyed by (vendor, run, case), which spreads even a vendor that
holds a third of the history over many partitions; the per-vendor run tables are tiny
and AQE broadcasts them after measuring them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["vendor_id", "patient_id", "case_id", "qc_rule_no", "process_datetime"]
FLAGGED_COLUMNS = ["vendor_id", "patient_id", "case_id", "qc_rule_no"]


def vendor_history_filter(history: DataFrame, vendor: str) -> DataFrame:
    """History rows of one vendor, matched exactly."""
    return history.where(F.col("vendor_id") == F.lit(vendor))


def vendor_runs(history: DataFrame) -> DataFrame:
    """Distinct (vendor_id, process_datetime) runs, NULL run times dropped."""
    return (history.where(F.col("process_datetime").isNotNull())
            .select("vendor_id", "process_datetime").distinct())


def latest_two_runs(history: DataFrame) -> DataFrame:
    """Each vendor's two most recent distinct run times, ranked 1 (latest) and 2."""
    w = Window.partitionBy("vendor_id").orderBy(F.desc("process_datetime"))
    return (vendor_runs(history)
            .withColumn("run_rank", F.row_number().over(w).cast("int"))
            .where(F.col("run_rank") <= 2)
            .select("vendor_id", "run_rank", "process_datetime"))


def run_bounds(history: DataFrame) -> DataFrame:
    """Per vendor: latest run time and the one before it (equal for a single run)."""
    return (latest_two_runs(history).groupBy("vendor_id")
            .agg(F.max("process_datetime").alias("max_time"),
                 F.min("process_datetime").alias("second_max_time")))


def run_snapshot(history: DataFrame, which: str = "previous",
                 bounds: DataFrame | None = None) -> DataFrame:
    """History rows of each vendor's latest (``which='latest'``) or previous run."""
    if which not in ("latest", "previous"):
        raise ValueError("which must be 'latest' or 'previous'")
    b = bounds if bounds is not None else run_bounds(history)
    bound_col = "max_time" if which == "latest" else "second_max_time"
    b = b.select("vendor_id", F.col(bound_col).alias("_run_time"))
    joined = history.join(
        b, (history["vendor_id"] == b["vendor_id"])
        & (history["process_datetime"] == b["_run_time"]), "left_semi")
    return joined.select(*HISTORY_COLUMNS)


def newly_flagged_all_vendors(history: DataFrame) -> DataFrame:
    """Latest-run rows of every vendor whose case is absent from its previous run."""
    bounds = run_bounds(history)
    latest = run_snapshot(history, "latest", bounds)
    previous_cases = (run_snapshot(history, "previous", bounds)
                      .where(F.col("case_id").isNotNull())
                      .select("vendor_id", "case_id").distinct())
    return (latest.join(previous_cases, ["vendor_id", "case_id"], "left_anti")
            .select(*FLAGGED_COLUMNS))


def newly_flagged_cases(history: DataFrame, vendor: str) -> DataFrame:
    """The newly flagged section for one vendor."""
    return newly_flagged_all_vendors(vendor_history_filter(history, vendor))


def newly_flagged_counts_by_rule(history: DataFrame) -> DataFrame:
    """Newly flagged rows, distinct cases and NULL-case rows per vendor and rule."""
    return (newly_flagged_all_vendors(history)
            .groupBy("vendor_id", "qc_rule_no")
            .agg(F.count(F.lit(1)).alias("new_rows"),
                 F.count_distinct("case_id").alias("new_cases"),
                 F.count_if(F.col("case_id").isNull()).alias("null_case_rows")))


def runs_with_previous(history: DataFrame) -> DataFrame:
    """Every vendor run with the vendor's run right before it (itself for the first)."""
    w = Window.partitionBy("vendor_id").orderBy("process_datetime")
    return (vendor_runs(history)
            .withColumn("previous_run",
                        F.coalesce(F.lag("process_datetime").over(w), F.col("process_datetime"))))


def newly_flagged_backfill(history: DataFrame) -> DataFrame:
    """Newly flagged rows for every run, each against the vendor's run right before it."""
    runs = runs_with_previous(history)
    rows = history.join(runs, ["vendor_id", "process_datetime"], "inner")
    seen = (history.where(F.col("case_id").isNotNull() & F.col("process_datetime").isNotNull())
            .select("vendor_id", F.col("process_datetime").alias("previous_run"), "case_id")
            .distinct())
    return (rows.join(seen, ["vendor_id", "previous_run", "case_id"], "left_anti")
            .select("vendor_id", "process_datetime", "patient_id", "case_id", "qc_rule_no"))


def resolved_cases(history: DataFrame) -> DataFrame:
    """Cases of each vendor's previous run that are absent from its latest run."""
    bounds = run_bounds(history)
    latest_cases = (run_snapshot(history, "latest", bounds)
                    .where(F.col("case_id").isNotNull()).select("vendor_id", "case_id"))
    previous_cases = (run_snapshot(history, "previous", bounds)
                      .where(F.col("case_id").isNotNull())
                      .select("vendor_id", "case_id").distinct())
    return previous_cases.join(latest_cases, ["vendor_id", "case_id"], "left_anti")


def case_flag_streaks(history: DataFrame) -> DataFrame:
    """Consecutive runs, ending with the vendor's latest, that flagged each latest case.

    Runs are numbered per vendor; a case's presence rows form islands of consecutive
    numbers (number minus row number is constant within one). The island that reaches
    the latest run gives the streak.
    """
    w_runs = Window.partitionBy("vendor_id").orderBy("process_datetime")
    runs = vendor_runs(history).withColumn("run_no", F.row_number().over(w_runs))
    last = runs.groupBy("vendor_id").agg(F.max("run_no").alias("last_run_no"))
    presence = (history.where(F.col("case_id").isNotNull())
                .join(runs, ["vendor_id", "process_datetime"], "inner")
                .select("vendor_id", "case_id", "run_no").distinct())
    w_case = Window.partitionBy("vendor_id", "case_id").orderBy("run_no")
    islands = presence.withColumn("island", F.col("run_no") - F.row_number().over(w_case))
    streaks = (islands.groupBy("vendor_id", "case_id", "island")
               .agg(F.max("run_no").alias("end_run"), F.count(F.lit(1)).alias("streak")))
    return (streaks.join(last, "vendor_id")
            .where(F.col("end_run") == F.col("last_run_no"))
            .select("vendor_id", "case_id", F.col("streak").cast("int").alias("streak")))


def case_first_flagged(history: DataFrame) -> DataFrame:
    """First and last run, number of runs and number of rules per vendor and case."""
    return (history.where(F.col("case_id").isNotNull() & F.col("process_datetime").isNotNull())
            .groupBy("vendor_id", "case_id")
            .agg(F.min("process_datetime").alias("first_run"),
                 F.max("process_datetime").alias("last_run"),
                 F.count_distinct("process_datetime").alias("runs_flagged"),
                 F.count_distinct("qc_rule_no").alias("n_rules")))


# Expected results as DuckDB SQL: what the run-comparison jobs return with their default
# parameters. It states the match as a correlated NOT EXISTS, apart from the jobs' anti joins.

_BOUNDS_CTE = """
WITH runs AS (SELECT DISTINCT vendor_id, process_datetime FROM flagged_case_hist
              WHERE process_datetime IS NOT NULL),
ranked AS (SELECT vendor_id, process_datetime,
                  row_number() OVER (PARTITION BY vendor_id ORDER BY process_datetime DESC) AS r
           FROM runs),
bounds AS (SELECT vendor_id, max(process_datetime) AS max_time,
                  min(process_datetime) AS second_max_time
           FROM ranked WHERE r <= 2 GROUP BY vendor_id)
"""

VENDOR_HISTORY_FILTER_SQL = """
SELECT * FROM flagged_case_hist WHERE vendor_id = 'KORIMED'
"""

LATEST_TWO_RUNS_SQL = _BOUNDS_CTE + """
SELECT vendor_id, CAST(r AS INT) AS run_rank, process_datetime FROM ranked WHERE r <= 2
"""

RUN_BOUNDS_SQL = _BOUNDS_CTE + "SELECT * FROM bounds"

RUN_SNAPSHOT_SQL = _BOUNDS_CTE + """
SELECT h.* FROM flagged_case_hist h JOIN bounds b
  ON h.vendor_id = b.vendor_id AND h.process_datetime = b.second_max_time
"""

NEWLY_FLAGGED_ALL_VENDORS_SQL = _BOUNDS_CTE + """
SELECT a.vendor_id, a.patient_id, a.case_id, a.qc_rule_no
FROM flagged_case_hist a JOIN bounds b ON a.vendor_id = b.vendor_id
WHERE a.process_datetime = b.max_time
  AND NOT EXISTS (SELECT 1 FROM flagged_case_hist c
                  WHERE c.vendor_id = a.vendor_id AND c.process_datetime = b.second_max_time
                    AND c.case_id = a.case_id)
"""

NEWLY_FLAGGED_CASES_SQL = ("SELECT * FROM (" + NEWLY_FLAGGED_ALL_VENDORS_SQL
                           + ") WHERE vendor_id = 'KORIMED'")

NEWLY_FLAGGED_COUNTS_BY_RULE_SQL = ("SELECT vendor_id, qc_rule_no, count(*) AS new_rows, "
                                    "count(DISTINCT case_id) AS new_cases, "
                                    "count(*) FILTER (WHERE case_id IS NULL) AS null_case_rows "
                                    "FROM (" + NEWLY_FLAGGED_ALL_VENDORS_SQL
                                    + ") GROUP BY vendor_id, qc_rule_no")

NEWLY_FLAGGED_BACKFILL_SQL = """
WITH runs AS (SELECT DISTINCT vendor_id, process_datetime FROM flagged_case_hist
              WHERE process_datetime IS NOT NULL),
rp AS (SELECT vendor_id, process_datetime,
              coalesce(lag(process_datetime) OVER (PARTITION BY vendor_id ORDER BY process_datetime),
                       process_datetime) AS prev
       FROM runs)
SELECT a.vendor_id, a.process_datetime, a.patient_id, a.case_id, a.qc_rule_no
FROM flagged_case_hist a JOIN rp ON a.vendor_id = rp.vendor_id AND a.process_datetime = rp.process_datetime
WHERE NOT EXISTS (SELECT 1 FROM flagged_case_hist c
                  WHERE c.vendor_id = a.vendor_id AND c.process_datetime = rp.prev
                    AND c.case_id = a.case_id)
"""

RESOLVED_CASES_SQL = _BOUNDS_CTE + """
SELECT DISTINCT p.vendor_id, p.case_id
FROM flagged_case_hist p JOIN bounds b
  ON p.vendor_id = b.vendor_id AND p.process_datetime = b.second_max_time
WHERE p.case_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flagged_case_hist l
                  WHERE l.vendor_id = p.vendor_id AND l.process_datetime = b.max_time
                    AND l.case_id = p.case_id)
"""

CASE_FLAG_STREAKS_SQL = """
WITH runs AS (SELECT vendor_id, process_datetime,
                     row_number() OVER (PARTITION BY vendor_id ORDER BY process_datetime) AS n
              FROM (SELECT DISTINCT vendor_id, process_datetime FROM flagged_case_hist
                    WHERE process_datetime IS NOT NULL)),
last AS (SELECT vendor_id, max(n) AS ln FROM runs GROUP BY vendor_id),
pres AS (SELECT DISTINCT h.vendor_id, h.case_id, r.n FROM flagged_case_hist h
         JOIN runs r ON h.vendor_id = r.vendor_id AND h.process_datetime = r.process_datetime
         WHERE h.case_id IS NOT NULL),
latest AS (SELECT p.vendor_id, p.case_id FROM pres p
           JOIN last l ON p.vendor_id = l.vendor_id AND p.n = l.ln),
gaps AS (SELECT l.vendor_id, l.case_id, max(r.n) AS last_missing
         FROM latest l JOIN runs r ON r.vendor_id = l.vendor_id
         LEFT JOIN pres p ON p.vendor_id = l.vendor_id AND p.case_id = l.case_id AND p.n = r.n
         WHERE p.n IS NULL GROUP BY l.vendor_id, l.case_id)
SELECT l.vendor_id, l.case_id, CAST(la.ln - coalesce(g.last_missing, 0) AS INT) AS streak
FROM latest l JOIN last la ON l.vendor_id = la.vendor_id
LEFT JOIN gaps g ON g.vendor_id = l.vendor_id AND g.case_id = l.case_id
"""

CASE_FIRST_FLAGGED_SQL = """
SELECT vendor_id, case_id, min(process_datetime) AS first_run, max(process_datetime) AS last_run,
       count(DISTINCT process_datetime) AS runs_flagged, count(DISTINCT qc_rule_no) AS n_rules
FROM flagged_case_hist WHERE case_id IS NOT NULL AND process_datetime IS NOT NULL
GROUP BY vendor_id, case_id
"""
