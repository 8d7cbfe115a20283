"""What is known about a case over time, and removing a patient from every table.

A case is a ``vendor_id`` with a ``case_id``; rows without a case id belong to none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilqc.functions.labels import batch_date
from vigilqc.operators.runs import vendor_runs

EVENTS = ("loaded", "flagged", "reported")


def utc_date(instant: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def case_timeline(qc: DataFrame, history: DataFrame, reports: DataFrame) -> DataFrame:
    """Every distinct event of each case, numbered in order.

    A record was ``loaded``, a run ``flagged`` the case, a report told the vendor of it. Events
    of one day come in that order, then by rule and status. Repeats are removed before the
    rows of a case meet, so a case costs one task no more than its distinct events.
    """
    def events(rows: DataFrame, kind: str, date: Column, status: Column) -> DataFrame:
        return rows.where(F.col("case_id").isNotNull()).select(
            "vendor_id", "case_id", date.alias("event_date"), F.lit(EVENTS.index(kind)).alias("kind"), "qc_rule_no",
            status.alias("case_status"))

    flagged = history.where(F.col("process_datetime").isNotNull())
    every = (events(qc, "loaded", utc_date("loaded_at"), F.col("case_status"))
             .union(events(flagged, "flagged", F.to_date("process_datetime"), F.lit(None).cast("string")))
             .union(events(reports, "reported", batch_date("batch_id"), F.col("case_status"))).distinct())
    order = Window.partitionBy("vendor_id", "case_id").orderBy("event_date", "kind", "qc_rule_no", "case_status")
    return every.select("vendor_id", "case_id", F.row_number().over(order).alias("event_no"), "event_date",
                        F.element_at(F.array(*map(F.lit, EVENTS)), F.col("kind") + 1).alias("event"), "qc_rule_no", "case_status")


def exception_resolution_times(history: DataFrame) -> DataFrame:
    """How long exceptions stay open, per vendor and rule.

    An exception is a case that fails a rule. Each unbroken stretch of the vendor's runs with it
    is an episode: open if it reaches the latest run, else resolved by the run after it.
    """
    by_time = Window.partitionBy("vendor_id").orderBy("process_datetime")
    runs = vendor_runs(history).select("*", F.row_number().over(by_time).alias("run_no"),
                                       F.lead("process_datetime").over(by_time).alias("next_run"))
    exception = ["vendor_id", "case_id", "qc_rule_no"]
    present = (history.where(F.col("case_id").isNotNull()).join(runs, ["vendor_id", "process_datetime"])
               .select(*exception, "process_datetime", "run_no", "next_run").distinct())
    stretch = F.col("run_no") - F.row_number().over(Window.partitionBy(*exception).orderBy("run_no"))
    episodes = (present.withColumn("stretch", stretch).groupBy(*exception, "stretch")
                .agg(F.min("process_datetime").alias("first_run"), F.max_by("next_run", "run_no").alias("resolved_by")))
    seconds = (F.col("resolved_by") - F.col("first_run")).cast("interval second").cast("decimal(18,6)")
    per_exception = Window.partitionBy(*exception).orderBy("stretch")
    return (episodes.withColumn("episode", F.row_number().over(per_exception)).groupBy("vendor_id", "qc_rule_no")
            .agg(F.count(F.lit(1)).alias("episodes"), F.count("resolved_by").alias("resolved"),
                 F.count_if(F.col("resolved_by").isNull()).alias("still_open"), F.count_if(F.col("episode") > 1).alias("reopened"),
                 F.median(seconds.cast("double") / 86400).alias("median_days")))


def without_patient(tables: dict[str, DataFrame], patient_id: int) -> dict[str, DataFrame]:
    """The tables without a patient's rows.

    Rows that name no patient go too if their case is one of the patient's in any table. Rows
    of other patients stay, even for such a case. Only rows without a patient are joined; all
    others go from the scan straight to the result.
    """
    named = (t.where(F.col("patient_id") == patient_id).select("case_id") for t in tables.values())
    cases = reduce(DataFrame.union, named).where(F.col("case_id").isNotNull()).distinct()
    return {name: t.where(F.col("patient_id") != patient_id)
            .union(t.where(F.col("patient_id").isNull()).join(cases, "case_id", "left_anti").select(*t.columns))
            for name, t in tables.items()}


def erase_patient(spark: SparkSession, tables: dict[str, DataFrame], target: str, patient_id: int) -> DataFrame:
    """Write the tables without a patient to folders of their names in ``target``.

    The given tables are only read, so a run that failed midway is simply repeated: it finds
    the same cases and writes over what is there. ``target`` must not hold the given tables.
    Returns how many rows of each table and vendor were removed and kept, counted in what was
    written.
    """
    def counted(name: str, rows: DataFrame, before: int) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), "vendor_id", F.lit(before).alias("before"))

    for name, rows in without_patient(tables, patient_id).items():
        rows.write.mode("overwrite").parquet(f"{target}/{name}")
    parts = [part for name, rows in tables.items() for part in (
        counted(name, rows, 1), counted(name, spark.read.schema(rows.schema).parquet(f"{target}/{name}"), 0))]
    kept = F.count_if(F.col("before") == 0)
    return (reduce(DataFrame.union, parts).groupBy("table_name", "vendor_id")
            .agg((F.count_if(F.col("before") == 1) - kept).alias("removed_rows"), kept.alias("kept_rows")))


# Expected results as DuckDB SQL, with the jobs' default parameters.

CASE_TIMELINE_SQL = """
WITH e AS (
  SELECT vendor_id, case_id, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS event_date, 'loaded' AS event, qc_rule_no, case_status
  FROM vendor_qc_rows
  UNION SELECT vendor_id, case_id, CAST(process_datetime AS DATE), 'flagged', qc_rule_no, NULL
  FROM flagged_case_hist WHERE process_datetime IS NOT NULL
  UNION SELECT vendor_id, case_id, CAST(strptime(left(batch_id, 8), '%Y%m%d') AS DATE), 'reported', qc_rule_no, case_status
  FROM report_details_archive)
SELECT vendor_id, case_id, CAST(row_number() OVER (PARTITION BY vendor_id, case_id ORDER BY event_date NULLS FIRST,
         CASE event WHEN 'loaded' THEN 1 WHEN 'flagged' THEN 2 ELSE 3 END, qc_rule_no NULLS FIRST, case_status NULLS FIRST) AS INT),
       event_date, event, qc_rule_no, case_status
FROM e WHERE case_id IS NOT NULL
"""

EXCEPTION_RESOLUTION_TIMES_SQL = """
WITH runs AS (SELECT vendor_id, process_datetime AS t, lag(process_datetime) OVER w AS before, lead(process_datetime) OVER w AS after
              FROM (SELECT DISTINCT vendor_id, process_datetime FROM flagged_case_hist WHERE process_datetime IS NOT NULL)
              WINDOW w AS (PARTITION BY vendor_id ORDER BY process_datetime)),
seen AS (SELECT DISTINCT h.vendor_id, case_id, qc_rule_no, t, before, after FROM flagged_case_hist h
         JOIN runs r ON h.vendor_id = r.vendor_id AND h.process_datetime = r.t WHERE case_id IS NOT NULL),
begun AS (SELECT s.* FROM seen s WHERE NOT EXISTS (SELECT 1 FROM seen p WHERE p.vendor_id = s.vendor_id AND p.case_id = s.case_id
            AND p.qc_rule_no = s.qc_rule_no AND p.t = s.before)),
ended AS (SELECT s.* FROM seen s WHERE NOT EXISTS (SELECT 1 FROM seen p WHERE p.vendor_id = s.vendor_id AND p.case_id = s.case_id
            AND p.qc_rule_no = s.qc_rule_no AND p.t = s.after)),
episodes AS (SELECT b.vendor_id, b.case_id, b.qc_rule_no, b.t, arg_min(struct_pack(a := e.after), e.t).a AS after,
               row_number() OVER (PARTITION BY b.vendor_id, b.case_id, b.qc_rule_no ORDER BY b.t) AS n
             FROM begun b JOIN ended e ON e.vendor_id = b.vendor_id AND e.case_id = b.case_id AND e.qc_rule_no = b.qc_rule_no AND e.t >= b.t
             GROUP BY b.vendor_id, b.case_id, b.qc_rule_no, b.t)
SELECT vendor_id, qc_rule_no, count(*), count(after), count(*) FILTER (after IS NULL), count(*) FILTER (n > 1),
       median(epoch_us(after - t) / 86400000000.0)
FROM episodes GROUP BY vendor_id, qc_rule_no
"""

_ERASED = """
SELECT '{0}', vendor_id, count(*) FILTER (gone), count(*) FILTER (NOT gone)
FROM (SELECT vendor_id, coalesce(patient_id = 700000000001, case_id IS NOT NULL AND case_id IN (SELECT case_id FROM cases)) AS gone FROM {0})
GROUP BY vendor_id
"""
PATIENT_ERASURE_SQL = """
WITH cases AS (SELECT case_id FROM (
  SELECT patient_id, case_id FROM vendor_qc_rows UNION ALL SELECT patient_id, case_id FROM flagged_case_hist
  UNION ALL SELECT patient_id, case_id FROM report_details_archive) WHERE patient_id = 700000000001 AND case_id IS NOT NULL)
""" + "UNION ALL".join(_ERASED.format(t) for t in ("vendor_qc_rows", "flagged_case_hist", "report_details_archive"))
