"""Count history: building history rows, reading them back, and loading them.

Three history tables are kept:

* rule count history: ``batch_id, vendor_name, qc_rule_no, qc_rule, count``
* weekly exception counts: ``week, source, qc_rule_no, count`` where ``week`` is the
  run date as a long label, not the start of a week
* rule-week history: ``batch_id, source_name, qc_rule_no, qc_rule, record_count,
  week_label``

Appends are typed DataFrame writes, so rule texts with apostrophes, curly quotes and
trailing spaces are stored unchanged and no duplicate check is made: a rerun appends
again. ``replace_partition`` is the rerun-safe alternative: it replaces exactly one
vendor's batch (or run), and removes it even when the new rows are empty.
"""

from __future__ import annotations

import datetime as _dt
import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilqc.functions.labels import (long_date_label_of, parse_long_date_label,
                                      week_label_of)
from vigilqc.functions.timefmt import ntz_literal
from vigilqc.operators.qc import failed_records, rule_counts

RULE_COUNT_HISTORY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("qc_rule_no", T.IntegerType()),
    T.StructField("qc_rule", T.StringType()),
    T.StructField("count", T.LongType()),
])

FLAGGED_HISTORY_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("qc_rule_no", T.IntegerType()),
    T.StructField("process_datetime", T.TimestampNTZType()),
])


def batch_count_rows(counts: DataFrame, batch_id: str, vendor: str) -> DataFrame:
    """Rule counts as rows of the rule count history."""
    return counts.select(F.lit(batch_id).alias("batch_id"), F.lit(vendor).alias("vendor_name"),
                         "qc_rule_no", "qc_rule", F.col("record_count").alias("count"))


def weekly_count_rows(counts: DataFrame, vendor: str, as_of: _dt.date) -> DataFrame:
    """Rule counts as weekly exception rows; the rule text is dropped, not regrouped."""
    return counts.select(F.lit(long_date_label_of(as_of)).alias("week"), F.lit(vendor).alias("source"),
                         "qc_rule_no", F.col("record_count").alias("count"))


def week_label_rows(counts: DataFrame, batch_id: str, vendor: str, as_of: _dt.date) -> DataFrame:
    """Rule counts as rows of the rule-week history, labelled with the as-of date's Monday week."""
    return counts.select(F.lit(batch_id).alias("batch_id"), F.lit(vendor).alias("source_name"),
                         "qc_rule_no", "qc_rule", "record_count", F.lit(week_label_of(as_of)).alias("week_label"))


def rule_count_history_rows(vendor_table: DataFrame, batch_id: str, vendor: str) -> DataFrame:
    """Rows to append to the rule count history for one vendor's batch."""
    return batch_count_rows(rule_counts(vendor_table), batch_id, vendor)


def weekly_exception_rows(vendor_table: DataFrame, vendor: str, as_of: _dt.date) -> DataFrame:
    """Rows to append to the weekly exception counts for one vendor's run date."""
    return weekly_count_rows(rule_counts(vendor_table), vendor, as_of)


def rule_week_history_rows(vendor_table: DataFrame, batch_id: str, vendor: str,
                           as_of: _dt.date) -> DataFrame:
    """Rows to append to the rule-week history for one vendor's batch."""
    return week_label_rows(rule_counts(vendor_table), batch_id, vendor, as_of)


def append_rows(rows: DataFrame, target: str) -> None:
    """Append ``rows`` to the parquet table at ``target``; no duplicate check."""
    rows.write.mode("append").parquet(target)


def append_once(rows: DataFrame, target: str, load: str) -> None:
    """Add ``rows`` to the table at ``target`` as the load of that name.

    Loads are partitions, so repeating one writes over its own rows only.
    """
    rows.write.mode("overwrite").parquet(f"{target}/load={quote(load, safe='')}")


def overwrite_table(rows: DataFrame, target: str) -> None:
    """Replace the whole table at ``target`` in one write."""
    rows.write.mode("overwrite").parquet(target)


def partition_folder(name: str, value: str | _dt.datetime | None) -> str:
    """The folder that Spark gives a partition; it escapes the characters listed here."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
        value = text.rstrip("0") if "." in text else text
    return f"{name}=" + re.sub(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value or "__HIVE_DEFAULT_PARTITION__")


def replace_partition(table_path: str, schema: T.StructType, partition: dict, rows: DataFrame) -> None:
    """Replace one partition of a partitioned parquet table with ``rows``.

    Only the partition's own folder is written, so other partitions aren't listed and may be
    written at the same time. Empty ``rows`` still remove the old ones.
    """
    folder = "/".join(partition_folder(c, v) for c, v in partition.items())
    data = [F.col(f.name).cast(f.dataType) for f in schema.fields if f.name not in partition]
    rows.select(*data).write.mode("overwrite").parquet(f"{table_path}/{folder}")


def write_partitioned(rows: DataFrame, table_path: str, partition_cols: list[str],
                      mode: str = "append", max_records_per_file: int = 5_000_000) -> None:
    """Write ``rows`` partitioned by ``partition_cols``.

    Rows are gathered by the partition columns, so a partition directory gets few files;
    Spark splits a partition that is too large for one task.
    """
    (rows.hint("rebalance", *partition_cols).write.mode(mode)
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*partition_cols).parquet(table_path))


def read_partitioned(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with its declared types and column order."""
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())


def replace_rule_count_batch(history_path: str, new_rows: DataFrame,
                             vendor: str, batch_id: str) -> None:
    """Load a vendor's batch into the rule count history, replacing that batch."""
    replace_partition(history_path, RULE_COUNT_HISTORY_SCHEMA,
                      {"vendor_name": vendor, "batch_id": batch_id}, new_rows)


def flagged_snapshot(vendor_table: DataFrame, batch_id: str, run_time: _dt.datetime) -> DataFrame:
    """A run snapshot: the batch's failed cases, identical rows once."""
    rows = failed_records(vendor_table.where(F.col("batch_id") == F.lit(batch_id)))
    return (rows.select("vendor_id", "patient_id", "case_id", "qc_rule_no").distinct()
            .withColumn("process_datetime", ntz_literal(run_time)))


def write_flagged_snapshot(history_path: str, snapshot: DataFrame,
                           vendor: str, run_time: _dt.datetime) -> None:
    """Store a snapshot as the vendor's run at ``run_time``, replacing an earlier one."""
    replace_partition(history_path, FLAGGED_HISTORY_SCHEMA,
                      {"vendor_id": vendor, "process_datetime": run_time}, snapshot)


def rule_count_history_dedup(history: DataFrame) -> DataFrame:
    """Distinct history rows, flagging batches whose reruns carry different counts."""
    distinct_rows = history.select(*RULE_COUNT_HISTORY_SCHEMA.fieldNames()).distinct()
    w = Window.partitionBy("batch_id", "vendor_name", "qc_rule_no", "qc_rule")
    return distinct_rows.withColumn("conflicting", F.count(F.lit(1)).over(w) > 1)


def rule_count_trend(history: DataFrame) -> DataFrame:
    """Batch-over-batch change of each vendor's per-rule totals.

    Exact repeats count once; totals add up across rule texts. A vendor's batches are
    ordered as text; a rule absent from the previous batch has previous total 0, and
    the vendor's first batch has none.
    """
    totals = (history.select(*RULE_COUNT_HISTORY_SCHEMA.fieldNames()).distinct()
              .groupBy("vendor_name", "batch_id", "qc_rule_no")
              .agg(F.sum("count").alias("total")))
    w = Window.partitionBy("vendor_name").orderBy("batch_id")
    batches = (history.select("vendor_name", "batch_id").distinct()
               .withColumn("prev_batch", F.lag("batch_id").over(w)))
    prev = totals.select("vendor_name", F.col("batch_id").alias("prev_batch"),
                         "qc_rule_no", F.col("total").alias("_prev_total"))
    out = (totals.join(batches, ["vendor_name", "batch_id"], "inner")
           .join(prev, ["vendor_name", "prev_batch", "qc_rule_no"], "left"))
    prev_total = F.when(F.col("prev_batch").isNull(), F.lit(None).cast("long")) \
                  .otherwise(F.coalesce("_prev_total", F.lit(0).cast("long")))
    return out.select("vendor_name", "batch_id", "qc_rule_no", "total",
                      prev_total.alias("prev_total"),
                      (F.col("total") - prev_total).alias("change"))


def weekly_exception_totals(weekly: DataFrame) -> DataFrame:
    """Total exceptions and distinct rules per source and run date (labels read back)."""
    distinct_rows = weekly.select("week", "source", "qc_rule_no", "count").distinct()
    dated = distinct_rows.withColumn("run_date", parse_long_date_label("week"))
    return (dated.groupBy("source", "run_date")
            .agg(F.sum("count").alias("total_count"),
                 F.count_distinct("qc_rule_no").alias("n_rules")))


# Expected results as DuckDB SQL for the history jobs with their default parameters.

RULE_COUNT_HISTORY_LOAD_SQL = """
SELECT '2025122901' AS batch_id, 'VESTRAL' AS vendor_name, qc_rule_no, qc_rule, count(*) AS count
FROM vendor_qc_rows WHERE vendor_id = 'VESTRAL' AND qc_rule_no <> 0
GROUP BY qc_rule_no, qc_rule
"""

WEEKLY_EXCEPTION_COUNT_LOAD_SQL = """
SELECT 'December 29, 2025' AS week, 'VESTRAL' AS source, qc_rule_no, count(*) AS count
FROM vendor_qc_rows WHERE vendor_id = 'VESTRAL' AND qc_rule_no <> 0
GROUP BY qc_rule_no, qc_rule
"""

RULE_WEEK_HISTORY_LOAD_SQL = """
SELECT '2025122901' AS batch_id, 'KORIMED' AS source_name, qc_rule_no, qc_rule,
       count(*) AS record_count, '52 2025' AS week_label
FROM vendor_qc_rows WHERE vendor_id = 'KORIMED' AND qc_rule_no <> 0
GROUP BY qc_rule_no, qc_rule
"""

RULE_COUNT_HISTORY_DEDUP_SQL = """
SELECT *, count(*) OVER (PARTITION BY batch_id, vendor_name, qc_rule_no, qc_rule) > 1 AS conflicting
FROM (SELECT DISTINCT batch_id, vendor_name, qc_rule_no, qc_rule, count FROM rule_count_hist)
"""

RULE_COUNT_TREND_SQL = """
WITH d AS (SELECT DISTINCT batch_id, vendor_name, qc_rule_no, qc_rule, count FROM rule_count_hist),
t AS (SELECT vendor_name, batch_id, qc_rule_no, CAST(sum(count) AS BIGINT) AS total
      FROM d GROUP BY vendor_name, batch_id, qc_rule_no),
b AS (SELECT vendor_name, batch_id,
             lag(batch_id) OVER (PARTITION BY vendor_name ORDER BY batch_id) AS prev_batch
      FROM (SELECT DISTINCT vendor_name, batch_id FROM rule_count_hist))
SELECT t.vendor_name, t.batch_id, t.qc_rule_no, t.total,
       CASE WHEN b.prev_batch IS NULL THEN NULL ELSE coalesce(p.total, 0) END AS prev_total,
       t.total - CASE WHEN b.prev_batch IS NULL THEN NULL ELSE coalesce(p.total, 0) END AS change
FROM t JOIN b ON t.vendor_name = b.vendor_name AND t.batch_id = b.batch_id
LEFT JOIN t p ON p.vendor_name = t.vendor_name AND p.batch_id = b.prev_batch
             AND p.qc_rule_no = t.qc_rule_no
"""

WEEKLY_EXCEPTION_TOTALS_SQL = """
SELECT source, CAST(try_strptime(week, '%B %d, %Y') AS DATE) AS run_date,
       CAST(sum(count) AS BIGINT) AS total_count, count(DISTINCT qc_rule_no) AS n_rules
FROM (SELECT DISTINCT week, source, qc_rule_no, count FROM weekly_exception_hist)
GROUP BY ALL
"""
