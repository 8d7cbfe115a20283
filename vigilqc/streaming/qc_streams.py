"""Streaming QC ingest and counting.

Sources are folders of parquet files (one file per delivery); ``maxFilesPerTrigger``
turns each delivery into its own micro-batch. Re-sent records are exact copies, so
``(record_id, loaded_at)`` names a record. Landed records are stored by load date and
micro-batch; each micro-batch is compared with the stored records of its own load dates.
A delivery may therefore be late by any time, and no state is held in memory.

A replayed micro-batch overwrites what it wrote before and nothing else, so results are
exactly-once across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vigilqc.functions.timefmt import ntz_micros
from vigilqc.operators.qc import failed_records
from vigilqc.session import path_exists


def parquet_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def land_new_records(batch: DataFrame, store: str, epoch: int) -> DataFrame:
    """Store the records that no other micro-batch has landed; returns those of this one."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["record_id", "loaded_at"]).withColumn("load_date", F.to_date("loaded_at"))
    schema = T.StructType([*rows.schema.fields, T.StructField("epoch", T.LongType())])
    if path_exists(spark, store):
        dates = [r.load_date for r in rows.select("load_date").distinct().collect()]
        landed = (spark.read.schema(schema).parquet(store).where(F.col("epoch") != epoch)
                  .where(F.col("load_date").isin([d for d in dates if d]) | F.col("load_date").isNull())
                  .select(F.col("record_id").alias("landed_id"), F.col("loaded_at").alias("landed_at")))
        rows = rows.join(landed, F.col("record_id").eqNullSafe(F.col("landed_id"))
                         & F.col("loaded_at").eqNullSafe(F.col("landed_at")), "left_anti")
    (rows.withColumn("epoch", F.lit(epoch).cast("long")).hint("rebalance", "load_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date", "epoch").parquet(store))
    return spark.read.schema(schema).parquet(store).where(F.col("epoch") == epoch).select(*batch.columns)


def _start(rows: DataFrame, each_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ingest_dedup(rows: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Land each record once in the parquet table at ``target``, partitioned by load date and micro-batch."""
    def each_batch(batch: DataFrame, epoch: int) -> None:
        land_new_records(batch, target, epoch)

    return _start(rows, each_batch, checkpoint, available_now)


def _start_counts(rows: DataFrame, records_of, count: str, target: str, checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    """Keep ``target`` at the number of distinct records per column that ``records_of`` adds to their key.

    Every micro-batch stores the counts of its own new records; the target is their sum.
    """
    def each_batch(batch: DataFrame, epoch: int) -> None:
        new = land_new_records(records_of(batch), f"{checkpoint}/landed", epoch)
        groups = [c for c in new.columns if c not in ("record_id", "loaded_at")]
        parts = new.groupBy(*groups).agg(F.count(F.lit(1)).alias(count)).withColumn("epoch", F.lit(epoch).cast("long"))
        (parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(f"{checkpoint}/counts"))
        (batch.sparkSession.read.schema(parts.schema).parquet(f"{checkpoint}/counts")
         .groupBy(*groups).agg(F.sum(count).alias(count)).write.mode("overwrite").parquet(target))

    return _start(rows, each_batch, checkpoint, available_now)


def start_rule_counts(rows: DataFrame, target: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep per-vendor, per-rule counts of distinct failed records current at ``target``."""
    def failures(batch: DataFrame) -> DataFrame:
        return failed_records(batch).select("record_id", "loaded_at", "vendor_id", "qc_rule_no", "qc_rule")

    return _start_counts(rows, failures, "record_count", target, checkpoint, available_now)


def weekly_failures(rows: DataFrame, lateness_days: int = 63) -> DataFrame:
    """Failed records with their vendor and Monday-based service week, late rows dropped.

    A row counts when ``loaded_at - event_ts`` (service time read as UTC) is at most
    ``lateness_days``. Weeks are seven-day windows starting Monday 00:00 (the epoch is a
    Thursday, hence the four-day offset).
    """
    limit_us = lateness_days * 86_400_000_000
    on_time = failed_records(rows).where(
        F.col("event_ts").isNotNull()
        & ((F.unix_micros("loaded_at") - ntz_micros("event_ts")) <= F.lit(limit_us)))
    return on_time.withColumn("week", F.window("event_ts", "7 days", "7 days", "4 days")).select(
        "record_id", "loaded_at", "vendor_id", F.col("week.start").alias("window_start"))


def start_weekly_event_counts(rows: DataFrame, target: str, checkpoint: str,
                              lateness_days: int = 63, available_now: bool = True) -> StreamingQuery:
    """Keep per-vendor counts of distinct failed records by service week current at ``target``."""
    return _start_counts(rows, lambda batch: weekly_failures(batch, lateness_days), "failed_rows",
                         target, checkpoint, available_now)
