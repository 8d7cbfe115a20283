"""Newly flagged cases kept current as flagged-case snapshots stream in, in any order.

Deliveries go to the history store. Rows of a run can change what is new in that run and in
the vendor's next one, so after each micro-batch just these runs are compared again with the
run right before them (plain equality on the case id, NULL cases always new, repeats kept).
The result is stored as the run's newest one and takes the place of the earlier: late rows
are reported, rows they disprove are withdrawn, and a late run becomes the one before its
successor. After every micro-batch the result is thus that of comparing all runs delivered.

A repeated micro-batch writes the same results over its own, so a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilqc.session import path_exists
from vigilqc.streaming import history_store as store

RESULTS = "patient_id long, case_id long, qc_rule_no int, vendor_id string, process_datetime timestamp_ntz, epoch long"
COMPARED = "vendor_id string, process_datetime timestamp_ntz, epoch long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before its first write; a table that can't be read is an error."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _write_epoch(rows: DataFrame, epoch: int, path: str) -> None:
    (rows.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def compare_changed_runs(spark: SparkSession, base: str, epoch: int) -> None:
    """Compare the runs that a micro-batch has rows for, and each vendor's run after them."""
    ledger = store.versions(spark, f"{base}/history")
    added = F.max(F.col("version") == 4 * epoch).alias("added")
    in_order = Window.partitionBy("vendor_id").orderBy("process_datetime")
    runs = ledger.where("process_datetime IS NOT NULL").groupBy(*store.KEY, "process_datetime").agg(added).select(
        "*", F.coalesce(F.lag("run").over(in_order), "run").alias("previous"), F.coalesce(F.lag("added").over(in_order), F.lit(False)).alias("follows"))
    changed = runs.where("added OR follows").select(*store.KEY, "process_datetime", "previous").cache()
    live = store.live_versions(ledger)
    rows = store.stored(spark, f"{base}/history", live.join(changed, store.KEY, "left_semi")).join(changed.select(*store.KEY, "previous"), store.KEY)
    before = changed.select("vendor_id", F.col("previous").alias("run")).distinct()
    known = (store.stored(spark, f"{base}/history", live.join(before, store.KEY, "left_semi")).where("case_id IS NOT NULL")
             .select("vendor_id", F.col("run").alias("previous"), "case_id").distinct())
    new = rows.join(known, ["vendor_id", "previous", "case_id"], "left_anti")
    _write_epoch(new.select("patient_id", "case_id", "qc_rule_no", "vendor_id", "process_datetime"), epoch, f"{base}/results")
    _write_epoch(changed.select("vendor_id", "process_datetime").coalesce(1), epoch, f"{base}/compared")
    changed.unpersist()


def start_newly_flagged(history_rows: DataFrame, base: str, available_now: bool = True) -> StreamingQuery:
    def each_batch(batch: DataFrame, epoch: int) -> None:
        store.add_batch(batch, f"{base}/history", epoch)
        compare_changed_runs(batch.sparkSession, base, epoch)

    writer = history_rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def newly_flagged(spark: SparkSession, base: str) -> DataFrame:
    """Each run's newest result: the newly flagged rows of all runs delivered so far."""
    key = ["vendor_id", "process_datetime"]
    newest = _read(spark, f"{base}/compared", COMPARED).groupBy(*key).agg(F.max("epoch").alias("epoch"))
    return _read(spark, f"{base}/results", RESULTS).join(newest, [*key, "epoch"], "left_semi").select(*key, "patient_id", "case_id", "qc_rule_no")
