"""The flagged case history as a lasting store that a stream of small deliveries feeds.

Rows are stored by vendor, run and version. A micro-batch adds one version of each run it has
rows for; once a run has ``MERGE_AT`` live versions, they are merged into one, whose files hold
about a million rows each. A version counts only when the ledger names it, and the ledger gets
one file per micro-batch, written last. So readers see every row exactly once, before, during
and after a merge, and a restart skips what the ledger has and repeats what it lacks.

Readers open just the folders of live versions, which the driver names from the ledger, so
neither the number of deliveries nor other runs slow them down. Superseded versions are no
longer read; the storage's own retention may remove them.

Micro-batch e adds versions 4e, merges into 4e + 1, and a merge after it gives 4e + 3: odd
versions are merged ones and replace all before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilqc.operators.history import FLAGGED_HISTORY_SCHEMA, partition_folder
from vigilqc.session import path_exists

MERGE_AT = 8
FILE_ROWS = 1_000_000
NO_RUN = "none"
COLUMNS = FLAGGED_HISTORY_SCHEMA.fieldNames()
KEY = ["vendor_id", "run"]
ROWS = ("patient_id long, case_id long, qc_rule_no int, process_datetime timestamp_ntz, "
        "vendor_id string, run string, version long")
LEDGER = "vendor_id string, run string, process_datetime timestamp_ntz, n_rows long, version long"


def run_key() -> Column:
    """The run's time as text; rows without one belong together."""
    return F.coalesce(F.col("process_datetime").cast("string"), F.lit(NO_RUN)).alias("run")


def versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version that the ledger names."""
    path = f"{base}/ledger"
    return spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER)


def live_versions(ledger: DataFrame) -> DataFrame:
    """The latest merged version of each run and those added since."""
    merged = ledger.where("version % 2 = 1").groupBy(*KEY).agg(F.max("version").alias("upto"))
    return ledger.join(merged, KEY, "left").where("upto IS NULL OR version >= upto").drop("upto")


def stored(spark: SparkSession, base: str, live: DataFrame) -> DataFrame:
    """The rows of the given versions."""
    folders = ["/".join(partition_folder(c, str(r[c])) for c in (*KEY, "version")) for r in live.select(*KEY, "version").collect()]
    if not folders:
        return spark.createDataFrame([], ROWS)
    return spark.read.schema(ROWS).option("basePath", f"{base}/rows").parquet(*(f"{base}/rows/{f}" for f in folders))


def history(spark: SparkSession, base: str) -> DataFrame:
    """The whole history, each delivered row once."""
    return stored(spark, base, live_versions(versions(spark, base))).select(*COLUMNS)


def _write(rows: DataFrame, base: str, version: int) -> None:
    (rows.select(*(c for c in COLUMNS if c != "vendor_id"), *KEY, F.lit(version).cast("long").alias("version")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*KEY, "version").parquet(f"{base}/rows"))


def _merge(spark: SparkSession, base: str, live: DataFrame, version: int) -> DataFrame:
    """Write one merged version of every run in ``live``; returns their ledger entries."""
    totals = live.groupBy(*KEY, "process_datetime").agg(F.sum("n_rows").alias("n_rows"))
    files = totals.select(*KEY, (F.floor(F.col("n_rows") / FILE_ROWS) + 1).alias("files"))
    file = F.pmod(F.xxhash64("patient_id", "case_id", "qc_rule_no"), "files").alias("file")
    rows = stored(spark, base, live).join(files, KEY).select(*COLUMNS, "run", file)
    _write(rows.repartition(*KEY, "file"), base, version)
    return totals.withColumn("version", F.lit(version).cast("long"))


def _commit(entries: DataFrame, base: str) -> None:
    """Name new versions in the ledger, all in one file."""
    entries.coalesce(1).write.mode("append").parquet(f"{base}/ledger")


def _with_several(live: DataFrame, least: int) -> DataFrame:
    """The versions of runs that have at least ``least`` of them."""
    return live.join(live.groupBy(*KEY).agg(F.count("*").alias("n")).where(F.col("n") >= least).select(*KEY), KEY, "left_semi")


def add_batch(batch: DataFrame, base: str, epoch: int, merge_at: int = MERGE_AT) -> None:
    """Store a micro-batch, merge the runs that now have ``merge_at`` versions, then commit both."""
    spark, version = batch.sparkSession, 4 * epoch
    earlier = versions(spark, base)
    if not earlier.where(F.col("version") == version).isEmpty():
        return
    rows = batch.select(*COLUMNS, run_key())
    _write(rows.hint("rebalance", *KEY), base, version)
    new = rows.groupBy(*KEY, "process_datetime").agg(F.count("*").alias("n_rows")).withColumn("version", F.lit(version).cast("long"))
    new = spark.createDataFrame(new.collect(), LEDGER)
    many = _with_several(live_versions(earlier.union(new)), merge_at)
    _commit(new if many.isEmpty() else new.union(_merge(spark, base, many, version + 1)), base)


def settle(spark: SparkSession, base: str) -> None:
    """Merge every run that still has more than one version, as when a stream ends."""
    ledger = versions(spark, base)
    many = _with_several(live_versions(ledger), 2)
    if not many.isEmpty():
        _commit(_merge(spark, base, many, ledger.agg(F.max("version")).first()[0] | 3), base)


def start_history_store(rows: DataFrame, base: str, merge_at: int = MERGE_AT, available_now: bool = True) -> StreamingQuery:
    writer = (rows.writeStream.foreachBatch(lambda batch, epoch: add_batch(batch, base, epoch, merge_at))
              .option("checkpointLocation", f"{base}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def store_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct cases and files of each vendor's runs; rows without a run time are one run."""
    rows = stored(spark, base, live_versions(versions(spark, base)))
    return rows.withColumn("file", F.input_file_name()).groupBy("vendor_id", "process_datetime").agg(
        F.count("*").alias("row_count"), F.count_distinct("case_id").alias("case_count"), F.count_distinct("file").alias("file_count"))
