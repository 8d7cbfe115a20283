"""Jobs that combine landing folders of CSV drops (``csv_drop_files`` or real folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.operators import csv_combine as cc
from vigilqc.operators import prescriptions as rx
from vigilqc.session import run_dir
from vigilqc.sources import tables


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.csv_file_records(tables.csv_drop_files(spark, tables_dir))


def combine_folders(records: DataFrame, out_dir: str) -> DataFrame:
    """Write each folder's combined CSV under ``out_dir`` and return the combined rows.

    The parsed records are written once (``out_dir/_records``, parquet) so the combined
    CSV and the returned rows both read them instead of parsing every file twice.
    """
    spark = records.sparkSession
    records.write.mode("overwrite").parquet(f"{out_dir}/_records")
    parsed = spark.read.parquet(f"{out_dir}/_records")
    cc.write_combined(parsed, cc.folder_headers(parsed), f"{out_dir}/combined")
    return cc.combined_rows(parsed)


def csv_folder_combine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combine every landing folder; one combined CSV per folder, outside the inputs."""
    return combine_folders(_records(spark, tables_dir), out_dir or run_dir(spark, "csv_combined"))


def csv_ragged_rows(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Combined records whose width differs from the folder header, written to quarantine."""
    rows = cc.ragged_rows(_records(spark, tables_dir))
    target = quarantine or run_dir(spark, "csv_ragged_rows")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def csv_folder_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = tables.csv_drop_files(spark, tables_dir)
    return cc.folder_inventory(files, cc.csv_file_records(files))


def csv_header_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.header_mismatches(_records(spark, tables_dir))


def combine_folders_from_disk(spark: SparkSession, folders: list[str],
                              out_dir: str | None = None, root: str | None = None) -> DataFrame:
    """The folder combine over real folders: list, read each file whole, combine.

    A missing folder is an error. The combined CSVs go under ``out_dir`` (by default a
    fresh folder under the storage root), never into the input folders. With ``root``,
    folders are reported by their path below it (``root + '/a/b'`` as ``/a/b``).
    """
    from vigilqc.sources.files import folder_files, with_content
    content = with_content(folder_files(spark, folders))
    folder = F.col("folder")
    if root:
        prefix = root.rstrip("/")
        folder = F.when(folder.startswith(prefix), F.substring(folder, len(prefix) + 1, 1 << 30)) \
                  .otherwise(folder)
    files = content.select(F.xxhash64("path").alias("file_id"), folder.alias("folder"), "file_name",
                           F.decode("content", "UTF-8").alias("body"))
    return combine_folders(cc.csv_file_records(files), out_dir or run_dir(spark, "csv_combined_disk"))


def csv_drop_typed_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all drops into one typed prescription table; rejected records go to quarantine.

    Files are parsed once. ``out_dir`` gets ``prescriptions`` and ``rejected``.
    """
    out = out_dir or run_dir(spark, "csv_drop_typed_load")
    rx.judged_records(_records(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/_judged")
    judged = spark.read.parquet(f"{out}/_judged")
    rx.rejected(judged).write.mode("overwrite").parquet(f"{out}/rejected")
    rx.loaded(judged).write.mode("overwrite").parquet(f"{out}/prescriptions")
    return spark.read.parquet(f"{out}/prescriptions")
