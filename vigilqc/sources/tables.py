"""Reading the QC tables.

Every table is a parquet dataset named after the table under one directory. Reads are
plain ``spark.read.parquet`` so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def vendor_qc_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vendor_qc_rows")


def flagged_case_hist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flagged_case_hist")


def qc_report_conf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "qc_report_conf")


def rule_count_hist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rule_count_hist")


def weekly_exception_hist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weekly_exception_hist")


def csv_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_drop_files")


def pacific_ts_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pacific_ts_texts")


def xml_feed_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "xml_feed_docs")
