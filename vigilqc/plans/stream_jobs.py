"""Streaming jobs run over a table folder until everything available is processed.

Each run gets fresh checkpoint and output folders under the storage root, processes
the table file as its stream (``availableNow``), and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilqc.session import run_dir
from vigilqc.sources import tables
from vigilqc.streaming import file_streams, flagged_stream, qc_streams


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as a stream: its own folder of part files, or its single file."""
    schema = tables.read_table(spark, tables_dir, name).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(tables_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return qc_streams.parquet_stream(spark, tables.table_path(tables_dir, name), schema, "*.parquet")
    return qc_streams.parquet_stream(spark, tables_dir, schema, f"{name}.parquet")


def _run(spark: SparkSession, job: str, start) -> DataFrame:
    base = run_dir(spark, job)
    query = start(f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def stream_qc_ingest_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _stream(spark, tables_dir, "vendor_qc_rows")
    return _run(spark, "stream_qc_ingest_dedup",
                lambda out, ck: qc_streams.start_ingest_dedup(rows, out, ck)).select(*rows.columns)


def stream_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _stream(spark, tables_dir, "vendor_qc_rows")
    return _run(spark, "stream_rule_counts",
                lambda out, ck: qc_streams.start_rule_counts(rows, out, ck))


def stream_weekly_event_counts(spark: SparkSession, tables_dir: str,
                               lateness_days: int = 63) -> DataFrame:
    rows = _stream(spark, tables_dir, "vendor_qc_rows")
    return _run(spark, "stream_weekly_event_counts",
                lambda out, ck: qc_streams.start_weekly_event_counts(rows, out, ck, lateness_days))


def stream_xml_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _stream(spark, tables_dir, "xml_feed_docs")
    return _run(spark, "stream_xml_outline",
                lambda out, ck: file_streams.start_xml_outline(docs, out, ck))


def stream_csv_folder_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _stream(spark, tables_dir, "csv_drop_files")
    return _run(spark, "stream_csv_folder_combine",
                lambda out, ck: file_streams.start_csv_combine(files, out, ck))


def stream_newly_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly flagged cases of every run, kept current as snapshots stream in."""
    base = run_dir(spark, "stream_newly_flagged")
    flagged_stream.start_newly_flagged(_stream(spark, tables_dir, "flagged_case_hist"), base).awaitTermination()
    return flagged_stream.newly_flagged(spark, base)
