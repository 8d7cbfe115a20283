"""Streaming outlines of XML feed documents and combined rows of CSV drops.

Both are stateless per input row (a document or a file), so each micro-batch is mapped
and appended through the file sink, whose commit log makes every input contribute
exactly once across a stop and restart; a bad document becomes an error row and never
stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vigilqc.operators import csv_combine as cc
from vigilqc.operators import xml_outline as xo


def _append(df: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_xml_outline(docs: DataFrame, target: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    return _append(xo.xml_outline(docs), target, checkpoint, available_now)


def start_csv_combine(files: DataFrame, target: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Combined rows of each arriving file (selection, parsing and positions as in batch)."""
    return _append(cc.combined_rows(cc.csv_file_records(files)), target, checkpoint, available_now)
