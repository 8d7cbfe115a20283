"""Flattening XML feed documents into ordered outline rows, and profiling them.

Documents are rows ``(doc_id, xml)``; each is outlined whole inside an Arrow-batched
task (output batches are bounded, so a document with a long log or deep nesting only
makes its task longer). A malformed, empty or NULL document gives one row with
``line_no`` 1, the other columns NULL and ``error`` set, so one bad document never
stops the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilqc.functions.batches import each_row, small_batches
from vigilqc.functions.xmltree import outline

OUTLINE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("reason", T.StringType()),
])

OUTLINE_COLUMNS = ["doc_id", "line_no", "depth", "kind", "content", "error"]

_ARROW = pa.schema([("doc_id", pa.int64()), ("line_no", pa.int32()), ("depth", pa.int32()),
                    *((name, pa.string()) for name in ("kind", "content", "error", "reason"))])


def _document_rows(doc_id: int, doc: str | bytes | None) -> Iterator[tuple]:
    lines, reason, message = outline(doc)
    if reason is not None:
        yield doc_id, 1, None, None, None, message, reason
    for i, line in enumerate(lines, start=1):
        yield doc_id, i, *line, None, None


def _outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return small_batches(((len(row[-1] or ""), _document_rows(*row)) for row in each_row(batches)), _ARROW)


def outline_rows(docs: DataFrame) -> DataFrame:
    """Outline rows with the failure reason ('null', 'empty', 'malformed') kept."""
    return docs.select("doc_id", "xml").mapInArrow(_outline_batches, OUTLINE_SCHEMA)


def xml_outline(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, depth, kind, content, error) for every document."""
    return outline_rows(docs).select(*OUTLINE_COLUMNS)


def parse_errors(docs: DataFrame, outlined: DataFrame | None = None) -> DataFrame:
    """Documents that are not one well-formed XML document, with the reason."""
    rows = outlined if outlined is not None else outline_rows(docs)
    bad = rows.where(F.col("reason").isNotNull()).select("doc_id", "reason")
    return (docs.select("doc_id", "source_path", "received_at")
            .join(bad, "doc_id", "inner"))


def tag_profile(outlined: DataFrame) -> DataFrame:
    """Per tag over well-formed documents: elements, documents and greatest depth."""
    opens = outlined.where(F.col("kind") == "open").select(
        "doc_id", "depth", F.expr("substring(content, 2, length(content) - 2)").alias("tag"))
    return (opens.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n_elements"),
                 F.count_distinct("doc_id").alias("n_docs"),
                 F.max("depth").alias("max_depth")))
