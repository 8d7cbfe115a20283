"""Jobs over XML feed documents (``xml_feed_docs`` or files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.operators import xml_outline as xo
from vigilqc.operators.xml_cases import case_records, note_lines
from vigilqc.session import run_dir
from vigilqc.sources import tables


def xml_outline_corpus(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Outline every feed document and write the rows to a table; bad documents are marked."""
    out = target or run_dir(spark, "xml_outline")
    xo.xml_outline(tables.xml_feed_docs(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def xml_parse_errors(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Feed documents that are not one well-formed XML document, written to quarantine."""
    docs = tables.xml_feed_docs(spark, tables_dir)
    bad = xo.parse_errors(docs)
    target = quarantine or run_dir(spark, "xml_parse_errors")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def xml_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xo.tag_profile(xo.xml_outline(tables.xml_feed_docs(spark, tables_dir)))


def outline_xml_files(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Outline XML files named by ``listing(doc_id, path)``, each read whole.

    Bytes go to the parser undecoded, so each file's byte-order mark or declared
    encoding decides how it is read. A listed path that does not exist is an error.
    Listed files without content are outlined as empty documents.
    """
    from vigilqc.sources.xml_files import read_xml_documents
    docs = read_xml_documents(listing)
    return xo.xml_outline(docs)


def xml_case_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the cases of all XML case updates to a table; bad documents give none."""
    out = target or run_dir(spark, "xml_case_records")
    case_records(tables.xml_feed_docs(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def xml_note_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What staff wrote about each case in the XML case updates, line by line, to search or review."""
    return note_lines(case_records(tables.xml_feed_docs(spark, tables_dir)))
