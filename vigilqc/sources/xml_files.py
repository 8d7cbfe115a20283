"""Loading whole XML documents from files.

Tasks read each listed file whole as bytes, so the parser sees the byte-order mark and
declared encoding. A listed path that does not exist is an error; a file without content
is an empty document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilqc.sources.files import with_content


def read_xml_documents(listing: DataFrame) -> DataFrame:
    """(doc_id, path, xml BINARY) for a listing of (doc_id, path)."""
    return with_content(listing.select("doc_id", "path")).select("doc_id", "path", F.col("content").alias("xml"))
