"""Loading typed times and XML documents all or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilqc.functions import timefmt as tf
from vigilqc.operators import xml_outline as xo


class StrictInputError(ValueError):
    """An input holds a bad value; the message names the first one by its id."""


def _require_none(bad: DataFrame, key: str, value: str, kind: str) -> None:
    first = bad.agg(F.min(F.struct(key, value)).alias("first")).first()["first"]
    if first is not None:
        raise StrictInputError(f"{kind} {first[key]}: {first[value]!r}")


def strict_load(times: DataFrame, documents: DataFrame, target: str) -> dict[str, int]:
    """Write parsed times and document outlines under ``target``; returns the rows of each.

    Both inputs are checked before anything is written. A missing or malformed value raises
    StrictInputError, for the smallest entry_id or, if all times are good, the smallest doc_id.
    """
    parsed = times.select("entry_id", "ts_text", tf.parse_timestamp_12h("ts_text").alias("pacific_wall"))
    _require_none(parsed.where("pacific_wall IS NULL"), "entry_id", "ts_text", "timestamp")
    outlined = xo.xml_outline(documents)
    _require_none(outlined.where("error IS NOT NULL"), "doc_id", "error", "document")
    written = {}
    for name, rows in (("timestamps", parsed), ("outlines", outlined)):
        rows.write.mode("overwrite").parquet(f"{target}/{name}")
        written[name] = rows.sparkSession.read.parquet(f"{target}/{name}").count()
    return written
