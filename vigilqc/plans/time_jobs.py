"""Jobs over typed Pacific timestamps (``pacific_ts_texts``).

The as-of time is always a parameter, never the machine clock, so reruns repeat.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.functions import timefmt as tf
from vigilqc.session import run_dir
from vigilqc.sources import tables

DEFAULT_AS_OF = _dt.datetime(2025, 1, 15, 12, 0, 0)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = tables.pacific_ts_texts(spark, tables_dir)
    return texts.withColumn("pacific_wall", tf.parse_timestamp_12h("ts_text"))


def parse_timestamp_12h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed text parsed into a wall clock, NULL when it is not the 12-hour form."""
    return _parsed(spark, tables_dir).select("entry_id", F.col("pacific_wall").alias("parsed"))


def pacific_to_ist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed wall clocks placed in Los Angeles time: the instant and the India wall clock."""
    p = _parsed(spark, tables_dir)
    return p.select("entry_id", "pacific_wall",
                    tf.wall_to_instant("pacific_wall", tf.PACIFIC).alias("utc_ts"),
                    tf.convert_wall("pacific_wall", tf.PACIFIC, tf.INDIA).alias("ist_wall"))


def calendar_diff(spark: SparkSession, tables_dir: str,
                  as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Years to minutes between each Pacific time and ``as_of`` in India, with direction."""
    p = _parsed(spark, tables_dir).select("entry_id", "pacific_wall")
    d = tf.with_calendar_diff(p, "pacific_wall", tf.PACIFIC, as_of, tf.INDIA, "d")
    return d.select("entry_id", "d.years", "d.months", "d.days", "d.hours", "d.minutes",
                    "d.direction")


def _rejects(texts_with_parse: DataFrame) -> DataFrame:
    return (texts_with_parse.where(F.col("pacific_wall").isNull())
            .select("entry_id", "source", "ts_text"))


def timestamp_parse_rejects(spark: SparkSession, tables_dir: str,
                            quarantine: str | None = None) -> DataFrame:
    """Texts that are missing or not in the 12-hour form, written to a quarantine table."""
    rejects = _rejects(_parsed(spark, tables_dir))
    target = quarantine or run_dir(spark, "timestamp_parse_rejects")
    rejects.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def pacific_relative_time(spark: SparkSession, tables_dir: str,
                          as_of: _dt.datetime = DEFAULT_AS_OF,
                          quarantine: str | None = None) -> DataFrame:
    """'… ago' / '… from now' text per typed time; unparsed texts go to a reject table."""
    p = _parsed(spark, tables_dir)
    target = quarantine or run_dir(spark, "pacific_relative_time_rejects")
    _rejects(p).write.mode("overwrite").parquet(target)
    d = tf.with_calendar_diff(p.select("entry_id", "pacific_wall"), "pacific_wall", tf.PACIFIC,
                              as_of, tf.INDIA, "d")
    return d.select("entry_id", tf.relative_time_text("d").alias("text"),
                    F.col("d.direction").alias("direction"))


def dst_edge_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed times that fall in a spring gap or autumn overlap, and the instant chosen."""
    edges = tf.with_dst_kind(_parsed(spark, tables_dir), "pacific_wall", tf.PACIFIC).where("kind IS NOT NULL")
    return edges.select("entry_id", "pacific_wall", "kind",
                        tf.wall_to_instant("pacific_wall", tf.PACIFIC).alias("utc_ts"))
