"""Shared folders for written intermediates, reading the corpus tables, and what workers keep."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Hashable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vigilqc.session import ensure_checkpoint_dir


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def plainly_named(documents: DataFrame) -> DataFrame:
    """``documents`` with numbered names for all columns but doc_id and text, so that none clashes."""
    return documents.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(documents.columns)))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the checkpoint folder that all executors share."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return f"{(configured or ensure_checkpoint_dir(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read again, which cuts its lineage."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_kept: dict = {}


def kept(key: Hashable, make: Callable[[], object]) -> object:
    """An object that a Python worker keeps between tasks, such as a model and what it remembers.

    A worker serves one job after the other and keeps one object only, that of the last key.
    """
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Give back the memory of what this worker keeps and has freed, before tasks that need much."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
