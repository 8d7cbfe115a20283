"""Jobs over the flagged case history (``flagged_case_hist``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilqc.operators import runs
from vigilqc.session import run_dir
from vigilqc.sources import tables


def vendor_history_filter(spark: SparkSession, tables_dir: str,
                          vendor: str = "KORIMED") -> DataFrame:
    return runs.vendor_history_filter(tables.flagged_case_hist(spark, tables_dir), vendor)


def latest_two_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.latest_two_runs(tables.flagged_case_hist(spark, tables_dir))


def run_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_bounds(tables.flagged_case_hist(spark, tables_dir))


def run_snapshot(spark: SparkSession, tables_dir: str, which: str = "previous") -> DataFrame:
    return runs.run_snapshot(tables.flagged_case_hist(spark, tables_dir), which)


def newly_flagged_cases(spark: SparkSession, tables_dir: str,
                        vendor: str = "KORIMED") -> DataFrame:
    return runs.newly_flagged_cases(tables.flagged_case_hist(spark, tables_dir), vendor)


def newly_flagged_all_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.newly_flagged_all_vendors(tables.flagged_case_hist(spark, tables_dir))


def newly_flagged_counts_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.newly_flagged_counts_by_rule(tables.flagged_case_hist(spark, tables_dir))


def newly_flagged_backfill(spark: SparkSession, tables_dir: str,
                           target: str | None = None) -> DataFrame:
    """Newly flagged cases of every past run, stored by vendor and run time.

    The result is written partitioned by ``vendor_id`` and ``process_datetime`` (to
    ``target`` or a fresh folder under the storage root), so a past report's section is
    one partition; the stored table is returned.
    """
    from vigilqc.operators.history import read_partitioned, write_partitioned
    out = target or run_dir(spark, "newly_flagged_backfill")
    result = runs.newly_flagged_backfill(tables.flagged_case_hist(spark, tables_dir))
    write_partitioned(result, out, ["vendor_id", "process_datetime"], mode="overwrite")
    return read_partitioned(spark, out, result.schema)


def resolved_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.resolved_cases(tables.flagged_case_hist(spark, tables_dir))


def case_flag_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.case_flag_streaks(tables.flagged_case_hist(spark, tables_dir))


def case_first_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.case_first_flagged(tables.flagged_case_hist(spark, tables_dir))
