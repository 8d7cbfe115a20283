"""Jobs that follow cases and patients through all tables, and check agreed loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigilqc.operators import cases, deadlines
from vigilqc.session import run_dir
from vigilqc.sources import tables


def case_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why a case is flagged: its loads, flagging runs and reports in order."""
    return cases.case_timeline(tables.vendor_qc_rows(spark, tables_dir), tables.flagged_case_hist(spark, tables_dir),
                               tables.read_table(spark, tables_dir, "report_details_archive"))


def exception_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long exceptions stay open per vendor and rule, and how many came back."""
    return cases.exception_resolution_times(tables.flagged_case_hist(spark, tables_dir))


def load_deadline_check(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime = dt.datetime(2025, 12, 29, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Agreed loads that are due, with what arrived late or not at all, and loads nobody agreed."""
    return deadlines.load_deadline_check(tables.vendor_qc_rows(spark, tables_dir),
                                         tables.read_table(spark, tables_dir, "vendor_load_schedule"), as_of)


def patient_erasure(spark: SparkSession, tables_dir: str, patient_id: int = 700000000001, target: str | None = None) -> DataFrame:
    """Write the tables that hold patients without one of them, to ``target`` or a fresh folder."""
    named = {name: tables.read_table(spark, tables_dir, name)
             for name in ("vendor_qc_rows", "flagged_case_hist", "report_details_archive")}
    return cases.erase_patient(spark, named, target or run_dir(spark, "patient_erasure"), patient_id)
