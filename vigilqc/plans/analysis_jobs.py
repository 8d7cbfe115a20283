"""Profiling jobs: approximate summaries, linked patients and count anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilqc.operators import anomalies, approx, components
from vigilqc.sources import tables


def approx_distinct_patients_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_patients_by_rule(tables.vendor_qc_rows(spark, tables_dir))


def approx_distinct_cases_by_vendor_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_cases_by_vendor_batch(tables.vendor_qc_rows(spark, tables_dir))


def approx_top_patients(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return approx.top_patients(tables.vendor_qc_rows(spark, tables_dir), share)


def approx_dispense_qty_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_dispense_qty_quantiles(tables.vendor_qc_rows(spark, tables_dir))


def patient_case_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.patient_components(tables.vendor_qc_rows(spark, tables_dir))


def rule_count_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.rule_count_anomalies(tables.rule_count_hist(spark, tables_dir),
                                          tables.vendor_qc_rows(spark, tables_dir))
