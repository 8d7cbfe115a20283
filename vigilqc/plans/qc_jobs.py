"""Jobs over the rule-tagged QC records (``vendor_qc_rows``) and report config."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilqc.operators import config as cfgops
from vigilqc.operators import qc as qcops
from vigilqc.sources import tables


def failed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed QC rows of every vendor, every column unchanged."""
    return qcops.failed_records(tables.vendor_qc_rows(spark, tables_dir))


def vendor_routed_scan(spark: SparkSession, tables_dir: str, vendor: str = "KORIMED",
                       env: str = "prod") -> DataFrame:
    """The vendor's QC table as its report config names it; no config is an error."""
    cfg = cfgops.load_config(tables.qc_report_conf(spark, tables_dir), vendor, env)
    return qcops.vendor_rows(tables.read_table(spark, tables_dir, cfg.qc_table), vendor)


def configured_projection(spark: SparkSession, tables_dir: str, vendor: str = "KORIMED",
                          env: str = "prod") -> DataFrame:
    """The configured select list applied to every row of the vendor's table."""
    cfg = cfgops.load_config(tables.qc_report_conf(spark, tables_dir), vendor, env)
    table = qcops.vendor_rows(tables.read_table(spark, tables_dir, cfg.qc_table), vendor)
    return qcops.configured_projection(spark, table, cfg.qc_columns)


def qc_exception_details(spark: SparkSession, tables_dir: str, vendor: str = "VESTRAL",
                         env: str = "prod") -> DataFrame:
    """Details section: distinct failed rows over the configured columns."""
    cfg = cfgops.load_config(tables.qc_report_conf(spark, tables_dir), vendor, env)
    qc = tables.read_table(spark, tables_dir, cfg.qc_table)
    cfgops.require_valid(spark, qc, cfg)
    return qcops.qc_exception_details(spark, qcops.vendor_rows(qc, vendor), cfg.qc_columns)


def qc_rule_counts(spark: SparkSession, tables_dir: str, vendor: str = "VESTRAL") -> DataFrame:
    """Counts section: one vendor's failed rows per rule number and text."""
    return qcops.qc_rule_counts(qcops.vendor_rows(tables.vendor_qc_rows(spark, tables_dir), vendor))


def rule_counts_all_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qcops.rule_counts_all_vendors(tables.vendor_qc_rows(spark, tables_dir))


def rule_counts_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qcops.rule_counts_by_batch(tables.vendor_qc_rows(spark, tables_dir))


def exception_rate_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qcops.exception_rate_by_batch(tables.vendor_qc_rows(spark, tables_dir))


def exception_counts_by_week_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qcops.exception_counts_by_week_label(tables.vendor_qc_rows(spark, tables_dir))


def rule_text_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qcops.rule_text_conflicts(tables.vendor_qc_rows(spark, tables_dir))


def patient_exception_top(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    return qcops.patient_exception_top(tables.vendor_qc_rows(spark, tables_dir), top_n)


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qcops.duplicate_records(tables.vendor_qc_rows(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str, limit_days: int = 7) -> DataFrame:
    return qcops.late_records(tables.vendor_qc_rows(spark, tables_dir), limit_days)


def case_patient_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qcops.case_patient_conflicts(tables.vendor_qc_rows(spark, tables_dir))


def week_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct service date with its Monday-based week label."""
    return qcops.service_week_labels(tables.vendor_qc_rows(spark, tables_dir))


def long_date_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ship date with its long English label."""
    from pyspark.sql import functions as F
    from vigilqc.functions.labels import long_date_label as label
    dates = (tables.vendor_qc_rows(spark, tables_dir)
             .where(F.col("ship_date").isNotNull()).select("ship_date").distinct())
    return dates.withColumn("label", label("ship_date"))


def qc_config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config problems found before any report runs."""
    return cfgops.config_problems(spark, tables.qc_report_conf(spark, tables_dir),
                                  tables.vendor_qc_rows(spark, tables_dir))


def batch_rerun_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rerun (02) changed in its batch's per-rule failure counts."""
    return qcops.batch_rerun_changes(tables.vendor_qc_rows(spark, tables_dir))


def vendor_batch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly Mondays with no batch between each vendor's first and last batch."""
    return qcops.vendor_batch_gaps(tables.vendor_qc_rows(spark, tables_dir))


def open_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The worklist: failures that each case still has in its latest batch."""
    return qcops.open_exceptions(tables.vendor_qc_rows(spark, tables_dir))
