"""Report configuration: lookup, naming and validation.

One config row exists per vendor and environment. It names the vendor's QC table, the
select list (Spark SQL expressions) for the details section, the report path template
(``{batch_id}`` is substituted), the outbound path, an optional base file name and the
three section (sheet) names. The config table is small metadata; it is read to the
driver as dataclasses, never the QC data itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilqc.operators.qc import configured_projection

DEFAULT_SHEET_3 = "Newly Flagged Cases"
DEFAULT_BASE_PREFIX = "PCD2_Exception_"

PROBLEM_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.StringType()),
    T.StructField("env", T.StringType()),
    T.StructField("problem", T.StringType()),
])


class ConfigError(ValueError):
    """A vendor has no usable report config."""


@dataclass(frozen=True)
class ReportConfig:
    vendor_id: str
    env: str
    qc_bucket: str
    qc_table: str
    qc_columns: str
    csv_file_path: str
    qc_outbound_path: str
    file_name: str | None
    sheet_1: str
    sheet_2: str
    sheet_3: str | None

    @classmethod
    def from_row(cls, row: Row) -> "ReportConfig":
        return cls(**{f: row[f] for f in cls.__dataclass_fields__})

    def sheet_names(self) -> dict[str, str]:
        return {"details": self.sheet_1, "counts": self.sheet_2,
                "newly_flagged": self.sheet_3 if self.sheet_3 is not None else DEFAULT_SHEET_3}

    def report_key(self, batch_id: str) -> str:
        return self.csv_file_path.replace("{batch_id}", str(batch_id))

    def report_path(self, batch_id: str) -> str:
        """Bucket-qualified report path: ``qc_bucket/csv_file_path`` with the batch."""
        return f"{self.qc_bucket}/{self.report_key(batch_id)}"

    def outbound_path(self, batch_id: str) -> str:
        """Bucket-qualified outbound path with the batch."""
        return f"{self.qc_bucket}/{self.qc_outbound_path.replace('{batch_id}', str(batch_id))}"

    def outbound_is_report(self, batch_id: str) -> bool:
        """True when the outbound path, after substitution, is the report itself."""
        return self.outbound_path(batch_id) == self.report_path(batch_id)

    def base_file_name(self) -> str:
        return self.file_name if self.file_name is not None else DEFAULT_BASE_PREFIX + self.vendor_id

    def default_report_path(self, batch_id: str) -> str:
        """The alternative naming: ``qc_bucket/qc_reports/{env}/{base}_{batch_id}``."""
        return f"{self.qc_bucket}/qc_reports/{self.env}/{self.base_file_name()}_{batch_id}"


def load_config(conf: DataFrame, vendor: str, env: str) -> ReportConfig:
    """The config row whose vendor and env equal the parameters exactly."""
    rows = conf.where((F.col("vendor_id") == F.lit(vendor)) & (F.col("env") == F.lit(env))).limit(1).collect()
    if not rows:
        raise ConfigError(f"no report config for vendor {vendor!r} in env {env!r}")
    return ReportConfig.from_row(rows[0])


def configs_for_env(conf: DataFrame, env: str) -> list[ReportConfig]:
    """Every vendor's config in ``env``, one per vendor."""
    rows = conf.where(F.col("env") == F.lit(env)).dropDuplicates(["vendor_id", "env"]).collect()
    return sorted((ReportConfig.from_row(r) for r in rows), key=lambda c: c.vendor_id)


def select_list_has_rule_no(spark: SparkSession, qc: DataFrame, select_list: str) -> bool:
    """Whether the select list analyses over ``qc`` and yields a ``qc_rule_no`` column.

    Only the plan is analysed; no data is read.
    """
    try:
        names = configured_projection(spark, qc, select_list).columns
    except Exception:
        return False
    return any(n.lower() == "qc_rule_no" for n in names)


def require_valid(spark: SparkSession, qc: DataFrame, cfg: ReportConfig) -> None:
    if not select_list_has_rule_no(spark, qc, cfg.qc_columns):
        raise ConfigError(
            f"select list of {cfg.vendor_id}/{cfg.env} lacks qc_rule_no: {cfg.qc_columns!r}")


def config_row_problems(spark: SparkSession, qc: DataFrame, cfg: ReportConfig) -> list[str]:
    problems = []
    if not select_list_has_rule_no(spark, qc, cfg.qc_columns):
        problems.append("no_rule_no")
    if "{batch_id}" not in cfg.csv_file_path:
        problems.append("no_batch_id")
    if cfg.qc_outbound_path == cfg.csv_file_path:
        problems.append("self_outbound")
    return problems


def config_problems(spark: SparkSession, conf: DataFrame, qc: DataFrame) -> DataFrame:
    """One row per config problem, plus 'no_config' for vendor ids without any config."""
    found = []
    for row in conf.dropDuplicates().collect():
        cfg = ReportConfig.from_row(row)
        found.extend((cfg.vendor_id, cfg.env, p) for p in config_row_problems(spark, qc, cfg))
    per_row = spark.createDataFrame(found, PROBLEM_SCHEMA)
    configured = conf.select("vendor_id").distinct()
    unconfigured = (qc.select("vendor_id").distinct()
                    .join(configured, "vendor_id", "left_anti")
                    .select("vendor_id", F.lit(None).cast("string").alias("env"),
                            F.lit("no_config").alias("problem")))
    return per_row.unionByName(unconfigured)
