"""Report config from JSON files.

A file holds ``conf_json.qc_details``: the bucket, up to three section names, and each vendor's
settings under names that begin with its lower-case id. A section name is one string, or a map
from vendor to name.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.operators.config import DEFAULT_BASE_PREFIX, DEFAULT_SHEET_3, ConfigError, ReportConfig

CONFIG = ", ".join(f"{name} string" for name in ReportConfig.__dataclass_fields__)


def config_from_json(text: str, vendor: str, env: str) -> ReportConfig:
    """One vendor's config in one environment; a missing entry is a ConfigError that names it."""
    prefix = vendor.lower() + "_"

    def entry(found: dict, name: str):
        if not isinstance(found, dict) or found.get(name) is None:
            raise ConfigError(f"report config of {vendor}/{env} lacks {name!r}")
        return found[name]

    def section(name: str) -> str:
        value = entry(details, name)
        return entry(value, vendor) if isinstance(value, dict) else value

    details = entry(entry(json.loads(text), "conf_json"), "qc_details")
    paths = entry(entry(details, prefix + "qc_details"), env)
    return ReportConfig(
        vendor_id=vendor, env=env, qc_bucket=entry(details, "qc_bucket"), qc_table=entry(details, prefix + "qc_table"),
        qc_columns=entry(details, prefix + "qc_columns"), csv_file_path=entry(paths, "csv_file_path"),
        qc_outbound_path=entry(paths, "qc_outbound_path"), file_name=details.get(prefix + "file_name", DEFAULT_BASE_PREFIX + vendor),
        sheet_1=section("sheet_1"), sheet_2=section("sheet_2"), sheet_3=section("sheet_3") if "sheet_3" in details else DEFAULT_SHEET_3)


def read_configs(spark: SparkSession, wanted: Iterable[tuple[str, str, str]]) -> DataFrame:
    """The config that each (path, vendor, env) names, in the form the report jobs take."""
    def read(path: str) -> str:
        return spark.read.text(path, wholetext=True).select(F.col("value")).first()[0]

    configs = [config_from_json(read(path), vendor, env) for path, vendor, env in wanted]
    return spark.createDataFrame([tuple(vars(c).values()) for c in configs], CONFIG)
