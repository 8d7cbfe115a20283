"""Report jobs: build, write and publish QC exception reports.

Reports are written under the session's storage root (``spark.vigilqc.storageRoot``);
with a root of ``s3a:/`` a report path ``bucket/key`` lands at ``s3a://bucket/key``.
Each job returns one row per written section.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vigilqc.operators import config as cfgops
from vigilqc.operators import report as rep
from vigilqc.session import storage_root
from vigilqc.sources import tables

SECTION_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("report_path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

VENDOR_SECTION_SCHEMA = T.StructType([T.StructField("vendor_id", T.StringType())] + SECTION_SCHEMA.fields)

PUBLISH_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("outbound_path", T.StringType()),
    T.StructField("copied", T.BooleanType()),
    T.StructField("row_count", T.LongType()),
])


def build_report(spark: SparkSession, tables_dir: str, cfg: cfgops.ReportConfig, batch_id: str,
                 default_paths: bool = False, publish: bool = True) -> rep.ReportResult:
    return rep.run_report(spark, tables.read_table(spark, tables_dir, cfg.qc_table),
                          tables.flagged_case_hist(spark, tables_dir), cfg, batch_id, storage_root(spark),
                          default_paths=default_paths, publish=publish)


def _section_rows(result: rep.ReportResult) -> list[tuple]:
    return [(name, sheet, result.report_path, count) for name, sheet, count in result.sections]


def qc_report_run(spark: SparkSession, tables_dir: str, vendor: str = "KORIMED", env: str = "prod",
                  batch_id: str = "2025122901") -> DataFrame:
    """One vendor's report for a batch, published to its outbound path."""
    cfg = cfgops.load_config(tables.qc_report_conf(spark, tables_dir), vendor, env)
    result = build_report(spark, tables_dir, cfg, batch_id)
    return spark.createDataFrame(_section_rows(result), SECTION_SCHEMA)


def qc_report_default_paths(spark: SparkSession, tables_dir: str, vendor: str = "KORIMED",
                            env: str = "qa", batch_id: str = "2025122901") -> DataFrame:
    """The same report under ``qc_reports/{env}/{base}_{batch_id}``, without an outbound copy."""
    cfg = cfgops.load_config(tables.qc_report_conf(spark, tables_dir), vendor, env)
    result = build_report(spark, tables_dir, cfg, batch_id, default_paths=True)
    return spark.createDataFrame(_section_rows(result), SECTION_SCHEMA)


def reports_of(spark: SparkSession, configs: list[cfgops.ReportConfig], table: Callable[[str], DataFrame],
               history: DataFrame, batch_id: str, publish: bool = True, run: str | None = None) -> list[rep.ReportResult]:
    """A report for each config, over the QC table that ``table`` gives for its name.

    Every config is checked before any report is written; invalid ones are skipped.
    """
    valid = [c for c in configs if cfgops.select_list_has_rule_no(spark, table(c.qc_table), c.qc_columns)]
    return each_vendor(lambda cfg: rep.run_report(spark, table(cfg.qc_table), history, cfg, batch_id, storage_root(spark),
                                                  publish=publish, run=run), valid)


def run_all_vendors(spark: SparkSession, tables_dir: str, env: str, batch_id: str,
                    publish: bool = True) -> list[rep.ReportResult]:
    """Reports for every vendor configured in ``env``."""
    configs = cfgops.configs_for_env(tables.qc_report_conf(spark, tables_dir), env)
    return reports_of(spark, configs, lambda name: tables.read_table(spark, tables_dir, name),
                      tables.flagged_case_hist(spark, tables_dir), batch_id, publish)


def each_vendor(fn, configs: list, parallel: int = 4) -> list:
    """Run ``fn`` for every vendor config; vendors' Spark jobs are submitted concurrently.

    Each vendor's report is a handful of small jobs, so submitting several vendors at
    once keeps the cluster busy; results keep the order of ``configs``.
    """
    from concurrent.futures import ThreadPoolExecutor
    if len(configs) <= 1:
        return [fn(c) for c in configs]
    with ThreadPoolExecutor(max_workers=min(parallel, len(configs))) as pool:
        return list(pool.map(fn, configs))


def qc_report_all_vendors(spark: SparkSession, tables_dir: str, env: str = "dev",
                          batch_id: str = "2025122901") -> DataFrame:
    """Reports for every vendor configured in one environment, in one job."""
    rows = [(r.vendor_id,) + s for r in run_all_vendors(spark, tables_dir, env, batch_id)
            for s in _section_rows(r)]
    return spark.createDataFrame(rows, VENDOR_SECTION_SCHEMA)


def publish_all(spark: SparkSession, tables_dir: str, env: str, batch_id: str) -> list[tuple]:
    """Publish every complete report of ``env``/``batch_id`` to its outbound path."""
    conf = tables.qc_report_conf(spark, tables_dir)
    root = storage_root(spark)

    def publish(cfg):
        copy = not cfg.outbound_is_report(batch_id)
        report_path = cfg.report_path(batch_id)
        outbound = cfg.outbound_path(batch_id)
        published = rep.publish_report(spark, root, report_path, outbound, copy) or []
        return [(cfg.vendor_id, name, outbound, copy, count) for name, count in published]

    return [row for rows in each_vendor(publish, cfgops.configs_for_env(conf, env)) for row in rows]


def qc_report_outbound_publish(spark: SparkSession, tables_dir: str, env: str = "dev",
                               batch_id: str = "2025122901") -> DataFrame:
    """Publish the environment's finished reports; a report without its manifest is skipped."""
    run_all_vendors(spark, tables_dir, env, batch_id, publish=False)
    return spark.createDataFrame(publish_all(spark, tables_dir, env, batch_id), PUBLISH_SCHEMA)


def report_section_diff(spark: SparkSession, tables_dir: str, from_batch: str = "2025122201",
                        to_batch: str = "2025122901") -> DataFrame:
    """What changed in each vendor's delivered details section between two batches' reports."""
    return rep.section_diff(tables.read_table(spark, tables_dir, "report_details_archive"), from_batch, to_batch)
