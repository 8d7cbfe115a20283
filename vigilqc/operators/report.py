"""The QC exception report: three sections written under a per-batch path.

Sections (formerly workbook sheets) are ``details`` (distinct failed rows over the
configured columns, ordered by rule number), ``counts`` (failed rows per rule number
and text) and ``newly_flagged`` (cases in the latest run absent from the previous run).
Each is written as a CSV directory with a header row and no index column.

Every run writes to a folder of its own, ``<report path>/runs/<run>``, and then adds a
manifest that names it. A report is the complete run that began last, so reruns replace
it, runs at the same time don't disturb each other, and one that fails leaves the report
before it readable. Superseded folders stay until the storage's own retention removes them.

Paths are ``storage_root/<report path>`` where the report path starts with the
configured bucket; with a storage root of ``s3a:/`` that is ``s3a://bucket/key``.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilqc.operators.config import ReportConfig, require_valid
from vigilqc.operators.qc import qc_exception_details, qc_rule_counts, vendor_rows
from vigilqc.operators.runs import newly_flagged_cases
from vigilqc.session import path_exists

SECTIONS = ("details", "counts", "newly_flagged")
MANIFEST_DIR = "manifest"

# CSV dialect of the sections: doubled quotes, quoted line breaks, cells kept as they are.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("report_path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass
class ReportResult:
    """What a report run wrote: its sections, where, and where it was published."""
    vendor_id: str
    report_path: str
    run: str
    bucket: str
    outbound_path: str | None
    sections: list[tuple[str, str, int]] = field(default_factory=list)


def report_sections(spark: SparkSession, qc: DataFrame, history: DataFrame,
                    cfg: ReportConfig) -> dict[str, DataFrame]:
    """The three section DataFrames for the vendor named by ``cfg``."""
    require_valid(spark, qc, cfg)
    table = vendor_rows(qc, cfg.vendor_id)
    return {
        "details": qc_exception_details(spark, table, cfg.qc_columns),
        "counts": qc_rule_counts(table),
        "newly_flagged": newly_flagged_cases(history, cfg.vendor_id),
    }


def new_run() -> str:
    """A name for a run that begins now; names are in the order of their beginning."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _uri(storage_root: str, path: str) -> str:
    return f"{storage_root.rstrip('/')}/{path.lstrip('/')}"


def write_section(df: DataFrame, uri: str) -> int:
    """Write one section and return how many rows it holds.

    The count is observed while writing, so no second pass over the data is needed.
    """
    obs = Observation(f"section_rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**CSV_OPTIONS).csv(uri)
    return int(obs.get["rows"])


def _in_parallel(fn, items) -> list:
    """Submit the independent section writes as concurrent Spark jobs; keep item order."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(fn, items))


def read_section(spark: SparkSession, uri: str) -> DataFrame:
    """Read a written section back, every column as text."""
    return spark.read.options(**CSV_OPTIONS).csv(uri)


def _write_run(spark: SparkSession, sections: dict[str, DataFrame], sheet_names: dict[str, str],
               storage_root: str, path: str, run: str) -> list[tuple[str, str, int]]:
    """Write the sections to the run's own folder, then the manifest that completes it."""
    counts = _in_parallel(lambda name: write_section(
        sections[name], _uri(storage_root, f"{path}/runs/{run}/{name}")), SECTIONS)
    written = [(name, sheet_names[name], n) for name, n in zip(SECTIONS, counts)]
    manifest = spark.createDataFrame([(run, n, s, path, c) for n, s, c in written], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.json(_uri(storage_root, f"{path}/{MANIFEST_DIR}/{run}"))
    return written


def write_report(spark: SparkSession, sections: dict[str, DataFrame], cfg: ReportConfig,
                 storage_root: str, report_path: str, run: str | None = None) -> list[tuple[str, str, int]]:
    """Write the three sections as a run of the report; readers see it once it is complete."""
    return _write_run(spark, sections, cfg.sheet_names(), storage_root, report_path, run or new_run())


def _by_rule(section: DataFrame) -> DataFrame:
    """A section read back from several files, in the order of its rule numbers again."""
    if "qc_rule_no" not in section.columns:
        return section
    return section.orderBy(F.col("qc_rule_no").cast("int").asc_nulls_first())


def read_manifest(spark: SparkSession, storage_root: str, report_path: str, run: str | None = None) -> list[Row]:
    """The sections of the latest complete run, or of ``run``; empty when there is none."""
    pattern = _uri(storage_root, f"{report_path}/{MANIFEST_DIR}/{run or '*'}/part-*")
    if not path_exists(spark, pattern):
        return []
    rows = spark.read.schema(MANIFEST_SCHEMA).json(pattern).collect()
    latest = max((r.run for r in rows), default=None)
    return [r for r in rows if r.run == latest]


def read_report(spark: SparkSession, storage_root: str, report_path: str, run: str | None = None) -> dict[str, DataFrame]:
    """The sections of a complete report by name, every column as text."""
    return {r.section: read_section(spark, _uri(storage_root, f"{report_path}/runs/{r.run}/{r.section}"))
            for r in read_manifest(spark, storage_root, report_path, run)}


def publish_report(spark: SparkSession, storage_root: str, report_path: str, outbound_path: str,
                   copy: bool, run: str | None = None) -> list[tuple[str, int]] | None:
    """Copy a complete report (``run``, or the latest) to ``outbound_path``, replacing an older copy.

    Returns (section, rows written to the outbound location), or None when no run is
    complete. With ``copy=False`` (outbound is the report itself) nothing is written and the
    manifest's counts are returned. A copy of a run never hides that of a later run.
    """
    manifest = read_manifest(spark, storage_root, report_path, run)
    if not manifest:
        return None
    if not copy:
        return [(r.section, r.row_count) for r in manifest]
    sections = {n: _by_rule(df) for n, df in read_report(spark, storage_root, report_path, manifest[0].run).items()}
    written = _write_run(spark, sections, {r.section: r.sheet_name for r in manifest}, storage_root, outbound_path,
                         f"{manifest[0].run}.{new_run()}")
    return [(name, count) for name, _, count in written]


def run_report(spark: SparkSession, qc: DataFrame, history: DataFrame, cfg: ReportConfig,
               batch_id: str, storage_root: str, default_paths: bool = False,
               publish: bool = True, run: str | None = None) -> ReportResult:
    """Build, write and publish one vendor's report for one batch.

    ``default_paths`` switches to ``qc_reports/{env}/{base}_{batch_id}`` with no separate
    outbound copy. The result names the outbound path and the bucket actually written.
    """
    run = run or new_run()
    sections = report_sections(spark, qc, history, cfg)
    report_path = cfg.default_report_path(batch_id) if default_paths else cfg.report_path(batch_id)
    written = write_report(spark, sections, cfg, storage_root, report_path, run)
    outbound = report_path if default_paths else None
    if publish and not default_paths:
        outbound = cfg.outbound_path(batch_id)
        publish_report(spark, storage_root, report_path, outbound, not cfg.outbound_is_report(batch_id), run)
    return ReportResult(cfg.vendor_id, report_path, run, cfg.qc_bucket, outbound, written)


def _report_sql(vendor: str, sheets: tuple[str, str, str], path: str, select_list: str) -> str:
    from vigilqc.operators.runs import NEWLY_FLAGGED_ALL_VENDORS_SQL
    return f"""
SELECT 'details' AS section, '{sheets[0]}' AS sheet_name, '{path}' AS report_path,
       (SELECT count(*) FROM (SELECT DISTINCT {select_list} FROM vendor_qc_rows
                              WHERE vendor_id = '{vendor}' AND qc_rule_no <> 0)) AS row_count
UNION ALL
SELECT 'counts', '{sheets[1]}', '{path}',
       (SELECT count(*) FROM (SELECT DISTINCT qc_rule_no, qc_rule FROM vendor_qc_rows
                              WHERE vendor_id = '{vendor}' AND qc_rule_no <> 0))
UNION ALL
SELECT 'newly_flagged', '{sheets[2]}', '{path}',
       (SELECT count(*) FROM ({NEWLY_FLAGGED_ALL_VENDORS_SQL}) WHERE vendor_id = '{vendor}')
"""


_KORIMED_COLUMNS = ("patient_id, case_id, qc_rule_no, qc_rule, drug_code, ship_date, case_status, "
                    "upper(trim(drug_code, ' ')), prescriber.ref")

# Expected results as DuckDB SQL for the report jobs with their default parameters: the KORIMED
# report in prod under its configured path, and in qa under the default naming.
QC_REPORT_RUN_SQL = _report_sql(
    "KORIMED", ("Korimed Exceptions", "Rule Counts", "New Cases vs Prior Run"),
    "qc-reports-prod.example.invalid/reports/prod/korimed/qc_korimed_2025122901", _KORIMED_COLUMNS)

QC_REPORT_DEFAULT_PATHS_SQL = _report_sql(
    "KORIMED", ("Korimed Exceptions", "Rule Counts", "New Cases vs Prior Run"),
    "qc-reports-qa.example.invalid/qc_reports/qa/PCD2_Exception_KORIMED_2025122901", _KORIMED_COLUMNS)


SECTION_COLUMNS = ["patient_id", "case_id", "qc_rule_no", "qc_rule", "drug_code", "ship_date", "case_status"]


def section_diff(details: DataFrame, from_batch: str, to_batch: str) -> DataFrame:
    """Rows that only one of two batches' details sections has, per vendor: 'added' or 'removed'.

    Repeated rows count once and NULLs equal each other. A failure whose status changed is
    a removed and an added row.
    """
    batch = F.col("batch_id")
    sides = (details.where(batch.isin(from_batch, to_batch)).groupBy("vendor_id", *SECTION_COLUMNS)
             .agg(F.max(batch == from_batch).alias("before"), F.max(batch == to_batch).alias("after")))
    return sides.where(F.col("before") != F.col("after")).select(
        "vendor_id", F.when(F.col("after"), "added").otherwise("removed").alias("change"), *SECTION_COLUMNS)


REPORT_SECTION_DIFF_SQL = """
WITH s AS (SELECT DISTINCT batch_id, vendor_id, patient_id, case_id, qc_rule_no, qc_rule, drug_code, ship_date,
                  case_status FROM report_details_archive),
a AS (SELECT * EXCLUDE (batch_id) FROM s WHERE batch_id = '2025122201'),
b AS (SELECT * EXCLUDE (batch_id) FROM s WHERE batch_id = '2025122901')
SELECT vendor_id, 'added' AS change, * EXCLUDE (vendor_id) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
UNION ALL
SELECT vendor_id, 'removed', * EXCLUDE (vendor_id) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""
