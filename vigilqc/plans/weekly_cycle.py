"""The weekly run of every vendor, from the batch's flagged cases to the count histories.

Per vendor, in this order: its failed cases of the batch become the newest run in the flagged
case history, the report is built over that history and published, and its rule counts are
added to three histories. Each step writes to a place named after its vendor and batch, so a
cycle that stopped can be started again: finished vendors are skipped, and an unfinished one
writes over what it wrote before.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.functions.timefmt import ntz_literal
from vigilqc.operators import config as cfgops
from vigilqc.operators import history as hist
from vigilqc.operators import qc as qcops
from vigilqc.operators import report as rep
from vigilqc.plans.report_jobs import each_vendor
from vigilqc.session import ensure_checkpoint_dir, path_exists, storage_root

RESULT = "vendor_id string, snapshot_rows long, details_rows long, counts_rows long, newly_flagged_rows long"


class CycleError(RuntimeError):
    """Some vendors' cycles failed; the others are complete."""


def run_vendor(spark: SparkSession, qc: DataFrame, cfg: cfgops.ReportConfig, store: str,
               batch_id: str, run_time: _dt.datetime, as_of: _dt.date) -> None:
    """One vendor's cycle; its last write says that it is complete."""
    ensure_checkpoint_dir(spark)
    vendor, flagged = cfg.vendor_id, f"{store}/flagged_case_hist"
    table = qcops.vendor_rows(qc, vendor)
    hist.write_flagged_snapshot(flagged, hist.flagged_snapshot(table, batch_id, run_time), vendor, run_time)
    history = hist.read_partitioned(spark, flagged, hist.FLAGGED_HISTORY_SCHEMA)
    snapshot_rows = history.where((F.col("vendor_id") == vendor) & (F.col("process_datetime") == ntz_literal(run_time))).count()

    sections, run, path = rep.report_sections(spark, qc, history, cfg), rep.new_run(), cfg.report_path(batch_id)
    counts = sections["counts"] = sections["counts"].checkpoint()
    rows = {name: n for name, _, n in rep.write_report(spark, sections, cfg, storage_root(spark), path, run)}
    rep.publish_report(spark, storage_root(spark), path, cfg.outbound_path(batch_id), not cfg.outbound_is_report(batch_id), run)

    load = f"{vendor} {batch_id}"
    hist.append_once(hist.batch_count_rows(counts, batch_id, vendor), f"{store}/rule_count_hist", load)
    hist.append_once(hist.weekly_count_rows(counts, vendor, as_of), f"{store}/weekly_exception_hist", load)
    hist.append_once(hist.week_label_rows(counts, batch_id, vendor, as_of), f"{store}/rule_week_hist", load)
    done = (vendor, snapshot_rows, rows["details"], rows["counts"], rows["newly_flagged"])
    hist.append_once(spark.createDataFrame([done], RESULT).coalesce(1), f"{store}/finished/{cfg.env}/{batch_id}", load)


def weekly_cycle(spark: SparkSession, table: Callable[[str], DataFrame], conf: DataFrame, store: str, env: str,
                 batch_id: str, run_time: _dt.datetime, as_of: _dt.date) -> DataFrame:
    """Run the cycle for every vendor configured in ``env``; one row per vendor with what it wrote.

    ``store`` holds the histories; ``table`` gives the QC table of a name. Every config is checked
    first, and a vendor whose select list has no ``qc_rule_no`` changes nothing. If a vendor
    fails, the others still complete and the job then names those that failed.
    """
    valid = [c for c in cfgops.configs_for_env(conf, env) if cfgops.select_list_has_rule_no(spark, table(c.qc_table), c.qc_columns)]
    finished = f"{store}/finished/{env}/{batch_id}"

    def results() -> DataFrame:
        written = path_exists(spark, f"{finished}/load=*/part-*")
        return spark.read.schema(RESULT).parquet(finished).select("vendor_id", "snapshot_rows", "details_rows", "counts_rows", "newly_flagged_rows") \
            if written else spark.createDataFrame([], RESULT)

    done = {r.vendor_id for r in results().collect()}

    def attempt(cfg: cfgops.ReportConfig) -> tuple[str, Exception] | None:
        try:
            run_vendor(spark, table(cfg.qc_table), cfg, store, batch_id, run_time, as_of)
        except Exception as error:
            return cfg.vendor_id, error

    failed = [f for f in each_vendor(attempt, [c for c in valid if c.vendor_id not in done]) if f]
    if failed:
        raise CycleError(f"failed vendors: {', '.join(v for v, _ in failed)}") from failed[0][1]
    return results()
