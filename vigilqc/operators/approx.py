"""Cheap summaries for every batch: sketches where exact answers would cost a full shuffle.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``, lg K = 14): small
groups are kept as coupon lists, which count almost exactly, and large ones have about
0.8% relative standard error, so an estimate stays well inside 5% of the truth. The
sketches are mergeable, so they can also be stored per batch and unioned later.
Quantiles use
``percentile_approx`` (a mergeable quantile summary) whose answers are values of the
group. Both combine partial sketches map-side, so a hot vendor or patient costs one
sketch per task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilqc.operators.qc import failed_records

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in a group (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)),
                      F.lit(0)).cast("double")


def approx_distinct_patients_by_rule(qc: DataFrame) -> DataFrame:
    return (failed_records(qc).groupBy("vendor_id", "qc_rule_no")
            .agg(distinct_estimate("patient_id").alias("patients_est")))


def approx_distinct_cases_by_vendor_batch(qc: DataFrame) -> DataFrame:
    return (qc.groupBy("vendor_id", "batch_id")
            .agg(distinct_estimate("case_id").alias("cases_est")))


def approx_dispense_qty_quantiles(qc: DataFrame) -> DataFrame:
    q = F.percentile_approx("dispense_qty", [0.5, 0.95], QUANTILE_ACCURACY)
    return (failed_records(qc).where(F.col("dispense_qty").isNotNull())
            .groupBy("vendor_id", "qc_rule_no").agg(q.alias("q"))
            .select("vendor_id", "qc_rule_no", F.col("q")[0].alias("qty_p50"),
                    F.col("q")[1].alias("qty_p95")))


def top_patients(qc: DataFrame, share: float = 0.01) -> DataFrame:
    """Patients holding at least ``share`` of their vendor's failed rows.

    Counts per (vendor, patient) are combined map-side and compared with the vendor's
    total, so the answer is exact: every heavy hitter is listed with its true count.
    """
    failed = failed_records(qc).where(F.col("patient_id").isNotNull())
    per_patient = failed.groupBy("vendor_id", "patient_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_patient.groupBy("vendor_id").agg(F.sum("n").alias("total"))
    return (per_patient.join(totals, "vendor_id")
            .where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("vendor_id", "patient_id", F.col("n").cast("double").alias("failed_rows_est")))
