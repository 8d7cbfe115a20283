"""Flagging batches whose mix of rule failures departs from the vendor's own history.

A batch's failures vary with its size, so rules are compared by their share of the
batch's failures. The baseline for a vendor's rule at batch B is the count history
strictly before B: mean and sample variance of the rule's share over the batches that
have it (rule texts added up; a rerun that repeats a batch exactly counts once, and a
batch whose reruns disagree keeps its highest count per text). The observed share comes
from the batch's failed rows in the QC table, and a share of few rows is uncertain: its
sampling variance is added to the history's. A batch is anomalous when at least
``min_batches`` earlier batches exist and the share lies more than ``z_limit`` standard
deviations from the mean, and the count lies more than one row from the expected one.
Running sums over a window ordered by batch give every batch its trailing baseline
without pairing batches with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilqc.operators.qc import rule_counts


def history_totals(history: DataFrame) -> DataFrame:
    per_text = (history.groupBy("vendor_name", "batch_id", "qc_rule_no", "qc_rule")
                .agg(F.max("count").alias("count")))
    return (per_text.groupBy(F.col("vendor_name").alias("vendor_id"), "batch_id", "qc_rule_no")
            .agg(F.sum("count").alias("total")))


def observed_totals(qc: DataFrame) -> DataFrame:
    return (rule_counts(qc, "vendor_id", "batch_id")
            .groupBy("vendor_id", "batch_id", "qc_rule_no")
            .agg(F.sum("record_count").alias("record_count")))


def _with_share(totals: DataFrame, count: str) -> DataFrame:
    batch = Window.partitionBy("vendor_id", "batch_id")
    return totals.withColumn("batch_count", F.sum(count).over(batch)).withColumn(
        "share", F.col(count) / F.col("batch_count"))


def rule_count_anomalies(history: DataFrame, qc: DataFrame, z_limit: float = 4.0,
                         min_batches: int = 4) -> DataFrame:
    hist = _with_share(history_totals(history), "total").select(
        "vendor_id", "batch_id", "qc_rule_no", F.col("share").alias("h"))
    obs = _with_share(observed_totals(qc), "record_count")
    both = hist.unionByName(obs, allowMissingColumns=True).withColumn("batch_key", F.col("batch_id").try_cast("long"))
    earlier = (Window.partitionBy("vendor_id", "qc_rule_no").orderBy("batch_key")
               .rangeBetween(Window.unboundedPreceding, -1))
    mean, n = F.col("hist_mean_share"), F.col("hist_batches")
    stats = (both.withColumn("hist_batches", F.count("h").over(earlier))
             .withColumn("hist_mean_share", F.avg("h").over(earlier))
             .withColumn("hist_stddev_share", F.stddev_samp("h").over(earlier))
             .where(F.col("record_count").isNotNull()))
    spread = F.sqrt(F.pow("hist_stddev_share", F.lit(2)) + mean * (1 - mean) / F.col("batch_count"))
    far = F.abs(F.col("record_count") - mean * F.col("batch_count")) > 1
    return (stats.withColumn("z_score", F.when(spread > 0, (F.col("share") - mean) / spread))
            .select("vendor_id", "batch_id", "qc_rule_no", "record_count", "share", "hist_batches",
                    "hist_mean_share", "hist_stddev_share", "z_score",
                    F.coalesce((n >= min_batches) & far & (F.coalesce(F.abs("z_score"), F.lit(float("inf"))) > z_limit),
                               F.lit(False)).alias("is_anomaly")))
