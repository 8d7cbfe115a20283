"""Operators over rule-tagged QC records.

Rows arrive already tagged by each vendor's QC rules: ``qc_rule_no`` 0 means passed,
any other number (negative ones included) is a failure, NULL means the row was not
rated. Nothing here evaluates rules; the operators filter, project, count and profile
what the vendors sent.

All grouping is exact on the values as sent: dirty vendor ids, rule texts that differ
only in case, trailing space or apostrophe form, and NULL texts each form their own
group. Aggregations are plain ``groupBy`` so Spark combines map-side before the
shuffle; a hot vendor or placeholder patient only adds one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilqc.functions.labels import batch_date, week_label


def is_failed(rule_no: Column | str = "qc_rule_no") -> Column:
    """True for a failed rule number: not NULL and not 0."""
    c = F.col(rule_no) if isinstance(rule_no, str) else rule_no
    return c.isNotNull() & (c != 0)


def failed_records(qc: DataFrame) -> DataFrame:
    """Rows that failed a rule; NULL and 0 rule numbers are dropped."""
    return qc.where(is_failed())


def vendor_rows(qc: DataFrame, vendor: str) -> DataFrame:
    """The vendor's table: rows whose ``vendor_id`` equals ``vendor`` exactly."""
    return qc.where(F.col("vendor_id") == F.lit(vendor))


def configured_projection(spark: SparkSession, df: DataFrame, select_list: str) -> DataFrame:
    """Apply a configured select list, written as Spark SQL expressions, to ``df``.

    The list is handed to the SQL parser whole, so expressions containing commas
    (function calls, CASE) stay intact. Braces are escaped because ``spark.sql``
    formats its string with the DataFrame argument.
    """
    escaped = select_list.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"SELECT {escaped} FROM {{source}}", source=df)


def order_by_rule(df: DataFrame) -> DataFrame:
    """Sort ascending by rule number; order within a number is unspecified.

    There are only a dozen rule numbers, so a hash of the whole row breaks ties: the
    range partitioning behind the sort then splits one rule's rows over many tasks
    instead of sending each number to a single task.
    """
    spread = F.xxhash64(*["`" + c.replace("`", "``") + "`" for c in df.columns])
    return df.orderBy(F.col("qc_rule_no").asc_nulls_first(), spread)


def qc_exception_details(spark: SparkSession, vendor_table: DataFrame,
                         select_list: str) -> DataFrame:
    """Distinct failed rows over the configured columns, ordered by rule number.

    The failure filter applies to the table's own ``qc_rule_no`` before projection;
    duplicates are removed after projection, with NULLs equal to each other.
    """
    projected = configured_projection(spark, failed_records(vendor_table), select_list)
    return order_by_rule(projected.distinct())


def open_exceptions(qc: DataFrame) -> DataFrame:
    """The rules each case still fails in its latest batch, and since which batch it has failed them.

    A later batch in which a case only passes, or isn't rated, closes its exceptions. Rows
    without a case can't be followed and are left out.
    """
    per_rule = (qc.where(F.col("case_id").isNotNull()).groupBy("vendor_id", "case_id", "qc_rule_no")
                .agg(F.max("batch_id").alias("last_batch_id"), F.min("batch_id").alias("first_batch_id")))
    latest = F.max("last_batch_id").over(Window.partitionBy("vendor_id", "case_id"))
    return (per_rule.withColumn("latest", latest).where(is_failed() & (F.col("last_batch_id") == F.col("latest")))
            .select("vendor_id", "case_id", "qc_rule_no", "last_batch_id", "first_batch_id"))


OPEN_EXCEPTIONS_SQL = """
WITH cases AS (SELECT vendor_id, case_id, max(batch_id) AS last FROM vendor_qc_rows
               WHERE case_id IS NOT NULL GROUP BY vendor_id, case_id)
SELECT q.vendor_id, q.case_id, q.qc_rule_no, c.last AS last_batch_id, min(q.batch_id) AS first_batch_id
FROM vendor_qc_rows q JOIN cases c ON q.vendor_id IS NOT DISTINCT FROM c.vendor_id AND q.case_id = c.case_id
WHERE q.qc_rule_no <> 0
GROUP BY q.vendor_id, q.case_id, q.qc_rule_no, c.last HAVING max(q.batch_id) = c.last
"""


def rule_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Failed rows counted per ``keys`` + rule number + rule text (repeats included)."""
    return (failed_records(df)
            .groupBy(*keys, "qc_rule_no", "qc_rule")
            .agg(F.count(F.lit(1)).alias("record_count")))


def qc_rule_counts(vendor_table: DataFrame) -> DataFrame:
    """Counts section: failed rows per rule number and text, ordered by number."""
    return order_by_rule(rule_counts(vendor_table))


def rule_counts_all_vendors(qc: DataFrame) -> DataFrame:
    return rule_counts(qc, "vendor_id")


def rule_counts_by_batch(qc: DataFrame) -> DataFrame:
    return rule_counts(qc, "vendor_id", "batch_id")


def exception_rate_by_batch(qc: DataFrame) -> DataFrame:
    """Arrived, failed and unrated rows per vendor and batch, with the failing share."""
    agg = (qc.groupBy("vendor_id", "batch_id")
           .agg(F.count(F.lit(1)).alias("total_rows"),
                F.count_if(is_failed()).alias("failed_rows"),
                F.count_if(F.col("qc_rule_no").isNull()).alias("unrated_rows")))
    return agg.withColumn(
        "failed_share", F.col("failed_rows").cast("double") / F.col("total_rows").cast("double"))


def exception_counts_by_week_label(qc: DataFrame) -> DataFrame:
    """Failed rows and distinct cases per vendor, service-week label and rule number."""
    failed = failed_records(qc).select(
        "vendor_id", "qc_rule_no", "case_id",
        week_label(F.to_date("event_ts")).alias("week_label"))
    return (failed.groupBy("vendor_id", "week_label", "qc_rule_no")
            .agg(F.count(F.lit(1)).alias("failed_rows"),
                 F.count_distinct("case_id").alias("distinct_cases")))


def rule_text_conflicts(qc: DataFrame) -> DataFrame:
    """Rule numbers that arrive with two or more distinct texts.

    Texts are first reduced to distinct (number, text) pairs with their row counts,
    so the per-number list only ever holds distinct texts.
    """
    pairs = (qc.where(F.col("qc_rule_no").isNotNull() & F.col("qc_rule").isNotNull())
             .groupBy("qc_rule_no", "qc_rule")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("qc_rule_no")
            .agg(F.array_sort(F.collect_list("qc_rule")).alias("texts"),
                 F.sum("n").alias("n_rows"))
            .where(F.size("texts") >= 2))


def patient_exception_top(qc: DataFrame, top_n: int = 10) -> DataFrame:
    """Each vendor's ``top_n`` patients by failed rows (ties by patient id)."""
    per_patient = (failed_records(qc).where(F.col("patient_id").isNotNull())
                   .groupBy("vendor_id", "patient_id")
                   .agg(F.count(F.lit(1)).alias("failed_rows")))
    w = Window.partitionBy("vendor_id").orderBy(F.desc("failed_rows"), F.asc("patient_id"))
    return (per_patient.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n)
            .select("vendor_id", F.col("rank").cast("int").alias("rank"),
                    "patient_id", "failed_rows"))


def duplicate_records(qc: DataFrame) -> DataFrame:
    """Record ids sent more than once, with the number of copies.

    Copies of a record are equal in every column, so grouping by the id together with
    its vendor and batch is grouping by the id, and keeps a hash aggregate (no string
    aggregation buffers).
    """
    return (qc.groupBy("record_id", "vendor_id", "batch_id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def late_records(qc: DataFrame, limit_days: int = 7) -> DataFrame:
    """Distinct records whose batch date is more than ``limit_days`` after the service date."""
    dated = qc.where(F.col("event_ts").isNotNull()).select(
        "record_id", "vendor_id", "batch_id",
        F.to_date("event_ts").alias("event_date"),
        batch_date("batch_id").alias("batch_date"))
    late = dated.withColumn("lateness_days",
                            F.datediff("batch_date", "event_date").cast("int"))
    late = late.where(F.col("lateness_days") > F.lit(limit_days))
    # copies of a record are equal in every column: one row per distinct record
    return late.select("record_id", "vendor_id", "batch_id", "event_date", "lateness_days").distinct()


def case_patient_conflicts(qc: DataFrame) -> DataFrame:
    """Case ids seen under two or more distinct patients."""
    pairs = (qc.where(F.col("case_id").isNotNull() & F.col("patient_id").isNotNull())
             .groupBy("case_id", "patient_id")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("case_id")
            .agg(F.array_sort(F.collect_list("patient_id")).alias("patient_ids"),
                 F.sum("n").alias("n_rows"))
            .where(F.size("patient_ids") >= 2))


def service_week_labels(qc: DataFrame) -> DataFrame:
    """One row per distinct service date with its Monday-based week label."""
    dates = qc.where(F.col("event_ts").isNotNull()).select(
        F.to_date("event_ts").alias("event_date")).distinct()
    return dates.withColumn("week_label", week_label(F.col("event_date")))


def rule_week_history_rows(qc: DataFrame) -> DataFrame:
    """Rule-week history for every vendor and batch, labelled by each batch's own date."""
    counts = rule_counts_by_batch(qc)
    return counts.select(
        "batch_id", F.col("vendor_id").alias("source_name"), "qc_rule_no", "qc_rule",
        "record_count", week_label(batch_date("batch_id")).alias("week_label"))


# Expected results as DuckDB SQL (tables registered as views under their names): what
# the QC jobs return with their default parameters; tests compare the jobs with it.

FAILED_RECORDS_SQL = """
SELECT * FROM vendor_qc_rows WHERE qc_rule_no IS NOT NULL AND qc_rule_no <> 0
"""

VENDOR_ROUTED_SCAN_SQL = """
SELECT * FROM vendor_qc_rows WHERE vendor_id = 'KORIMED'
"""

CONFIGURED_PROJECTION_SQL = """
SELECT patient_id, case_id, qc_rule_no, qc_rule, drug_code, ship_date, case_status,
       upper(trim(drug_code, ' ')) AS drug_code_norm, prescriber.ref AS prescriber_ref
FROM vendor_qc_rows WHERE vendor_id = 'KORIMED'
"""

QC_EXCEPTION_DETAILS_SQL = """
SELECT DISTINCT patient_id, case_id, qc_rule_no, qc_rule, drug_code, ship_date,
       case_status, payer_name, dispense_qty
FROM vendor_qc_rows
WHERE vendor_id = 'VESTRAL' AND qc_rule_no <> 0
ORDER BY qc_rule_no
"""

QC_RULE_COUNTS_SQL = """
SELECT qc_rule_no, qc_rule, count(*) AS record_count
FROM vendor_qc_rows WHERE vendor_id = 'VESTRAL' AND qc_rule_no <> 0
GROUP BY qc_rule_no, qc_rule ORDER BY qc_rule_no
"""

RULE_COUNTS_ALL_VENDORS_SQL = """
SELECT vendor_id, qc_rule_no, qc_rule, count(*) AS record_count
FROM vendor_qc_rows WHERE qc_rule_no <> 0 GROUP BY vendor_id, qc_rule_no, qc_rule
"""

RULE_COUNTS_BY_BATCH_SQL = """
SELECT vendor_id, batch_id, qc_rule_no, qc_rule, count(*) AS record_count
FROM vendor_qc_rows WHERE qc_rule_no <> 0 GROUP BY vendor_id, batch_id, qc_rule_no, qc_rule
"""

EXCEPTION_RATE_BY_BATCH_SQL = """
SELECT vendor_id, batch_id, count(*) AS total_rows,
       count(*) FILTER (WHERE qc_rule_no <> 0) AS failed_rows,
       count(*) FILTER (WHERE qc_rule_no IS NULL) AS unrated_rows,
       CAST(count(*) FILTER (WHERE qc_rule_no <> 0) AS DOUBLE) / count(*) AS failed_share
FROM vendor_qc_rows GROUP BY vendor_id, batch_id
"""

EXCEPTION_COUNTS_BY_WEEK_LABEL_SQL = """
SELECT vendor_id, strftime(CAST(event_ts AS DATE), '%W %Y') AS week_label, qc_rule_no,
       count(*) AS failed_rows, count(DISTINCT case_id) AS distinct_cases
FROM vendor_qc_rows WHERE qc_rule_no <> 0 GROUP BY ALL
"""

RULE_TEXT_CONFLICTS_SQL = """
SELECT qc_rule_no, list_sort(list(DISTINCT qc_rule)) AS texts, count(*) AS n_rows
FROM vendor_qc_rows WHERE qc_rule_no IS NOT NULL AND qc_rule IS NOT NULL
GROUP BY qc_rule_no HAVING count(DISTINCT qc_rule) >= 2
"""

PATIENT_EXCEPTION_TOP_SQL = """
SELECT vendor_id, CAST(rank AS INT) AS rank, patient_id, failed_rows FROM (
  SELECT vendor_id, patient_id, failed_rows,
         row_number() OVER (PARTITION BY vendor_id ORDER BY failed_rows DESC, patient_id) AS rank
  FROM (SELECT vendor_id, patient_id, count(*) AS failed_rows FROM vendor_qc_rows
        WHERE qc_rule_no <> 0 AND patient_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

DUPLICATE_RECORDS_SQL = """
SELECT record_id, any_value(vendor_id) AS vendor_id, any_value(batch_id) AS batch_id,
       count(*) AS copies
FROM vendor_qc_rows GROUP BY record_id HAVING count(*) >= 2
"""

LATE_RECORDS_SQL = """
SELECT DISTINCT record_id, vendor_id, batch_id, event_date, lateness_days FROM (
  SELECT record_id, vendor_id, batch_id, CAST(event_ts AS DATE) AS event_date,
         CAST(date_diff('day', CAST(event_ts AS DATE),
                        CAST(try_strptime(substr(batch_id, 1, 8), '%Y%m%d') AS DATE)) AS INT)
           AS lateness_days
  FROM vendor_qc_rows WHERE event_ts IS NOT NULL)
WHERE lateness_days > 7
"""

CASE_PATIENT_CONFLICTS_SQL = """
SELECT case_id, list_sort(list(DISTINCT patient_id)) AS patient_ids, count(*) AS n_rows
FROM vendor_qc_rows WHERE case_id IS NOT NULL AND patient_id IS NOT NULL
GROUP BY case_id HAVING count(DISTINCT patient_id) >= 2
"""

WEEK_LABEL_SQL = """
SELECT DISTINCT CAST(event_ts AS DATE) AS event_date,
       strftime(CAST(event_ts AS DATE), '%W %Y') AS week_label
FROM vendor_qc_rows WHERE event_ts IS NOT NULL
"""

LONG_DATE_LABEL_SQL = """
SELECT DISTINCT ship_date, strftime(ship_date, '%B %d, %Y') AS label
FROM vendor_qc_rows WHERE ship_date IS NOT NULL
"""

RULE_WEEK_HISTORY_BACKFILL_SQL = """
SELECT batch_id, vendor_id AS source_name, qc_rule_no, qc_rule, count(*) AS record_count,
       strftime(CAST(try_strptime(substr(batch_id, 1, 8), '%Y%m%d') AS DATE), '%W %Y') AS week_label
FROM vendor_qc_rows WHERE qc_rule_no <> 0 GROUP BY batch_id, vendor_id, qc_rule_no, qc_rule
"""


def batch_rerun_changes(qc: DataFrame) -> DataFrame:
    """Per vendor and batch date with a first run (01) and a rerun (02): each rule's
    failed rows in both runs and the change. Rule texts are added up per number."""
    runs = failed_records(qc).select(
        "vendor_id", batch_date("batch_id").alias("batch_date"),
        F.substring("batch_id", 9, 2).alias("run"), "qc_rule_no")
    counts = runs.groupBy("vendor_id", "batch_date", "run", "qc_rule_no").agg(F.count(F.lit(1)).alias("n"))
    both = (qc.select("vendor_id", batch_date("batch_id").alias("batch_date"),
                      F.substring("batch_id", 9, 2).alias("run"))
            .where(F.col("run").isin("01", "02")).distinct()
            .groupBy("vendor_id", "batch_date").agg(F.count(F.lit(1)).alias("k"))
            .where(F.col("k") == 2).select("vendor_id", "batch_date"))
    first = counts.where(F.col("run") == "01").select("vendor_id", "batch_date", "qc_rule_no",
                                                      F.col("n").alias("first_count"))
    rerun = counts.where(F.col("run") == "02").select("vendor_id", "batch_date", "qc_rule_no",
                                                      F.col("n").alias("rerun_count"))
    joined = (first.join(rerun, ["vendor_id", "batch_date", "qc_rule_no"], "full")
              .join(both, ["vendor_id", "batch_date"], "left_semi"))
    f = F.coalesce("first_count", F.lit(0).cast("long"))
    r = F.coalesce("rerun_count", F.lit(0).cast("long"))
    return joined.select("vendor_id", "batch_date", "qc_rule_no", f.alias("first_count"),
                         r.alias("rerun_count"), (r - f).alias("change"))


def vendor_batch_gaps(qc: DataFrame) -> DataFrame:
    """Mondays between a vendor's first and last batch date on which no batch arrived.

    Vendors are exact ids; each vendor's expected Mondays are generated from its own
    first and last batch date, so the work grows with vendors times weeks, not rows.
    """
    dates = (qc.select("vendor_id", batch_date("batch_id").alias("batch_date"))
             .where(F.col("batch_date").isNotNull()).distinct())
    span = dates.groupBy("vendor_id").agg(F.min("batch_date").alias("first"),
                                          F.max("batch_date").alias("last"))
    first_monday = F.date_sub("first", F.weekday("first"))
    expected = span.select("vendor_id", F.explode(F.sequence(
        first_monday, F.col("last"), F.expr("INTERVAL 7 DAYS"))).alias("batch_date"))
    return (expected.join(dates, ["vendor_id", "batch_date"], "left_anti")
            .select("vendor_id", F.col("batch_date").alias("missing_date")))
