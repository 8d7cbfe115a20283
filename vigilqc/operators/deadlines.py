"""Whether the loads agreed with each vendor arrived in full and on time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilqc.functions.labels import batch_date


def load_deadline_check(qc: DataFrame, schedule: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per agreed load that was due by ``as_of``, and per load that nobody agreed.

    A load is a vendor's first run (01) of a date; reruns play no part. Records that arrived
    after ``as_of`` don't count yet, and copies of a record count once. ``as_of`` needs a time
    zone. Records meet the schedule before they are counted, which keeps only one row a load.
    """
    load = ["vendor_id", "load_date"]
    now = F.timestamp_micros(F.lit((as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))
    records = (qc.where(F.col("batch_id").rlike("^[0-9]{8}01$") & (F.col("loaded_at") <= now))
               .select("record_id", "vendor_id", batch_date("batch_id").alias("load_date"), "loaded_at")
               .where(F.col("load_date").isNotNull()).dropDuplicates(["record_id"]))
    loads = (records.join(schedule, load, "left").groupBy(*load)
             .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("loaded_at") > F.col("due_at")).alias("late_records")))
    n, late, due = F.coalesce("records", F.lit(0)), F.coalesce("late_records", F.lit(0)), F.col("due_at")
    status = (F.when(due.isNull(), "unscheduled").when(n == 0, "missing").when(late > 0, "late").otherwise("on_time"))
    return (schedule.join(loads, load, "full").where(due.isNull() | (due <= now))
            .select(*load, "due_at", n.alias("records"), late.alias("late_records"), status.alias("status")))


# Expected result as DuckDB SQL, with the job's default time.
LOAD_DEADLINE_CHECK_SQL = """
WITH r AS (SELECT DISTINCT record_id, vendor_id, CAST(strptime(left(batch_id, 8), '%Y%m%d') AS DATE) AS load_date, loaded_at
           FROM vendor_qc_rows WHERE length(batch_id) = 10 AND right(batch_id, 2) = '01' AND loaded_at <= TIMESTAMPTZ '2025-12-29 12:00:00+00')
SELECT s.vendor_id, s.load_date, s.due_at, count(r.record_id), count(*) FILTER (r.loaded_at > s.due_at),
       CASE WHEN count(r.record_id) = 0 THEN 'missing' WHEN count(*) FILTER (r.loaded_at > s.due_at) > 0 THEN 'late' ELSE 'on_time' END
FROM vendor_load_schedule s LEFT JOIN r ON r.vendor_id = s.vendor_id AND r.load_date = s.load_date
WHERE s.due_at <= TIMESTAMPTZ '2025-12-29 12:00:00+00' GROUP BY s.vendor_id, s.load_date, s.due_at
UNION ALL
SELECT vendor_id, load_date, NULL, count(*), 0, 'unscheduled' FROM r
WHERE NOT EXISTS (SELECT 1 FROM vendor_load_schedule s WHERE s.vendor_id = r.vendor_id AND s.load_date = r.load_date)
GROUP BY vendor_id, load_date
"""
