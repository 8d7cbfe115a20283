"""Dropped CSV files as one typed prescription table, by each file's own header.

Columns may come in any order, unlike in the folder combine. A file whose header isn't made of
exactly the seven names is set aside whole; of other files, records of another width or with a
bad quantity or ship date are. Every data record is thus either loaded or rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = ["rx_number", "patient_ref", "drug_code", "qty", "ship_date", "status", "comment"]
KEY = ["folder", "file_name", "record_no"]


def _filled(text: str) -> Column:
    """The text without surrounding spaces, NULL if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def judged_records(records: DataFrame) -> DataFrame:
    """Data records with typed columns, their ``cells``, and ``reason``, which is NULL for good ones.

    ``records`` are those of the folder combine: file_id, folder, file_name, rec_idx, cells.
    """
    headers = records.where("rec_idx = 0").select("file_id", F.col("cells").alias("header"))
    rows = records.where("rec_idx >= 1").join(headers, "file_id")
    named = F.array_sort("header") == F.array(*map(F.lit, sorted(COLUMNS)))
    cell = lambda name: F.get("cells", F.array_position("header", name).cast("int") - 1).alias(name)
    rows = rows.select("folder", "file_name", F.col("rec_idx").alias("record_no"), "cells", named.alias("named"), *map(cell, COLUMNS))
    # MM/DD/YYYY is turned round first, so that both forms are read alike.
    day = F.regexp_replace(_filled("ship_date"), r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    qty, ship_date = _filled("qty"), F.when(day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))
    number = F.when(qty.rlike(r"\A-?[0-9]+\z"), qty.try_cast("long"))
    reason = (F.when(~F.col("named"), "header").when(F.size("cells") != len(COLUMNS), "width")
              .when(qty.isNotNull() & number.isNull(), "qty").when(day.isNotNull() & ship_date.isNull(), "ship_date"))
    return rows.withColumns({"reason": reason, "qty": number, "ship_date": ship_date}).drop("named")


def loaded(judged: DataFrame) -> DataFrame:
    return judged.where("reason IS NULL").select(*KEY, *COLUMNS)


def rejected(judged: DataFrame) -> DataFrame:
    return judged.where("reason IS NOT NULL").select(*KEY, "cells", "reason")
