"""The vendors' XML case updates as a table of cases with their notes and events.

Each document is read whole inside an Arrow-batched task; one that isn't a well-formed case
update gives no rows. Times and dates are typed afterwards, by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilqc.functions.text import text_lines
from vigilqc.functions.xmlcases import case_updates

CASES = ("doc_id long, case_no int, vendor string, sent string, case_ref string, patient_ref string, status string, "
         "notes array<string>, events array<struct<type: string, code: string, at: string>>")
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("case_no", pa.int32()), *((c, pa.string()) for c in ("vendor", "sent", "case_ref", "patient_ref", "status")),
    ("notes", pa.list_(pa.string())), ("events", pa.list_(pa.struct([(c, pa.string()) for c in ("type", "code", "at")])))])
_BATCH_CASES = 5_000


def _case_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        for doc_id, doc in zip(batch["doc_id"].to_pylist(), batch["xml"], strict=True):
            held += ({"doc_id": doc_id, **case} for case in case_updates(doc.as_py()))
            if len(held) >= _BATCH_CASES:
                yield pa.RecordBatch.from_pylist(held, _ARROW)
                held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, _ARROW)


def _typed(text: Column, form: str, kind: str) -> Column:
    return F.when(text.rlike(form), text.try_cast(kind))


def case_records(docs: DataFrame) -> DataFrame:
    """One row per case of every well-formed case update in ``docs`` (doc_id, xml).

    ``sent`` must read YYYY-MM-DDThh:mm:ss and an event's ``at`` YYYY-MM-DD; else they are NULL.
    """
    cases = docs.select("doc_id", "xml").mapInArrow(_case_batches, CASES)
    day = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    events = F.transform("events", lambda e: F.struct(e["type"].alias("type"), e["code"].alias("code"), _typed(e["at"], day + r"\z", "date").alias("at")))
    return cases.withColumns({"sent": _typed(F.col("sent"), day + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\z", "timestamp_ntz"), "events": events})


def note_lines(cases: DataFrame) -> DataFrame:
    """The notes of ``cases`` line by line, numbered from 1 within their case and note.

    Blank notes give no lines; blank lines inside a note stay, so the note can be put together again.
    """
    notes = cases.select("doc_id", "case_no", "case_ref", F.posexplode("notes").alias("note_no", "note"))
    lines = notes.select("doc_id", "case_no", "case_ref", (F.col("note_no") + 1).alias("note_no"),
                         F.posexplode(text_lines("note")).alias("line_no", "line"))
    return lines.withColumn("line_no", F.col("line_no") + 1)
