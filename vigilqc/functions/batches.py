"""Arrow batches of bounded size for what tasks make of files and documents.

A task gets many files or documents in one batch, and each can give thousands of rows. They are
taken one at a time, and their rows handed on in small batches, so the memory that a task needs
for them depends on the longest one, not on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_ROWS = 4096
BATCH_CHARS = 1 << 20


def each_row(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of ``batches``, converted one at a time."""
    for batch in batches:
        columns = batch.columns
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in columns)


def small_batches(sources: Iterable[tuple[int, Iterable[tuple]]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """All rows of ``sources``, which are pairs of a text's length and the rows made of it, in order."""
    held, chars = [], 0
    for length, rows in sources:
        for row in rows:
            held.append(row)
            if len(held) >= BATCH_ROWS:
                yield _batch(held, schema)
                held, chars = [], 0
        chars += length
        if held and chars >= BATCH_CHARS:
            yield _batch(held, schema)
            held, chars = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), schema.types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
