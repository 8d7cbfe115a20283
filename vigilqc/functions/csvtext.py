"""Splitting one CSV file body into records (runs inside Spark tasks).

The dialect is the common one: comma separator, double-quote quoting with doubled
quotes, quoted commas and line breaks, LF, CRLF or CR record ends. A leading
byte-order mark is dropped, blank lines are not records, and cells are kept exactly
(padding and empty cells included). Malformed quoting is read leniently, the way
Python's ``csv`` module reads it.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

csv.field_size_limit(sys.maxsize)


def each_record(body: str | None) -> Iterator[list[str]]:
    """The records of a file body one by one, in order; blank lines give none."""
    text = (body or "").removeprefix("\ufeff")
    return filter(None, csv.reader(io.StringIO(text, newline="")))
