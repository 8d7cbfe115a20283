"""Date labels stored by the history tables, as column expressions.

``week_label`` is the Monday-based week of the year (``%W %Y`` in C strftime terms):
weeks start on Monday and days before the year's first Monday are week 00, so the
number runs 00..53. It is not the ISO week, which ``weekofyear`` returns.

``long_date_label`` is the English month name, two-digit day and four-digit year,
built from a fixed month list so no session locale or zone can change it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first, as written in the weekly exception history.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_number(date: Column | str) -> Column:
    """Monday-based week of the year, 0..53, for a DATE column."""
    d = _col(date)
    # dayofyear is 1-based and weekday is 0 for Monday: (yday0 + 7 - wday) div 7.
    return F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")


def week_label(date: Column | str) -> Column:
    """'WW YYYY' label of a DATE column, NULL for NULL."""
    d = _col(date)
    return F.when(d.isNotNull(), F.format_string("%02d %04d", week_number(d), F.year(d)))


def week_label_of(day: _dt.date) -> str:
    """The same label for a Python date, for parameters such as a run's as-of date."""
    return day.strftime("%W %Y")


def long_date_label(date: Column | str) -> Column:
    """'Month dd, yyyy' label of a DATE column, NULL for NULL."""
    d = _col(date)
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.when(d.isNotNull(), F.format_string(
        "%s %02d, %04d", F.element_at(names, F.month(d)), F.dayofmonth(d), F.year(d)))


def long_date_label_of(day: _dt.date) -> str:
    return f"{MONTH_NAMES[day.month - 1]} {day.day:02d}, {day.year:04d}"


def parse_long_date_label(label: Column | str) -> Column:
    """Read a 'Month dd, yyyy' label back into a DATE; anything else gives NULL."""
    s = _col(label)
    pattern = r"^([A-Za-z]+) ([0-9]{2}), ([0-9]{4})$"
    month_name = F.regexp_extract(s, pattern, 1)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_name)
    day = F.regexp_extract(s, pattern, 2)
    year = F.regexp_extract(s, pattern, 3)
    ok = s.rlike(pattern) & (month_no > 0)
    return F.when(ok, F.try_make_timestamp_ntz(
        year.try_cast("int"), month_no.cast("int"), day.try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def batch_date(batch_id: Column | str) -> Column:
    """Date of a ``yyyymmddNN`` batch id (its first eight characters)."""
    b = _col(batch_id)
    return F.try_to_date(F.substring(b, 1, 8), "yyyyMMdd")
