"""Typed 12-hour timestamps, zone placement and calendar differences, as columns.

Everything is a native Spark expression, so parsing and arithmetic stay inside
whole-stage codegen. Instants are handled as microseconds since the epoch computed
by field arithmetic on TIMESTAMP_NTZ values (date, hour, minute, second), so results do
not depend on the session time zone.

Zone placement follows java.time, which Spark uses: a wall clock skipped by a spring
change keeps the offset in force before it (02:30 PST = 10:30 UTC), and one repeated
in autumn takes the earlier instant (01:30 PDT = 08:30 UTC).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACIFIC = "America/Los_Angeles"
INDIA = "Asia/Kolkata"

# Whitespace accepted wherever the typed form has a space: Unicode White_Space
# (tab, no-break spaces, ideographic space, ...) plus the ASCII separators 0x1C-0x1F.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_FORM = (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
         r" ([AaPp][Mm])$")

def ntz_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no process or session zone touches it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _epoch() -> Column:
    return ntz_literal(_dt.datetime(1970, 1, 1))


def ntz_micros(wall: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ value, by field arithmetic."""
    w = _col(wall)
    return (F.unix_date(F.to_date(w)).cast("long") * F.lit(86_400_000_000)
            + F.hour(w).cast("long") * F.lit(3_600_000_000)
            + F.minute(w).cast("long") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), w) * F.lit(1_000_000)).cast("long"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_spaces(text: Column | str) -> Column:
    """Collapse every whitespace run to one space and drop it at both ends."""
    return F.trim(F.regexp_replace(_col(text), _WS + "+", " "))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once: a one-element array mapped by a lambda.

    Optimizer rewrites such as pushing a filter below a projection copy an expression
    into every place that refers to it, and filters do not share common subexpressions;
    inside the lambda the value is a variable, so each copy stays one call instead of a
    repeated subtree (on a million typed times under a filter: 1.6 s instead of 15 s).
    """
    return F.get(F.transform(F.array(value), body), 0)


def _from_fields(fields: Column, text: Column) -> Column:
    def field(i: int) -> Column:
        return F.get(fields, i).try_cast("int")

    month, day, year, hour, minute, second = (field(i) for i in range(6))
    pm = F.upper(F.get(fields, 6)) == F.lit("PM")
    valid = (text.rlike(_FORM) & (year >= 1) & hour.between(1, 12) & minute.between(0, 59)
             & second.between(0, 59) & month.between(1, 12) & day.between(1, 31))
    hour24 = (hour % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour24, minute, second))


def parse_timestamp_12h(text: Column | str) -> Column:
    """Parse 'MM/DD/YYYY hh:mm:ss AM/PM' into a TIMESTAMP_NTZ wall clock, else NULL.

    Fields have one or two digits (the year exactly four), AM/PM in any case, hour
    1..12, minute and second 0..59, and the date must exist. The text is normalised,
    matched and split once per row, and the normalised text and its fields are bound
    once (``_let``), so the expression stays small wherever the optimizer repeats it.
    """
    return _let(normalize_spaces(text),
                lambda s: _let(F.split(s, "[/ :]"), lambda fields: _from_fields(fields, s)))


def wall_micros(wall: Column | str, zone: str) -> Column:
    """Microseconds since the epoch of a wall clock read in ``zone``."""
    return ntz_micros(F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(wall)))


def wall_to_instant(wall: Column | str, zone: str) -> Column:
    """The TIMESTAMP instant of a TIMESTAMP_NTZ wall clock read in ``zone``."""
    return F.timestamp_micros(wall_micros(wall, zone))


def instant_to_wall(instant: Column | str, zone: str) -> Column:
    """The TIMESTAMP_NTZ wall clock of an instant in ``zone``."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def convert_wall(wall: Column | str, from_zone: str, to_zone: str) -> Column:
    """Wall clock in ``to_zone`` of the instant a ``from_zone`` wall clock names."""
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), _col(wall))


def dst_kind(wall: Column | str, zone: str) -> Column:
    """'skipped', 'repeated' or NULL for a wall clock around a zone's clock changes, in any year.

    Where the day before and the day after are two days apart, the zone's offset holds and
    nothing more is computed. Skipped: the chosen instant reads back as another wall clock.
    Repeated: an instant one clock change later (30 minutes, one or two hours) reads back as
    the same wall clock.
    """
    def kind(w: Column) -> Column:
        us = wall_micros(w, zone)
        apart = (wall_micros(F.timestamp_add("DAY", F.lit(1), w), zone)
                 - wall_micros(F.timestamp_add("DAY", F.lit(-1), w), zone))
        twins = [instant_to_wall(F.timestamp_micros(us + F.lit(minutes * 60_000_000)), zone) == w
                 for minutes in (30, 60, 120)]
        return (F.when(apart == F.lit(2 * 86_400_000_000), F.lit(None).cast("string"))
                .when(instant_to_wall(F.timestamp_micros(us), zone) != w, F.lit("skipped"))
                .when(twins[0] | twins[1] | twins[2], F.lit("repeated")))

    return _let(_col(wall), kind)


def with_dst_kind(df: DataFrame, wall: str, zone: str, name: str = "kind") -> DataFrame:
    """Add ``name`` = ``dst_kind(wall, zone)``."""
    return df.withColumn(name, dst_kind(wall, zone))


def with_calendar_diff(df: DataFrame, wall: str, zone: str, as_of: _dt.datetime | Column,
                       as_of_zone: str, name: str = "diff") -> DataFrame:
    """Add ``name``: struct(years, months, days, hours, minutes, direction) to ``as_of``.

    The ends are ordered by instant as early and late, each keeping its own wall clock
    and zone. Whole months m are the first of m0, m0-1, m0-2 whose anchor (early's wall
    clock plus m months, day clamped, read in early's zone) is not after late, where m0
    is the month distance of the wall clocks; a negative m counts as 0. Days, hours and
    minutes split the real time from that anchor to late; seconds are dropped. Each
    step is its own projection so the zone conversions are computed once per row;
    filter rows before this step rather than on its result, since a filter pushed back
    through the steps repeats their expressions.
    """
    t = "__cd_"
    a = as_of if isinstance(as_of, Column) else ntz_literal(as_of)

    def c(n: str) -> Column:
        return F.col(t + n)

    out = (df.withColumn(t + "p", F.col(wall)).withColumn(t + "a", a)
           .withColumn(t + "p_us", wall_micros(c("p"), zone))
           .withColumn(t + "a_us", wall_micros(c("a"), as_of_zone))
           .withColumn(t + "first", c("p_us") <= c("a_us")))
    early = F.when(c("first"), c("p")).otherwise(c("a"))
    late = F.when(c("first"), c("a")).otherwise(c("p"))
    out = (out.withColumn(t + "early_us", F.when(c("first"), c("p_us")).otherwise(c("a_us")))
           .withColumn(t + "late_us", F.when(c("first"), c("a_us")).otherwise(c("p_us")))
           .withColumn(t + "m0", F.lit(12) * (F.year(late) - F.year(early))
                       + F.month(late) - F.month(early)))

    def anchor_us(k: int) -> Column:
        m = c("m0") - F.lit(k)
        return F.when(c("first"), wall_micros(F.timestamp_add("MONTH", m, c("p")), zone)) \
                .otherwise(wall_micros(F.timestamp_add("MONTH", m, c("a")), as_of_zone))

    out = (out.withColumn(t + "a0", anchor_us(0)).withColumn(t + "a1", anchor_us(1))
           .withColumn(t + "a2", anchor_us(2)))
    out = out.withColumn(t + "k", F.when(c("a0") <= c("late_us"), F.lit(0))
                         .when(c("a1") <= c("late_us"), F.lit(1)).otherwise(F.lit(2)))
    out = out.withColumn(t + "m_raw", c("m0") - c("k"))
    out = (out.withColumn(t + "m", F.greatest(c("m_raw"), F.lit(0)))
           .withColumn(t + "anchor", F.when(c("m_raw") < 0, c("early_us"))
                       .when(c("k") == 0, c("a0")).when(c("k") == 1, c("a1")).otherwise(c("a2"))))
    out = out.withColumn(t + "rest", F.floor((c("late_us") - c("anchor")) / F.lit(60_000_000))
                         .cast("long"))
    diff = F.struct(
        F.floor(c("m") / 12).cast("int").alias("years"),
        (c("m") % 12).cast("int").alias("months"),
        F.floor(c("rest") / 1440).cast("int").alias("days"),
        F.floor((c("rest") % 1440) / 60).cast("int").alias("hours"),
        (c("rest") % 60).cast("int").alias("minutes"),
        F.when(c("first"), F.lit("ago")).otherwise(F.lit("from now")).alias("direction"))
    out = out.withColumn(name, F.when(c("p").isNotNull() & c("a").isNotNull(), diff))
    return out.drop(*[x for x in out.columns if x.startswith(t)])


def relative_time_text(diff: Column | str) -> Column:
    """'Y years, M months, D days, H hours, N minutes ago|from now' from a diff struct."""
    d = _col(diff)
    return F.when(d.isNotNull(), F.format_string(
        "%d years, %d months, %d days, %d hours, %d minutes %s",
        d["years"], d["months"], d["days"], d["hours"], d["minutes"], d["direction"]))
