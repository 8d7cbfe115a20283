"""Time parsing, zone placement and calendar differences against plain-Python models.

The models use ``datetime``, ``re`` and ``zoneinfo`` directly (fold=0 placement,
which takes the earlier instant for a repeated time and the standard offset for a
skipped one) and the month-anchor procedure the calendar difference is defined by.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vigilqc.functions import timefmt as tf
from vigilqc.plans import time_jobs

LA = ZoneInfo("America/Los_Angeles")
IST = ZoneInfo("Asia/Kolkata")
UTC = dt.timezone.utc
FORM = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) ([AaPp][Mm])", re.ASCII)


def py_parse(text):
    if text is None:
        return None
    t = re.sub(r"\s+", " ", text.strip())
    m = FORM.fullmatch(t)
    if not m:
        return None
    mo, d, y, h, mi, s = (int(g) for g in m.groups()[:6])
    if not (1 <= h <= 12 and 0 <= mi <= 59 and 0 <= s <= 59):
        return None
    h24 = h % 12 + (12 if m.group(7).upper() == "PM" else 0)
    try:
        return dt.datetime(y, mo, d, h24, mi, s)
    except ValueError:
        return None


def instant(wall, zone):
    return wall.replace(tzinfo=zone).astimezone(UTC)


def py_diff(wall, as_of):
    p, a = instant(wall, LA), instant(as_of, IST)
    ago = p <= a
    early, early_zone, late = (wall, LA, a) if ago else (as_of, IST, p)
    late_wall = as_of if ago else wall
    m0 = 12 * (late_wall.year - early.year) + late_wall.month - early.month

    def anchor(m):
        y, mo = divmod(early.month - 1 + m, 12)
        y += early.year
        mo += 1
        last = (dt.date(y + (mo == 12), mo % 12 + 1, 1) - dt.timedelta(days=1)).day
        return instant(early.replace(year=y, month=mo, day=min(early.day, last)), early_zone)

    m = next((c for c in (m0, m0 - 1) if anchor(c) <= late), m0 - 2)
    m = max(m, 0)
    rest = int((late - anchor(m)).total_seconds() // 60)
    return (m // 12, m % 12, rest // 1440, rest % 1440 // 60, rest % 60,
            "ago" if ago else "from now")


def table_texts(which):
    path = os.path.join(os.environ["TEST_DATA_DIR"], which, "pacific_ts_texts.parquet")
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parse_matches_python_model(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {r.entry_id: r.parsed for r in time_jobs.parse_timestamp_12h(spark, tables_dir).collect()}
    want = {r["entry_id"]: py_parse(r["ts_text"]) for r in table_texts(which)}
    assert got == want


def test_parse_edge_inputs(spark):
    texts = ["4/5/2020 8:3:0 pm", "01/01/2020 12:00:00 AM", "  04/15/2020\t 08:30:00 PM ",
             "00/10/2020 01:00:00 AM", "01/10/2020 00:00:00 AM", "01/10/2020 13:00:00 PM",
             "02/30/2020 01:00:00 AM", "01/10/20 01:00:00 AM", "01/10/2020 01:00:60 AM",
             "01/10/2020 01:00:00 AM PST", "", "2020-01-10T01:00:00", "01/10/2020 01:00 AM",
             "12/31/2024 12:30:59 pm", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(tf.parse_timestamp_12h("t").alias("p")).collect()]
    assert got == [py_parse(t) for t in texts]
    assert got[0] == dt.datetime(2020, 4, 5, 20, 3, 0)
    assert got[1] == dt.datetime(2020, 1, 1, 0, 0, 0)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pacific_to_ist_matches_zoneinfo(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = time_jobs.pacific_to_ist(spark, tables_dir).collect()
    for r in rows:
        if r.pacific_wall is None:
            assert r.utc_ts is None and r.ist_wall is None
            continue
        inst = instant(r.pacific_wall, LA)
        assert r.utc_ts.replace(tzinfo=UTC) == inst
        assert r.ist_wall == inst.astimezone(IST).replace(tzinfo=None)


def test_clock_change_placement(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2024, 11, 3, 1, 30),)],
                               "w timestamp_ntz")
    rows = tf.with_dst_kind(df, "w", tf.PACIFIC, "k").select(
        tf.wall_to_instant("w", tf.PACIFIC).alias("i"), "k").collect()
    assert [r.i.replace(tzinfo=UTC) for r in rows] == [
        dt.datetime(2024, 3, 10, 10, 30, tzinfo=UTC), dt.datetime(2024, 11, 3, 8, 30, tzinfo=UTC)]
    assert [r.k for r in rows] == ["skipped", "repeated"]


CASES = [
    (dt.datetime(2020, 4, 15, 20, 30), dt.datetime(2024, 6, 1, 12, 0), (4, 1, 16, 3, 0, "ago")),
    (dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 13, 30), (0, 0, 0, 0, 0, "ago")),
    (dt.datetime(2024, 1, 31, 0, 0), dt.datetime(2024, 2, 29, 13, 30), (0, 1, 0, 0, 0, "ago")),
    (dt.datetime(2023, 1, 31, 20, 0), dt.datetime(2023, 3, 1, 2, 0), (0, 0, 27, 16, 30, "ago")),
    (dt.datetime(2024, 3, 9, 12, 0), dt.datetime(2024, 3, 11, 0, 30), (0, 0, 0, 23, 0, "ago")),
    (dt.datetime(2024, 1, 31, 20, 0), dt.datetime(2024, 1, 1, 5, 0), (0, 0, 31, 4, 30, "from now")),
    (dt.datetime(2024, 1, 31, 20, 0), dt.datetime(2024, 2, 1, 5, 0), (0, 0, 0, 4, 30, "from now")),
]


@pytest.mark.parametrize("wall,as_of,want", CASES)
def test_calendar_diff_cases(spark, wall, as_of, want):
    df = spark.createDataFrame([(wall,)], "w timestamp_ntz")
    r = tf.with_calendar_diff(df, "w", tf.PACIFIC, as_of, tf.INDIA, "d").first().d
    assert tuple(r) == want == py_diff(wall, as_of)


def test_calendar_diff_random_pairs(spark):
    rng = random.Random(20240131)
    lo, hi = dt.datetime(2018, 1, 1), dt.datetime(2027, 12, 31)
    span = int((hi - lo).total_seconds() // 60)

    def pick():
        return lo + dt.timedelta(minutes=rng.randrange(span))

    pairs = [(pick(), pick()) for _ in range(1500)]
    # month ends and clock-change days on both sides
    pairs += [(dt.datetime(2024, 1, 31, 20, 0), dt.datetime(2024, 3, d, h, 0))
              for d in (1, 9, 10, 11) for h in (0, 5, 13, 23)]
    pairs += [(dt.datetime(2024, 11, 3, 1, m), dt.datetime(2024, 12, 3, 14, 0)) for m in (0, 30, 59)]
    df = spark.createDataFrame(pairs, "w timestamp_ntz, a timestamp_ntz")
    rows = tf.with_calendar_diff(df, "w", tf.PACIFIC, F.col("a"), tf.INDIA, "d").collect()
    for r in rows:
        assert tuple(r.d) == py_diff(r.w, r.a), (r.w, r.a)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_relative_text_matches_python_model(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {r.entry_id: (r.text, r.direction)
           for r in time_jobs.pacific_relative_time(spark, tables_dir).collect()}
    for row in table_texts(which):
        wall = py_parse(row["ts_text"])
        if wall is None:
            assert got[row["entry_id"]] == (None, None)
            continue
        y, mo, d, h, mi, direction = py_diff(wall, time_jobs.DEFAULT_AS_OF)
        text = f"{y} years, {mo} months, {d} days, {h} hours, {mi} minutes {direction}"
        assert got[row["entry_id"]] == (text, direction)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rejects_partition_the_table(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rejected = {r.entry_id for r in time_jobs.timestamp_parse_rejects(spark, tables_dir).collect()}
    parsed = {r["entry_id"] for r in table_texts(which) if py_parse(r["ts_text"]) is not None}
    everything = {r["entry_id"] for r in table_texts(which)}
    assert rejected == everything - parsed


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dst_edges_match_zoneinfo(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {r.entry_id: (r.kind, r.utc_ts) for r in time_jobs.dst_edge_times(spark, tables_dir).collect()}
    want = {}
    for row in table_texts(which):
        w = py_parse(row["ts_text"])
        if w is None:
            continue
        a, b = w.replace(tzinfo=LA, fold=0), w.replace(tzinfo=LA, fold=1)
        if a.utcoffset() == b.utcoffset():
            continue
        back = a.astimezone(UTC).astimezone(LA).replace(tzinfo=None)
        kind = "skipped" if back != w else "repeated"
        want[row["entry_id"]] = (kind, a.astimezone(UTC).replace(tzinfo=None))
    assert {k: (v[0], v[1]) for k, v in got.items()} == want


def test_results_do_not_depend_on_session_zone(spark):
    walls = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30, 0, 250000),
             dt.datetime(2023, 1, 31, 20, 0), dt.datetime(2024, 1, 31, 20, 0)]
    df = spark.createDataFrame([(w,) for w in walls], "w timestamp_ntz")

    def run():
        out = tf.with_calendar_diff(df, "w", tf.PACIFIC, dt.datetime(2024, 2, 1, 5, 0), tf.INDIA, "d")
        out = tf.with_dst_kind(out, "w", tf.PACIFIC, "k")
        return [(tuple(r.d), r.k, r.i) for r in out.select(
            "d", "k", F.unix_micros(tf.wall_to_instant("w", tf.PACIFIC)).alias("i")).collect()]

    before = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [b[2] for b in before] == [int(instant(w, LA).timestamp() * 1_000_000) for w in walls]


def test_clock_changes_of_far_years(spark, scratch_dir):
    texts = ["03/14/2123 02:30:00 AM", "11/07/2123 01:30:00 AM", "03/14/2123 03:30:00 AM", "07/01/2123 01:30:00 AM"]
    spark.createDataFrame(list(enumerate(texts)), "entry_id long, ts_text string").write.parquet(
        scratch_dir + "/pacific_ts_texts.parquet")
    assert {r.entry_id: r.kind for r in time_jobs.dst_edge_times(spark, scratch_dir).collect()} == {
        0: "skipped", 1: "repeated"}
