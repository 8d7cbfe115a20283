"""Streaming jobs: a stop and restart on the same checkpoint gives the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.oracle import spark_rows
from vigilqc.operators import csv_combine as cc
from vigilqc.operators import xml_outline as xo
from vigilqc.streaming import file_streams, qc_streams


def deliver(table: pa.Table, folder: str, chunks: range, n_chunks: int, order_by: str) -> None:
    """Write chunks of ``table`` (sorted by ``order_by``) as separate delivery files."""
    table = table.sort_by(order_by)
    size = -(-table.num_rows // n_chunks)
    for i in chunks:
        path = os.path.join(folder, f"delivery_{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        # deliveries arrive in order: the file source orders them by modification time
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def run_twice(spark, scratch, name, order_by, start, n_chunks=6):
    src = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")).schema
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    deliver(src, landing, range(0, n_chunks // 2), n_chunks, order_by)
    start(qc_streams.parquet_stream(spark, landing, schema, files_per_batch=1), out, ck).awaitTermination()
    deliver(src, landing, range(n_chunks // 2, n_chunks), n_chunks, order_by)
    start(qc_streams.parquet_stream(spark, landing, schema, files_per_batch=1), out, ck).awaitTermination()
    return spark.read.parquet(out)


def table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_ingest_dedup_lands_each_record_once(spark, scratch_dir):
    got = run_twice(spark, scratch_dir, "vendor_qc_rows", "loaded_at", qc_streams.start_ingest_dedup)
    rows = table(spark, "vendor_qc_rows")
    assert spark_rows(got.select(*rows.columns)) == spark_rows(rows.dropDuplicates(["record_id"]))


def test_rule_counts_count_each_record_once(spark, scratch_dir):
    got = run_twice(spark, scratch_dir, "vendor_qc_rows", "loaded_at", qc_streams.start_rule_counts)
    rows = table(spark, "vendor_qc_rows").dropDuplicates(["record_id"])
    rows = rows.where("qc_rule_no IS NOT NULL AND qc_rule_no <> 0")
    want = rows.groupBy("vendor_id", "qc_rule_no", "qc_rule").count()
    assert spark_rows(got) == spark_rows(want)


def test_weekly_counts_drop_late_rows(spark, scratch_dir):
    import pandas as pd
    got = run_twice(spark, scratch_dir, "vendor_qc_rows", "loaded_at",
                    lambda s, o, c: qc_streams.start_weekly_event_counts(s, o, c, 63))
    df = pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "vendor_qc_rows.parquet"))
    df = df.drop_duplicates("record_id")
    df = df[df.qc_rule_no.notna() & (df.qc_rule_no != 0) & df.event_ts.notna()]
    event_utc = df.event_ts.dt.tz_localize("UTC")
    df = df[(df.loaded_at - event_utc) <= pd.Timedelta(days=63)]
    week = df.event_ts.dt.normalize() - pd.to_timedelta(df.event_ts.dt.weekday, unit="D")
    want = Counter({(v, w.to_pydatetime()): n for (v, w), n in
                    df.assign(w=week).groupby(["vendor_id", "w"]).size().items()})
    assert Counter({(r.vendor_id, r.window_start): r.failed_rows for r in got.collect()}) == want


def test_xml_outline_stream_equals_batch(spark, scratch_dir):
    got = run_twice(spark, scratch_dir, "xml_feed_docs", "received_at", file_streams.start_xml_outline)
    assert spark_rows(got) == spark_rows(xo.xml_outline(table(spark, "xml_feed_docs")))


def test_csv_stream_equals_batch(spark, scratch_dir):
    got = run_twice(spark, scratch_dir, "csv_drop_files", "modified_at", file_streams.start_csv_combine)
    want = cc.combined_rows(cc.csv_file_records(table(spark, "csv_drop_files")))
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("lateness", [0])
def test_weekly_counts_window_starts_monday(spark, lateness):
    rows = [(1, "V", 5, dt.datetime(2024, 1, 7, 23, 0), dt.datetime(2024, 1, 7, 23, 30, tzinfo=dt.timezone.utc)),
            (2, "V", 5, dt.datetime(2024, 1, 8, 0, 0), dt.datetime(2024, 1, 8, 0, 0, tzinfo=dt.timezone.utc))]
    df = spark.createDataFrame(rows, "record_id long, vendor_id string, qc_rule_no int, "
                                     "event_ts timestamp_ntz, loaded_at timestamp")
    out = qc_streams.weekly_failures(df, lateness_days=1)
    starts = sorted(r.window_start for r in out.collect())
    assert starts == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)]


@pytest.fixture()
def shuffled_deliveries(spark, scratch_dir):
    """Starts a stream over two months of flagged cases, whose rows come in random order, in two goes."""
    src = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "flagged_case_hist.parquet"))
    src = src.filter(pa.compute.fill_null(pa.compute.greater(src["process_datetime"], dt.datetime(2025, 11, 1)), True))
    src = src.append_column("place", pa.array(random.Random(4).sample(range(len(src)), len(src))))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    schema = table(spark, "flagged_case_hist").schema

    def run(start):
        for part in (range(0, 3), range(3, 5)):
            deliver(src, landing, part, 5, "place")
            start(qc_streams.parquet_stream(spark, landing, schema, files_per_batch=1), scratch_dir + "/state").awaitTermination()
        return scratch_dir + "/state"

    return run


def recent_flags(spark):
    return table(spark, "flagged_case_hist").where("process_datetime IS NULL OR process_datetime > TIMESTAMP_NTZ'2025-11-01'")


def test_newly_flagged_stream_equals_backfill_in_any_order(spark, shuffled_deliveries):
    from vigilqc.operators import runs
    from vigilqc.streaming import flagged_stream
    base = shuffled_deliveries(flagged_stream.start_newly_flagged)
    expected = spark_rows(runs.newly_flagged_backfill(recent_flags(spark)))
    assert spark_rows(flagged_stream.newly_flagged(spark, base)) == expected
    # A micro-batch that is repeated after a stop changes nothing.
    flagged_stream.compare_changed_runs(spark, base, 4)
    assert spark_rows(flagged_stream.newly_flagged(spark, base)) == expected


def test_store_merges_files_and_keeps_each_row_once(spark, shuffled_deliveries):
    from vigilqc.streaming import history_store as store
    rows = recent_flags(spark)
    expected = spark_rows(rows)
    base = shuffled_deliveries(lambda stream, base: store.start_history_store(stream, base, merge_at=3))
    ledger = store.versions(spark, base)
    assert ledger.where("version % 2 = 1").select("version").distinct().count() > 1
    assert spark_rows(store.history(spark, base)) == expected
    store.add_batch(rows.limit(5), base, 4)
    store.settle(spark, base)
    store.settle(spark, base)
    assert spark_rows(store.history(spark, base)) == expected
    profile = store.store_profile(spark, base).collect()
    assert {r.file_count for r in profile} == {1}
    assert len(profile) == rows.select("vendor_id", "process_datetime").distinct().count()
    assert sum(r.row_count for r in profile) == rows.count()


def test_unfinished_merge_is_not_seen(spark, scratch_dir, monkeypatch):
    from vigilqc.streaming import history_store as store
    rows = recent_flags(spark).limit(300).cache()
    for epoch in range(2):
        store.add_batch(rows, scratch_dir, epoch, merge_at=9)

    def stopped(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(store, "_commit", stopped)
        with pytest.raises(OSError):
            store.add_batch(rows, scratch_dir, 2, merge_at=2)
    assert store.history(spark, scratch_dir).count() == 600
    store.add_batch(rows, scratch_dir, 2, merge_at=2)
    assert store.history(spark, scratch_dir).count() == 900


def test_jobs_read_tables_of_one_and_of_several_files(spark, sf001, scratch_dir):
    from vigilqc.plans import qc_jobs, stream_jobs
    spark.read.parquet(sf001 + "/vendor_qc_rows.parquet").repartition(3).write.parquet(scratch_dir + "/vendor_qc_rows.parquet")
    expected = {tuple(r) for r in stream_jobs.stream_rule_counts(spark, sf001).collect()}
    assert {tuple(r) for r in stream_jobs.stream_rule_counts(spark, scratch_dir).collect()} == expected
    assert len(expected) == qc_jobs.rule_counts_all_vendors(spark, sf001).count()


def test_late_deliveries_are_kept_and_copies_are_not(spark, scratch_dir):
    day = dt.datetime(2024, 5, 20, 12, tzinfo=dt.timezone.utc)
    schema = "record_id long, vendor_id string, qc_rule_no int, qc_rule string, loaded_at timestamp"
    newest, late = (1, "V", 5, "r", day), (2, "V", 5, "r", day - dt.timedelta(days=10))
    landing = scratch_dir + "/landing"
    for rows in ([newest], [late], [late, newest, (3, "V", 0, None, day)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = qc_streams.parquet_stream(spark, landing, spark.read.parquet(landing).schema)
        qc_streams.start_ingest_dedup(stream, scratch_dir + "/out", scratch_dir + "/ck").awaitTermination()
        qc_streams.start_rule_counts(stream, scratch_dir + "/n", scratch_dir + "/ck_n").awaitTermination()
    assert sorted(r.record_id for r in spark.read.parquet(scratch_dir + "/out").collect()) == [1, 2, 3]
    assert [r.record_count for r in spark.read.parquet(scratch_dir + "/n").collect()] == [2]
