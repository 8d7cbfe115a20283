"""Approximate summaries within their bounds, components against union-find, anomaly baselines."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from vigilqc.operators import components
from vigilqc.plans import analysis_jobs


def qc_frame(which):
    return pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], which, "vendor_qc_rows.parquet"))


def failed(df):
    return df[df.qc_rule_no.notna() & (df.qc_rule_no != 0)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    df = qc_frame(which)
    exact = failed(df).groupby(["vendor_id", "qc_rule_no"]).patient_id.nunique()
    got = {(r.vendor_id, r.qc_rule_no): r.patients_est
           for r in analysis_jobs.approx_distinct_patients_by_rule(spark, tables_dir).collect()}
    assert set(got) == {(v, int(k)) for v, k in exact.index}
    for (v, k), n in exact.items():
        assert abs(got[(v, int(k))] - n) <= 0.05 * n
    exact_cases = df.groupby(["vendor_id", "batch_id"]).case_id.nunique()
    got_cases = {(r.vendor_id, r.batch_id): r.cases_est
                 for r in analysis_jobs.approx_distinct_cases_by_vendor_batch(spark, tables_dir).collect()}
    assert set(got_cases) == set(exact_cases.index)
    for key, n in exact_cases.items():
        assert abs(got_cases[key] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    df = failed(qc_frame(which))
    df = df[df.dispense_qty.notna()]
    got = {(r.vendor_id, r.qc_rule_no): (r.qty_p50, r.qty_p95)
           for r in analysis_jobs.approx_dispense_qty_quantiles(spark, tables_dir).collect()}
    for (v, k), g in df.groupby(["vendor_id", "qc_rule_no"]):
        values = np.sort(g.dispense_qty.to_numpy())
        n = len(values)
        for q, est in zip((0.5, 0.95), got[(v, int(k))]):
            ranks = np.flatnonzero(values == est)
            assert len(ranks) > 0
            target = q * n
            assert min(abs(r + 1 - target) for r in ranks) <= max(1.0, 0.01 * n) + 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_top_patients_bounds(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    df = failed(qc_frame(which))
    df = df[df.patient_id.notna()]
    counts = df.groupby(["vendor_id", "patient_id"]).size()
    totals = df.groupby("vendor_id").size()
    got = {(r.vendor_id, r.patient_id): r.failed_rows_est
           for r in analysis_jobs.approx_top_patients(spark, tables_dir).collect()}
    for (v, p), c in counts.items():
        n = totals[v]
        if c >= 0.01 * n:
            assert (v, int(p)) in got
        if c < 0.005 * n:
            assert (v, int(p)) not in got
    for (v, p), est in got.items():
        assert abs(est - counts[(v, p)]) <= 0.005 * totals[v]


def union_find_components(df):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in df.patient_id.dropna().astype("int64").unique():
        parent[int(p)] = int(p)
    first = {}
    for c, p in df[df.case_id.notna() & df.patient_id.notna()][["case_id", "patient_id"]] \
            .astype("int64").itertuples(index=False):
        if c in first:
            a, b = find(first[c]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[c] = p
    roots = {p: find(p) for p in parent}
    members = {}
    for p, r in roots.items():
        members.setdefault(r, []).append(p)
    return {p: (min(members[r]), len(members[r])) for p, r in roots.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_components_match_union_find(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = {r.patient_id: (r.component_id, r.component_size)
           for r in analysis_jobs.patient_case_components(spark, tables_dir).collect()}
    assert got == union_find_components(qc_frame(which))


def test_components_on_a_long_chain(spark):
    # a chain p0 - c0 - p1 - c1 - ... needs many rounds of propagation
    rows = [(i, 100 + i) for i in range(40)] + [(i, 100 + i + 1) for i in range(40)]
    df = spark.createDataFrame(rows, "case_id long, patient_id long")
    got = {r.patient_id: (r.component_id, r.component_size)
           for r in components.patient_components(df).collect()}
    assert set(got.values()) == {(100, 41)}


def test_anomaly_baseline_is_trailing(spark, sf01):
    hist = pd.read_parquet(os.path.join(sf01, "rule_count_hist.parquet"))
    per_text = hist.groupby(["vendor_name", "batch_id", "qc_rule_no", "qc_rule"], dropna=False)["count"].max().reset_index()
    totals = per_text.groupby(["vendor_name", "batch_id", "qc_rule_no"])["count"].sum()
    shares = totals / totals.groupby(["vendor_name", "batch_id"]).transform("sum")
    rows = analysis_jobs.rule_count_anomaly_flags(spark, sf01).collect()
    assert rows
    for r in rows[:300]:
        prior = [t for (v, b, k), t in shares.items()
                 if v == r.vendor_id and k == r.qc_rule_no and int(b) < int(r.batch_id)]
        assert r.hist_batches == len(prior)
        if prior:
            assert math.isclose(r.hist_mean_share, np.mean(prior))
        if len(prior) > 1:
            assert math.isclose(r.hist_stddev_share, np.std(prior, ddof=1), rel_tol=1e-6, abs_tol=1e-9)
    judged = [r for r in rows if r.hist_batches >= 4]
    assert judged and sum(r.is_anomaly for r in judged) < 0.05 * len(judged)


def test_a_spike_is_flagged_alone(spark):
    from vigilqc.operators.anomalies import rule_count_anomalies
    hist = [(f"202401{d:02d}01", "V", k, "r", 100 + (d * k) % 7) for d in range(1, 9) for k in (1, 2, 3)]
    qc = [("V", f"202402{d:02d}01", k, "r") for d in (1, 2, 3) for k in (1, 2, 3)
          for _ in range(60 if (d, k) == (2, 3) else 10)]
    flags = rule_count_anomalies(
        spark.createDataFrame(hist, "batch_id string, vendor_name string, qc_rule_no int, qc_rule string, count long"),
        spark.createDataFrame(qc, "vendor_id string, batch_id string, qc_rule_no int, qc_rule string"))
    assert {r.batch_id for r in flags.where("is_anomaly").collect()} == {"2024020201"}


def test_rerun_changes_and_gaps(spark, sf01):
    from vigilqc.plans import qc_jobs
    df = qc_frame("sf0.01")
    df = df.assign(date=pd.to_datetime(df.batch_id.str[:8], format="%Y%m%d").dt.date,
                   run=df.batch_id.str[8:10])
    runs = df.groupby(["vendor_id", "date"]).run.apply(lambda s: set(s) >= {"01", "02"})
    both = {k for k, v in runs.items() if v}
    f = failed(df)
    want = {}
    for (v, d, r, k), n in f.groupby(["vendor_id", "date", "run", "qc_rule_no"]).size().items():
        if (v, d) in both and r in ("01", "02"):
            cur = want.setdefault((v, d, int(k)), [0, 0])
            cur[0 if r == "01" else 1] += n
    got = {(r.vendor_id, r.batch_date, r.qc_rule_no): [r.first_count, r.rerun_count]
           for r in qc_jobs.batch_rerun_changes(spark, sf01).collect()}
    assert got == want
    gaps = {(r.vendor_id, r.missing_date) for r in qc_jobs.vendor_batch_gaps(spark, sf01).collect()}
    import datetime as dt
    expected = set()
    for v, g in df.groupby("vendor_id"):
        present = set(g.date)
        day = min(present) - dt.timedelta(days=min(present).weekday())
        while day <= max(present):
            if day not in present:
                expected.add((v, day))
            day += dt.timedelta(days=7)
    assert gaps == expected
