"""Top-k search equals scoring every pair."""

import random

from pyspark.sql import functions as F

from vigilqc.llm import topk


def brute(rows, k):
    out = []
    for q, a in rows:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_brute_force_with_ties_and_lengths(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-40, 40) for _ in range(8 if i % 7 else 3)]) for i in range(600)]
    rows += [(1000 + i, rows[12][1]) for i in range(50)] + [(2000, []), (2005, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(df, F.col("vec_id") % 5 == 0, k=4, shard_rows=100, block_rows=3)
    assert sorted(map(tuple, found.collect())) == brute(rows, 4)


def test_quantizes_and_drops_unusable_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0])],
                               "vec_id long, embedding array<float>")
    rows = df.where(topk.usable(F.col("embedding"))).select("vec_id", topk.quantized(F.col("embedding"))).collect()
    assert [tuple(r) for r in rows] == [(1, [128, -1])]


def test_fewer_rows_than_k_and_none(spark):
    df = spark.createDataFrame([(0, [1]), (5, [2]), (None, [3])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, topk.top_k(df, F.col("vec_id") == 0).collect())) == [(0, 1, 5, 2)]
    assert topk.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_a_repeated_query_asks_once(spark):
    rows = [(0, [5, 1]), (0, [5, 1]), (0, [7, 1]), (1, [2, 0]), (1, [2, 0]), (2, [1, 0]), (3, [0, 0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(df, F.col("vec_id") == 0, k=4)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 10), (0, 2, 1, 10), (0, 3, 2, 5), (0, 4, 3, 0)]


def test_copies_of_the_queries_are_not_broadcast(spark):
    rows = [(i, [i % 7, i % 11]) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(df, F.col("vec_id") % 5 == 0, k=4, shard_rows=20)
    assert sorted(map(tuple, found.collect())) == brute(rows, 4)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_of_any_width(spark):
    rows = [(i, [(-1) ** i * i * 10 ** (i % 3 * 3), 3 - i]) for i in range(200)]
    rows += [(i, [10 ** 9 + i, i, -i * 10 ** 6]) for i in range(200, 400)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(df, F.col("vec_id") % 5 == 0, k=3, shard_rows=50)
    assert sorted(map(tuple, found.collect())) == brute(rows, 3)
