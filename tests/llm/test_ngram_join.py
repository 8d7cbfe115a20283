"""Components of near duplicates equal those of comparing all pairs."""

import random
import re

import pytest

from vigilqc.llm import ngram_join


def brute(rows, percent=80):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {(i, len(sets[i]), find(i)) for i in ids}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    line = " ".join(rng.choices(vocabulary, k=30))
    out = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([6, 20, 60, 200]))
        for _ in range(rng.choice([1, 1, 3, 8])):
            words = base[:]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            out.append(" ".join(words) + (f"\n{line}" if rng.random() < 0.4 else ""))
    hot = rng.choices(vocabulary, k=80)
    for _ in range(60):
        words = hot[:]
        words[rng.randrange(80)] = rng.choice(vocabulary)
        out.append(" ".join(words))
    out += ["", None, " \t\n", "One two", "one TWO", "É x", "é x", "a b c d e", "a b c d e", line, line, "x " * 60000]
    rng.shuffle(out)
    return [(3 * i, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("sizes", [(64, 256), (1, 7)])
def test_components_equal_all_pairs(spark, rows, monkeypatch, sizes):
    monkeypatch.setattr(ngram_join, "LONG_LIST", sizes[0])
    monkeypatch.setattr(ngram_join, "BLOCK", sizes[1])
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string").repartition(5)
    assert {tuple(r) for r in ngram_join.near_duplicates(df).collect()} == brute(rows)


def test_stage_keeps_one_of_each(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, prefix string")
    kept = ngram_join.one_of_each_component(spark, df, "")
    assert {r["doc_id"] for r in kept.collect()} == {c for _, _, c in brute(rows)}
    assert kept.columns == df.columns


def test_stage_keeps_repeated_rows_once(spark):
    rows = [("a b c", 5), ("a b c", 5), ("a b c", 6), ("d e f", 5), ("a b c", None), ("a b c", None), ("x", None), (None, 7), (None, 7)]
    kept = ngram_join.one_of_each_component(spark, spark.createDataFrame(rows, "text string, doc_id long"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(set(rows) - {("a b c", 6)}, key=str)


def test_no_rows_and_rows_without_id(spark):
    df = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c")], "doc_id long, text string")
    assert ngram_join.near_duplicates(df.limit(0)).count() == 0
    assert sorted(ngram_join.near_duplicates(df).collect(), key=str) == [(5, 1, 5), (5, 1, 5), (None, 1, None)]


@pytest.mark.parametrize("copies", [65_536, 65_537])
def test_very_many_equal_texts_are_one_component(spark, copies):
    df = spark.range(copies).selectExpr("id AS doc_id", "'the same few words again and again' AS text")
    found = ngram_join.near_duplicates(df).groupBy("component_id").count().collect()
    assert [tuple(r) for r in found] == [(0, copies)]
    assert [r["doc_id"] for r in ngram_join.one_of_each_component(spark, df, "").collect()] == [0]
