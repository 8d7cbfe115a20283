"""Removed bytes equal those of comparing every string; suffixes sort as Python sorts them."""

import hashlib
import random

import numpy as np

from tests.llm.test_word_repeats import corpus
from vigilqc.llm import byte_repeats
from vigilqc.llm.hashing import BYTE_CODES, PrefixHash
from vigilqc.llm.suffixes import Suffixes


def brute(rows, length):
    first, out = {}, []
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - length + 1 if i is not None else 0):
            first[t[p:p + length]] = min(first.get(t[p:p + length], i), i)
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1 if i is not None else 0):
            if first[t[p:p + length]] < i:
                gone[p:p + length] = b"\x01" * length
        left = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


def test_suffixes_sort_within_groups():
    rng = random.Random(6)
    data = np.frombuffer(bytes(rng.choices(b"ab", k=600)), np.uint8)
    start = np.array([rng.randrange(560) for _ in range(400)])
    group = np.sort([rng.choice([0, 1, 1, 1, 5, 9]) for _ in range(400)])
    order, same = Suffixes(data, PrefixHash(BYTE_CODES[data]), 20).classes(start, group)
    text = [data[s:s + 20].tobytes() for s in start]
    sorted_texts = [(group[i], text[i]) for i in order]
    assert sorted_texts == sorted((g, t) for g, t in zip(group, text))
    assert [a == b for a, b in zip(sorted_texts, sorted_texts[1:])] == (np.diff(same) == 0).tolist()


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats.exchange, "bucket_count", lambda size: 4)
    dealt = byte_repeats.exchange.dealt
    monkeypatch.setattr(byte_repeats.exchange, "dealt", lambda d, size: dealt(d, 20_000))
    rows = corpus()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, chunk string").repartition(3)
    for length, gram in ((50, 25), (20, 9)):
        found = byte_repeats.without_repeats(df, length, gram).collect()
        assert sorted((tuple(r)[:5] for r in found), key=str) == brute(rows, length)


def test_strings_around_a_frequent_phrase_are_spread(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats.exchange, "bucket_count", lambda size: 4)
    dealt, answered, groups = byte_repeats.exchange.dealt, byte_repeats.exchange.answered, []
    monkeypatch.setattr(byte_repeats.exchange, "dealt", lambda d, size: dealt(d, 5_000))
    monkeypatch.setattr(byte_repeats.exchange, "answered", lambda sent, *rest: groups.append(sent) or answered(sent, *rest))
    rng = random.Random(8)
    part = lambda: "".join(rng.choices("abcdefgh", k=40))
    phrase, ends = part(), [part() for _ in range(20)]
    rows = [(i, part() + phrase + rng.choice(ends)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = byte_repeats.without_repeats(df, frequent=20).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == brute(rows, 50)
    sizes = [sum(len(k) for k in r["keys"]) for r in groups[-1].groupBy("bucket").agg({"keys": "collect_list"}).toDF("bucket", "keys").collect()]
    assert len(sizes) == 4 and max(sizes) < 2 * min(sizes)


def test_no_rows(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert byte_repeats.without_repeats(df.limit(0)).count() == 0
    assert byte_repeats.without_repeats(df).first()["n_bytes"] == 1
