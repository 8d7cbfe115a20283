"""Removed passages equal those of comparing every run of words; spans name real sources."""

import hashlib
import random
import re

from vigilqc.llm import word_repeats


def brute(rows, length):
    first, out = {}, []
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, w in texts:
        for p in range(len(w) - length + 1 if i is not None else 0):
            key = tuple(w[p:p + length])
            first[key] = min(first.get(key, i), i)
    for i, w in texts:
        gone = {q for p in range(len(w) - length + 1 if i is not None else 0)
                if first[tuple(w[p:p + length])] < i for q in range(p, p + length)}
        left = " ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return sorted(out, key=str)


def corpus(join=" "):
    rng = random.Random(9)
    vocabulary = ["a", "b", "É", "é", "long-word", "x,"]
    shared = [rng.choices(vocabulary, k=rng.randint(8, 60)) for _ in range(12)]
    rows = []
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 30, 90]))
        for _ in range(rng.choice([0, 1, 3])):
            source = rng.choice(shared)
            at, start = rng.randint(0, len(words)), rng.randint(0, 6)
            words[at:at] = source[start:]
        rows.append((rng.randint(-5, 10**12) if i else -7, rng.choice([join, "\n", " \t"]).join(words)))
    rows += [(1, None), (2, ""), (3, " \n"), (None, rows[5][1]), (8, rows[5][1]), (8, rows[5][1]), (9, "y " * 40000), (10, "y " * 30000)]
    return rows


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(word_repeats.exchange, "bucket_count", lambda size: 4)
    dealt = word_repeats.exchange.dealt
    monkeypatch.setattr(word_repeats.exchange, "dealt", lambda d: dealt(d, 20_000))
    rows = corpus()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, chunk string").repartition(3)
    found = word_repeats.without_repeats(df, length=12, gram=6).collect()
    assert sorted((tuple(r)[:4] for r in found), key=str) == brute(rows, 12)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for r in found:
        for s in r["spans"]:
            size = s["stop"] - s["start"]
            source = words[s["source_doc"]][s["source_start"]:s["source_start"] + size]
            assert s["source_doc"] < r["doc_id"] and source == words[r["doc_id"]][s["start"]:s["stop"]]


def test_no_rows(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert word_repeats.without_repeats(df.limit(0)).count() == 0
    assert word_repeats.without_repeats(df).first()["n_words"] == 1
