"""Distances and telling terms equal those of comparing all shares one by one."""

import random
import re
from collections import Counter, defaultdict

import pytest

from vigilqc.llm import source_divergence


def brute(rows, least=10, most=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    price = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= least]

        def shares(n):
            size = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 2) // (size + 2 * len(kept)) for t in kept}

        groups = {s: shares(n) for (l, s), n in counts.items() if l == lang}
        whole = shares(sum((n for (l, _), n in counts.items() if l == lang), Counter()))
        for source, own in groups.items():
            pairs = [(-sum(price(own[t], p[t]) for t in kept), s.encode()) for s, p in groups.items() if s != source]
            terms = [(-price(own[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(32, 4096, 1 << 20, 200_000), (2, 9, 50, 30)])
def test_values_equal_those_of_all_shares(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK_SOURCES", "BLOCK_TERMS", "SLICE", "HELD_TERMS"), sizes, strict=True):
        monkeypatch.setattr(source_divergence, name, size)
    rng = random.Random(11)
    words = ["the", "The", "été", "ÉTÉ", "日本", "x1y", "don't", *(f"w{c}" * 2 for c in "abcdefghijklmnopq")]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "é", None]), " ".join(rng.choices(words, range(24, 0, -1), k=rng.randint(0, 40))))
            for _ in range(300)]
    # A language with too few documents, one source alone, sources without terms and a long text.
    rows += [("fr", "a", "le"), ("fr", "b", "le"), ("it", "a", "il"), ("en", "empty", None), ("en", "marks", "1 2 ..."), ("en", "a", "long " * 5000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(4)
    assert sorted(map(tuple, source_divergence.divergences(df).collect())) == brute(rows)


def test_no_documents(spark):
    assert source_divergence.divergences(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
