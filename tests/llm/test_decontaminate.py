"""Benchmark hits equal those of looking for every window at every place; no Python runs."""

import hashlib
import random
import re

from vigilqc.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for size in range(1, 14):
                if tuple(w[i:i + size]) in windows and i + size <= len(w):
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "Straße", "the", "The"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 13, 20, 40])))) for i in range(30)]
    items += [(40, items[0][1]), (41, ""), (42, None), (43, "the the the the the the the the the the the the the the the")]
    docs = []
    for i in range(120):
        w = rng.choices(vocabulary, k=rng.choice([0, 5, 50, 400]))
        for _ in range(rng.choice([0, 1, 2])):
            source = words(rng.choice(items)[1])
            at, start = rng.randint(0, len(w)), rng.randint(0, 8)
            w[at:at] = source[start:start + rng.randint(10, 30)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w).upper() if i % 9 == 0 else "-".join(w)))
    docs += [(500, None), (501, "the " * 30000), (None, items[3][1]), (7, items[5][1])]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    found = decontaminate.with_contamination(df, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "items", "contamination"]
    assert sorted((tuple(r) for r in found.select("doc_id", "contamination.*").collect()), key=str) == brute(docs, items)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontaminate.with_contamination(docs.limit(0), items).count() == 0
    assert decontaminate.with_contamination(docs, items.limit(0)).first()["contamination"]["n_hit"] == 0
