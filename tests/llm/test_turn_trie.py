"""The trie of conversation beginnings equals one built from all prefixes."""

import hashlib
import random
from collections import defaultdict

from vigilqc.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, below, totals = defaultdict(list), defaultdict(list), {}
    for c, turns in own.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(totals[b][0] for b in below[node]) or 1, saved + sum(totals[b][1] for b in below[node]))
    ends = {n: ",".join(str(c) for c in sorted(m) if len(own[c]) == len(n)) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(below[n]), *totals[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def found(spark, rows):
    turns = turn_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    trie = turn_trie.conversation_trie(turns, turns.select("conv_id").distinct())
    return sorted(tuple(-1 if v is None else v for v in r) for r in turn_trie.node_digests(trie).collect())


def test_nodes_equal_those_of_all_prefixes(spark):
    rng = random.Random(3)
    rows = [(c * 40_000, t, rng.choice(["user", "assistant"]), rng.choice(["é", "hello", "ok then"]), "x")
            for c in range(120) for t in range(rng.choice([1, 2, 3, 4, 5, 9]))]
    # Repeated rows, turns with one number or none, nulls, ids below zero and a turn number far off.
    rows += rows[:7] + [(7, None, None, None, "x"), (7, 0, "user", None, None), (7, 0, "user", "a", None), (None, 1, "user", "a", None),
                        (-5, 3, "user", "hello", None), (-5, 90_000, "a", "user", None), (9, 1, "au", "ser", None), (9, 2, "", "", None)]
    assert found(spark, rows) == brute(rows)


def test_long_conversation_and_many_equal_ones(spark):
    rows = [(1, t, "user", f"turn {t % 3}", None) for t in range(5000)] + [(c, 0, "user", "turn 0", None) for c in range(2, 900)]
    assert found(spark, rows) == brute(rows)


def test_no_turns(spark):
    turns = turn_trie.numbered_turns(spark.createDataFrame([], SCHEMA))
    nobody = turns.select("conv_id")
    assert turn_trie.node_digests(turn_trie.conversation_trie(turns, nobody)).count() == 0
    silent = turn_trie.conversation_trie(turns, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [tuple(r)[:7] for r in turn_trie.node_digests(silent).collect()] == [(2, 0, None, 2, 0, 1, 0)]
