"""Removing long passages of words that repeat across documents.

Runs of 50 words are the edges of a De Bruijn graph of the corpus. Edges found in several
documents are joined through the exchange to learn their source: the first place, by
doc_id and position, where the same words stand. Along a document, edges whose sources
follow each other too form a path without branches and compact into one span with the
coordinates of its source. Edges join on 54 bits of one hash and are verified with 32 bits
of another before a source counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vigilqc.llm import anchors, exchange
from vigilqc.llm.hashing import PrefixHash, Words, in_blocks, mixed
from vigilqc.llm.storage import corpus_table

SOURCE = np.dtype([("doc", "<i8"), ("at", "<i4"), ("check", "<u4")])
SPANS = "array<struct<start:int,stop:int,source_doc:long,source_start:int>>"


def _edges(table: pa.Table, length: int, gram: int) -> Iterator[tuple[Words, np.ndarray, anchors.Windows]]:
    """Words, doc ids (null: 0, and no windows) and windows of each block of a chunk's texts."""
    ids = table["doc_id"].to_pylist()
    for row, texts in in_blocks(table["text"]):
        words, own = Words(texts), ids[row:row + len(texts)]
        named = np.array([i is not None for i in own], bool)
        yield words, np.array([i or 0 for i in own], np.int64), anchors.Windows(words.hashes, words.first, named, length, gram)


def _sources(words: Words, ids: np.ndarray, windows: anchors.Windows, length: int) -> tuple[np.ndarray, np.ndarray]:
    facts = np.empty(len(windows.start), SOURCE)
    facts["doc"], facts["at"] = ids[windows.owner], windows.start - words.first[windows.owner]
    facts["check"] = mixed(PrefixHash(mixed(words.hashes ^ np.uint64(0x5851F42D4C957F2D))).run(windows.start, windows.start + length)) >> np.uint64(32)
    return mixed(windows.hash.run(windows.start, windows.start + length)), facts


def _firsts(keys: np.ndarray, facts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by key, check, document and position, where each edge begins in it, and each entry's edge."""
    order = np.lexsort((facts["at"], facts["doc"], facts["check"], keys))
    k, c = keys[order], facts["check"][order]
    new = np.concatenate([[True], (k[1:] != k[:-1]) | (c[1:] != c[:-1])])[:len(k)]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys stand in the array more than once."""
    order = np.argsort(keys)
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    out = np.empty(len(keys), bool)
    out[order] = (same[1:] | same[:-1])[:len(keys)]
    return out


def without_repeats(documents: DataFrame, length: int = 50, gram: int = 25) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with what is left of its words.

    A word goes when a run of ``length`` words around it also starts in a document with a
    smaller doc_id. Columns: doc_id, n_words, n_removed, kept_sha256 (kept words joined by
    single spaces), spans (removed paths of edges: first word, end, and their source).
    Null texts have no words. Rows without a doc_id keep all words and are no source.
    """
    chunks, total = exchange.dealt(documents)
    buckets = exchange.bucket_count(total)

    def send_anchors(table: pa.Table) -> pa.Table:
        return anchors.anchor_table(table["chunk"][0].as_py(), (w for _, _, w in _edges(table, length, gram)), buckets)

    def send_edges(table: pa.Table, known: pa.Table) -> pa.Table:
        if not len(table) or not len(known):
            return exchange.by_bucket(0, np.empty(0, np.uint64), np.empty(0, SOURCE), buckets)
        shared, _ = exchange.known_keys(known, "u1")
        keys, facts = [], []
        for words, ids, windows in _edges(table, length, gram):
            anchors.keep_shared(windows, shared, buckets)
            k, f = _sources(words, ids, windows, length)
            keys.append(k)
            facts.append(f)
        keys, facts = np.concatenate(keys), np.concatenate(facts)
        order, first, _ = _firsts(keys, facts)
        return exchange.by_bucket(table["chunk"][0].as_py(), keys[order][first], facts[order][first], buckets)

    def earliest(group: np.ndarray, _: np.ndarray, facts: np.ndarray):
        order, first, edge = _firsts(group, facts)
        source = facts[order][first][edge]
        earlier = source["doc"] < facts["doc"][order]
        return order[earlier], source[earlier]

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        keys, sources = exchange.known_keys(known, SOURCE)
        rows: list[tuple] = []
        if len(table):
            shared = _local_sources(table, keys, sources)
            for (words, ids, _), (start, owner, source) in zip(_edges(table, length, gram), shared, strict=True):
                rows += _left(words, start, owner, source, length)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct(
            [("start", pa.int32()), ("stop", pa.int32()), ("source_doc", pa.int64()), ("source_start", pa.int32())]))]
        columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
        return pa.table([table["doc_id"].combine_chunks() if len(table) else pa.array([], pa.int64()), *columns],
                        names=["doc_id", "n_words", "n_removed", "kept_sha256", "spans"])

    def _local_sources(table: pa.Table, keys: np.ndarray, sources: np.ndarray) -> list[tuple]:
        """Each block's removed edges: from the answers, or from a smaller document of this chunk."""
        own_keys, own_facts, places = [], [], []
        for words, ids, windows in _edges(table, length, gram):
            k, f = _sources(words, ids, windows, length)
            own_keys.append(k)
            own_facts.append(f)
            places.append((windows.start, windows.owner))
        possible = _repeated(np.concatenate(own_keys)) | (exchange.looked_up(
            exchange.short(np.concatenate(own_keys), buckets), keys, np.ones(len(keys), "u1"), 0) > 0)
        possible = np.split(possible, np.cumsum([len(k) for k in own_keys])[:-1])
        own_keys, own_facts = ([x[p] for x, p in zip(own, possible, strict=True)] for own in (own_keys, own_facts))
        places = [(s[p], o[p]) for (s, o), p in zip(places, possible, strict=True)]
        cuts = np.cumsum([0, *map(len, own_keys)])
        own_keys, own_facts = np.concatenate(own_keys), np.concatenate(own_facts)
        order, first, edge = _firsts(own_keys, own_facts)
        best = np.empty_like(own_facts)
        best[order] = own_facts[order][first][edge]
        if len(keys):
            short = exchange.short(own_keys, buckets)
            at = np.minimum(np.searchsorted(keys, short), len(keys) - 1)
            told = sources[at]
            better = (keys[at] == short) & (told["check"] == own_facts["check"]) & (told["doc"] < best["doc"])
            best[better] = told[better]
        removed = best["doc"] < own_facts["doc"]
        return [(s[removed[i:j]], o[removed[i:j]], best[i:j][removed[i:j]])
                for (s, o), i, j in zip(places, cuts[:-1], cuts[1:], strict=True)]

    told = anchors.shared_anchors(chunks.groupBy("chunk").applyInArrow(send_anchors, exchange.SENT))
    by_chunk = chunks.groupBy("chunk")
    edges = by_chunk.cogroup(told.groupBy("chunk")).applyInArrow(send_edges, exchange.SENT)
    answers = exchange.answered(edges, SOURCE, earliest)
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        remove, f"doc_id long, n_words long, n_removed long, kept_sha256 string, spans {SPANS}")


def _left(words: Words, start: np.ndarray, owner: np.ndarray, source: np.ndarray, length: int) -> Iterator[tuple]:
    """Counts, digest of the kept words and removed paths of each text of a block."""
    n = len(words.starts)
    change = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)[:n + 1]
    kept = np.cumsum(change)[:n] == 0
    starts, ends = words.starts[kept], words.ends[kept]
    owners = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[kept]
    mark = np.bincount(starts, minlength=len(words.data) + 2) - np.bincount(ends, minlength=len(words.data) + 2)
    spaced = np.concatenate([words.data, np.zeros(2, np.uint8)])
    inside = np.cumsum(mark) > 0
    gap = ends[:-1][owners[:-1] == owners[1:]]
    inside[gap], spaced[gap] = True, 0x20
    cuts = np.concatenate([[0], np.cumsum(inside)])[words.offsets]
    left = spaced[inside].tobytes()
    per_text = np.bincount(owners, minlength=len(words.first) - 1)

    path = np.concatenate([[True], (start[1:] != start[:-1] + 1) | (owner[1:] != owner[:-1]) | (source["doc"][1:] != source["doc"][:-1])
                           | (source["at"][1:] != source["at"][:-1] + 1)])[:len(start)]
    begin = np.flatnonzero(path)
    end = np.append(begin[1:], len(start)) - 1 if len(begin) else begin
    path_cuts = np.searchsorted(owner[begin], np.arange(len(words.first)))
    for i in range(len(words.first) - 1):
        total = int(words.first[i + 1] - words.first[i])
        spans = [{"start": int(start[begin[j]] - words.first[i]), "stop": int(start[end[j]] - words.first[i]) + length,
                  "source_doc": int(source["doc"][begin[j]]), "source_start": int(source["at"][begin[j]])}
                 for j in range(path_cuts[i], path_cuts[i + 1])]
        yield total, total - int(per_text[i]), hashlib.sha256(left[cuts[i]:cuts[i + 1]]).hexdigest(), spans


def deduplicated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return without_repeats(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
