"""Removing long byte strings that repeat across documents, by sorting suffixes.

Documents are cut into segments: neighbouring 50-byte strings with the same anchor. Only
segments whose anchor other documents share go to the exchange, once per chunk, and meet
there by anchor. Where all segments of an anchor are equal, their first document is known.
Otherwise the segments' suffixes are sorted; neighbours that agree in 50 bytes are one
string, and each string gets the smallest doc_id of the segments that hold it.

Where an anchor has very many different segments, each of their strings travels by itself and
meets its equals by its own hash, so the strings around one phrase are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vigilqc.llm import anchors, exchange
from vigilqc.llm.hashing import BYTE_CODES, PrefixHash, in_blocks, mixed, text_bytes
from vigilqc.llm.storage import corpus_table
from vigilqc.llm.suffixes import Suffixes

FIRST = np.dtype([("segment", "<u8"), ("doc", "<i8"), ("at", "u1"), ("count", "u1"), ("alone", "u1")])
SORTED = 16384
STEP = np.uint64(0xD6E8FEB86659FD93)


def _windows(table: pa.Table, length: int, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, anchors.Windows]]:
    """Bytes, offsets, doc ids (null: 0, and no windows) and windows of each block of texts."""
    ids = table["doc_id"].to_pylist()
    for row, texts in in_blocks(table["text"], 1 << 20):
        (data, offsets), own = text_bytes(texts), ids[row:row + len(texts)]
        named = np.array([i is not None for i in own], bool)
        yield data, offsets, np.array([i or 0 for i in own], np.int64), anchors.Windows(BYTE_CODES[data], offsets, named, length, gram)


def _segments(windows: anchors.Windows, length: int, alone: np.ndarray | bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each segment, and a hash of its bytes and its anchor's place.

    Windows marked in ``alone`` are segments of their own.
    """
    start, owner, anchor = windows.start, windows.owner, windows.anchor
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])[:len(start)] | alone
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    lead = (anchor[first] - start[first]).astype(np.uint64)
    return first, last, mixed(windows.hash.run(start[first], start[last] + length) + lead * STEP)


def without_repeats(documents: DataFrame, length: int = 50, gram: int = 25, frequent: int = SORTED) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with what is left of its UTF-8 bytes.

    A byte goes when a string of ``length`` bytes around it also starts in a document with
    a smaller doc_id. Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256, spans (start and end byte of each run). Null texts are empty. Rows without
    a doc_id keep all bytes and take nothing from others. The strings of anchors with more
    than ``frequent`` segments are spread over tasks.
    """
    chunks, total = exchange.dealt(documents, 4 << 20)
    buckets = exchange.bucket_count(total)
    widest = 2 * length - gram
    sent_kind = np.dtype([("doc", "<i8"), ("many", "u1"), ("alone", "u1"), ("lead", "u1"), ("size", "u1"), ("bytes", "u1", (widest,))])

    def send_anchors(table: pa.Table) -> pa.Table:
        return anchors.anchor_table(table["chunk"][0].as_py(), (w[-1] for w in _windows(table, length, gram)), buckets,
                                    lambda windows: _segments(windows, length)[2])

    def send_segments(table: pa.Table, known: pa.Table) -> pa.Table:
        keys, hashes, facts = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, sent_kind)]
        if len(table) and len(known):
            shared, level = exchange.known_keys(known, "u1")
            for data, _, ids, windows in _windows(table, length, gram):
                anchors.keep_shared(windows, shared, buckets)
                alone = exchange.looked_up(exchange.short(windows.keys(), buckets), shared, level, 0) > 1
                first, last, segment = _segments(windows, length, alone)
                order = np.lexsort((ids[windows.owner[first]], segment))
                s, d = segment[order], ids[windows.owner[first]][order]
                new = np.flatnonzero(np.concatenate([[True], s[1:] != s[:-1]])[:len(s)])
                last_of = np.append(new[1:], len(s)) - 1 if len(new) else new
                chosen = order[new]
                out = np.zeros(len(new), sent_kind)
                begin, end = windows.start[first[chosen]], windows.start[last[chosen]] + length
                out["doc"], out["many"] = d[new], d[new] != d[last_of]
                out["lead"], out["size"] = windows.anchor[first[chosen]] - begin, end - begin
                place = begin[:, None] + np.arange(widest)
                out["bytes"] = np.where(place < end[:, None], data[np.minimum(place, len(data) - 1)], 0) if len(new) else 0
                out["alone"] = alone[first[chosen]]
                keys.append(np.where(out["alone"] > 0, s[new], windows.keys()[first[chosen]]))
                hashes.append(s[new])
                facts.append(out)
        keys, hashes, facts = map(np.concatenate, (keys, hashes, facts))
        order = np.lexsort((facts["doc"], hashes, keys))
        keys, hashes, facts = keys[order], hashes[order], facts[order]
        new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
        if len(new):
            many = np.maximum.reduceat(facts["many"], new) | (facts["doc"][new] != facts["doc"][np.append(new[1:], len(keys)) - 1])
            keys, facts = keys[new], facts[new]
            facts["many"] = many
        return exchange.by_bucket(table["chunk"][0].as_py() if len(table) else 0, keys, facts, buckets)

    def first_documents(group: np.ndarray, _: np.ndarray, facts: np.ndarray):
        entries, told, at = [np.empty(0, np.int64)], [np.empty(0, FIRST)], 0
        while at < len(group):  # whole groups, about SORTED segments at a time
            stop = int(np.searchsorted(group, group[min(at + SORTED, len(group)) - 1], side="right"))
            entry, first = _first_documents(group[at:stop] - group[at], facts[at:stop], length)
            entries.append(entry + at)
            told.append(first)
            at = stop
        return np.concatenate(entries), np.concatenate(told)

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        _, told = exchange.known_keys(known, FIRST)
        told = told[np.argsort(told["segment"])]
        single = told[told["alone"] > 0]
        low = np.uint64((1 << 22) - 1)
        by_itself = np.zeros(int(low) + 1, bool)
        by_itself[single["segment"] & low] = True
        rows: list[tuple] = []
        for data, offsets, ids, windows in _windows(table, length, gram) if len(table) else ():
            first, _, segment = _segments(windows, length)
            begin, end = (np.searchsorted(told["segment"], segment, side) for side in ("left", "right"))
            runs = end - begin
            part = np.repeat(np.arange(len(first)), runs)
            run = told[np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(begin, runs)]
            gone = run["doc"] < ids[windows.owner[first[part]]]
            start, count = windows.start[first[part[gone]]] + run["at"][gone], run["count"][gone].astype(np.int64)
            if len(single):
                each, _, string = _segments(windows, length, True)
                # Most strings differ from all that were sent by themselves in their low bits already.
                maybe = by_itself[string & low]
                each, string = each[maybe], string[maybe]
                source = exchange.looked_up(string, single["segment"], single["doc"], np.iinfo(np.int64).max)
                each = each[source < ids[windows.owner[each]]]
                start, count = np.append(start, windows.start[each]), np.append(count, np.ones(len(each), np.int64))
            rows += _left(data, offsets, start, start + count - 1 + length)
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string(), span))]
        return pa.table([table["doc_id"].combine_chunks() if len(table) else pa.array([], pa.int64()), *columns],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    by_chunk = chunks.groupBy("chunk")
    shared = anchors.shared_anchors(by_chunk.applyInArrow(send_anchors, exchange.SENT), frequent)
    segments = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(send_segments, exchange.SENT)
    answers = exchange.answered(segments, sent_kind, first_documents)
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:int,stop:int>>")


def _first_documents(group: np.ndarray, facts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each sent segment, runs of its strings with the smallest doc_id that has them."""
    width = facts["bytes"].shape[1]
    data = np.ascontiguousarray(facts["bytes"]).ravel()
    hashes = PrefixHash(BYTE_CODES[data])
    begin, size = np.arange(len(facts)) * width, facts["size"].astype(np.int64)
    segment = mixed(hashes.run(begin, begin + size) + facts["lead"].astype(np.uint64) * STEP)

    order = np.lexsort((segment, group))
    s, g = segment[order], group[order]
    new = np.concatenate([[True], (s[1:] != s[:-1]) | (g[1:] != g[:-1])])[:len(s)]
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(facts["doc"][order], first)
    entries = np.diff(np.append(first, len(s)))
    several = (np.maximum.reduceat(facts["many"][order], first) > 0) | (entries > 1)
    head, group_of = order[first], g[first]
    rivals = np.bincount(group_of)[group_of] > 1

    strings = size[head] - length + 1
    at = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    part = np.repeat(np.arange(len(head)), strings)
    source = least[part]
    sort = np.flatnonzero(rivals[part])
    if len(sort):
        place = facts["lead"][head][part[sort]].astype(np.int64) - at[sort] + width
        aligned = group_of[part[sort]].astype(np.int64) * (4 * width) + place
        # A string whose hash no other has is equal to none and needs no place in the order.
        content = begin[head][part[sort]] + at[sort]
        string = mixed(hashes.run(content, content + length) + aligned.astype(np.uint64) * STEP)
        alike = np.argsort(string)
        same = string[alike][1:] == string[alike][:-1]
        twin = np.zeros(len(sort), bool)
        twin[alike[1:][same]] = twin[alike[:-1][same]] = True
        sort, aligned = sort[twin], aligned[twin]
    if len(sort):
        by_group = np.argsort(aligned, kind="stable")
        sort = sort[by_group]
        order_in, string = Suffixes(data, hashes, length).classes(begin[head][part[sort]] + at[sort], aligned[by_group])
        begins = np.flatnonzero(np.diff(string, prepend=-1))
        source[sort[order_in]] = np.minimum.reduceat(source[sort[order_in]], begins)[string]

    useful = several[part] | (source < least[part])
    run = np.concatenate([[True], (part[1:] != part[:-1]) | (source[1:] != source[:-1]) | (useful[1:] != useful[:-1])])[:len(part)]
    starts = np.flatnonzero(run)
    counts = np.diff(np.append(starts, len(part)))
    starts, counts = starts[useful[starts]], counts[useful[starts]]
    told = np.zeros(len(starts), FIRST)
    told["segment"], told["doc"], told["at"], told["count"] = segment[head][part[starts]], source[starts], at[starts], counts
    told["alone"] = facts["alone"][head][part[starts]]

    class_of = np.cumsum(new) - 1
    from_run = np.searchsorted(part[starts], np.arange(len(head) + 1))
    runs = np.diff(from_run)[class_of]
    entry = np.repeat(order, runs)
    number = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(from_run[:-1][class_of], runs)
    return entry, told[number]


def _left(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Iterator[tuple]:
    """Counts, digest of the kept bytes and removed runs of each text of a block."""
    change = np.bincount(start, minlength=len(data) + 1) - np.bincount(stop, minlength=len(data) + 1)
    gone = np.cumsum(change)[:len(data)] > 0
    for i, j in zip(offsets[:-1], offsets[1:], strict=True):
        own = gone[i:j]
        if not own.any():
            yield int(j - i), 0, 0, hashlib.sha256(data[i:j]).hexdigest(), []
            continue
        edge = np.flatnonzero(np.diff(own.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
        spans = [{"start": a, "stop": b} for a, b in edge.reshape(-1, 2).tolist()]
        yield int(j - i), int(own.sum()), len(spans), hashlib.sha256(data[i:j][~own]).hexdigest(), spans


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the byte strings that an earlier document has."""
    return without_repeats(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
