"""Finding keys that several parts of a corpus share, without a row per key.

Texts are dealt into chunks by a hash. Each chunk sends its distinct 64-bit keys once,
packed into one byte array per bucket (the key's high bits), six bytes a key. A bucket
gathers its share of all chunks, works out what the chunks need to know about their keys
and answers each chunk. Because a chunk combines its own repeats first, a key found in a
third of all texts costs one entry per chunk. Numbers of chunks and buckets follow the
size of the texts, so the memory of a group stays the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "chunk long, bucket int, keys binary, facts binary"
ANSWER = "chunk long, keys binary, facts binary"


def dealt(documents: DataFrame, chunk_bytes: int = 8 << 20) -> tuple[DataFrame, int]:
    """(chunk, doc_id, text) of all rows, and the texts' total size in bytes."""
    size = int(documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0)
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, -(-size // chunk_bytes))))
    return documents.select(chunk.alias("chunk"), "doc_id", "text"), size


def bucket_count(size: int, bucket_bytes: int = 12 << 20) -> int:
    """A power of two near one bucket per ``bucket_bytes`` of text."""
    return 1 << max(0, (size // bucket_bytes).bit_length())


def packed(keys: np.ndarray) -> bytes:
    """The low six bytes of each key; the bucket has the high bits."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def squeezed(facts: np.ndarray) -> bytes:
    """Facts as compressed bytes; those that hold text need about half the room."""
    return pa.compress(facts.tobytes(), codec="zstd", asbytes=True)


def facts_of(keys: bytes, facts: bytes, kind: str | np.dtype) -> np.ndarray:
    """The facts of packed keys, one for each."""
    size = len(keys) // 6 * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(facts, decompressed_size=size, codec="zstd", asbytes=True), kind)


def by_bucket(chunk: int, keys: np.ndarray, facts: np.ndarray, buckets: int) -> pa.Table:
    """Rows for each bucket; ``keys`` are sorted, ``facts`` has one item for each."""
    shift = np.uint64(64 - buckets.bit_length() + 1) if buckets > 1 else None
    place = (keys >> shift).astype(np.int64) if buckets > 1 else np.zeros(len(keys), np.int64)
    cuts = np.searchsorted(place, np.arange(buckets + 1))
    rows = [(b, packed(keys[i:j]), squeezed(facts[i:j])) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
    return pa.table([pa.array([chunk] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int32()),
                     pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
                    names=["chunk", "bucket", "keys", "facts"])


def answered(sent: DataFrame, kind: str, answer: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """What each chunk needs to know of its keys.

    ``answer(group, chunk, facts)`` gets one entry per key and chunk, ordered by key: the
    key's number in the bucket, the chunk's number and its fact. It returns the numbers of
    the entries to answer, some perhaps more than once, and a fact for each answer.
    """

    def gather(table: pa.Table) -> pa.Table:
        bucket, chunks = table["bucket"][0].as_py(), table["chunk"].to_pylist()
        keys = [unpacked(k.as_py()) for k in table["keys"]]
        facts = np.concatenate([facts_of(k.as_py(), f.as_py(), kind) for k, f in zip(table["keys"], table["facts"], strict=True)])
        owner = np.repeat(np.arange(len(keys), dtype=np.int32), [len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys, owner, facts = keys[order], owner[order], facts[order]
        group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
        chosen, told = answer(group, owner, facts)
        keys, owner = keys[chosen], owner[chosen]
        order = np.argsort(owner, kind="stable")
        keys, told = keys[order], told[order]
        cuts = np.searchsorted(owner[order], np.arange(len(chunks) + 1))
        rows = [(c, bucket.to_bytes(4, "little") + packed(keys[i:j]), squeezed(told[i:j]))
                for c, i, j in zip(chunks, cuts[:-1], cuts[1:], strict=True) if i < j]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                        names=["chunk", "keys", "facts"])

    return sent.groupBy("bucket").applyInArrow(gather, ANSWER)


def _marked(low: np.ndarray, bucket: np.ndarray | np.uint64) -> np.ndarray:
    """Low six bytes and bucket as one number, different for different keys.

    From 2^17 buckets on, a bucket's low bits are among the six bytes too; its bits above
    the sixteenth are folded onto those, from which they can be told again.
    """
    return low | ((bucket ^ bucket >> np.uint64(16)) & np.uint64(0xFFFF)) << np.uint64(48)


def known_keys(table: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """An answered chunk's keys, sorted, in the form that ``short`` gives, and their facts."""
    keys, facts = [np.empty(0, np.uint64)], [np.empty(0, kind)]
    for k, f in zip(table["keys"], table["facts"], strict=True):
        data = k.as_py()
        keys.append(_marked(unpacked(data[4:]), np.uint64(int.from_bytes(data[:4], "little"))))
        facts.append(facts_of(data[4:], f.as_py(), kind))
    keys, facts = np.concatenate(keys), np.concatenate(facts)
    order = np.argsort(keys, kind="stable")
    return keys[order], facts[order]


def short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Keys as they are after the exchange: bucket and low six bytes."""
    low = keys & np.uint64((1 << 48) - 1)
    if buckets == 1:
        return low
    return _marked(low, keys >> np.uint64(64 - buckets.bit_length() + 1))


def looked_up(keys: np.ndarray, known: np.ndarray, facts: np.ndarray, missing: int) -> np.ndarray:
    """The fact of each key, or ``missing``."""
    if not len(known):
        return np.full(len(keys), missing, facts.dtype)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, facts[at], facts.dtype.type(missing))

