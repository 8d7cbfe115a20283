"""Byte-level BPE: a segment tree over adjacent pairs finds each merge.

A word begins as its bytes. Every token but the last owns a leaf with the rank of the pair it
forms with the next one; inner nodes hold the least of their leaves, so the root names the
leftmost pair of lowest rank. A merge changes three leaves and the nodes above them, and the
word is done when the root holds no rank. Long unbroken runs of characters therefore cost
n log n. The trees of short new words are changed together, one merge of each at a time; words
already seen in a worker are remembered.

Ids equal those of the tokenizers library for the same file. Which characters are letters or
digits follows the installed regex package, whose Unicode version may know a few more.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from vigilqc.llm.hashing import in_blocks
from vigilqc.llm.storage import corpus_table, kept

#: How byte-level vocabularies split text before merging: endings, letters, digits, marks, spaces.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED, SLICE = 300_000, 1 << 20
#: Bytes of text whose new words are merged together, and bytes up to which a word is short.
TOGETHER, SHORT = 1 << 22, 64
#: Leaves of trees that are changed together, few enough for a processor's cache.
CACHED = 1 << 16
NO_PAIR = 1 << 62


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for those from U+0100 on.
    """
    seen = [chr(b) if 0x21 <= b <= 0x7E or 0xA1 <= b != 0xAD else "" for b in range(256)]
    spare = iter(range(256, 512))
    return [c or chr(next(spare)) for c in seen]


class PairMerges:
    """Vocabulary and merge ranks of a tokenizer file with a byte-level BPE model."""

    def __init__(self, file: bytes) -> None:
        spec = json.loads(file)
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split["add_prefix_space"] and not spec["normalizer"] and not model.get("dropout") and not model.get("ignore_merges")
                 and not any(t[o] for t in added for o in ("single_word", "lstrip", "rstrip")))
        if not plain:
            raise ValueError("not a plain byte-level BPE tokenizer file")
        vocabulary, letters = model["vocab"], byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.first = [vocabulary[c] for c in letters]
        self.text = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in added)]))
        for token, i in vocabulary.items():
            self.text[i] = bytes(map(byte_of.__getitem__, token))
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.byte_ids, self.merged_ids = np.array(self.first), np.array(self.merged)
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.special = {t["content"]: t["id"] for t in added}
        for content, i in self.special.items():
            self.text[i] = content.encode()
        self.words = regex.compile(WORDS)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.apart = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if self.special else None
        self.known: dict[str, bytes] = {}

    def word(self, content: bytes) -> list[int]:
        """Ids of one word, merged pair by pair as the tree's root says."""
        ids, size, ranks = [self.first[b] for b in content], len(content), self.ranks
        leaves = 1 << max(0, size - 1).bit_length()
        tree = [NO_PAIR] * (2 * leaves)
        for i, pair in enumerate(zip(ids, ids[1:])):
            rank = ranks.get(pair)
            if rank is not None:
                tree[leaves + i] = rank << 32 | i
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(leaf: int, value: int) -> None:
            node = leaves + leaf
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        def pair(left: int, right: int) -> int:
            rank = ranks.get((ids[left], ids[right]))
            return NO_PAIR if rank is None else rank << 32 | left

        after, before = list(range(1, size + 1)), list(range(-1, size))
        while tree[1] != NO_PAIR:
            at = tree[1] & 0xFFFFFFFF
            gone = after[at]
            ids[at], ids[gone] = self.merged[tree[1] >> 32], -1
            after[at] = follower = after[gone]
            before[follower] = at
            put(gone, NO_PAIR)
            put(at, pair(at, follower) if follower < size else NO_PAIR)
            if before[at] >= 0:
                put(before[at], pair(before[at], at))
        return [i for i in ids if i >= 0]

    def _ranked(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaves of the pairs ``left`` and ``right``; an id below zero is no token."""
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[found] == key, self.by_key[found] << 32 | at, NO_PAIR)

    def short_words(self, words: list[bytes], leaves: int) -> list[bytes]:
        """Packed ids of words of up to ``leaves`` bytes, as ``word`` finds them for each."""
        data = np.frombuffer(b"".join(w.ljust(leaves, b"\0") for w in words), np.uint8).reshape(-1, leaves).T
        place, word = np.arange(leaves + 1)[:, None], np.arange(len(words))
        ids = np.full((leaves + 1, len(words)), -1, np.int64)
        ids[:-1] = np.where(place[:-1] < np.array([len(w) for w in words]), self.byte_ids[data], -1)
        tree = np.full((2 * leaves, len(words)), NO_PAIR, np.int64)
        tree[leaves:] = self._ranked(ids[:-1], ids[1:], place[:-1])
        level = leaves
        while level > 1:
            tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
            level //= 2
        after, before = np.repeat(place + 1, len(words), 1), np.repeat(place - 1, len(words), 1)
        while True:
            root = tree[1, word]
            word, root = word[root != NO_PAIR], root[root != NO_PAIR]
            if not len(word):
                break
            at = root & 0xFFFFFFFF
            gone = after[at, word]
            follower = after[gone, word]
            ids[at, word], ids[gone, word] = self.merged_ids[root >> 32], -1
            after[at, word], before[follower, word] = follower, at
            earlier = before[at, word]
            tree[leaves + gone, word] = NO_PAIR
            tree[leaves + at, word] = self._ranked(ids[at, word], ids[follower, word], at)
            # Without an earlier token, the last leaf is written, which never has a pair.
            earlier = np.where(earlier < 0, leaves - 1, earlier)
            tree[leaves + earlier, word] = np.where(earlier < at, self._ranked(ids[earlier, word], ids[at, word], earlier), tree[leaves + earlier, word])
            node, owner = leaves + np.concatenate([gone, at, earlier]), np.concatenate([word] * 3)
            while node[0] > 1:
                node >>= 1
                tree[node, owner] = np.minimum(tree[2 * node, owner], tree[2 * node + 1, owner])
        ids = ids[:-1].T
        ends = 4 * np.cumsum((ids >= 0).sum(axis=1))
        packed = ids[ids >= 0].astype("<u4").tobytes()
        return [packed[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        new = [(w, w.encode()) for w in words.difference(self.known)]
        size = 1
        while size <= SHORT:
            found = [n for n in new if size // 2 < len(n[1]) <= size]
            for at in range(0, len(found), CACHED // size):
                some = found[at:at + CACHED // size]
                self.known.update(zip([w for w, _ in some], self.short_words([b for _, b in some], size)))
            size *= 2
        self.known.update((w, np.array(self.word(b), "<u4").tobytes()) for w, b in new if len(b) > SHORT)

    def split(self, text: str) -> Iterator[list[str]]:
        """The words of a text, slice by slice; a slice's last word may go on and is found again."""
        at, step = 0, SLICE
        while at < len(text):
            found = self.words.findall(text, at, at + step)
            if at + step < len(text):
                if len(found) == 1:
                    step *= 2
                    continue
                found.pop()
            at, step = at + sum(map(len, found)), SLICE
            yield found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers.

        A special token's string in a text is that token.
        """
        out, held, size = [[] for _ in texts], [], 0

        def finish() -> None:
            self._learn(set().union(*(words for _, words in held)))
            for row, words in held:
                out[row].append(b"".join(map(self.known.__getitem__, words)))
            held.clear()

        for row, text in enumerate(texts):
            for part in self.apart.split(text) if self.apart else [text]:
                if part in self.special:
                    finish()
                    out[row].append(self.special[part].to_bytes(4, "little"))
                    continue
                for words in self.split(part):
                    held.append((row, words))
                    size += len(words)
                    if size > TOGETHER // 4:
                        finish()
                        size = 0
        finish()
        return list(map(b"".join, out))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, array("i", ids.tobytes()))).decode("utf-8", "replace")


def _loaded(file: bytes) -> PairMerges:
    return kept((PairMerges, file), lambda: PairMerges(file))


def tokenizer_file(path: str | None = None) -> bytes:
    """A tokenizer file's content; by default that in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def _ids(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Each row's ids; a null row has none."""
    for row in column:
        yield row.values.to_numpy() if row.is_valid else np.empty(0, np.int32)


def encoded(texts: DataFrame, tokenizer: bytes) -> DataFrame:
    """(doc_id, token_ids) of every row of ``texts`` (doc_id, text); null and empty texts have no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_blocks(batch["text"], TOGETHER):
                found = _loaded(tokenizer).encode([t or "" for t in texts.to_pylist()])
                offsets = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), ids], ["doc_id", "token_ids"])

    return texts.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decoded(tokens: DataFrame, tokenizer: bytes) -> DataFrame:
    """(doc_id, text) of every row of ``tokens`` (doc_id, token_ids); null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(_loaded(tokenizer).decode, _ids(batch["token_ids"])), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(tokens: DataFrame, tokenizer: bytes) -> DataFrame:
    """Number of ids, and digests of the ids and of the text that they decode to."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                     hashlib.sha256(_loaded(tokenizer).decode(ids).encode()).hexdigest()) for ids in _ids(batch["token_ids"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()), *(
                pa.array([r[i] for r in rows], pa.string()) for i in (1, 2))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def merged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, as digests, with that of their decoding."""
    tokenizer = tokenizer_file()
    return token_digests(encoded(corpus_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
