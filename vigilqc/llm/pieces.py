"""SentencePiece encoding by the best-scoring path, split over tasks for giant texts.

The best segmentation of a text maximises the sum of its pieces' scores. A piece may cross
a chunk's border by up to L-1 characters, so a chunk acts on the state "characters already
covered when it begins" as an L x L matrix of best scores, and chunks combine by the
associative max-plus product. A scan over a text's small matrices finds the state at every
border; then each chunk is traced back on its own.

No piece continues across the start of a run of spaces, so paths meet there: a chunk's
matrix is the sum of a short head, a middle and a short tail, and segmented words are
remembered. Paths also meet between a letter and a mark that no piece joins to letters,
so a word is learned once, whatever punctuation follows it.

Characters without a piece become UTF-8 byte pieces, which makes decoding exact.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.llm.storage import corpus_table, kept

LETTERS = "A-Za-z\u00C0-\u1FFF"
REMEMBERED = 400_000
BYTE_SCORE = -25.0


class PieceModel:
    """Pieces and scores of a SentencePiece model file.

    A unigram model's scores are log probabilities. A BPE model's are negative merge
    ranks; Zipf's law turns those into log probabilities.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        scores = {i: source.get_score(i) for i in range(size)
                  if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))}
        by_rank = all(s == int(s) for s in scores.values())
        total = math.log(math.log(max(3, len(scores))))
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [source.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        self.pieces = {self.text[i].decode(): (-math.log(2.7 - s) - total if by_rank else s, i) for i, s in scores.items()}
        self.longest = max(map(len, self.pieces))
        self.begun: dict = {p[:n]: None for p in self.pieces for n in range(1, len(p))}
        self.begun |= {p: (score, (i,)) for p, (score, i) in self.pieces.items()}
        if any(re.search("[^ ] ", p) for p in self.pieces):
            raise ValueError("a piece continues across the start of a run of spaces")
        self.units = self._units()
        self.known: dict[str, tuple[int, ...]] = {}

    def _units(self) -> re.Pattern:
        """Splits a text where no piece of this model can cross."""
        beside = re.compile(f"(?=([{LETTERS}][^{LETTERS}]|[^{LETTERS}][{LETTERS}]))", re.S)
        joined = set("".join(chain.from_iterable(map(beside.findall, self.pieces))))
        marks = "".join(re.escape(c) for c in map(chr, range(128)) if not c.isalnum() and c not in joined | {" "})
        apart = f" *+[{LETTERS}]++(?=[{marks} ]|\\Z)| *+[{marks}]++(?=[{LETTERS}])|" if marks else ""
        return re.compile(apart + " *[^ ]+| +")

    def steps(self, text: str, at: int) -> list[tuple[int, float, tuple[int, ...]]]:
        """The pieces that can start at ``at``: end, score and ids."""
        found = []
        for end in range(at + 1, len(text) + 1):
            piece = self.begun.get(text[at:end], 0)
            if piece == 0:
                break
            if piece:
                found.append((end, *piece))
        if text[at] not in self.pieces:
            raw = text[at].encode()
            found.append((at + 1, BYTE_SCORE * len(raw), tuple(self.bytes[b] for b in raw)))
        return found

    def unit(self, text: str) -> tuple[float, tuple[int, ...]]:
        """Best score and ids of a run of characters."""
        size, begun = len(text), self.begun
        best, back, ids = [0.0] + [-math.inf] * size, [0] * (size + 1), [()] * (size + 1)
        for at in range(size):
            reached = best[at]
            if not begun.get(text[at]):
                end, score, raw = self.steps(text, at)[-1]
                if reached + score > best[end]:
                    best[end], back[end], ids[end] = reached + score, at, raw
            for end in range(at + 1, size + 1):
                piece = begun.get(text[at:end], 0)
                if piece:
                    if reached + piece[0] > best[end]:
                        best[end], back[end], ids[end] = reached + piece[0], at, piece[1]
                elif piece == 0:
                    break
        found, at = [], size
        while at:
            found.append(ids[at])
            at = back[at]
        return best[-1], tuple(chain.from_iterable(reversed(found)))

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which a first space has been put before the first word."""
        units = self.units.findall(text)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        for unit in set(units).difference(self.known):
            self.known[unit] = self.unit(unit)[1]
        return list(chain.from_iterable(map(self.known.__getitem__, units)))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode()[1:]

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Best scores from each entry state to each exit state of a chunk of ``size`` characters.

        ``text`` goes on for up to L-1 characters after the chunk.
        """
        width = self.longest
        cuts = [m.start() + 1 for m in re.finditer("[^ ] ", text[:size + 1]) if m.start() + 1 >= width - 1]
        if not cuts:
            return np.stack([self._forward(text, i, size) for i in range(width)])
        first, last = cuts[0], cuts[-1]
        to_cut = [-math.inf] * first + [0.0]
        for at in reversed(range(first)):
            to_cut[at] = max((score + to_cut[end] for end, score, _ in self.steps(text[:first], at)), default=-math.inf)
        middle = sum(self.unit(u)[0] for u in self.units.findall(text[first:last]))
        return np.array(to_cut[:width])[:, None] + middle + self._forward(text[last:], 0, size - last)[None, :]

    def _forward(self, text: str, start: int, size: int) -> np.ndarray:
        best = [-math.inf] * (size + self.longest)
        if start < len(best):
            best[start] = 0.0
        for at in range(start, min(size, len(text))):
            if best[at] > -math.inf:
                for end, score, _ in self.steps(text, at):
                    best[end] = max(best[end], best[at] + score)
        return np.array(best[size:])


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product: the matrix of two neighbouring chunks as one."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at the start of each chunk and at the end, on the best path of the whole text."""
    reached = [np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf)[None, :]]
    for m in matrices:
        reached.append(combined(reached[-1], m))
    states = [0]
    for before, m in zip(reversed(reached[:-1]), reversed(matrices), strict=True):
        states.append(int(np.argmax(before[0] + m[:, states[-1]])))
    return states[::-1]


def _loaded(model: bytes) -> PieceModel:
    return kept((PieceModel, model), lambda: PieceModel(model))


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content; by default that in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Record batches of rows whose last items' lengths sum to about ``most``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def encoded(texts: DataFrame, model: bytes, chunk_chars: int = 1 << 15) -> DataFrame:
    """(doc_id, token_ids, exact) of every row of ``texts`` (doc_id, text).

    ``exact`` tells that decoding the ids gives the text back. A null text has null ids; an
    empty one has the id of the space that every text begins with.
    """
    result = pa.schema([("doc_id", pa.int64()), ("exact", pa.bool_()), ("token_ids", pa.list_(pa.int32()))])
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    text = text.as_py()
                    ids = None if text is None else pieces.encode(" " + text)
                    yield doc_id, ids is None or pieces.decode(ids) == text, ids or []

        for batch in _batches(rows(), result):
            yield batch

    small = texts.where(~giant).where("text IS NOT NULL").mapInArrow(encode, "doc_id long, exact boolean, token_ids array<int>")
    empty = texts.where("text IS NULL").selectExpr("doc_id", "true AS exact", "CAST(NULL AS array<int>) AS token_ids")
    return small.union(empty).union(_encoded_giants(texts.where(giant), model, chunk_chars)).select("doc_id", "token_ids", "exact")


def _encoded_giants(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    part = pa.schema([("doc_id", pa.int64()), ("digest", pa.string()), ("part", pa.int32()), ("size", pa.int32()), ("text", pa.string())])
    keys = ["doc_id", "digest"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = _loaded(model).longest - 1

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, digest, text in zip(*(batch[c] for c in ("doc_id", "digest", "text")), strict=True):
                    text = " " + text.as_py()
                    for n, at in enumerate(range(0, len(text), chunk_chars)):
                        yield doc_id.as_py(), digest.as_py(), n, min(chunk_chars, len(text) - at), text[at:at + chunk_chars + ahead]

        return _batches(rows(), part)

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_loaded(model).matrix(t.as_py(), s.as_py()).tobytes() for t, s in zip(batch["text"], batch["size"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], batch["part"], pa.array(found, pa.binary())],
                                             [*keys, "part", "matrix"])

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        matrices = [np.frombuffer(m.as_py()) for m in table["matrix"]]
        width = math.isqrt(len(matrices[0]))
        states = border_states([m.reshape(width, width) for m in matrices])
        return table.drop_columns("matrix").append_column("enter", pa.array(states[:-1], pa.int32())).append_column("leave", pa.array(states[1:], pa.int32()))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_loaded(model).encode(t[i:s + j]) for t, s, i, j in
                     zip(*(batch[c].to_pylist() for c in ("text", "size", "enter", "leave")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], batch["part"], pa.array(found, pa.list_(pa.int32()))],
                                             [*keys, "part", "ids"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            exact = [hashlib.sha256(_loaded(model).decode(i.as_py()).encode()).hexdigest() == d.as_py()
                     for i, d in zip(batch["token_ids"], batch["digest"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(exact, pa.bool_()), batch["token_ids"]], ["doc_id", "exact", "token_ids"])

    giants = texts.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"),
                          F.sha2("text", 256).alias("digest"), "text")
    copies = giants.groupBy(*keys, "unnamed").agg(F.count("*").alias("copies"))
    parts = giants.dropDuplicates(keys).select(*keys, "text").mapInArrow(
        split, "doc_id long, digest string, part int, size int, text string")
    states = (parts.mapInArrow(transfer, "doc_id long, digest string, part int, matrix binary").groupBy(*keys)
              .applyInArrow(scan, "doc_id long, digest string, part int, enter int, leave int"))
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda p: p["ids"]))
    whole = (parts.join(states, [*keys, "part"]).mapInArrow(trace, "doc_id long, digest string, part int, ids array<int>")
             .groupBy(*keys).agg(ids.alias("token_ids")))
    repeated = whole.join(copies, keys).select(
        F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "digest", "token_ids",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
    return repeated.select("doc_id", "digest", "token_ids").mapInArrow(compare, "doc_id long, exact boolean, token_ids array<int>")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return encoded(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"), model_bytes())


def tokenized_corpus(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The last corpus stage: token ids of every document that is left."""
    return encoded(documents.select("doc_id", "text"), model_bytes())
