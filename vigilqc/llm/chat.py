"""Chat conversations as training windows of a bounded number of tokens.

Windows end between turns. Their borders follow from the turns' sizes alone, which stream
through one task per conversation in blocks, without the texts. A window repeats the
conversation's system turn and the last turns before it, both outside the loss mask, so each
assistant text is a target exactly once.

Template: ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings inside roles and texts
get a backslash after their first character (one more, where they have some already), which
no longer reads as a control string and can be undone exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilqc.llm.storage import written

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: What follows the first character of each control string of common chat templates.
CONTROL_ENDS = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
TURN = re.compile(re.escape(OPEN) + r"(.*?)\n(.*?)" + re.escape(CLOSE) + "\n", re.S)
BLOCK_TURNS = 64
SPANS = "conv_id long, window long, with_system boolean, before long, start long, stop long"
WINDOWS = "conv_id long, window long, text string, new_from int, targets array<struct<start:int,end:int>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_ENDS, r"$1$2\\$3")


def unescaped(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROL_ENDS, r"\1\2\3", text)


def token_counts(text: Column, model_path: str | None = None) -> Column:
    """SentencePiece tokens per text; the model defaults to the one in ``TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        for texts in batches:
            yield pd.Series([len(processor.encode(t)) for t in texts], dtype="int64")

    return count(text)


def placed_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text, n_tokens) with ``place`` instead of ``turn``.

    ``place`` counts a conversation's turns in the order of turn, role and text, first within
    blocks of consecutive turns, then over the blocks, so a very long conversation is spread
    over tasks.
    """
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)))
    before = Window.partitionBy("of_conv").orderBy("of_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (turns.groupBy(F.col("conv_id").alias("of_conv"), F.col("block").alias("of_block")).agg(F.count("*").alias("n"))
              .select("of_conv", "of_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before")))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    return (turns.withColumn("__place", F.row_number().over(within) - 1)
            .join(blocks, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("block") == F.col("of_block")))
            .select("conv_id", "role", "text", "n_tokens", (F.col("__place") + F.col("n_before")).alias("place")))


def _spans(budget: int, history: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds each window's turns: repeated ones from ``before``, new ones from ``start`` to ``stop``."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SPANS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)
        key = None
        for batch in batches:
            done = []
            for conv, system, turns in zip(*(batch[c].to_pylist() for c in ("conv_id", "system", "turns")), strict=True):
                if key != (conv,):
                    if key:
                        done.append((*key, window, with_system, before, start, place))
                    key, window, with_system, before, start, place = (conv,), 0, False, 0, 0, 0
                    total, system_size, recent, recent_size = 0, None, deque(), 0
                for size in (t["n_tokens"] for t in turns):
                    if place > start and total + size > budget:
                        done.append((conv, window, with_system, before, start, place))
                        window, before, start, total = window + 1, place, place, 0
                        with_system = system_size is not None and system_size + size <= budget
                        if with_system:
                            total = system_size
                        room = min(history, budget - total - size)
                        for earlier in reversed(recent):
                            if earlier > room:
                                break
                            room, total, before = room - earlier, total + earlier, before - 1
                    total += size
                    if place == 0 and system:
                        system_size = size
                    else:
                        recent.append(size)
                        recent_size += size
                        while recent_size > history:
                            recent_size -= recent.popleft()
                    place += 1
            if done:
                yield batch_of(done)
        if key:
            yield batch_of([(*key, window, with_system, before, start, place)])

    return spans


def training_windows(conversations: DataFrame, budget: int = 2048, history: int = 512,
                     model_path: str | None = None) -> DataFrame:
    """Formatted windows: text, where its new turns begin, and its targets (code points).

    Null roles and texts are empty, null turns come first, and repeated rows are turns of
    their own. System turn, history and new turns have at most ``budget`` tokens together,
    template marks included; only a turn that is larger by itself exceeds it, alone in its
    window. History takes the last turns of up to ``history`` tokens that leave room for a
    new turn; the system turn is left out where it doesn't fit beside one.
    """
    if history > budget:
        raise ValueError("history must not exceed the budget")
    filled = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    formatted = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit("\n"), escaped(F.col("text")), F.lit(f"{CLOSE}\n"))
    turns = written(placed_turns(filled.withColumn("n_tokens", token_counts(formatted, model_path))), "turns")
    system = (F.col("place") == 0) & (F.col("role") == "system")
    sizes = (turns.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block"))
             .agg(F.max(system).alias("system"), F.sort_array(F.collect_list(F.struct("place", "n_tokens"))).alias("turns")))
    spans = written(sizes.repartition("conv_id").sortWithinPartitions("conv_id", "block")
                    .mapInArrow(_spans(budget, history), SPANS), "spans").withColumnRenamed("conv_id", "of_conv")
    same = F.col("conv_id").eqNullSafe(F.col("of_conv"))
    places = (spans.repartition("of_conv", "window")
              .select("of_conv", "window", "start", F.explode(F.sequence("before", F.col("stop") - 1)).alias("at"))
              .select("of_conv", "window", "at", F.when(F.col("at") < F.col("start"), 1).otherwise(2).alias("part")))
    columns = ["conv_id", "window", "part", "place", "role", "text"]
    kept = turns.where(system).join(spans.where("with_system"), same).withColumn("part", F.lit(0))
    rows = (turns.join(places, same & (F.col("place") == F.col("at"))).select(columns).union(kept.select(columns))
            .select("conv_id", "window", "part", "place", F.col("role") == "assistant",
                    escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"))
            .repartition("conv_id", "window").sortWithinPartitions("conv_id", "window", "part", "place"))
    return rows.mapInArrow(_join_turns, WINDOWS)


def _join_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of turns with the same conversation and window."""
    key, parts, size, new_from, targets, done = None, [], 0, None, [], []

    def finished() -> list[tuple]:
        return [] if new_from is None else [(*key, "".join(parts), new_from, targets)]

    for batch in batches:
        for conv, window, part, _, assistant, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (conv, window):
                done += finished()
                key, parts, size, new_from, targets = (conv, window), [], 0, None, []
            if part == 2 and new_from is None:
                new_from = size
            head = f"{OPEN}{role}\n"
            if part == 2 and assistant:
                targets.append({"start": size + len(head), "end": size + len(head) + len(text)})
            parts.append(f"{head}{text}{CLOSE}\n")
            size += len(parts[-1])
        if done:
            yield _window_batch(done)
            done = []
    if done := finished():
        yield _window_batch(done)


def _window_batch(rows: list[tuple]) -> pa.RecordBatch:
    target = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), target]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)],
                                      ["conv_id", "window", "text", "new_from", "targets"])


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows say, read back: turns and targets of each conversation as digests.

    Windows stream through a task in order, so a long conversation needs no more memory.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
        key, state = None, None

        def row() -> pa.RecordBatch:
            turns, all_text, loss, target_text, size, count = state
            values = [key[0], turns, all_text.hexdigest(), loss, target_text.hexdigest(), size, count]
            return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64())
                                               for v in values], names)

        for batch in batches:
            for conv, text, new_from, targets in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "new_from", "targets")), strict=True):
                if key != (conv,):
                    if key:
                        yield row()
                    key, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for turn in TURN.finditer(text, new_from):
                    state[0] += 1
                    state[1].update(f"{unescaped(turn[1])}\n{unescaped(turn[2])}\n".encode())
                for target in targets:
                    said = unescaped(text[target["start"]:target["end"]])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
                state[5] += 1
        if key:
            yield row()

    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, n_windows long")
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, schema)
