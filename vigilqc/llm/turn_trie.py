"""The trie of the beginnings that conversations share, built by cutting depths in half.

A trie node stands for a sequence of first turns; the conversations that begin with it are
its members. The trie shows how many tokens a cache of shared beginnings saves.

Every conversation is cut at half its possible length, each half again at its half, down to
single turns. Going up, two neighbouring segments get one name. Going down, all sequences of
one level are cut at once: equal upper halves become one sequence, named by its smallest
member, and the lower halves go on as sequences below that node. So a beginning that a third
of all conversations share is one row from its first cut on, and a trie of depth d takes
log2(d) rounds.

Subtree totals are grafted the same way. Each node knows an ancestor 2^k turns above it for
every k that divides its depth. Totals of ever taller slices are summed upwards; then the
nodes at half depth, whose totals are complete first, complete those between them.

A node is identified by its smallest member and its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilqc.llm.storage import written

TOTALS = ["n_leaves", "saved_chars"]


class TurnTrie(NamedTuple):
    """``nodes``: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars, ending.

    ``endings``: (ending, conv_id) of every conversation; those with a node's ``ending`` have
    no turn beyond that node. It is null where none ends.
    """

    nodes: DataFrame
    endings: DataFrame


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns counted from 1, those without a turn number first.

    Equal turn numbers are ordered by role, then text. A null role or text becomes empty, and
    rows without a conv_id are left out. Long conversations are counted in parts of 4,096 turn
    numbers, so no task gets a whole one.
    """
    part = F.coalesce(F.shiftright("turn", 12), F.lit(-1 << 60))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", part.alias("part"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select(
        "conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text"))
    return turns.withColumn("place", inside).join(before, ["conv_id", "part"]).select(
        "conv_id", (F.col("before") + F.col("place")).alias("place"), "role", "text")


def _name(content: Column) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def _joined_segments(level: DataFrame) -> DataFrame:
    """Segments of twice the length, with the names of their halves; the last may be shorter."""
    half = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
    pairs = level.groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(
        half(0).alias("left"), half(1).alias("right"), F.sum("size").alias("size"))
    return pairs.withColumn("name", _name(F.concat("left", F.coalesce("right", F.lit(b"")))))


def _cut(sequences: DataFrame, segments: DataFrame, k: int) -> DataFrame:
    """Sequences of up to 2^k turns below their roots, cut into their halves."""
    half = 1 << (k - 1)
    at = segments.select(F.col("conv_id").alias("conv"), F.shiftleft("at", k).alias("depth"), "left", "right")
    cut = sequences.join(at, ["conv", "depth"])
    root = ["root", "depth", "left"]
    upper = cut.groupBy(*root).agg(
        F.least(F.max("size"), F.lit(half)).alias("size"), F.sum("n").alias("n"), F.min("conv").alias("conv"),
        F.max(F.when(F.col("right").isNull(), F.col("ending"))).alias("ending"))
    lower = cut.where("right IS NOT NULL").join(upper.select(*root, F.col("conv").alias("node")), root)
    return upper.drop("left").union(lower.select(
        F.col("node").alias("root"), (F.col("depth") + half).alias("depth"), (F.col("size") - half).alias("size"), "n", "conv", "ending"))


def _grafted(totals: DataFrame, below: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """``totals`` plus those that nodes 2^k turns further down have in ``below``."""
    joined = links.select("root", "depth", F.col("conv").alias("conv_id"), (F.col("depth") + (1 << k)).alias("at")).join(
        below.withColumnRenamed("depth", "at"), ["conv_id", "at"])
    return totals.union(joined.select(F.col("root").alias("conv_id"), "depth", *TOTALS)).groupBy("conv_id", "depth").agg(
        *(F.sum(c).alias(c) for c in TOTALS))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> TurnTrie:
    """The trie of all ``conversations`` (conv_id, each once) with ``turns`` as numbered above.

    Its root has depth 0 and every conversation as a member, also those without turns. Turns
    are equal if role and text are. ``saved_chars`` sums, over a node and all below it, the
    characters of the node's last text times its members but one. Without conversations there
    are no nodes.
    """
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")
    levels = [written(turns.select("conv_id", (F.col("place") - 1).alias("at"), _name(content).alias("name"),
                                   F.lit(1).cast("long").alias("size"), F.length("text").alias("chars")), "turn-names")]
    longest = int(levels[0].agg(F.max("at")).first()[0] or 0) + 1
    top = longest.bit_length()
    for _ in range(top):
        levels.append(written(_joined_segments(levels[-1]), "turn-segments"))

    endings = conversations.select("conv_id").join(levels[-1].select("conv_id", "name"), "conv_id", "left").select(
        F.coalesce("name", F.lit(b"")).alias("ending"), "conv_id")
    whole = written(endings.groupBy("ending").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv")), "conversations")
    silent = F.max(F.when(F.length("ending") == 0, F.col("ending"))).alias("ending")
    first = whole.agg(F.min("conv").alias("conv_id"), F.sum("n").alias("n_convs"), silent)
    least = F.lit(first.first()["conv_id"]).cast("long")
    sizes = levels[-1].select(F.col("conv_id").alias("conv"), "size")
    sequences = [whole.join(sizes, "conv").select(
        least.alias("root"), F.lit(0).cast("long").alias("depth"), "size", "n", "conv", "ending")]
    for k in range(top, 0, -1):
        sequences.insert(0, written(_cut(sequences[0], levels[k], k), "turn-sequences"))

    children = sequences[0].groupBy(F.col("root").alias("conv_id"), "depth").agg(F.count("*").alias("n_children"))
    chars = levels[0].select(F.col("conv_id").alias("conv"), F.col("at").alias("depth"), "chars")
    below = sequences[0].join(chars, ["conv", "depth"]).select(
        F.col("conv").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("root").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), "ending", ((F.col("n") - 1) * F.col("chars")).alias("saved_chars"))
    root = first.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).cast("long"), F.lit(None).cast("long"), "n_convs", "ending", F.lit(0).cast("long"))
    nodes = written(below.union(root).join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "turn-nodes")

    slices = [nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved_chars")]
    links = [s.where(F.col("size") == 1 << k) for k, s in enumerate(sequences)]
    odd = lambda k: F.shiftright("depth", k) % 2 == 1
    for k in range(top):
        slices.append(written(_grafted(slices[k].where(~odd(k)), slices[k], links[k].where(~odd(k)), k), "turn-slices"))
    totals = slices[top]
    for k in reversed(range(top)):
        totals = totals.union(written(_grafted(slices[k].where(odd(k)), totals, links[k].where(odd(k)), k), "turn-totals"))
    return TurnTrie(nodes.drop("saved_chars").join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS, "ending"), endings)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each run of rows with the same ending, whose ids are joined in row order."""
    ending, digest = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([ending], pa.binary()), pa.array([digest.hexdigest()])], ["ending", "ends_sha256"])
    for batch in batches:
        for key, ids in zip(batch["ending"].to_pylist(), batch["ids"], strict=True):
            if digest is None or key != ending:
                if digest is not None:
                    yield row()
                ending, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
    if digest is not None:
        yield row()


def node_digests(trie: TurnTrie) -> DataFrame:
    """The trie's nodes with a digest of the ascending ids of the conversations that end there."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = trie.endings.groupBy("ending", F.shiftright("conv_id", 16).alias("block")).agg(ids.alias("ids"))
    ends = (blocks.repartition("ending").sortWithinPartitions("ending", "block").select("ending", "ids")
            .mapInArrow(_digests, "ending binary, ends_sha256 string"))
    return trie.nodes.join(ends, "ending", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
