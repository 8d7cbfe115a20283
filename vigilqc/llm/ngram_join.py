"""Near-duplicate documents: a grouped prefix join on sets of word shingles.

A document's set holds its distinct shingles of five words. Ordered by rarity over the
whole corpus, two sets of similarity t must share a shingle among the first
``n - ceil(t * n) + 1`` of each. Shingles of a single document share nothing, so most
documents leave the join as soon as the counts are known.

Documents with equal sets become one class, and classes with an identical prefix and size
one group. Groups that share a prefix shingle are paired after length and position
filters, then expanded into their classes, whose similarity is verified exactly.

Components need no more links than a spanning forest, so very large groups of near copies
aren't paired in full: each posting list is first compared with its smallest group, and
afterwards only classes that are still in different components are. Short lists give
pairs; the classes of long lists meet in blocks, which give only the links found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.llm import exchange
from vigilqc.llm.hashing import Words, in_blocks, mixed
from vigilqc.llm.storage import corpus_table, release, written
from vigilqc.operators.components import connected_components

SETS = "doc_id long, n_shingles long, set_key binary, prefix array<long>, shared array<long>"
#: Shingles with more classes than this are compared in blocks of so many classes.
LONG_LIST, BLOCK = 64, 256


def shingle_sets(texts: pa.ChunkedArray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    out = []
    for _, block in in_blocks(texts):
        words = Words(block, lower=True)
        at, hashes = words.runs(size)
        cuts = np.searchsorted(at, words.first)
        for i in range(len(block)):
            own = hashes[cuts[i]:cuts[i + 1]]
            if not len(own) and words.first[i] < words.first[i + 1]:
                few = words.hashes[words.first[i]:words.first[i + 1]]
                own = mixed(np.array([int.from_bytes(hashlib.blake2b(few.tobytes(), digest_size=8).digest(), "little")], np.uint64))
            out.append(np.unique(own))
    return out


def _least_overlap(n: Column, percent: int) -> Column:
    return F.floor((n * percent + 99) / 100)


def document_sets(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Set size, class key, prefix and corpus-wide shared shingles (by rarity) of each document.

    Prefix and shared shingles are null for documents that can't have a partner.
    """
    chunks, total = exchange.dealt(documents)
    buckets = exchange.bucket_count(total)

    def send(table: pa.Table) -> pa.Table:
        release()
        sets = shingle_sets(table["text"], size)
        keys, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
        # Only the order by rarity needs the counts, so a large one may stop at what fits.
        return exchange.by_bucket(table["chunk"][0].as_py(), keys, np.minimum(counts, 2**16 - 1).astype("<u2"), buckets)

    def frequency(group: np.ndarray, _: np.ndarray, counts: np.ndarray):
        total = np.minimum(np.bincount(group, weights=counts), 2**32 - 1)[group].astype("<u4")
        often = np.flatnonzero(total > 1)
        return often, total[often]

    def prefixes(table: pa.Table, known: pa.Table) -> pa.Table:
        release()
        keys, counts = exchange.known_keys(known, "<u4")
        rows = []
        for doc_id, own in zip(table["doc_id"].to_pylist(), shingle_sets(table["text"], size) if len(table) else [], strict=True):
            n = len(own)
            found = exchange.looked_up(exchange.short(own, buckets), keys, counts, 0)
            shared = own[found > 0]
            single, length = n - len(shared), n - (percent * n + 99) // 100 + 1
            prefix = None
            if n and length > single:
                shared = shared[np.lexsort((shared, found[found > 0]))]
                prefix = shared[:length - single].view(np.int64)
            rows.append((doc_id, n, hashlib.blake2b(own.tobytes(), digest_size=16).digest(), prefix,
                         None if prefix is None else shared.view(np.int64)))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = ["doc_id", "n_shingles", "set_key", "prefix", "shared"]
        return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    sent = chunks.groupBy("chunk").applyInArrow(send, exchange.SENT)
    told = exchange.answered(sent, "<u2", frequency)
    return chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(prefixes, SETS)


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough."""
    side = lambda name: classes.select(F.col("class").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("shared").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(side("a"), "a").join(side("b"), "b")
            .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def _may_match(a: str, b: str, percent: int) -> Column:
    """Length and position filter: what can still follow a shared shingle suffices."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    rest = 1 + F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * (rest + F.least(F.col(f"{a}.place"), F.col(f"{b}.place"))) >= percent * (n + m)))


def _divided(postings: DataFrame, component: DataFrame) -> DataFrame:
    """The postings of shingles whose classes are in several components.

    Adds each class's ``component``, the shingle's largest one, ``major``, and the number
    of classes under the shingle, ``length``.
    """
    placed = (postings.join(component, F.col("class") == F.col("node"), "left")
              .select(*postings.columns, F.coalesce("component", "class").alias("component")))
    split = (placed.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
             .agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("length"), F.count("*").alias("parts")).where("parts > 1"))
    return written(placed.join(split.select("shingle", "length", F.col("most.component").alias("major")), "shingle"), "postings")


def _across_components(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes that share a shingle, may match and are in different components."""
    return (placed.where("component != major").alias("a").join(placed.alias("b"), "shingle")
            .where((F.col("b.component") == F.col("b.major")) | (F.col("a.component") < F.col("b.component")))
            .where((F.col("a.component") != F.col("b.component")) & _may_match("a", "b", percent))
            .select(F.col("a.class").alias("a"), F.col("b.class").alias("b")))


def _compared_in_blocks(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The links between classes of long lists that are still in different components.

    Classes outside a list's largest component are compared with that component's and with
    each other, ``BLOCK`` by ``BLOCK``; two classes under one shingle have its largest
    component in common, so none is missed.
    """
    found = placed.groupBy(F.col("major").alias("hub"), "class").agg(F.max(F.col("component") != F.col("major")).alias("outside"))
    blocks = found.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    packs = (found.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
             .join(classes.select("class", "n_shingles", "shared"), "class").groupBy("hub", "block")
             .agg(F.max("outside").alias("any"), F.collect_list(F.struct("class", "n_shingles", "outside", "shared")).alias("sets")))
    left, right = (packs.select("hub", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "any", "sets"))) for side in "ab")
    met = left.join(right, "hub").where("block_a <= block_b AND (any_a OR any_b)").select("sets_a", "sets_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                a, b = (_unpacked(batch[c].slice(row, 1).flatten()) for c in ("sets_a", "sets_b"))
                owner = np.repeat(np.arange(len(b[0])), np.diff(b[4]))
                found = []
                for i in range(len(a[0])):
                    own = np.sort(a[3][a[4][i]:a[4][i + 1]])
                    if not len(own):
                        continue
                    at = np.minimum(np.searchsorted(own, b[3]), len(own) - 1)
                    common = np.bincount(owner[own[at] == b[3]], minlength=len(b[0]))
                    linked = (100 * common >= percent * (a[1][i] + b[1] - common)) & (a[2][i] | b[2]) & (a[0][i] != b[0])
                    found += [(a[0][i], other) for other in b[0][linked]]
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def _unpacked(sets: pa.StructArray) -> tuple[np.ndarray, ...]:
    """Class, size and outside mark of each set, all sets' shingles, and where each set begins."""
    ids, sizes, outside = (sets.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    shared = sets.field(3)
    offsets = shared.offsets.to_numpy()
    return ids, sizes, outside.astype(bool), shared.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]], offsets - offsets[0]


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links, itself included. Words are
    split at white space and A-Z lower-cased. Null and empty texts have no shingles and no
    links. Rows without a doc_id link nothing and get no component.
    """
    sets = written(document_sets(documents, size, percent), "shingle-sets")
    linkable = sets.where("prefix IS NOT NULL AND doc_id IS NOT NULL")
    classes = written(linkable.groupBy("set_key").agg(
        F.min("doc_id").alias("class"), F.first("n_shingles").alias("n_shingles"),
        F.first("prefix").alias("prefix"), F.first("shared").alias("shared")), "shingle-classes")
    group = F.xxhash64("n_shingles", "prefix")
    members = classes.select(group.alias("group"), "class", "n_shingles")
    groups = classes.groupBy(group.alias("group")).agg(
        F.min("class").alias("head"), F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix"))
    single = F.col("n_shingles") - _least_overlap(F.col("n_shingles"), percent) + 1 - F.size("prefix")
    postings = groups.select("group", "head", "n_shingles", single.alias("single"), F.posexplode("prefix").alias("at", "shingle")).select(
        "shingle", "group", "head", "n_shingles", (F.col("at") + F.col("single")).alias("place"))

    heads = postings.groupBy("shingle").agg(F.min(F.struct("head", "n_shingles", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    paired = (postings.alias("p").join(heads.select("shingle", "first.*").alias("h"), "shingle").where(_may_match("p", "h", percent))
              .select(F.col("p.group").alias("group"), F.col("h.head").alias("b")).distinct())
    within = groups.select("group", F.col("head").alias("b"))
    stars = members.join(paired.union(within), "group").select(F.col("class").alias("a"), "b")
    links = written(_verified(stars, classes, percent), "links")

    postings = written(postings.select("shingle", "group", "place").union(groups.select("group", "group", F.lit(0)))
                       .join(members, "group").select("shingle", "class", "n_shingles", "place"), "postings")

    placed = _divided(postings, connected_components(links))
    rest = _across_components(placed.where(F.col("length") <= LONG_LIST), percent)
    links = links.union(_verified(rest, classes, percent)).union(
        _compared_in_blocks(placed.where(F.col("length") > LONG_LIST), classes, percent))
    component = connected_components(links)

    of_class = linkable.groupBy("set_key").agg(F.min("doc_id").alias("class"))
    of_class = of_class.join(component, F.col("class") == F.col("node"), "left").select("set_key", F.coalesce("component", "class").alias("component"))
    return (sets.select("doc_id", "n_shingles", F.when(F.col("prefix").isNotNull(), F.col("set_key")).alias("set_key"))
            .join(of_class, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))


def one_of_each_component(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """A corpus stage: the document with the smallest id of each group of near duplicates.

    Rows that repeat a doc_id and its text stay once; different texts with one doc_id stay or
    go together. Rows without a doc_id are compared among themselves, and only for equal
    texts, each of which stays once.
    """
    found = near_duplicates(documents.select("doc_id", "text")).groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
    kept = written(found.where("kept").select(F.col("doc_id").alias("kept_id"), "n_rows"), "kept")
    sides = (kept.where(n).select("kept_id") for n in ("n_rows = 1", "n_rows > 1"))
    once, repeated = (documents.join(side, documents["doc_id"] == side["kept_id"], "left_semi") for side in sides)
    return once.union(repeated.union(documents.where("doc_id IS NULL")).dropDuplicates(["doc_id", "text"]))
