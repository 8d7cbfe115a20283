"""How far the sources of a language differ in their words, priced exactly from joint tables.

Each source of a language gives every kept term a smoothed share that depends only on how
often the term occurs there, its level. So all that a comparison of two sources needs is how
many terms have level a in one and b in the other: their joint table. A matrix with a row for
each term and an indicator column for each (source, level) yields every joint table at once
when it is multiplied by its transpose.

The product is taken in blocks of terms and of sources. Terms of similar frequency stand
together, so a block has few levels; its tables are priced at once and only the sums for each
pair of sources leave the task. Shares are whole billionths, so every number is exact.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilqc.llm.storage import corpus_table, written

TERM = re.compile(rb"[a-z\x80-\xff]+")
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
SHARE = 1_000_000_000
HELD_TERMS, SLICE = 600_000, 1 << 20
#: Sources and terms that one task multiplies, and the rows of one product times its sources.
BLOCK_SOURCES, BLOCK_TERMS, PRODUCT = 32, 4096, 2048


def _slices(text: bytes) -> Iterator[bytes]:
    """Parts of a text, none of which ends inside a term."""
    at = 0
    while at < len(text):
        last = TERM.match(text, at + SLICE)
        end = last.end() if last else at + SLICE
        yield text[at:end]
        at = end


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents with it.

    A null lang, source or text counts as empty. Every (lang, source) also has a row with an
    empty term, so groups without any term are known.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(lambda: (Counter(), Counter()))
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (total, docs) in counts.items():
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(lang, len(total)), pa.repeat(source, len(total)), pa.array(total, pa.binary()), pa.array(total.values(), pa.int64()),
                    pa.array(map(docs.__getitem__, total), pa.int64())], ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
                total, docs = counts[lang, source]
                held -= len(total)
                seen = {b""}
                for part in _slices(text.as_py().translate(LOWER)):
                    terms = TERM.findall(part)
                    total.update(terms)
                    seen.update(terms)
                total[b""] += 1
                docs.update(seen)
                held += len(total)
                if held > HELD_TERMS:
                    yield from rows()
                    counts.clear()
                    held = 0
        yield from rows()

    clean = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = clean.mapInArrow(count, "lang string, source string, term binary, n long, docs long")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, size: str) -> Column:
    """The smoothed share of a term with ``n`` of ``size`` occurrences, in billionths, plus one."""
    return F.expr(f"1 + (CAST({n} + 2 AS DECIMAL(20)) * {SHARE}) DIV CAST({size} + 2 * vocabulary AS DECIMAL(20))")


def _joint_prices(table: pa.Table) -> pa.Table:
    """The summed distance of each pair of sources over one block of terms.

    A row without a term names a source that takes part, with its size and the block's number
    of terms, some of which may occur in none of these sources.
    """
    lang, vocabulary = table["lang"][0].as_py(), table["vocabulary"][0].as_py()
    columns = table.filter(pc.is_null(table["term"]))
    names, blocks = columns["source"].to_pylist(), columns["block"].to_pylist()
    weights = [n + 2 * vocabulary for n in columns["size"].to_pylist()]
    left, right = (np.array([b == table[side][0].as_py() for b in blocks]) for side in ("block_a", "block_b"))
    cells = table.filter(pc.is_valid(table["term"])).sort_by("total")
    terms = cells["term"].combine_chunks().dictionary_encode()
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    place = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(terms.dictionary), len(names)), np.int64)
    counts[terms.indices.to_numpy(), [place[s] for s in cells["source"].to_pylist()]] = cells["n"].to_numpy()

    unseen = np.array([1 + SHARE * 2 // w if w else 0 for w in weights], np.int64)
    p, q = unseen[:, None], np.maximum(unseen, 1)[None, :]
    value = (columns["n"][0].as_py() - len(counts)) * ((p - q) ** 2 // (p + q))
    height = max(1, PRODUCT // len(names))
    for at in range(0, len(counts), height):
        indicators, owner, price = [], [], []
        for i, column in enumerate(counts[at:at + height].T):
            levels, level = np.unique(column, return_inverse=True)
            indicators.append((level[:, None] == np.arange(len(levels))).astype(np.float32))
            owner += [i] * len(levels)
            price += [1 + SHARE * (n + 2) // weights[i] for n in levels.tolist()]
        indicators, owner, price = np.hstack(indicators), np.array(owner), np.array(price, np.int64)
        rows, others = np.flatnonzero(left[owner]), np.flatnonzero(right[owner])
        joint = indicators[:, rows].T @ indicators[:, others]
        a, b = np.nonzero(joint)
        p, q = price[rows[a]], price[others[b]]
        np.add.at(value, (owner[rows[a]], owner[others[b]]), joint[a, b].astype(np.int64) * ((p - q) ** 2 // (p + q)))
    pairs = [(lang, names[i], names[j], int(value[i, j])) for i in np.flatnonzero(left) for j in np.flatnonzero(right) if i < j or not left[j]]
    return pa.table([pa.array([p[i] for p in pairs], t) for i, t in enumerate((pa.string(),) * 3 + (pa.int64(),))],
                    names=["lang", "source", "item", "value"])


def _pair_values(entries: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, in both orders."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.withColumn("block", F.floor(place / BLOCK_SOURCES)).withColumn(
        "blocks", F.max("block").over(Window.partitionBy("lang")) + 1).withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("vocabulary") / BLOCK_TERMS)))
    pair = F.explode(F.expr("transform(sequence(0, blocks - 1), b -> struct(least(b, block) AS block_a, greatest(b, block) AS block_b))"))
    part = F.pmod(F.xxhash64("term"), "parts").alias("part")
    shape = ["lang", "source", "block", "vocabulary"]
    filled = terms.join(groups.select("lang", "parts").distinct(), "lang").groupBy("lang", part).agg(F.count("*").alias("n"))
    heads = groups.select(*shape, "size", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")).join(filled, ["lang", "part"], "left").select(
        *shape, "size", "part", pair.alias("pair"), F.lit(None).cast("string").alias("term"), F.coalesce("n", F.lit(0).cast("long")).alias("n"), F.lit(0).cast("long").alias("total"))
    cells = entries.join(groups.select(*shape, "size", "blocks", "parts"), ["lang", "source"]).select(
        *shape, "size", part, pair.alias("pair"), "term", "n", "total")
    blocks = heads.union(cells).select("*", "pair.*").drop("pair").groupBy("lang", "part", "block_a", "block_b")
    found = blocks.applyInArrow(_joint_prices, "lang string, source string, item string, value long")
    found = found.groupBy("lang", F.least("source", "item").alias("a"), F.greatest("source", "item").alias("b")).agg(F.sum("value").alias("value"))
    return found.union(found.select("lang", "b", "a", "value")).toDF("lang", "source", "item", "value")


def divergences(documents: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language stands out.

    Only terms in at least ``least_docs`` documents of the language count. Part 'pair' has the
    distance to every other source, part 'term' up to ``most_terms`` terms that the source uses
    more than its language does. Values fall with the rank; equal ones are in order of item.
    """
    counts = written(term_counts(documents.select("lang", "source", "text")), "term-counts")
    terms = counts.where("term != ''")
    kept = terms.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
    entries = written(terms.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept-terms")
    kept = entries.select("lang", "term", "total").distinct()
    langs = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("total").alias("lang_size"))
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    groups = written(counts.where("term = ''").select("lang", "source").join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
                     .select("lang", "source", zero("vocabulary"), zero("lang_size"), zero("size")), "term-groups")

    own = entries.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), _share("n", "size").alias("p"), _share("total", "lang_size").alias("q"))
    own = own.where("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) DIV (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return ranked(_pair_values(entries, kept, groups), "pair").union(ranked(own, "term").where(F.col("rank") <= most_terms))


def source_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language in ``documents``, and their telling terms."""
    return divergences(corpus_table(spark, tables_dir, "documents"))
