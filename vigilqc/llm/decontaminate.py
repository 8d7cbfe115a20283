"""Documents that quote benchmark items, by a prefix-filtered set join in Spark SQL alone.

Items are cut into windows of 13 consecutive words. A window can only occur where its
rarest word does, rarity being counted over the whole corpus, so that one word is its
prefix in the join. Each match fixes where in the document the window would have to start;
windows that would not fit inside the document go, and the others are compared with the
document's words at that place.

The benchmark's words are measured before the join: up to ``BROADCAST_BYTES`` they are
broadcast, so the corpus's words aren't shuffled; a larger benchmark is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilqc.llm.storage import corpus_table, plainly_named, written

#: Everything in ASCII that is neither a digit nor a letter separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_BYTES = 16 << 20
RESULTS = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(window, items): each distinct window of lower-case words and the ids it comes from.

    An item with fewer words is one window; one without words has none.
    """
    words = words_of(F.translate("text", UPPER, LOWER))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), words.alias("words"))
            .where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), F.lit(size)).alias("window"))
            .agg(F.collect_set("item").alias("items")))


def _lower(word: str) -> Column:
    """A join key for words: its letters beyond ASCII may match too widely, never too narrowly."""
    return F.lower(word)


def _measured(keys: DataFrame) -> DataFrame:
    """``keys`` written to the shared folder, marked for broadcast if they are small."""
    keys = written(keys, "benchmark-words")
    size = keys.agg(F.sum(F.octet_length("key") + 32)).first()[0] or 0
    return F.broadcast(keys) if size <= BROADCAST_BYTES else keys


def window_prefixes(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window's id, its rarest word in the corpus (``key``) and that word's place in it.

    Windows with a word that the corpus lacks can't occur and are left out.
    """
    placed = windows.select("id", "window", F.posexplode("window").alias("place", "word")).withColumn("key", _lower("word"))
    vocabulary = _measured(placed.select("key").distinct())
    found = (documents.select(F.explode(words_of(F.col("text"))).alias("word")).select(_lower("word").alias("key"))
             .join(vocabulary, "key").groupBy("key").agg(F.count("*").alias("n")))
    return _measured(placed.join(found, "key").groupBy("id", "window")
                     .agg(F.min(F.struct("n", "key", "place")).alias("rarest"), F.count("*").alias("known"))
                     .where(F.col("known") == F.size("window")).select("id", "rarest.key", "rarest.place"))


def _once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row, also where a filter repeats the expression."""
    return F.get(F.transform(F.array(value), body), 0)


def _covered(found: Column) -> Column:
    """How many words lie in at least one of the windows found."""
    spans = F.array_sort(F.transform(found, lambda c: F.struct(
        c["start"].alias("start"), (c["start"] + F.size(c["window"])).alias("stop"))))
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(F.greatest(seen["stop"], s["stop"]).alias("stop"),
                                 (seen["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(seen["stop"], s["start"]))).alias("n")),
        lambda seen: seen["n"])


def _judged(words: Column, candidates: Column, least_percent: int) -> Column:
    """The columns in ``RESULTS``, from a document's words and the windows that may start there."""
    def occurs(c: Column) -> Column:
        there = F.slice(words, c["start"] + 1, F.size(c["window"]))
        return (c["start"] + F.size(c["window"]) <= F.size(words)) & (
            F.transform(there, lambda w: F.translate(w, UPPER, LOWER)) == c["window"])

    def verdict(found: Column) -> Column:
        items = F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda c: c["items"]))))
        counted = F.struct(F.size(words).cast("long").alias("n_words"),
                           F.coalesce(_covered(found), F.lit(0).cast("long")).alias("n_hit"),
                           F.coalesce(items, F.array().cast("array<string>")).alias("items"))
        return _once(counted, lambda c: F.struct(
            c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"),
            F.size(c["items"]).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", c["items"]), 256).alias("items_sha256"),
            ((c["n_hit"] > 0) & (100 * c["n_hit"] >= least_percent * c["n_words"])).alias("contaminated")))

    return _once(F.filter(candidates, occurs), verdict)


def with_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 13,
                       least_percent: int = 5) -> DataFrame:
    """``documents`` plus a struct ``contamination`` of the columns in ``RESULTS``.

    A document's word is hit when an occurrence of a window covers it; a document is
    contaminated when at least ``least_percent`` of its words are hit. Null texts have no
    words. Rows with the same doc_id are judged on their own texts.
    """
    windows = written(item_windows(benchmark, size).withColumn("id", F.xxhash64("window")), "benchmark-windows")
    prefixes = window_prefixes(documents, windows)
    places = documents.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("at", "word")).select(
        "doc_id", "at", _lower("word").alias("key"))
    start = F.col("at") - F.col("place")
    candidates = (places.join(prefixes, "key").where(start >= 0).select("doc_id", "id", start.alias("start"))
                  .join(windows, "id").groupBy(F.col("doc_id").alias("of_doc"))
                  .agg(F.collect_set(F.struct("start", "window", "items")).alias("candidates")))
    joined = (documents.select(F.struct("*").alias("row"), "doc_id")
              .join(candidates, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left"))
    judged = _once(words_of(F.col("row.text")), lambda words: _judged(words, F.col("candidates"), least_percent))
    return joined.select("row.*", judged.alias("contamination"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_contamination(documents, corpus_table(spark, tables_dir, "benchmark")).select("doc_id", "contamination.*")


def without_benchmark(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """A corpus stage: the documents that aren't contaminated."""
    plain = plainly_named(documents)
    return (with_contamination(plain, corpus_table(spark, tables_dir, "benchmark"))
            .where("NOT contamination.contaminated").select(plain.columns).toDF(*documents.columns))
