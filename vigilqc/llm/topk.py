"""Exact top-k inner-product search with a pivot table.

Every vector's distances to a few pivots are computed once. For a query q and a candidate
x, the triangle inequality gives ``|q - x| >= |d(q, p) - d(x, p)|`` for each pivot p, and
``q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2`` turns the largest of these bounds into an upper
bound of the score. The candidates with the highest bounds are scored first; their k-th best
score rules out all candidates with lower bounds, so the result is exact. A few queries are
compared at a time, with every candidate that one of them still needs.

Vectors are packed into shards and queries into blocks; each block visits each shard, and
only k rows per query and shard reach the final ranking. The copies of the blocks grow with the
square of the table, so they are always shuffled, never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilqc.llm.storage import corpus_table

BATCH = 64
TOGETHER = 32


def quantized(vector: Column, scale: int = 256) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & finite


def _packed(vectors: DataFrame, key: str, pivots: np.ndarray) -> DataFrame:
    """One row per group and vector length: ids, components and pivot distances as arrays of bytes.

    Components take 2, 4 or 8 bytes each, as few as hold all of the row's.
    """

    def pack(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        ids = table["vec_id"].combine_chunks().to_numpy(zero_copy_only=False).astype("<i8")
        flat = pa.concat_arrays([c.flatten() for c in table["vector"].chunks])
        rows = flat.to_numpy(zero_copy_only=False).astype("<i8").reshape(len(ids), size)
        narrow = next(t for t in ("<i2", "<i4", "<i8") if (rows.astype(t) == rows).all())
        return pa.table({key: [table[key][0].as_py()], "size": pa.array([size], pa.int32()), "ids": [ids.tobytes()],
                         "rows": [rows.astype(narrow).tobytes()], "far": [_pivot_table(rows, pivots).tobytes()]})

    return (vectors.select(key, F.size("vector").alias("size"), "vec_id", "vector").groupBy(key, "size")
            .applyInArrow(pack, f"{key} long, size int, ids binary, rows binary, far binary"))


def _unpacked(ids: bytes, rows: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a packed row."""
    found = np.frombuffer(ids, "<i8")
    kind = f"<i{len(rows) // (len(found) * size)}" if size else "<i8"
    return found, np.frombuffer(rows, kind).reshape(len(found), size).astype("i8")


def _pivot_table(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of each row to each pivot; pivots are cut or zero-padded to the row's length."""
    size = rows.shape[1]
    fitted = np.zeros((len(pivots), size))
    shared = min(size, pivots.shape[1])
    fitted[:, :shared] = pivots[:, :shared]
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in fitted], axis=1)


def search_shard(q_ids: np.ndarray, q: np.ndarray, q_far: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                 far: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's k best rows of one shard, exactly."""
    by_id = np.argsort(ids, kind="stable")
    ids, rows, far = ids[by_id], rows[by_id], far[by_id].T
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(q).max(initial=0)) * rows.shape[1]
    kind, lowest = ("f8", -np.inf) if largest < 2 ** 53 else ("i8", np.iinfo("i8").min)
    rows, q, squared = rows.astype(kind), q.astype(kind), (rows.astype("f8") ** 2).sum(axis=1)
    found = [(q_ids[:0], ids[:0], np.empty(0, "i8"))]
    for start in range(0, len(q), TOGETHER):
        own_ids, own, own_far = (x[start:start + TOGETHER] for x in (q_ids, q, q_far))
        itself, line = ids == own_ids[:, None], np.arange(len(own))
        apart = np.zeros(itself.shape)
        for i, distances in enumerate(far):
            np.maximum(apart, np.abs(own_far[:, i, None] - distances), out=apart)
        bound = ((own.astype("f8") ** 2).sum(axis=1)[:, None] + squared - apart ** 2) / 2
        bound += 1 + 1e-9 * np.abs(bound) + 1e-9 * squared
        bound[itself] = -np.inf
        wanted = np.arange(len(ids))
        if len(ids) > max(k, BATCH):
            first = np.argpartition(-bound, max(k, BATCH), axis=1)[:, :max(k, BATCH)]
            scores = np.einsum("qbs,qs->qb", rows[first], own)
            scores[itself[line[:, None], first]] = lowest
            least = np.partition(scores, -k, axis=1)[:, -k]
            wanted = np.flatnonzero((bound >= least[:, None]).any(axis=0))
        scores = own @ rows[wanted].T
        scores[itself[:, wanted]] = lowest
        others = (~itself[:, wanted]).sum(axis=1)
        for taken in range(min(k, len(wanted))):
            # The first of equal scores has the smallest id.
            best = scores.argmax(axis=1)
            real = taken < others
            found.append((own_ids[real], ids[wanted[best]][real], scores[line, best][real].astype("i8")))
            scores[line, best] = lowest
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, n_pivots: int = 8,
          shard_rows: int = 4096, block_rows: int = 512) -> DataFrame:
    """(query_id, rank, vec_id, score) over ``vectors`` (vec_id, vector of longs).

    Ties go to the smaller id. Rows with the query's own id are no candidates; rows that
    repeat another id count as candidates of their own. An id that repeats among the queries
    asks once, with the smallest of its vectors. Vectors are compared only with
    vectors of their length, and scores must fit 64 bits. No vectors give no rows.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull())
    total = vectors.count()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-total // (50 * block_rows)))
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("vector").collect()
    width = max([1, *(len(r[0]) for r in picked)])
    pivots = np.array([[*r[0], *[0] * (width - len(r[0]))] for r in picked] or [[0]], "f8")
    place = F.xxhash64("vec_id", F.lit(1))
    table = _packed(vectors.withColumn("shard", F.pmod(place, F.lit(shards))), "shard", pivots)
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = _packed(queries.withColumn("block", F.pmod(place, F.lit(blocks))), "block", pivots)
    asked = asked.select("size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                         F.col("ids").alias("q_ids"), F.col("rows").alias("q_rows"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = {name: batch[name][i].as_py() for name in batch.schema.names}
                q_ids, q = _unpacked(r["q_ids"], r["q_rows"], r["size"])
                ids, rows = _unpacked(r["ids"], r["rows"], r["size"])
                far = np.frombuffer(r["far"], "<f8").reshape(len(ids), len(pivots))
                hits = search_shard(q_ids, q, _pivot_table(q, pivots), ids, rows, far, k)
                yield pa.RecordBatch.from_arrays([*map(pa.array, hits)], ["query_id", "vec_id", "score"])

    # Spark estimates the copies as no larger than the blocks and would broadcast them.
    found = asked.hint("merge").join(table, ["shard", "size"]).mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", ranked).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    table = corpus_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    vectors = table.select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
