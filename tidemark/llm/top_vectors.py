"""Exact nearest vectors by inner product with MaxScore.

Dimensions are terms and a vector's components their weights.  Within a shard
of vectors each query's terms have a largest possible contribution.  The terms
whose contributions together stay under the current k-th best score are
non-essential: the essential ones are scored for the whole shard first, and
the others are probed, largest bound first, only for vectors that can still
get in.  Shards return their best k, which are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
SHARD_VECTORS = 1 << 14
QUERY_BLOCK = 1 << 12
SEEDS = 64


def quantized(vector: Column) -> Column:
    """Components as ``floor(256 * x)``; null for a vector that is null or has a null or non-finite component."""
    x = vector.cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * SCALE).cast("long")))


def best(query: np.ndarray, shard: np.ndarray, high: np.ndarray, low: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of ``shard`` (terms by vectors) with the ``k`` best scores, ties to smaller ids, and their scores."""
    bound = np.maximum(query * high, query * low)
    order = np.argsort(-np.abs(query) * (high - low), kind="stable")
    order = order[query[order] != 0]
    rows = np.flatnonzero(allowed)
    if len(rows) > SEEDS:
        lead = order[: max(1, len(order) // 8)]
        guess = query[lead] @ shard[lead]
        guess[~allowed] = -np.inf
        seeds = np.argpartition(-guess, SEEDS)[:SEEDS]
        seeds = seeds[allowed[seeds]]
        needed = np.partition(query @ shard[:, seeds], -k)[-k] if len(seeds) >= k else -np.inf
    else:
        needed = -np.inf
    rest = np.concatenate([np.cumsum(bound[order][::-1])[::-1], [0.0]])
    essential = int(np.argmax(rest < needed)) if (rest < needed).any() else len(order)
    score = query[order[:essential]] @ shard[order[:essential]] if essential else np.zeros(shard.shape[1])
    score = score[rows]
    for at in range(essential, len(order) + 1):
        keep = score + rest[at] >= needed
        rows, score = rows[keep], score[keep]
        if at < len(order):
            score = score + query[order[at]] * shard[order[at], rows]
    top = np.lexsort((ids[rows], -score))[:k]
    return np.stack([rows[top], score[top].astype(np.int64)])


def _matrix(table: pa.Table) -> np.ndarray:
    """Vectors as columns; shorter ones have no weight in the terms they lack."""
    vectors = [v.values.to_numpy() for v in table["vector"].combine_chunks()] if len(table) else []
    out = np.zeros((max(map(len, vectors), default=0), len(vectors)))
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


def _search(k: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        every = _matrix(table)
        asked = table["asked"].to_numpy(zero_copy_only=False)
        ids = table["vec_id"].to_numpy()
        shard, own = np.ascontiguousarray(every[:, ~asked]), ids[~asked]
        found = [np.empty((4, 0), np.int64)]
        if shard.size:
            high, low = shard.max(1), shard.min(1)
            for i in np.flatnonzero(asked):
                at, score = best(every[:, i], shard, high, low, own != ids[i], own, k)
                found.append(np.stack([np.full(len(at), ids[i]), own[at], score, np.zeros(len(at), np.int64)]))
        query, vec, score, _ = np.concatenate(found, 1)
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each row of ``queries``.

    Both have ``vec_id`` (integer) and ``embedding``; other columns are
    ignored.  A query never finds its own id.  Vectors that are null or hold
    null or non-finite components take no part.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and
    there are fewer rows if there are fewer vectors.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), quantized(F.col("embedding")).alias("vector"))
        return rows.where("vec_id IS NOT NULL AND vector IS NOT NULL")

    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    dealt = usable(vectors).select("*", F.lit(False).alias("asked"), part(shards).alias("shard"), every(blocks).alias("block")).union(
        usable(queries).select("*", F.lit(True).alias("asked"), every(shards).alias("shard"), part(blocks).alias("block")))
    found = dealt.groupBy("shard", "block").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of the ``embeddings`` table for every fiftieth id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
