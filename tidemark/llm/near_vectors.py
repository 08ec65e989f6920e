"""Approximate nearest vectors by cosine with cross-polytope hashing.

A table turns every unit vector by a pseudo-rotation (random signs, then a
Hadamard transform, three times) and puts it into the bucket of the signed
axis nearest to it.  A query looks into the buckets of its nearest few axes
in every table, and the vectors there are ranked by their exact cosine.

Every table sends each vector to one bucket.  A bucket with many vectors is
cut into blocks, and its queries go to each of them.  Of exact copies only
those with the smallest ids can be among the ``k`` nearest, so no others are
sent.  A query that finds fewer than ``k`` vectors is held against all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpointed

TABLES = 10
PROBES = 16
BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 13
QUERY_CHUNK = 256
ROUNDING = 1e-9


def hadamard(x: np.ndarray) -> np.ndarray:
    """Rows times the Hadamard matrix; their length is a power of two."""
    rows, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(rows, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, size)
        step *= 2
    return x


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows turned by the pseudo-rotation of a table, up to a common length."""
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, x.shape[1]))
    for sign in signs:
        x = hadamard(x * sign)
    return x


def nearest_axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each row its nearest signed axes, nearest first: ``i``, or ``i`` plus the row's length for a negative one."""
    turned = rotated(x, table)
    along = np.concatenate([turned, -turned], 1)
    if probes == 1:
        return along.argmax(1)[:, None]
    return np.argsort(-along, 1, kind="stable")[:, :probes]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of ``size``; shorter ones are filled up with zeros."""
    length = np.array(vectors.value_lengths(), np.int64)
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def _hashed(size: int, probes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the buckets of every vector: the number of an axis, counted on over the tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            found = np.concatenate([nearest_axes(x, t, probes) + 2 * size * t for t in range(TABLES)], 1).astype(np.int32)
            bounds = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))],
                                             names=["vec_id", "vector", "buckets"])

    return run


def _search(size: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """The ``k`` nearest vectors of a group for each of its queries, by exact cosine."""

    def run(table: pa.Table) -> pa.Table:
        asked = table["asked"].to_numpy()
        x, ids = _matrix(table["vector"].combine_chunks(), size), table["vec_id"].to_numpy()
        length = np.sqrt((x * x).sum(1))
        unit = x / length[:, None]
        own, query = np.flatnonzero(~asked), np.flatnonzero(asked)
        found = [np.empty((2, 0), np.int64)]
        scores = [np.empty(0)]
        for at in range(0, len(query) if len(own) else 0, QUERY_CHUNK):
            chunk = query[at : at + QUERY_CHUNK]
            near = unit[chunk] @ unit[own].T
            near[ids[chunk][:, None] == ids[own]] = -np.inf
            least = np.partition(near, -k, 1)[:, -k] if len(own) > k else np.full(len(chunk), -2.0)
            for i, row, low in zip(chunk, near, np.maximum(least, -2.0)):
                # Copies of a vector must tie exactly, so the closest ones are scored one by one.
                few = own[row >= low - ROUNDING]
                score = (x[few] * x[i]).sum(1) / (length[few] * length[i])
                top = np.lexsort((ids[few], -score))[:k]
                found.append(np.stack([np.full(len(top), ids[i]), ids[few[top]]]))
                scores.append(score[top])
        query_id, vec_id = np.concatenate(found, 1)
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": np.concatenate(scores)})

    return run


def _usable(rows: DataFrame) -> DataFrame:
    kind = rows.schema["embedding"].dataType
    kind = "float" if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType) else "double"
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def _every(count) -> F.Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _met(vectors: DataFrame, queries: DataFrame, search: Callable[[pa.Table], pa.Table], keys: list[str]) -> DataFrame:
    """Runs ``search`` over all vectors and queries that share ``keys``, in blocks of bounded size."""
    counts = lambda rows, limit, name: rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / limit).alias(name))
    blocks = checkpointed(counts(vectors, BLOCK_VECTORS, "blocks").join(counts(queries, BLOCK_QUERIES, "parts"), keys))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    # One row per bucket, so at most as many as all tables have axes.
    rows = vectors.join(F.broadcast(blocks), keys).select("*", dealt("blocks").alias("block"), _every(F.col("parts")).alias("part"), F.lit(False).alias("asked"))
    asked = queries.join(F.broadcast(blocks), keys).select("*", _every(F.col("blocks")).alias("block"), dealt("parts").alias("part"), F.lit(True).alias("asked"))
    met = rows.unionByName(asked.select(rows.columns)).groupBy(*keys, "block", "part")
    return met.applyInArrow(search, "query_id long, vec_id long, score double")


def near_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """About the ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Both have ``vec_id`` (integer) and ``embedding``; other columns are
    ignored.  A query never finds its own id.  Vectors that are null, zero or
    hold null or non-finite components take no part; shorter ones count as
    filled up with zeros.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the exact cosine; ties go to the smaller id.  A query gets ``k``
    rows, or all there are.  Rows that repeat an id count as one, with the best
    score.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    longest = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1
    size = 1 << (longest - 1).bit_length()
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    leading = vectors.withColumn("place", F.dense_rank().over(copies)).where(F.col("place") <= k + 1).drop("place")

    columns = f"vec_id long, vector {vectors.schema['vector'].dataType.simpleString()}"
    hashed = lambda rows, probes: checkpointed(rows.mapInArrow(_hashed(size, probes), f"{columns}, buckets array<int>"))
    stored, asked = hashed(leading, 1), hashed(queries, min(PROBES, 2 * size))
    by_bucket = lambda rows: rows.select("vec_id", "vector", F.explode("buckets").alias("bucket"))
    found = checkpointed(_met(by_bucket(stored), by_bucket(asked), _search(size, k), ["bucket"]).groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")))

    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = asked.join(full, F.col("vec_id") == F.col("query_id"), "left_anti")
    whole = lambda rows: rows.select("vec_id", "vector", F.lit(0).alias("bucket"))
    rest = _met(whole(stored), whole(short), _search(size, k), ["bucket"])
    every = found.union(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the five nearest rows of the ``embeddings`` table for every fiftieth id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return near_vectors(vectors, vectors.where("vec_id % 50 = 0"))
