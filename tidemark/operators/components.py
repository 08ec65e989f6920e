"""Connected components of a graph given by its edges.

Each round first links every node's larger neighbours to the least node
around it, then does the same with its smaller ones.  Paths shrink by a
factor each round, so long chains need few rounds, and no round count stops
the work early.  A node's least neighbour is found with map-side combining
and joined back, so a node with very many edges is never gathered in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def _relink(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the larger (``upward``) or smaller neighbours of each node to its least one."""
    around = edges.union(edges.select("v", "u")) if upward else edges
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    joined = around.join(least, "u")
    if upward:
        out = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", F.col("least").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of an edge.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops don't matter, and edges with a null end are ignored.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull())
    loops = pairs.where(F.col("u") == F.col("v")).select(F.col("u").alias("node"), F.col("u").alias("root"))
    now = checkpointed(pairs.where(F.col("u") != F.col("v")).distinct())
    state = _state(now)
    while state[0]:
        now = checkpointed(_relink(_relink(now, upward=True), upward=False))
        before, state = state, _state(now)
        if state == before:
            break
    linked = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root"))
    return linked.union(roots).union(loops).groupBy("node").agg(F.min("root").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of an edge set; equal for two rounds when nothing changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
