"""Per-key ordering without sending a hot key to one task.

Type 2 history needs, for every arrival of a key, its predecessor, its
successor and its position among the key's arrivals.  A window per key gives
them in one shuffle while every key is small.  A window over a key with
millions of arrivals would run in one task, so keys with more than
``segment_rows`` rows are ordered by range instead: Spark deals their rows to
partitions by sampled bounds of the whole order, so a partition is a segment of
consecutive rows, however the values are spread.  Windows run inside segments,
and a summary with one row per segment carries counts and end rows on to the
next ones.  Both ways give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import written

DEFAULT_SEGMENT_ROWS = 1 << 16


def _by_key(df: DataFrame, keys: list[str], order: list, prev: Sequence[str], nxt: Sequence[str]) -> DataFrame:
    """:func:`keyed_sequence` with one window per key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.select(
        "*",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in prev],
        *[F.lead(c).over(w).alias(f"next_{c}") for c in nxt],
        F.row_number().over(w).cast("long").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("key_rows"),
    )


def with_segments(df: DataFrame, keys: list[str], order: list, count: int) -> DataFrame:
    """``df`` dealt to about ``count`` ranges of its order by key, with the range of each row as ``_segment``.

    Written, as the bounds are sampled and must not be drawn again.
    """
    ranged = df.repartitionByRange(count, *keys, *order)
    return written(ranged.withColumn("_segment", F.spark_partition_id()), "segments")


def _by_segment(df: DataFrame, keys: list[str], order: list, prev: Sequence[str], nxt: Sequence[str], count: int) -> DataFrame:
    """:func:`keyed_sequence` with one window per segment of a key."""
    part = [*keys, "_segment"]
    inner = _by_key(with_segments(df, keys, order, count), part, order, prev, nxt)
    at = lambda place, c: F.any_value(F.when(F.col("position") == place, F.struct(c)), True)
    ends = inner.where((F.col("position") == 1) | (F.col("position") == F.col("key_rows"))).groupBy(*part).agg(
        F.max("key_rows").alias("_rows"),
        *[at(F.col("key_rows"), c).alias(f"_last_{c}") for c in prev],
        *[at(F.lit(1), c).alias(f"_first_{c}") for c in nxt],
    )
    along = Window.partitionBy(*keys).orderBy("_segment")
    ends = ends.select(
        *part,
        F.coalesce(F.sum("_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("_all"),
        *[F.lag(f"_last_{c}").over(along).getField(c).alias(f"_before_{c}") for c in prev],
        *[F.lead(f"_first_{c}").over(along).getField(c).alias(f"_after_{c}") for c in nxt],
    )
    here = lambda place, edge, c: F.when(F.col("position") == place, F.col(edge)).otherwise(F.col(c)).alias(c)
    return inner.join(ends, part).select(
        *df.columns,
        *[here(F.lit(1), f"_before_{c}", f"prev_{c}") for c in prev],
        *[here(F.col("key_rows"), f"_after_{c}", f"next_{c}") for c in nxt],
        (F.col("_start") + F.col("position")).alias("position"),
        F.col("_all").alias("key_rows"),
    )


def keyed_sequence(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    offset: str,
    *,
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    order_within: Sequence[Column | str] = (),
    segment_rows: int = DEFAULT_SEGMENT_ROWS,
    most_rows: int | None = None,
) -> DataFrame:
    """Adds ``position`` (1-based), ``key_rows``, ``prev_<c>`` for each column
    in ``prev`` and ``next_<c>`` for each column in ``nxt``.

    Rows of a key, none of whose parts is null, are ordered by ``(ts,
    offset)``, nulls first, which must be unique within a key unless
    ``order_within`` breaks its ties.  The first row's ``prev_*`` and the last
    row's ``next_*`` are null; ``position`` tells the first row apart when
    values are null.  Columns of these names are replaced.  Counts the rows
    per key first, in a job of its own, unless no key has more than
    ``most_rows`` and these are few.
    """
    keys, order = list(keys), [ts, offset, *order_within]
    df = df.drop("position", "key_rows", *[f"prev_{c}" for c in prev], *[f"next_{c}" for c in nxt])
    if most_rows is not None and most_rows <= segment_rows:
        return _by_key(df, keys, order, prev, nxt)
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > segment_rows)
    rows = hot.agg(F.sum("_rows")).first()[0]
    if not rows:
        return _by_key(df, keys, order, prev, nxt)
    # At most one of these keys per segment_rows rows, so they fit every task and no join gathers a key's rows.
    hot = F.broadcast(hot.select(*keys))
    large = _by_segment(df.join(hot, keys, "left_semi"), keys, order, prev, nxt, -(-rows // segment_rows))
    return large.unionByName(_by_key(df.join(hot, keys, "left_anti"), keys, order, prev, nxt))


def _keyed_running(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, fold: Callable, joined: Callable, segment_rows: int) -> DataFrame:
    """Adds ``out``: ``fold`` of ``value`` over a key's rows up to and including
    this one, in ``order`` (a dense 1-based position per key).

    Rows are cut into segments of ``segment_rows`` consecutive positions;
    the result is a window within a segment, ``joined`` with that of the key's
    earlier segments, taken from a small per-segment summary.
    """
    keys = list(keys)
    d = df.withColumn("_seg", F.floor((F.col(order) - 1) / F.lit(segment_rows)))
    within = Window.partitionBy(*keys, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", fold(value).over(within))
    seg = d.groupBy(*keys, "_seg").agg(fold(value).alias("_whole"))
    before = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(*keys, "_seg", fold("_whole").over(before).alias("_before"))
    j = d.join(seg, [*keys, "_seg"])
    return j.withColumn(out, joined(F.col("_in"), F.col("_before"))).drop("_seg", "_in", "_before")


def keyed_running_max(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, *,
                      segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Adds ``out``: the largest ``value`` among a key's rows up to and
    including this one, in ``order`` (a dense 1-based position per key)."""
    return _keyed_running(df, keys, order, value, out, F.max, F.greatest, segment_rows)


def keyed_running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, *,
                      segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Adds ``out``: the sum of ``value``, never null, over a key's rows up to and
    including this one, in ``order`` (a dense 1-based position per key)."""
    return _keyed_running(df, keys, order, value, out, F.sum, lambda own, before: own + F.coalesce(before, F.lit(0)), segment_rows)
