"""From delivered lines to raw log rows.

The load takes a delivery whole or not at all: a file with a malformed line
is refused, a file with only blank lines is empty, and a batch id that has
already loaded is skipped whatever the new file holds.  Judging every
delivery of a feed at once is a small window over the deliveries table; the
lines themselves are only aggregated per delivery, never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import jsonx

LOADED = "loaded"
SKIPPED = "skipped_loaded"
REFUSED = "refused_malformed"
EMPTY = "empty"


def parse_lines(lines: DataFrame, line_col: str = "line", *, record: bool = False) -> DataFrame:
    """Adds ``kind`` ('blank', 'object', 'malformed') and, for object lines,
    the raw-log fields ``payload``, ``payload_hash``, ``metadata`` and
    ``lineage_kind``; with ``record`` also the whole object as canonical text.
    Each line is parsed once."""
    array, found, kind, lineage, lineage_kind, extra, fingerprint = _parsing(line_col, record)
    parsed = lines.withColumn("_arr", array).withColumn("_obj", found).drop("_arr")
    parsed = parsed.withColumn("kind", kind).withColumn("_lin", lineage).withColumn("_lin_kind", lineage_kind)
    return parsed.select("*", *extra).drop("_obj", "_lin", "_lin_kind").withColumn("payload_hash", fingerprint)


@cache
def _parsing(line_col: str, record: bool) -> tuple:
    """The columns of :func:`parse_lines`, made once, as loads of small files would spend much of their time on making them."""
    kind = (
        F.when(F.col(line_col).rlike(jsonx.text.BLANK_LINE), F.lit("blank"))
        .when(F.col("_obj").isNotNull(), F.lit("object"))
        .otherwise(F.lit("malformed"))
    )
    is_obj = F.col("kind") == "object"
    obj = F.col("_obj")
    extra = [
        F.when(is_obj, jsonx.canonical_payload(obj)).alias("payload"),
        F.when(is_obj, jsonx.lineage_metadata(F.col("_lin"), F.col("_lin_kind"))).alias("metadata"),
        F.when(is_obj, jsonx.lineage_kind(obj, F.col("_lin_kind"))).alias("lineage_kind"),
    ]
    if record:
        extra.append(F.when(is_obj, jsonx.record_text(obj)).alias("record"))
    return (jsonx.wrapped_objects(F.col(line_col)), jsonx.object_of(F.col(line_col), F.col("_arr")), kind,
            jsonx.lineage_value(obj), jsonx.kind_of(F.col("_lin")), extra, jsonx.payload_hash(F.col("payload")))


def delivery_line_stats(parsed: DataFrame) -> DataFrame:
    """Per delivery: all lines, non-blank lines and malformed lines."""
    return parsed.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines_in_file"),
        F.sum(F.when(F.col("kind") != "blank", 1).otherwise(0)).alias("nonblank"),
        F.sum(F.when(F.col("kind") == "malformed", 1).otherwise(0)).alias("malformed"),
    )


def load_decisions(deliveries: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per delivery: the load's decision and the rows it appends.

    Deliveries of an entity are judged in ``delivered_at`` order.  A batch id
    loads at its first delivery that is neither malformed nor empty; every
    later delivery of that batch id is skipped unread.
    """
    return load_decisions_from_stats(deliveries, delivery_line_stats(parsed))


def load_decisions_from_stats(deliveries: DataFrame, stats: DataFrame) -> DataFrame:
    """:func:`load_decisions` from per-delivery line counts."""
    d = deliveries.join(stats, "delivery_id", "left").fillna(0, ["lines_in_file", "nonblank", "malformed"])
    own = (
        F.when(F.col("malformed") > 0, F.lit(REFUSED))
        .when(F.col("nonblank") == 0, F.lit(EMPTY))
        .otherwise(F.lit(LOADED))
    )
    d = d.withColumn("_own", own)
    batch = Window.partitionBy("entity", "batch_id")
    first_load = F.min(F.when(F.col("_own") == LOADED, F.col("delivered_at"))).over(batch)
    decision = (
        F.when(F.col("delivered_at") > first_load, F.lit(SKIPPED))
        .otherwise(F.col("_own"))
    )
    return (
        d.withColumn("decision", decision)
        .withColumn("rows", F.when(F.col("decision") == LOADED, F.col("nonblank")).otherwise(0).cast("long"))
        .withColumn("loaded_delivery_id", F.min(F.when(F.col("_own") == LOADED, F.struct("delivered_at", "delivery_id"))).over(batch).getField("delivery_id"))
        .drop("_own")
    )


RAW_COLUMNS = ["ingestion_timestamp", "batch_id", "batch_offset", "payload_hash", "metadata", "payload"]


def raw_of(loads: DataFrame, parsed: DataFrame, *, carried: Sequence[str] = ()) -> DataFrame:
    """Raw rows of the object lines of ``loads``: delivery_id, entity, batch_id, ingestion_timestamp and ``carried``."""
    recs = parsed.where(F.col("kind") == "object").select(
        "delivery_id", F.col("line_no").alias("batch_offset"), "payload", "payload_hash", "metadata", "lineage_kind")
    return recs.join(loads, "delivery_id").select("entity", "delivery_id", *RAW_COLUMNS, "lineage_kind", *carried)


def loads_of(decisions: DataFrame) -> DataFrame:
    """The deliveries that the load appends, as :func:`raw_of` takes them."""
    return decisions.where(F.col("decision") == LOADED).select(
        "delivery_id", "entity", "batch_id", F.col("delivered_at").alias("ingestion_timestamp"))


def raw_from_decisions(decisions: DataFrame, parsed: DataFrame) -> DataFrame:
    return raw_of(loads_of(decisions), parsed)


def corrected_loads(decisions: DataFrame) -> DataFrame:
    """One load per batch with the content of its latest delivery at the time of its first one.

    Deliveries with a malformed line or without any record neither load nor
    correct a batch.
    """
    whole = decisions.where((F.col("malformed") == 0) & (F.col("nonblank") > 0))
    return whole.groupBy("entity", "batch_id").agg(
        F.max_by("delivery_id", "delivered_at").alias("delivery_id"), F.min("delivered_at").alias("ingestion_timestamp"))


def load_us(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less load time read as UTC, whatever the session's zone."""
    since = ts.cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
