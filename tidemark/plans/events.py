"""The shared events table as a daily per-user feed folded into history.

Each user is an entity with payload {event_type, user_id}; one calendar day
of events is one batch loaded at that day's midnight, and a batch's records
are numbered by event id.  Days up to a cut-off form the first run, later
days the second, so ``delta`` flags the users that changed in the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import history as H
from tidemark.operators.sequence import keyed_sequence
from tidemark.sources import tables
from tidemark.spec import EntitySpec, KeyPart

EVENTS = EntitySpec(name="user_events", keys=(KeyPart("user_id", T.LongType()),),
                    payload=T.StructType([T.StructField("event_type", T.StringType()), T.StructField("user_id", T.LongType())]))


def events_feed(events: DataFrame) -> DataFrame:
    """Feed rows: one per event with user_id and ts, numbered within its day.

    The number is the event's rank by event_id within the day (ties broken by
    user_id, then event_type, nulls first), computed in bounded segments so a
    busy day never lands in one task.
    """
    e = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "event_id", "user_id", "event_type", F.to_date("ts").alias("day"))
    seq = keyed_sequence(e.withColumn("_t", F.lit(0)), ["day"], "_t", "event_id",
                         order_within=[F.col("user_id").asc_nulls_first(), F.col("event_type").asc_nulls_first()])
    payload = F.to_json(F.struct("event_type", "user_id"), {"ignoreNullFields": "false"})
    return seq.select(
        "user_id", "event_type",
        F.col("day").cast("timestamp_ntz").alias("ingestion_timestamp"),
        (F.col("position") - 1).alias("batch_offset"),
        F.sha2(payload, 256).alias("payload_hash"),
    )


def fold_events(feed: DataFrame, last_run_from: str) -> DataFrame:
    """History of the feed over two runs: days before ``last_run_from`` and the rest."""
    cut = F.lit(last_run_from).cast("timestamp_ntz")
    second_has_rows = feed.where(F.col("ingestion_timestamp") >= cut).limit(1).count() > 0
    scope = (F.col("ingestion_timestamp") >= cut) if second_has_rows else (F.col("ingestion_timestamp") < cut)
    v = H.sequence(feed, EVENTS)
    v = H.place_delta(v, EVENTS, scope)
    return v.select("user_id", "ingestion_timestamp", "batch_offset", "event_type", "action", "status", "delta", "valid_from", "valid_to")


def events_feed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of the events feed; the second run takes 2024-01-30 onwards."""
    return fold_events(events_feed(tables.read_table(spark, folder, "events")), "2024-01-30 00:00:00")
