"""The process-run schedule against the loads it reads.

A run reads every raw row loaded after the entity's high watermark and before
the run started.  The watermark is the latest load time among the entity's
versions, so rows with invalid keys never move it and stay pending, and a
run whose pending rows all have invalid keys still clears old delta flags.

Everything here works on one row per load and one row per run, summaries
far smaller than the raw log; the raw rows themselves only join the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import EMPTY_WATERMARK


def load_summary(keyed_raw: DataFrame) -> DataFrame:
    """One row per (entity, load time): raw rows and rows with a valid key."""
    return keyed_raw.groupBy("entity", "ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(F.col("key_valid").cast("int")).alias("valid_rows"),
    )


def run_schedule(loads: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: its predecessor's start, the watermark it reads, and new_raw.

    ``loads`` comes from :func:`load_summary`; ``runs`` has run_id, entity,
    started_at.  ``run_seq`` numbers an entity's runs from 1.
    """
    ev = loads.select(
        "entity",
        F.col("ingestion_timestamp").alias("t"),
        F.lit(None).cast("long").alias("run_id"),
        F.when(F.col("valid_rows") > 0, F.col("ingestion_timestamp")).alias("valid_t"),
        F.when(F.col("raw_rows") > 0, F.col("ingestion_timestamp")).alias("any_t"),
    ).unionByName(
        runs.select(
            "entity",
            F.col("started_at").alias("t"),
            F.col("run_id").cast("long").alias("run_id"),
            F.lit(None).cast("timestamp_ntz").alias("valid_t"),
            F.lit(None).cast("timestamp_ntz").alias("any_t"),
        )
    )
    upto = Window.partitionBy("entity").orderBy("t", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.select(
        "*",
        F.max("valid_t").over(upto).alias("last_valid"),
        F.max("any_t").over(upto).alias("last_any"),
    ).where(F.col("run_id").isNotNull())
    wr = Window.partitionBy("entity").orderBy("t")
    floor = F.lit(EMPTY_WATERMARK).cast("timestamp_ntz")
    out = ev.select(
        "run_id",
        "entity",
        F.col("t").alias("started_at"),
        F.lag("t").over(wr).alias("prev_started_at"),
        F.coalesce(F.lag("last_valid").over(wr), floor).alias("watermark"),
        "last_any",
        F.row_number().over(wr).alias("run_seq"),
    )
    return out.withColumn("new_raw", F.coalesce(F.col("last_any") > F.col("watermark"), F.lit(False))).drop("last_any")


def assign_loads(loads: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (entity, load time): the first run that starts after it (null if none)."""
    ev = loads.select("entity", F.col("ingestion_timestamp").alias("t"), F.lit(None).cast("long").alias("run_id")).unionByName(
        runs.select("entity", F.col("started_at").alias("t"), F.col("run_id").cast("long"))
    )
    after = Window.partitionBy("entity").orderBy("t", "run_id").rowsBetween(0, Window.unboundedFollowing)
    marked = ev.select("*", F.first(F.col("run_id"), ignorenulls=True).over(after).alias("assigned_run"))
    return marked.where(F.col("run_id").isNull()).select(
        "entity", F.col("t").alias("ingestion_timestamp"), F.col("assigned_run").alias("run_id")
    )


def last_effective_run(schedule: DataFrame) -> DataFrame:
    """Per entity: the latest run whose new_raw is true, with its window of loads."""
    w = Window.partitionBy("entity").orderBy(F.col("started_at").desc())
    return (
        schedule.where("new_raw")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("entity", "run_id", "started_at", "prev_started_at")
    )
