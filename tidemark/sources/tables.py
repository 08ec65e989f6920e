"""Input tables of a feed: deliveries, delivered lines and the run schedule.

A feed folder holds one Parquet table per name: ``deliveries`` (one row per
file handed to the load), ``profile_lines`` and ``membership_lines`` (one row
per line of a delivered file) and ``process_runs`` (the run schedule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import prepare, written

LINES_TABLE = {"customer_profile": "profile_lines", "membership": "membership_lines"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deliveries(spark: SparkSession, folder: str, entity: str | None = None) -> DataFrame:
    df = read_table(spark, folder, "deliveries")
    return df.where(F.col("entity") == entity) if entity else df


def lines(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Delivered lines of one entity, with their delivery's entity attached; (delivery_id, line_no) is unique."""
    df = read_table(spark, folder, LINES_TABLE[entity]).select("delivery_id", "line_no", "line")
    return df.withColumn("entity", F.lit(entity))


def lines_by_delivery(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """:func:`lines` laid out by delivery, for loading one after the other: each load reads its own lines only."""
    return written(lines(spark, folder, entity), "delivered-lines", by="delivery_id")


def all_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines(spark, folder, "customer_profile").unionByName(lines(spark, folder, "membership"))


def runs(spark: SparkSession, folder: str, entity: str | None = None) -> DataFrame:
    df = read_table(spark, folder, "process_runs")
    return df.where(F.col("entity") == entity) if entity else df
