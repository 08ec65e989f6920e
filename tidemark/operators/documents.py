"""Current state as nested documents: a profile with its current memberships."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import MEMBERSHIP, PROFILE

MEMBERSHIP_FIELDS = ["source_type", "source_id", "program_id", "program_name", "membership_id", "rank_name",
                     "created_at", "status", "etl_metadata"]
PROFILE_FIELDS = [f.name for f in PROFILE.payload.fields]
# The sync record keeps these profile fields and, per membership, these fields.
SYNC_PROFILE_FIELDS = ["source_type", "source_id", "guest_type", "last_name", "first_name", "last_name_kana",
                       "first_name_kana", "birthday", "emails", "phones", "addresses"]
SYNC_MEMBERSHIP_FIELDS = ["program_id", "rank_name", "membership_id", "created_at"]


def nest_memberships(current: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per customer key with its current memberships as an array.

    ``also`` names columns that tell states of one customer apart; here and
    below, each state then has a row of its own.

    Elements carry the key columns, the typed fields with ``rank_name``
    lower-cased, and the row's lineage as JSON text; they are sorted by
    program_id, then membership_id.  Aggregating before the join keeps the
    join one row per customer on both sides.
    """
    m = F.col("membership")
    elem = F.struct(
        F.col("program_id").alias("program_id"),
        F.col("membership_id").alias("membership_id"),
        F.col("source_type").alias("source_type"),
        F.col("source_id").alias("source_id"),
        m.getField("program_name").alias("program_name"),
        F.lower(m.getField("rank_name")).alias("rank_name"),
        m.getField("created_at").alias("created_at"),
        m.getField("status").alias("status"),
        F.col("metadata").alias("etl_metadata"),
    )
    g = current.groupBy("source_type", "source_id", *also).agg(F.sort_array(F.collect_list(elem)).alias("_m"))
    ordered = F.transform("_m", lambda x: F.struct(*[x.getField(n).alias(n) for n in MEMBERSHIP_FIELDS]))
    return g.select("source_type", "source_id", *also, ordered.alias("memberships"))


def membership_array_type() -> T.ArrayType:
    fields = {f.name: f.dataType for f in MEMBERSHIP.payload.fields}
    return T.ArrayType(T.StructType([T.StructField(n, fields.get(n, T.StringType())) for n in MEMBERSHIP_FIELDS]))


def attach_memberships(current_profiles: DataFrame, nested: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Documents: profile fields, ``etl_metadata`` and ``memberships`` (never null).

    ``current_profiles`` are entity-table rows; memberships without a
    current profile are dropped by the left join.
    """
    p = current_profiles.select(
        "source_type", "source_id",
        *[F.col(f"customer_profile.{n}").alias(n) for n in PROFILE_FIELDS if n not in ("source_type", "source_id")],
        F.col("metadata").alias("etl_metadata"), *also,
    )
    d = p.join(nested, ["source_type", "source_id", *also], "left")
    empty = F.array().cast(membership_array_type())
    return d.select(*PROFILE_FIELDS, "etl_metadata", F.coalesce(F.col("memberships"), empty).alias("memberships"), *also)


def sync_projection(documents: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The sync record: eleven profile fields and reduced memberships."""
    reduced = F.transform("memberships", lambda x: F.struct(*[x.getField(n).alias(n) for n in SYNC_MEMBERSHIP_FIELDS]))
    return documents.select(*SYNC_PROFILE_FIELDS, reduced.alias("memberships"), *also)


def document_struct(documents: DataFrame) -> F.Column:
    cols = []
    for c in documents.columns:
        if c == "etl_metadata":
            cols.append(F.try_parse_json(F.col(c)).alias(c))
        elif c == "memberships":
            cols.append(F.transform("memberships", lambda x: F.struct(*[
                (F.try_parse_json(x.getField(n)) if n == "etl_metadata" else x.getField(n)).alias(n) for n in MEMBERSHIP_FIELDS])).alias(c))
        else:
            cols.append(F.col(c))
    return F.struct(*cols)
