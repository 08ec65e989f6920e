"""The people behind the customers: what held for a customer at an event, and one record per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.operators import documents as D
from tidemark.operators import timeline
from tidemark.operators.components import connected_components
from tidemark.operators.sequence import DEFAULT_SEGMENT_ROWS
from tidemark.plans.feed import Feed
from tidemark.session import written
from tidemark.spec import MEMBERSHIP, PROFILE

DOC_KEY = ["source_type", "source_id"]


def at_events(events: DataFrame, profiles: DataFrame, memberships: DataFrame, *, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Events with the customer's profile version and number of active memberships when they happened.

    ``events`` holds the customer's key and ``happened_at``; the others are
    rows of both entity tables.  Adds batch_id, batch_offset and guest_type of
    the version, null where none was in force, and ``active_memberships``.
    Every event stays one row; one without customer or time finds nothing.
    """
    at = [*DOC_KEY, "happened_at"]
    moments = written(events.select(*at).dropna().distinct(), "event-moments")
    real = F.col("valid_from") < F.col("valid_to")
    versions = profiles.where(real).select(*DOC_KEY, F.col("valid_from").alias("happened_at"), F.struct(
        "batch_id", "batch_offset", "customer_profile.guest_type").alias("version"))
    active = memberships.where(real & (F.col("membership.status") == "active")).select(*DOC_KEY, "valid_from", "valid_to")
    held = timeline.latest_at(moments, versions, DOC_KEY, "happened_at", "version", segment_rows=segment_rows)
    counted = timeline.count_at(moments, active, DOC_KEY, "happened_at", "valid_from", "valid_to", "active_memberships", segment_rows=segment_rows)
    found = written(counted.join(held, at, "left"), "event-customers")
    return events.join(found, at, "left").select(*events.columns, "version.*", F.coalesce("active_memberships", F.lit(0)).alias("active_memberships"))


def _filled(name: str) -> Column:
    """Whether a profile field holds more than null, white space or an empty list."""
    if name in ("phones", "addresses"):
        return F.size(name) > 0
    return F.col(name).isNotNull() if name == "birthday" else text.has_text(F.col(name))


def persons(profiles: DataFrame) -> DataFrame:
    """The person each current profile belongs to: ``key`` and ``person``, its least key.

    Profiles with a valid address and a birthday in common are one person,
    directly or through others.  All holders of an address and birthday are
    tied to the least one, so a common address gives no pairs.
    """
    key = F.struct(*DOC_KEY).alias("key")
    held = profiles.select(key, "customer_profile.birthday", F.explode("customer_profile.emails.email").alias("email"))
    held = held.select("key", "birthday", F.lower("email").alias("email")).where(F.col("birthday").isNotNull() & text.is_valid_email(F.col("email"))).distinct()
    least = held.groupBy("email", "birthday").agg(F.min("key").alias("least"))
    links = held.join(least, ["email", "birthday"]).where(F.col("key") != F.col("least")).select("key", "least")
    found = connected_components(links).withColumnRenamed("node", "key")
    return profiles.select(key).join(found, "key", "left").select("key", F.coalesce("root", "key").alias("person"))


def merged(profiles: DataFrame, memberships: DataFrame) -> DataFrame:
    """One record per person from the current rows of both entity tables.

    Single values come from the person's profile that arrived last among
    those that fill them; addresses for mail, keys and memberships are those of all.
    """
    place = F.struct("ingestion_timestamp", "batch_offset").alias("place")
    of_person = written(persons(profiles), "persons")
    single = [n for n in D.SYNC_PROFILE_FIELDS if n not in (*DOC_KEY, "emails")]
    rows = profiles.select(F.struct(*DOC_KEY).alias("key"), place, *[F.col(f"customer_profile.{n}").alias(n) for n in [*single, "emails"]])
    addresses = F.array_distinct(F.filter(F.transform("emails.email", F.lower), lambda e: e.isNotNull()))
    people = rows.join(of_person, "key").groupBy("person").agg(
        F.array_sort(F.collect_list("key")).alias("keys"), F.array_sort(F.array_distinct(F.flatten(F.collect_list(addresses)))).alias("emails"),
        *[F.max_by(n, F.when(_filled(n), F.col("place"))).alias(n) for n in single])

    held = memberships.select(F.struct(*DOC_KEY).alias("key"), place, "program_id", "membership_id", F.struct(
        "program_id", "membership_id", F.lower("membership.rank_name").alias("rank_name"), "membership.created_at").alias("membership"))
    latest = held.join(of_person, "key").groupBy("person", "program_id", "membership_id").agg(F.max_by("membership", "place").alias("membership"))
    listed = latest.groupBy("person").agg(F.array_sort(F.collect_list("membership")).alias("memberships"))
    listed = listed.select("person", F.transform("memberships", lambda m: F.struct(*[m[n].alias(n) for n in D.SYNC_MEMBERSHIP_FIELDS])).alias("memberships"))
    return people.join(listed, "person", "left").select(
        "person.*", "keys", *single[:single.index("phones")], "emails", "phones", "addresses",
        F.coalesce("memberships", F.array().cast(listed.schema["memberships"].dataType)).alias("memberships"))


def golden_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person, merged from the current profiles of all source systems."""
    f = Feed(spark, folder)
    return merged(f.current(PROFILE.name), f.current(MEMBERSHIP.name))
