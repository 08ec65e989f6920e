"""Resolving not-modified captures of a web crawl to the full response they stand for.

A revisit is joined, as of its time, to the latest earlier full response for
the same canonical URL.  It counts only if its validators fit that response;
then the headers that a not-modified answer may update replace the stored ones.

A URL may hold any share of all captures, so captures are dealt by ranges of
URL and time.  The latest response within a range comes from a window over
that range's rows of the URL, and what earlier ranges end with is carried over
from one summary row per URL and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed

UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, default port, fragment or tracking parameters; host in lower case, parameters sorted."""
    part = lambda i: F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?", i)
    host = F.regexp_replace(F.lower(part(1)), ":(?:80|443)?$", "")
    path = F.when(part(2) == "", "/").otherwise(part(2))
    asked = F.array_sort(F.filter(F.split(part(3), "&"), lambda p: (p != "") & ~p.rlike("^(?:utm_[a-z]+|fbclid|gclid)=")))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise(""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit with the response it refers to.

    Reads ``record_id`` (orderable, unique), ``url``, ``captured_at``,
    ``revisit`` (boolean) and ``headers`` (map with lower-case names); other
    columns are ignored.  Returns ``record_id``, ``url``, ``captured_at``,
    ``refers_to``, ``outcome`` and ``headers``.  ``outcome`` is ``resolved``,
    ``changed`` (a validator contradicts the latest response, or none is
    shared) or ``missing`` (no earlier response, or no URL or time);
    ``refers_to`` is null unless resolved, and ``headers`` are then the
    revisit's own.  Captures of one time are ordered by ``record_id``.
    """
    rows = captures.select("record_id", "url", "captured_at", F.coalesce("revisit", F.lit(False)).alias("revisit"), "headers",
                           canonical_url(F.col("url")).alias("page"))
    dated = rows.where("page IS NOT NULL AND captured_at IS NOT NULL")
    ranged = checkpointed(dated.repartitionByRange("page", "captured_at", "record_id").withColumn("range", F.spark_partition_id()))
    response = F.when(~F.col("revisit"), F.struct("record_id", "headers"))
    order = ["captured_at", "record_id"]
    within = Window.partitionBy("page", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest = ranged.withColumn("near", F.last(response, ignorenulls=True).over(within)).where("revisit")
    ends = ranged.where("NOT revisit").groupBy("page", "range").agg(F.max_by(F.struct("record_id", "headers"), F.struct(*order)).alias("end"))
    touched = ranged.select("page", "range").distinct().join(ends, ["page", "range"], "left")
    before = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = touched.select("page", "range", F.last("end", ignorenulls=True).over(before).alias("far"))
    joined = latest.join(carried, ["page", "range"], "left").withColumn("response", F.coalesce("near", "far"))

    own, stored = F.coalesce("headers", F.create_map().cast("map<string,string>")), F.col("response.headers")
    strong = lambda tag: F.regexp_replace(tag, "^W/", "")
    same = F.coalesce(strong(own["etag"]) == strong(stored["etag"]), own["last-modified"] == stored["last-modified"], F.lit(False))
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").otherwise("changed")
    updates = F.map_filter(own, lambda k, v: k.isin(*UPDATED_HEADERS) & v.isNotNull())
    merged = F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(updates, k)), updates)
    result = joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(F.col("outcome") == "resolved", F.col("response.record_id")).alias("refers_to"),
        "outcome", F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"))
    undated = rows.where("revisit AND (page IS NULL OR captured_at IS NULL)").select(
        "record_id", "url", "captured_at", F.lit(None).alias("refers_to"), F.lit("missing").alias("outcome"), "headers")
    return result.union(undated)
