"""History-side reports: runs, versions and the state they leave behind.

Each function takes (spark, folder) and returns a DataFrame.  The bulk
history of :class:`tidemark.plans.feed.Feed` carries, per version, the run
that added it and its neighbours among the key's versions, so most reports
are one projection or one aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import key_text
from tidemark.operators import history as H
from tidemark.operators import ingest
from tidemark.operators import runs as R
from tidemark.functions import patch
from tidemark.operators.sequence import keyed_running_max, keyed_sequence
from tidemark.plans.feed import Feed
from tidemark.session import scratch_dir
from tidemark.sources.store import TableStore
from tidemark.spec import ALL_KEY_PARTS, MEMBERSHIP, OPEN_END, PROFILE, EntitySpec

def profile_table(df: DataFrame) -> DataFrame:
    """Profile entity-table rows with the payload struct's fields beside the keys."""
    return H.flatten_profile(df.select(*H.entity_columns(PROFILE)), PROFILE)


def membership_table(df: DataFrame) -> DataFrame:
    return df.select(*H.entity_columns(MEMBERSHIP))


def _both(f: Feed, build) -> DataFrame:
    a, b = build(PROFILE, f.history(PROFILE.name)), build(MEMBERSHIP, f.history(MEMBERSHIP.name))
    return a.unionByName(b)


def _with_key_text(spec: EntitySpec, df: DataFrame) -> DataFrame:
    return df.withColumn("entity", F.lit(spec.name)).withColumn("key_text", key_text(spec))


# -- runs ----------------------------------------------------------------------

def run_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled run: the high watermark it reads from and whether anything new lies beyond."""
    f = Feed(spark, folder)
    s = f.schedule(PROFILE.name).unionByName(f.schedule(MEMBERSHIP.name))
    return s.select("run_id", "entity", "watermark", "new_raw")


def run_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw row: the first run that reads it (null when no run follows)."""
    return Feed(spark, folder).all_raw().select("entity", "batch_id", "batch_offset", "run_id")


def first_arrival_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and valid key: the key's earliest arrival in the run and its number of arrivals."""
    f = Feed(spark, folder)
    out = []
    for spec in (PROFILE, MEMBERSHIP):
        r = f.raw(spec.name).where(F.col("key_valid") & F.col("run_id").isNotNull())
        out.append(r.groupBy("run_id", *spec.key_names).agg(
            F.min("ingestion_timestamp").alias("first_arrival"), F.count(F.lit(1)).alias("arrivals")
        ).select("run_id", F.lit(spec.name).alias("entity"), key_text(spec).alias("key_text"), "first_arrival", "arrivals"))
    return out[0].unionByName(out[1])


def _first_in_run(h: DataFrame) -> DataFrame:
    """Versions that are their key's first arrival in the run that added them."""
    return h.where(F.col("prev_run_id").isNull() | (F.col("prev_run_id") != F.col("run_id")))


def prior_state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and touched key: the version current before the run, and whether the first arrival repeats it."""
    def build(spec, h):
        first = _first_in_run(h)
        return _with_key_text(spec, first).select(
            "run_id", "entity", "key_text", F.col("prev_batch_id").alias("prior_batch_id"),
            F.col("prev_batch_offset").alias("prior_batch_offset"),
            F.when(F.col("prev_batch_id").isNotNull(), F.col("action") == H.NOOP).alias("first_is_noop"))
    return _both(Feed(spark, folder), build)


def expired_versions_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Versions each run closes: current before the run, historical after it."""
    def build(spec, h):
        closed = h.where(F.col("next_run_id").isNotNull() & (F.col("next_run_id") != F.col("run_id")))
        return _with_key_text(spec, closed).select(
            F.col("next_run_id").alias("run_id"), "entity", "key_text", "batch_id", "batch_offset",
            F.col("valid_to"), "action")
    return _both(Feed(spark, folder), build)


def version_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile version's place among its key's versions."""
    h = Feed(spark, folder).history(PROFILE.name)
    return h.select(
        "batch_id", "batch_offset", "source_type", "source_id",
        F.col("position").alias("version_no"), F.col("key_rows").alias("versions_of_key"),
        F.when(F.col("position") > 1, F.col("action") == H.NOOP).alias("same_as_previous"),
        F.col("next_ingestion_timestamp").alias("next_arrival"))


def bulk_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """The profile entity table after every scheduled run, folded in one plan; payload fields beside the keys."""
    return profile_table(Feed(spark, folder).history(PROFILE.name))


def bulk_membership_history(spark: SparkSession, folder: str) -> DataFrame:
    """The membership entity table after every scheduled run, folded in one plan."""
    return membership_table(Feed(spark, folder).history(MEMBERSHIP.name))


def _rebuilt(f: Feed, valid: DataFrame) -> DataFrame:
    """The profile history of raw rows folded as a single run, written as a table of its own."""
    store = TableStore(f.spark, scratch_dir(f.spark, "rebuilt"))
    store.create(PROFILE)
    store.write_run(PROFILE, 1, H.fold(valid, PROFILE, segment_rows=f.segment_rows))
    return profile_table(store.read_table(PROFILE))


def rebuild_history_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The profile history replayed from the whole raw log as a single run, written as a table of its own."""
    f = Feed(spark, folder)
    return _rebuilt(f, f.raw(PROFILE.name).where(F.col("key_valid")))


def corrected_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The profile history as if every batch had come in its last, corrected form.

    The load skips a batch it already holds, so corrections sent under the same
    id never reach the history.  Here they replace the batch's content and
    keep its place in load order, so later batches still win.  The raw log
    stays as it is.
    """
    f = Feed(spark, folder)
    loads = f.keep(ingest.corrected_loads(f.decisions_of(PROFILE.name)), "corrected-loads")
    raw = ingest.raw_of(loads, f.parsed_lines(PROFILE.name))
    history = _rebuilt(f, H.with_typed(H.with_keys(raw, PROFILE).where("key_valid"), PROFILE))
    return history.join(loads.select("batch_id", "delivery_id"), "batch_id").select("delivery_id", *history.columns)


def history_as_of(spark: SparkSession, folder: str, before: str = "2025-04-15 00:00:00") -> DataFrame:
    """The profile table right after the last run that started before ``before``."""
    f = Feed(spark, folder)
    sched = f.schedule(PROFILE.name)
    last = sched.where(F.col("started_at") < F.lit(before).cast("timestamp_ntz")).orderBy(F.col("started_at").desc()).first()
    if last is None:
        h = f.history(PROFILE.name).limit(0)
    else:
        h = f.history(PROFILE.name, upto_run=last["run_id"])
    return h.select("batch_id", "batch_offset", "source_type", "source_id", "status", "action", "delta", "valid_from", "valid_to")


def history_as_of_run(spark: SparkSession, folder: str) -> DataFrame:
    """The profile table as it stood right after the last run before 2025-04-15."""
    return history_as_of(spark, folder)


def point_in_time(spark: SparkSession, folder: str, at: str = "2025-04-15 00:00:00") -> DataFrame:
    """The profile version in force at ``at`` for every key known by then."""
    t = F.lit(at).cast("timestamp_ntz")
    h = Feed(spark, folder).history(PROFILE.name)
    return h.where((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select(
        "source_type", "source_id", "batch_id", "batch_offset", "valid_from", "valid_to")


def point_in_time_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles in force at 2025-04-15 00:00:00."""
    return point_in_time(spark, folder)


def current_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The live version of every customer profile."""
    c = Feed(spark, folder).current(PROFILE.name)
    lifted = [F.col(f"customer_profile.{x.name}").alias(x.name) for x in PROFILE.payload.fields if x.name not in PROFILE.key_names]
    return c.select("source_type", "source_id", "batch_id", "batch_offset", "ingestion_timestamp", "action", "delta", "metadata", *lifted)


def current_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """The live version of every membership, whatever its business status."""
    c = Feed(spark, folder).current(MEMBERSHIP.name)
    return c.select(*MEMBERSHIP.key_names, "batch_id", "batch_offset", "ingestion_timestamp", "action", "delta", "metadata", "membership")


def delta_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's change set: every key flagged delta, with its new current version."""
    f = Feed(spark, folder)

    def build(spec, h):
        last = R.last_effective_run(f.schedule(spec.name)).first()
        last_run = last["run_id"] if last is not None else None
        firsts = h.where(F.col("position") == 1).select(*spec.key_names, F.col("run_id").alias("_insert_run"))
        cur = h.where((F.col("status") == H.CURRENT) & F.col("delta")).join(firsts, spec.key_names)
        change = F.when(F.col("_insert_run") == F.lit(last_run), F.lit("INSERT")).otherwise(F.lit("UPDATE"))
        return _with_key_text(spec, cur).select("entity", "key_text", "batch_id", "batch_offset", change.alias("change"), "action")
    return _both(f, build)


def zero_length_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: versions never in force because a later arrival of the key shares their load time."""
    def build(spec, h):
        z = _with_key_text(spec, h.where(F.col("valid_from") == F.col("valid_to")))
        return z.groupBy("entity", "batch_id").agg(F.count(F.lit(1)).alias("zero_length"), F.count_distinct("key_text").alias("keys"))
    return _both(Feed(spark, folder), build)


def version_counts_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile key: versions by action, first and last arrival, batches."""
    h = Feed(spark, folder).history(PROFILE.name)
    n = lambda a: F.sum(F.when(F.col("action") == a, 1).otherwise(0)).cast("long")
    return h.groupBy("source_type", "source_id").agg(
        F.count(F.lit(1)).alias("versions"), n(H.INSERT).alias("inserts"), n(H.UPDATE).alias("updates"), n(H.NOOP).alias("noops"),
        F.min("valid_from").alias("first_seen"), F.max("valid_from").alias("last_seen"), F.count_distinct("batch_id").alias("batches"))


def daily_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """New versions per entity, load day and action."""
    def build(spec, h):
        return h.groupBy(F.lit(spec.name).alias("entity"), F.to_date("valid_from").alias("day"), "action").agg(
            F.count(F.lit(1)).alias("versions"))
    return _both(Feed(spark, folder), build)


def metadata_only_changes(spark: SparkSession, folder: str) -> DataFrame:
    """NOOP versions whose lineage differs from the previous version's."""
    def build(spec, h):
        m = h.where((F.col("action") == H.NOOP) & (F.col("metadata") != F.col("prev_metadata")))
        return _with_key_text(spec, m).select("entity", "key_text", "batch_id", "batch_offset",
                                              F.col("prev_metadata").alias("previous_metadata"), "metadata")
    return _both(Feed(spark, folder), build)


def membership_program_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships current under two or more program ids."""
    c = Feed(spark, folder).current(MEMBERSHIP.name)
    g = c.groupBy("source_type", "source_id", "membership_id").agg(
        F.sort_array(F.collect_set("program_id")).alias("program_ids"),
        F.max_by("program_id", F.struct("ingestion_timestamp", "batch_offset")).alias("latest_program_id"))
    return g.where(F.size("program_ids") >= 2)


def rank_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty rank changes between consecutive membership versions."""
    f = Feed(spark, folder)
    h = f.history(MEMBERSHIP.name).withColumn("_rank", F.lower(F.col("membership.rank_name")))
    s = keyed_sequence(h, MEMBERSHIP.key_names, "ingestion_timestamp", "batch_offset", prev=["_rank"], segment_rows=f.segment_rows)
    t = s.where((F.col("position") > 1) & ~F.col("prev__rank").eqNullSafe(F.col("_rank")))
    return t.groupBy(F.col("prev__rank").alias("from_rank"), F.col("_rank").alias("to_rank")).agg(F.count(F.lit(1)).alias("transitions"))


def program_rank_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current memberships per program, lower-cased rank and business status."""
    c = Feed(spark, folder).current(MEMBERSHIP.name)
    return c.groupBy(F.col("membership.program_id").alias("program_id"), F.lower(F.col("membership.rank_name")).alias("rank_name"),
                     F.col("membership.status").alias("status")).agg(F.count(F.lit(1)).alias("memberships"))


def noop_share_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and source system: versions, NOOPs and their share."""
    def build(spec, h):
        return h.groupBy(F.lit(spec.name).alias("entity"), "source_type").agg(
            F.count(F.lit(1)).alias("versions"), F.sum(F.when(F.col("action") == H.NOOP, 1).otherwise(0)).cast("long").alias("noops"))
    out = _both(Feed(spark, folder), build)
    return out.withColumn("noop_share", F.col("noops") / F.col("versions"))


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose history breaks a type 2 law: one current row last, one insert first, closed intervals, delta on current only."""
    f = Feed(spark, folder)

    def build(spec, h):
        s = keyed_sequence(h.select(*spec.key_names, "ingestion_timestamp", "batch_offset", "status", "action", "delta", "valid_from", "valid_to"),
                           spec.key_names, "ingestion_timestamp", "batch_offset", nxt=["valid_from"], segment_rows=f.segment_rows)
        last = F.col("position") == F.col("key_rows")
        first = F.col("position") == 1
        bad_interval = (F.col("valid_from") != F.col("ingestion_timestamp")) | (
            F.when(last, F.col("valid_to") != F.lit(OPEN_END).cast("timestamp_ntz")).otherwise(F.col("valid_to") != F.col("next_valid_from")))
        g = s.groupBy(*spec.key_names).agg(
            F.sum(F.when(F.col("status") == H.CURRENT, 1).otherwise(0)).alias("currents"),
            F.max(F.when((F.col("status") == H.CURRENT) != last, 1).otherwise(0)).alias("current_misplaced"),
            F.sum(F.when(F.col("action") == H.INSERT, 1).otherwise(0)).alias("inserts"),
            F.max(F.when((F.col("action") == H.INSERT) != first, 1).otherwise(0)).alias("insert_misplaced"),
            F.max(F.when(bad_interval, 1).otherwise(0)).alias("interval_bad"),
            F.max(F.when(F.col("delta") & (F.col("status") == H.HISTORICAL), 1).otherwise(0)).alias("delta_bad"))
        problems = F.array(
            F.when((F.col("currents") != 1) | (F.col("current_misplaced") == 1), F.lit("current_count")),
            F.when((F.col("inserts") != 1) | (F.col("insert_misplaced") == 1), F.lit("insert")),
            F.when(F.col("interval_bad") == 1, F.lit("interval")),
            F.when(F.col("delta_bad") == 1, F.lit("delta")))
        e = _with_key_text(spec, g).select("entity", "key_text", F.explode(problems).alias("problem"))
        return e.where(F.col("problem").isNotNull())
    return _both(f, build)


def raw_history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: raw rows, valid-key rows, versions, and rows without a partner on either side."""
    f = Feed(spark, folder)
    out = []
    for spec in (PROFILE, MEMBERSHIP):
        raw = f.raw(spec.name)
        h = f.history(spec.name)
        valid = raw.where("key_valid").select("batch_id", "batch_offset")
        vers = h.groupBy("batch_id", "batch_offset").agg(F.count(F.lit(1)).alias("_n"))
        unmatched_raw = valid.join(vers, ["batch_id", "batch_offset"], "left_anti").agg(F.count(F.lit(1)).alias("unmatched_raw"))
        joined = vers.join(valid.withColumn("_in", F.lit(1)), ["batch_id", "batch_offset"], "left")
        unmatched_vers = joined.agg(F.sum(F.when(F.col("_in").isNull(), F.col("_n")).when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("unmatched_versions"))
        counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.sum(F.col("key_valid").cast("long")).alias("valid_key_rows"))
        nv = h.agg(F.count(F.lit(1)).alias("versions"))
        row = counts.crossJoin(nv).crossJoin(unmatched_raw).crossJoin(unmatched_vers)
        out.append(row.select(F.lit(spec.name).alias("entity"), F.col("raw_rows").cast("long"), F.coalesce(F.col("valid_key_rows"), F.lit(0)).cast("long").alias("valid_key_rows"),
                              F.col("versions").cast("long"), F.col("unmatched_raw").cast("long"), F.coalesce(F.col("unmatched_versions"), F.lit(0)).cast("long").alias("unmatched_versions")))
    return out[0].unionByName(out[1])


def approx_versions_per_key_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Versions per key at the median, 90th and 99th percentile (approximate) and the exact maximum."""
    def build(spec, h):
        per_key = h.groupBy(*spec.key_names).agg(F.count(F.lit(1)).alias("n"))
        qs = per_key.agg(F.percentile_approx("n", [0.5, 0.9, 0.99], 10000).alias("qs"), F.max("n").alias("mx"))
        return qs.select(F.lit(spec.name).alias("entity"), F.explode(F.arrays_zip(
            F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99), F.lit(1.0)).alias("q"),
            F.concat(F.col("qs"), F.array(F.col("mx"))).alias("versions"))).alias("z")).select(
            "entity", F.col("z.q").alias("q"), F.col("z.versions").cast("long").alias("versions"))
    return _both(Feed(spark, folder), build)


def customer_change_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's profile and membership versions together in time order."""
    f = Feed(spark, folder)
    p = f.history(PROFILE.name).select("source_type", "source_id", F.lit(PROFILE.name).alias("entity"), "batch_id", "batch_offset",
                                       "valid_from", "action", F.lit(None).cast("int").alias("program_id"),
                                       F.lit(None).cast("string").alias("membership_id"), F.lit(0).alias("_e"))
    keys = p.select("source_type", "source_id").distinct()
    m = f.history(MEMBERSHIP.name).join(keys, ["source_type", "source_id"], "left_semi").select(
        "source_type", "source_id", F.lit(MEMBERSHIP.name).alias("entity"), "batch_id", "batch_offset", "valid_from", "action",
        "program_id", "membership_id", F.lit(1).alias("_e"))
    allv = p.unionByName(m)
    s = keyed_sequence(allv, ["source_type", "source_id"], "valid_from", "batch_offset",
                       order_within=[F.col("program_id").asc_nulls_first(), F.col("membership_id").asc_nulls_first(), F.col("_e")],
                       segment_rows=f.segment_rows)
    return s.select("source_type", "source_id", "entity", "batch_id", "batch_offset", "valid_from", "action", F.col("position").alias("seq"))


def version_json_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile version with a JSON Patch from its predecessor's payload.

    An INSERT has the empty patch, an UPDATE the patch from the previous
    version, and a NOOP repeats the patch of the key's latest INSERT or
    UPDATE.  Predecessors are found by equi-joins on (key, position), and a
    NOOP's latest change by a segmented running max, so no task holds a
    whole key.
    """
    f = Feed(spark, folder)
    keys = PROFILE.key_names
    h = f.history(PROFILE.name).select("batch_id", "batch_offset", *keys, "action", "position")
    payloads = f.raw(PROFILE.name).select("batch_id", "batch_offset", "payload")
    h = h.join(payloads, ["batch_id", "batch_offset"])
    changed = h.where(F.col("action") != H.NOOP)
    prev = h.select(*keys, (F.col("position") + 1).alias("position"), F.col("payload").alias("_prev"))
    diffs = changed.join(prev, [*keys, "position"], "left").select(
        *keys, "position",
        F.when(F.col("action") == H.INSERT, F.lit("[]")).otherwise(patch.json_patch("_prev", "payload")).alias("diff"))
    diffs = f.keep(diffs, "patches")
    marked = h.withColumn("_changed", F.when(F.col("action") != H.NOOP, F.col("position")))
    marked = keyed_running_max(marked, keys, "position", "_changed", "_from", segment_rows=f.segment_rows)
    out = marked.join(diffs.withColumnRenamed("position", "_from"), [*keys, "_from"], "left")
    return out.select("batch_id", "batch_offset", *keys, "action", "diff")
