"""Load-side reports: how delivered files parse, which loads happen, and what
the raw logs hold.  Each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import text, typing
from tidemark.functions.keys import bad_parts, key_text
from tidemark.operators import contracts, ingest
from tidemark.operators.sequence import keyed_sequence
from tidemark.plans.feed import Feed
from tidemark.presets import SENT_CONTRACTS
from tidemark.session import scratch_dir
from tidemark.sources import files, tables
from tidemark.spec import ALL_KEY_PARTS, ENTITIES, MEMBERSHIP, PROFILE


def jsonl_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line classified as 'object', 'blank' or 'malformed';
    objects also as canonical JSON text."""
    lines = tables.all_lines(spark, folder)
    parsed = ingest.parse_lines(lines, record=True)
    return parsed.select("entity", "delivery_id", "line_no", "kind", "record")


def batch_load_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The load's decision for every delivery: loaded, skipped, empty or refused."""
    return Feed(spark, folder).decisions.select("delivery_id", "entity", "batch_id", "delivered_at", "decision", "rows")


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines of every delivery, written to a quarantine table of their own."""
    f = Feed(spark, folder)
    bad = f.all_parsed_lines().where(F.col("kind") == "malformed").select("delivery_id", "line_no", "line")
    out = bad.join(f.deliveries().select("delivery_id", "entity", "batch_id", "file_path"), "delivery_id").select(
        "entity", "delivery_id", "batch_id", "file_path", "line_no", "line")
    path = scratch_dir(spark, "quarantine")
    out.write.parquet(path)
    return spark.read.parquet(path)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return Feed(spark, folder).all_raw()


def lineage_metadata_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw record's lineage object apart from its payload, and what kind of value was sent."""
    return _raw(spark, folder).select("entity", "batch_id", "batch_offset", "metadata", "lineage_kind")


def canonical_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw record's business payload as canonical JSON text."""
    return _raw(spark, folder).select("entity", "batch_id", "batch_offset", "payload")


def payload_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of each canonical payload."""
    return _raw(spark, folder).select("entity", "batch_id", "batch_offset", "payload_hash")


def entity_key_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Key parts lifted out of every raw payload, and whether the key is valid."""
    return _raw(spark, folder).select("entity", "batch_id", "batch_offset", *ALL_KEY_PARTS, "key_valid")


def blank_key_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose key has a missing or blank part; they stay in the raw log."""
    f = Feed(spark, folder)
    out = []
    for spec in (PROFILE, MEMBERSHIP):
        r = f.raw(spec.name).where(~F.col("key_valid"))
        out.append(r.select("entity", "batch_id", "batch_offset", bad_parts(spec).alias("bad_parts"), "payload"))
    return out[0].unionByName(out[1])


def typed_profile_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-key profile payloads shaped into the typed profile structure."""
    r = Feed(spark, folder).raw(PROFILE.name).where("key_valid")
    return r.select("batch_id", "batch_offset", *[F.col(f"customer_profile.{f.name}").alias(f.name) for f in PROFILE.payload.fields])


def typed_membership_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-key membership payloads shaped into the typed membership structure."""
    r = Feed(spark, folder).raw(MEMBERSHIP.name).where("key_valid")
    return r.select("batch_id", "batch_offset", "membership")


def raw_batch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded batch: its delivery, load time, records, distinct payloads, file lines and lineage defaults."""
    f = Feed(spark, folder)
    per = f.all_raw().groupBy("entity", "batch_id", "delivery_id", "ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("payload_hash").alias("distinct_payloads"),
        F.sum(F.when(F.col("lineage_kind") != "object", 1).otherwise(0)).cast("long").alias("lineage_defaults"),
    )
    lines = f.decisions.select("delivery_id", F.col("lines_in_file").cast("long"))
    return per.join(lines, "delivery_id").select(
        "entity", "batch_id", "delivery_id", "ingestion_timestamp", "records", "distinct_payloads", "lines_in_file", "lineage_defaults")


def _valid_keyed(f: Feed) -> DataFrame:
    out = []
    for spec in (PROFILE, MEMBERSHIP):
        r = f.raw(spec.name).where("key_valid")
        out.append(r.select("entity", "batch_id", "batch_offset", "ingestion_timestamp", "payload_hash",
                            key_text(spec).alias("key_text"), *spec.key_names,
                            *[F.lit(None).cast("int" if p == "program_id" else "string").alias(p) for p in ALL_KEY_PARTS if p not in spec.key_names]))
    return out[0].unionByName(out[1])


def repeated_keys_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Keys sent more than once in one batch; all but the last arrival become zero-length versions."""
    v = _valid_keyed(Feed(spark, folder))
    g = v.groupBy("entity", "batch_id", "key_text").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("payload_hash").alias("distinct_payloads"),
        F.min("batch_offset").alias("first_offset"),
        F.max("batch_offset").alias("last_offset"),
    )
    return g.where(F.col("records") >= 2)


def hot_key_skew_report(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per entity, the keys with the most valid-key raw rows and their share."""
    v = _valid_keyed(Feed(spark, folder))
    out = []
    for spec in (PROFILE, MEMBERSHIP):
        per_key = v.where(F.col("entity") == spec.name).groupBy("entity", "key_text", *spec.key_names).agg(
            F.count(F.lit(1)).alias("rows"))
        total = per_key.agg(F.sum("rows").alias("_total"))
        order = [F.col("rows").desc()] + [F.col(k).asc() for k in spec.key_names]
        # A top-k sort keeps only k rows per task before the final merge.
        topk = per_key.orderBy(*order).limit(top)
        w = Window.partitionBy("entity").orderBy(*order)
        ranked = topk.crossJoin(F.broadcast(total)).select(
            "entity", F.row_number().over(w).cast("int").alias("rank"), "key_text", "rows",
            (F.col("rows") / F.col("_total")).alias("share"))
        out.append(ranked)
    return out[0].unionByName(out[1])


def near_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Profile keys equal after trimming, lower-casing the source and dropping leading zeros."""
    r = Feed(spark, folder).raw(PROFILE.name).where("key_valid").select("source_type", "source_id").distinct()
    trim = r"(?U)^\s+|\s+$"
    st = F.lower(F.regexp_replace("source_type", trim, ""))
    sid = F.regexp_replace(F.regexp_replace("source_id", trim, ""), "^0+(?=.)", "")
    sid = F.when(F.regexp_replace(F.regexp_replace("source_id", trim, ""), "^0+", "") == "", F.when(
        F.regexp_replace("source_id", trim, "") == "", F.lit("")).otherwise(F.lit("0"))).otherwise(
        F.regexp_replace(F.regexp_replace("source_id", trim, ""), "^0+", ""))
    n = r.select(st.alias("norm_source_type"), sid.alias("norm_source_id"), "source_type", "source_id")
    g = n.groupBy("norm_source_type", "norm_source_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_list(F.struct("source_type", "source_id"))).alias("keys"))
    return g.where(F.col("variants") >= 2)


def late_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded batches whose id sorts below an earlier loaded batch of the same entity."""
    d = Feed(spark, folder).decisions.where(F.col("decision") == ingest.LOADED)
    w = Window.partitionBy("entity").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("newest_earlier_batch_id", F.max("batch_id").over(w))
    return d.where(F.col("batch_id") < F.col("newest_earlier_batch_id")).select(
        "entity", "delivery_id", "batch_id", "delivered_at", "newest_earlier_batch_id")


def skipped_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent batches the load skipped, and whether their content equals the loaded file's.

    Files are equal when their non-blank lines agree one by one: objects as
    JSON values, other lines as text without a trailing carriage return.
    """
    f = Feed(spark, folder)
    skipped = f.decisions.where(F.col("decision") == ingest.SKIPPED).select(
        "entity", "delivery_id", "batch_id", "loaded_delivery_id")
    pairs = skipped.select("delivery_id", "loaded_delivery_id")
    involved = pairs.select(F.col("delivery_id").alias("d")).unionByName(pairs.select(F.col("loaded_delivery_id").alias("d"))).distinct()
    lines = tables.all_lines(spark, folder).join(involved.withColumnRenamed("d", "delivery_id"), "delivery_id", "left_semi")
    parsed = ingest.parse_lines(lines, record=True).where(F.col("kind") != "blank")
    content = F.when(F.col("kind") == "object", F.concat(F.lit("o:"), F.col("record"))).otherwise(
        F.concat(F.lit("t:"), F.regexp_replace("line", "\r$", "")))
    # Position among a file's non-blank lines, computed in bounded segments.
    seq = keyed_sequence(parsed.withColumn("_t", F.lit(0)), ["delivery_id"], "_t", "line_no")
    lines = seq.select("delivery_id", "position", F.sha2(content, 256).alias("content"))
    counts = lines.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n"))
    mine = lines.join(pairs, "delivery_id")
    theirs = lines.select(F.col("delivery_id").alias("loaded_delivery_id"), "position", F.col("content").alias("other"))
    matched = mine.join(theirs, ["loaded_delivery_id", "position"]).where(F.col("content") == F.col("other")).groupBy(
        "delivery_id").agg(F.count(F.lit(1)).alias("matched"))
    out = (skipped.join(counts, "delivery_id", "left")
           .join(counts.select(F.col("delivery_id").alias("loaded_delivery_id"), F.col("n").alias("n_loaded")), "loaded_delivery_id", "left")
           .join(matched, "delivery_id", "left"))
    n, nl, m = (F.coalesce(F.col(c), F.lit(0)) for c in ("n", "n_loaded", "matched"))
    return out.select("entity", "delivery_id", "batch_id", "loaded_delivery_id", ((n == nl) & (m == n)).alias("same_content"))


def approx_distinct_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct valid keys per entity and load day (HyperLogLog++, about 1% error)."""
    v = _valid_keyed(Feed(spark, folder))
    return v.groupBy("entity", F.to_date("ingestion_timestamp").alias("day")).agg(
        F.approx_count_distinct("key_text", 0.01).cast("double").alias("approx_keys"))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Names senders add beyond the entity schema, at top level or inside list elements."""
    f = Feed(spark, folder)
    out = []
    for spec in (PROFILE, MEMBERSHIP):
        r = f.raw(spec.name)
        v = F.parse_json(F.col("payload"))
        top = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
        known_top = F.array(*[F.lit(x.name) for x in spec.payload.fields])
        paths = [F.filter(top, lambda k: ~F.array_contains(known_top, k))]
        for fld in spec.payload.fields:
            dt = fld.dataType
            if hasattr(dt, "elementType") and hasattr(dt.elementType, "fields"):
                known = F.array(*[F.lit(x.name) for x in dt.elementType.fields])
                elems = F.try_variant_get(v, f"$.{fld.name}", "array<variant>")
                names = F.flatten(F.transform(elems, lambda e: F.coalesce(F.map_keys(F.try_variant_get(e, "$", "map<string,variant>")), F.array().cast("array<string>"))))
                paths.append(F.transform(F.filter(F.coalesce(names, F.array().cast("array<string>")), lambda k: ~F.array_contains(known, k)),
                                         lambda k, p=fld.name: F.concat(F.lit(f"{p}[]."), k)))
        allp = F.array_distinct(F.concat(*[F.coalesce(p, F.array().cast("array<string>")) for p in paths]))
        e = r.select("entity", "ingestion_timestamp", F.explode(allp).alias("path"))
        out.append(e.groupBy("entity", "path").agg(F.count(F.lit(1)).alias("rows"), F.min("ingestion_timestamp").alias("first_seen")))
    return out[0].unionByName(out[1])


def raw_log(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The raw log every delivery of ``entity`` leaves behind, in one plan:
    the same rows the per-file load jobs append, judged all at once."""
    return Feed(spark, folder).raw(entity).select(*ingest.RAW_COLUMNS)


def file_line_offsets(spark: SparkSession, landing: str) -> DataFrame:
    """Non-blank records of every delivered file under ``landing``, numbered
    from zero in file order, blank lines counted.

    Files lie as :data:`tidemark.sources.files.LANDED_FILES` describes.
    Numbering is exact however many splits a file is read in (see
    :func:`tidemark.sources.files.read_lines`).
    """
    lines = files.read_lines(spark, files.landed_glob(landing))
    return lines.where(~F.col("line").rlike(text.BLANK_LINE)).select(
        F.regexp_extract("file_path", r"delivery_id=([0-9]+)/", 1).cast("long").alias("delivery_id"),
        F.col("line_no").alias("batch_offset"),
        "line",
    )


def uncastable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and leaf path: raw rows with a valid key holding a value
    there that typing turned into null, and how many distinct such values."""
    f = Feed(spark, folder)
    out = []
    for spec in (PROFILE, MEMBERSHIP):
        r = f.raw(spec.name).where("key_valid").withColumn("_sent", F.parse_json("payload"))
        hits = r.select(
            F.lit(spec.name).alias("entity"), "batch_id", "batch_offset",
            F.explode(typing.uncastable_in(F.col("_sent"), F.col(spec.struct_name), spec.payload)).alias("hit"))
        out.append(hits.select("entity", "batch_id", "batch_offset", "hit.path", "hit.value"))
    hits = f.keep(out[0].unionByName(out[1]), "uncastable")
    # Per row and path once, so a row with many bad list elements counts once.
    rows = hits.select("entity", "path", "batch_id", "batch_offset").distinct().groupBy("entity", "path").agg(
        F.count(F.lit(1)).alias("rows"))
    values = hits.select("entity", "path", "value").distinct().groupBy("entity", "path").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    return rows.join(values, ["entity", "path"])


def judged_as_sent(raw: DataFrame, contract: contracts.Model) -> DataFrame:
    """Adds ``faults``, the places of a raw row's payload and lineage that break a field rule or have another type, and ``valid``."""
    parsed = raw.withColumns({"_payload": F.parse_json("payload"), "_lineage": F.parse_json("metadata")})
    broken = contracts.json_violations(contract, F.col("_payload"), etl_metadata=F.col("_lineage"))
    faults = F.array_sort(F.array_distinct(F.transform(broken, lambda v: v.getField("path"))))
    return parsed.withColumn("faults", faults).withColumn("valid", F.size("faults") == 0).drop("_payload", "_lineage")


def raw_record_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded record judged as its sender wrote it, before typing turns unreadable values into nulls.

    Tells senders which fields of which batch are at fault.  Reads lines once
    and needs no keys, types or history.
    """
    f = Feed(spark, folder)
    raw = [judged_as_sent(ingest.raw_from_decisions(f.decisions_of(name), f.parsed_lines(name)), contract) for name, contract in SENT_CONTRACTS.items()]
    return raw[0].unionByName(raw[1]).select("entity", "batch_id", "batch_offset", "valid", "faults")
