"""Export side: documents, contract verdicts, rule reports and the sync outputs.

Each public function takes (spark, folder) and returns a DataFrame.  The
export is one plan from the current rows of both entity tables: memberships
are aggregated per customer before the join, the contract is a projection,
and the verdicts are persisted once to feed both writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import contracts as C
from tidemark.operators import documents as D
from tidemark.operators.components import connected_components
from tidemark.plans.feed import Feed
from tidemark.presets import PROFILE_CONTRACT, PROPOSED_CONTRACT
from tidemark.session import scratch_dir
from tidemark.sources import sinks
from tidemark.spec import MEMBERSHIP, PROFILE

DOC_KEY = ["source_type", "source_id"]


class Export:
    """Documents and verdicts of one feed folder, built once."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed | None = None):
        self.spark = spark
        self.feed = feed or Feed(spark, folder)
        self._docs = None
        self._verdicts = None

    @property
    def nested(self) -> DataFrame:
        return D.nest_memberships(self.feed.current(MEMBERSHIP.name))

    @property
    def documents(self) -> DataFrame:
        if self._docs is None:
            self._docs = self.feed._keep(D.attach_memberships(self.feed.current(PROFILE.name), self.nested), "documents")
        return self._docs

    @property
    def verdicts(self) -> DataFrame:
        """Documents plus violation_rows, violations, valid and details."""
        if self._verdicts is None:
            v = C.with_verdict(self.documents, PROFILE_CONTRACT)
            self._verdicts = self.feed._keep(v.withColumn("details", C.details(PROFILE_CONTRACT)), "verdicts")
        return self._verdicts

    def violation_rows(self) -> DataFrame:
        return C.explode_violations(self.verdicts, DOC_KEY)


def nested_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current memberships as one sorted array, ranks lower-cased."""
    return Export(spark, folder).nested


def customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per current profile with its current memberships embedded."""
    return Export(spark, folder).documents


def orphan_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Current memberships whose customer has no current profile."""
    f = Feed(spark, folder)
    m = f.current(MEMBERSHIP.name)
    p = f.current(PROFILE.name).select(*DOC_KEY)
    return m.join(p, DOC_KEY, "left_anti").select(*MEMBERSHIP.key_names, "batch_id", "batch_offset")


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's verdict: valid, and the broken rule names."""
    return Export(spark, folder).verdicts.select(*DOC_KEY, "valid", "violations")


def sync_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid documents projected to the sync record, also written as sync-<stamp>."""
    e = Export(spark, folder)
    out = D.sync_projection(e.verdicts.where("valid").select(*e.documents.columns))
    sinks.write_jsonl(out, sinks.sync_path(scratch_dir(spark, "export"), sinks.stamp()))
    return out


def verification_records(spark: SparkSession, folder: str) -> DataFrame:
    """Failing documents with valid and details, also written as verification-<stamp> beside sync-<stamp>."""
    e = Export(spark, folder)
    export_current_state(e, scratch_dir(spark, "export"), sinks.stamp())
    return e.verdicts.where(~F.col("valid")).select(*e.documents.columns, "valid", "details")


def export_current_state(e: Export, folder_out: str, when: str, verdicts: DataFrame | None = None) -> DataFrame:
    """Writes sync-<when> and verification-<when> under ``folder_out`` and
    returns one row per document with its JSON, verdict and sync record."""
    v = verdicts if verdicts is not None else e.verdicts
    doc_cols = e.documents.columns
    sync = D.sync_projection(v.where("valid").select(*doc_cols))
    sinks.write_jsonl(sync, sinks.sync_path(folder_out, when))
    failed = v.where(~F.col("valid"))
    sinks.write_jsonl(failed.select(D.document_struct(failed.select(*doc_cols)).alias("payload"), "valid", "details"),
                      sinks.verification_path(folder_out, when))
    sync_struct = F.struct(*D.SYNC_PROFILE_FIELDS, F.transform("memberships", lambda x: F.struct(
        *[x.getField(n).alias(n) for n in D.SYNC_MEMBERSHIP_FIELDS])).alias("memberships"))
    opts = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    return v.select(
        *DOC_KEY,
        F.to_json(D.document_struct(v.select(*doc_cols)), opts).alias("document"),
        "valid", "details",
        F.when(F.col("valid"), F.to_json(sync_struct, opts)).alias("sync_record"))


def prepare_sync_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export of current state: sync records for valid documents, verification records for the rest."""
    e = Export(spark, folder)
    return export_current_state(e, scratch_dir(spark, "export"), sinks.stamp())


def changed_documents_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export restricted to customers whose profile or a current membership changed in the latest run."""
    e = Export(spark, folder)
    f = e.feed
    changed_p = f.current(PROFILE.name).where("delta").select(*DOC_KEY)
    changed_m = f.current(MEMBERSHIP.name).where("delta").select(*DOC_KEY)
    changed = changed_p.unionByName(changed_m).distinct()
    v = e.verdicts.join(changed, DOC_KEY, "left_semi")
    out = export_current_state(e, scratch_dir(spark, "changed-export"), sinks.stamp(), verdicts=v)
    return out.select(*DOC_KEY, "valid", "document")


def contract_pass_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source system: documents, valid documents and their share."""
    v = Export(spark, folder).verdicts
    g = v.groupBy("source_type").agg(F.count(F.lit(1)).alias("documents"), F.sum(F.col("valid").cast("long")).alias("valid_documents"))
    return g.withColumn("pass_rate", F.col("valid_documents") / F.col("documents"))


def _rule_rows(spark: SparkSession, folder: str, rule: str, with_value: bool = True) -> DataFrame:
    rows = Export(spark, folder).violation_rows().where(F.col("rule") == rule)
    return rows.select(*DOC_KEY, "path", "value") if with_value else rows


def rule_required_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Required fields absent or null, and lineage fields of the wrong type."""
    rows = Export(spark, folder).violation_rows().where(F.col("rule") == C.REQUIRED)
    return rows.select(*DOC_KEY, "path", "problem").dropDuplicates([*DOC_KEY, "path"])


def rule_non_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Text fields present but empty or white space only."""
    return _rule_rows(spark, folder, C.NON_BLANK)


def rule_enum_values(spark: SparkSession, folder: str) -> DataFrame:
    """Coded fields outside the allowed set."""
    return _rule_rows(spark, folder, C.ENUM)


def rule_kana_names(spark: SparkSession, folder: str) -> DataFrame:
    """Phonetic names not written purely in hiragana."""
    return _rule_rows(spark, folder, C.KANA)


def rule_country_code(spark: SparkSession, folder: str) -> DataFrame:
    """Phone country codes not written as '+' and one to three digits."""
    return _rule_rows(spark, folder, C.COUNTRY)


def rule_email_syntax(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses outside the documented grammar."""
    return _rule_rows(spark, folder, C.EMAIL)


def rule_nested_elements(spark: SparkSession, folder: str) -> DataFrame:
    """List elements and lineage objects that hold a failing field or are null."""
    rows = Export(spark, folder).violation_rows().where(F.col("element").isNotNull())
    return rows.groupBy(*DOC_KEY, "element").agg(F.array_sort(F.collect_set("rule")).alias("rules"))


def rule_member_has_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Members without any current membership."""
    d = Export(spark, folder).documents
    return d.where((F.col("guest_type") == "member") & (F.coalesce(F.size("memberships"), F.lit(0)) <= 0)).select(*DOC_KEY)


def _email_counts(d: DataFrame) -> DataFrame:
    e = d.select(*DOC_KEY, F.explode("emails").alias("e")).select(*DOC_KEY, F.lower(F.col("e.email")).alias("email"))
    return e.where(F.col("email").isNotNull()).groupBy(*DOC_KEY, "email").agg(F.count(F.lit(1)).alias("occurrences"))


def rule_unique_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Documents listing one email address twice, ignoring case."""
    return _email_counts(Export(spark, folder).documents).where(F.col("occurrences") >= 2)


def violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Violations by rule and field across all current documents."""
    e = Export(spark, folder)
    rows = e.violation_rows()
    req = rows.where(F.col("rule") == C.REQUIRED).dropDuplicates([*DOC_KEY, "path"])
    fields = req.unionByName(rows.where(F.col("rule") != C.REQUIRED)).select(
        "rule", F.regexp_replace("path", r"\[[0-9]+\]", "").alias("field"), *DOC_KEY)
    d = e.documents
    member = d.where((F.col("guest_type") == "member") & (F.coalesce(F.size("memberships"), F.lit(0)) <= 0)).select(
        F.lit(C.MEMBER).alias("rule"), F.lit("").alias("field"), *DOC_KEY)
    unique = _email_counts(d).where(F.col("occurrences") >= 2).select(F.lit(C.UNIQUE).alias("rule"), F.lit("").alias("field"), *DOC_KEY)
    allr = fields.unionByName(member).unionByName(unique)
    return allr.groupBy("rule", "field").agg(F.count(F.lit(1)).alias("violations"),
                                            F.count_distinct(*DOC_KEY).alias("documents"))


def _addresses(feed: Feed) -> DataFrame:
    """One row per current customer and distinct lower-cased address."""
    listed = feed.current(PROFILE.name).select(*DOC_KEY, F.explode("customer_profile.emails").alias("e"))
    return listed.select(*DOC_KEY, F.lower("e.email").alias("email")).where(F.col("email").isNotNull()).distinct()


def shared_email_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses held by two or more current customers (allowed, so reported)."""
    holders = _addresses(Feed(spark, folder)).groupBy("email").agg(
        F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list(F.struct(*DOC_KEY))).alias("keys"))
    return holders.where(F.col("customers") >= 2)


def generic_contract_validation(spark: SparkSession, folder: str) -> DataFrame:
    """A user transform in SQL over the current tables, judged by a user contract.

    The transform flattens each current membership with its customer's
    names; the contract requires the names and a known status and checks
    the rank is not blank.  Any DataFrame and any :class:`Model` work alike.
    """
    from tidemark.operators.contracts import Field, Model, RecordRule

    f = Feed(spark, folder)
    docs = spark.sql("""
        SELECT m.source_type, m.source_id, m.program_id, m.membership_id,
               p.customer_profile.last_name AS last_name, p.customer_profile.first_name AS first_name,
               m.membership.rank_name AS rank_name, m.membership.status AS status, m.metadata AS etl_metadata
        FROM {memberships} m LEFT JOIN {profiles} p
          ON m.source_type = p.source_type AND m.source_id = p.source_id
    """, memberships=f.current(MEMBERSHIP.name), profiles=f.current(PROFILE.name))
    contract = Model(
        fields=(
            Field("last_name", required=True, non_blank=True),
            Field("first_name", required=True, non_blank=True),
            Field("rank_name", required=True, non_blank=True),
            Field("status", required=True, allowed=("active", "inactive")),
        ),
        record_rules=(RecordRule("rule_inactive_without_rank", lambda: (F.col("status") == "inactive") & F.col("rank_name").isNull(),
                                 "an inactive membership keeps its rank"),),
    )
    return C.validate(docs, contract)


def shared_email_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers linked, directly or through others, by shared addresses."""
    key = F.struct(*DOC_KEY)
    used = _addresses(Feed(spark, folder)).select("email", key.alias("key"))
    least = used.groupBy("email").agg(F.min("key").alias("least"))
    links = used.join(least, "email").where(F.col("key") != F.col("least")).select("key", "least")
    comps = connected_components(links)
    size = comps.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(size, "root").select(
        *[F.col(f"node.{k}").alias(k) for k in DOC_KEY],
        *[F.col(f"root.{k}").alias(f"cluster_{k}") for k in DOC_KEY], "cluster_size")


def contract_rule_changes(spark: SparkSession, folder: str, before: C.Model = PROFILE_CONTRACT, after: C.Model = PROPOSED_CONTRACT) -> DataFrame:
    """Current documents whose verdict flips when contract ``after`` replaces ``before``."""
    return C.changed_verdicts(Export(spark, folder).documents, before, after).select(*DOC_KEY, "valid_before", "valid_after", "violations")


def email_policies(customers: DataFrame) -> DataFrame:
    """Whether each way to make addresses unique exports a customer.

    ``customers`` holds the key, ``emails`` and the place of the current row
    in the raw log.  ``in_remove_all`` drops every holder of a shared
    address; ``in_keep_first`` and ``in_keep_last`` keep a customer who is
    the first or last holder of each of its addresses.
    """
    place = F.struct("ingestion_timestamp", "batch_offset")
    held = customers.select(*DOC_KEY, place.alias("place"), F.explode(F.array_distinct(F.transform("emails", lambda e: F.lower(e.getField("email"))))).alias("email"))
    held = held.where(F.col("email").isNotNull())
    holders = held.groupBy("email").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"), F.max("place").alias("last"))
    judged = held.join(holders.where(F.col("n") > 1), "email").groupBy(*DOC_KEY).agg(
        F.bool_and(F.col("place") == F.col("first")).alias("in_keep_first"), F.bool_and(F.col("place") == F.col("last")).alias("in_keep_last"))
    return customers.select(*DOC_KEY).join(judged, DOC_KEY, "left").select(
        *DOC_KEY, F.col("in_keep_first").isNull().alias("in_remove_all"),
        *[F.coalesce(c, F.lit(True)).alias(c) for c in ("in_keep_first", "in_keep_last")])


def unique_email_export(spark: SparkSession, folder: str, policy: str = "in_keep_first") -> DataFrame:
    """Which valid documents each policy for shared addresses exports; writes
    the sync records of one policy, and the documents it drops for review."""
    e = Export(spark, folder)
    valid = e.verdicts.where("valid").select(*e.documents.columns)
    place = e.feed.current(PROFILE.name).select(*DOC_KEY, "ingestion_timestamp", "batch_offset")
    chosen = e.feed.keep(email_policies(valid.select(*DOC_KEY, "emails").join(place, DOC_KEY)), "email-policies")
    out, when = scratch_dir(spark, "unique-email-export"), sinks.stamp()
    kept = valid.join(chosen.where(policy), DOC_KEY, "left_semi")
    dropped = valid.join(chosen.where(policy), DOC_KEY, "left_anti")
    sinks.write_jsonl(D.sync_projection(kept), sinks.sync_path(out, when))
    sinks.write_jsonl(dropped.select(D.document_struct(dropped).alias("payload"), F.lit("an email address is shared").alias("details")),
                      sinks.verification_path(out, when))
    return chosen
