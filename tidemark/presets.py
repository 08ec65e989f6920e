"""The shipped sync contract for customer documents."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.operators.contracts import COUNTRY, KANA, Field, Model, RecordRule, as_sent
from tidemark.spec import MEMBERSHIP, PROFILE

# Allowed values, exact and case-sensitive.
GUEST_TYPES = ("member", "non_member")
PHONE_CATEGORIES = ("home", "mobile")
MEMBERSHIP_STATUSES = ("active", "inactive")

LINEAGE = Model(fields=(
    Field("source_system", required=True, json_type="string"),
    Field("source_file", required=True, json_type="string"),
    Field("processed_at", required=True, json_type="datetime"),
))

EMAIL_MODEL = Model(fields=(Field("is_primary", required=True), Field("email", required=True, email=True)))
PHONE_MODEL = Model(fields=(
    Field("is_primary", required=True),
    Field("category", required=True, allowed=PHONE_CATEGORIES),
    Field("phone_number", required=True),
    Field("country_code", required=True, pattern=(COUNTRY, text.COUNTRY_CODE)),
))
ADDRESS_MODEL = Model(fields=(
    Field("is_primary", required=True),
    Field("postal_code"), Field("prefecture_or_state"), Field("city"),
    Field("street_address"), Field("building_name_and_number"), Field("full_address"),
))
MEMBERSHIP_MODEL = Model(fields=(
    Field("source_type", required=True, non_blank=True),
    Field("source_id", required=True, non_blank=True),
    Field("program_id", required=True),
    Field("program_name", required=True, non_blank=True),
    Field("membership_id", required=True, non_blank=True),
    Field("rank_name", required=True, non_blank=True),
    Field("created_at", required=True),
    Field("status", required=True, allowed=MEMBERSHIP_STATUSES),
    Field("etl_metadata", kind="json_object", required=True, model=LINEAGE),
))


def _member_without_membership():
    return (F.col("guest_type") == "member") & (F.coalesce(F.size("memberships"), F.lit(0)) <= 0)


def _duplicate_emails():
    lowered = F.filter(F.transform(F.coalesce(F.col("emails"), F.array()), lambda e: F.lower(e.getField("email"))), lambda x: x.isNotNull())
    return F.size(F.array_distinct(lowered)) < F.size(lowered)


PROFILE_CONTRACT = Model(
    fields=(
        Field("source_type", required=True, non_blank=True),
        Field("source_id", required=True, non_blank=True),
        Field("guest_type", required=True, allowed=GUEST_TYPES),
        Field("last_name", required=True, non_blank=True),
        Field("first_name", required=True, non_blank=True),
        Field("last_name_kana", pattern=(KANA, text.HIRAGANA_ONLY)),
        Field("first_name_kana", pattern=(KANA, text.HIRAGANA_ONLY)),
        Field("birthday"),
        Field("emails", kind="list", element=Field("email", kind="model", model=EMAIL_MODEL)),
        Field("phones", kind="list", element=Field("phone", kind="model", model=PHONE_MODEL)),
        Field("addresses", kind="list", element=Field("address", kind="model", model=ADDRESS_MODEL)),
        Field("tags", kind="list", element=Field("tag")),
        Field("created_at"),
        Field("etl_metadata", kind="json_object", required=True, model=LINEAGE),
        Field("memberships", kind="list", element=Field("membership", kind="model", model=MEMBERSHIP_MODEL)),
    ),
    record_rules=(
        RecordRule("rule_member_has_membership", _member_without_membership, "a member needs at least one membership"),
        RecordRule("rule_unique_emails", _duplicate_emails, "an email address is listed twice"),
    ),
)


def _member_without_active_membership():
    active = F.exists("memberships", lambda m: m.getField("status") == "active")
    return (F.col("guest_type") == "member") & ~F.coalesce(active, F.lit(False))


# A stricter and a looser rule under discussion: members need an active
# membership, and phonetic names may be in katakana.
PROPOSED_CONTRACT = Model(
    fields=tuple(replace(f, pattern=(KANA, text.KANA_ONLY)) if f.pattern and f.pattern[0] == KANA else f for f in PROFILE_CONTRACT.fields),
    record_rules=tuple(
        replace(r, broken=_member_without_active_membership, message="a member needs an active membership")
        if r.name == "rule_member_has_membership" else r for r in PROFILE_CONTRACT.record_rules),
)

# Records as senders write them: the same field rules, and every value has its type.
# Addresses may carry a number of their own, which typing drops.
_NUMBERED_ADDRESS = Field("address", kind="model", model=Model((*ADDRESS_MODEL.fields, Field("id", json_type="integer"))))
SENT_CONTRACTS = {
    PROFILE.name: as_sent(Model(tuple(
        replace(f, element=_NUMBERED_ADDRESS) if f.name == "addresses" else f for f in PROFILE_CONTRACT.fields if f.name != "memberships")), PROFILE.payload),
    MEMBERSHIP.name: as_sent(MEMBERSHIP_MODEL, MEMBERSHIP.payload),
}
