"""Customer documents and the contract in plain Python, written from the rules, for checking the export."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

SPACE = re.compile(r"[\s\x1c-\x1f]*")
HIRAGANA = re.compile("[ぁ-ゖー]+\n?")
PROCESSED_AT = re.compile(r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?", re.ASCII)
REQUIRED = {"": ["source_type", "source_id", "guest_type", "last_name", "first_name", "etl_metadata"],
            "emails": ["is_primary", "email"], "phones": ["is_primary", "category", "phone_number", "country_code"],
            "addresses": ["is_primary"], "tags": [], "etl_metadata": ["source_system", "source_file", "processed_at"],
            "memberships": ["source_type", "source_id", "program_id", "program_name", "membership_id", "rank_name", "created_at", "status", "etl_metadata"]}
TEXT = {"": ["source_type", "source_id", "last_name", "first_name"],
        "memberships": ["source_type", "source_id", "program_name", "membership_id", "rank_name"]}
CODED = {("", "guest_type"): {"member", "non_member"}, ("phones", "category"): {"home", "mobile"}, ("memberships", "status"): {"active", "inactive"}}
LISTS = ("emails", "phones", "addresses", "tags", "memberships")


def nested(memberships: list[dict]) -> dict[tuple, list[dict]]:
    """Memberships by customer, from current rows of the entity table."""
    out = defaultdict(list)
    for m in sorted(memberships, key=lambda m: (m["program_id"], m["membership_id"])):
        typed = m["membership"]
        rank = typed["rank_name"]
        out[m["source_type"], m["source_id"]].append({
            "source_type": m["source_type"], "source_id": m["source_id"], "program_id": m["program_id"], "program_name": typed["program_name"],
            "membership_id": m["membership_id"], "rank_name": rank and rank.lower(), "created_at": typed["created_at"], "status": typed["status"],
            "etl_metadata": m["metadata"]})
    return out


def documents(profiles: list[dict], memberships: list[dict]) -> dict[tuple, dict]:
    """The document of each customer, from current rows of both entity tables."""
    held = nested(memberships)
    return {k: p["customer_profile"] | {"source_type": k[0], "source_id": k[1], "etl_metadata": p["metadata"], "memberships": held.get(k, [])}
            for p in profiles for k in [(p["source_type"], p["source_id"])]}


def is_email(text: str) -> bool:
    local, _, domain = text.partition("@")
    word = lambda s, more: bool(s) and all(c.isalpha() or c.isdecimal() or c in more for c in s)
    labels = domain.split(".")
    return (len(local) <= 64 and all(word(part, "!#$%&'*+/=?^_`{|}~-") for part in local.split("."))
            and len(domain) <= 253 and len(labels) > 1 and not labels[-1].isdecimal()
            and all(word(x, "-") and len(x) <= 63 and x[0] != "-" != x[-1] for x in labels))


def is_time(text: str) -> bool:
    try:
        return bool(PROCESSED_AT.fullmatch(text) and dt.date.fromisoformat(text[:10]))
    except ValueError:
        return False


def broken(document: dict) -> list[tuple]:
    """Every broken field rule: its name, the path, the value or problem, and the element that holds it."""
    out = []

    def check(kind: str, held: dict, path: str, element: str | None) -> None:
        at = lambda name: f"{path}.{name}" if path else name
        for name in REQUIRED[kind]:
            if held.get(name) is None:
                out.append(("rule_required_typed", at(name), "missing", element))
            elif kind == "etl_metadata" and not (isinstance(held[name], str) and (name != "processed_at" or is_time(held[name]))):
                out.append(("rule_required_typed", at(name), "type", element))
        tests = [("rule_non_blank", name, lambda v: not SPACE.fullmatch(v)) for name in TEXT.get(kind, [])]
        tests += [("rule_enum_values", name, allowed.__contains__) for (k, name), allowed in CODED.items() if k == kind]
        if kind == "":
            tests += [("rule_kana_names", name, HIRAGANA.fullmatch) for name in ("last_name_kana", "first_name_kana")]
        if kind == "phones":
            tests += [("rule_country_code", "country_code", lambda v: re.fullmatch(r"\+\d{1,3}\n?", v))]
        if kind == "emails":
            tests += [("rule_email_syntax", "email", is_email)]
        out.extend((rule, at(name), held[name], element) for rule, name, sound in tests if held.get(name) is not None and not sound(held[name]))
        if kind in ("", "memberships") and held["etl_metadata"] is not None:
            check("etl_metadata", json.loads(held["etl_metadata"]), at("etl_metadata"), at("etl_metadata"))

    check("", document, "", None)
    for kind in LISTS:
        for i, item in enumerate(document[kind] or []):
            place = f"{kind}[{i}]"
            if item is None:
                out.append(("rule_required_typed", place, "missing", place))
            elif kind != "tags":
                check(kind, item, place, place)
    return out


def repeated_emails(document: dict) -> dict[str, int]:
    found = [e["email"].lower() for e in document["emails"] or [] if e and e["email"] is not None]
    return {e: found.count(e) for e in found if found.count(e) > 1}


def lacks_membership(document: dict) -> bool:
    return document["guest_type"] == "member" and not document["memberships"]


def violations(document: dict) -> list[str]:
    """Names of the broken rules, as a verdict lists them."""
    found = broken(document)
    if found:
        return sorted({rule for rule, *_ in found} | {"rule_nested_elements" for *_, element in found if element})
    if lacks_membership(document):
        return ["rule_member_has_membership"]
    return ["rule_unique_emails"] if repeated_emails(document) else []


def sync_record(document: dict) -> dict:
    kept = ("source_type", "source_id", "guest_type", "last_name", "first_name", "last_name_kana", "first_name_kana", "birthday", "emails", "phones", "addresses")
    return {k: document[k] for k in kept} | {
        "memberships": [{k: m[k] for k in ("program_id", "rank_name", "membership_id", "created_at")} for m in document["memberships"]]}


def as_json(value):
    """A value as the written outputs hold it, lineage as an object."""
    if isinstance(value, dict):
        return {k: json.loads(v) if k == "etl_metadata" and v is not None else as_json(v) for k, v in value.items()}
    if isinstance(value, list):
        return [as_json(v) for v in value]
    return str(value) if isinstance(value, dt.date) else value
