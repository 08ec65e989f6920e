"""Contracts on JSON as it was sent; all records are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import contracts as C
from tidemark.plans import loading
from tidemark.presets import SENT_CONTRACTS

LINEAGE = {"source_system": "crm", "source_file": "a.jsonl", "processed_at": "2025-01-01T10:00:00.5Z"}
PROFILE = {
    "source_type": "crm", "source_id": "1", "guest_type": "member", "last_name": "Mori", "first_name": "Aki", "last_name_kana": "もり",
    "birthday": "1990-02-28", "emails": [{"is_primary": True, "email": "aki@example.com"}],
    "phones": [{"is_primary": True, "category": "home", "phone_number": "1", "country_code": "+81"}] * 2,
    "addresses": [{"is_primary": False, "id": " 7 "}], "tags": ["a"], "created_at": "2025-01-01", "etl_metadata": LINEAGE,
}
MEMBERSHIP = {"source_type": "crm", "source_id": "1", "program_id": "3", "program_name": "p", "membership_id": "m", "rank_name": "Gold",
              "created_at": "2025-01-01 10:00:00", "status": "active", "etl_metadata": LINEAGE}
MISSING = object()
# The record, what is changed in it, and the places that are then at fault.
CASES = [
    (PROFILE, (), None, []),
    (PROFILE, ("unknown",), {"id": []}, []),
    (PROFILE, ("memberships",), "ignored", []),
    (PROFILE, ("source_id",), 12, ["source_id"]),
    (PROFILE, ("source_id",), "　", ["source_id"]),
    (PROFILE, ("first_name",), MISSING, ["first_name"]),
    (PROFILE, ("first_name",), None, ["first_name"]),
    (PROFILE, ("guest_type",), "Member", ["guest_type"]),
    (PROFILE, ("last_name_kana",), "モリ", ["last_name_kana"]),
    (PROFILE, ("last_name_kana",), None, []),
    (PROFILE, ("birthday",), "1985-02-30", ["birthday"]),
    (PROFILE, ("birthday",), 19850201, ["birthday"]),
    (PROFILE, ("created_at",), "soon", ["created_at"]),
    (PROFILE, ("emails",), {"email": "x"}, ["emails"]),
    (PROFILE, ("emails",), None, []),
    (PROFILE, ("emails",), ["aki@example.com", None, {}], ["emails[0]", "emails[1]", "emails[2].email", "emails[2].is_primary"]),
    (PROFILE, ("phones", 1, "country_code"), "81", ["phones[1].country_code"]),
    (PROFILE, ("phones", 1, "is_primary"), "true", ["phones[1].is_primary"]),
    (PROFILE, ("phones", 0, "category"), "work", ["phones[0].category"]),
    (PROFILE, ("addresses", 0, "id"), 7.5, ["addresses[0].id"]),
    (PROFILE, ("addresses", 0, "id"), 7.0, []),
    (PROFILE, ("addresses", 0, "city"), 7, ["addresses[0].city"]),
    (PROFILE, ("tags",), ["a", 1, None, True], ["tags[1]", "tags[2]", "tags[3]"]),
    (PROFILE, ("etl_metadata", "processed_at"), "yesterday", ["etl_metadata.processed_at"]),
    (PROFILE, ("etl_metadata",), {}, ["etl_metadata.processed_at", "etl_metadata.source_file", "etl_metadata.source_system"]),
    (MEMBERSHIP, (), None, []),
    (MEMBERSHIP, ("program_id",), "abc", ["program_id"]),
    (MEMBERSHIP, ("rank_name",), "\t", ["rank_name"]),
    (MEMBERSHIP, ("status",), "Active", ["status"]),
    (MEMBERSHIP, ("created_at",), "10/08/2021", ["created_at"]),
    (MEMBERSHIP, ("etl_metadata", "source_file"), 5, ["etl_metadata.source_file"]),
]


def changed(record, path, value):
    record = json.loads(json.dumps(record))
    place = record
    for part in path[:-1]:
        place = place[part]
    if value is MISSING:
        del place[path[-1]]
    elif path:
        place[path[-1]] = value
    return record


@pytest.mark.parametrize("entity,base", [("customer_profile", PROFILE), ("membership", MEMBERSHIP)])
def test_every_rule_on_sent_records(spark, entity, base):
    cases = [(changed(record, path, value), faults) for record, path, value, faults in CASES if record is base]
    rows = [(i, json.dumps({k: v for k, v in r.items() if k != "etl_metadata"}), json.dumps(r["etl_metadata"])) for i, (r, _) in enumerate(cases)]
    raw = spark.createDataFrame(rows, "i int, payload string, metadata string")
    got = {r.i: (r.faults, r.valid) for r in loading.judged_as_sent(raw, SENT_CONTRACTS[entity]).collect()}
    assert got == {i: (faults, not faults) for i, (_, faults) in enumerate(cases)}


def test_rules_hold_at_any_depth_of_any_contract(spark):
    item = C.Field("item", kind="json_object", model=C.Model((
        C.Field("code", required=True, non_blank=True, allowed=("a", "b")),
        C.Field("mails", kind="list", element=C.Field("mail", email=True)),
        C.Field("inner", kind="model", model=C.Model((C.Field("n", json_type="number"), C.Field("ok", json_type="boolean"),))))))
    contract = C.Model((C.Field("items", kind="list", element=item), C.Field("lists", kind="list", element=C.Field("l", kind="list", element=C.Field("x", allowed=("x",))))))
    good = '{"code":"a","mails":["a@example.com"],"inner":{"n":1.5,"ok":false}}'
    rows = [([good], [["x"]]), ([good, '{"code":" ","mails":["a"],"inner":{"n":"1","ok":1}}', None, "[]", "{"], [["x", "y"], None]), (None, None)]
    docs = spark.createDataFrame(rows, "items array<string>, lists array<array<string>>")
    got = [[(v.rule, v.path) for v in r.v] for r in docs.select(C.violations(contract).alias("v")).collect()]
    assert got == [[], [
        (C.NON_BLANK, "items[1].code"), (C.ENUM, "items[1].code"), (C.EMAIL, "items[1].mails[0]"), (C.REQUIRED, "items[1].inner.n"),
        (C.REQUIRED, "items[1].inner.ok"), (C.REQUIRED, "items[2]"), (C.REQUIRED, "items[3]"), (C.REQUIRED, "items[4]"),
        (C.ENUM, "lists[0][1]"), (C.REQUIRED, "lists[1]")], []]


@pytest.mark.parametrize("arguments", [
    {"kind": "text"}, {"kind": "model"}, {"kind": "list", "email": True}, {"json_type": "money"}, {"element": C.Field("x")}, {"model": C.Model(())},
    {"kind": "json_object", "model": C.Model(()), "non_blank": True}])
def test_rules_that_can_not_apply_are_refused(arguments):
    with pytest.raises(ValueError):
        C.Field("f", **arguments)


def test_missing_fields_of_a_schema_become_optional():
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.ArrayType(T.IntegerType()))])
    model = C.as_sent(C.Model((C.Field("a", required=True, non_blank=True), C.Field("c"))), schema)
    assert model.fields == (C.Field("a", required=True, non_blank=True, json_type="string"), C.Field("c"),
                            C.Field("b", kind="list", element=C.Field("b", json_type="integer")))


def test_verdicts_of_all_loaded_records(spark, sf0001):
    got = loading.raw_record_verdicts(spark, sf0001)
    raw = loading.canonical_payload(spark, sf0001)
    key = ["entity", "batch_id", "batch_offset"]
    assert got.count() == raw.count() == got.join(raw, key).count()
    assert got.where(F.col("valid") != (F.size("faults") == 0)).count() == 0
    # What typing would null is at fault as sent.
    lost = loading.uncastable_values(spark, sf0001)
    assert lost.count() > 0 and got.where("NOT valid").count() > 0
