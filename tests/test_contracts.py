"""Each contract rule with a document that passes and ones that fail; all customers are made up for the test."""

import copy
import datetime as dt

import pytest
from pyspark.sql import types as T

from tidemark.operators import contracts as C
from tidemark.operators import documents as D
from tidemark.plans import export, orders
from tidemark.presets import PROFILE_CONTRACT, PROPOSED_CONTRACT
from tidemark.spec import PROFILE

LINEAGE = '{"source_system":"crm","source_file":"a.jsonl","processed_at":"2025-01-01 10:00:00"}'
GOOD = {
    "source_type": "crm", "source_id": "1", "guest_type": "member", "last_name": "Mori", "first_name": "Aki",
    "last_name_kana": "もり", "first_name_kana": "あき", "emails": [{"is_primary": True, "email": "aki@example.com"}],
    "phones": [{"is_primary": True, "category": "home", "phone_number": "1", "country_code": "+81"}],
    "addresses": [{"is_primary": True}], "etl_metadata": LINEAGE,
    "memberships": [{"source_type": "crm", "source_id": "1", "program_id": 1, "program_name": "p", "membership_id": "m", "rank_name": "gold",
                     "created_at": dt.datetime(2025, 1, 1), "status": "active", "etl_metadata": LINEAGE}],
}
NESTED = "rule_nested_elements"
# What is changed in the good document, and the rules that this breaks.
CASES = [
    ((), None, []),
    (("last_name",), None, ["rule_required_typed"]),
    (("last_name",), "　", ["rule_non_blank"]),
    (("guest_type",), "Member", ["rule_enum_values"]),
    (("last_name_kana",), None, []),
    (("last_name_kana",), "もり\n", []),
    (("last_name_kana",), "もり\n\n", ["rule_kana_names"]),
    (("last_name_kana",), "モリ", ["rule_kana_names"]),
    (("phones", 0, "country_code"), "+1234", [NESTED, "rule_country_code"]),
    (("phones", 0, "country_code"), "81", [NESTED, "rule_country_code"]),
    (("phones", 0, "category"), "work", ["rule_enum_values", NESTED]),
    (("phones",), None, []),
    (("emails", 0, "email"), "aki@example", [NESTED, "rule_email_syntax"]),
    (("emails", 0), None, [NESTED, "rule_required_typed"]),
    (("emails",), [{"is_primary": True, "email": "a@example.com"}, {"is_primary": False, "email": "A@example.com"}], ["rule_unique_emails"]),
    (("memberships",), [], ["rule_member_has_membership"]),
    (("memberships", 0, "status"), "inactive", []),
    (("memberships", 0, "status"), "gone", ["rule_enum_values", NESTED]),
    (("etl_metadata",), LINEAGE.replace("10:00:00", "10:00"), [NESTED, "rule_required_typed"]),
    (("etl_metadata",), LINEAGE.replace("10:00:00", "99:99:99"), [NESTED, "rule_required_typed"]),
    (("etl_metadata",), "{}", [NESTED, "rule_required_typed"]),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = []
    for i, (path, value, _) in enumerate(CASES):
        doc = copy.deepcopy(GOOD) | {"source_id": str(i)}
        place = doc
        for part in path[:-1]:
            place = place[part]
        if path:
            place[path[-1]] = value
        rows.append(doc)
    schema = T.StructType([*PROFILE.payload.fields, T.StructField("etl_metadata", T.StringType()), T.StructField("memberships", D.membership_array_type())])
    return spark.createDataFrame(rows, schema)


def test_each_rule(documents):
    got = {int(r["source_id"]): r["violations"] for r in C.with_verdict(documents, PROFILE_CONTRACT).select("source_id", "violations").collect()}
    assert got == {i: sorted(rules) for i, (_, _, rules) in enumerate(CASES)}


def test_changed_contract(documents):
    flips = {int(r["source_id"]): (r["valid_before"], r["violations"]) for r in C.changed_verdicts(documents, PROFILE_CONTRACT, PROPOSED_CONTRACT).collect()}
    at = {(path, value): i for i, (path, value, _) in enumerate(CASES) if isinstance(value, str)}
    assert flips == {
        at[("last_name_kana",), "モリ"]: (False, ["rule_kana_names"]),
        at[("memberships", 0, "status"), "inactive"]: (True, ["rule_member_has_membership"]),
    }


def test_email_policies(spark):
    held = {"a": ["X@example.com", "x@example.com"], "b": ["x@example.com", "y@example.com"], "c": ["y@example.com"], "d": None, "e": [None, "z@example.com"]}
    rows = [("s", k, dt.datetime(2025, 1, 1), i, None if v is None else [(True, e) for e in v]) for i, (k, v) in enumerate(held.items())]
    df = spark.createDataFrame(rows, "source_type string, source_id string, ingestion_timestamp timestamp_ntz, batch_offset long, "
                                     "emails array<struct<is_primary:boolean,email:string>>")
    got = {r["source_id"]: (r["in_remove_all"], r["in_keep_first"], r["in_keep_last"]) for r in export.email_policies(df).collect()}
    assert got == {"a": (False, True, False), "b": (False, False, False), "c": (False, False, True), "d": (True,) * 3, "e": (True,) * 3}


def test_orders(spark):
    day = dt.datetime(2025, 1, 1)
    o = spark.createDataFrame([(1, 7, "O", day), (2, 7, "O", day), (3, None, "X", day), (4, 7, "F", day), (5, 7, "P", day), (None, 7, "P", day)],
                              "o_orderkey long, o_custkey long, o_orderstatus string, o_orderdate timestamp_ntz")
    lines = [(1, 2, 5), (1, 1, 5), (4, 1, 5), (4, 1, 6), (5, 1, None), (5, None, None), (9, 1, 1)]
    item = spark.createDataFrame([(k, n, p, 1, 1.0, 1.0, day) for k, n, p in lines],
                                 "l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, l_quantity double, l_extendedprice double, l_shipdate timestamp_ntz")
    got = {r["o_orderkey"]: r for r in orders.judged_orders(orders.order_documents(o, item), orders.ORDER_CONTRACT).collect()}
    assert {k: r["violations"] for k, r in got.items()} == {
        1: [], 2: ["no_lines"], 3: ["o_custkey", "o_orderstatus"], 4: ["repeated_line"], 5: ["lines.l_linenumber", "lines.l_partkey"], None: ["no_lines"]}
    assert [x["l_linenumber"] for x in got[1]["lines"]] == [1, 2]
