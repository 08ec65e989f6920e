"""Edge cases of parsing, patterns, clocks and components, on small made-up rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tidemark.functions import jsonx, text, typing
from tidemark.operators import ingest
from tidemark.operators.components import connected_components
from tidemark.spec import PROFILE


def test_only_one_whole_object_is_an_object(spark):
    lines = {'{"a":1}': True, ' {"a":{"b":[1]}} \r': True, "{}": True, '{"a":1}]}': False, '{"a":1}] {"b":1}': False,
             '{"a":1} {"b":1}': False, '{"a":1},{"b":1}': False, "[1]": False, '{"a":1': False, '{"a":1},0]}': False, "{'a':1}x}": False}
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    got = rows.select("line", jsonx.object_of(F.col("line"), jsonx.wrapped_objects(F.col("line"))).isNotNull()).collect()
    assert {r[0]: r[1] for r in got} == lines


def test_patterns_allow_one_line_feed_at_most(spark):
    cases = [("たろう", text.HIRAGANA_ONLY, True), ("たろう\n", text.HIRAGANA_ONLY, True), ("たろう\n\n", text.HIRAGANA_ONLY, False),
             ("たろう\r", text.HIRAGANA_ONLY, False), ("+81\n", text.COUNTRY_CODE, True), ("+81 ", text.COUNTRY_CODE, False),
             ("2025-01-01", text.LINEAGE_DATETIME, True), ("2025-01-01T10:30:00.5+09:00", text.LINEAGE_DATETIME, True),
             ("2025-01-01 99:99:99", text.LINEAGE_DATETIME, False), ("2025-01-01T10:30", text.LINEAGE_DATETIME, False), ("2025-01-01\n", text.LINEAGE_DATETIME, False)]
    for value, pattern, fits in cases:
        assert spark.range(1).select(F.lit(value).rlike(pattern)).first()[0] == fits, (value, pattern)


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(50)] + [(3000, 3000), (None, 1)]
    got = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    want = dict.fromkeys(range(201), 0) | dict.fromkeys(range(1000, 1050), 1000) | {3000: 3000}
    assert {r.node: r.root for r in got} == want and len(got) == len(want)


def test_equal_json_values_have_equal_payloads(spark):
    # Made-up spellings; each group holds one value.
    groups = [["100", "1e2", "100.0", "1.0E+2"], ["1.5", "15e-1", "0.15e1"], ["0.00001", "1E-5"], ["10000000000", "1e10"], ["0", "-0e0"],
              ["1e40", "1" + "0" * 40, "1" + "0" * 40 + ".00"], ["1e100", "1" + "0" * 100], ["1" * 41, "1" * 41 + ".0"], ["1" * 40 + "2"],
              ["-" + "1" * 41], ['"' + "1" * 41 + '"'], ["0." + "1" * 41, "0." + "1" * 41 + "0"], ["0." + "1" * 40 + "2"], ["7", "7." + "0" * 50],
              ['["a\\\\",100]', '["a\\\\",1e2]'], ['["\\",1e2",2]', '["\\",1e2",0.2e1]']]
    lines = [(i, f'{{"a": {x}}}') for i, group in enumerate(groups) for x in group]
    parsed = ingest.parse_lines(spark.createDataFrame(lines, "g int, line string"))
    hashes = parsed.groupBy("g").agg(F.count_distinct("payload_hash"), F.min("payload_hash")).collect()
    assert [r[1] for r in hashes] == [1] * len(groups) and len({r[2] for r in hashes}) == len(groups)
    exact = parsed.where(F.col("line") == '{"a": ' + "1" * 41 + "}").first()
    assert exact.payload == '{"a":' + "1" * 41 + "}"
    broken = spark.createDataFrame([(f'{{"a":{x}}}',) for x in ("1e2e3", "1e2.5", "01e2", "1.e2", "0" + "1" * 41, "{" + "1" * 41 + ":2}")], "line string")
    assert {r.kind for r in ingest.parse_lines(broken).collect()} == {"malformed"}


def test_unreadable_list_elements_leave_the_others(spark):
    payload = ('{"emails":[{"email":"a@b.c","is_primary":true},"bad",null,{"email":{"x":1},"is_primary":"yes"},{"email":5}],'
               '"tags":["a",1,true,null,{"b":1},[2]],"phones":"none","last_name":{"x":1}}')
    t = typing.with_typed(spark.createDataFrame([(payload,)], "p string"), "p", PROFILE.payload, "t").first()["t"]
    assert [e and (e.email, e.is_primary) for e in t.emails] == [("a@b.c", True), None, None, (None, None), ("5", None)]
    assert t.tags == ["a", "1", "true", None, None, None]
    assert t.phones is None and t.addresses is None and t.last_name is None
