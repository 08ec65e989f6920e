"""Operators checked against brute force on small rows built here."""

import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from tidemark.functions import patch, typing
from tidemark.operators.sequence import keyed_running_max
from tidemark.plans import loading
from tidemark.spec import PROFILE


def _apply(doc, ops):
    doc = json.loads(json.dumps(doc))
    for op in ops:
        parts = [p.replace("~1", "/").replace("~0", "~") for p in op["path"].split("/")[1:]]
        if not parts:
            doc = op["value"]
            continue
        target = doc
        for p in parts[:-1]:
            target = target[p]
        if op["op"] == "remove":
            del target[parts[-1]]
        else:
            target[parts[-1]] = op["value"]
    return doc


def _random_json(rng, depth=0):
    kind = rng.randrange(6 if depth < 3 else 4)
    if kind == 0:
        return rng.choice([None, True, False])
    if kind == 1:
        return rng.choice([0, 1, 1.5, -7])
    if kind == 2:
        return rng.choice(["", "a", "a/b", "~x", "日本"])
    if kind == 3:
        return [rng.choice([1, "x"]) for _ in range(rng.randrange(3))]
    return {rng.choice(["a", "b", "c/d", "e~f", "名"]): _random_json(rng, depth + 1) for _ in range(rng.randrange(4))}


def test_patch_round_trip():
    rng = random.Random(7)
    for _ in range(500):
        old, new = {"k": _random_json(rng)}, {"k": _random_json(rng)}
        ops = json.loads(patch.patch_text(json.dumps(old), json.dumps(new)))
        assert patch.same(_apply(old, ops), new)
        assert (ops == []) == patch.same(old, new)


def test_patch_numbers_and_booleans():
    assert json.loads(patch.patch_text('{"a":1}', '{"a":1.0}')) == []
    assert json.loads(patch.patch_text('{"a":1}', '{"a":true}')) != []
    assert patch.patch_text(None, '{"a":1}') == "[]"


def test_patch_udf_matches_python(spark):
    pairs = [('{"a":1,"b":[1]}', '{"a":2,"c":"x"}'), (None, '{"a":1}'), ('{"a":{"b":1}}', '{"a":{"b":1}}')]
    df = spark.createDataFrame(pairs, "old string, new string")
    got = [r["p"] for r in df.select(patch.json_patch("old", "new").alias("p")).collect()]
    assert got == [patch.patch_text(o, n) for o, n in pairs]


def test_running_max_against_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for key, n in (("hot", 40), ("a", 5), ("b", 1)):
        for pos in range(1, n + 1):
            rows.append((key, pos, pos if rng.random() < 0.3 else None))
    df = spark.createDataFrame(rows, "k string, position long, v long")
    got = {(r["k"], r["position"]): r["m"] for r in keyed_running_max(df, ["k"], "position", "v", "m", segment_rows=4).collect()}
    best = {}
    for k, pos, v in sorted(rows):
        if v is not None:
            best[k] = max(best.get(k, v), v)
        assert got[(k, pos)] == best.get(k), (k, pos)


def _brute_uncastable(payload, typed, schema):
    out = set()
    doc = json.loads(payload)
    for f in schema.fields:
        if f.name not in doc or doc[f.name] is None:
            continue
        raw, t = doc[f.name], typed[f.name]
        if f.dataType.typeName() != "array":
            if t is None:
                out.add(f.name)
            continue
        if not isinstance(raw, list):
            if t is None:
                out.add(f.name)
            continue
        element = f.dataType.elementType
        for i, e in enumerate(raw):
            te = t[i] if t is not None and i < len(t) else None
            if element.typeName() == "struct":
                if e is not None and not isinstance(e, dict) and te is None:
                    out.add(f"{f.name}[]")
                if isinstance(e, dict):
                    for sf in element.fields:
                        if e.get(sf.name) is not None and (te is None or te[sf.name] is None):
                            out.add(f"{f.name}[].{sf.name}")
            elif e is not None and te is None:
                out.add(f"{f.name}[]")
    return out


def test_uncastable_against_brute_force(spark):
    # Made-up payloads with values that cannot be typed.
    payloads = [
        '{"source_type":"a","source_id":"1","birthday":"1985/03/04","created_at":"soon"}',
        '{"source_type":"a","source_id":"2","emails":[{"is_primary":"yes","email":"x@y.z"},"bad",null]}',
        '{"source_type":"a","source_id":"3","phones":"none","tags":["a",null,"b"]}',
        '{"source_type":"a","source_id":"4","birthday":"1985-02-30","addresses":[{"is_primary":1}]}',
        '{"source_type":"a","source_id":"5","birthday":"1985-02-03"}',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    typed = typing.with_typed(df, "payload", PROFILE.payload, "t")
    rows = typed.select("payload", "t", typing.uncastable(F.col("payload"), F.col("t"), PROFILE.payload).alias("u")).collect()
    for r in rows:
        got = {h["path"] for h in r["u"]}
        assert got == _brute_uncastable(r["payload"], r["t"].asDict(recursive=True), PROFILE.payload), r["payload"]


def test_unreadable_values_are_found_in_a_parsed_payload(spark):
    # A made-up birthday that is no date.
    df = spark.createDataFrame([('{"source_type":"a","birthday":"soon"}',)], "payload string")
    typed = typing.with_typed(df, "payload", PROFILE.payload, "t").withColumn("v", F.parse_json("payload"))
    found = typing.uncastable_in(F.col("v"), F.col("t"), PROFILE.payload)
    assert "parse_json" not in str(found)
    assert [tuple(h) for h in typed.select(found).first()[0]] == [("birthday", '"soon"')]


def test_file_line_offsets_exact_across_splits(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    want = {}
    rng = random.Random(11)
    for d in range(3):
        lines = []
        for i in range(400):
            kind = rng.randrange(5)
            lines.append("" if kind == 0 else ("  \r" if kind == 1 else f'{{"n":{i},"pad":"{"x" * rng.randrange(50)}"}}'))
        folder = os.path.join(root, "entity=e", f"delivery_id={d}", f"load_us={1000 + d}", "batch_id=b")
        os.makedirs(folder)
        with open(os.path.join(folder, "batch.jsonl"), "w", newline="") as fh:
            fh.write("\n".join(lines))
        want.update({(d, i): s for i, s in enumerate(lines) if s.strip()})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {(r["delivery_id"], r["batch_offset"]): r["line"] for r in loading.file_line_offsets(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want
