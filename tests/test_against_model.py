"""The bulk Spark plans against the row-by-row model on the delivered tables."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import model
from tidemark.plans.feed import Feed
from tidemark.spec import MEMBERSHIP, PROFILE


def _tables(folder):
    deliveries = pq.read_table(f"{folder}/deliveries.parquet").to_pylist()
    lines = defaultdict(dict)
    for t in ("profile_lines", "membership_lines"):
        for r in pq.read_table(f"{folder}/{t}.parquet").to_pylist():
            lines[r["delivery_id"]][r["line_no"]] = r["line"]
    lines = {d: sorted(v.items()) for d, v in lines.items()}
    runs = pq.read_table(f"{folder}/process_runs.parquet").to_pylist()
    return deliveries, lines, runs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    deliveries, lines, runs = _tables(folder)
    decided = model.decisions(deliveries, lines)
    raw = model.raw_rows(deliveries, lines, decided)
    return folder, Feed(spark, folder), deliveries, lines, runs, decided, raw


def test_decisions(case):
    folder, feed, deliveries, lines, runs, decided, raw = case
    got = {r["delivery_id"]: r["decision"] for r in feed.decisions.collect()}
    assert got == decided


def test_raw_payload_and_lineage(case):
    folder, feed, deliveries, lines, runs, decided, raw = case
    got = {(r["entity"], r["batch_id"], r["batch_offset"]): r for r in feed.all_raw().collect()}
    want = {(r["entity"], r["batch_id"], r["batch_offset"]): r for r in raw}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert json.loads(g["payload"]) == w["payload"], k
        assert json.loads(g["metadata"]) == w["metadata"], k
        assert g["lineage_kind"] == w["lineage_kind"], k
        assert g["ingestion_timestamp"] == w["ingestion_timestamp"]


def test_hash_equals_exactly_when_payloads_equal(case):
    folder, feed, *_ = case
    for ent in ("customer_profile", "membership"):
        rows = feed.raw(ent).select("payload", "payload_hash").collect()
        by_hash = defaultdict(list)
        for r in rows:
            by_hash[r["payload_hash"]].append(json.loads(r["payload"]))
        firsts = []
        for h, ps in by_hash.items():
            assert all(p == ps[0] for p in ps)
            firsts.append(ps[0])
        canon = {json.dumps(p, sort_keys=True) for p in firsts}
        assert len(canon) == len(firsts)


def test_keys(case):
    folder, feed, deliveries, lines, runs, decided, raw = case
    got = {(r["entity"], r["batch_id"], r["batch_offset"]): r for r in feed.all_raw().collect()}
    for r in raw:
        keys, valid = model.keys_of(r)
        g = got[(r["entity"], r["batch_id"], r["batch_offset"])]
        assert g["key_valid"] == valid, (r["payload"], g)
        for k, v in keys.items():
            assert g[k] == v, (k, r["payload"].get(k), g[k])


@pytest.mark.parametrize("spec", [PROFILE, MEMBERSHIP], ids=lambda s: s.name)
def test_history(case, spec):
    folder, feed, deliveries, lines, runs, decided, raw = case
    ent_rows = [r for r in raw if r["entity"] == spec.name]
    ent_runs = [(r["run_id"], r["started_at"]) for r in runs if r["entity"] == spec.name]
    want, sched = model.history(ent_rows, ent_runs)
    got = {(r["batch_id"], r["batch_offset"]): r for r in feed.history(spec.name).collect()}
    assert len(got) == len(want)
    for w in want:
        g = got[(w["batch_id"], w["batch_offset"])]
        assert g["action"] == w["action"]
        assert g["status"] == w["status"]
        assert g["delta"] == w["delta"], (w["key"], w["run_id"])
        assert g["valid_from"] == w["valid_from"]
        assert (str(g["valid_to"]) if w["valid_to"] is None else g["valid_to"]) == (model.OPEN if w["valid_to"] is None else w["valid_to"])
        assert g["position"] == w["position"] and g["key_rows"] == w["key_rows"]
    sched_got = {r["run_id"]: r for r in feed.schedule(spec.name).collect()}
    for rid, st, wm, new in sched:
        assert sched_got[rid]["new_raw"] == new
        if wm is not None:
            assert sched_got[rid]["watermark"] == wm
