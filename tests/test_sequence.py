"""Per-key ordering against brute force, with and without hot keys."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history
from tidemark.operators.sequence import keyed_sequence, with_segments
from tidemark.plans.events import events_feed
from tidemark.spec import PROFILE

SEGMENT_ROWS = 50


@pytest.fixture(scope="module")
def arrivals(spark):
    """A key in 1,500 loads, one with most rows in a single load, and small ones; values can be null."""
    rng = random.Random(5)
    places = [("spread", t, o) for t in range(1500) for o in rng.sample(range(1000), 1 + t % 2)]
    places += [("burst", 7, o) for o in range(700)] + [("burst", t, 3) for t in (1, 6, 8, 20)]
    places += [(f"small{i}", t, i) for i in range(30) for t in range(rng.randrange(1, 4))]
    rng.shuffle(places)
    rows = [(k, t, o, rng.choice([None, "a", "b"])) for k, t, o in places]
    return rows, spark.createDataFrame(rows, "k string, t long, o long, v string").cache()


@pytest.mark.parametrize("segment_rows", [SEGMENT_ROWS, 1 << 16])
def test_neighbours_and_positions(arrivals, segment_rows):
    rows, df = arrivals
    out = keyed_sequence(df, ["k"], "t", "o", prev=["v"], nxt=["t"], segment_rows=segment_rows)
    got = {(r["k"], r["t"], r["o"]): (r["position"], r["key_rows"], r["prev_v"], r["next_t"]) for r in out.collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: r[:3]):
        by_key.setdefault(r[0], []).append(r)
    want = {}
    for rs in by_key.values():
        for i, r in enumerate(rs):
            want[r[:3]] = (i + 1, len(rs), rs[i - 1][3] if i else None, rs[i + 1][1] if i + 1 < len(rs) else None)
    assert got == want


def test_segments_stay_small(spark):
    """Offsets of any size, mostly in one load, as hashes would be."""
    rng = random.Random(2)
    rows = [("hot", rng.choice([1, 1, 1, 2]), rng.randrange(-(1 << 63), 1 << 63)) for _ in range(20_000)] + [("warm", 1, i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t long, o long")
    sizes = with_segments(df, ["k"], ["t", "o"], -(-len(rows) // 500)).groupBy("k", "_segment").count().collect()
    assert max(r["count"] for r in sizes) <= 2 * 500
    assert len(sizes) <= len(rows) / 500 + 2


@pytest.mark.parametrize("segment_rows", [3, 100])
def test_order_within_breaks_ties_everywhere(spark, segment_rows):
    rows = [("a", 1, None if i == 0 else i) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, t long, v int").repartition(4)
    out = keyed_sequence(df.withColumn("o", F.lit(5)), ["k"], "t", "o", prev=["v"], nxt=["v"], order_within=[F.col("v").desc_nulls_first()],
                         segment_rows=segment_rows)
    order = [None, *range(19, 0, -1)]
    got = [(r["v"], r["prev_v"], r["next_v"], r["key_rows"]) for r in sorted(out.collect(), key=lambda r: r["position"])]
    assert got == [(v, p, n, 20) for v, p, n in zip(order, [None, *order], [*order[1:], None])]


def test_empty(spark):
    df = spark.createDataFrame([], "k string, t long, o long")
    assert keyed_sequence(df, ["k"], "t", "o", nxt=["t"]).columns == ["k", "t", "o", "next_t", "position", "key_rows"]


@pytest.mark.parametrize("segment_rows", [1, 10])
def test_replaces_earlier_results(spark, segment_rows):
    df = spark.createDataFrame([("a", 1, 1, 9, 9, 9), ("a", 2, 1, 9, 9, 9)], "k string, t long, o long, position long, key_rows long, prev_o long")
    out = keyed_sequence(df, ["k"], "t", "o", prev=["o"], segment_rows=segment_rows)
    assert sorted((r["t"], r["position"], r["key_rows"], r["prev_o"]) for r in out.collect()) == [(1, 1, 2, None), (2, 2, 2, 1)]


@pytest.mark.parametrize("segment_rows", [2, 100])
def test_null_times_and_offsets_come_first(spark, segment_rows):
    places = [(None, 4), (1, None), (1, -3), (1, 0), (1, 5), (1, 9), (2, None), (2, 1)]
    df = spark.createDataFrame([("a", t, o) for t, o in places], "k string, t long, o long")
    out = keyed_sequence(df, ["k"], "t", "o", prev=["o"], nxt=["t"], segment_rows=segment_rows)
    got = sorted((r["position"], r["t"], r["o"], r["prev_o"], r["next_t"], r["key_rows"]) for r in out.collect())
    before, after = [None, *[o for _, o in places]], [*[t for t, _ in places[1:]], None]
    assert got == [(i + 1, t, o, before[i], after[i], len(places)) for i, (t, o) in enumerate(places)]


def test_busy_day_keeps_events_without_an_id(spark):
    events = spark.range((1 << 16) + 10).selectExpr(
        "if(id < 3, null, id) event_id", "id % 7 user_id", "'view' event_type", "timestamp_ntz'2024-01-01 10:00:00' ts")
    feed = events_feed(events)
    assert feed.count() == feed.select("batch_offset").distinct().count() == (1 << 16) + 10


def test_fold_orders_versions_without_their_payloads(spark, monkeypatch):
    seen, place = [], history.keyed_sequence
    monkeypatch.setattr(history, "keyed_sequence", lambda df, *a, **k: (seen.append(df.columns), place(df, *a, **k))[1])
    rows = [("b", i, dt.datetime(2024, 1, 1, i), h, '{"last_name":"%s"}' % h, "shop", "1") for i, h in enumerate("aab")]
    raw = spark.createDataFrame(rows, "batch_id string, batch_offset long, ingestion_timestamp timestamp_ntz, payload_hash string, payload string, source_type string, source_id string")
    out = history.fold(history.with_typed(raw.withColumn("metadata", F.lit("{}")), PROFILE), PROFILE, segment_rows=2)
    found = out.orderBy("batch_offset").select("action", "status", "delta", "customer_profile.last_name").collect()
    assert [tuple(r) for r in found] == [("INSERT", "HISTORICAL", False, "a"), ("NOOP", "HISTORICAL", False, "a"), ("UPDATE", "CURRENT", True, "b")]
    assert seen and not any({"payload", "customer_profile"} & set(columns) for columns in seen)


def test_more_payloads_make_more_tasks(spark):
    rows = spark.range(100).selectExpr("'b' AS batch_id", "id AS batch_offset")
    joined = history.with_payloads(rows, rows.withColumn("payload", F.lit("p")), 100, segment_rows=5)
    assert joined.count() == 100 and joined.rdd.getNumPartitions() == 20
