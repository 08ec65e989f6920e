"""Corrected deliveries in place of the batches they correct; all customers are made up for the test."""

import datetime as dt

import pyarrow.parquet as pq

from tidemark.plans import versions
from tidemark.plans.feed import Feed
from tidemark.spec import PROFILE

DAY = dt.datetime(2025, 1, 1)


def line(customer, name):
    return f'{{"source_type":"crm","source_id":"{customer}","last_name":"{name}"}}'


def feed(spark, folder, deliveries):
    """A feed folder of profile deliveries, one a day: (batch id, lines)."""
    rows = [(i, "customer_profile", b, DAY + dt.timedelta(days=i), f"customer_profile/{b}/batch.jsonl") for i, (b, _) in enumerate(deliveries)]
    spark.createDataFrame(rows, "delivery_id long, entity string, batch_id string, delivered_at timestamp_ntz, file_path string").write.parquet(f"{folder}/deliveries.parquet")
    lines = [(i, n, text) for i, (_, texts) in enumerate(deliveries) for n, text in enumerate(texts)]
    spark.createDataFrame(lines, "delivery_id long, line_no long, line string").write.parquet(f"{folder}/profile_lines.parquet")
    runs = [(1, "customer_profile", DAY + dt.timedelta(days=99))]
    spark.createDataFrame(runs, "run_id long, entity string, started_at timestamp_ntz").write.parquet(f"{folder}/process_runs.parquet")
    return str(folder)


def test_corrections_keep_the_place_of_their_batch(spark, tmp_path):
    folder = feed(spark, tmp_path / "feed", [
        ("a", [line(1, "old"), line(2, "gone")]), ("b", [line(1, "later")]),
        ("a", ["", line(1, "fixed"), line(3, "new")]), ("b", [line(1, "refused"), "{"]), ("b", [" "])])
    got = {(r.source_id, r.last_name, r.delivery_id, r.batch_offset, r.valid_from.day, r.status, r.action) for r in versions.corrected_history_replay(spark, folder).collect()}
    assert got == {("1", "fixed", 2, 1, 1, "HISTORICAL", "INSERT"), ("1", "later", 1, 0, 2, "CURRENT", "UPDATE"), ("3", "new", 2, 2, 1, "CURRENT", "INSERT")}


def test_without_corrections_nothing_changes(spark, tmp_path):
    folder = feed(spark, tmp_path / "feed", [("a", [line(1, "x"), line(2, "y")]), ("b", [line(1, "x")]), ("c", [line("", "z")])])
    got, want = versions.corrected_history_replay(spark, folder).drop("delivery_id"), versions.rebuild_history_from_raw(spark, folder)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_one_large_load_is_spread_over_tasks(spark, tmp_path):
    folder = feed(spark, tmp_path / "feed", [("a", [line(i, "x") for i in range(400)])])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = Feed(spark, folder).raw(PROFILE.name).inputFiles()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows = [pq.ParquetFile(f.removeprefix("file://")).metadata.num_rows for f in files]
    assert sum(rows) == 400 and max(rows) < 200
