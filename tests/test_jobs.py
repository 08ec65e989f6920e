"""Loads, runs, compaction and the streaming fold over a small store of made-up customers."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from tidemark.functions import typing
from tidemark.operators import ingest
from tidemark.plans.feed import Feed
from tidemark.sources import tables
from tidemark.sources.store import TableStore
from tidemark.spec import PROFILE

MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


def state(store):
    """(customer, load hour) -> (action, status, delta, end hour or None)."""
    rows = store.read_table(PROFILE).select("source_id", F.hour("valid_from").alias("h"), "action", "status", "delta", "valid_to").collect()
    assert len({(r.source_id, r.h) for r in rows}) == len(rows)
    return {(r.source_id, r.h): (r.action, r.status, r.delta, r.valid_to.hour if r.valid_to.year < 9999 else None) for r in rows}


@pytest.fixture
def store(spark, tmp_path):
    s = TableStore(spark, str(tmp_path / "store"))
    s.create(PROFILE)
    return s


def test_columns_of_small_jobs_are_made_once(spark, monkeypatch):
    line = spark.createDataFrame([('{"source_type":"crm","source_id":"1","last_name":"x"}',)], "line string")
    shaped = lambda: typing.with_typed(ingest.parse_lines(line), "payload", PROFILE.payload, "p").first()["p"]["last_name"]
    assert shaped() == "x"
    made = []
    for name in ("try_variant_get", "parse_json"):
        make = getattr(F, name)
        monkeypatch.setattr(F, name, lambda *a, make=make: (made.append(a), make(*a))[1])
    assert shaped() == "x" and not made


def test_a_load_reads_its_own_lines_only(spark, tmp_path):
    lines = [(i, n, "{}") for i in range(3) for n in range(2)]
    spark.createDataFrame(lines, "delivery_id long, line_no long, line string").write.parquet(f"{tmp_path}/profile_lines.parquet")
    own = tables.lines_by_delivery(spark, str(tmp_path), PROFILE.name)
    assert sorted((r.delivery_id, r.line_no, r.line, r.entity) for r in own.collect()) == [(*x, PROFILE.name) for x in lines]
    assert {r.f.split("/")[-2] for r in own.where("delivery_id = 1").select(F.col("_metadata.file_path").alias("f")).collect()} == {"delivery_id=1"}
