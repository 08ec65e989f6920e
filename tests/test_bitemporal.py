"""Periods of belief against what each moment knew, for made-up arrivals."""

import datetime as dt
import random

import pytest

from tidemark.plans import bitemporal
from tidemark.spec import OPEN_END

END = dt.datetime.fromisoformat(OPEN_END)
DAY = dt.datetime(2025, 1, 1)


def by_moment(rows):
    """(offset, known_from, known_to, valid_from, valid_to), found by asking after every load what was known."""
    loads = sorted({r[3] for r in rows})
    believed = {}
    for at in loads:
        for key in {r[0] for r in rows}:
            known = sorted((r[4], r[3], r[2], r[1]) for r in rows if r[0] == key and r[3] <= at)
            for row, after in zip(known, [*known[1:], (END,)]):
                if row[0] < after[0]:
                    believed.setdefault((row[3], row[2], row[0], after[0]), []).append(at)
    after = dict(zip(loads, [*loads[1:], END]))
    return sorted((batch, offset, min(ats), after[max(ats)], start, end) for (batch, offset, start, end), ats in believed.items())


@pytest.mark.parametrize("segment_rows", [4, 1 << 16])
def test_periods_equal_what_each_moment_knew(spark, segment_rows):
    rng = random.Random(segment_rows)
    rows = []
    for load in range(5):
        at = DAY + dt.timedelta(days=3 * load + 3)
        # One customer has most rows; many are sent late, at one time, or twice in a load.
        rows += [(rng.choice("aaab" if load else "a"), f"b{load}", i, at, min(at, DAY + dt.timedelta(days=rng.randrange(15)))) for i in range(6)]
    arrivals = spark.createDataFrame(rows, "customer string, batch_id string, batch_offset long, ingestion_timestamp timestamp_ntz, valid_from timestamp_ntz")
    got = bitemporal.known_periods(arrivals, ["customer"], segment_rows=segment_rows)
    assert sorted(map(tuple, got.select("batch_id", "batch_offset", "known_from", "known_to", "valid_from", "valid_to").collect())) == by_moment(rows)


ARRIVALS = "customer string, batch_id string, batch_offset long, ingestion_timestamp timestamp_ntz, valid_from timestamp_ntz"


def test_many_loads_and_segments(spark):
    rng = random.Random(9)
    rows = []
    for load in range(60):
        at = DAY + dt.timedelta(days=load + 1)
        # Mostly sent just before the load, some long before.
        rows += [(rng.choice("aaaabc"), f"b{load}", i, at, at - dt.timedelta(hours=rng.choice([1, 2, 5, 24, 24 * rng.randrange(1, 60)]))) for i in range(8)]
    got = bitemporal.known_periods(spark.createDataFrame(rows, ARRIVALS), ["customer"], segment_rows=40)
    assert sorted(map(tuple, got.select("batch_id", "batch_offset", "known_from", "known_to", "valid_from", "valid_to").collect())) == by_moment(rows)


def test_more_loads_need_no_more_jobs(spark):
    def jobs(loads):
        rows = [("a", f"b{i}", 0, DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=i)) for i in range(loads)]
        spark.sparkContext.setJobGroup(f"{loads} loads", "")
        assert bitemporal.known_periods(spark.createDataFrame(rows, ARRIVALS), ["customer"]).count() == 2 * loads - 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{loads} loads"))

    try:
        assert jobs(12) == jobs(2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_nothing_arrived(spark):
    none = spark.createDataFrame([], "customer string, batch_id string, batch_offset long, ingestion_timestamp timestamp_ntz, valid_from timestamp_ntz")
    assert bitemporal.known_periods(none, ["customer"]).isEmpty()
