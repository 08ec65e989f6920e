"""Customers at events, persons and open cases against plain Python; all customers are made up for the test."""

import datetime as dt
import random

import pytest

from tidemark.plans import people
from tidemark.spec import MEMBERSHIP, OPEN_END, PROFILE

END = dt.datetime.fromisoformat(OPEN_END)
DAY = dt.datetime(2025, 1, 1)
ROW = "source_type string, source_id string, ingestion_timestamp timestamp_ntz, batch_id string, batch_offset long, valid_from timestamp_ntz, valid_to timestamp_ntz"
PROFILES = f"{ROW}, customer_profile {PROFILE.payload.simpleString()}"
MEMBERSHIPS = f"{ROW}, program_id int, membership_id string, membership {MEMBERSHIP.payload.simpleString()}"


def payload(spec, **fields):
    return dict.fromkeys(spec.payload.fieldNames()) | fields


@pytest.mark.parametrize("segment_rows", [3, 1 << 16])
def test_versions_in_force_at_events(spark, segment_rows):
    rng = random.Random(segment_rows)
    times = lambda n: sorted(DAY + dt.timedelta(days=rng.randrange(9)) for _ in range(n))
    profiles, memberships = [], []
    for c in "abcd":
        own = times(6) if c != "d" else []
        profiles += [("pms", c, t, f"b{i}", i, t, end, payload(PROFILE, guest_type=f"g{i}")) for i, (t, end) in enumerate(zip(own, [*own[1:], END]))]
        for m in range(3):
            own = times(4)
            memberships += [("pms", c, t, "b", i, t, end, m, "m", payload(MEMBERSHIP, status=rng.choice(["active", "Active", None])))
                            for i, (t, end) in enumerate(zip(own, [*own[1:], END]))]
    events = [(i % 50, "pms", rng.choice("abcdx"), DAY + dt.timedelta(days=rng.randrange(-2, 12))) for i in range(60)]
    events += [(100, None, None, DAY), (101, "pms", "a", None), (101, "pms", "a", None)]

    def expected(event):
        _, _, c, t = event
        held = lambda rows: [r for r in rows if t and r[1] == c and r[5] <= t < r[6]]
        version = next(((r[3], r[4], r[7]["guest_type"]) for r in held(profiles)), (None,) * 3)
        return (*event, *version, sum(r[9]["status"] == "active" for r in held(memberships)))

    got = people.at_events(spark.createDataFrame(events, "event_id long, source_type string, source_id string, happened_at timestamp_ntz"),
                           spark.createDataFrame(profiles, PROFILES), spark.createDataFrame(memberships, MEMBERSHIPS), segment_rows=segment_rows)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(expected, events), key=str)


def test_one_record_per_person(spark):
    born, other = dt.date(1990, 1, 1), dt.date(1991, 1, 1)
    mails = lambda *m: [{"is_primary": None, "email": x} for x in m]
    phone = [{"is_primary": True, "category": "home", "phone_number": "1", "country_code": "+1"}]
    made = [  # id, birthday, addresses, further fields; each arrives a day after the one before
        ("1", born, mails("A@x.org", None), {"last_name": "Mori", "phones": phone}),
        ("2", born, mails("a@x.org", "b@x.org"), {"last_name": " ", "first_name": "Ai", "phones": []}),
        ("3", born, mails("B@X.org"), {"first_name": "Aiko"}),
        ("4", other, mails("a@x.org"), {}), ("5", None, mails("a@x.org"), {}),
        ("6", born, mails("no address"), {}), ("7", born, mails("no address"), {}), ("8", born, None, {})]
    profiles = [("crm", k, DAY + dt.timedelta(days=i), "b", 0, None, None, payload(PROFILE, birthday=b, emails=m, **more)) for i, (k, b, m, more) in enumerate(made)]
    held = [("3", 1, "m", "Gold", 0), ("1", 1, "m", "SILVER", 1), ("2", 2, "a", None, 2), ("8", 1, "m", "Gold", 3), ("9", 1, "m", "Gold", 4)]
    memberships = [("crm", k, DAY + dt.timedelta(days=d), "b", 0, None, None, p, m, payload(MEMBERSHIP, rank_name=rank)) for k, p, m, rank, d in held]
    rows = people.merged(spark.createDataFrame(profiles, PROFILES), spark.createDataFrame(memberships, MEMBERSHIPS)).collect()
    got = {r.source_id: r for r in rows}
    assert len(rows) == len(got) and {k: [x.source_id for x in r.keys] for k, r in got.items()} == {
        "1": ["1", "2", "3"], "4": ["4"], "5": ["5"], "6": ["6"], "7": ["7"], "8": ["8"]}
    one = got["1"]
    assert (one.last_name, one.first_name, one.birthday, one.emails, len(one.phones), one.addresses) == ("Mori", "Aiko", born, ["a@x.org", "b@x.org"], 1, None)
    assert [(m.program_id, m.membership_id, m.rank_name) for m in one.memberships] == [(1, "m", "silver"), (2, "a", None)]
    assert got["8"].emails == [] and len(got["8"].memberships) == 1 and got["4"].memberships == []
