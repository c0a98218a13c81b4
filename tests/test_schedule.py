"""Consecutive scheduled runs over small tables built by the test."""

import datetime as dt
import json
import os
import random
import tempfile

import pytest

from fencewatch.operators import offers
from fencewatch.plans import schedule
from fencewatch.schemas import FEED_FIELDS

T0 = dt.datetime(2024, 3, 5, 6, 0)
SQUARE = [[[-85.0, 33.0], [-84.0, 33.0], [-84.0, 34.0], [-85.0, 34.0], [-85.0, 33.0]]]


def save_tables(spark, root, polls, rows, receipts):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))

    save("feed_polls", polls,
         "poll_id bigint, feed_id bigint, requested_at timestamp_ntz, landed_at timestamp_ntz, request_url string, "
         "status_code int, fields_header string")
    save("feed_rows", rows, "poll_id bigint, row_no int, " + ", ".join(f"{f} string" for f in FEED_FIELDS))
    square = {"type": "Feature", "properties": {"name": "Square"}, "geometry": {"type": "Polygon", "coordinates": SQUARE}}
    body = json.dumps({"type": "FeatureCollection", "features": [square]})
    save("boundary_files", [("square.geojson", T0, body)], "file_name string, uploaded_at timestamp_ntz, body string")
    save("short_links", [], "long_url string, short_url string, fetched_at timestamp_ntz")
    save("delivery_receipts", receipts, "incident_id bigint, receipt_id bigint, attempted_at timestamp_ntz")


def make_tables(spark):
    """Made-up polls: 1 is good, 2 repeats an id, 3 is empty, 4 is good."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = {poll: T0 + dt.timedelta(days=poll) for poll in (1, 2, 3, 4)}
    found = [(1, 0, 10), (1, 1, 11), (2, 0, 12), (2, 1, 12), (4, 0, 13)]
    values = {"updated_at": "2024-03-05T10:00:00", "latitude": "33.5", "longitude": "-84.5"}
    save_tables(
        spark,
        root,
        [(p, 1, at, at, "u", 200, json.dumps(FEED_FIELDS)) for p, at in day.items()],
        [(p, n, *[str(i) if f == "incident_id" else values.get(f) for f in FEED_FIELDS]) for p, n, i in found],
        [(10, 1, T0 + dt.timedelta(days=1, hours=1)), (11, None, T0 + dt.timedelta(days=1, hours=1)), (11, 2, T0 + dt.timedelta(days=30))],
    )
    return root, day


def test_runs_build_on_each_other(spark):
    root, day = make_tables(spark)
    store = os.path.join(root, "store")

    def run(poll):
        return sorted(r.incident_id for r in schedule.run_poll(spark, root, store, poll, day[poll]).collect())

    assert run(1) == [10, 11]
    with pytest.raises(ValueError, match="repeated_key"):
        run(2)
    assert not os.path.exists(f"{store}/outbox/poll=2")
    assert {r.incident_id for r in schedule.current_incidents(spark, store).collect()} == {10, 11}
    # Incident 10 was delivered after poll 1; an empty poll sends nothing although 11 is pending.
    assert run(3) == []
    assert [(r.incident_id, r.sent_at) for r in schedule.current_ledger(spark, store).collect()] == [(10, day[2])]
    # Incident 11 was not delivered yet, so it is offered again; 10 never is.
    assert run(4) == [11, 13]
    assert {r.incident_id for r in schedule.current_incidents(spark, store).collect()} == {10, 11, 13}


def test_all_runs_at_once_equal_runs_one_by_one(spark):
    """Made-up feed: incidents move in and out of the zone, polls fail or are empty, receipts come early, late or never."""
    rng = random.Random(11)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    polls, found, receipts = [], [], []
    for poll in range(1, 9):
        at = T0 + dt.timedelta(hours=12 * poll - (18 if poll == 5 else 0))
        polls.append((poll, 1, T0, at, "u", 500 if poll == 3 else 200, json.dumps(FEED_FIELDS)))
        ids = [] if poll in (3, 6) else rng.sample(range(10, 30), 9)
        if poll == 7:
            ids.append(ids[0])
        for n, i in enumerate(ids):
            values = {"incident_id": str(i), "updated_at": "2024-03-05T10:00:00", "latitude": "33.5", "incident_description": "x" * rng.randrange(9)}
            values["longitude"] = rng.choice(["-84.5", "-84.5", "-80"])
            if rng.random() < 0.1:
                values["updated_at"] = "2023-03-05T10:00:00"
            found.append((poll, n, *[values.get(f) for f in FEED_FIELDS]))
    for i in range(10, 28):
        for _ in range(rng.randrange(3)):
            receipts.append((i, rng.choice([None, rng.randrange(10**6)]), T0 + dt.timedelta(hours=12 * rng.randrange(-1, 10))))
    save_tables(spark, root, polls, found, receipts)
    store, offered = os.path.join(root, "store"), {}
    for poll in sorted(polls, key=lambda p: (p[3], p[0])):
        try:
            for row in schedule.run_poll(spark, root, store, poll[0], poll[3]).collect():
                offered.setdefault(row.incident_id, []).append(poll[0])
        except ValueError:
            pass
    sent = {r.incident_id: (r.sent_at, r.length_tweet) for r in schedule.current_ledger(spark, store).collect()}
    expected = {(i, runs[0], len(runs), *sent.get(i, (None, None))) for i, runs in offered.items()}
    got = schedule.scheduled_runs(spark, root).select("incident_id", "first_poll_id", "offers", "sent_at", "length_tweet").collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected) and sent


def test_first_mark_at_or_after(spark):
    def at(hours):
        return T0 + dt.timedelta(hours=hours)

    marks = [(at(h), n + 1) for n, h in enumerate([0, 1, 1, 50, 51, 200])]
    times = [(at(h), n) for n, h in enumerate([-100, 0, 0.5, 1, 2, 20, 30, 49, 50.5, 52, 199, 200, 200.5, 900])]
    got = offers.first_at_or_after(
        spark.createDataFrame(times, "at timestamp_ntz, key long"), spark.createDataFrame(marks, "at timestamp_ntz, position long")
    ).collect()
    assert {r.key: r.position for r in got} == {key: next((n for m, n in marks if m >= t), 7) for t, key in times}
