"""Versions of incidents and incidents gone from the feed, against plain replays of made-up polls."""

import datetime as dt
import json
import random

import pytest

from fencewatch.operators import history, merge
from fencewatch.schemas import FEED_FIELDS, INCIDENT_SCHEMA

T0 = dt.datetime(2024, 3, 5, 6, 0)
POLLS = (
    "poll_id bigint, feed_id bigint, requested_at timestamp_ntz, landed_at timestamp_ntz, request_url string, "
    "status_code int, fields_header string"
)
ROWS = "poll_id bigint, row_no int, " + ", ".join(f"{f} string" for f in FEED_FIELDS)


def made_up_feed(seed: int):
    """Two feeds; polls that fail, repeat an id, are empty or land late; rows outside their window."""
    rng = random.Random(seed)
    polls, rows = [], []
    for poll in range(30):
        asked = T0 + dt.timedelta(days=3 * (poll // 2), hours=poll % 2)
        landed = asked + dt.timedelta(days=4 if poll == 9 else 0, minutes=5)
        polls.append((poll, poll % 2, asked, landed, "u", 500 if poll == 4 else 200, json.dumps(FEED_FIELDS)))
        ids = [] if poll in (4, 7) else [i for i in range(poll % 2, 40, 2) if rng.random() < 0.7]
        if poll == 12:
            ids.append(ids[0])
        for n, i in enumerate(ids):
            values = dict.fromkeys(FEED_FIELDS)
            values |= {
                "incident_id": str(i),
                "updated_at": f"{T0 + dt.timedelta(days=i + 7 * rng.randrange(2))}",
                "address_1": rng.choice(["A", "a", None]),
                "latitude": rng.choice(["33.5", "33.50"]),
                "longitude": rng.choice(["-84.5", None]),
            }
            rows.append((poll, n, *values.values()))
    rows += rows[5:9]  # copies of rows
    return polls, rows


def stored_rows():
    base = dict.fromkeys(INCIDENT_SCHEMA.fieldNames())
    return [
        base | {"incident_id": i, "loaded_at": T0 + dt.timedelta(days=i - 50), "updated_at": T0 + dt.timedelta(days=i - 50), "address_1": "A"}
        for i in range(30, 60)
    ]


def loads_of(spark, polls, rows):
    """Rows that are merged, poll after poll in landing order."""
    typed = merge.window_rows(spark.createDataFrame(polls, POLLS), spark.createDataFrame(rows, ROWS)).collect()
    order = {p[0]: (p[3], p[0]) for p in polls}
    return sorted(typed, key=lambda r: (order[r.poll_id], r.row_no))


@pytest.mark.parametrize("seed", [1, 2])
def test_history_equals_plain_replay(spark, seed):
    polls, rows = made_up_feed(seed)
    names = [c for c in history.VALUES]
    versions = {r["incident_id"]: [(r["loaded_at"], tuple(r[c] for c in names))] for r in stored_rows()}
    for row in loads_of(spark, polls, rows):
        own, value = versions.setdefault(row.incident_id, []), tuple(row[c] for c in names)
        if not own or own[-1][1] != value:
            own.append((row.loaded_at, value))
    expected = {
        (i, n + 1, start, own[n + 1][0] if n + 1 < len(own) else None, *value)
        for i, own in versions.items()
        for n, (start, value) in enumerate(own)
    }
    state = spark.createDataFrame(stored_rows(), INCIDENT_SCHEMA)
    poll_table, row_table = spark.createDataFrame(polls, POLLS), spark.createDataFrame(rows, ROWS)
    got = history.incident_history(state, merge.window_rows(poll_table, row_table))
    found = [tuple(r) for r in got.select("incident_id", "version", "valid_from", "valid_to", *names).collect()]
    assert set(found) == expected and len(found) == len(expected)
    current = {tuple(r) for r in got.where("valid_to IS NULL").select("incident_id", *names).collect()}
    assert current == {tuple(r) for r in merge.replay_state(state, poll_table, row_table).select("incident_id", *names).collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_withdrawn_equals_search_of_every_poll(spark, seed):
    polls, rows = made_up_feed(seed)
    final = {r["incident_id"]: (r["updated_at"], r["loaded_at"]) for r in stored_rows()}
    # Loaded between two requests of one day, and never returned by any feed.
    final[100] = (T0 + dt.timedelta(days=8), T0 + dt.timedelta(days=9, minutes=30))
    final[101] = (None, T0)
    extra = [dict.fromkeys(INCIDENT_SCHEMA.fieldNames()) | {"incident_id": i, "updated_at": u, "loaded_at": at} for i, (u, at) in final.items() if i >= 100]
    merged = loads_of(spark, polls, rows)
    final |= {r.incident_id: (r.updated_at, r.loaded_at) for r in merged}
    holds = {(r[0], int(r[2])) for r in rows}
    expected = set()
    for i, (updated, loaded) in final.items():
        feeds = {p[1] for p in polls if (p[0], i) in holds and p[5] == 200}
        missing = [
            p[2]
            for p in polls
            if updated
            and p[5] == 200
            and p[0] not in (7, 12)
            and p[2] > loaded
            and -14 <= (updated.date() - p[2].date()).days <= 2
            and (not feeds or p[1] in feeds)
            and (p[0], i) not in holds
        ]
        if missing:
            expected.add((i, updated, min(missing), i % 3 == 0))
    state = spark.createDataFrame(stored_rows() + extra, INCIDENT_SCHEMA)
    poll_table, row_table = spark.createDataFrame(polls, POLLS), spark.createDataFrame(rows, ROWS)
    ledger = spark.createDataFrame([(i,) for i in range(0, 102, 3)], "incident_id long")
    got = history.withdrawn_incidents(merge.replay_state(state, poll_table, row_table), poll_table, row_table, ledger).collect()
    assert {(r.incident_id, r.updated_at, r.missing_since, r.announced) for r in got} == expected
    assert len(got) == len(expected) > 3 and any(r.incident_id == 100 for r in got)


def test_clearance_times_equal_daily_counting(spark):
    """Made-up versions: cleared at once, later, never or again, with and without a creation time."""
    rng = random.Random(5)
    until, rows = T0 + dt.timedelta(days=40), []
    for i in range(300):
        created = None if i % 17 == 0 else T0 - dt.timedelta(hours=rng.randrange(-30, 200))
        at = T0
        for version in range(1, rng.randrange(2, 5)):
            kind = rng.choice([None, " ", "Open", "INACTIVE\t", "arrest", "Closed "][: 4 if version == 1 and i % 5 else 6])
            rows.append((i, version, at, created, kind, ("A", "B", None)[(i + version // 2) % 3]))
            at += dt.timedelta(hours=rng.randrange(1, 300))
    expected, own = {}, {}
    for row in rows:
        own.setdefault(row[0], []).append(row)
    spans = []
    for versions in own.values():
        done = [v[2] for v in versions if (v[4] or "").strip().lower() not in ("", "open", "inactive")]
        _, _, start, created, _, group = versions[0]
        if created and not (done and done[0] == start):
            spans.append((group, (start - created).days, ((done or [until])[0] - created).days, bool(done)))
    for group in ("A", "B", None):
        share = 1.0
        for day in range(-5, 80):
            risk = [s for s in spans if s[0] == group and s[1] < day <= s[2]]
            gone = sum(s[3] and s[2] == day for s in risk)
            if gone:
                share *= 1 - gone / len(risk)
                expected[group, day] = (len(risk), gone, pytest.approx(share))
    table = spark.createDataFrame(
        rows, "incident_id long, version int, valid_from timestamp_ntz, created_at timestamp_ntz, clearance_type string, parent_incident_type string"
    )
    got = {(r[0], r[1]): tuple(r)[2:] for r in history.clearance_times(table, until).collect()}
    assert got == expected and len(got) > 20
