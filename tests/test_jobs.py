"""Jobs over small made-up tables, with results worked out by hand."""

import datetime as dt
import json
import os
import tempfile

import pytest

from fencewatch.operators import alerts
from fencewatch.plans import reports, runs
from fencewatch.schemas import FEED_FIELDS, INCIDENT_SCHEMA, LEDGER_SCHEMA, STAGING_COLUMNS
from fencewatch.sources.tables import work_root

T0 = dt.datetime(2024, 3, 5, 6, 0)
WEST, EAST, OUTSIDE = ("33.5", "-84.5"), ("33.5", "-83.5"), ("33.5", "-80")


def zone(name, x):
    ring = [[x, 33.0], [x + 1, 33.0], [x + 1, 34.0], [x, 34.0], [x, 33.0]]
    return {"type": "Feature", "properties": {"name": name}, "geometry": {"type": "Polygon", "coordinates": [ring]}}


@pytest.fixture(scope="module")
def root(spark):
    """Zones West and East side by side.  Stored: 1 and 2 in West, 3 outside, 4 in West but announced.

    Poll 1 moves 1 from West to outside and brings 5 in East.  Poll 2 repeats
    an id.  Poll 3 is empty.  Poll 4 moves 5 to West and 3 to East, and holds
    6 updated long ago.  Poll 5 failed.
    """
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))

    def stored(i, place, hours):
        lat, lon = place
        return dict.fromkeys(INCIDENT_SCHEMA.fieldNames()) | {
            "incident_id": i, "location": {"x": float(lon), "y": float(lat)}, "latitude_text": lat, "longitude_text": lon,
            "incident_datetime": None if hours is None else T0 - dt.timedelta(hours=hours), "loaded_at": T0 - dt.timedelta(days=9),
        }

    save("incident_state", [stored(1, WEST, 5), stored(2, WEST, None), stored(3, OUTSIDE, 1), stored(4, WEST, 2)], INCIDENT_SCHEMA)
    save("sent_ledger", [dict.fromkeys(LEDGER_SCHEMA.fieldNames()) | {"incident_id": 4, "length_tweet": 9, "sent_at": T0}], LEDGER_SCHEMA)
    polls = [(p, 1, T0 + dt.timedelta(days=p), T0 + dt.timedelta(days=p), "u", 503 if p == 5 else 200, json.dumps(FEED_FIELDS)) for p in range(1, 6)]
    save("feed_polls", polls, "poll_id bigint, feed_id bigint, requested_at timestamp_ntz, landed_at timestamp_ntz, request_url string, "
         "status_code int, fields_header string")
    landed = [(1, 1, OUTSIDE), (1, 5, EAST), (2, 7, WEST), (2, 7, WEST), (4, 5, WEST), (4, 3, EAST), (4, 6, WEST)]
    rows = []
    for n, (poll, i, (lat, lon)) in enumerate(landed):
        day = "2023-01-01" if i == 6 else "2024-03-05"
        values = {"incident_id": str(i), "updated_at": f"{day}T10:00:00", "latitude": lat, "longitude": lon}
        rows.append((poll, n, *[values.get(f) for f in FEED_FIELDS]))
    save("feed_rows", rows, "poll_id bigint, row_no int, " + ", ".join(f"{f} string" for f in FEED_FIELDS))
    body = json.dumps({"type": "FeatureCollection", "features": [zone("West", -85.0), zone("East", -84.0)]})
    save("boundary_files", [("z.geojson", T0, body)], "file_name string, uploaded_at timestamp_ntz, body string")
    save("short_links", [], "long_url string, short_url string, fetched_at timestamp_ntz")
    save("delivery_receipts", [(2, 1, T0), (5, None, T0), (3, 8, T0)], "incident_id bigint, receipt_id bigint, attempted_at timestamp_ntz")
    return folder


def test_cycle_summary(spark, root):
    got = {r.poll_id: tuple(r)[1:] for r in runs.cycle_summary(spark, root).collect()}
    # (valid, extracted, pending, delivered, failed)
    assert got == {
        1: (True, 2, 2, 1, 1),  # 2 and 5; a receipt came for 2
        2: (False, 2, 0, 0, 0),
        3: (True, 0, 0, 0, 0),
        4: (True, 2, 4, 2, 2),  # 1, 2, 3 and 5; receipts came for 2 and 3
        5: (False, 0, 0, 0, 0),
    }


def test_latest_matches_and_latest_per_zone(spark, root):
    # A missing time counts as newest.
    assert [(r.incident_id, r.zone_name) for r in reports.latest_matches(spark, root).collect()] == [(2, "West"), (4, "West"), (1, "West")]
    newest = {(r.zone_name, r.incident_id) for r in reports.latest_per_zone(spark, root).collect()}
    assert newest == {("West", 2), ("West", 4), ("West", 5), ("East", 3)}


def test_zone_moves(spark, root):
    moves = {r.incident_id: (r.zones_before, r.zones_after) for r in reports.zone_moves(spark, root).collect()}
    assert moves == {5: (["East"], ["West"])}


def test_distinct_incidents_per_zone(spark, root):
    assert {tuple(r) for r in reports.approx_zone_distinct(spark, root).collect()} == {("East", 2.0), ("West", 2.0)}


def test_alert_cycle_takes_the_last_valid_poll(spark, root):
    assert runs.last_valid_poll(spark, root, at_once=1) == 4
    out = {r.incident_id: r.message.splitlines()[-1] for r in runs.alert_cycle(spark, root, prefix="map?").collect()}
    assert out == {2: "map?33.5,-84.5", 3: "map?33.5,-83.5", 5: "map?33.5,-84.5"} | {1: "map?33.5,-84.5"}


def test_backfill_overwrites_staging(spark, root):
    merged = runs.backfill_load(spark, root, dt.date(2024, 3, 5), dt.date(2024, 3, 5), T0)
    assert {r.incident_id for r in merged.collect()} == {1, 2, 3, 4, 5}
    staged = spark.read.parquet(f"{work_root(spark)}/staging")
    assert staged.columns == STAGING_COLUMNS
    assert {(r.incident_id, r.updated_at, r.longitude_text) for r in staged.collect()} == {
        (1, "2024-03-05T10:00:00", "-80"), (3, "2024-03-05T10:00:00", "-83.5"), (5, "2024-03-05T10:00:00", "-84.5")
    }


def test_recorded_deliveries_enter_the_ledger(spark, root):
    assert [(r.incident_id, r.sent_at) for r in runs.record_sent(spark, root, T0).collect()] == [(2, T0)]
    assert {r.incident_id for r in spark.read.parquet(f"{work_root(spark)}/sent_ledger").collect()} == {2, 4}


def test_rows_of_a_hot_link_are_dealt_out(spark):
    """Nearly all rows share one URL: links are the same, and the join spreads them."""
    rows = spark.range(3000).selectExpr("id AS incident_id", "if(id % 50 = 0, concat('u', id), 'hot') AS long_url")
    links = spark.createDataFrame([("hot", "short", T0), ("u50", "s50", T0)], "long_url string, short_url string, fetched_at timestamp_ntz")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = alerts.resolve_links(rows, links)
        got = {r.incident_id: r.link for r in found.collect()}
        sizes = [r["count"] for r in found.groupBy(alerts.F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == {i: "short" if i % 50 else "s50" if i == 50 else f"u{i}" for i in range(3000)}
    assert max(sizes) < 1500
