"""Laws between jobs over the bundled tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fencewatch.operators import alerts, spatial
from fencewatch.operators import zones as Z
from fencewatch.plans import runs
from fencewatch.sources.tables import Tables

PREFIX = "https://maps.example.com/search/?api=1&query="


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_within_equals_contains_where_points_agree(spark, data_dir, sf):
    t = Tables(spark, f"{data_dir}/{sf}")
    zones = Z.load_zones(t.boundary_files)
    state = t.incident_state
    same = state.where(
        (F.col("location.x") == F.col("longitude").cast("string").cast("double"))
        & (F.col("location.y") == F.col("latitude").cast("string").cast("double"))
    )
    within = {(r.incident_id, r.zone_name) for r in spatial.join_within(same.select("incident_id", "location"), zones).collect()}
    contains = {
        (r.incident_id, r.zone_name)
        for r in spatial.join_contains(same.select("incident_id", "latitude", "longitude"), zones).collect()
    }
    assert within == contains


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_record_sent_then_rerun_adds_nothing(spark, data_dir, sf):
    t = Tables(spark, f"{data_dir}/{sf}")
    zones = Z.load_zones(t.boundary_files)
    now = dt.datetime(2024, 1, 2)

    def new_rows(ledger):
        rendered = alerts.render_messages(alerts.pending(t.incident_state, zones, ledger), t.short_links, PREFIX)
        return alerts.record_sent(alerts.outbox(rendered), t.delivery_receipts, ledger, now)

    first = new_rows(t.sent_ledger)
    added = first.collect()
    assert not {r.incident_id for r in added} & {r.incident_id for r in t.sent_ledger.select("incident_id").collect()}
    assert new_rows(t.sent_ledger.unionByName(first)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_narrowed_replay_equals_full_replay(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    cols = ["incident_datetime", "location", "hour_of_day", "day_of_week"]
    full = runs.final_state(spark, root).select("incident_id", *cols)
    narrow = runs.final_state(spark, root, cols)
    assert narrow.columns == ["incident_id", *cols]
    assert full.exceptAll(narrow).count() == 0 and narrow.exceptAll(full).count() == 0
