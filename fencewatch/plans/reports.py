"""Report jobs: each takes the session and the input-table folder and returns a DataFrame.

Reports over "the final state" use the replay of every landed poll onto the
stored state (:func:`fencewatch.plans.runs.final_state`); reports over zones
use the zones table built from the uploaded boundary files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.operators import (
    alerts, conform, history, maps, merge, outbreaks, repeats, reports as R, series, spatial, validation, zones as Z,
)
from fencewatch.plans.runs import DATA_MAP_PREFIX, final_state, incident_history, zones_table
from fencewatch.sources import feed as FD
from fencewatch.sources.boundaries import read_zone_features
from fencewatch.sources.tables import Tables, work_root

# Feed and poll diagnostics --------------------------------------------------


def validate_poll(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.validate_polls(t.feed_polls, t.feed_rows)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.key_violations(t.feed_polls, t.feed_rows)


def cast_times(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validation.cast_times(t.feed_polls, t.feed_rows)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return FD.read_feed(t.feed_polls, t.feed_rows)


def header_fields(spark: SparkSession, root: str) -> DataFrame:
    return FD.header_fields(Tables(spark, root).feed_polls)


def updated_between(
    spark: SparkSession, root: str, start: dt.date = dt.date(2024, 3, 1), end: dt.date = dt.date(2024, 3, 12)
) -> DataFrame:
    """Status-200 rows whose updated_at falls on a day from start to end inclusive."""
    t = Tables(spark, root)
    rows = conform.updated_between(FD.read_feed(t.feed_polls, t.feed_rows), start, end)
    return rows.select("poll_id", "row_no", "incident_id", F.col("_updated").alias("updated_at"))


def recent_window(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Rows in the rolling extract window: 14 days before to 2 days after ``as_of``."""
    t = Tables(spark, root)
    rows = conform.recent(FD.read_feed(t.feed_polls, t.feed_rows), as_of)
    return rows.select(
        "poll_id", "row_no", "incident_id", F.col("_updated").alias("updated_at"), "window_start", "window_end"
    )


def late_window_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.late_window_rows(t.feed_polls, t.feed_rows)


def late_polls(spark: SparkSession, root: str) -> DataFrame:
    return R.late_polls(Tables(spark, root).feed_polls)


def to_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every valid poll typed as stored incidents, loaded_at = landed_at."""
    t = Tables(spark, root)
    feed = FD.read_feed(t.feed_polls, t.feed_rows)
    feed = feed.join(validation.valid_polls(t.feed_polls, t.feed_rows).select("poll_id"), "poll_id", "left_semi")
    return conform.to_incidents(feed)


def with_location(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    feed = FD.read_feed(t.feed_polls, t.feed_rows)
    feed = feed.join(validation.valid_polls(t.feed_polls, t.feed_rows).select("poll_id"), "poll_id", "left_semi")
    return conform.with_location(feed)


def field_presence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.field_presence(t.feed_polls, t.feed_rows)


def poll_preview(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.poll_preview(t.feed_polls, t.feed_rows)


def first_seen_latency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.first_seen_latency(t.feed_polls, t.feed_rows)


def incident_versions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.incident_versions(t.feed_polls, t.feed_rows)


def coordinate_quality(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.coordinate_quality(t.feed_polls, t.feed_rows)


def case_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.case_number_conflicts(t.incident_state, t.feed_polls, t.feed_rows)


def ledger_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.ledger_orphans(t.sent_ledger, t.incident_state, t.feed_rows)


def stale_overwrites(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return merge.stale_overwrites(t.incident_state, t.feed_polls, t.feed_rows)


# Zones -------------------------------------------------------------------------


def read_zone_features_job(spark: SparkSession, root: str) -> DataFrame:
    feats = read_zone_features(Tables(spark, root).boundary_files)
    return feats.drop("coordinates")


def zones_from_geojson(spark: SparkSession, root: str) -> DataFrame:
    shapes = Z.zones_from_geojson(read_zone_features(Tables(spark, root).boundary_files))
    return shapes.drop("uploaded_at")


def zones_as_wkt(spark: SparkSession, root: str) -> DataFrame:
    return Z.zones_as_wkt(Z.zones_from_geojson(read_zone_features(Tables(spark, root).boundary_files)))


def list_zones(spark: SparkSession, root: str) -> DataFrame:
    return Z.list_zones(zones_table(spark, root))


def zone_preview(spark: SparkSession, root: str) -> DataFrame:
    return Z.zone_preview(zones_table(spark, root))


# Spatial matches over the stored state -------------------------------------------


def join_within(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pairs = spatial.join_within(t.incident_state.select("incident_id", "incident_datetime", "location"), zones_table(spark, root))
    return pairs.select("incident_id", "zone_name", "incident_datetime")


def contains_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pts = t.incident_state.select("incident_id", "incident_datetime", "latitude", "longitude")
    return spatial.join_contains(pts, zones_table(spark, root)).select("incident_id", "zone_name", "incident_datetime")


def latest_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.latest_matches(t.incident_state, zones_table(spark, root))


def pending_incidents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return alerts.pending(t.incident_state, zones_table(spark, root), t.sent_ledger)


def map_links(spark: SparkSession, root: str, prefix: str = DATA_MAP_PREFIX) -> DataFrame:
    return alerts.map_links(Tables(spark, root).incident_state, prefix)


def resolve_links(spark: SparkSession, root: str, prefix: str = DATA_MAP_PREFIX) -> DataFrame:
    t = Tables(spark, root)
    return alerts.resolve_links(alerts.map_links(t.incident_state, prefix), t.short_links).select(
        "incident_id", "long_url", "link"
    )


def render_messages(spark: SparkSession, root: str, prefix: str = DATA_MAP_PREFIX) -> DataFrame:
    t = Tables(spark, root)
    pend = alerts.pending(t.incident_state, zones_table(spark, root), t.sent_ledger)
    return alerts.render_messages(pend, t.short_links, prefix).select("incident_id", "message", "length_tweet")


def retry_queue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pend = alerts.pending(t.incident_state, zones_table(spark, root), t.sent_ledger)
    return alerts.retry_queue(pend, t.delivery_receipts)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return alerts.duplicate_deliveries(Tables(spark, root).delivery_receipts)


# Final-state reports --------------------------------------------------------------


def boundary_points(spark: SparkSession, root: str) -> DataFrame:
    final = final_state(spark, root, ["location"])
    pairs = spatial.boundary_pairs(final, zones_table(spark, root))
    return pairs.select("incident_id", "zone_name", "on_vertex")


def unzoned_incidents(spark: SparkSession, root: str) -> DataFrame:
    return R.unzoned_incidents(final_state(spark, root, ["location"]), zones_table(spark, root))


def zone_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.zone_incident_counts(final_state(spark, root, ["incident_datetime", "location"]), zones_table(spark, root))


def zone_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.zone_daily_counts(final_state(spark, root, ["incident_datetime", "location"]), zones_table(spark, root))


def zone_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.zone_type_counts(final_state(spark, root, ["incident_type_primary", "location"]), zones_table(spark, root))


def latest_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_per_zone(final_state(spark, root, ["incident_datetime", "location"]), zones_table(spark, root))


def zone_overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.zone_overlap_counts(final_state(spark, root, ["location"]), zones_table(spark, root))


def zone_version_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.zone_version_diff(final_state(spark, root, ["location"]), Z.replaced_zones(t.boundary_files))


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    return R.top_locations(final_state(spark, root, ["latitude", "longitude"]))


def hour_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.hour_day_profile(final_state(spark, root, ["day_of_week", "hour_of_day"]))


def description_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.description_counts(final_state(spark, root, ["incident_description"]))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_delay_quantiles(final_state(spark, root, ["incident_datetime", "created_at", "parent_incident_type"]))


def delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    return R.delivery_latency(final_state(spark, root, ["created_at"]), Tables(spark, root).delivery_receipts)


def ledger_drift(spark: SparkSession, root: str) -> DataFrame:
    return R.ledger_drift(Tables(spark, root).sent_ledger, final_state(spark, root, R.DRIFT_COLUMNS))


def state_changes(spark: SparkSession, root: str) -> DataFrame:
    return R.state_changes(Tables(spark, root).incident_state, final_state(spark, root))


def incident_series(spark: SparkSession, root: str) -> DataFrame:
    """Final-state incidents of one type that follow each other within 0.001 degrees and 7 days, as series."""
    columns = ["incident_type_primary", "latitude", "longitude", "incident_datetime"]
    return series.incident_series(final_state(spark, root, columns))


def nearby_incidents(spark: SparkSession, root: str, limit: float = 0.005) -> DataFrame:
    """Final-state incidents not inside a zone but at most ``limit`` degrees from it, with their distance."""
    pairs = spatial.nearby_zones(final_state(spark, root, ["location"]), zones_table(spark, root), limit)
    return pairs.select("incident_id", "zone_name", F.round("degrees", 9).alias("degrees"))


def near_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per incident type, how much more often incidents follow each other nearby within four weeks than chance explains."""
    columns = ["incident_type_primary", "latitude", "longitude", "incident_datetime"]
    return repeats.near_repeats(final_state(spark, root, columns))


def zone_outbreaks(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and incident type, the period that stands out most from the whole city's."""
    final = final_state(spark, root, ["incident_type_primary", "incident_datetime", "location"])
    return outbreaks.zone_outbreaks(final, zones_table(spark, root))


def zone_map_files(spark: SparkSession, root: str) -> DataFrame:
    """Write a GeoJSON file per zone with its final-state incidents, and return the points read back from the files."""
    folder = f"{work_root(spark)}/zone_maps"
    maps.write_map_files(final_state(spark, root, [*maps.PROPERTIES[1:], "location"]), zones_table(spark, root), folder)
    return maps.read_map_files(spark, folder)


def withdrawn_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Final-state incidents that a later poll of their feed should have returned but did not."""
    t = Tables(spark, root)
    final = final_state(spark, root, ["updated_at", "loaded_at"])
    return history.withdrawn_incidents(final, t.feed_polls, t.feed_rows, t.sent_ledger)


def clearance_times(spark: SparkSession, root: str) -> DataFrame:
    """How long incidents stay uncleared, per parent incident type, up to the last valid poll."""
    t = Tables(spark, root)
    until = validation.valid_polls(t.feed_polls, t.feed_rows).agg(F.max("landed_at")).first()[0]
    # Without any valid poll nothing was watched: no incident has an end after its start.
    return history.clearance_times(incident_history(spark, root), until or dt.datetime.min)


# Reports over every landed version ---------------------------------------------------


def approx_zone_distinct(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.approx_zone_distinct(R.typed_valid_rows(t.feed_polls, t.feed_rows), zones_table(spark, root))


def zone_moves(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.zone_moves(R.typed_valid_rows(t.feed_polls, t.feed_rows), zones_table(spark, root))
