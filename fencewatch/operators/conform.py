"""Typing feed text into the staging and stored-incident layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencewatch.functions import geometry as G
from fencewatch.functions import parsing as P
from fencewatch.operators.common import shared_column
from fencewatch.schemas import INCIDENT_COLUMNS, STAGING_COLUMNS, TIME_FIELDS


def location_of(lon_text: Column, lat_text: Column) -> Column:
    """The point x = longitude, y = latitude, each the double nearest its text.

    The feed's own location field is never used: it can be stale or zero.
    """
    return G.point(P.coordinate_double(lon_text), P.coordinate_double(lat_text))


def with_location(feed: DataFrame) -> DataFrame:
    return feed.select("poll_id", "row_no", location_of(F.col("longitude"), F.col("latitude")).alias("location"))


def typed_columns(loaded_at: Column | None) -> list[Column]:
    """Stored-incident columns computed from all-text feed fields."""
    typed = {
        "incident_id": P.parse_key(F.col("incident_id")),
        "latitude": P.parse_coordinate(F.col("latitude")),
        "longitude": P.parse_coordinate(F.col("longitude")),
        "location": location_of(F.col("longitude"), F.col("latitude")),
        "hour_of_day": P.parse_int(F.col("hour_of_day")),
        "latitude_text": F.col("latitude"),
        "longitude_text": F.col("longitude"),
        "loaded_at": loaded_at if loaded_at is not None else F.lit(None).cast("timestamp_ntz"),
    }
    for c in TIME_FIELDS:
        typed[c] = P.parse_time(F.col(c))
    return [typed.get(c, F.col(c)).alias(c) for c in INCIDENT_COLUMNS]


def to_incidents(feed: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Feed rows typed into the stored layout, keeping poll_id and row_no.

    incident_id becomes a 64-bit integer; times are parsed as written with no
    zone shift; coordinates become exact decimal(18,15) and a point of
    doubles; their text is kept for display.  loaded_at defaults to the
    poll's landed_at.
    """
    if loaded_at is None:
        columns = shared_column("incident_columns", lambda: typed_columns(F.col("landed_at")))
    else:
        columns = typed_columns(loaded_at)
    return feed.select("poll_id", "row_no", *columns)


def to_staging(feed: DataFrame) -> DataFrame:
    """The staging layout: key, hour and coordinates typed, every other field as text."""
    typed = {
        "incident_id": P.parse_key(F.col("incident_id")),
        "latitude": P.parse_coordinate(F.col("latitude")),
        "longitude": P.parse_coordinate(F.col("longitude")),
        "hour_of_day": P.parse_int(F.col("hour_of_day")),
        "latitude_text": F.col("latitude"),
        "longitude_text": F.col("longitude"),
    }
    return feed.select(*[typed.get(c, F.col(c)).alias(c) for c in STAGING_COLUMNS])


def in_poll_window(updated: Column, requested_at: Column, back: int = 14, ahead: int = 2) -> Column:
    """The updated_at day lies from ``back`` days before to ``ahead`` days after the request day."""
    start, end = P.day_window(F.to_date(requested_at), back, ahead)
    day = F.to_date(updated)
    return (day >= start) & (day <= end)


def updated_between(feed: DataFrame, start, end) -> DataFrame:
    """Rows whose updated_at falls on a calendar day from ``start`` to ``end``, inclusive.

    The end day counts to its last microsecond; rows with a NULL or
    unreadable updated_at are left out.  Adds ``_updated`` (the parsed time).
    """
    updated = P.parse_time(F.col("updated_at"))
    day = F.to_date(updated)
    return feed.withColumn("_updated", updated).where((day >= F.lit(start)) & (day <= F.lit(end)))


def recent(feed: DataFrame, as_of, back: int = 14, ahead: int = 2) -> DataFrame:
    """Rows in the rolling extract window around ``as_of`` (a date), with its bounds.

    The window runs from ``back`` days before to ``ahead`` days after, both
    inclusive: 17 calendar days by default.
    """
    import datetime as dt

    start, end = as_of - dt.timedelta(days=back), as_of + dt.timedelta(days=ahead)
    return updated_between(feed, start, end).select(
        "*", F.lit(start).alias("window_start"), F.lit(end).alias("window_end")
    )
