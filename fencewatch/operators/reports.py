"""Monitoring reports over the feed, the state, the zones and deliveries.

All are aggregations with map-side combining or broadcast-side joins; top-k
per group cuts every partition to k rows a group before the shuffle, so that
one very large group does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fencewatch.functions import parsing as P
from fencewatch.functions.textforms import description_form_udf
from fencewatch.operators import conform, spatial, validation
from fencewatch.schemas import FEED_FIELDS, INCIDENT_COLUMNS
from fencewatch.sources.feed import read_feed


def newest_first(col: str = "incident_datetime"):
    """Newest first with NULL counted as newer than any time; id breaks ties."""
    return [F.col(col).desc_nulls_first(), F.col("incident_id").asc()]


def top_per_group(df: DataFrame, group: list[str], order, k: int) -> DataFrame:
    """The first k rows of each group by ``order``.

    Spark cuts each partition to k rows a group before the shuffle, so a hot
    group sends no more than that from each task.
    """
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("_r") <= k).drop("_r")


# Feed diagnostics -----------------------------------------------------------


def field_presence(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """For every status-200 poll and each feed field: the poll's rows and how many have it."""
    feed = read_feed(polls, rows)
    counts = feed.groupBy("poll_id").agg(F.count("*").alias("rows"), *[F.count(f).alias(f) for f in FEED_FIELDS])
    ok = polls.where(F.col("status_code") == 200).select("poll_id")
    full = ok.join(counts, "poll_id", "left").fillna(0)
    long = full.unpivot("poll_id", FEED_FIELDS, "field_name", "present")
    return long.join(full.select("poll_id", "rows"), "poll_id").select(
        "poll_id", "field_name", F.col("rows").cast("bigint"), F.col("present").cast("bigint")
    )


def poll_preview(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Each status-200 poll: its header, row count and the id and updated_at of row 0."""
    feed = read_feed(polls, rows)
    stats = feed.groupBy("poll_id").agg(
        F.count("*").alias("rows"),
        F.min_by("incident_id", "row_no").alias("_first_id"),
        F.min("row_no").alias("_min_row"),
        F.min_by("updated_at", "row_no").alias("_first_upd"),
    )
    ok = polls.where(F.col("status_code") == 200).select("poll_id", "fields_header")
    out = ok.join(stats, "poll_id", "left")
    first = F.col("_min_row") == 0
    return out.select(
        "poll_id",
        "fields_header",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(first, F.col("_first_id")).alias("first_incident_id"),
        F.when(first, F.col("_first_upd")).alias("first_updated_at"),
    )


def late_polls(polls: DataFrame) -> DataFrame:
    """Polls that landed after a later request of the same feed had already landed.

    A poll Q can only overtake P if Q was requested while P was in flight,
    between P's request and landing.  Both sides are keyed by (feed, day)
    over that span, so only polls in flight together are compared: a range
    join on day buckets rather than all pairs of a feed.
    """
    p = polls.select(
        "poll_id", "feed_id", "requested_at", "landed_at",
        F.explode(F.sequence(F.to_date("requested_at"), F.to_date("landed_at"))).alias("_day"),
    )
    q = polls.select(
        F.col("poll_id").alias("q_id"), "feed_id",
        F.col("requested_at").alias("q_req"), F.col("landed_at").alias("q_landed"),
        F.to_date("requested_at").alias("_day"),
    )
    pairs = p.join(q, ["feed_id", "_day"]).where(
        (F.col("q_req") > F.col("requested_at")) & (F.col("q_landed") < F.col("landed_at"))
    )
    counts = pairs.groupBy("poll_id").agg(F.count_distinct("q_id").alias("overtaken_by"))
    return polls.join(counts, "poll_id").select(
        "poll_id",
        "feed_id",
        "requested_at",
        "landed_at",
        F.floor(F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("landed_at")) / 1e6).cast("bigint").alias("delay_seconds"),
        F.col("overtaken_by").cast("bigint"),
    )


def _ok_int_rows(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of status-200 polls whose incident_id is an integer, with ``_key``."""
    feed = read_feed(polls, rows)
    return feed.withColumn("_key", P.parse_key(F.col("incident_id"))).where(F.col("_key").isNotNull())


def first_seen_latency(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Per incident: first request returning it, earliest readable created_at, and the gap in hours."""
    feed = _ok_int_rows(polls, rows).withColumn("_created", P.parse_time(F.col("created_at")))
    per = feed.groupBy("_key").agg(F.min("requested_at").alias("first_seen"), F.min("_created").alias("created_at"))
    return per.where(F.col("created_at").isNotNull()).select(
        F.col("_key").alias("incident_id"),
        "first_seen",
        "created_at",
        P.hours_between(F.col("first_seen"), F.col("created_at")).alias("latency_hours"),
    )


def incident_versions(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Each (incident, updated_at text) version with the polls returning it."""
    feed = _ok_int_rows(polls, rows)
    order = F.struct("requested_at", "poll_id")
    return feed.groupBy(F.col("_key").alias("incident_id"), "updated_at").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.min_by("poll_id", order).alias("first_poll_id"),
        F.max_by("poll_id", order).alias("last_poll_id"),
    )


def late_window_rows(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of status-200 polls with no readable updated_at or a day outside the poll's window."""
    feed = read_feed(polls, rows)
    day = F.to_date(P.parse_time(F.col("updated_at")))
    start, end = P.day_window(F.to_date("requested_at"))
    outside = F.when(day < start, F.datediff(day, start)).when(day > end, F.datediff(day, end))
    out = feed.select("poll_id", "row_no", "incident_id", "updated_at", day.alias("_day"), outside.alias("days_outside"))
    return out.where(F.col("_day").isNull() | F.col("days_outside").isNotNull()).select(
        "poll_id", "row_no", "incident_id", "updated_at", F.col("days_outside").cast("int")
    )


def coordinate_quality(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of status-200 polls classed by coordinate quality, with distinct incident texts."""
    feed = read_feed(polls, rows)
    lat, lon = F.col("latitude"), F.col("longitude")
    lat_v, lon_v = (F.when(c.rlike(P.NUMBER_PATTERN), c.try_cast("double")) for c in (lat, lon))
    cls = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when(lat_v.isNull() | lon_v.isNull(), "not_numeric")
        .when((lat_v == 0) & (lon_v == 0), "zero")
        .when((F.abs(lat_v) > 90) | (F.abs(lon_v) > 180), "out_of_range")
        .otherwise("ok")
    )
    return feed.groupBy(cls.alias("class")).agg(
        F.count("*").alias("rows"), F.count_distinct("incident_id").alias("incidents")
    )


def case_number_conflicts(state: DataFrame, polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Case numbers carried by two or more incident ids across the state and the feed."""
    feed = _ok_int_rows(polls, rows).select("case_number", F.col("_key").alias("incident_id"))
    both = state.select("case_number", "incident_id").unionByName(feed).where(F.col("case_number").isNotNull())
    pairs = both.distinct()
    return (
        pairs.groupBy("case_number")
        .agg(F.count("*").alias("ids"), F.min("incident_id").alias("min_incident_id"), F.max("incident_id").alias("max_incident_id"))
        .where(F.col("ids") >= 2)
    )


def ledger_orphans(ledger: DataFrame, state: DataFrame, rows: DataFrame) -> DataFrame:
    """Ledger rows whose id is neither stored nor carried by any landed feed row."""
    feed_ids = rows.select(P.parse_key(F.col("incident_id")).alias("incident_id")).where(F.col("incident_id").isNotNull())
    return (
        ledger.join(state.select("incident_id"), "incident_id", "left_anti")
        .join(feed_ids, "incident_id", "left_anti")
        .select("incident_id", "case_number", "sent_at")
    )


# Final-state reports --------------------------------------------------------


def hour_day_profile(final: DataFrame) -> DataFrame:
    return final.groupBy("day_of_week", "hour_of_day").agg(F.count("*").alias("incidents"))


def top_locations(final: DataFrame, k: int = 10) -> DataFrame:
    """The k coordinate pairs (by decimal value) with the most incidents."""
    located = final.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counts = located.groupBy("latitude", "longitude").agg(F.count("*").alias("incidents"))
    return counts.orderBy(F.col("incidents").desc(), "latitude", "longitude").limit(k)


def description_counts(final: DataFrame) -> DataFrame:
    """Incidents per normalized description, with the number of distinct original texts.

    The text form is computed once per distinct original text, after a first
    aggregation, so Python sees only the distinct descriptions.
    """
    raw = final.groupBy("incident_description").agg(F.count("*").alias("n"))
    formed = raw.withColumn("description", description_form_udf("incident_description"))
    return formed.groupBy("description").agg(
        F.sum("n").cast("bigint").alias("incidents"), F.count("incident_description").alias("variants")
    )


def approx_delay_quantiles(final: DataFrame) -> DataFrame:
    """p50, p90 and p99 of the report delay (created_at - incident_datetime, hours) per parent type."""
    delay = P.hours_between(F.col("created_at"), F.col("incident_datetime"))
    timed = final.where(F.col("created_at").isNotNull() & F.col("incident_datetime").isNotNull())
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], 20000)
    return timed.groupBy("parent_incident_type").agg(q.alias("_q")).select(
        "parent_incident_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def delivery_latency(final: DataFrame, receipts: DataFrame) -> DataFrame:
    """Minutes from creation to the first successful delivery of each incident."""
    first = receipts.where(F.col("receipt_id").isNotNull()).groupBy("incident_id").agg(
        F.min("attempted_at").alias("first_delivered_at")
    )
    timed = final.where(F.col("created_at").isNotNull()).select("incident_id", "created_at")
    return timed.join(first, "incident_id").select(
        "incident_id",
        "first_delivered_at",
        P.minutes_between(F.col("first_delivered_at"), F.col("created_at")).alias("minutes"),
    )


# Columns compared between the ledger and the state, in report order.
DRIFT_COLUMNS = ["case_number", "incident_datetime", "incident_description", "address_1", "latitude", "longitude"]


def ledger_drift(ledger: DataFrame, final: DataFrame) -> DataFrame:
    """Announced incidents whose stored values changed after the message went out."""
    cur = final.select("incident_id", *[F.col(c).alias("_f_" + c) for c in DRIFT_COLUMNS])
    both = ledger.join(cur, "incident_id")
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_f_" + c)), F.lit(c)) for c in DRIFT_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return both.select("incident_id", changed.alias("changed"), "sent_at").where(F.size("changed") > 0)


# Columns compared between two states.
STATE_COLUMNS = [c for c in INCIDENT_COLUMNS if c not in ("incident_id", "loaded_at")]


def state_changes(state: DataFrame, final: DataFrame) -> DataFrame:
    """Per column, how many incidents the landed feed changed; and how many it added."""
    old = state.select("incident_id", *[F.col(c).alias("_o_" + c) for c in STATE_COLUMNS], F.lit(True).alias("_old"))
    new = final.select("incident_id", *STATE_COLUMNS, F.lit(True).alias("_new"))
    both = new.join(old, "incident_id", "left")
    diffs = [
        F.sum(F.when(F.col("_old") & ~F.col(c).eqNullSafe(F.col("_o_" + c)), 1).otherwise(0)).alias(c)
        for c in STATE_COLUMNS
    ]
    added = F.sum(F.when(F.col("_old").isNull(), 1).otherwise(0)).alias("_added")
    totals = both.agg(*diffs, added)
    long = totals.unpivot("_added", STATE_COLUMNS, "column_name", "changed")
    return long.select("column_name", F.col("changed").cast("bigint"), F.col("_added").cast("bigint").alias("added"))


# Zone reports ---------------------------------------------------------------


def zone_pairs(final: DataFrame, zones: DataFrame, columns: list[str]) -> DataFrame:
    """(columns..., zone_name) for every incident strictly inside a zone."""
    return spatial.join_within(final.select(*columns, "location"), zones).drop("location")


def zone_incident_counts(final: DataFrame, zones: DataFrame) -> DataFrame:
    pairs = zone_pairs(final, zones, ["incident_id", "incident_datetime"])
    counts = pairs.groupBy("zone_name").agg(
        F.count("*").alias("incidents"), F.count("incident_datetime").alias("with_time")
    )
    return zones.select("zone_name").join(counts, "zone_name", "left").select(
        "zone_name",
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        F.coalesce("with_time", F.lit(0)).cast("bigint").alias("with_time"),
    )


def zone_daily_counts(final: DataFrame, zones: DataFrame) -> DataFrame:
    pairs = zone_pairs(final.where(F.col("incident_datetime").isNotNull()), zones, ["incident_id", "incident_datetime"])
    return pairs.groupBy("zone_name", F.to_date("incident_datetime").alias("day")).agg(F.count("*").alias("incidents"))


def zone_type_counts(final: DataFrame, zones: DataFrame) -> DataFrame:
    pairs = zone_pairs(final, zones, ["incident_id", "incident_type_primary"])
    return pairs.groupBy("zone_name", "incident_type_primary").agg(F.count("*").alias("incidents"))


def latest_per_zone(final: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    pairs = zone_pairs(final, zones, ["incident_id", "incident_datetime"])
    return top_per_group(pairs, ["zone_name"], newest_first(), k).select("zone_name", "incident_id", "incident_datetime")


def latest_matches(state: DataFrame, zones: DataFrame, k: int = 25) -> DataFrame:
    """The k (incident, zone) pairs with the newest incident_datetime, NULL newest."""
    cols = ["incident_id", "incident_datetime", "case_number", "incident_description", "address_1"]
    pairs = zone_pairs(state, zones, cols)
    top = pairs.orderBy(*newest_first(), "zone_name").limit(k)
    return top.select("incident_id", "zone_name", "incident_datetime", "case_number", "incident_description", "address_1")


def unzoned_incidents(final: DataFrame, zones: DataFrame) -> DataFrame:
    located = spatial.with_zones(final.select("incident_id", "location"), zones)
    return located.where(F.size("zones_in") == 0).select(
        "incident_id", F.when(F.col("location").isNull(), "no_location").otherwise("outside").alias("reason")
    )


def zone_overlap_counts(final: DataFrame, zones: DataFrame) -> DataFrame:
    """Incidents inside both zones of each unordered pair of distinct zones.

    Pairs are formed from each incident's own (short) list of containing zones.
    """
    located = spatial.with_zones(final.select("incident_id", "location"), zones).where(F.size("zones_in") >= 2)
    pairs = located.select(
        F.explode(
            F.flatten(
                F.transform(
                    "zones_in",
                    lambda a, i: F.transform(
                        F.slice("zones_in", i + 2, F.size("zones_in")), lambda b: F.struct(a.alias("zone_a"), b.alias("zone_b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.zone_a").alias("zone_a"), F.col("p.zone_b").alias("zone_b")).agg(
        F.count("*").alias("incidents")
    )


def approx_zone_distinct(typed: DataFrame, zones: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Approximate distinct incidents per zone over typed feed rows; the sketch is near exact for small zones.

    Polls repeat most incidents at the same place, and the sketch ignores
    repeats, so they go before the places are compared with the zones.
    """
    pairs = spatial.join_within(typed.select("incident_id", "location").distinct(), zones)
    return pairs.groupBy("zone_name").agg(F.hll_sketch_estimate(F.hll_sketch_agg("incident_id", lg_buckets)).cast("double").alias("estimate"))


def zone_version_diff(final: DataFrame, replaced: DataFrame) -> DataFrame:
    """Incidents strictly inside exactly one of the old and new shapes of a redrawn zone."""

    def shapes(prefix):
        return replaced.select(
            "zone_name",
            F.col(prefix + "rings").alias("rings"),
            *[F.col(prefix + c).alias(c) for c in ["xmin", "xmax", "ymin", "ymax"]],
        )

    pts = final.select("incident_id", "location")
    old = spatial.with_zones(pts, shapes("old_")).withColumnRenamed("zones_in", "_old")
    both = spatial.with_zones(old, shapes("new_")).withColumnRenamed("zones_in", "_new")
    diff = both.select(
        "incident_id",
        F.explode(F.array_union(F.array_except("_old", "_new"), F.array_except("_new", "_old"))).alias("zone_name"),
        "_old",
        "_new",
    )
    return diff.select(
        "zone_name",
        "incident_id",
        F.array_contains("_old", F.col("zone_name")).alias("in_old"),
        F.array_contains("_new", F.col("zone_name")).alias("in_new"),
    )


def zone_moves(typed: DataFrame, zones: DataFrame) -> DataFrame:
    """Incidents whose containing zones differ between their first and last landed row."""
    order = F.struct("_landed_at", "poll_id", "row_no")
    ends = typed.groupBy("incident_id").agg(
        F.min_by("location", order).alias("_first"), F.max_by("location", order).alias("_last")
    )
    first = spatial.with_zones(ends, zones, "_first").withColumnRenamed("zones_in", "zones_before")
    both = spatial.with_zones(first, zones, "_last").withColumnRenamed("zones_in", "zones_after")
    return both.where(F.col("zones_before") != F.col("zones_after")).select("incident_id", "zones_before", "zones_after")


def typed_valid_rows(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Every row of every valid poll typed as stored incidents (no window), with landing time."""
    feed = read_feed(polls, rows)
    feed = feed.join(validation.valid_polls(polls, rows).select("poll_id"), "poll_id", "left_semi")
    return conform.to_incidents(feed).withColumn("_landed_at", F.col("loaded_at"))
