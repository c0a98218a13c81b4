"""What the landed polls say about incidents over time: past versions, and incidents gone from the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fencewatch.functions import parsing as P
from fencewatch.operators import merge, validation
from fencewatch.schemas import INCIDENT_COLUMNS
from fencewatch.sources.feed import read_feed

VALUES = [c for c in INCIDENT_COLUMNS if c not in ("incident_id", "loaded_at")]

# Days before and after a request in which it covers updates, the request day not counted.
WINDOW_BACK, WINDOW_AHEAD = 14, 2


def incident_history(state: DataFrame, loads: DataFrame) -> DataFrame:
    """Every version of every incident with the time it held.

    ``state`` has the stored incidents, ``loads`` the typed rows of applied
    polls with their load order (see :func:`merge.window_rows`).  A stored row
    is version 1.  A load adds a version when any column but loaded_at differs
    from the version before, NULL being equal to NULL; a value that returns
    after a change counts as one.  valid_to is NULL for the current version.
    An incident has at most one row per poll, so no group grows with the feed's size.
    """
    rows = state.select(*INCIDENT_COLUMNS, merge.stored_order().alias("_order")).unionByName(
        loads.select(*INCIDENT_COLUMNS, "_order")
    )
    in_order = Window.partitionBy("incident_id").orderBy("_order")
    value = F.struct(*VALUES)
    changed = F.lag("_order").over(in_order).isNull() | ~value.eqNullSafe(F.lag(value).over(in_order))
    versions = rows.withColumn("_changed", changed).where("_changed")
    return versions.select(
        "incident_id",
        F.row_number().over(in_order).cast("int").alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
        *VALUES,
    )


def withdrawn_incidents(final: DataFrame, polls: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Incidents of the final state that a later poll should have returned but did not.

    A valid poll with rows should hold an incident when it was requested after
    the incident's last load and its window covers the incident's updated_at
    day.  Only feeds that ever returned the incident are considered, or all
    feeds when none did.  missing_since is the earliest such request.

    Days are taken in spans as long as the window, so an incident meets only
    the polls of two spans.
    """
    held = read_feed(polls, rows).select("poll_id", "feed_id", P.parse_key(F.col("incident_id")).alias("incident_id"))
    held = held.where("incident_id IS NOT NULL").distinct()
    full = polls.join(validation.valid_polls(polls, rows).select("poll_id"), "poll_id", "left_semi").join(
        rows.select("poll_id").distinct(), "poll_id", "left_semi"
    )
    span = WINDOW_BACK + WINDOW_AHEAD + 1

    def span_of(day):
        return F.floor(F.unix_date(day) / span)

    asked = full.select("poll_id", "feed_id", "requested_at", span_of(F.to_date("requested_at")).alias("span"))
    day = F.to_date("updated_at")
    first, last = F.date_sub(day, WINDOW_AHEAD), F.date_add(day, WINDOW_BACK)
    known = (
        final.where("updated_at IS NOT NULL")
        .select("incident_id", "updated_at", "loaded_at", first.alias("first"), last.alias("last"))
        .where(F.to_date("loaded_at") <= F.col("last"))
        .withColumn("span", F.explode(F.array_distinct(F.array(span_of(F.col("first")), span_of(F.col("last"))))))
    )
    due = (F.col("requested_at") > F.col("loaded_at")) & F.to_date("requested_at").between(F.col("first"), F.col("last"))
    feeds = held.select("incident_id", "feed_id").distinct()
    ours = known.join(feeds, "incident_id").join(asked, ["feed_id", "span"]).where(due)
    missed = ours.join(held.select("poll_id", "incident_id"), ["poll_id", "incident_id"], "left_anti")
    # Every due poll misses an incident that no feed ever returned, so the first poll of each day will do,
    # except on the day of its last load, where that poll may have come before.
    never = known.join(feeds.select("incident_id").distinct(), "incident_id", "left_anti")
    firsts = asked.groupBy("span", F.to_date("requested_at").alias("day")).agg(F.min("requested_at").alias("requested_at"))
    later = never.join(firsts, "span").where(due & (F.col("day") > F.to_date("loaded_at")))
    that_day = asked.select("requested_at", F.to_date("requested_at").alias("load_day"))
    same_day = never.withColumn("load_day", F.to_date("loaded_at")).join(that_day, "load_day").where(due)
    columns = ["incident_id", "updated_at", "requested_at"]
    gone = (
        missed.select(*columns)
        .unionByName(later.select(*columns))
        .unionByName(same_day.select(*columns))
        .groupBy("incident_id")
        .agg(F.first("updated_at").alias("updated_at"), F.min("requested_at").alias("missing_since"))
    )
    sent = ledger.select("incident_id", F.lit(True).alias("announced")).distinct()
    return gone.join(sent, "incident_id", "left").withColumn("announced", F.coalesce("announced", F.lit(False)))


def clearance_times(versions: DataFrame, until: dt.datetime) -> DataFrame:
    """The share of incidents still uncleared by age in days, per parent incident type.

    ``versions`` comes from :func:`incident_history`.  An incident is watched from
    its first version, if that is uncleared, to its first cleared one, or to
    ``until`` while it stays open.  still_open multiplies the shares that were
    not cleared on each day among those then watched (Kaplan and Meier's
    estimate), so incidents that are still open don't distort it.  Only days
    on which incidents were cleared have a row; later reopening changes nothing.
    """
    kind = F.lower(F.regexp_replace("clearance_type", r"(?U)^\s+|\s+$", ""))
    cleared = F.coalesce(~kind.isin("", "open", "inactive"), F.lit(False))
    first = F.min_by(F.struct("created_at", "valid_from", "parent_incident_type", cleared.alias("cleared")), "version")
    seen = versions.groupBy("incident_id").agg(first.alias("v"), F.min(F.when(cleared, F.col("valid_from"))).alias("cleared_at"))
    watched = seen.where("NOT v.cleared AND v.created_at IS NOT NULL")

    def age(at):
        return F.floor(F.timestamp_diff("MICROSECOND", F.col("v.created_at"), at) / 86_400_000_000)

    spans = watched.select(
        "v.parent_incident_type",
        age(F.col("v.valid_from")).alias("start"),
        age(F.coalesce("cleared_at", P.ntz(until))).alias("end"),
        F.col("cleared_at").isNotNull().cast("long").alias("cleared"),
    ).where("start < end")
    # Each incident is at risk from the day after its start to its end: one step up and one down.
    steps = F.array(
        F.struct((F.col("start") + 1).alias("day"), F.lit(1).alias("step"), F.lit(0).cast("long").alias("cleared")),
        F.struct(F.col("end").alias("day"), F.lit(0).alias("step"), F.col("cleared")),
        F.struct((F.col("end") + 1).alias("day"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("cleared")),
    )
    daily = spans.select("parent_incident_type", F.explode(steps).alias("s")).groupBy("parent_incident_type", "s.day").agg(
        F.sum("s.step").alias("step"), F.sum("s.cleared").alias("cleared")
    )
    by_day = Window.partitionBy("parent_incident_type").orderBy("day")
    risk = daily.withColumn("at_risk", F.sum("step").over(by_day)).where("cleared > 0")
    return risk.select(
        "parent_incident_type",
        F.col("day").cast("int").alias("day"),
        "at_risk",
        "cleared",
        F.product(1 - F.col("cleared") / F.col("at_risk")).over(by_day).alias("still_open"),
    )
