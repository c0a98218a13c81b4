"""What a long row of scheduled alerting runs offers and records, worked out at once.

Runs build on each other: each continues from the incidents and the ledger the
last one left.  But what happens to an incident depends only on its own
versions, its own receipts and the sequence of polls.  Between two loads of an
incident its state stands still, so each version covers an interval of polls,
and the runs within it are counted instead of carried out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fencewatch.operators import alerts, spatial
from fencewatch.sources.tables import run_folder, write_version


def first_at_or_after(times: DataFrame, marks: DataFrame) -> DataFrame:
    """(key, position): for each time, the first mark at or after it; the number of marks plus one if there is none.

    ``times`` has key and at, ``marks`` has at and position, numbered from 1 in
    order of time.  The search runs day by day, so that no task sees all times.
    """
    both = times.select("at", "key", F.lit(None).cast("long").alias("position")).unionByName(
        marks.select("at", F.lit(None).cast("long").alias("key"), F.col("position").cast("long"))
    ).withColumn("day", F.to_date("at"))
    onward = Window.partitionBy("day").orderBy("at", F.col("position").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    that_day = both.withColumn("found", F.first("position", ignorenulls=True).over(onward)).where("key IS NOT NULL")
    # One row per calendar day.
    passed = F.max("last").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    days = both.groupBy("day").agg(F.max("position").alias("last")).select("day", F.coalesce(passed, F.lit(0)).alias("passed"))
    return that_day.join(days, "day").select("key", F.coalesce("found", F.col("passed") + 1).alias("position"))


def scheduled_offers(
    polls: DataFrame, loads: DataFrame, zones: DataFrame, short_links: DataFrame, receipts: DataFrame, prefix: str
) -> DataFrame:
    """(incident_id, first_poll_id, offers, sent_at, length_tweet) after a run for every poll, from an empty start.

    ``loads`` has the typed rows that the runs of valid polls merge.  Before
    its run, each poll records the pending incidents delivered by its
    landed_at; then a poll with rows to merge offers all pending incidents.
    Incidents that no run offered have no row.
    """
    spark = polls.sparkSession
    columns = [*alerts.PENDING_COLUMNS, "location", "poll_id"]
    loads = write_version(loads.select(*columns).dropDuplicates(["incident_id", "poll_id"]), run_folder(spark, "run_loads"))

    # One narrow row per request, numbered in landing order.
    landing = Window.orderBy("landed_at", "poll_id")
    sending = loads.select("poll_id", F.lit(1).alias("sends")).distinct()
    before = F.sum("sends").over(landing.rowsBetween(Window.unboundedPreceding, -1))
    runs = polls.select("poll_id", "landed_at").join(sending, "poll_id", "left").select(
        "poll_id", "landed_at", F.row_number().over(landing).cast("long").alias("position"), F.coalesce(before, F.lit(0)).alias("sent_before"), "sends"
    )
    runs = write_version(runs, run_folder(spark, "run_order"))
    last, all_sends = runs.agg(F.count("*"), F.coalesce(F.sum("sends"), F.lit(0))).first()

    # A version holds from its own run to before the next one that loads the incident.
    by_run = Window.partitionBy("incident_id").orderBy("position")
    versions = spatial.with_zones(loads, zones).join(runs.drop("landed_at", "sends"), "poll_id").select(
        *columns,
        "position",
        "sent_before",
        F.lead("position", 1, last + 1).over(by_run).alias("next_position"),
        F.lead("sent_before", 1, all_sends).over(by_run).alias("sent_before_next"),
        (F.size("zones_in") > 0).alias("pending"),
    )
    delivered = receipts.where("receipt_id IS NOT NULL").groupBy(F.col("incident_id").alias("key")).agg(F.min("attempted_at").alias("at"))
    delivered = first_at_or_after(delivered, runs.select(F.col("landed_at").alias("at"), "position"))
    delivered = delivered.select(F.col("key").alias("incident_id"), F.col("position").alias("delivered"))

    # Recording looks at the state that the run before left.
    record = F.greatest(F.col("position") + 1, F.col("delivered"))
    recorded = F.when(record <= F.least(F.col("next_position"), F.lit(last)), record)
    offered = (
        versions.where("pending")
        .join(delivered, "incident_id", "left")
        .withColumn("recorded", F.when(F.col("delivered").isNotNull(), recorded))
        .withColumn("sent_position", F.min("recorded").over(Window.partitionBy("incident_id")))
        .where("sent_position IS NULL OR position < sent_position")
    )
    at_record = runs.select(F.col("position").alias("sent_position"), F.col("sent_before").alias("sent_before_record"), F.col("landed_at").alias("sent_at"))
    offered = write_version(offered.join(at_record, "sent_position", "left"), run_folder(spark, "run_offers"))
    until = F.least("sent_before_next", "sent_before_record")
    totals = offered.groupBy("incident_id").agg(
        F.min_by("poll_id", "position").alias("first_poll_id"),
        F.sum(until - F.col("sent_before")).alias("offers"),
        F.max("sent_at").alias("sent_at"),
    )
    announced = offered.where("recorded = sent_position").select(*alerts.PENDING_COLUMNS)
    lengths = alerts.render_messages(announced, short_links, prefix).select("incident_id", "length_tweet")
    return totals.join(lengths, "incident_id", "left")
