"""Streaming runs over landed polls.

A landed poll is a set of rows in one or more row files, and an entry in a small
manifest that names those files.  Each job reads the manifests with Structured
Streaming, oldest first, and handles each micro-batch with ``foreachBatch``,
which reads the rows of all its polls in parallel.  Outputs are written per
batch id (see :mod:`fencewatch.streaming.folders`), so with the checkpoint a
stopped and restarted run resumes after the last finished batch and a replayed
batch overwrites only its own files.  State that must outlive a batch (the
current incidents, the ledger, the incidents already counted, the watermark) is
kept in those batch folders in the shared work area, never in driver memory.

Polls take effect one after the other, in landing order (landed_at, then
poll_id).  What one poll leaves to the next is decided by that order and not by
the micro-batch it came in: an incident belongs to the first poll that can
announce or count it.  A micro-batch may therefore hold one poll or thousands,
with the same results, and a long backlog takes few micro-batches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fencewatch.functions import parsing as P
from fencewatch.operators import alerts, conform, merge, spatial, validation
from fencewatch.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA
from fencewatch.sources.feed import manifest_rows, read_feed, stream_manifests
from fencewatch.sources.tables import write_version
from fencewatch.streaming.folders import COMPACT_EVERY, EarlierBatches, batch_path, finished_batches, read_batches, write_batch

# Manifest files that one micro-batch takes where it keeps nothing for later ones.
MANIFESTS_AT_ONCE = 200

ADAPTIVE = "spark.sql.adaptive.streaming.stateless.enabled"

# The order in which polls take effect.
LANDING_ORDER = ("loaded_at", "poll_id")


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process every landed manifest not yet handled, then stop."""
    conf = stream.sparkSession.conf
    before = conf.get(ADAPTIVE)
    conf.set(ADAPTIVE, "true")
    try:
        query = (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(ADAPTIVE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def valid_loads(manifests: DataFrame, polls: DataFrame) -> DataFrame:
    """Rows of the landed polls that are valid, typed as stored incidents, with their poll's requested_at.

    Copies of one row stay; they are equal, so picking one row per incident and poll leaves one.
    """
    rows = manifest_rows(manifests)
    landed = polls.join(F.broadcast(manifests.select("poll_id")), "poll_id", "left_semi")
    valid = validation.valid_polls(landed, rows).select("poll_id", "requested_at")
    return conform.to_incidents(read_feed(landed, rows)).join(F.broadcast(valid), "poll_id")


def first_loads(loads: DataFrame, *keys: str) -> DataFrame:
    """For each value of ``keys`` the row that landed first."""
    others = [c for c in loads.columns if c not in keys]
    first = F.min_by(F.struct(*others), F.struct(*LANDING_ORDER))
    return loads.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")


# Alert stream ----------------------------------------------------------------------

OUTBOX_STREAM_SCHEMA = T.StructType(
    [f for f in LEDGER_SCHEMA.fields if f.name in LEDGER_COLUMNS[:-2]]
    + [
        T.StructField("length_tweet", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("announced_at", T.TimestampNTZType()),
    ]
)


# A typed row of a valid poll.
LOAD_SCHEMA = T.StructType([T.StructField("poll_id", T.LongType()), *INCIDENT_SCHEMA.fields])


def run_alert_stream(
    spark: SparkSession,
    landing: str,
    polls: DataFrame,
    state: DataFrame,
    ledger: DataFrame,
    zones: DataFrame,
    short_links: DataFrame,
    work: str,
    prefix: str = alerts.MAP_PREFIX,
    compact_every: int = COMPACT_EVERY,
    manifests_at_once: int = 1,
) -> DataFrame:
    """Run the alerting cycle over every landed poll, the ledger acting as memory.

    For each poll in landing order: an invalid poll is skipped; otherwise its
    in-window rows are upserted into the current state (loaded_at = landed_at)
    and every pending incident gets a message, counted as delivered, so it
    enters the ledger before the next poll.  An empty batch sends nothing.

    Every pending incident is announced by each non-empty cycle, so after the
    first one only rows of later polls can be pending, each in the first poll
    that places its incident in a zone: micro-batches touch only their own rows
    and earlier announcements, never the whole state.  The state itself is kept
    as the stored table plus the typed rows of each batch (read with
    :func:`current_incidents`).  Each batch's announcements go to one
    ``announced`` folder that is both its outbox and its addition to the ledger
    (sent_at = landed_at); every ``compact_every`` batches those folders are
    compacted, so a batch reads a bounded number of them however long the
    stream runs.

    Returns every announcement: the outbox fields plus poll_id and
    announced_at.
    """
    announced_dir = f"{work}/announced"
    index = spatial.prepare(zones)
    links = write_version(alerts.best_links(short_links), f"{work}/start={uuid.uuid4().hex}/links")
    announced = EarlierBatches(announced_dir, OUTBOX_STREAM_SCHEMA, compact_every)
    started = False

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        spark = batch.sparkSession
        valid = valid_loads(batch, polls)
        in_window = valid.where(conform.in_poll_window(F.col("updated_at"), F.col("requested_at")))
        loads = write_version(in_window.select(*LOAD_SCHEMA.names), batch_path(f"{work}/loads", batch_id))
        candidates = loads
        started = started or bool(finished_batches(spark, announced_dir, batch_id))
        if not started:
            first = loads.orderBy(*LANDING_ORDER).select(*LANDING_ORDER).first()
            if first is None:
                return
            kept = state.join(loads.where(F.col("poll_id") == first["poll_id"]).select("incident_id"), "incident_id", "left_anti")
            backlog = kept.withColumns({"poll_id": F.lit(first["poll_id"]).cast("bigint"), "loaded_at": P.ntz(first["loaded_at"])})
            candidates = loads.unionByName(backlog.select(*loads.columns))
        unsent = candidates.join(announced.before(spark, batch_id).select("incident_id"), "incident_id", "left_anti").join(
            ledger.select("incident_id"), "incident_id", "left_anti"
        )
        # Later loads that leave an incident where it was cannot be the first in a zone.
        located = spatial.with_zones(first_loads(unsent, "incident_id", "location"), index)
        due = first_loads(located.where(F.size("zones_in") > 0).drop("zones_in"), "incident_id")
        out = alerts.render_messages(due, links, prefix, resolved=True).withColumn("announced_at", F.col("loaded_at"))
        write_batch(out.select(*OUTBOX_STREAM_SCHEMA.fieldNames()), announced_dir, batch_id)
        announced.add(batch_id)
        started = True

    _run(stream_manifests(spark, landing, manifests_at_once), handle, f"{work}/checkpoint")
    return read_batches(spark, announced_dir, OUTBOX_STREAM_SCHEMA)


def current_incidents(spark: SparkSession, work: str, state: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The incidents table as the alert stream left it: stored rows with every handled poll applied.

    ``columns`` limits it to incident_id and the stored columns a report reads.
    """
    handled = [path.rsplit("/", 1)[1] for path in finished_batches(spark, f"{work}/announced")]
    if not handled:
        return state if columns is None else state.select("incident_id", *columns)
    loads = spark.read.schema(LOAD_SCHEMA).parquet(*[f"{work}/loads/{name}" for name in handled])
    return merge.merge_latest(state, loads.withColumn("_order", merge.load_order(F.col("loaded_at"), F.col("poll_id"))), columns)


def ledger_after_stream(spark: SparkSession, work: str, ledger: DataFrame) -> DataFrame:
    """The sent ledger as the alert stream left it: stored rows plus every announcement."""
    added = read_batches(spark, f"{work}/announced", OUTBOX_STREAM_SCHEMA)
    return ledger.unionByName(added.select(*LEDGER_COLUMNS[:-1], F.col("announced_at").alias("sent_at")))


# Per-poll tally ----------------------------------------------------------------------

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("distinct_ids", T.LongType()),
        T.StructField("in_window", T.LongType()),
        T.StructField("valid", T.BooleanType()),
    ]
)


def run_poll_counts(
    spark: SparkSession, landing: str, polls: DataFrame, work: str, manifests_at_once: int = MANIFESTS_AT_ONCE
) -> DataFrame:
    """Per-poll tally kept as polls land: rows, distinct ids, rows in window, validity.

    The tally of each micro-batch is written under its batch id, so a restart
    counts no poll twice.  The result has one row per poll of ``polls``;
    failed polls and polls with no landed rows count 0.
    """
    counts_dir = f"{work}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = manifest_rows(batch)
        meta = polls.select("poll_id", "requested_at")
        window = conform.in_poll_window(P.parse_time(F.col("updated_at")), F.col("requested_at"))
        tally = rows.join(meta, "poll_id").groupBy("poll_id").agg(
            F.count("*").alias("rows"),
            F.count_distinct("incident_id").alias("distinct_ids"),
            F.sum(F.when(window, 1).otherwise(0)).cast("bigint").alias("in_window"),
        )
        verdict = validation.poll_summary(polls, rows).select("poll_id", (F.size("reasons") == 0).alias("valid"))
        write_batch(tally.join(verdict, "poll_id").select(*COUNTS_SCHEMA.fieldNames()), counts_dir, batch_id)

    _run(stream_manifests(spark, landing, manifests_at_once), handle, f"{work}/checkpoint")
    seen = read_batches(spark, counts_dir, COUNTS_SCHEMA)
    return polls.select("poll_id", "status_code").join(seen, "poll_id", "left").select(
        "poll_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        F.coalesce("in_window", F.lit(0)).cast("bigint").alias("in_window"),
        F.coalesce("valid", F.col("status_code") == 200).alias("valid"),
    )


# Windowed zone counts -------------------------------------------------------------------

# A row with no incident_id holds the latest incident_datetime of its micro-batch.
FIRSTS_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("incident_datetime", T.TimestampNTZType()),
        T.StructField("location", INCIDENT_SCHEMA["location"].dataType),
        T.StructField("counted", T.BooleanType()),
    ]
)


def run_windowed_zone_counts(
    spark: SparkSession,
    landing: str,
    polls: DataFrame,
    zones: DataFrame,
    work: str,
    delay: dt.timedelta = dt.timedelta(days=30),
    compact_every: int = COMPACT_EVERY,
    manifests_at_once: int = 1,
) -> DataFrame:
    """Daily counts of newly seen incidents per zone, dropping those too late for their day.

    Each incident counts once, at its first row in the stream, with that row's
    location and incident_datetime.  The watermark is unset at first; after
    each poll it becomes the latest incident_datetime seen so far minus
    ``delay``.  A first row older than the watermark that the polls before its
    own left is dropped and never counted; a first row with no time is not
    counted either.

    Per micro-batch the job writes the incidents it saw first (with whether
    they count) and its latest time in one folder, so the seen set and the
    watermark survive restarts and a replayed batch rewrites only its own
    folder; these are compacted every ``compact_every`` batches.
    The zone join runs once over the counted first rows.
    """
    firsts_dir = f"{work}/firsts"
    earlier = EarlierBatches(firsts_dir, FIRSTS_SCHEMA, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        columns = [*LANDING_ORDER, "incident_id", "incident_datetime", "location"]
        loads = write_version(valid_loads(batch, polls).select(*columns), batch_path(f"{work}/loads", batch_id))
        seen = earlier.before(batch.sparkSession, batch_id)
        latest = seen.where("incident_id IS NULL").agg(F.max("incident_datetime")).first()[0]
        by_poll = loads.groupBy(*LANDING_ORDER).agg(F.max("incident_datetime").alias("latest"))
        # One row per poll of the batch, so one task can put them in order.
        before = Window.orderBy(*LANDING_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        seen_before = F.max("latest").over(before)
        if latest is not None:
            seen_before = F.greatest(seen_before, P.ntz(latest))
        marks = by_poll.select("poll_id", (seen_before - F.lit(delay)).alias("mark"))
        on_time = F.col("mark").isNull() | (F.col("incident_datetime") >= F.col("mark"))
        firsts = (
            first_loads(loads, "incident_id")
            .join(seen.select("incident_id"), "incident_id", "left_anti")
            .join(F.broadcast(marks), "poll_id")
            .withColumn("counted", F.col("incident_datetime").isNotNull() & on_time)
        )
        newest = loads.agg(F.max("incident_datetime").alias("incident_datetime"))
        out = firsts.select(*FIRSTS_SCHEMA.fieldNames()).unionByName(newest, allowMissingColumns=True)
        write_batch(out, firsts_dir, batch_id)
        earlier.add(batch_id)

    _run(stream_manifests(spark, landing, manifests_at_once), handle, f"{work}/checkpoint")
    firsts = read_batches(spark, firsts_dir, FIRSTS_SCHEMA).where("counted")
    pairs = spatial.join_within(firsts, zones)
    return pairs.groupBy("zone_name", F.to_date("incident_datetime").alias("day")).agg(
        F.count("*").alias("incidents")
    )


# Reports over the alert stream ------------------------------------------------------------


def zone_alert_counts(announced: DataFrame, final: DataFrame, zones: DataFrame) -> DataFrame:
    """Announcements per zone (by final-state location) and month of the announcing poll."""
    located = final.select("incident_id", "location").join(announced.select("incident_id", "announced_at"), "incident_id")
    pairs = spatial.join_within(located, zones)
    return pairs.groupBy("zone_name", F.trunc("announced_at", "month").alias("month")).agg(
        F.count("*").alias("announced")
    )


def alert_delay(announced: DataFrame, final: DataFrame) -> DataFrame:
    """Hours from creation (final state) to the landing of the poll that announced each incident."""
    joined = announced.select("incident_id", "announced_at").join(
        final.select("incident_id", "created_at"), "incident_id", "left"
    )
    return joined.select(
        "incident_id",
        "announced_at",
        P.hours_between(F.col("announced_at"), F.col("created_at")).alias("delay_hours"),
    )
