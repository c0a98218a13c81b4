"""Scheduled runs: load zones, stage and merge a poll, replay, backfill, alert.

Each job takes the Spark session and the folder holding the input tables
(``feed_polls``, ``feed_rows``, ``boundary_files``, ``incident_state``,
``sent_ledger``, ``short_links``, ``delivery_receipts``) plus its parameters,
writes the tables it owns under the session's shared work folder (see
:func:`fencewatch.sources.tables.work_root`) and returns its result.
Written tables are read back, so a result never recomputes its inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.functions import parsing as P
from fencewatch.operators import alerts, conform, history, merge, spatial, validation, zones as Z
from fencewatch.schemas import INCIDENT_COLUMNS, LEDGER_COLUMNS
from fencewatch.sources.feed import read_feed
from fencewatch.sources.tables import Tables, run_folder, work_root, write_version

# The map-link prefix the short_links replies of the bundled data were made with.
DATA_MAP_PREFIX = "https://maps.example.com/search/?api=1&query="


def zones_table(spark: SparkSession, root: str, save: bool = False) -> DataFrame:
    """The zones table built from the uploaded boundary files.

    With ``save`` it replaces the stored zones table; otherwise it is
    checkpointed, so the several small steps of a spatial join (cell size,
    size check, index) read it instead of parsing the GeoJSON again.
    """
    zones = Z.load_zones(Tables(spark, root).boundary_files)
    if save:
        return Z.save_zones(zones, f"{work_root(spark)}/zones")
    return zones.checkpoint(eager=True)


def last_valid_poll(spark: SparkSession, root: str, at_once: int = 4) -> int:
    """The valid poll landed last (landing order: landed_at, then poll_id).

    Polls are checked from the newest backwards, a few at first and four times
    as many each further time, so the rows of older polls are rarely read.
    """
    t = Tables(spark, root)
    answered = t.feed_polls.where(F.col("status_code") == 200)
    newest = (F.col("landed_at").desc(), F.col("poll_id").desc())
    while True:
        ids = [r["poll_id"] for r in answered.orderBy(*newest).limit(at_once).select("poll_id").collect()]
        some = F.col("poll_id").isin(ids)
        row = validation.valid_polls(answered.where(some), t.feed_rows.where(some)).orderBy(*newest).select("poll_id").first()
        if row is not None:
            return int(row[0])
        if len(ids) < at_once:
            raise ValueError("no valid poll has landed")
        at_once *= 4


def load_zones(spark: SparkSession, root: str) -> DataFrame:
    """Write the zones table from the boundary files, replacing the previous one."""
    return zones_table(spark, root, save=True)


def to_staging(spark: SparkSession, root: str, poll_id: int | None = None) -> DataFrame:
    """Validate one poll, then overwrite staging with all its rows typed for staging."""
    t = Tables(spark, root)
    poll_id = poll_id if poll_id is not None else last_valid_poll(spark, root)
    polls, rows = t.feed_polls, t.feed_rows
    validation.assert_valid(polls, rows, poll_id)
    feed = read_feed(polls.where(F.col("poll_id") == poll_id), rows.where(F.col("poll_id") == poll_id))
    staged = conform.to_staging(feed.dropDuplicates(["poll_id", "row_no"]))
    return write_version(staged, f"{work_root(spark)}/staging")


def upsert_incidents(spark: SparkSession, root: str, poll_id: int | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Merge all rows of one valid poll into the stored incidents; the last load wins.

    The clock defaults to the poll's landed_at.  The result is a new table
    version; the stored state being read is never overwritten.
    """
    t = Tables(spark, root)
    polls, rows = t.feed_polls, t.feed_rows
    poll_id = poll_id if poll_id is not None else last_valid_poll(spark, root)
    validation.assert_valid(polls, rows, poll_id)
    one = polls.where(F.col("poll_id") == poll_id)
    if now is None:
        now = one.select("landed_at").first()[0]
    feed = read_feed(one, rows.where(F.col("poll_id") == poll_id)).dropDuplicates(["poll_id", "row_no"])
    batch = write_version(conform.to_incidents(feed).drop("poll_id", "row_no"), run_folder(spark, "batch"))
    merge.check_keys(batch)
    merged = merge.upsert(t.incident_state, batch, now)
    return write_version(merged, run_folder(spark, "incidents", f"upsert-{poll_id}"))


def replay_state(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild the current state from the stored state and every landed poll; write it."""
    t = Tables(spark, root)
    final = merge.replay_state(t.incident_state, t.feed_polls, t.feed_rows, as_of)
    return write_version(final.select(*INCIDENT_COLUMNS), f"{work_root(spark)}/final_incidents")


def final_state(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The final state (replay of every landed poll), computed without writing.

    ``columns`` limits it to incident_id and the stored columns a report
    reads, so the scans of the stored state and the feed read only those.
    """
    t = Tables(spark, root)
    return merge.replay_state(t.incident_state, t.feed_polls, t.feed_rows, columns=columns)


def incident_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of every incident, from the stored state through all landed polls, with the time it held."""
    t = Tables(spark, root)
    loads = merge.window_rows(t.feed_polls, t.feed_rows)
    return write_version(history.incident_history(t.incident_state, loads), f"{work_root(spark)}/incident_history")


def backfill_load(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2024, 3, 1),
    end: dt.date = dt.date(2024, 3, 12),
    now: dt.datetime = dt.datetime(2024, 3, 13),
) -> DataFrame:
    """Load a fixed updated_at date range into the stored state; send nothing.

    Staging is overwritten with the selected rows; the merged state is written
    as a new version; no outbox or ledger rows are written.
    """
    t = Tables(spark, root)
    picked = write_version(merge.backfill_rows(t.feed_polls, t.feed_rows, start, end), run_folder(spark, "batch"))
    write_version(conform.to_staging(picked), f"{work_root(spark)}/staging")
    merged = merge.upsert(t.incident_state, conform.to_incidents(picked).drop("poll_id", "row_no"), now)
    return write_version(merged, run_folder(spark, "incidents", f"backfill-{start}-{end}"))


def alert_cycle(
    spark: SparkSession,
    root: str,
    poll_id: int | None = None,
    prefix: str = DATA_MAP_PREFIX,
    run: str | None = None,
    now: dt.datetime | None = None,
    state: DataFrame | None = None,
    ledger: DataFrame | None = None,
    incidents_path: str | None = None,
    outbox_path: str | None = None,
) -> DataFrame:
    """One alerting run for one landed poll.

    1. Validate the poll; an invalid poll fails before any write.
    2. Batch: the poll's rows whose updated_at day lies from 14 days before
       to 2 days after its request day; overwrite staging with them.
    3. Upsert the batch into the stored state with loaded_at = landed_at and
       write the new incidents version.
    4. Pending: incidents of the new state inside a zone and not in the
       ledger; render one message each and write the outbox to this run's
       folder.  An empty batch sends nothing, even with a backlog.

    The clock ``now`` defaults to landed_at, ``state`` and ``ledger`` to the
    input tables, and the paths to new folders of this run;
    :mod:`fencewatch.plans.schedule` passes them so that runs build on each
    other.
    """
    t = Tables(spark, root)
    polls, rows = t.feed_polls, t.feed_rows
    poll_id = poll_id if poll_id is not None else last_valid_poll(spark, root)
    validation.assert_valid(polls, rows, poll_id)
    run = run or f"poll-{poll_id}"
    one = polls.where(F.col("poll_id") == poll_id)
    feed = read_feed(one, rows.where(F.col("poll_id") == poll_id)).dropDuplicates(["poll_id", "row_no"])
    batch = feed.where(conform.in_poll_window(P.parse_time(F.col("updated_at")), F.col("requested_at")))
    write_version(conform.to_staging(batch), f"{work_root(spark)}/staging")
    typed = write_version(conform.to_incidents(batch).drop("poll_id", "row_no"), run_folder(spark, "batch"))
    merge.check_keys(typed)
    now = now or one.select("landed_at").first()[0]
    merged = merge.upsert(t.incident_state if state is None else state, typed, now)
    stored = write_version(merged, incidents_path or run_folder(spark, "incidents", run))
    pending = alerts.pending(stored, zones_table(spark, root), t.sent_ledger if ledger is None else ledger)
    out = alerts.outbox(alerts.render_messages(pending, t.short_links, prefix))
    if typed.isEmpty():
        out = out.where(F.lit(False))
    return alerts.write_outbox(out, outbox_path or run_folder(spark, "outbox", run))


def cycle_summary(spark: SparkSession, root: str, prefix: str = DATA_MAP_PREFIX) -> DataFrame:
    """What an alerting run of each landed poll would report, each against the stored state.

    Per poll: valid, extracted (batch rows with a readable updated_at in the
    window), pending (messages the run emits; 0 when invalid or the batch is
    empty), delivered (of those, incidents with a receipt id) and failed.

    Rather than running every cycle, it counts the stored state's pending
    incidents once and corrects the count per poll by the ids its batch
    replaces: pending(P) = base - replaced pending + pending batch rows.
    """
    t = Tables(spark, root)
    polls, rows = t.feed_polls, t.feed_rows
    zones = zones_table(spark, root)
    ledger_ids = t.sent_ledger.select("incident_id")
    delivered_ids = t.delivery_receipts.where(F.col("receipt_id").isNotNull()).select("incident_id").distinct()

    def flags(df: DataFrame) -> DataFrame:
        """Add _pend (inside a zone and not sent) and _deliv (pending with a receipt)."""
        located = spatial.with_zones(df, zones)
        sent = ledger_ids.withColumn("_sent", F.lit(True))
        got = delivered_ids.withColumn("_got", F.lit(True))
        marked = located.join(sent, "incident_id", "left").join(got, "incident_id", "left")
        pend = (F.size("zones_in") > 0) & F.col("_sent").isNull()
        return marked.select(
            *df.columns, pend.cast("int").alias("_pend"), (pend & F.col("_got").isNotNull()).cast("int").alias("_deliv")
        )

    stored = write_version(flags(t.incident_state.select("incident_id", "location")), run_folder(spark, "pending_flags"))
    # Two numbers for the whole stored state.
    base_pend, base_deliv = stored.agg(
        F.coalesce(F.sum("_pend"), F.lit(0)), F.coalesce(F.sum("_deliv"), F.lit(0))
    ).first()

    feed = read_feed(polls, rows).dropDuplicates(["poll_id", "row_no"])
    batch = feed.where(conform.in_poll_window(P.parse_time(F.col("updated_at")), F.col("requested_at")))
    typed = conform.to_incidents(batch).select("poll_id", "incident_id", "location")
    new = flags(typed).join(
        stored.select("incident_id", F.col("_pend").alias("_old_pend"), F.col("_deliv").alias("_old_deliv")),
        "incident_id",
        "left",
    )
    per_poll = new.groupBy("poll_id").agg(
        F.count("*").alias("extracted"),
        (F.sum("_pend") - F.sum(F.coalesce("_old_pend", F.lit(0)))).alias("d_pend"),
        (F.sum("_deliv") - F.sum(F.coalesce("_old_deliv", F.lit(0)))).alias("d_deliv"),
    )
    report = validation.validate_polls(polls, rows).select("poll_id", "valid")
    out = report.join(per_poll, "poll_id", "left")
    live = F.col("valid") & (F.coalesce("extracted", F.lit(0)) > 0)
    pending = F.when(live, F.lit(base_pend) + F.col("d_pend")).otherwise(0)
    delivered = F.when(live, F.lit(base_deliv) + F.col("d_deliv")).otherwise(0)
    return out.select(
        "poll_id",
        "valid",
        F.coalesce("extracted", F.lit(0)).cast("bigint").alias("extracted"),
        F.coalesce(pending, F.lit(0)).cast("bigint").alias("pending"),
        F.coalesce(delivered, F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce(pending - delivered, F.lit(0)).cast("bigint").alias("failed"),
    )


def write_outbox(spark: SparkSession, root: str, prefix: str = DATA_MAP_PREFIX, run: str = "current") -> DataFrame:
    """Render the stored state's pending incidents into this run's outbox folder."""
    t = Tables(spark, root)
    rendered = alerts.render_messages(alerts.pending(t.incident_state, zones_table(spark, root), t.sent_ledger), t.short_links, prefix)
    return alerts.write_outbox(alerts.outbox(rendered), run_folder(spark, "outbox", run))


def record_sent(
    spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2024, 1, 2), prefix: str = DATA_MAP_PREFIX
) -> DataFrame:
    """Append ledger rows for pending incidents whose delivery returned a receipt id; returns the new rows.

    The result is a new version of the ledger table, stored rows included; the
    ledger being read is never overwritten.
    """
    t = Tables(spark, root)
    rendered = alerts.render_messages(alerts.pending(t.incident_state, zones_table(spark, root), t.sent_ledger), t.short_links, prefix)
    new = alerts.record_sent(alerts.outbox(rendered), t.delivery_receipts, t.sent_ledger, now)
    new = write_version(new, run_folder(spark, "ledger_rows"))
    write_version(t.sent_ledger.select(*LEDGER_COLUMNS).unionByName(new), f"{work_root(spark)}/sent_ledger")
    return new


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write every landed row breaking a load rule, with the reason, to a side table."""
    t = Tables(spark, root)
    return write_version(validation.quarantine_rows(t.feed_polls, t.feed_rows), f"{work_root(spark)}/quarantine")


__all__ = [
    "alert_cycle",
    "backfill_load",
    "cycle_summary",
    "final_state",
    "incident_history",
    "load_zones",
    "quarantine_rows",
    "record_sent",
    "replay_state",
    "to_staging",
    "upsert_incidents",
    "write_outbox",
]
