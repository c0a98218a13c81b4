"""Scheduled alerting over a stored installation: each run continues from what the last left.

A store is a shared folder holding numbered versions of the incidents table,
the sent ledger as one folder of rows per recording, and one outbox per poll.
A new store starts with empty tables.  Between two runs a sender delivers the
outbox; its receipts enter the ledger at the start of the next run:

    python -m fencewatch.plans.schedule --tables /data/incidents \\
        --store /data/alerts --poll 117 --clock "2024-03-05 06:00:00"
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.functions import parsing as P
from fencewatch.operators import alerts, merge, offers
from fencewatch.plans import runs
from fencewatch.schemas import INCIDENT_SCHEMA, LEDGER_SCHEMA
from fencewatch.sources.tables import Tables, init_tables
from fencewatch.streaming.folders import batch_path, finished_batches, write_batch


def _next(folders: list[str]) -> int:
    return int(folders[-1].rsplit("=", 1)[1]) + 1 if folders else 0


def current_incidents(spark: SparkSession, store: str) -> DataFrame:
    """The incidents table as the last finished run left it."""
    versions = finished_batches(spark, f"{store}/incidents")
    return spark.read.schema(INCIDENT_SCHEMA).parquet(versions[-1] if versions else f"{store}/start/incidents")


def current_ledger(spark: SparkSession, store: str) -> DataFrame:
    """Every ledger row recorded so far."""
    added = finished_batches(spark, f"{store}/sent_ledger")
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{store}/start/sent_ledger", *added)


def record_deliveries(spark: SparkSession, root: str, store: str, now: dt.datetime, prefix: str = runs.DATA_MAP_PREFIX) -> None:
    """Add pending incidents to the ledger that were delivered by ``now``; a repeated call adds nothing."""
    t = Tables(spark, root)
    ledger = current_ledger(spark, store)
    pending = alerts.pending(current_incidents(spark, store), runs.zones_table(spark, root), ledger)
    out = alerts.outbox(alerts.render_messages(pending, t.short_links, prefix))
    receipts = t.delivery_receipts.where(F.col("attempted_at") <= P.ntz(now))
    added = f"{store}/sent_ledger"
    write_batch(alerts.record_sent(out, receipts, ledger, now), added, _next(finished_batches(spark, added)))


def run_poll(
    spark: SparkSession, root: str, store: str, poll_id: int, now: dt.datetime, prefix: str = runs.DATA_MAP_PREFIX
) -> DataFrame:
    """Record deliveries, then merge one poll and write its outbox; returns the outbox.

    An invalid poll raises ValueError and leaves incidents and outboxes as they
    were.  A run that was cut short can be started again with the same poll.
    """
    init_tables(spark, f"{store}/start")
    record_deliveries(spark, root, store, now, prefix)
    incidents = f"{store}/incidents"
    return runs.alert_cycle(
        spark,
        root,
        poll_id,
        prefix,
        now=now,
        state=current_incidents(spark, store),
        ledger=current_ledger(spark, store),
        incidents_path=batch_path(incidents, _next(finished_batches(spark, incidents))),
        outbox_path=f"{store}/outbox/poll={poll_id}",
    )


def scheduled_runs(spark: SparkSession, root: str, prefix: str = runs.DATA_MAP_PREFIX) -> DataFrame:
    """Which incidents the runs of all landed polls would offer from an empty store, how often, and when each was sent.

    The result equals calling :func:`run_poll` for every poll in landing order
    with its landed_at as the clock, without a run for each.
    """
    t = Tables(spark, root)
    loads = merge.window_rows(t.feed_polls, t.feed_rows)
    return offers.scheduled_offers(t.feed_polls, loads, runs.zones_table(spark, root), t.short_links, t.delivery_receipts, prefix)


def main() -> None:
    args = argparse.ArgumentParser(description="Run the alerting job for one landed poll.")
    args.add_argument("--tables", required=True, help="folder of the input tables")
    args.add_argument("--store", required=True, help="shared folder of the incidents, the ledger and the outboxes")
    args.add_argument("--poll", required=True, type=int, help="poll_id of the landed poll")
    args.add_argument("--clock", required=True, type=dt.datetime.fromisoformat, help="time of this run")
    given = args.parse_args()
    spark = SparkSession.builder.appName("alerting").getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{given.store}/checkpoints")
    print(f"{run_poll(spark, given.tables, given.store, given.poll, given.clock).count()} messages in the outbox")


if __name__ == "__main__":
    main()
