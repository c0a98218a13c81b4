"""Keyed merges into the stored incident state.

The state holds one row per incident_id with no history.  A load replaces
the whole stored row of every incoming id, whatever the incoming values (the
last load wins, even with an older updated_at or NULLs), and adds new ids;
ids absent from the load keep their row, loaded_at included.

One load is merged by taking its ids out of the stored rows and adding its
own.  Read from a written table, a small load is broadcast and the stored rows
are not shuffled.

Many loads at once are merged by one aggregation over the union of the stored
rows and the incoming rows, keyed by incident_id and choosing the row with the
latest load position.  That is a single shuffle with map-side combining, so an
id carried by many loads is collapsed early rather than piling into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fencewatch.functions import parsing as P
from fencewatch.operators import conform, validation
from fencewatch.schemas import INCIDENT_COLUMNS
from fencewatch.sources.feed import read_feed

def stored_order() -> Column:
    """Load position of a stored row: before any landed poll."""
    return F.struct(P.ntz(dt.datetime(1, 1, 1)).alias("landed_at"), F.lit(-1).cast("bigint").alias("poll_id"))


def load_order(landed_at: Column, poll_id: Column) -> Column:
    """Position of a load among all loads: landing order, then poll_id."""
    return F.struct(landed_at.alias("landed_at"), poll_id.cast("bigint").alias("poll_id"))


def check_keys(batch: DataFrame) -> None:
    """Raise when the batch has a NULL incident_id or an id more than once.

    Nothing is deduplicated silently: a bad batch must fail before any write.
    """
    bad = (
        batch.groupBy("incident_id")
        .count()
        .where(F.col("incident_id").isNull() | (F.col("count") > 1))
        .limit(5)
        .collect()
    )
    if bad:
        shown = ", ".join(f"{r['incident_id']} x{r['count']}" for r in bad)
        raise ValueError(f"batch breaks the incident_id key: {shown}")


def merge_latest(state: DataFrame, loads: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The state after applying ``loads`` in their load order.

    ``loads`` has the stored columns plus ``_order`` (struct of landed_at and
    poll_id); for each id the row with the greatest order wins, and a stored
    row only survives when no load carries its id.

    With ``columns``, only incident_id and those stored columns are carried
    and returned.  The winning row is picked by a struct of the carried
    columns, which the optimizer cannot narrow afterwards, so a report that
    needs a few columns passes them here and both scans read only those.
    """
    carried = ["incident_id"] + [c for c in INCIDENT_COLUMNS[1:] if columns is None or c in columns]
    stored = state.select(*carried, stored_order().alias("_order"))
    rows = stored.unionByName(loads.select(*carried, "_order"))
    value = F.struct(*carried[1:])
    merged = rows.groupBy("incident_id").agg(F.max_by(value, F.col("_order")).alias("_v"))
    return merged.select("incident_id", *[F.col("_v." + c).alias(c) for c in carried[1:]])


def upsert(target: DataFrame, batch: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Insert new ids and replace every column of known ids; stamp loaded_at = now.

    The batch must already be key-checked (see :func:`check_keys`).  Merging
    the same batch twice with one clock equals merging it once.
    """
    stamp = P.ntz(now) if now is not None else F.localtimestamp()
    kept = target.join(batch.select("incident_id"), "incident_id", "left_anti")
    return kept.select(*INCIDENT_COLUMNS).unionByName(batch.withColumn("loaded_at", stamp).select(*INCIDENT_COLUMNS))


def window_rows(polls: DataFrame, rows: DataFrame, valid_only: bool = True) -> DataFrame:
    """Typed rows of (valid) polls inside their poll's updated_at window, with landing order.

    Copies of one row (same poll_id and row_no) carry the same load order and
    values, so the merges below pick one of them without a separate
    deduplication shuffle.
    """
    feed = read_feed(polls, rows)
    if valid_only:
        feed = feed.join(validation.valid_polls(polls, rows).select("poll_id"), "poll_id", "left_semi")
    feed = feed.where(conform.in_poll_window(P.parse_time(F.col("updated_at")), F.col("requested_at")))
    typed = conform.to_incidents(feed)
    meta = polls.select("poll_id", F.col("landed_at").alias("_landed_at"))
    return typed.join(meta, "poll_id").withColumn("_order", load_order(F.col("_landed_at"), F.col("poll_id")))


def replay_state(
    state: DataFrame,
    polls: DataFrame,
    rows: DataFrame,
    as_of: dt.datetime | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Apply every valid landed poll, in landing order, to the stored state.

    Only rows inside their poll's 17-day updated_at window count; loaded_at
    is the poll's landed_at.  With ``as_of``, only polls landed at or before
    it apply.  Each id takes the row of the last applied poll holding it,
    else keeps its stored row.  ``columns`` narrows the result as in
    :func:`merge_latest`.
    """
    if as_of is not None:
        polls = polls.where(F.col("landed_at") <= P.ntz(as_of))
    return merge_latest(state, window_rows(polls, rows), columns)


def stale_overwrites(state: DataFrame, polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Replacements during the replay where the incoming updated_at is older.

    For each id, its stored row and every applied row form a sequence in
    landing order; each step that lowers updated_at (both non-NULL) is listed
    with the poll that made it.
    """
    loads = window_rows(polls, rows).select("incident_id", "updated_at", "poll_id", "_order")
    stored = state.select("incident_id", "updated_at", F.lit(None).cast("bigint").alias("poll_id"),
                          stored_order().alias("_order"))
    seq = stored.unionByName(loads)
    prev = F.lag("updated_at").over(Window.partitionBy("incident_id").orderBy("_order"))
    steps = seq.select("poll_id", "incident_id", prev.alias("old_updated_at"), F.col("updated_at").alias("new_updated_at"),
                       F.lag("_order").over(Window.partitionBy("incident_id").orderBy("_order")).alias("_prev"))
    return steps.where(
        F.col("_prev").isNotNull() & (F.col("new_updated_at") < F.col("old_updated_at"))
    ).select("poll_id", "incident_id", "old_updated_at", "new_updated_at")


def backfill_rows(polls: DataFrame, rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Feed rows of valid polls whose updated_at day lies in [start, end]; per incident the one landed last."""
    feed = read_feed(polls, rows)
    feed = feed.join(validation.valid_polls(polls, rows).select("poll_id"), "poll_id", "left_semi")
    day = F.to_date(P.parse_time(F.col("updated_at")))
    feed = feed.where((day >= F.lit(start)) & (day <= F.lit(end)))
    last = F.max_by(F.struct(*feed.columns), load_order(F.col("landed_at"), F.col("poll_id")))
    return feed.groupBy(P.parse_key(F.col("incident_id"))).agg(last.alias("row")).select("row.*")
