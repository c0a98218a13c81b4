"""Load rules for landed polls.

A bad row fails its whole poll: nothing of it is loaded and nothing is sent.
Rules per row of a status-200 poll:

- ``null_key``: incident_id is NULL;
- ``bad_key``: incident_id is not an optional sign and digits fitting 64 bits
  (surrounding spaces allowed);
- ``repeated_key``: another row of the poll has the same id as an integer;
- ``bad_time``: a non-NULL incident_datetime, created_at or updated_at is not
  a real date-time written ``YYYY-MM-DD`` then ``T`` or a space, ``HH:MM:SS``
  and an optional fraction of one to six digits;
- ``bad_number``: a non-NULL latitude or longitude that is not decimal text
  fitting decimal(18,15), or a non-NULL hour_of_day that is not integer text.

A poll with any other status than 200 is invalid with the reason ``status``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencewatch.functions import parsing as P
from fencewatch.operators import conform
from fencewatch.operators.common import shared_column
from fencewatch.schemas import TIME_FIELDS
from fencewatch.sources.feed import read_feed

# Reason names, in sorted order.
RULES = ["bad_key", "bad_number", "bad_time", "null_key", "repeated_key"]


def _bad_time(field: Callable[[str], Column]) -> Column:
    return reduce(operator.or_, [P.time_unreadable(field(c)) for c in TIME_FIELDS])


def _bad_number(field: Callable[[str], Column]) -> Column:
    return (
        P.coordinate_unreadable(field("latitude"))
        | P.coordinate_unreadable(field("longitude"))
        | P.int_unreadable(field("hour_of_day"))
    )


def _flag_columns() -> list[Column]:
    return [
        P.parse_key(F.col("incident_id")).alias("_key"),
        F.col("incident_id").isNull().alias("_null_key"),
        P.key_unreadable(F.col("incident_id")).alias("_bad_key"),
        _bad_time(F.col).alias("_bad_time"),
        _bad_number(F.col).alias("_bad_number"),
    ]


def row_flags(feed: DataFrame) -> DataFrame:
    """Add ``_key`` (the id as bigint) and one boolean per row-local rule."""
    return feed.select("*", *shared_column("row_flags", _flag_columns))


def repeated_keys(flagged: DataFrame) -> DataFrame:
    """(poll_id, _key, rows) for ids held by more than one row of a poll.

    Copies of one row (same poll_id and row_no) count as one row, so a key is
    repeated when its rows span more than one row_no.  Written as an
    aggregation, so even a key held by a large share of a poll's rows is
    combined map-side before the shuffle.
    """
    return (
        flagged.where(F.col("_key").isNotNull())
        .groupBy("poll_id", "_key")
        .agg(F.count("*").alias("rows"), F.min("row_no").alias("_lo"), F.max("row_no").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .drop("_lo", "_hi")
    )


def quarantine_rows(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per (feed row, broken rule) over rows of status-200 polls.

    Columns: poll_id, row_no, incident_id (text as received), reason.  For
    ``repeated_key`` every row sharing the key is listed.  A status-200 poll
    is valid exactly when none of its rows appears here.
    """
    flagged = row_flags(read_feed(polls, rows))
    repeated = repeated_keys(flagged).select("poll_id", "_key", F.lit(True).alias("_repeated"))
    marked = flagged.join(repeated, ["poll_id", "_key"], "left")
    reasons = F.array(
        *[
            F.when(F.col("_bad_key"), F.lit("bad_key")),
            F.when(F.col("_bad_number"), F.lit("bad_number")),
            F.when(F.col("_bad_time"), F.lit("bad_time")),
            F.when(F.col("_null_key"), F.lit("null_key")),
            F.when(F.coalesce(F.col("_repeated"), F.lit(False)), F.lit("repeated_key")),
        ]
    )
    out = marked.select("poll_id", "row_no", "incident_id", F.explode(reasons).alias("reason"))
    return out.where(F.col("reason").isNotNull()).dropDuplicates(["poll_id", "row_no", "reason"])


def poll_summary(polls: DataFrame, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per status-200 poll with rows: reasons (sorted broken rules) and in_window.

    in_window counts rows whose updated_at day lies in the poll's 17-day
    window; ``keep`` carries poll metadata columns (e.g. landed_at) along.
    Two aggregations: per (poll, key), then per poll; both combine map-side,
    so neither a hot key nor a large poll lands in one task.
    """
    flagged = row_flags(read_feed(polls, rows)).withColumn(
        "_in", conform.in_poll_window(P.parse_time(F.col("updated_at")), F.col("requested_at")).cast("int")
    )
    flags = ["_null_key", "_bad_key", "_bad_time", "_bad_number"]
    per_key = flagged.groupBy("poll_id", "_key").agg(
        *[F.max(F.col(f).cast("int")).alias(f) for f in flags],
        F.sum(F.coalesce("_in", F.lit(0))).alias("_in"),
        (F.col("_key").isNotNull() & (F.min("row_no") != F.max("row_no"))).cast("int").alias("_repeated_key"),
        *[F.max(c).alias(c) for c in keep],
    )
    per_poll = per_key.groupBy("poll_id").agg(
        *[F.max(f).alias(f) for f in flags + ["_repeated_key"]],
        F.sum("_in").cast("bigint").alias("in_window"),
        *[F.max(c).alias(c) for c in keep],
    )
    reasons = F.filter(F.array(*[F.when(F.col("_" + r) == 1, F.lit(r)) for r in RULES]), lambda r: r.isNotNull())
    return per_poll.select("poll_id", reasons.alias("reasons"), "in_window", *keep)


def poll_reasons(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """(poll_id, reasons): sorted distinct broken row rules of each status-200 poll with any."""
    return poll_summary(polls, rows).where(F.size("reasons") > 0).select("poll_id", "reasons")


def validate_polls(polls: DataFrame, rows: DataFrame, with_window: bool = False) -> DataFrame:
    """One row per poll: poll_id, status_code, rows, valid, reasons.

    valid means status 200 and no broken row rule; reasons lists the broken
    rules sorted, ``['status']`` for a failed request, empty when valid.
    With ``with_window``, in_window (rows inside the poll's window) is added.
    """
    counts = rows.groupBy("poll_id").agg(F.count("*").alias("rows"))
    found = poll_summary(polls, rows)
    out = polls.select("poll_id", "status_code").join(counts, "poll_id", "left").join(found, "poll_id", "left")
    reasons = (
        F.when(F.col("status_code") != 200, F.array(F.lit("status")))
        .otherwise(F.coalesce(F.col("reasons"), F.array().cast("array<string>")))
    )
    cols = [
        "poll_id",
        "status_code",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        (F.size(reasons) == 0).alias("valid"),
        reasons.alias("reasons"),
    ]
    if with_window:
        cols.append(F.coalesce(F.col("in_window"), F.lit(0)).cast("bigint").alias("in_window"))
    return out.select(*cols)


def valid_polls(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """Metadata of valid polls: status 200 and no row breaking a load rule."""
    bad = poll_reasons(polls, rows).select("poll_id")
    return polls.where(F.col("status_code") == 200).join(bad, "poll_id", "left_anti")


def key_violations(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """(poll_id, incident_id, rows) for NULL ids and ids repeated within one poll.

    Ids that are not integers are ignored here; a repeat across polls is fine.
    """
    flagged = row_flags(read_feed(polls, rows))
    nulls = (
        flagged.where(F.col("_null_key"))
        .groupBy("poll_id")
        .agg(F.count("*").alias("rows"))
        .select("poll_id", F.lit(None).cast("bigint").alias("incident_id"), "rows")
    )
    repeated = repeated_keys(flagged).select("poll_id", F.col("_key").alias("incident_id"), "rows")
    return nulls.unionByName(repeated)


def cast_times(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """The three time fields of every status-200 row parsed, with ok flagging unreadable ones."""
    feed = read_feed(polls, rows)
    return feed.select(
        "poll_id",
        "row_no",
        *[P.parse_time(F.col(c)).alias(c) for c in TIME_FIELDS],
        (~reduce(operator.or_, [P.time_unreadable(F.col(c)) for c in TIME_FIELDS])).alias("ok"),
    )


def assert_valid(polls: DataFrame, rows: DataFrame, poll_id: int) -> None:
    """Raise when the poll is missing, failed, or has a row breaking a load rule.

    Called before any write so that a bad batch changes nothing.
    """
    one = polls.where(F.col("poll_id") == poll_id)
    report = validate_polls(one, rows.where(F.col("poll_id") == poll_id)).collect()
    if not report:
        raise ValueError(f"poll {poll_id} is not in the landed polls")
    if not report[0]["valid"]:
        raise ValueError(f"poll {poll_id} fails its load rules: {', '.join(report[0]['reasons'])}")
