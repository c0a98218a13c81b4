"""Announcements: pending incidents, links, message text, outbox and ledger.

An incident is announced once, ever: it is pending while it lies strictly
inside at least one zone and its id is not in the sent ledger.  A message is
five labelled lines, a blank line and a map link (shortened when the
shortener answered).  The outbox is a table a separate sender reads, keyed
by incident_id so that a retried delivery can be recognised; a ledger row is
added only once delivery returned a receipt id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencewatch.functions import parsing as P
from fencewatch.operators import spatial
from fencewatch.schemas import LEDGER_COLUMNS, OUTBOX_COLUMNS

# Map-search link prefix; latitude,longitude text follows it.
MAP_PREFIX = "https://www.google.com/maps/search/?api=1&query="

# Tasks that the rows of one map link are dealt out to.
LINK_PARTS = 16

PENDING_COLUMNS = [
    "incident_id",
    "case_number",
    "incident_datetime",
    "incident_description",
    "address_1",
    "latitude",
    "longitude",
    "latitude_text",
    "longitude_text",
]


def pending(state: DataFrame, zones, ledger: DataFrame) -> DataFrame:
    """Stored incidents inside at least one zone and never announced.

    One row per incident however many zones contain it; ``zones`` counts
    them.  The containment array is computed per row against the broadcast
    zone index, so only the ledger anti join moves data.
    """
    located = spatial.with_zones(state.select(*PENDING_COLUMNS, "location"), zones)
    inside = located.where(F.size("zones_in") > 0).select(
        *PENDING_COLUMNS, F.size("zones_in").cast("bigint").alias("zones")
    )
    return inside.join(ledger.select("incident_id"), "incident_id", "left_anti")


def map_link(lat_text: Column, lon_text: Column, prefix: str = MAP_PREFIX) -> Column:
    """Prefix, then latitude text, a comma and longitude text; NULL prints as 'None'."""
    return F.concat(F.lit(prefix), F.coalesce(lat_text, F.lit("None")), F.lit(","), F.coalesce(lon_text, F.lit("None")))


def map_links(state: DataFrame, prefix: str = MAP_PREFIX) -> DataFrame:
    return state.select("incident_id", map_link(F.col("latitude_text"), F.col("longitude_text"), prefix).alias("long_url"))


def best_links(short_links: DataFrame) -> DataFrame:
    """One short link per long URL: the latest successful reply, then the smallest text.

    Failed replies (NULL short_url) and repeats never add rows.
    """
    ok = short_links.where(F.col("short_url").isNotNull())
    # Smaller is better: time left until a far date (so later replies first), then the text.
    rank = F.struct(
        F.timestamp_diff("MICROSECOND", F.col("fetched_at"), P.ntz(dt.datetime(9999, 1, 1))),
        F.col("short_url"),
    )
    return ok.groupBy("long_url").agg(F.min_by("short_url", rank).alias("short_url"))


def resolve_links(
    df: DataFrame, short_links: DataFrame, url: str = "long_url", resolved: bool = False, parts: int = LINK_PARTS
) -> DataFrame:
    """Add ``link``: the short URL for ``url`` when there is one, else ``url`` itself.

    Most rows may share one URL, where a default location is common.  The rows
    of each URL are therefore dealt out to ``parts`` tasks by their own values,
    and each short link, a small row, is sent to all of them.
    """
    best = (short_links if resolved else best_links(short_links)).withColumnRenamed("long_url", url)
    best = best.withColumn("_part", F.explode(F.array(*[F.lit(i).cast("long") for i in range(parts)])))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    joined = dealt.join(best, [url, "_part"], "left").withColumn("link", F.coalesce(F.col("short_url"), F.col(url)))
    return joined.select(*df.columns, "link")


def time_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.' and six digits only when the fraction is not zero."""
    # A timestamp_ntz cast to text is zone free and drops trailing fraction zeros.
    text = ts.cast("string")
    padded = F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(F.substring_index(text, ".", -1), 6, "0")
    )
    return F.when(F.instr(text, ".") > 0, padded).otherwise(text)


def message(df: DataFrame) -> Column:
    """The announcement text; any NULL prints as 'None', text is copied as stored."""

    def field(c: Column) -> Column:
        return F.coalesce(c, F.lit("None"))

    return F.concat(
        F.lit("Incident ID: "), field(F.col("incident_id").cast("string")), F.lit("\n"),
        F.lit("Case Number: "), field(F.col("case_number")), F.lit("\n"),
        F.lit("Incident Datetime: "), field(time_text(F.col("incident_datetime"))), F.lit("\n"),
        F.lit("Incident Description: "), field(F.col("incident_description")), F.lit("\n"),
        F.lit("Incident Location: "), field(F.col("address_1")), F.lit("\n\n"),
        F.col("link"),
    )


def render_messages(
    pending_df: DataFrame, short_links: DataFrame, prefix: str = MAP_PREFIX, resolved: bool = False
) -> DataFrame:
    """Pending rows with ``message`` and ``length_tweet`` (Unicode code points, link included).

    The length is recorded, never enforced: long text is not cut.  With
    ``resolved``, ``short_links`` is already one row per long URL (see
    :func:`best_links`).
    """
    long = pending_df.withColumn("long_url", map_link(F.col("latitude_text"), F.col("longitude_text"), prefix))
    linked = resolve_links(long, short_links, resolved=resolved)
    text = linked.withColumn("message", message(linked))
    return text.withColumn("length_tweet", F.length("message").cast("int"))


def outbox(rendered: DataFrame) -> DataFrame:
    """The outbox layout: ledger fields without sent_at, plus the message."""
    return rendered.select(*OUTBOX_COLUMNS)


def write_outbox(rows: DataFrame, path: str) -> DataFrame:
    """Write one run's outbox to its own folder (a rerun overwrites it) and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def record_sent(out: DataFrame, receipts: DataFrame, ledger: DataFrame, now: dt.datetime) -> DataFrame:
    """New ledger rows: outbox rows whose delivery returned a receipt id, not yet in the ledger."""
    delivered = receipts.where(F.col("receipt_id").isNotNull()).select("incident_id")
    rows = out.join(delivered, "incident_id", "left_semi").join(ledger.select("incident_id"), "incident_id", "left_anti")
    return rows.select(*LEDGER_COLUMNS[:-1], P.ntz(now).alias("sent_at"))


def retry_queue(pending_df: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pending incidents with delivery attempts, none of which returned a receipt id."""
    attempts = receipts.groupBy("incident_id").agg(
        F.count("*").alias("attempts"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.count("receipt_id").alias("_ok"),
    )
    failed = attempts.where(F.col("_ok") == 0).drop("_ok")
    return pending_df.select("incident_id").join(failed, "incident_id")


def duplicate_deliveries(receipts: DataFrame) -> DataFrame:
    """Incidents with two or more successful deliveries, with the first and last receipt."""
    ok = receipts.where(F.col("receipt_id").isNotNull())
    return (
        ok.groupBy("incident_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min_by("receipt_id", F.struct("attempted_at", "receipt_id")).alias("first_receipt_id"),
            F.max_by("receipt_id", F.struct("attempted_at", "receipt_id")).alias("last_receipt_id"),
        )
        .where(F.col("deliveries") >= 2)
    )
