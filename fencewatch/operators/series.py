"""Series of incidents of one type that follow each other closely in place and time.

Space and time are cut into boxes as large as the allowed differences.  All
incidents of a box are linked, whatever their number, so a box is one node and
a hot spot costs no more than a quiet one.  Only neighbouring boxes can hold
further links:

- Boxes that differ in one direction alone are linked exactly when the lowest
  value of one is close enough to the highest of the other.
- For diagonal neighbours that passes in each direction but proves nothing.
  Their incidents are compared, but only where the boxes are not in one series
  already, which in busy areas they nearly always are.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencewatch.functions import parsing as P
from fencewatch.operators.groups import connected_components
from fencewatch.sources.tables import run_folder, write_version

AXES = ("lat", "lon", "time")
MICROSECONDS_PER_DAY = 86_400_000_000


def _steps(value: Column, step: Decimal) -> Column:
    """The number of whole steps in an exact decimal, rounded down; ``step`` is 1/n for a whole n."""
    return F.floor(value * F.lit(int(1 / step))).cast("long")


def _boxed(incidents: DataFrame, degrees: Decimal, days: int) -> DataFrame:
    """(incident_id, type, lat, lon, time, box): exact values and the box each incident lies in."""
    micros = F.timestamp_diff("MICROSECOND", P.ntz(dt.datetime(1970, 1, 1)), F.col("incident_datetime"))
    rows = incidents.select(
        "incident_id",
        F.col("incident_type_primary").alias("type"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        micros.alias("time"),
    ).dropna()
    box = F.struct(
        _steps(F.col("lat"), degrees).alias("lat"),
        _steps(F.col("lon"), degrees).alias("lon"),
        F.floor(F.col("time") / F.lit(days * MICROSECONDS_PER_DAY)).alias("time"),
    )
    return rows.withColumn("box", box)


def _close(axis: str, offset: Column, most: Column) -> Column:
    """Whether two boxes, or points, can be within ``most`` on an axis on which box b lies ``offset`` boxes from box a."""
    up = F.col(f"b.min_{axis}") - F.col(f"a.max_{axis}") <= most
    down = F.col(f"a.min_{axis}") - F.col(f"b.max_{axis}") <= most
    return F.when(offset == 0, True).when(offset > 0, up).otherwise(down)


def incident_series(incidents: DataFrame, degrees: Decimal = Decimal("0.001"), days: int = 7) -> DataFrame:
    """(incident_id, series_id, incidents) of every incident in a series of two or more.

    Two incidents are linked when they have the same incident_type_primary and
    differ by at most ``degrees`` in latitude and in longitude and by at most
    ``days`` times 24 hours in incident_datetime, compared exactly.  A series
    is all that links reach; its id is the smallest incident_id in it.  An
    incident with any of the four values NULL is in none.  ``incidents`` has one
    row per incident_id; the order of its rows does not matter.
    """
    spark = incidents.sparkSession
    most = {"lat": F.lit(degrees), "lon": F.lit(degrees), "time": F.lit(days * MICROSECONDS_PER_DAY)}
    rows = write_version(_boxed(incidents, degrees, days), run_folder(spark, "series_incidents"))
    bounds = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("min", F.min), ("max", F.max))]
    boxes = rows.groupBy("type", "box").agg(F.min("incident_id").alias("node"), F.count("*").alias("n"), *bounds)
    boxes = write_version(boxes, run_folder(spark, "series_boxes"))

    # Half of the 26 neighbours: each pair of boxes meets once.
    ahead = [step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(o).alias(axis) for o, axis in zip(step, AXES)]) for step in ahead])
    neighbour = F.struct(*[(F.col(f"box.{axis}") + F.col(f"offset.{axis}")).alias(axis) for axis in AXES])
    a = boxes.select("*", F.explode(offsets).alias("offset")).withColumn("box", neighbour).alias("a")
    near = a.join(boxes.alias("b"), ["type", "box"])
    for axis in AXES:
        near = near.where(_close(axis, F.col(f"a.offset.{axis}"), most[axis]))
    directions = sum((F.abs(F.col(f"a.offset.{axis}")) for axis in AXES), F.lit(0))
    near = near.select(
        F.col("a.node").alias("node"), F.col("b.node").alias("other"), F.col("a.offset").alias("offset"), (directions == 1).alias("linked")
    )
    near = write_version(near, run_folder(spark, "series_neighbours"))
    sure = near.where("linked").select("node", "other")
    series = write_version(connected_components(sure, "node", "other"), run_folder(spark, "series_groups"))

    proven = _compare(rows, boxes, _apart(near.where("NOT linked"), series), most)
    series = connected_components(sure.unionByName(proven), "node", "other")
    found = boxes.select("type", "box", "n", "node").join(series, "node", "left").withColumn("series_id", F.coalesce("component", "node"))
    found = write_version(found.select("type", "box", "n", "series_id"), run_folder(spark, "series"))
    sizes = found.groupBy("series_id").agg(F.sum("n").alias("incidents")).where("incidents > 1")
    return rows.join(found.join(sizes, "series_id"), ["type", "box"]).select("incident_id", "series_id", "incidents")


def _apart(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """The pairs of boxes that are not in one series yet."""
    for side in ("node", "other"):
        own = series.select(F.col("node").alias(side), F.col("component").alias(f"{side}_series"))
        pairs = pairs.join(own, side, "left").withColumn(f"{side}_series", F.coalesce(f"{side}_series", side))
    return pairs.where("node_series != other_series").select("node", "other", "offset")


def _compare(rows: DataFrame, boxes: DataFrame, pairs: DataFrame, most: dict[str, Column]) -> DataFrame:
    """The pairs of boxes that hold two linked incidents.

    Incidents at one place in a box count as one with a first and last time,
    of which the one nearer to the other box decides.
    """
    spark = rows.sparkSession
    pairs = write_version(pairs, run_folder(spark, "series_pairs"))
    wanted = pairs.select("node").unionByName(pairs.select(F.col("other").alias("node"))).distinct()
    places = (
        rows.join(boxes.select("type", "box", "node").join(wanted, "node"), ["type", "box"])
        .groupBy("node", "lat", "lon")
        .agg(F.min("time").alias("min_time"), F.max("time").alias("max_time"))
        .select("node", *[F.col(axis).alias(f"{end}_{axis}") for axis in ("lat", "lon") for end in ("min", "max")], "min_time", "max_time")
    )
    places = write_version(places, run_folder(spark, "series_places"))
    joined = pairs.alias("p").join(places.alias("a"), F.col("p.node") == F.col("a.node")).join(
        places.alias("b"), F.col("p.other") == F.col("b.node")
    )
    for axis in AXES:
        joined = joined.where(_close(axis, F.col(f"p.offset.{axis}"), most[axis]))
    return joined.select("p.node", "p.other").distinct()
