"""Near repeats: whether an incident makes another one of its type nearby more likely in the weeks after it.

Pairs of incidents are counted, never listed.  Incidents are first summed by
type, cell and day, so a hot spot has one row a day.  Each sum is laid on the
cells around it; there, a sum over the days before gives the pairs by distance
and week at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fencewatch.sources.tables import run_folder, write_version

CELLS_PER_DEGREE = 1000


def _pairs_by_week(counts: DataFrame, place: list[str], weeks: int) -> list[Column]:
    """Twice the pairs of each week: every asking incident with those held at its place up to ``weeks`` weeks before.

    Pairs of one day meet from both sides, the others only from the later one.
    """
    by_day = Window.partitionBy(*place).orderBy("day")

    def held(first: int, last: int) -> Column:
        return F.coalesce(F.sum("held").over(by_day.rangeBetween(-last, -first)), F.lit(0))

    pairs = [2 * F.col("asking") * held(max(7 * week, 1), 7 * week + 6) for week in range(weeks)]
    pairs[0] = pairs[0] + F.col("asking") * held(0, 0) - F.col("held")
    return [pair.alias(f"week{week}") for week, pair in enumerate(pairs)]


def near_repeats(incidents: DataFrame, cells: int = 2, weeks: int = 4) -> DataFrame:
    """(incident_type_primary, distance, weeks, pairs, expected, ratio) of every type with two or more incidents.

    A cell is a thousandth of a degree wide and high.  The distance of two
    incidents is the larger difference of their cells, from 0 to ``cells``;
    their weeks are the whole weeks between their calendar days, below
    ``weeks``.  ``expected`` is what the pairs at this distance and the pairs
    with these weeks give if the two had nothing to do with each other; a ratio
    above 1 means repeats, and is NULL where nothing is expected.  Incidents
    without type, place or time do not count.
    """
    cell = [F.floor(F.col(axis) * CELLS_PER_DEGREE).cast("long").alias(name) for axis, name in (("latitude", "row"), ("longitude", "column"))]
    kind = F.col("incident_type_primary").alias("type")
    known = incidents.select("latitude", "longitude", "incident_datetime", "incident_type_primary").dropna()
    daily = known.groupBy(kind, *cell, F.unix_date(F.to_date("incident_datetime")).alias("day")).agg(F.count("*").alias("n"))
    daily = write_version(daily, run_folder(incidents.sparkSession, "incidents_by_cell_and_day"))

    steps = F.expr(f"sequence(-{cells}, {cells})")
    around = daily.select("*", F.explode(steps).alias("up")).select("*", F.explode(steps).alias("right"))
    here = (F.col("up") == 0) & (F.col("right") == 0)
    around = around.groupBy(
        "type",
        (F.col("row") + F.col("up")).alias("row"),
        (F.col("column") + F.col("right")).alias("column"),
        F.greatest(F.abs("up"), F.abs("right")).alias("distance"),
        "day",
    ).agg(F.sum("n").alias("asking"), F.sum(F.when(here, F.col("n")).otherwise(0)).alias("held"))

    week_names = [f"week{week}" for week in range(weeks)]
    both = around.select("type", "distance", *_pairs_by_week(around, ["type", "row", "column"], weeks))
    both = both.groupBy("type", "distance").agg(*[F.sum(name).alias(name) for name in week_names])

    at_distance = [F.sum(F.when(F.col("distance") == d, F.col("asking")).otherwise(0)).alias(f"asking{d}") for d in range(cells + 1)]
    per_cell = around.groupBy("type", "row", "column").agg(F.sum("held").alias("held"), *at_distance)
    near = [F.sum(F.col("held") * (F.col(f"asking{d}") - (1 if d == 0 else 0))) for d in range(cells + 1)]
    near = per_cell.groupBy("type").agg(F.array(*near).alias("near"))

    by_day = daily.groupBy("type", "day").agg(F.sum("n").alias("asking")).withColumn("held", F.col("asking"))
    soon = by_day.select("type", "asking", *_pairs_by_week(by_day, ["type"], weeks))
    soon = soon.groupBy("type").agg(F.sum("asking").alias("n"), F.array(*[F.sum(name) for name in week_names]).alias("soon"))

    grid = soon.where("n > 1").join(near, "type").select("*", F.explode(F.expr(f"sequence(0, {cells})")).alias("distance"))
    rows = grid.join(both, ["type", "distance"], "left").select("*", F.posexplode(F.array(*week_names)).alias("weeks", "twice"))
    # The sums count every pair twice, and so do all n * (n - 1) pairs in order.
    expected = F.get("near", "distance").cast("double") * F.get("soon", "weeks") / (F.col("n").cast("double") * (F.col("n") - 1)) / 2
    rows = rows.select(
        F.col("type").alias("incident_type_primary"), "distance", "weeks",
        F.expr("coalesce(twice, 0) div 2").alias("pairs"), expected.alias("expected"),
    )
    return rows.withColumn("ratio", F.when(F.col("expected") > 0, F.col("pairs") / F.col("expected")))
