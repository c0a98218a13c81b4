"""Outbreaks: the period in which a type of incident flared up most in a zone, compared with the whole city."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fencewatch.operators import spatial

# Scores closer than this, relative to the highest, are ties.
TIE = 1e-9
PERIOD = (
    T.StructType()
    .add("first_day", T.IntegerType()).add("last_day", T.IntegerType()).add("incidents", T.LongType())
    .add("expected", T.DoubleType()).add("score", T.DoubleType())
)


def best_period(
    days: np.ndarray, counts: np.ndarray, before: np.ndarray, through: np.ndarray, total: int
) -> tuple[int, int, int, float, float] | None:
    """(first day, last day, incidents, expected, score) of the period that stands out most, else None.

    ``counts`` are a zone's incidents on the ``days`` with any, in order;
    ``before`` and ``through`` are the city's up to the day before and up to the
    day itself, ``total`` all of them.  A period that starts or ends on a day
    without incidents in the zone never scores higher than the shorter one
    without that day, so only days with incidents are tried as ends.
    """
    sums = np.concatenate([[0], np.cumsum(counts)])
    n = int(sums[-1])

    def periods_from(first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = sums[first + 1 :] - sums[first]
        expected = n * (through[first:] - before[first]).astype(float) / total
        outside = n - inside
        with np.errstate(divide="ignore", invalid="ignore"):
            score = inside * np.log(inside / expected) + np.where(outside > 0, outside * np.log(outside / (n - expected)), 0.0)
        return inside, expected, np.where((inside > expected) & (inside >= 2), score, -np.inf)

    highest = np.array([periods_from(first)[2].max() for first in range(len(days))])
    if highest.max() == -np.inf:
        return None
    least = highest.max() * (1 - TIE)
    found = []
    for first in np.flatnonzero(highest >= least).tolist():
        inside, expected, score = periods_from(first)
        # The first of the tied ends is the shortest period from this day on.
        at = int(np.argmax(score >= least))
        found.append((int(days[first]), int(days[first + at]), int(inside[at]), float(expected[at]), float(score[at])))
    return min(found, key=lambda period: (period[1] - period[0], period[0]))


@F.pandas_udf(PERIOD)
def _best_period(days: pd.Series, counts: pd.Series, before: pd.Series, through: pd.Series, total: pd.Series) -> pd.DataFrame:
    found = [best_period(*row) or (None,) * 5 for row in zip(days, counts, before, through, total)]
    kinds = {"first_day": "Int32", "last_day": "Int32", "incidents": "Int64", "expected": "float64", "score": "float64"}
    return pd.DataFrame(found, columns=list(kinds)).astype(kinds)


def zone_outbreaks(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """(zone_name, incident_type_primary, first_day, last_day, incidents, expected, score), one row per zone and type.

    A period is any run of whole days.  It stands out when it holds more of the
    zone's incidents of a type, two at least, than the city's share of the type
    in those days lets expect; the score is the log-likelihood ratio of the two.
    Zones and types without such a period have no row.  Of tied periods the
    shortest wins, then the earliest.  A missing type is a type of its own;
    incidents without a time do not count.

    Incidents are summed by day first, so what is compared for one zone is
    bounded by the days of the calendar.
    """
    kind = F.struct(F.col("incident_type_primary").alias("name")).alias("type")
    day = F.unix_date(F.to_date("incident_datetime")).alias("day")
    dated = incidents.where("incident_datetime IS NOT NULL").select(kind, day, "location")
    up_to = Window.partitionBy("type").orderBy("day")
    city = dated.groupBy("type", "day").agg(F.count("*").alias("n")).select(
        "type", "day", "n",
        F.sum("n").over(up_to.rowsBetween(Window.unboundedPreceding, 0)).alias("through"),
        F.sum("n").over(Window.partitionBy("type")).alias("total"),
    )
    city = city.select("type", "day", (F.col("through") - F.col("n")).alias("before"), "through", "total")
    inside = spatial.join_within(dated, zones).groupBy("zone_name", "type", "day").agg(F.count("*").alias("n"))
    columns = ["day", "n", "before", "through"]
    per_zone = inside.join(city, ["type", "day"]).groupBy("zone_name", "type", "total").agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("days")
    )
    best = _best_period(*[F.col(f"days.{name}") for name in columns], F.col("total"))
    return per_zone.select("zone_name", F.col("type.name").alias("incident_type_primary"), best.alias("best")).where(
        "best.first_day IS NOT NULL"
    ).select(
        "zone_name", "incident_type_primary",
        F.date_from_unix_date("best.first_day").alias("first_day"), F.date_from_unix_date("best.last_day").alias("last_day"),
        "best.incidents", "best.expected", "best.score",
    )
