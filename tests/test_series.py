"""Series of incidents against a comparison of all pairs."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from fencewatch.operators import series

SCHEMA = (
    "incident_id long, incident_type_primary string, latitude decimal(18,15), longitude decimal(18,15), "
    "incident_datetime timestamp_ntz, lat string"
)
START = dt.datetime(2024, 3, 1)


def linked(a, b):
    return (
        None not in a[1:5] + b[1:5]
        and a[1] == b[1]
        and abs(a[2] - b[2]) <= Decimal("0.001")
        and abs(a[3] - b[3]) <= Decimal("0.001")
        and abs(a[4] - b[4]) <= dt.timedelta(days=7)
    )


def plain_series(rows):
    """Every incident compared with every other."""
    group = {row[0]: row[0] for row in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(rows):
        for b in rows[:i]:
            if linked(a, b):
                low, high = sorted((root(a[0]), root(b[0])))
                group[high] = low
    roots = {i: root(i) for i in group}
    sizes = {r: list(roots.values()).count(r) for r in set(roots.values())}
    return {(i, r, sizes[r]) for i, r in roots.items() if sizes[r] > 1}


@pytest.mark.parametrize("spread", [3, 8, 30])
def test_equals_comparison_of_all_pairs(spark, spread):
    """Made-up incidents: sparse to dense, a tenth of them at one place, some exactly at the limits."""
    rng = random.Random(spread)

    def place():
        return Decimal(rng.randrange(spread * 1000)) / 10**6 * rng.choice([1, 1, -1])

    rows = [
        (i, rng.choice(["THEFT", "theft", "ARSON"]), place() + 41, place(), START + dt.timedelta(hours=rng.randrange(24 * 120)), "x")
        for i in range(10, 500)
    ]
    rows += [(1000 + i, "THEFT", Decimal("41.0005"), Decimal("0.001"), START + dt.timedelta(days=3 * i), "x") for i in range(50)]
    at = ("LIMIT", Decimal(50), Decimal(-50))
    rows += [
        (1, *at, START, "x"),
        (2, at[0], at[1] + Decimal("0.001"), at[2] - Decimal("0.001"), START + dt.timedelta(days=7), "x"),
        (3, at[0], at[1] + Decimal("0.001000000000001"), at[2], START, "x"),
        (4, *at, START - dt.timedelta(days=7, microseconds=1), "x"),
        (5, None, *at[1:], START, "x"),
        (6, at[0], None, at[2], START, "x"),
        (7, *at, None, "x"),
    ]
    rng.shuffle(rows)
    got = series.incident_series(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {tuple(r) for r in got} == plain_series(rows)
    assert len(got) == len({r.incident_id for r in got})


def test_no_incidents(spark):
    assert series.incident_series(spark.createDataFrame([], SCHEMA)).count() == 0
