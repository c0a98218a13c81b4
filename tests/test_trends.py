"""Near repeats, outbreaks and map files against plain counts over small made-up incidents."""

import datetime as dt
import json
import math
import random
import tempfile
from collections import Counter
from decimal import Decimal
from itertools import combinations
from pathlib import Path

import pytest

from fencewatch.operators import maps, outbreaks, repeats, zones as Z

DAY = dt.datetime(2024, 3, 1)


def test_near_repeats_equal_counting_all_pairs(spark):
    """A third of the incidents share one place; some lie on both sides of zero."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        at = (Decimal("33.7501"), Decimal("-0.0005")) if i % 3 == 0 else tuple(Decimal(rng.randrange(-4000, 4000)) / 10**6 for _ in range(2))
        rows.append((rng.choice(["THEFT", "theft", "ARSON"]), *at, DAY + dt.timedelta(hours=rng.randrange(24 * 90)), i))
    rows += [("ALONE", Decimal(1), Decimal(1), DAY, 0), ("FAR", Decimal(1), Decimal(1), DAY, 0), ("FAR", Decimal(2), Decimal(1), DAY, 0)]
    rows += [(None, Decimal(1), Decimal(1), DAY, 0), ("THEFT", None, Decimal(1), DAY, 0), ("THEFT", Decimal(1), Decimal(1), None, 0)]
    schema = "incident_type_primary string, latitude decimal(18,15), longitude decimal(18,15), incident_datetime timestamp_ntz, day int"
    got = repeats.near_repeats(spark.createDataFrame(rows, schema)).collect()

    pairs = Counter()
    for a, b in combinations([r for r in rows if None not in r], 2):
        if a[0] == b[0]:
            distance = max(abs(math.floor(x * 1000) - math.floor(y * 1000)) for x, y in zip(a[1:3], b[1:3]))
            pairs[a[0], distance, abs((a[3].date() - b[3].date()).days) // 7] += 1
    assert len(got) == 4 * 12
    for r in got:
        of_type = {k[1:]: n for k, n in pairs.items() if k[0] == r.incident_type_primary}
        near = sum(n for (d, _), n in of_type.items() if d == r.distance)
        soon = sum(n for (_, w), n in of_type.items() if w == r.weeks)
        expected = near * soon / sum(of_type.values())
        assert r.pairs == of_type.get((r.distance, r.weeks), 0)
        assert r.expected == pytest.approx(expected)
        assert r.ratio == (pytest.approx(r.pairs / expected) if expected else None)


def feature(name, x, hole=None):
    ring = [[x, 33.0], [x + 1, 33.0], [x + 1, 34.0], [x, 34.0], [x, 33.0]]
    return {"type": "Feature", "properties": {"name": name}, "geometry": {"type": "Polygon", "coordinates": [ring] + ([hole] if hole else [])}}


def zones_of(spark, *features):
    body = json.dumps({"type": "FeatureCollection", "features": features})
    return Z.load_zones(spark.createDataFrame([("z.geojson", DAY, body)], "file_name string, uploaded_at timestamp_ntz, body string"))


def plain_outbreak(own, city):
    """Every run of days from the first to the last incident of the zone."""
    found = []
    for first in range(min(own), max(own) + 1):
        for last in range(first, max(own) + 1):
            n, c = len(own), sum(first <= day <= last for day in own)
            e = n * sum(first <= day <= last for day in city) / len(city)
            if c > e and c >= 2:
                found.append((c * math.log(c / e) + ((n - c) * math.log((n - c) / (n - e)) if n > c else 0), first, last, c, e))
    tied = [f for f in found if f[0] >= max(found)[0] * (1 - 1e-9)]
    return min(tied, key=lambda f: (f[2] - f[1], f[1]), default=None)


def test_outbreaks_equal_trying_every_period(spark):
    rng = random.Random(7)
    rows, west, city = [], {}, {}
    for i in range(600):
        kind, x = rng.choice(["THEFT", "ARSON", None]), rng.choice([-84.5, -84.5, -83.5, -80.0])
        day = int(rng.gauss(20, 2)) if x == -84.5 and rng.random() < 0.3 else rng.randrange(60)
        rows.append((kind, DAY + dt.timedelta(days=day, hours=5), (x, 33.5)))
        city.setdefault(kind, []).append(day)
        west.setdefault((x, kind), []).append(day)
    rows += [("ONCE", DAY, (-84.5, 33.5)), ("ONCE", DAY, (-80.0, 33.5)), ("THEFT", None, (-84.5, 33.5)), ("THEFT", None, None)]
    # Two days with as many incidents each score the same; the earlier one wins.
    rows += [("TIE", DAY + dt.timedelta(days=d), (x, 33.5)) for d, x in [(3, -84.5)] * 2 + [(9, -84.5)] * 2 + [(5, -80.0)] * 400]
    incidents = spark.createDataFrame(rows, "incident_type_primary string, incident_datetime timestamp_ntz, location struct<x: double, y: double>")
    got = {tuple(r[:2]): r for r in outbreaks.zone_outbreaks(incidents, zones_of(spark, feature("West", -85.0), feature("East", -84.0))).collect()}
    for (x, kind), own in west.items():
        if x == -80.0:
            continue
        row, want = got.pop(("West" if x == -84.5 else "East", kind)), plain_outbreak(own, city[kind])
        assert [(d - DAY.date()).days for d in (row.first_day, row.last_day)] == list(want[1:3])
        assert row.incidents == want[3] and (row.score, row.expected) == pytest.approx((want[0], want[4]))
    tie = got.pop(("West", "TIE"))
    assert (tie.first_day, tie.last_day, tie.incidents) == (dt.date(2024, 3, 4), dt.date(2024, 3, 4), 2)
    assert not got


def test_map_files_hold_every_value(spark):
    """Made-up texts with quotes, line ends and markup; zone names that look alike as file names."""
    hole = [[-84.8, 33.2], [-84.6, 33.2], [-84.6, 33.4], [-84.8, 33.2]]
    names = ["A/b: *", "a/B: *", "a-b", "Ä", "empty"]
    zones = zones_of(spark, *[feature(name, -60.0 if name == "empty" else -85.0, hole) for name in names])
    text = 'He said "no"\r\n\t\\ </script>   \U0001f600' + "x" * 100_000
    rows = [
        (2**53 + 1, DAY.replace(microsecond=1), "THEFT", text, "", (-84.12345678901234, 33.1)),
        (2, None, None, None, None, (-84.5, 1 / 3 + 33)),
        (3, DAY, "in the hole", ",", "{}", (-84.65, 33.25)),
        (4, DAY, "outside", "", "", (-80.0, 33.1)),
        (5, DAY, "nowhere", "", "", None),
    ]
    schema = (
        "incident_id bigint, incident_datetime timestamp_ntz, incident_type_primary string, incident_description string, "
        "address_1 string, location struct<x: double, y: double>"
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    maps.write_map_files(spark.createDataFrame(rows + rows[:1], schema).limit(1), zones, folder)
    maps.write_map_files(spark.createDataFrame(rows, schema), zones, folder)
    got = {tuple(r) for r in maps.read_map_files(spark, folder).collect()}
    assert got == {(name, i, *at, *values) for name in names[:4] for i, *values, at in rows[:2]}

    files = [json.loads(path.read_text()) for path in Path(folder).glob("*/part-*")]
    assert sorted(f["features"][0]["properties"]["zone_name"] for f in files) == sorted(names)
    for collection in files:
        zone, *points = collection["features"]
        assert zone["geometry"]["type"] == "Polygon" and zone["geometry"]["coordinates"][1] == hole
        assert len(points) == (0 if zone["properties"]["zone_name"] == "empty" else 2)
        assert all(p["properties"].keys() == set(maps.PROPERTIES) for p in points)
