"""Strict point-in-polygon containment."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fencewatch.functions import geometry
from fencewatch.operators import spatial
from fencewatch.operators import zones as Z
from fencewatch.sources.tables import Tables

# A concave zone with a hole, in grid units of 1/256 degree from (-85, 33).
OUTER = [(0, 0), (56, 0), (56, 40), (28, 20), (0, 40), (0, 0)]
HOLE = [(8, 4), (16, 4), (16, 12), (8, 12), (8, 4)]


def deg(p):
    return [-85 + p[0] / 256, 33 + p[1] / 256]


def zone_df(spark, rings, name="z0"):
    coords = [[deg(p) for p in ring] for ring in rings]
    box = coords[0]
    return spark.createDataFrame(
        [(name, "test.geojson", coords, min(p[0] for p in box), max(p[0] for p in box),
          min(p[1] for p in box), max(p[1] for p in box))],
        "zone_name string, file_name string, rings array<array<array<double>>>, xmin double, xmax double, ymin double, ymax double",
    )


CASES = [
    ((4, 2), True, False),
    ((28, 19), True, False),
    ((4, 20), True, False),  # the ray touches the concave vertex
    ((4, 4), True, False),  # the ray runs along an edge of the hole
    ((0, 0), False, True),  # on a vertex
    ((28, 20), False, True),  # on the concave vertex
    ((28, 0), False, True),  # on a horizontal edge
    ((35, 25), False, True),  # on a slanted edge
    ((28, 30), False, False),  # in the notch, inside the bounding box
    ((12, 8), False, False),  # in the hole
    ((8, 8), False, True),  # on the hole's edge
    ((60, 2), False, False),  # outside the box
]


def points_df(spark):
    rows = [(i, float(deg(p)[0]), float(deg(p)[1])) for i, (p, _, _) in enumerate(CASES)]
    rows.append((len(CASES), None, 33.0))  # missing coordinate
    df = spark.createDataFrame(rows, "incident_id bigint, x double, y double")
    return df.withColumn("location", F.when(F.col("x").isNotNull(), F.struct("x", "y"))).drop("x", "y")


@pytest.mark.parametrize("reverse", [False, True])
def test_hand_cases(spark, reverse):
    rings = [OUTER, HOLE]
    if reverse:
        rings = [list(reversed(r)) for r in rings]
    zones = zone_df(spark, rings)
    pts = points_df(spark)
    inside = {r.incident_id for r in spatial.join_within(pts, zones).collect()}
    on_edge = {r.incident_id for r in spatial.boundary_pairs(pts, zones).collect()}
    for i, (_, want_in, want_edge) in enumerate(CASES):
        assert (i in inside) == want_in, CASES[i]
        assert (i in on_edge) == want_edge, CASES[i]
    assert len(CASES) not in inside


def test_cell_size_does_not_change_result(spark):
    zones = zone_df(spark, [OUTER, HOLE])
    pts = points_df(spark)
    results = {
        cell: sorted(r.incident_id for r in spatial.join_within(pts, zones, cell_size=cell).collect())
        for cell in (2.0 ** -12, 2.0 ** -6, 1.0)
    }
    assert len({tuple(v) for v in results.values()}) == 1


def test_exact_orientation_near_collinear(spark):
    # A point nudged by one unit in the last place off a slanted edge: the
    # double formula is too close to zero to trust, the exact path decides.
    a = (-85.0 + 1 / 3, 33.0 + 1 / 7)
    b = (-85.0 + 2 / 3, 33.0 + 5 / 7)
    ring = [[-85.0 + 1 / 3, 33.0 + 1 / 7], [-85.0 + 2 / 3, 33.0 + 5 / 7], [-84.0, 33.0], [-85.0 + 1 / 3, 33.0 + 1 / 7]]
    zones = spark.createDataFrame(
        [("t", "f", [ring], -85.0 + 1 / 3, -84.0, 33.0, 33.0 + 5 / 7)],
        "zone_name string, file_name string, rings array<array<array<double>>>, xmin double, xmax double, ymin double, ymax double",
    )
    mx = (a[0] + b[0]) / 2
    cand = [math.nextafter(mx, -math.inf), mx, math.nextafter(mx, math.inf)]
    my = (a[1] + b[1]) / 2
    pts = [(i, x, my) for i, x in enumerate(cand)]
    df = spark.createDataFrame(pts, "incident_id bigint, x double, y double").select(
        "incident_id", F.struct("x", "y").alias("location")
    )
    got = {r.incident_id for r in spatial.join_within(df, zones).collect()}
    want = {i for i, x, y in pts if exact_inside([ring], x, y) == "in"}
    assert got == want


def test_side_of_edge_across_the_axes(spark):
    """Coordinate differences round here, which the double formula alone gets wrong."""
    edge = (0.4179657656820405, -0.2456659634528594, -0.15356566155760384, 0.3867019241416088)
    cases = [(*edge, -0.006786346581386882, 0.22429873696717129)]
    rng = random.Random(8)
    for _ in range(400):
        x1, y1, x2, y2 = (rng.uniform(-1, 1) * 10 ** rng.randint(-9, 2) for _ in range(4))
        t = rng.random()
        cases.append((x1, y1, x2, y2, x1 + t * (x2 - x1), y1 + t * (y2 - y1)))
    cases += [(0.0, 0.0, 1.0, 1.0, 0.5, 0.5), (-1.0, 0.0, 1.0, 0.0, 0.25, 0.0), (0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    frame = spark.createDataFrame(cases, "x1 double, y1 double, x2 double, y2 double, px double, py double")
    for r in frame.withColumn("e", F.struct("x1", "y1", "x2", "y2")).select(
        "*", geometry.orientation(F.col("e"), F.col("px"), F.col("py")).alias("side")
    ).collect():
        x1, y1, x2, y2, px, py = map(Fraction, r[:6])
        c = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        assert r.side == (c > 0) - (c < 0), r


def test_unequal_zones_keep_the_index_small(spark):
    """One zone over the whole globe beside a tiny one: few cells, right results."""
    globe = [[-180.0, -90.0], [180.0, -90.0], [180.0, 90.0], [-180.0, 90.0], [-180.0, -90.0]]
    tiny = [[0.0, 0.0], [1e-4, 0.0], [1e-4, 1e-4], [0.0, 1e-4], [0.0, 0.0]]
    zones = spark.createDataFrame(
        [(name, "f", [ring], ring[0][0], ring[2][0], ring[0][1], ring[2][1]) for name, ring in (("globe", globe), ("tiny", tiny))],
        "zone_name string, file_name string, rings array<array<array<double>>>, xmin double, xmax double, ymin double, ymax double",
    )
    assert spatial.zone_index(zones).count() <= 2 * 81
    points = spark.createDataFrame([(1, 5e-5, 5e-5), (2, 10.0, 10.0), (3, 200.0, 0.0), (4, 0.0, 0.0)], "incident_id long, x double, y double")
    got = spatial.with_zones(points.select("incident_id", F.struct("x", "y").alias("location")), zones).collect()
    assert {r.incident_id: r.zones_in for r in got} == {1: ["globe", "tiny"], 2: ["globe"], 3: [], 4: ["globe"]}


@pytest.mark.parametrize("most_bytes", [0, 64 << 20])
def test_nearby_zones_equal_brute_force(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(spatial, "MAX_BROADCAST_BYTES", most_bytes)
    rng = random.Random(6)
    shapes = {"holed": [OUTER, HOLE], "next": [[(56, 0), (90, 0), (90, 40), (56, 40), (56, 0)]], "strip": [[(-900, 50), (900, 50), (900, 51), (-900, 50)]]}
    zones = None
    for name, rings in shapes.items():
        one = zone_df(spark, rings, name)
        one = one.withColumns({"xmin": F.lit(min(deg(p)[0] for p in rings[0])), "xmax": F.lit(max(deg(p)[0] for p in rings[0])),
                               "ymin": F.lit(min(deg(p)[1] for p in rings[0])), "ymax": F.lit(max(deg(p)[1] for p in rings[0]))})
        zones = one if zones is None else zones.unionByName(one)
    limit = 3 / 256
    spots = [(rng.uniform(-10, 100), rng.uniform(-10, 60)) for _ in range(300)] + [p for p, *_ in CASES] + [(56, 43), (-3, 10), (59, -3)]
    rows = [(i, *deg(p)) for i, p in enumerate(spots)]
    points = spark.createDataFrame([*rows, (999, None, None)], "incident_id long, x double, y double").select(
        "incident_id", F.when(F.col("x").isNotNull(), F.struct("x", "y")).alias("location")
    )
    expected = {}
    for i, x, y in rows:
        for name, rings in shapes.items():
            corners = [[deg(p) for p in ring] for ring in rings]
            if exact_inside(corners, x, y) == "in":
                continue
            gaps = []
            for ring in corners:
                for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                    t = ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2)
                    t = min(max(t, 0), 1)
                    gaps.append(math.dist((x, y), (x1 + t * (x2 - x1), y1 + t * (y2 - y1))))
            if min(gaps) <= limit:
                expected[i, name] = pytest.approx(min(gaps), abs=1e-12)
    got = {(r.incident_id, r.zone_name): r.degrees for r in spatial.nearby_zones(points, zones, limit).collect()}
    assert got == expected
    assert len(got) > 50


def exact_inside(rings, x, y):
    """Brute-force exact classification with rational arithmetic."""
    X, Y = Fraction(x), Fraction(y)
    parities = []
    for ring in rings:
        n = 0
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
            c = (x2 - x1) * (Y - y1) - (y2 - y1) * (X - x1)
            if c == 0 and min(x1, x2) <= X <= max(x1, x2) and min(y1, y2) <= Y <= max(y1, y2):
                return "edge"
            if (y1 <= Y < y2 and c > 0) or (y2 <= Y < y1 and c < 0):
                n += 1
        parities.append(n % 2)
    return "in" if parities[0] == 1 and not any(parities[1:]) else "out"


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_join_matches_brute_force(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    t = Tables(spark, root)
    zones = Z.load_zones(t.boundary_files)
    zone_rows = zones.collect()
    state = t.incident_state.select("incident_id", "location").collect()
    want_in, want_edge = set(), set()
    for s in state:
        if s.location is None:
            continue
        x, y = s.location.x, s.location.y
        for z in zone_rows:
            if not (z.xmin <= x <= z.xmax and z.ymin <= y <= z.ymax):
                continue
            verdict = exact_inside(z.rings, x, y)
            if verdict == "in":
                want_in.add((s.incident_id, z.zone_name))
            elif verdict == "edge":
                want_edge.add((s.incident_id, z.zone_name))
    pts = t.incident_state.select("incident_id", "location")
    got_in = {(r.incident_id, r.zone_name) for r in spatial.join_within(pts, zones).collect()}
    got_edge = {(r.incident_id, r.zone_name) for r in spatial.boundary_pairs(pts, zones).collect()}
    assert got_in == want_in
    assert got_edge == want_edge


def test_plan_has_no_python_or_cartesian(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    df = spatial.join_within(t.incident_state.select("incident_id", "location"), Z.load_zones(t.boundary_files))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_containment_is_worked_out_once(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    zones = Z.load_zones(t.boundary_files)
    for df in (
        spatial.join_within(t.incident_state.select("incident_id", "location"), zones),
        spatial.join_contains(t.incident_state.select("incident_id", "longitude", "latitude"), zones),
    ):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("array_sort(") == 1
