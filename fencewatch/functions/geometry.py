"""Planar geometry as column expressions.

Zones are polygons stored as ``rings array<array<array<double>>>`` (outer ring
first, then holes, positions ``[longitude, latitude]``).  Points are
``struct<x double, y double>``.  Containment is strict: a point on an edge or
a vertex of any ring, or inside a hole, is not inside.

The test runs over each ring's edges with higher-order functions.  For one
edge from (x1, y1) to (x2, y2) and a point (px, py) the orientation is the
sign of ``(x2 - x1)(py - y1) - (y2 - y1)(px - x1)``.  It is computed in double
arithmetic, and only when the result is too close to zero for rounding to be
ruled out is it recomputed exactly: multiplied out, it is a sum of six products
of coordinates, each of which is exactly a sum of two doubles (Dekker's split),
and the twelve doubles are added without rounding (Knuth's two-sum).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: Dekker's constant for splitting a double into two 26-bit halves.
SPLITTER = 134217729.0

# Relative error bound of the double orientation test, with a safety margin.
ORIENT_EPS = 1e-15


def _let(values: dict[str, Column], body: Callable[[Column], Column]) -> Column:
    """Evaluate ``values`` once and pass them to ``body`` as one struct."""
    packed = F.array(F.struct(*[v.alias(k) for k, v in values.items()]))
    return F.element_at(F.transform(packed, body), 1)


def _two_product(v: Column) -> Column:
    """[e, p] with e + p == v.a * v.b exactly."""
    p = v.a * v.b
    ah = F.lit(SPLITTER) * v.a - (F.lit(SPLITTER) * v.a - v.a)
    bh = F.lit(SPLITTER) * v.b - (F.lit(SPLITTER) * v.b - v.b)
    al, bl = v.a - ah, v.b - bh
    return F.array(al * bl - (((p - ah * bh) - al * bh) - ah * bl), p)


def _add_exactly(parts: Column, term: Column) -> Column:
    """``parts`` with ``term`` added: doubles of growing magnitude that do not overlap, so no bit is lost."""

    def step(acc, part):
        total = acc.carry + part
        back = total - acc.carry
        error = (acc.carry - (total - back)) + (part - back)
        return F.struct(total.alias("carry"), F.array_append(acc.done, error).alias("done"))

    start = F.struct(term.alias("carry"), F.array().cast("array<double>").alias("done"))
    return F.aggregate(parts, start, step, lambda acc: F.array_append(acc.done, acc.carry))


def exact_orientation(edge: Column, px: Column, py: Column) -> Column:
    """Exact sign (-1, 0, 1) of the point's side of the directed edge, whatever the magnitudes and signs."""
    factors = [(edge.x2, py), (-edge.x2, edge.y1), (-edge.x1, py), (-edge.y2, px), (edge.y2, edge.x1), (edge.y1, px)]
    terms = F.flatten(F.transform(F.array(*[F.struct(a.alias("a"), b.alias("b")) for a, b in factors]), _two_product))
    total = F.aggregate(terms, F.array().cast("array<double>"), _add_exactly)
    # The largest part that is not zero outweighs all smaller ones together.
    sign = F.aggregate(total, F.lit(0.0), lambda acc, part: F.when(part != 0, F.signum(part)).otherwise(acc))
    return sign.cast("int")


def orientation(edge: Column, px: Column, py: Column) -> Column:
    """Sign of the point's side of the directed edge: 1 left, -1 right, 0 on the line.

    The double formula decides unless it is within rounding error of zero;
    only then is the exact computation evaluated.
    """
    a, b = edge.x2 - edge.x1, py - edge.y1
    d, e = edge.y2 - edge.y1, px - edge.x1
    ab, de = a * b, d * e
    c = ab - de
    bound = F.lit(ORIENT_EPS) * (F.abs(ab) + F.abs(de))
    return (
        F.when(c > bound, F.lit(1))
        .when(c < -bound, F.lit(-1))
        .otherwise(exact_orientation(edge, px, py))
    )


def ring_edges(ring: Column) -> Column:
    """Consecutive position pairs of one ring as struct<x1, y1, x2, y2>."""
    return F.transform(
        F.slice(ring, 1, F.size(ring) - 1),
        lambda p, i: F.struct(
            p[0].alias("x1"),
            p[1].alias("y1"),
            F.element_at(ring, i + 2)[0].alias("x2"),
            F.element_at(ring, i + 2)[1].alias("y2"),
        ),
    )


def rings_edges(rings: Column) -> Column:
    """Edges of every ring, kept per ring so that holes can be told apart."""
    return F.transform(rings, ring_edges)


def edge_count(rings: Column) -> Column:
    return F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.greatest(F.size(r) - 1, F.lit(0)))


def ring_bbox(ring: Column) -> dict[str, Column]:
    xs = F.transform(ring, lambda p: p[0])
    ys = F.transform(ring, lambda p: p[1])
    return {
        "xmin": F.array_min(xs),
        "xmax": F.array_max(xs),
        "ymin": F.array_min(ys),
        "ymax": F.array_max(ys),
    }


def _ring_scan(edges: Column, px: Column, py: Column) -> Column:
    """struct<on boolean, n int>: point on an edge of the ring; edges crossed by its +x ray.

    Only edges whose y-range holds the point can touch or cross the ray, so
    the ring is first cut down to those (usually a handful) with a cheap
    comparison, and orientations are computed for them alone.
    """
    near = F.filter(edges, lambda e: (py >= F.least(e.y1, e.y2)) & (py <= F.greatest(e.y1, e.y2)))
    signed = F.transform(near, lambda e: F.struct(e.alias("e"), orientation(e, px, py).alias("s")))

    def on(t):
        return (t.s == 0) & (px >= F.least(t.e.x1, t.e.x2)) & (px <= F.greatest(t.e.x1, t.e.x2))

    def crosses(t):
        return ((t.e.y1 <= py) & (py < t.e.y2) & (t.s > 0)) | ((t.e.y2 <= py) & (py < t.e.y1) & (t.s < 0))

    return _let({"t": signed}, lambda v: F.struct(
        F.exists(v.t, on).alias("on"), F.size(F.filter(v.t, crosses)).alias("n")
    ))


def classify_point(redges: Column, px: Column, py: Column) -> Column:
    """struct<inside, on_edge> of a point against a polygon given by its ring edges.

    inside: within the outer ring by the even-odd rule, within no hole, and on
    no edge of any ring.  on_edge: on an edge or vertex of any ring.
    """
    scans = F.transform(redges, lambda r: _ring_scan(r, px, py))

    def decide(s):
        on_edge = F.exists(s, lambda r: r.on)
        in_outer = (F.element_at(s, 1).n % 2) == 1
        in_hole = F.exists(F.slice(s, 2, F.greatest(F.size(s) - 1, F.lit(1))), lambda r: (r.n % 2) == 1)
        in_hole = F.when(F.size(s) > 1, in_hole).otherwise(F.lit(False))
        return F.struct((~on_edge & in_outer & ~in_hole).alias("inside"), on_edge.alias("on_edge"))

    return _let({"s": scans}, lambda v: decide(v.s))


def is_edge_end(redges: Column, px: Column, py: Column) -> Column:
    """True when the point equals an end point of any of the given edges."""
    return F.exists(
        redges,
        lambda r: F.exists(r, lambda e: ((e.x1 == px) & (e.y1 == py)) | ((e.x2 == px) & (e.y2 == py))),
    )


def edge_distance(edge: Column, px: Column, py: Column) -> Column:
    """Planar distance from the point to the nearest point of the edge."""
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    length2 = dx * dx + dy * dy
    along = F.when(length2 > 0, ((px - edge.x1) * dx + (py - edge.y1) * dy) / length2).otherwise(0.0)

    def off(v):
        return F.hypot((px - edge.x1) - v.t * dx, (py - edge.y1) - v.t * dy)

    return _let({"t": F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))}, off)


def point(lon: Column, lat: Column) -> Column:
    """struct<x, y> with x = longitude and y = latitude; NULL if either is NULL."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("x"), lat.alias("y")))

