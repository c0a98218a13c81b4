"""Point-in-polygon and distance joins between located rows and zones.

The zones are indexed by grid cell: every cell that a zone's bounding box
touches lists that zone's shape.  Cells come in several sizes, each four times
the next, and a zone uses the size that cuts it into a few cells per side, so
a zone over the whole globe adds no more index rows than a park.  A located
row looks up one cell of each size in use and keeps the zones whose box holds
the point and which strictly contain it.  The result is an array of zone names
per row, so counting, filtering and pairing zones needs no regrouping of the
rows.

The cell index is bounded by the zones table, not by the data, and is
broadcast after a check of its bytes; the located rows are never shuffled, so
a hot location holding a large share of all rows costs no more than any other
row.  If the index were ever too large to broadcast, the same plan runs as
shuffle joins on the cells, where adaptive execution splits skewed ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencewatch.functions import geometry as G
from fencewatch.operators.common import shared_column

# Upper bound on the bytes of an index that is broadcast.
MAX_BROADCAST_BYTES = 64 << 20

# What one edge and one listed zone or cell take in memory, roughly.
EDGE_BYTES, ENTRY_BYTES = 48, 200


def cell_size_for(extent: Column, cells: float = 2.0) -> Column:
    """The power of four that cuts ``extent`` into ``cells`` to four times as many cells.

    A power of two keeps the division that finds a point's cell exact.
    """
    return F.pow(F.lit(4.0), F.floor(F.log2(F.greatest(extent / cells, F.lit(1e-9))) / 2))


def _in_cells(shapes: DataFrame, size: Column) -> DataFrame:
    """One row per cell (_size, _cx, _cy) that the box xmin to xmax, ymin to ymax of a shape touches."""

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / F.col("_size")), F.floor(F.col(high) / F.col("_size"))))

    sized = shapes.withColumn("_size", size)
    return sized.select("*", cells("xmin", "xmax").alias("_cx")).select("*", cells("ymin", "ymax").alias("_cy"))


def zone_index(zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """(_size, _cx, _cy, _cands): for each grid cell, the zones whose box touches it.

    Each candidate keeps only the edges that can matter for a point in that
    cell: those whose y-range meets the cell's y-range (only they can hold or
    be crossed at the point's height) and that do not lie wholly left of the
    cell (a ray cast towards +x never crosses them).  The even-odd parity and
    the on-edge test over these edges equal those over all edges, and a point
    walks a handful of edges instead of whole rings.  Cell bounds are exact:
    the cell sizes are powers of two.  ``cell_size`` sets one size for all.
    """
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    size = F.lit(cell_size) if cell_size else cell_size_for(extent)
    cells = _in_cells(zones.withColumn("redges", G.rings_edges(F.col("rings"))), size)
    lo_y, hi_y, lo_x = F.col("_cy") * F.col("_size"), (F.col("_cy") + 1) * F.col("_size"), F.col("_cx") * F.col("_size")
    local = F.transform(
        "redges",
        lambda ring: F.filter(
            ring,
            lambda e: (F.greatest(e.y1, e.y2) >= lo_y) & (F.least(e.y1, e.y2) <= hi_y) & (F.greatest(e.x1, e.x2) >= lo_x),
        ),
    )
    shape = F.struct("zone_name", "xmin", "xmax", "ymin", "ymax", local.alias("redges"))
    return cells.groupBy("_size", "_cx", "_cy").agg(F.collect_list(shape).alias("_cands"))


@dataclass(frozen=True)
class ZoneIndex:
    """A zones table prepared for joins: the cells of each size in use.

    Build it once with :func:`prepare` when the same zones serve many joins
    (for example every micro-batch of a stream); the index is checkpointed,
    so later joins read it instead of recomputing the zones.
    """

    levels: dict[float, DataFrame]


def _levels(index: DataFrame, entry_bytes: Column) -> ZoneIndex:
    """The index split by cell size, marked for broadcast when all of it is small enough."""
    sizes = index.groupBy("_size").agg(F.sum(entry_bytes + ENTRY_BYTES).alias("bytes")).collect()
    small = sum(r["bytes"] for r in sizes) <= MAX_BROADCAST_BYTES
    levels = {r["_size"]: index.where(F.col("_size") == r["_size"]).drop("_size") for r in sorted(sizes)}
    return ZoneIndex({size: F.broadcast(level) if small else level for size, level in levels.items()})


def _shape_bytes() -> Column:
    edges = F.flatten(F.transform("_cands", lambda z: F.transform(z.redges, F.size)))
    return F.aggregate(edges, F.lit(0).cast("long"), lambda n, size: n + size) * EDGE_BYTES + F.size("_cands") * ENTRY_BYTES


def prepare(zones: DataFrame, cell_size: float | None = None) -> ZoneIndex:
    return _levels(zone_index(zones, cell_size).checkpoint(eager=True), _shape_bytes())


def _with_candidates(points: DataFrame, index: ZoneIndex, px: Column, py: Column) -> DataFrame:
    """Add the point as _px, _py and ``_cands``, what the index lists for it at any cell size (NULL for nothing)."""
    out = points.withColumns({"_px": px, "_py": py})
    for i, (size, level) in enumerate(index.levels.items()):
        out = out.withColumns({"_cx": F.floor(F.col("_px") / size), "_cy": F.floor(F.col("_py") / size)})
        out = out.join(level.withColumnRenamed("_cands", f"_cands{i}"), ["_cx", "_cy"], "left").drop("_cx", "_cy")
    found = F.filter(F.array(*[f"_cands{i}" for i in range(len(index.levels))]), lambda c: c.isNotNull())
    return out.withColumn("_cands", F.flatten(found)).select(*points.columns, "_px", "_py", "_cands")


def classify(
    points: DataFrame, zones: DataFrame | ZoneIndex, px: Column, py: Column, cell_size: float | None = None
) -> DataFrame:
    """Add ``_hits``: one struct per zone whose bounding box holds the row's point.

    Each hit has zone_name, inside (strictly inside), on_edge (on an edge or
    vertex of any ring) and on_vertex (equal to a position of a ring).  Rows
    whose point is NULL or in no box get an empty array; no row is dropped.
    ``zones`` is a zones table or a :class:`ZoneIndex` built from one.
    """
    if not isinstance(zones, ZoneIndex):
        zones = _levels(zone_index(zones, cell_size), _shape_bytes())
    if not zones.levels:
        none = "array<struct<zone_name:string,inside:boolean,on_edge:boolean,on_vertex:boolean>>"
        return points.withColumn("_hits", F.array().cast(none))
    joined = _with_candidates(points, zones, px, py)
    return joined.select(*points.columns, _hits_column(joined.schema["_cands"].dataType).alias("_hits"))


def _hits_column(cands_type) -> Column:
    """Per candidate zone in the row's cell: name, inside, on_edge, on_vertex."""

    def build() -> Column:
        x, y = F.col("_px"), F.col("_py")

        def hit(z):
            cls = G.classify_point(z.redges, x, y)
            return F.struct(
                z.zone_name.alias("zone_name"),
                cls.inside.alias("inside"),
                cls.on_edge.alias("on_edge"),
                F.when(cls.on_edge, G.is_edge_end(z.redges, x, y)).otherwise(F.lit(False)).alias("on_vertex"),
            )

        in_box = F.filter(
            F.coalesce(F.col("_cands"), F.array().cast(cands_type)),
            lambda z: (x >= z.xmin) & (x <= z.xmax) & (y >= z.ymin) & (y <= z.ymax),
        )
        return F.transform(in_box, hit)

    return shared_column("zone_hits:" + cands_type.simpleString(), build)


def containing_zones(hits: Column) -> Column:
    """Sorted names (binary UTF-8 order) of the zones that strictly contain the point."""
    return F.array_sort(F.transform(F.filter(hits, lambda h: h.inside), lambda h: h.zone_name))


def with_zones(points: DataFrame, zones: DataFrame | ZoneIndex, location: str = "location", cell_size: float | None = None) -> DataFrame:
    """Add ``zones_in``: the zones strictly containing the row's stored point.

    Containment is planar on doubles, x = longitude and y = latitude, by the
    even-odd rule per ring: inside the outer ring, inside no hole, and on no
    edge or vertex of any ring.  A NULL location is in no zone.
    """
    loc = F.col(location)
    hits = classify(points, zones, loc.x, loc.y, cell_size)
    return hits.select(*points.columns, containing_zones(F.col("_hits")).alias("zones_in"))


def _pair(rows: DataFrame, columns: list[str], found: Column, name: str) -> DataFrame:
    """One row of ``columns`` and ``name`` per element of the array ``found``.

    A plain explode makes Spark first drop the rows with empty arrays, and for
    that it works out the array twice.  The outer form does so once.
    """
    return rows.select(*columns, F.posexplode_outer(found).alias("_place", name)).where("_place IS NOT NULL").drop("_place")


def join_within(points: DataFrame, zones: DataFrame | ZoneIndex, location: str = "location", cell_size: float | None = None) -> DataFrame:
    """One row per (row, zone) where the zone strictly contains the row's stored point.

    Overlapping zones give one pair each; the result does not depend on the
    number, size or order of zones.
    """
    located = with_zones(points, zones, location, cell_size)
    return _pair(located, points.columns, F.col("zones_in"), "zone_name")


def join_contains(points: DataFrame, zones: DataFrame, cell_size: float | None = None) -> DataFrame:
    """As :func:`join_within`, with the point built from the stored decimal
    longitude and latitude converted to doubles.

    The conversion goes through the decimal's text, which parses to the
    nearest double; a direct decimal-to-double cast divides by a power of ten
    and can land one unit in the last place away, moving a vertex point off
    its vertex.
    """
    lon = F.col("longitude").cast("string").cast("double")
    lat = F.col("latitude").cast("string").cast("double")
    hits = classify(points, zones, lon, lat, cell_size)
    return _pair(hits, points.columns, containing_zones(F.col("_hits")), "zone_name")


def edge_index(zones: DataFrame, limit: float) -> ZoneIndex:
    """For each grid cell, the edges of any ring that a point in the cell may have within ``limit``.

    Each edge uses the cell size that fits it, widened by the limit, so long
    and short edges alike add at most nine index rows.
    """
    edges = zones.select("zone_name", F.explode(F.flatten(G.rings_edges(F.col("rings")))).alias("e")).select("zone_name", "e.*")
    # A little wider than the limit, so that rounding cannot lose an edge at it.
    reach = limit * (1 + 1e-9)
    wide = edges.withColumns(
        {
            "xmin": F.least("x1", "x2") - reach,
            "xmax": F.greatest("x1", "x2") + reach,
            "ymin": F.least("y1", "y2") - reach,
            "ymax": F.greatest("y1", "y2") + reach,
        }
    )
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    cells = _in_cells(wide, cell_size_for(extent, cells=0.5))
    edge = F.struct("zone_name", "x1", "y1", "x2", "y2")
    index = cells.groupBy("_size", "_cx", "_cy").agg(F.collect_list(edge).alias("_cands"))
    return _levels(index, F.size("_cands") * (EDGE_BYTES + ENTRY_BYTES))


def nearby_zones(points: DataFrame, zones: DataFrame, limit: float, location: str = "location") -> DataFrame:
    """One row per (row, zone) whose stored point is not strictly inside the zone but within ``limit`` of it.

    ``degrees`` is the planar distance to the nearest point on any edge of any
    ring, so a point in a hole is near the zone around it, and a point on an
    edge is at distance 0.  A NULL location is near nothing.
    """
    located = with_zones(points, zones, location)
    index = edge_index(zones, limit)
    if not index.levels:
        return located.select(*points.columns, F.lit("").alias("zone_name"), F.lit(0.0).alias("degrees")).where(F.lit(False))
    x, y = F.col("_px"), F.col("_py")
    near = F.transform(
        F.filter("_cands", lambda e: ~F.array_contains("zones_in", e.zone_name)),
        lambda e: F.struct(G.edge_distance(e, x, y).alias("degrees"), e.zone_name.alias("zone_name")),
    )
    loc = F.col(location)
    found = _with_candidates(located, index, loc.x, loc.y).select(
        *points.columns, F.filter(near, lambda n: n.degrees <= limit).alias("_near")
    )
    nearest = F.transform(
        F.array_distinct(F.transform("_near", lambda n: n.zone_name)),
        lambda name: F.array_min(F.filter("_near", lambda n: n.zone_name == name)),
    )
    return found.select(*points.columns, F.explode(nearest).alias("_n")).select(*points.columns, "_n.zone_name", "_n.degrees")


def boundary_pairs(points: DataFrame, zones: DataFrame, location: str = "location") -> DataFrame:
    """One row per (row, zone) whose point lies exactly on an edge or vertex of the zone."""
    loc = F.col(location)
    hits = classify(points, zones, loc.x, loc.y)
    on = _pair(hits, points.columns, F.filter("_hits", lambda h: h.on_edge), "h")
    return on.select(*points.columns, F.col("h.zone_name").alias("zone_name"), F.col("h.on_vertex").alias("on_vertex"))
