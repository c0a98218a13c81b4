"""From uploaded GeoJSON features to the zones table.

A zone is a named polygon.  Polygon features are zone candidates; closed
LineString outlines are kept as shapes for export but are not areas.  When
several candidates share a name, the one from the latest upload wins, so a
redrawn boundary replaces the older shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencewatch.functions import geometry as G
from fencewatch.functions.textforms import wkt_udf
from fencewatch.schemas import LINE, RINGS
from fencewatch.sources.boundaries import read_zone_features

ZONE_COLUMNS = ["zone_name", "file_name", "rings", "xmin", "xmax", "ymin", "ymax"]


def _zone_name(name: Column, file_name: Column) -> Column:
    """properties.name when present and not empty, else the file name without '.geojson'."""
    fallback = F.regexp_replace(file_name, r"\.geojson$", "")
    return F.when(name.isNotNull() & (name != ""), name).otherwise(fallback)


def _rings(geom_type: Column, coordinates: Column) -> Column:
    """Rings of a Polygon as in the file; a LineString as a single ring."""
    return (
        F.when(geom_type == "Polygon", F.from_json(coordinates, RINGS))
        .when(geom_type == "LineString", F.array(F.from_json(coordinates, LINE)))
        .otherwise(
            F.raise_error(F.concat(F.lit("unsupported geometry type: "), F.coalesce(geom_type, F.lit("NULL"))))
        )
    )


def zones_from_geojson(features: DataFrame) -> DataFrame:
    """Every Polygon or LineString feature as a joinable shape.

    Adds zone_name (naming rule of :func:`load_zones`), rings, edge_count (the
    consecutive position pairs over all rings) and the bounding box of the
    first ring.  Any other geometry type fails the job.
    """
    shaped = features.select(
        "file_name",
        "feature_no",
        _zone_name(F.col("name"), F.col("file_name")).alias("zone_name"),
        "geom_type",
        _rings(F.col("geom_type"), F.col("coordinates")).alias("rings"),
        "uploaded_at",
    )
    box = G.ring_bbox(F.element_at("rings", 1))
    return shaped.select(
        "file_name",
        "feature_no",
        "zone_name",
        "geom_type",
        "rings",
        G.edge_count(F.col("rings")).alias("edge_count"),
        *[v.alias(k) for k, v in box.items()],
        "uploaded_at",
    )


def _closed(rings: Column) -> Column:
    return F.forall(rings, lambda r: (F.size(r) >= 2) & (F.element_at(r, 1) == F.element_at(r, -1)))


def zone_candidates(files: DataFrame) -> DataFrame:
    """Polygon features with their names; fails on other types or open rings."""
    shapes = zones_from_geojson(read_zone_features(files))
    kind = F.col("geom_type")
    # The type check sits in the filter itself so that no plan can prune it.
    is_polygon = F.when(kind.isin("Polygon", "LineString"), kind == "Polygon").otherwise(
        F.raise_error(F.concat(F.lit("unsupported geometry type: "), F.coalesce(kind, F.lit("NULL"))))
    )
    polygons = shapes.where(is_polygon)
    return polygons.withColumn(
        "rings",
        F.when(_closed(F.col("rings")), F.col("rings")).otherwise(
            F.raise_error(F.concat(F.lit("ring not closed in zone "), F.col("zone_name")))
        ),
    )


def _pick(candidates: DataFrame, latest: bool) -> DataFrame:
    """One candidate per name: the latest upload (or the earliest).

    Ties go to the greater file name and later feature for the latest, the
    smaller file name and earlier feature for the earliest.  Written as an
    aggregation, so it combines map-side however many candidates share a name.
    """
    order = F.struct("uploaded_at", "file_name", "feature_no")
    value = F.struct(*[c for c in ZONE_COLUMNS if c != "zone_name"])
    pick = F.max_by(value, order) if latest else F.min_by(value, order)
    return candidates.groupBy("zone_name").agg(pick.alias("z")).select("zone_name", "z.*")


def load_zones(files: DataFrame) -> DataFrame:
    """The zones table: one polygon per name, later uploads replacing earlier ones.

    Columns: zone_name, file_name, rings (outer ring first, then holes,
    closing position kept) and the bounding box of the outer ring.
    """
    return _pick(zone_candidates(files), latest=True).select(*ZONE_COLUMNS)


def replaced_zones(files: DataFrame) -> DataFrame:
    """Names with more than one candidate: the oldest shape and the winner."""
    candidates = zone_candidates(files)
    multi = candidates.groupBy("zone_name").count().where("count > 1").select("zone_name")
    cand = candidates.join(multi, "zone_name", "left_semi")
    old = _pick(cand, latest=False).select("zone_name", F.col("rings").alias("old_rings"),
                                            *[F.col(c).alias("old_" + c) for c in ["xmin", "xmax", "ymin", "ymax"]])
    new = _pick(cand, latest=True).select("zone_name", F.col("rings").alias("new_rings"),
                                          *[F.col(c).alias("new_" + c) for c in ["xmin", "xmax", "ymin", "ymax"]])
    return old.join(new, "zone_name")


def list_zones(zones: DataFrame) -> DataFrame:
    return zones.select("zone_name", "rings")


def zone_preview(zones: DataFrame, n: int = 5) -> DataFrame:
    """The first n zones by name in binary UTF-8 order (Spark's string order)."""
    return zones.orderBy("zone_name").limit(n).select("zone_name", "file_name", "rings")


def save_zones(zones: DataFrame, path: str) -> DataFrame:
    """Write the zones table, replacing the previous one, and read it back."""
    zones.write.mode("overwrite").parquet(path)
    return zones.sparkSession.read.parquet(path)


def zones_as_wkt(shapes: DataFrame) -> DataFrame:
    """Well-known text of every shape from :func:`zones_from_geojson`.

    The number format (shortest round-trip decimal) is Python's float repr,
    applied with a vectorized UDF over the small, fixed boundary table.
    """
    return shapes.select("file_name", "feature_no", wkt_udf("geom_type", "rings").alias("wkt"))
