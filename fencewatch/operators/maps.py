"""Map files: one GeoJSON file per zone with its polygon and the incidents inside it.

A file is written line by line, one feature a line, so neither writing nor
reading holds a whole zone in memory, and Spark can split a large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.operators import spatial

PROPERTIES = ["incident_id", "incident_datetime", "incident_type_primary", "incident_description", "address_1"]
POINT = (
    "geometry struct<coordinates: array<double>>, properties struct<incident_id: bigint, incident_datetime: timestamp_ntz, "
    "incident_type_primary: string, incident_description: string, address_1: string>"
)
MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _feature(kind: str, coordinates: Column, properties: list[str]) -> Column:
    geometry = F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), F.struct(*properties).alias("properties"))
    return F.to_json(feature, MICROSECONDS | {"ignoreNullFields": "false"})


def _file_key(zone_name: Column) -> Column:
    """A readable name that is safe on any file system, and a digest that tells apart names which look alike in it."""
    readable = F.left(F.regexp_replace(F.lower(zone_name), "[^a-z0-9]+", "-"), F.lit(40))
    return F.concat_ws("-", readable, F.md5(zone_name.cast("binary")))


def write_map_files(incidents: DataFrame, zones: DataFrame, folder: str) -> None:
    """Write a FeatureCollection per zone into ``folder``, replacing the files of the run before.

    The zone's polygon comes first, with its name, then a point for each
    incident strictly inside; an incident inside two zones is in both files.
    Missing values are JSON nulls.  Each file lies in a folder of its own and
    is written by one task, which passes its lines on one by one.
    """
    frame = zones.select(
        _file_key(F.col("zone_name")).alias("map"),
        F.stack(
            F.lit(3),
            *[F.lit(0), F.lit('{"type":"FeatureCollection","features":[')],
            *[F.lit(1), _feature("Polygon", F.col("rings"), ["zone_name"])],
            *[F.lit(3), F.lit("]}")],
        ).alias("part", "line"),
    )
    inside = spatial.join_within(incidents.select(*PROPERTIES, "location"), zones)
    point = _feature("Point", F.array("location.x", "location.y"), PROPERTIES)
    points = inside.select(_file_key(F.col("zone_name")).alias("map"), F.lit(2).alias("part"), F.concat(F.lit(","), point).alias("line"))
    lines = frame.unionByName(points).repartition("map").sortWithinPartitions("map", "part")
    lines.select("map", "line").write.mode("overwrite").partitionBy("map").text(folder)


def read_map_files(spark: SparkSession, folder: str) -> DataFrame:
    """(zone_name, incident_id, longitude, latitude, ...) of every point in the map files; a damaged line fails the job."""
    lines = spark.read.schema("line string, map string").text(folder, lineSep="\n")
    strict = MICROSECONDS | {"mode": "FAILFAST"}
    names = lines.where(F.startswith("line", F.lit('{"type":"Feature",'))).select(
        "map", F.from_json("line", "properties struct<zone_name: string>", strict)["properties"]["zone_name"].alias("zone_name")
    )
    point = F.from_json(F.ltrim("line", F.lit(",")), POINT, strict)
    points = lines.where(F.startswith("line", F.lit(","))).select("map", point.alias("point"))
    at = F.col("point.geometry.coordinates")
    id_column, *others = [F.col(f"point.properties.{name}") for name in PROPERTIES]
    return points.join(names, "map").select("zone_name", id_column, at[0].alias("longitude"), at[1].alias("latitude"), *others)
