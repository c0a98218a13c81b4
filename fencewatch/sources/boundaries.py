"""Uploaded GeoJSON boundary files.

``boundary_files`` holds one row per uploaded file: ``file_name``,
``uploaded_at`` and ``body``, a GeoJSON FeatureCollection.  Files can also be
read straight from storage with :func:`read_geojson_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.schemas import GEOJSON_SCHEMA


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files as ``(file_name, uploaded_at, body)`` rows.

    The modification time stands for the upload time.
    """
    return spark.read.format("text").option("wholetext", True).load(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("value").alias("body"),
    )


def read_zone_features(files: DataFrame) -> DataFrame:
    """One row per feature of each FeatureCollection body.

    Columns: file_name, feature_no (from 0, file order), geom_type (as
    written), name (properties.name or NULL), properties (map of string
    values, empty when the file gives none), uploaded_at and coordinates (the
    geometry's coordinates as JSON text, decoded later by type).  A body that
    is not a FeatureCollection fails the job.
    """
    parsed = files.select(
        "file_name", "uploaded_at", F.from_json("body", GEOJSON_SCHEMA).alias("doc")
    )
    checked = parsed.select(
        "file_name",
        "uploaded_at",
        F.when(
            F.col("doc.type") == "FeatureCollection", F.col("doc.features")
        ).otherwise(
            F.raise_error(F.concat(F.lit("not a GeoJSON FeatureCollection: "), F.col("file_name")))
        ).alias("features"),
    )
    return checked.select(
        "file_name",
        "uploaded_at",
        F.posexplode(F.coalesce("features", F.array())).alias("feature_no", "f"),
    ).select(
        "file_name",
        F.col("feature_no").cast("int").alias("feature_no"),
        F.col("f.geometry.type").alias("geom_type"),
        F.col("f.properties")["name"].alias("name"),
        F.coalesce(F.col("f.properties"), F.create_map().cast("map<string,string>")).alias("properties"),
        "uploaded_at",
        F.col("f.geometry.coordinates").alias("coordinates"),
    )
