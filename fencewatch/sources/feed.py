"""Landed feed responses.

A poll is one request to a city's open-data feed.  Its response is a JSON
array of sparse objects whose field list arrives in a response header.  The
landed data is kept as two tables: ``feed_polls`` (one row per request, with
status, times and the header) and ``feed_rows`` (one all-text row per object,
keyed by ``poll_id`` and ``row_no``).  Landed JSON files can be read into the
same shape with :func:`read_landed_json`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fencewatch.schemas import FEED_FIELDS, FEED_SCHEMA


def header_names(header: Column) -> Column:
    """The field names of a response header such as ``["a", "b"]``.

    Names are the text inside double quotes with surrounding spaces removed;
    case is kept.  A NULL header gives NULL.
    """
    return F.transform(F.regexp_extract_all(header, F.lit(r'"([^"]*)"'), 1), lambda n: F.trim(n))


def header_fields(polls: DataFrame) -> DataFrame:
    """One row per (poll, field) named in a non-NULL header, position from 1."""
    return polls.where(F.col("fields_header").isNotNull()).select(
        "poll_id",
        F.posexplode(header_names(F.col("fields_header"))).alias("position", "field_name"),
    ).select("poll_id", (F.col("position") + 1).cast("int").alias("position"), "field_name")


def ok_polls(polls: DataFrame) -> DataFrame:
    """Polls that returned data (status 200), with one presence flag per feed field.

    ``_has_<field>`` is true when the poll's header names the field; it is
    computed once per poll, so rows only test a boolean.
    """
    fields = F.coalesce(header_names(F.col("fields_header")), F.array().cast("array<string>"))
    return polls.where(F.col("status_code") == 200).select(
        "poll_id",
        "feed_id",
        "requested_at",
        "landed_at",
        "fields_header",
        *[F.array_contains(fields, f).alias("_has_" + f) for f in FEED_FIELDS],
    )


def read_feed(polls: DataFrame, rows: DataFrame) -> DataFrame:
    """All-text feed rows of status-200 polls with the poll's metadata.

    A field not named in the poll's header is NULL, as if absent from every
    object.  Repeated rows are kept.  The poll table is small (one row per
    request) so the planner broadcasts it; the row table is never shuffled.
    """
    meta = ok_polls(polls)
    joined = rows.join(meta, "poll_id")
    return joined.select(
        "poll_id",
        "row_no",
        "feed_id",
        "requested_at",
        "landed_at",
        *[F.when(F.col("_has_" + f), F.col(f)).alias(f) for f in FEED_FIELDS],
    )


# Landed responses: one JSON array file per poll under ``poll_id=<id>/``.
LANDED_FILE_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("poll_id", T.LongType())])

# One response body: an array of objects whose values are all read as text.
RESPONSE_SCHEMA = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def parse_responses(files: DataFrame) -> DataFrame:
    """One all-text row per object of each landed response file.

    ``files`` has the whole file text in ``value`` and its ``poll_id``.  The
    text is parsed with a declared schema (objects as maps of text values),
    so fields absent from an object read as NULL and fields beyond the
    twenty feed fields are kept in ``extra_fields``; row_no is the object's
    position in the array.  A response that is not a JSON array of objects
    fails the job with the parser's error.
    """
    objects = F.from_json("value", RESPONSE_SCHEMA, {"mode": "FAILFAST"})
    exploded = files.select("poll_id", F.posexplode(objects).alias("row_no", "obj"))
    known = F.array(*[F.lit(f) for f in FEED_FIELDS])
    return exploded.select(
        "poll_id",
        F.col("row_no").cast("int").alias("row_no"),
        *[F.col("obj")[f].alias(f) for f in FEED_FIELDS],
        F.map_filter("obj", lambda k, v: ~F.array_contains(known, k)).alias("extra_fields"),
    )


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed response files (each a JSON array of objects) as all-text rows."""
    files = spark.read.format("text").option("wholetext", True).schema(LANDED_FILE_SCHEMA).load(path)
    return parse_responses(files)


# Responses land as files of one JSON object per line or as Parquet files, each row with
# its poll and its position in the response, and manifests that name the files of each
# poll.  A large response may take several files, and small ones may share a file.
ROW_FILE_SCHEMA = T.StructType([T.StructField("poll_id", T.LongType()), T.StructField("row_no", T.IntegerType()), *FEED_SCHEMA.fields])
MANIFEST_SCHEMA = T.StructType([T.StructField("poll_id", T.LongType()), T.StructField("files", T.ArrayType(T.StringType()))])


def stream_manifests(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """The manifests of landed polls as a stream, oldest first, so many files per micro-batch.

    A manifest is written after the files it names.  A response may land long
    after newer ones were read, so no manifest is too old to be read; Spark's
    own limit would skip those a week older than the newest.
    """
    options = {"maxFilesPerTrigger": files_per_trigger, "maxFileAge": "36500d", "mode": "FAILFAST"}
    return spark.readStream.schema(MANIFEST_SCHEMA).options(**options).json(path)


def manifest_rows(manifests: DataFrame) -> DataFrame:
    """The rows of the landed polls that ``manifests`` names, read from their files in parallel.

    Of Parquet files a query reads only the fields that it uses.
    """
    spark = manifests.sparkSession
    files = [r["file"] for r in manifests.select(F.explode("files").alias("file")).distinct().collect()]
    if not files:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in ROW_FILE_SCHEMA])
    columnar = [file for file in files if file.endswith(".parquet")]
    lines = [file for file in files if not file.endswith(".parquet")]
    reader = spark.read.schema(ROW_FILE_SCHEMA).option("mode", "FAILFAST")
    found = reader.parquet(*columnar) if columnar else reader.json(lines)
    if columnar and lines:
        found = found.unionByName(reader.json(lines))
    return found.join(F.broadcast(manifests.select("poll_id")), "poll_id", "left_semi")
