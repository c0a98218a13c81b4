"""Declared schemas and column lists shared by every job."""

from pyspark.sql import types as T

# The twenty fields of one feed object, in the feed's own order.
FEED_FIELDS = [
    "incident_id",
    "case_number",
    "incident_datetime",
    "incident_type_primary",
    "incident_description",
    "clearance_type",
    "address_1",
    "address_2",
    "city",
    "state",
    "zip",
    "country",
    "latitude",
    "longitude",
    "created_at",
    "updated_at",
    "location",
    "hour_of_day",
    "day_of_week",
    "parent_incident_type",
]

# Feed fields holding a time, parsed as timestamp_ntz on load.
TIME_FIELDS = ["incident_datetime", "created_at", "updated_at"]

# All-text schema used to read landed JSON responses.
FEED_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])

COORD = T.DecimalType(18, 15)

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

# Stored current state of incidents, one row per incident_id.
INCIDENT_COLUMNS = [
    "incident_id",
    "case_number",
    "incident_datetime",
    "incident_type_primary",
    "incident_description",
    "clearance_type",
    "address_1",
    "address_2",
    "city",
    "state",
    "zip",
    "country",
    "latitude",
    "longitude",
    "created_at",
    "updated_at",
    "location",
    "hour_of_day",
    "day_of_week",
    "parent_incident_type",
    "loaded_at",
    "latitude_text",
    "longitude_text",
]

INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("incident_datetime", T.TimestampNTZType()),
        T.StructField("incident_type_primary", T.StringType()),
        T.StructField("incident_description", T.StringType()),
        T.StructField("clearance_type", T.StringType()),
        T.StructField("address_1", T.StringType()),
        T.StructField("address_2", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", COORD),
        T.StructField("longitude", COORD),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("location", POINT),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("parent_incident_type", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("latitude_text", T.StringType()),
        T.StructField("longitude_text", T.StringType()),
    ]
)

# Staging keeps the feed text but types the key, the hour and the coordinates.
STAGING_COLUMNS = [c for c in INCIDENT_COLUMNS if c != "loaded_at"]

# The sent ledger: what was announced, when, and how long the message was.
LEDGER_COLUMNS = [
    "incident_id",
    "case_number",
    "incident_datetime",
    "incident_description",
    "address_1",
    "latitude",
    "longitude",
    "length_tweet",
    "sent_at",
]

LEDGER_SCHEMA = T.StructType([f for f in INCIDENT_SCHEMA.fields if f.name in LEDGER_COLUMNS[:-2]]
                             + [T.StructField("length_tweet", T.IntegerType()),
                                T.StructField("sent_at", T.TimestampNTZType())])

# One outbox row per message: the ledger fields without sent_at, plus the text.
OUTBOX_COLUMNS = LEDGER_COLUMNS[:-2] + ["length_tweet", "message"]

# GeoJSON FeatureCollection as read from an uploaded file.  Coordinates stay as
# JSON text until the geometry type says how deep the nesting is.
GEOJSON_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("coordinates", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)

RINGS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
LINE = T.ArrayType(T.ArrayType(T.DoubleType()))
