"""Declared schemas. Every read binds columns by name to one of these; nothing
is inferred."""

from pyspark.sql import types as T

# Catalog snapshot: one row per object per load.
CATALOG_COLUMNS = [
    "norad_cat_id",
    "object_name",
    "epoch",
    "mean_motion",
    "eccentricity",
    "inclination",
    "ra_of_asc_node",
    "arg_of_pericenter",
    "mean_anomaly",
    "bstar",
    "object_type",
    "fetched_at",
]

CATALOG = T.StructType(
    [
        T.StructField("norad_cat_id", T.IntegerType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("epoch", T.StringType()),
        T.StructField("mean_motion", T.DoubleType()),
        T.StructField("eccentricity", T.DoubleType()),
        T.StructField("inclination", T.DoubleType()),
        T.StructField("ra_of_asc_node", T.DoubleType()),
        T.StructField("arg_of_pericenter", T.DoubleType()),
        T.StructField("mean_anomaly", T.DoubleType()),
        T.StructField("bstar", T.DoubleType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Stored catalog table: the catalog plus its UTC load day (partition column).
CATALOG_TABLE = T.StructType(CATALOG.fields + [T.StructField("fetch_date", T.DateType())])

POSITION_COLUMNS = ["name", "norad_id", "latitude", "longitude", "altitude_km", "timestamp"]

POSITION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("norad_id", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude_km", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Stored position table: positions plus their UTC event day (partition column).
POSITION_TABLE = T.StructType(POSITION.fields + [T.StructField("event_date", T.DateType())])

TLE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("line1", T.StringType()),
        T.StructField("line2", T.StringType()),
    ]
)

# Raw messages of the position topic, as a broker hands them out.
MESSAGE = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

STAGED_RECORD = T.StructType(
    [
        T.StructField("norad_cat_id", T.IntegerType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("object_type", T.StringType()),
    ]
)

# Staging document: JSON Lines, one envelope of records per line.
STAGING_ENVELOPE = T.StructType(
    [
        T.StructField("envelope_seq", T.LongType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("satellites", T.ArrayType(STAGED_RECORD)),
    ]
)

SUMMARY = T.StructType(
    [
        T.StructField("generated_at", T.StringType()),
        T.StructField("total_objects", T.LongType()),
        T.StructField("by_type", T.MapType(T.StringType(), T.LongType())),
        T.StructField("object_names", T.ArrayType(T.StringType())),
    ]
)

# Position log entries: positions whose time is ISO-8601 text with an offset.
POSITION_LOG = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("norad_id", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude_km", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

REJECT = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)
