"""Declared schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


STR_LIST = ArrayType(StringType())
REQUIREMENTS = _s(("minimum", StringType()))

CAPTURES = _s(
    ("store_name", StringType()), ("kind", StringType()), ("key", StringType()),
    ("url", StringType()), ("status", IntegerType()), ("error", StringType()),
    ("body", StringType()), ("fetched_at", TimestampType()),
)

RAW_RELEASE = _s(
    ("store_name", StringType()), ("app_id", StringType()), ("url", StringType()),
    ("title", StringType()), ("release", StringType()),
    ("publishers", STR_LIST), ("developers", STR_LIST), ("genres", STR_LIST),
    ("description", StringType()), ("requirements", REQUIREMENTS),
    ("is_free", BooleanType()), ("price", LongType()), ("currency", StringType()),
    ("image", StringType()), ("fetched_at", TimestampType()), ("pos", IntegerType()),
)

# The landed lake adds the release-date partition columns.
RAW_LAKE = StructType(RAW_RELEASE.fields + [
    StructField("year", IntegerType(), True),
    StructField("month", IntegerType(), True),
    StructField("day", IntegerType(), True),
])

GAME = _s(
    ("game_id", LongType()), ("game_name", StringType()), ("game_url", StringType()),
    ("app_id", StringType()), ("store_id", IntegerType()), ("release_date", DateType()),
    ("game_description", StringType()), ("storage_requirements", StringType()),
    ("price", LongType()), ("currency", StringType()), ("image_url", StringType()),
)

GENRE = _s(("genre_id", LongType()), ("genre_name", StringType()))
PUBLISHER = _s(("publisher_id", LongType()), ("publisher_name", StringType()))
DEVELOPER = _s(("developer_id", LongType()), ("developer_name", StringType()))
STORE = _s(("store_id", IntegerType()), ("store_name", StringType()))

GENRE_ASSIGNMENT = _s(("genre_assignment_id", LongType()), ("genre_id", LongType()),
                      ("game_id", LongType()))
PUBLISHER_ASSIGNMENT = _s(("publisher_assignment_id", LongType()),
                          ("publisher_id", LongType()), ("game_id", LongType()))
DEVELOPER_ASSIGNMENT = _s(("developer_assignment_id", LongType()),
                          ("developer_id", LongType()), ("game_id", LongType()))

SUBSCRIBER = _s(("subscriber_id", LongType()), ("subscriber_email", StringType()),
                ("summary", BooleanType()), ("email_notifications", BooleanType()))
SUBSCRIBER_GENRE_ASSIGNMENT = _s(("subscriber_genre_assignment_id", LongType()),
                                 ("subscriber_id", LongType()), ("genre_id", LongType()))
SUBSCRIPTION_REQUEST = _s(
    ("request_id", LongType()), ("requested_at", TimestampType()), ("action", StringType()),
    ("email", StringType()), ("genres", STR_LIST), ("email_notifications", BooleanType()),
    ("summary", BooleanType()),
)

TABLES = {
    "captures": CAPTURES,
    "raw_release": RAW_RELEASE,
    "game": GAME,
    "genre": GENRE,
    "publisher": PUBLISHER,
    "developer": DEVELOPER,
    "store": STORE,
    "genre_assignment": GENRE_ASSIGNMENT,
    "publisher_assignment": PUBLISHER_ASSIGNMENT,
    "developer_assignment": DEVELOPER_ASSIGNMENT,
    "subscriber": SUBSCRIBER,
    "subscriber_genre_assignment": SUBSCRIBER_GENRE_ASSIGNMENT,
    "subscription_request": SUBSCRIPTION_REQUEST,
}

# Dimension tables and the bridges that point at them: (dimension, id column,
# name column, bridge table, bridge id column, raw list column).
DIMENSIONS = (
    ("genre", "genre_id", "genre_name", "genre_assignment", "genre_assignment_id", "genres"),
    ("publisher", "publisher_id", "publisher_name", "publisher_assignment",
     "publisher_assignment_id", "publishers"),
    ("developer", "developer_id", "developer_name", "developer_assignment",
     "developer_assignment_id", "developers"),
)

ATTRIBUTE_MAP = MapType(StringType(), StringType())
