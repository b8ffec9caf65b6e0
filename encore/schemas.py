"""Schemas of the event model.

The four topics carry flat JSON objects.  Every field is nullable; the field
order below is the column order of the decoded rows.  ``lon`` and ``lat`` are
renamed ``longitude`` and ``latitude`` after decoding.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
F32 = T.FloatType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Field lists of the four topics, in payload order.
LISTEN_FIELDS = [
    ("artist", S), ("song", S), ("duration", F32), ("ts", S), ("sessionId", S),
    ("auth", S), ("level", S), ("itemInSession", I), ("city", S), ("zip", S),
    ("state", S), ("userAgent", S), ("lon", F32), ("lat", F32), ("userId", I),
    ("lastName", S), ("firstName", S), ("gender", S), ("registration", S),
]
AUTH_FIELDS = [
    ("ts", S), ("sessionId", S), ("level", S), ("itemInSession", I), ("city", S),
    ("zip", S), ("state", S), ("userAgent", S), ("lon", F32), ("lat", F32),
    ("userId", I), ("lastName", S), ("firstName", S), ("gender", S),
    ("registration", S), ("success", S),
]
PAGE_VIEW_FIELDS = [
    ("ts", S), ("sessionId", S), ("page", S), ("auth", S), ("method", S),
    ("status", I), ("level", S), ("itemInSession", I), ("city", S), ("zip", S),
    ("state", S), ("userAgent", S), ("lon", F32), ("lat", F32), ("userId", I),
    ("lastName", S), ("firstName", S), ("gender", S), ("registration", S),
    ("artist", S), ("song", S), ("duration", F32),
]
STATUS_CHANGE_FIELDS = [
    ("ts", S), ("sessionId", S), ("auth", S), ("level", S), ("itemInSession", I),
    ("city", S), ("zip", S), ("state", S), ("userAgent", S), ("lon", F32),
    ("lat", F32), ("userId", I), ("firstName", S), ("lastName", S), ("gender", S),
    ("registration", S),
]

LISTEN = "listen_events"
AUTH = "auth_events"
PAGE_VIEW = "page_view_events"
STATUS_CHANGE = "status_change_events"
TOPICS = (LISTEN, PAGE_VIEW, AUTH, STATUS_CHANGE)

TOPIC_SCHEMAS: dict[str, T.StructType] = {
    LISTEN: _struct(LISTEN_FIELDS),
    AUTH: _struct(AUTH_FIELDS),
    PAGE_VIEW: _struct(PAGE_VIEW_FIELDS),
    STATUS_CHANGE: _struct(STATUS_CHANGE_FIELDS),
}

# Fields that must not be NULL for a row to be valid, per topic (``ts`` is
# checked separately, as a usable event time).
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    LISTEN: ("sessionId", "level", "itemInSession", "auth", "artist", "song", "duration"),
    AUTH: ("sessionId", "level", "itemInSession", "success"),
    PAGE_VIEW: ("sessionId", "level", "itemInSession", "auth", "page", "method", "status"),
    STATUS_CHANGE: ("sessionId", "level", "itemInSession", "auth"),
}

# Derived columns, in order, appended after the payload fields.
DERIVED_COLUMNS = ["timestamp", "year", "month", "day", "hour", "full_name"]
PARTITION_COLUMNS = ["load_year", "load_month", "load_day", "load_hour"]

PARTITION_SCHEMA = _struct(
    [("load_year", I), ("load_month", S), ("load_day", I), ("load_hour", I)]
)


def renamed(name: str) -> str:
    """Column name of a payload field after decoding."""
    return {"lon": "longitude", "lat": "latitude"}.get(name, name)


def decoded_schema(topic: str) -> T.StructType:
    """Schema of the decoded, enriched rows of a topic (lake layout)."""
    fields = [(renamed(f.name), f.dataType) for f in TOPIC_SCHEMAS[topic].fields]
    fields += [("timestamp", S), ("year", I), ("month", I), ("day", I), ("hour", I),
               ("full_name", S)]
    fields += [("load_year", I), ("load_month", S), ("load_day", I), ("load_hour", I)]
    return _struct(fields)


LAKE_LISTEN_SCHEMA = decoded_schema(LISTEN)

# Warehouse fact table: the 14 loaded columns, numbers widened to 64 bits.
WAREHOUSE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("userId", T.LongType()), ("song", S), ("artist", S), ("duration", T.DoubleType()),
    ("timestamp", S), ("gender", S), ("auth", S), ("state", S), ("city", S),
    ("full_name", S), ("year", T.LongType()), ("month", T.LongType()),
    ("day", T.LongType()), ("hour", T.LongType()),
]
WAREHOUSE_SCHEMA = _struct(WAREHOUSE_COLUMNS)
WAREHOUSE_PARTITIONS = ["year", "month", "day", "hour"]

# Broker records as a source delivers them.
MESSAGE_SCHEMA = _struct([
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", I), ("offset", T.LongType()), ("timestamp", T.TimestampType()),
    ("timestampType", I),
])

# Nested records of the experiment archive.
DETAIL_VALUE = T.StructType([
    T.StructField("member0", S, True),
    T.StructField("member1", T.LongType(), True),
    T.StructField("member2", T.DoubleType(), True),
])
DETAIL_MAP = T.MapType(S, DETAIL_VALUE, True)
SONG = T.StructType([
    T.StructField("artist", S, True),
    T.StructField("title", S, True),
    T.StructField("duration", T.DoubleType(), True),
])
NESTED_SCHEMA = _struct([
    ("record_type", S), ("ts", T.LongType()), ("userId", T.LongType()),
    ("sessionId", T.LongType()), ("page", S), ("auth", S), ("method", S),
    ("status", I), ("level", S), ("itemInSession", I), ("userDetails", DETAIL_MAP),
    ("deviceDetails", DETAIL_MAP), ("songProperties", SONG), ("tag", S),
    ("success", T.BooleanType()),
])
