"""Nested experiment records: flattening and the common listen table.

Nested records keep user and device facts in two maps whose values are a
union of text, long and double (``member0``, ``member1``, ``member2``).  A flat
field is looked up by its exact name, first in ``userDetails`` and, when that
map lacks the key, in ``deviceDetails``.  Wide types are kept (long ids,
double durations and coordinates).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import calendar

TEXT_FIELDS = ["firstName", "lastName", "gender", "city", "state", "zip", "userAgent"]


def detail(name: str) -> Column:
    """The union value of key ``name``: from userDetails if it has the key, else deviceDetails."""
    u, d = F.col("userDetails"), F.col("deviceDetails")
    return F.when(F.coalesce(F.map_contains_key(u, F.lit(name)), F.lit(False)), F.try_element_at(u, F.lit(name))) \
        .otherwise(F.try_element_at(d, F.lit(name)))


def as_text(v: Column) -> Column:
    """First non-NULL member as text: a long as its decimal digits, a double in
    its shortest round-trip form."""
    return F.coalesce(v["member0"], v["member1"].cast("string"), v["member2"].cast("string"))


def as_long(v: Column) -> Column:
    """``member1``, or ``member0`` when it holds a whole number."""
    text = v["member0"]
    return F.coalesce(v["member1"], F.when(text.rlike(r"^-?[0-9]{1,19}$"), text.try_cast("long")))


def as_double(v: Column) -> Column:
    """``member2``, or ``member1`` as a double."""
    return F.coalesce(v["member2"], v["member1"].cast("double"))


def flatten_nested(records: DataFrame) -> DataFrame:
    """Nested records to flat rows with the flat field names and wide types."""
    song = F.col("songProperties")
    names = {n: as_text(detail(n)).alias(n) for n in TEXT_FIELDS}
    return records.select(
        "record_type", "ts", "userId", "sessionId", "page", "auth", "method", "status", "level",
        "itemInSession",
        names["firstName"], names["lastName"], names["gender"],
        as_long(detail("registration")).alias("registration"),
        names["city"], names["state"], names["zip"], names["userAgent"],
        as_double(detail("lon")).alias("lon"),
        as_double(detail("lat")).alias("lat"),
        song["artist"].alias("artist"), song["title"].alias("song"),
        song["duration"].alias("duration"),
        "tag", "success",
    )


UNIFIED_COLUMNS = ["source", "userId", "sessionId", "artist", "song", "duration", "t", "level", "tag"]


def unify_listens(lake: DataFrame, records: DataFrame) -> DataFrame:
    """Song plays of the flat lake and of the nested Listen records in one table."""
    flat = lake.select(
        F.lit("lake").alias("source"), F.col("userId").cast("long").alias("userId"),
        "sessionId", "artist", "song", F.col("duration").cast("double").alias("duration"),
        calendar.event_time(F.col("ts")).alias("t"), "level", F.lit(None).cast("string").alias("tag"))
    nested = flatten_nested(records.where(F.col("record_type") == "Listen")).select(
        F.lit("nested").alias("source"), "userId", F.col("sessionId").cast("string").alias("sessionId"),
        "artist", "song", "duration", calendar.event_time(F.col("ts")).alias("t"), "level", "tag")
    return flat.unionByName(nested)
