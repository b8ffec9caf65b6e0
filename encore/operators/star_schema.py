"""The lake's plays as a star schema: plays that refer to users, songs, places and hours.

Keys are digests of the values they stand for, NULL being a value like others, so a
play gets its keys without looking anything up, and the tables can be written in any
order or again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import calendar

DETAILS = ["full_name", "gender", "level"]


def entry_key(*columns: str) -> Column:
    """Key of a combination of values; a missing value differs from every text."""
    return F.md5(F.to_json(F.struct(*columns)))


def star_tables(listens: DataFrame) -> dict[str, DataFrame]:
    """The tables users, songs, places, hours and plays, from rows with a usable time.

    A user's details are the latest that are known; of several at the same time the
    smallest text counts.  Plays hold keys, the time and the duration only.
    """
    rows = listens.withColumn("t", calendar.event_time("ts")).where("t is not null").withColumn("hour_start", calendar.hour_start("t"))
    # The smallest of (time backwards, text); rows without the detail don't count.
    latest = [F.when(F.col("userId").isNotNull(), F.min(F.when(F.col(c).isNotNull(), F.struct(-F.unix_micros("t"), c)))[c]).alias(c) for c in DETAILS]
    return {
        "users": rows.groupBy("userId").agg(*latest).withColumn("user_key", entry_key("userId")),
        "songs": rows.select("artist", "song").distinct().withColumn("song_key", entry_key("artist", "song")),
        "places": rows.select("state", "city").distinct().withColumn("place_key", entry_key("state", "city")),
        "hours": rows.select("hour_start").distinct().select(
            "hour_start", F.to_date("hour_start").alias("date"), F.hour("hour_start").alias("clock_hour"), F.dayofweek("hour_start").alias("weekday")),
        "plays": rows.select("t", "duration", "hour_start", entry_key("userId").alias("user_key"), entry_key("artist", "song").alias("song_key"),
                             entry_key("state", "city").alias("place_key")),
    }


def write_star_schema(listens: DataFrame, path: str) -> None:
    """Write each table to a folder of its name below ``path``."""
    for name, table in star_tables(listens).items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """All plays with what the other tables say about them."""
    plays, users, songs, places, hours = (spark.read.parquet(f"{path}/{name}") for name in ("plays", "users", "songs", "places", "hours"))
    joined = plays.join(users, "user_key").join(songs, "song_key").join(places, "place_key").join(hours, "hour_start")
    return joined.select("t", "hour_start", "userId", *DETAILS, "artist", "song", "state", "city", "duration")
