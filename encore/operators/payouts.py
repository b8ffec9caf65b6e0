"""Shares of the listeners' fees for the artists they played."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import calendar


def artist_payouts(listens: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per month and artist: paying listeners, seconds, and the artist's part of their fees.

    Each listener's fee for a month counts as 1 and is divided by listening time, so
    an account that plays very much moves no more than its own fee.  Rows that are
    repeated in full count once.  ``catalogue`` joins the spellings of an artist, as
    ``song_catalogue`` returns them.
    """
    seconds = F.col("duration").cast("double")
    rows = listens.where((F.col("level") == "paid") & F.col("userId").isNotNull() & F.col("song").isNotNull()
                         & (seconds > 0) & (seconds < float("inf"))).distinct()
    rows = rows.withColumn("month", F.trunc(calendar.event_time("ts"), "month")).where("month is not null")
    names = catalogue.select("artist", "catalogue_artist").distinct()
    played = rows.join(names, "artist").groupBy("month", "userId", F.col("catalogue_artist").alias("artist")).agg(F.sum(seconds).alias("seconds"))
    # One row per artist is left of each listener's month.
    part = F.col("seconds") / F.sum("seconds").over(Window.partitionBy("month", "userId"))
    return played.withColumn("fee", part).groupBy("month", "artist").agg(
        F.count("*").alias("listeners"), F.sum("seconds").alias("seconds"), F.sum("fee").alias("fees"))
