"""Song plays whose own message was lost, rebuilt from page views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import decode

SONG_PAGE = "NextSong"


def lost_plays(messages: DataFrame) -> DataFrame:
    """Plays known from page views only, in the columns of the lake.

    A play is a session and a time.  It is lost when no listen message has both;
    its values come from the first of its page views by partition and offset.
    """
    views = decode.decode_topic(messages, schemas.PAGE_VIEW, keep=["partition", "offset"])
    views = views.where((F.col("page") == SONG_PAGE) & F.col("t").isNotNull() & F.col("sessionId").isNotNull())
    columns = schemas.LAKE_LISTEN_SCHEMA.names
    first = F.min(F.struct("partition", "offset", F.struct(*columns).alias("play")))["play"]
    plays = views.groupBy(F.col("sessionId").alias("_session"), F.col("t").alias("_t")).agg(first.alias("play"))
    listens = decode.decode_topic(messages, schemas.LISTEN).where("t is not null").select(F.col("sessionId").alias("_session"), F.col("t").alias("_t"))
    return plays.join(listens, ["_session", "_t"], "left_anti").select("play.*")
