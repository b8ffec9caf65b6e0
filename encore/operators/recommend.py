"""Songs for a listener, from songs similar to those they played."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SONG = ["artist", "song"]


def recommend_songs(listens: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs most similar to what each listener played, without those songs.

    ``similar`` lists the songs like each song, as ``similar_songs`` returns them.  A
    song's score is the sum of its similarities to the listener's songs, added up as
    exact decimals, so it doesn't depend on their order.  Scores are summed by
    listener and song, so a listener with very many songs is spread over tasks.
    """
    played = listens.where("userId is not null and artist is not null and song is not null").select("userId", *SONG).distinct()
    found = played.join(similar.select(*SONG, "similar_artist", "similar_song", "cosine"), SONG)
    scores = found.groupBy("userId", F.col("similar_artist").alias("artist"), F.col("similar_song").alias("song")).agg(
        F.round(F.sum(F.col("cosine").cast("decimal(20,17)")), 6).cast("double").alias("score"))
    new = scores.join(played, ["userId", *SONG], "left_anti")
    order = Window.partitionBy("userId").orderBy(F.desc("score"), *SONG)
    ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("userId", "rank", *SONG, "score")
