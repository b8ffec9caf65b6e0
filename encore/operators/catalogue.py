"""One entry for all spellings of an artist and a song."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def match_key(text: str) -> str:
    """Equal for texts that differ only in case, white space or the composition of accents.

    This is Unicode's canonical caseless matching, with white space trimmed and its
    inner runs read as one space.
    """
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def match_keys(texts: pd.Series) -> pd.Series:
    return texts.map(match_key)


def _commonest(rows: DataFrame, keys: list[str], spelling: str) -> DataFrame:
    """The spelling with most plays for each key; ties go to the smallest text."""
    counts = rows.groupBy(*keys, spelling).agg(F.sum("plays").alias("plays"))
    best = F.min(F.struct((-F.col("plays")).alias("minus"), spelling))[spelling]
    return counts.groupBy(*keys).agg(best.alias(f"catalogue_{spelling}"))


def song_catalogue(listens: DataFrame) -> DataFrame:
    """Every spelling of (artist, song) with the catalogue's spelling and its plays.

    Plays without an artist or a song are left out.  Keys are made once per distinct
    spelling, not per play.
    """
    spelled = listens.where("artist is not null and song is not null").groupBy("artist", "song").agg(F.count("*").alias("plays"))
    spelled = spelled.withColumns({"_artist": match_keys("artist"), "_song": match_keys("song")})
    artists = _commonest(spelled, ["_artist"], "artist")
    songs = _commonest(spelled, ["_artist", "_song"], "song")
    joined = spelled.join(artists, "_artist").join(songs, ["_artist", "_song"])
    return joined.select("artist", "song", "catalogue_artist", "catalogue_song", "plays")
