"""The end-to-end slice: replay song plays as messages, decode, load, rank.

This exercises the whole ingest chain on any table of song plays: rows are
encoded as ``listen_events`` messages, decoded and enriched exactly as the
stream ingest does, projected to the warehouse columns, and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import decode, encode, listening


def top_songs_after_replay(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of ``plays`` after an encode/decode round trip,
    with listeners and seconds; ties by artist then song ascending."""
    messages = encode.encode_messages(plays, schemas.LISTEN)
    fact = decode.warehouse_projection(decode.enrich_events(messages, schemas.LISTEN))
    top = listening.top_played(
        fact, k=k,
        extra={"listeners": F.count_distinct("userId"), "seconds": F.sum("duration")},
    )
    return top.select("rank", "artist", "song", "plays", "listeners", "seconds")
