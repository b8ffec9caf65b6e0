"""One history of user activity from all four topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import decode

VALUES = {"userId": "int", "itemInSession": "int", "artist": "string", "song": "string", "duration": "float", "success": "string"}


def _action(topic: str) -> Column:
    """The page that a message of the topic stands for."""
    if topic == schemas.PAGE_VIEW:
        return F.col("page")
    if topic == schemas.LISTEN:
        return F.lit("NextSong")
    if topic == schemas.AUTH:
        return F.lit("Login")
    change = F.when(F.col("level") == "paid", "Submit Upgrade").otherwise("Submit Downgrade")
    return F.when(F.col("auth") == "Cancelled", "Cancellation Confirmation").otherwise(change)


def activity_history(messages: DataFrame) -> DataFrame:
    """Each action once, whichever topics it was sent to or survived in.

    An action is a session, a time and a page.  ``page_views`` and ``messages`` count
    its records in the page-view topic and in the others; each other column holds the
    first value that is known, from page views first, then in order of the records.
    """

    def rows(topic: str) -> DataFrame:
        decoded = decode.decode_topic(messages, topic, keep=["partition", "offset"])
        values = [(F.col(c) if c in decoded.columns else F.lit(None)).cast(kind).alias(c) for c, kind in VALUES.items()]
        order = F.struct(F.lit(topic != schemas.PAGE_VIEW).alias("other"), "partition", "offset", F.lit(topic).alias("topic"))
        return decoded.where("t is not null and sessionId is not null").select("sessionId", "t", _action(topic).alias("action"), *values, order.alias("order"))

    together = reduce(DataFrame.unionByName, map(rows, schemas.TOPICS))
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("order"))).alias(c) for c in VALUES]
    return together.groupBy("sessionId", "t", "action").agg(
        *first, F.count_if(~F.col("order.other")).alias("page_views"), F.count_if(F.col("order.other")).alias("messages"))
