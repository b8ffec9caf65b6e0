"""Serialising event rows back into topic messages, for replay.

The inverse of decoding: each row becomes one JSON object holding the topic's
payload fields (``longitude``/``latitude`` written as ``lon``/``lat``), so that
decoding the message returns the row's fields exactly.  NULL fields are
omitted.  Text fields travel as JSON strings, which decode to the same text;
32-bit floats are written in their shortest form, which reads back to the same
32-bit value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas


def encode_messages(df: DataFrame, topic: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``topic`` to ``(topic, value)`` messages with a binary JSON value."""
    schema = schemas.TOPIC_SCHEMAS[topic]
    payload = F.struct(
        *[F.col(schemas.renamed(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    return df.select(
        *keep,
        F.lit(topic).alias("topic"),
        F.to_json(payload).cast("binary").alias("value"),
    )
