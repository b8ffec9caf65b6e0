"""Decoding broker records into typed, enriched event rows.

One code path serves batch and streaming: every function maps a DataFrame with
a binary ``value`` column to a DataFrame.  Parsing is permissive and drops no
row: unknown keys are ignored, keys are case-sensitive, numbers and booleans in
text fields keep their JSON text, a mistyped field becomes NULL on its own, and
a NULL, empty, broken or non-object payload gives a row of NULLs.  The payload
is parsed once per message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import calendar, names


def parse_json(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``value`` permissively into a struct column ``payload``."""
    return df.select(*keep, F.from_json(F.col("value").cast("string"), schema).alias("payload"))


def derived_columns(t: Column) -> list[Column]:
    """The calendar and name columns that follow the payload fields."""
    return [
        calendar.timestamp_text(t).alias("timestamp"),
        calendar.event_year(t).alias("year"),
        calendar.event_month(t).alias("month"),
        calendar.event_day(t).alias("day"),
        calendar.event_hour(t).alias("hour"),
        names.full_name(F.col("firstName"), F.col("lastName")).alias("full_name"),
        calendar.event_year(t).alias("load_year"),
        calendar.event_month_name(t).alias("load_month"),
        calendar.event_day(t).alias("load_day"),
        calendar.event_hour(t).alias("load_hour"),
    ]


def topic_schema(topic: str | None, schema: T.StructType | None) -> T.StructType:
    if schema is not None:
        return schema
    if topic not in schemas.TOPIC_SCHEMAS:
        raise ValueError(f"unknown topic {topic!r}; pass a schema")
    return schemas.TOPIC_SCHEMAS[topic]


def enrich_events(
    messages: DataFrame,
    topic: str | None = None,
    schema: T.StructType | None = None,
    keep: Sequence[str] = (),
    with_t: bool = False,
) -> DataFrame:
    """The whole transform of one topic's records into lake rows.

    Output: the payload fields in schema order (``lon``/``lat`` renamed), then
    ``timestamp year month day hour full_name`` and the partition labels
    ``load_year load_month load_day load_hour``.  Columns named in ``keep``
    (such as ``partition``, ``offset`` or the broker ``timestamp`` renamed by
    the caller) are carried in front; ``with_t`` appends the event time ``t``.
    Any schema holding ``ts``, ``firstName`` and ``lastName`` is accepted.
    """
    schema = topic_schema(topic, schema)
    parsed = parse_json(messages, schema, keep)
    fields = [F.col(f"payload.{f.name}").alias(schemas.renamed(f.name)) for f in schema.fields]
    flat = parsed.select(*keep, *fields, calendar.event_time(F.col("payload.ts")).alias("_t"))
    out = flat.select(
        *keep,
        *[schemas.renamed(f.name) for f in schema.fields],
        *derived_columns(F.col("_t")),
        *([F.col("_t").alias("t")] if with_t else []),
    )
    return out


def decode_topic(
    messages: DataFrame,
    topic: str,
    keep: Sequence[str] = (),
    with_t: bool = True,
) -> DataFrame:
    """Select one topic's records and decode them (batch or stream)."""
    return enrich_events(
        messages.where(F.col("topic") == F.lit(topic)), topic, keep=keep, with_t=with_t
    )


def listen_events(messages: DataFrame) -> DataFrame:
    """Song plays: the ``listen_events`` records decoded and enriched."""
    return decode_topic(messages, schemas.LISTEN, with_t=False)


def auth_events(messages: DataFrame) -> DataFrame:
    """Login attempts: the ``auth_events`` records decoded and enriched."""
    return decode_topic(messages, schemas.AUTH, with_t=False)


def page_view_events(messages: DataFrame) -> DataFrame:
    """Page requests: the ``page_view_events`` records decoded and enriched."""
    return decode_topic(messages, schemas.PAGE_VIEW, with_t=False)


def status_change_events(messages: DataFrame) -> DataFrame:
    """Account status changes: the ``status_change_events`` records decoded and enriched."""
    return decode_topic(messages, schemas.STATUS_CHANGE, with_t=False)


def unique_payloads(messages: DataFrame, topic: str) -> DataFrame:
    """One record per byte-identical payload of a topic, keeping the copy with
    the smallest ``(partition, offset)``.

    A hash aggregate with map-side combine: a payload sent many times is
    reduced within each task before the shuffle.  The position is packed into
    one exact, non-negative decimal, (partition + 2^31) * 2^64 + (offset +
    2^63), so the minimum is a plain numeric aggregate rather than a sort over
    the payload bytes; integer division unpacks it.  NULL payloads are left
    out.
    """
    dec = "decimal(38,0)"
    span, p0, o0 = (f"cast({v} as {dec})" for v in (2 ** 64, 2 ** 31, 2 ** 63))
    pos = F.expr(f"(cast(partition as {dec}) + {p0}) * {span} + (cast(offset as {dec}) + {o0})")
    picked = (
        messages.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(F.min(pos).alias("_pos"))
    )
    high = f"(_pos div {span})"
    partition = F.expr(f"cast({high} - {p0} as int)")
    offset = F.expr(f"cast(_pos - cast({high} as {dec}) * {span} - {o0} as bigint)")
    return picked.select("topic", "value", partition.alias("partition"), offset.alias("offset"))


def page_views(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Decoded page views, byte-identical payloads once, with a valid event time.

    This is the shared input of the session and audience measures.
    """
    once = unique_payloads(messages, schemas.PAGE_VIEW)
    rows = enrich_events(once, schemas.PAGE_VIEW, keep=keep, with_t=True)
    # A plain ``t IS NOT NULL`` only reads the payload, so the optimizer would
    # push it below the dedupe aggregate and re-parse every copy for each
    # reference to ``t``.  Tying it to the aggregate's output keeps the filter
    # above the dedupe, on distinct payloads.
    anchor = F.col("partition").isNotNull() if "partition" in keep else F.lit(True)
    return rows.where(F.col("t").isNotNull() == anchor)


def page_view_copies(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Decoded page views with a valid event time, resent copies included.

    For measures that only take first and last rows or distinct values, which
    copies can't change; it saves shuffling the payloads.
    """
    rows = messages.where(F.col("topic") == schemas.PAGE_VIEW)
    return enrich_events(rows, schemas.PAGE_VIEW, keep=keep, with_t=True).where(F.col("t").isNotNull())


def warehouse_projection(df: DataFrame) -> DataFrame:
    """The 14 warehouse columns, numbers widened to 64 bits."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in schemas.WAREHOUSE_COLUMNS])
