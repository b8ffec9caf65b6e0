"""Data-quality operators: validation with reasons, payload profiles,
masking, partition checks and duplicate payloads.

Each payload is parsed twice at most: once into the topic's typed struct (the
same decoding as the lake) and once into a text map of its top-level keys,
which tells a key that is absent from one holding JSON ``null`` and gives the
raw value of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import calendar

RAW_MAP = T.MapType(T.StringType(), T.StringType())


def raw_map(value: Column) -> Column:
    """Top-level keys of a JSON object to their raw text (NULL for JSON null).

    NULL when the payload is NULL, empty, broken or not an object.
    """
    return F.from_json(value.cast("string"), RAW_MAP)


def _typed_and_raw(messages: DataFrame, topic: str, keep: Sequence[str]) -> DataFrame:
    schema = schemas.TOPIC_SCHEMAS[topic]
    return messages.select(
        *keep,
        F.from_json(F.col("value").cast("string"), schema).alias("d"),
        raw_map(F.col("value")).alias("m"),
    )


def rejection_reasons(topic: str) -> Column:
    """Sorted distinct reason codes for a row holding ``d`` (typed) and ``m`` (raw)."""
    schema = schemas.TOPIC_SCHEMAS[topic]
    checks: list[Column] = [
        F.when(calendar.event_time(F.col("d.ts")).isNull(), F.lit("bad_ts"))
    ]
    for f in schema.fields:
        present = F.map_contains_key(F.col("m"), F.lit(f.name)) & F.col("m")[f.name].isNotNull()
        checks.append(F.when(present & F.col(f"d.{f.name}").isNull(), F.lit(f"mistyped:{f.name}")))
    for name in schemas.REQUIRED_FIELDS[topic]:
        checks.append(F.when(F.col(f"d.{name}").isNull(), F.lit(f"missing:{name}")))
    parsed = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return F.when(F.col("m").isNull(), F.array(F.lit("unparsable"))).otherwise(parsed)


def validate_events(messages: DataFrame, topic: str) -> DataFrame:
    """One row per record of ``topic``: ``valid`` and the sorted ``reasons``."""
    rows = _typed_and_raw(messages.where(F.col("topic") == topic), topic,
                          ["topic", "partition", "offset", "value"])
    reasons = rejection_reasons(topic)
    return rows.select("topic", "partition", "offset", "value", "d", reasons.alias("reasons")).select(
        "topic", "partition", "offset", "value", "d",
        (F.size("reasons") == 0).alias("valid"), "reasons")


def validate_other_topics(messages: DataFrame) -> DataFrame:
    """One reject per record without a known topic, as ``validate_events`` gives them."""
    other = messages.where(~F.coalesce(F.col("topic").isin(*schemas.TOPICS), F.lit(False)))
    reason = F.when(raw_map(F.col("value")).isNull(), F.lit("unparsable")).otherwise(F.lit("unknown_topic"))
    return other.select("topic", "partition", "offset", "value",
                        F.lit(False).alias("valid"), F.array(reason).alias("reasons"))


def validate_all(messages: DataFrame, topics: Sequence[str] = schemas.TOPICS) -> DataFrame:
    """``validate_events`` over several topics, as one union."""
    out = None
    for topic in topics:
        part = validate_events(messages, topic).select("topic", "partition", "offset", "valid", "reasons")
        out = part if out is None else out.unionByName(part)
    return out


def payload_field_profile(messages: DataFrame, topic: str) -> DataFrame:
    """Per key of the topic's payloads: messages holding it, JSON nulls,
    mistyped values (declared keys only) and whether it is declared.

    Declared keys are counted column-wise in one aggregate; only undeclared
    keys are exploded, so the common case adds no rows.
    """
    schema = schemas.TOPIC_SCHEMAS[topic]
    names = [f.name for f in schema.fields]
    rows = _typed_and_raw(messages.where(F.col("topic") == topic), topic, []).where(
        F.col("m").isNotNull())
    aggs = []
    for n in names:
        has = F.map_contains_key(F.col("m"), F.lit(n))
        isnull = has & F.col("m")[n].isNull()
        mistyped = has & F.col("m")[n].isNotNull() & F.col(f"d.{n}").isNull()
        aggs += [F.count_if(has).alias(f"h_{n}"), F.count_if(isnull).alias(f"n_{n}"),
                 F.count_if(mistyped).alias(f"x_{n}")]
    wide = rows.agg(*aggs)
    declared = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"h_{n}").alias("messages"),
                 F.col(f"n_{n}").alias("null_values"), F.col(f"x_{n}").alias("mistyped"))
        for n in names])).alias("s")).select("s.*")
    declared = declared.select(F.lit(topic).alias("topic"), "field", F.lit(True).alias("declared"),
                               "messages", "null_values", "mistyped")
    names_arr = F.array(*[F.lit(n) for n in names])
    extra = rows.select("m", F.explode(F.array_distinct(F.filter(
        F.map_keys("m"), lambda k: ~F.array_contains(names_arr, k)))).alias("field"))
    undeclared = extra.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("m")[F.col("field")].isNull()).alias("null_values"),
    ).select(F.lit(topic).alias("topic"), "field", F.lit(False).alias("declared"),
             "messages", "null_values", F.lit(None).cast("long").alias("mistyped"))
    return declared.unionByName(undeclared)


def other_topics_profile(messages: DataFrame) -> DataFrame:
    """``payload_field_profile`` of the topics without a schema, whose keys are all
    undeclared."""
    other = messages.where(~F.col("topic").isin(*schemas.TOPICS)).select("topic", raw_map(F.col("value")).alias("m"))
    keys = other.select("topic", "m", F.explode(F.array_distinct(F.map_keys("m"))).alias("field"))
    return keys.groupBy("topic", "field").agg(
        F.lit(False).alias("declared"), F.count("*").alias("messages"),
        F.count_if(F.col("m")[F.col("field")].isNull()).alias("null_values"), F.lit(None).cast("long").alias("mistyped"))


def mask_user_details(df: DataFrame, hidden_statuses: Sequence[str] = ("Cancelled", "Logged Out")) -> DataFrame:
    """NULL the personal fields of rows whose ``auth`` is one of
    ``hidden_statuses`` (exact text); other rows and fields are unchanged."""
    hide = F.coalesce(F.col("auth").isin(*hidden_statuses), F.lit(False))
    personal = {"userId", "firstName", "lastName", "full_name", "gender", "registration"}
    return df.select(*[
        F.when(hide, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in personal else F.col(c) for c in df.columns])


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def partition_consistency(lake: DataFrame) -> DataFrame:
    """Per partition: rows, rows whose labels disagree with their own event
    time, and rows without a usable time."""
    t = calendar.event_time(F.col("ts"))
    expected = {
        "load_year": calendar.event_year(t), "load_month": calendar.event_month_name(t),
        "load_day": calendar.event_day(t), "load_hour": calendar.event_hour(t),
        "year": calendar.event_year(t), "month": calendar.event_month(t),
        "day": calendar.event_day(t), "hour": calendar.event_hour(t),
        "timestamp": calendar.timestamp_text(t),
    }
    ok = None
    for c, e in expected.items():
        cond = _same(F.col(c), e)
        ok = cond if ok is None else ok & cond
    return lake.groupBy(*schemas.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~ok).alias("mismatched"),
        F.count_if(t.isNull()).alias("no_time"),
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once per topic, with copy counts and the
    first and last broker time."""
    return (messages.where(F.col("value").isNotNull())
            .groupBy("topic", "value").agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("timestamp").alias("first_timestamp"),
                F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2))
