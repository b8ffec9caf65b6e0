"""Feed-health and daily traffic measures over broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import calendar

TS_ONLY = T.StructType([T.StructField("ts", T.StringType(), True)])


def hourly_topic_volume(messages: DataFrame) -> DataFrame:
    """Messages, empty payloads and payload bytes per topic and broker hour."""
    size = F.octet_length("value")
    return messages.groupBy("topic", calendar.hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull() | (size == 0)).alias("empty"),
        F.sum(F.coalesce(size, F.lit(0))).cast("long").alias("bytes"),
    )


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add the event time ``t`` of each record; only ``ts`` is decoded, which
    gives the same value as the full decoding of any topic."""
    ts = F.from_json(F.col("value").cast("string"), TS_ONLY)["ts"]
    return messages.withColumn("t", calendar.event_time(ts))


def arrival_lateness(messages: DataFrame) -> DataFrame:
    """Per topic and event date: messages, mean and max lateness (broker time
    minus event time, seconds), how many came over an hour late and how many
    carry a broker time before the event."""
    rows = with_event_time(messages.where(F.col("topic").isin(*schemas.TOPICS))).where(
        F.col("t").isNotNull())
    late = (F.unix_micros("timestamp") - F.unix_micros("t")) / F.lit(1e6)
    return rows.groupBy("topic", calendar.event_date("t").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(late).alias("mean_lateness"),
        F.max(late).alias("max_lateness"),
        F.count_if(late > 3600).alias("over_hour"),
        F.count_if(late < 0).alias("ahead"),
    )


def missed_by_hourly_load(messages: DataFrame, load_delay_minutes: int = 150) -> DataFrame:
    """Per hour label: listen messages, and those that reached the broker at
    or after the hourly load of their hour (clock hour start plus
    ``load_delay_minutes``)."""
    listen = messages.where(F.col("topic") == schemas.LISTEN).select(
        F.col("timestamp").alias("broker_time"), "value")
    t = with_event_time(listen).where(F.col("t").isNotNull())
    load_at = calendar.hour_start("t") + F.expr(f"interval {load_delay_minutes} minutes")
    return t.groupBy(
        calendar.event_year("t").alias("year"), calendar.event_month("t").alias("month"),
        calendar.event_day("t").alias("day"), calendar.event_hour("t").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("broker_time") >= load_at).alias("missed"),
    )


def warehouse_latency(messages: DataFrame, load_delay_minutes: int = 150) -> DataFrame:
    """Per event hour, minutes from its last message's broker time to its load.

    An hour is loaded once, ``load_delay_minutes`` after it starts.  ``minutes``
    is NULL where the last message came at or after that run, so that no
    scheduled run carries it.
    """
    hours = with_event_time(messages).where(F.col("t").isNotNull()).groupBy(
        calendar.hour_start("t").alias("start")).agg(F.max("timestamp").alias("last_message"))
    left = F.unix_micros("start") + F.lit(load_delay_minutes * 60_000_000) - F.unix_micros("last_message")
    return hours.select(
        calendar.event_year("start").alias("year"),
        calendar.event_month("start").alias("month"),
        calendar.event_day("start").alias("day"),
        calendar.event_hour("start").alias("hour"),
        "last_message",
        F.when(left > 0, left / F.lit(6e7)).alias("minutes"))


def anonymous_traffic_share(page_views: DataFrame) -> DataFrame:
    """Daily page requests and the share made while logged out."""
    return page_views.groupBy(calendar.event_date("t").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("auth") == "Logged Out").alias("logged_out"),
    ).withColumn("share", F.col("logged_out") / F.col("requests"))


def login_success_rate(auth_rows: DataFrame) -> DataFrame:
    """Daily login attempts, successes and success rate."""
    rows = auth_rows.where(F.col("success").isNotNull())
    return rows.groupBy(calendar.event_date("t").alias("date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("success") == "true").alias("successes"),
    ).withColumn("rate", F.col("successes") / F.col("attempts"))


SUBSCRIPTION_PAGES = {
    "upgrades": "Submit Upgrade",
    "downgrades": "Submit Downgrade",
    "cancellations": "Cancellation Confirmation",
}


def subscription_changes(page_views: DataFrame) -> DataFrame:
    """Daily upgrades, downgrades and cancellations submitted, with the users
    involved."""
    pages = list(SUBSCRIPTION_PAGES.values())
    rows = page_views.where(F.col("page").isin(*pages))
    return rows.groupBy(calendar.event_date("t").alias("date")).agg(
        *[F.count_if(F.col("page") == p).alias(n) for n, p in SUBSCRIPTION_PAGES.items()],
        F.count_distinct("userId").alias("users"),
    )
