"""Live measures over the record stream, and the jobs that run them.

Windowed counts run as watermarked streaming aggregates in ``update`` mode:
each micro-batch emits the windows it changed, and a keyed sink keeps every
emitted version with its batch id, so the current value of a window is its
latest version.  State is evicted once the watermark passes a window, which
bounds it by the lateness.  Exact distinct users are kept as per-(window,
user) counters in the stream and rolled up when read.

Dropping resent copies (:mod:`encore.streaming.resent`) keeps, per payload,
only the broker time of its last copy within the horizon, so its state is
bounded by the payloads seen within the horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import decode
from encore.session import scratch_dir, use_utc
from encore.sources import tables, topics
from encore.streaming import ingest, resent


# Streaming transforms ---------------------------------------------------------

def hourly_plays(stream: DataFrame, lateness: str = "20 minutes") -> DataFrame:
    """Plays and seconds per one-hour window of event time."""
    rows = decode.enrich_events(stream.where(F.col("topic") == schemas.LISTEN), schemas.LISTEN,
                                with_t=True).where(F.col("t").isNotNull())
    return (rows.withWatermark("t", lateness)
            .groupBy(F.window("t", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("plays"), F.sum(F.col("duration").cast("double")).alias("seconds"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "plays", "seconds"))


def _page_view_stream(stream: DataFrame) -> DataFrame:
    return decode.enrich_events(stream.where(F.col("topic") == schemas.PAGE_VIEW), schemas.PAGE_VIEW,
                                keep=["value"], with_t=True).where(F.col("t").isNotNull())


def active_user_counters(stream: DataFrame, window: str = "15 minutes",
                         lateness: str = "2 hours") -> DataFrame:
    """Events per (window, user) of page views with a user."""
    rows = _page_view_stream(stream).where(F.col("userId").isNotNull())
    return (rows.withWatermark("t", lateness)
            .groupBy(F.window("t", window).alias("w"), "userId")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), "userId", "events"))


def error_rate(stream: DataFrame, window: str = "5 minutes", lateness: str = "2 hours") -> DataFrame:
    """Requests and errors (status 400 or higher) per window of page views."""
    rows = _page_view_stream(stream)
    return (rows.withWatermark("t", lateness)
            .groupBy(F.window("t", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status") >= 400).alias("errors"))
            .select(F.col("w.start").alias("window_start"), "requests", "errors"))


def closed_sessions(stream: DataFrame, gap_seconds: float = 1800, lateness: str = "2 hours") -> DataFrame:
    """Sessions per user by an inactivity gap, emitted once closed.

    Byte-identical payloads are dropped within the watermark (copies share
    their event time); the state keeps their SHA-256 digests.  ``session_window`` merges events closer than its gap;
    it is given the gap minus one millisecond so that a pause of exactly the
    gap splits sessions, as the batch sessionization does.
    """
    rows = _page_view_stream(stream).withWatermark("t", lateness)
    rows = rows.where(F.col("userId").isNotNull()).select("t", "userId", F.unhex(F.sha2("value", 256)).alias("payload"))
    rows = rows.dropDuplicates(["payload", "t"])
    gap_ms = int(gap_seconds * 1000) - 1
    return (rows.groupBy(F.session_window("t", f"{gap_ms} milliseconds").alias("s"), "userId")
            .agg(F.min("t").alias("session_start"), F.max("t").alias("session_end"),
                 F.count(F.lit(1)).alias("events"))
            .select("userId", "session_start", "session_end", "events"))


DEDUPE_OUT = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


# Keyed sinks ------------------------------------------------------------------

def versioned_sink(path: str):
    """``foreachBatch`` function that appends each batch's rows with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The last emitted version of every key of a versioned sink folder."""
    df = spark.read.schema(f"{schema}, _batch long").parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_batch")


def run_update_query(agg: DataFrame, out: str, checkpoint: str) -> None:
    q = (agg.writeStream.outputMode("update").foreachBatch(versioned_sink(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    ingest.drain([q])


# Jobs over an archived record table ---------------------------------------------

# Replaying an archive delivers all of it at once, so the watermark's lateness
# must cover the archive's whole time span for no row to count as late.
# All valid event times, years 1 to 9999, lie within this span.
WHOLE_CALENDAR = "3652059 days"


def ingest_listen_stream(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Stream-ingest the listen topic into a lake folder and read the lake back."""
    use_utc(spark)
    lake = lake or scratch_dir(spark, "lake-listen")
    q = ingest.start_ingest(spark, topics.table_source(spark, root), schemas.LISTEN, f"{lake}/data", f"{lake}/_checkpoint",
                            available_now=True, files_per_hour=1)
    ingest.drain([q])
    return tables.read_lake(spark, f"{lake}/data", schemas.decoded_schema(schemas.LISTEN))


def ingest_all_topics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream-ingest all four topics, each into its own lake folder; report
    the rows of every partition folder per topic."""
    use_utc(spark)
    out = out or scratch_dir(spark, "lake-all")
    started = ingest.start_all(spark, topics.table_source(spark, root), out, available_now=True, files_per_hour=1)
    ingest.drain(started.values())
    parts = None
    for t in schemas.TOPICS:
        rows = tables.read_lake(spark, f"{out}/{t}", schemas.decoded_schema(t))
        counted = rows.groupBy(*schemas.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("topic"), *schemas.PARTITION_COLUMNS, "rows")
        parts = counted if parts is None else parts.unionByName(counted)
    return parts


def live_hourly_plays(spark: SparkSession, root: str, lateness: str = "20 minutes") -> DataFrame:
    """Run the hourly play counts as a stream and return each window's final value."""
    use_utc(spark)
    base = scratch_dir(spark, "live-hourly")
    stream = topics.read_topic(spark, topics.table_source(spark, root))
    run_update_query(hourly_plays(stream, lateness), f"{base}/out", f"{base}/_checkpoint")
    return latest_versions(spark, f"{base}/out", ["window_start"],
                           "window_start timestamp, window_end timestamp, plays long, seconds double")


def live_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users and events per 15-minute window, from a stream."""
    use_utc(spark)
    base = scratch_dir(spark, "live-users")
    stream = topics.read_topic(spark, topics.table_source(spark, root))
    run_update_query(active_user_counters(stream, lateness=WHOLE_CALENDAR), f"{base}/out", f"{base}/_checkpoint")
    latest = latest_versions(spark, f"{base}/out", ["window_start", "userId"],
                             "window_start timestamp, userId int, events long")
    return latest.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("users"), F.sum("events").cast("long").alias("events"))


def live_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors and error rate per 5-minute window, from a stream."""
    use_utc(spark)
    base = scratch_dir(spark, "live-errors")
    stream = topics.read_topic(spark, topics.table_source(spark, root))
    run_update_query(error_rate(stream, lateness=WHOLE_CALENDAR), f"{base}/out", f"{base}/_checkpoint")
    latest = latest_versions(spark, f"{base}/out", ["window_start"],
                             "window_start timestamp, requests long, errors long")
    return latest.withColumn("rate", F.col("errors") / F.col("requests"))


def run_closed_sessions(spark: SparkSession, source: dict, out: str, gap_seconds: float = 1800,
                        lateness: str = "2 hours", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the session stream into ``out`` (append mode) and read it back."""
    use_utc(spark)
    stream = topics.read_topic(spark, source, max_per_trigger=max_files_per_trigger)
    q = (closed_sessions(stream, gap_seconds, lateness).writeStream.format("parquet")
         .option("path", f"{out}/data").option("checkpointLocation", f"{out}/_checkpoint")
         .outputMode("append").trigger(availableNow=True).start())
    ingest.drain([q])
    return spark.read.schema(
        "userId int, session_start timestamp, session_end timestamp, events long").parquet(f"{out}/data")


def stream_dedupe_messages(spark: SparkSession, root: str, horizon_seconds: int = 600) -> DataFrame:
    """Drop resent copies from the record stream and read back the kept records."""
    use_utc(spark)
    base = scratch_dir(spark, "dedupe")
    stream = topics.read_topic(spark, topics.table_source(spark, root)).select(*resent.OUT_COLUMNS)
    q = (stream.writeStream.foreachBatch(resent.batch_step(f"{base}/state", f"{base}/data", horizon_seconds))
         .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    ingest.drain([q])
    return resent.read_kept(spark, f"{base}/data")
