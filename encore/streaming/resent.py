"""Dropping resent copies of a payload, JVM-side and safe for hot payloads.

A message is a copy when an earlier message of its topic (by broker time,
then partition, then offset) carries the byte-identical value no more than
the horizon before it; NULL values are never copies.  Ordered this way, the
nearest earlier message is the latest one, so a message is kept when it has
no predecessor with its payload or the predecessor is more than the horizon
older.

The predecessor comes from :func:`encore.operators.ordered.with_neighbors`
keyed by ``(topic, value)`` and bucketed by broker hour, so a payload resent
a huge number of times is spread over many tasks.

As a stream, each micro-batch runs the same batch rule over its rows plus a
small state table: the latest broker time of every payload seen within the
horizon of the newest broker time so far.  Payloads stand there, and in all that
is shuffled, as their SHA-256 digests; the messages themselves stay in place and
only the copies found are taken out.  The state is rewritten per batch
in a new folder and committed through a log, so a replayed batch reads the
state it started from, and its output rows are keyed by ``(topic, partition,
offset)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import ordered
from encore.operators.totals import attach_total
from encore.session import cut_lineage

OUT_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
MESSAGE_ID = ["topic", "partition", "offset"]
STATE_SCHEMA = "topic string, payload binary, timestamp timestamp"
LOG_SCHEMA = "batch_id long, state string"
# Remembered payloads sort before every real message of the same broker time.
STATE_PARTITION = -(2 ** 31)
STATE_OFFSET = -(2 ** 63)
# Most message ids that are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 500_000


def copy_flags(rows: DataFrame, horizon_seconds: int, bucket_seconds: int = 3600, payload: str = "value") -> DataFrame:
    """Add ``is_copy`` to messages with a non-NULL ``payload``."""
    linked = ordered.with_neighbors(
        rows, keys=["topic", payload], order=["timestamp", "partition", "offset"],
        bucket=ordered.hour_bucket("timestamp", bucket_seconds), carry=["timestamp"], next=False)
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    return linked.withColumn("is_copy", F.col("has_prev") & (gap <= F.lit(horizon_seconds * 1_000_000)))


def drop_copies(messages: DataFrame, horizon_seconds: int = 600) -> DataFrame:
    """Batch form: every message that is not a copy."""
    base = messages.select(*OUT_COLUMNS)
    flagged = copy_flags(base.where(F.col("value").isNotNull()), horizon_seconds)
    kept = flagged.where(~F.col("is_copy")).select(*OUT_COLUMNS)
    return kept.unionByName(base.where(F.col("value").isNull()))


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload``, the digest of a message's value."""
    return messages.withColumn("payload", F.unhex(F.sha2("value", 256)))


def _sent_if_few(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without(messages: DataFrame, copies: DataFrame) -> DataFrame:
    """The messages that aren't among ``copies`` (message id, timestamp, payload)."""
    found = with_payload(messages).join(_sent_if_few(copies), [*MESSAGE_ID, "timestamp", "payload"], "left_anti")
    return found.select(*OUT_COLUMNS)


def _log(spark: SparkSession, state_root: str) -> list:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{state_root}/log/*").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def batch_step(state_root: str, out: str, horizon_seconds: int = 600):
    """``foreachBatch`` function applying the rule with the remembered payloads."""
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = [r for r in _log(spark, state_root) if r["batch_id"] < batch_id]
        base = batch.select(*OUT_COLUMNS)
        columns = [*MESSAGE_ID, "timestamp", "payload"]
        # A record delivered twice is no copy of itself.
        rows = with_payload(base.where(F.col("value").isNotNull())).select(*columns).distinct().withColumn("_state", F.lit(False))
        seen = with_payload(base.where(F.col("value").isNotNull())).select("topic", "payload", "timestamp")
        if log:
            last = max(log, key=lambda r: r["batch_id"])
            remembered = spark.read.schema(STATE_SCHEMA).parquet(f"{state_root}/state/{last['state']}")
            rows = rows.unionByName(remembered.select(
                "topic", F.lit(STATE_PARTITION).cast("int").alias("partition"),
                F.lit(STATE_OFFSET).cast("long").alias("offset"), "payload", "timestamp", F.lit(True).alias("_state")))
            seen = seen.unionByName(remembered)
        flagged = copy_flags(rows, horizon_seconds, payload="payload")
        copies = cut_lineage(flagged.where(~F.col("_state") & F.col("is_copy")).select(*columns))
        (without(base, copies)
         .withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(out))
        newest = seen.agg(F.max("timestamp").alias("_newest"))
        floor = F.col("_newest") - F.expr(f"interval {horizon_seconds} seconds")
        recent = attach_total(seen, newest).where(F.col("timestamp") >= floor)
        state = recent.groupBy("topic", "payload").agg(F.max("timestamp").alias("timestamp"))
        name = uuid.uuid4().hex
        state.write.mode("errorifexists").parquet(f"{state_root}/state/{name}")
        spark.createDataFrame([(batch_id, name)], LOG_SCHEMA).coalesce(1).write \
            .mode("errorifexists").parquet(f"{state_root}/log/{uuid.uuid4().hex}")
    return step


def read_kept(spark: SparkSession, out: str) -> DataFrame:
    """Kept messages written by the stream, once per (topic, partition, offset)."""
    df = spark.read.schema("topic string, partition int, offset long, key binary, value binary, "
                           "timestamp timestamp, _batch long").parquet(out)
    # Few records, if any, were written twice, so only those are compared as a whole.
    repeated = cut_lineage(df.groupBy(*MESSAGE_ID).count().where("count > 1").drop("count"))
    ids = _sent_if_few(repeated)
    once = df.join(ids, MESSAGE_ID, "left_anti").select(*OUT_COLUMNS)
    return once.unionByName(df.join(ids, MESSAGE_ID, "left_semi").dropDuplicates(MESSAGE_ID).select(*OUT_COLUMNS))
