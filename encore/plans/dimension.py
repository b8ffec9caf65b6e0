"""A user dimension table kept current by merging batches of records.

Layout below ``path``:

* ``versions/<id>/`` - one complete copy of the dimension per merge;
* ``seen/<id>/`` - fingerprints (SHA-256) of the page-view payloads merged,
  so a payload resent in a later batch is not counted twice;
* ``log/<id>/`` - one row per committed merge: batch id, version, fingerprints.

A merge writes a new version and its fingerprints, then commits by adding
its log entry; readers follow the log, so a failed merge leaves only unused
folders and a batch that is already logged is skipped.  Every merge writes
new folders and never rewrites what it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.operators import audience, decode
from encore.session import use_utc

LOG_SCHEMA = "batch_id string, version string, seen string, committed_at timestamp"
DIM_SCHEMA = T.StructType([
    T.StructField("userId", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in audience.PROFILE_FIELDS],
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("_latest", T.StructType([
        T.StructField("t", T.TimestampType()), T.StructField("itemInSession", T.IntegerType()),
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])),
])


def _log(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log/*").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def current(spark: SparkSession, path: str) -> DataFrame:
    """The dimension as of the last committed merge (with the order key)."""
    log = _log(spark, path)
    if not log:
        return spark.createDataFrame([], DIM_SCHEMA)
    last = max(log, key=lambda r: r["committed_at"])
    return spark.read.schema(DIM_SCHEMA).parquet(f"{path}/versions/{last['version']}")


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The dimension's public columns."""
    return current(spark, path).drop("_latest")


def merge_batch(spark: SparkSession, path: str, messages: DataFrame, batch_id: str) -> DataFrame:
    """Merge one batch of broker records into the dimension at ``path``.

    Merging a batch id that is already logged changes nothing.
    """
    use_utc(spark)
    log = _log(spark, path)
    if any(r["batch_id"] == batch_id for r in log):
        return read_dimension(spark, path)
    once = decode.unique_payloads(messages, schemas.PAGE_VIEW).withColumn("fp", F.sha2(F.col("value"), 256))
    if log:
        seen = spark.read.parquet(*[f"{path}/seen/{r['seen']}" for r in log])
        once = once.join(seen, "fp", "left_anti")
    fresh = once.select("value", "partition", "offset", "fp")
    rows = decode.enrich_events(fresh, schemas.PAGE_VIEW, keep=["partition", "offset"], with_t=True) \
        .where(F.col("t").isNotNull())
    batch = audience.user_profiles(rows, keep_order=True)
    merged = audience.merge_profiles(current(spark, path), batch)
    version, seen_id = uuid.uuid4().hex, uuid.uuid4().hex
    merged.write.mode("errorifexists").parquet(f"{path}/versions/{version}")
    fresh.select("fp").write.mode("errorifexists").parquet(f"{path}/seen/{seen_id}")
    entry = spark.createDataFrame([(batch_id, version, seen_id)], "batch_id string, version string, seen string") \
        .withColumn("committed_at", F.current_timestamp())
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{path}/log/{uuid.uuid4().hex}")
    return read_dimension(spark, path)
