"""Lake and warehouse upkeep jobs that read the data folder directly:
replay, Avro archive, validation with quarantine, partition checks and
reconciliation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import decode, encode, lake, quality, recovery, warehouse
from encore.operators.shared_lake import SharedLake
from encore.session import cut_lineage, scratch_dir, use_utc
from encore.sources import avro, tables


def replay(df: DataFrame, topic: str = schemas.LISTEN, path: str | None = None) -> DataFrame:
    """Encode rows as topic messages; with ``path`` also write them as Parquet
    broker records that a file stream (or a Kafka producer job) can replay."""
    messages = encode.encode_messages(df, topic)
    if path:
        messages.write.mode("append").parquet(path)
    return messages


def replay_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """The lake's song plays as ``listen_events`` messages."""
    use_utc(spark)
    return replay(tables.lake_listens(spark, root))


def avro_archive_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the nested records as Avro container files and read them back
    with the declared schema."""
    use_utc(spark)
    path = path or scratch_dir(spark, "avro")
    avro.write_archive(tables.nested_events(spark, root), path)
    return avro.read_archive(spark, path)


#: Quarantine folder of the records without a known topic.
OTHER_TOPICS = "other_topics"


VERDICT = ["topic", "partition", "offset", "valid", "reasons"]


def _quarantine_topic(messages: DataFrame, topic: str, lake_root: str, quarantine_root: str, verdicts: str) -> None:
    checked = quality.validate_events(messages, topic).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = checked.where(F.col("valid")).select("value")
        lake.write_lake(decode.enrich_events(valid, topic), f"{lake_root}/{topic}")
        (checked.where(~F.col("valid")).select("topic", "partition", "offset", "value", "reasons")
         .write.mode("append").parquet(f"{quarantine_root}/{topic}"))
        checked.select(*VERDICT).write.parquet(f"{verdicts}/{topic}")
    finally:
        checked.unpersist()


def _quarantine_other_topics(messages: DataFrame, quarantine_root: str, verdicts: str) -> None:
    checked = quality.validate_other_topics(messages)
    checked.drop("valid").write.mode("append").parquet(f"{quarantine_root}/{OTHER_TOPICS}")
    checked.select(*VERDICT).write.parquet(f"{verdicts}/{OTHER_TOPICS}")


def quarantine(spark: SparkSession, messages: DataFrame, lake_root: str, quarantine_root: str) -> DataFrame:
    """Send each topic's valid rows to its lake folder and its rejects, with
    raw value and reasons, to its quarantine folder; return the verdicts.
    Records without a known topic are rejects in a folder of their own.

    Each topic is validated once (kept in memory, spilling to disk, for its
    writes, of which the verdicts are one); the topics are independent jobs submitted together so
    that their small writes share the cluster.
    """
    verdicts = scratch_dir(spark, "verdicts")
    with ThreadPoolExecutor(max_workers=len(schemas.TOPICS) + 1) as pool:
        for f in [pool.submit(_quarantine_topic, messages, t, lake_root, quarantine_root, verdicts)
                  for t in schemas.TOPICS] + [pool.submit(_quarantine_other_topics, messages, quarantine_root, verdicts)]:
            f.result()
    schema = "topic string, partition int, offset long, valid boolean, reasons array<string>"
    return spark.read.schema(schema).parquet(*[f"{verdicts}/{t}" for t in (*schemas.TOPICS, OTHER_TOPICS)])


def validate_and_quarantine_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate every record; valid rows go to the lake, rejects to quarantine."""
    use_utc(spark)
    out = out or scratch_dir(spark, "quarantine")
    return quarantine(spark, tables.topic_messages(spark, root), f"{out}/lake", f"{out}/quarantine")


def recover_lost_plays(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Add plays that only page views tell of to the lake; return those added.

    Without ``lake_path`` the listen messages are first put in a new lake.
    """
    use_utc(spark)
    messages = tables.topic_messages(spark, root)
    shared = SharedLake(spark, lake_path or scratch_dir(spark, "recovered"))
    if lake_path is None:
        shared.append(decode.enrich_events(messages.where(F.col("topic") == schemas.LISTEN), schemas.LISTEN))
    return shared.append_missing(cut_lineage(recovery.lost_plays(messages)), ["sessionId", "timestamp"])


def partition_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per lake partition: rows, rows filed under the wrong hour, rows without a time."""
    use_utc(spark)
    return quality.partition_consistency(tables.lake_listens(spark, root))


def reconcile_lake_warehouse(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Event hours whose lake and warehouse row counts differ."""
    use_utc(spark)
    out = warehouse.reconcile(tables.lake_listens(spark, root), tables.warehouse_listens(spark, root),
                              start, end)
    return out.select(*[F.col(c).cast("long").alias(c) for c in out.columns])


# Reference SQL (DuckDB) for the reconciliation; the tests compare with it.

RECONCILE_LAKE_WAREHOUSE_SQL = """
WITH l AS (SELECT CAST(year AS BIGINT) y, CAST(month AS BIGINT) m, CAST(day AS BIGINT) d,
                  CAST(hour AS BIGINT) h, count(*) AS n FROM lake_listens
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
           GROUP BY ALL),
w AS (SELECT year y, month m, day d, hour h, count(*) AS n FROM warehouse_listens GROUP BY ALL)
SELECT coalesce(l.y, w.y) AS year, coalesce(l.m, w.m) AS month, coalesce(l.d, w.d) AS day,
       coalesce(l.h, w.h) AS hour, coalesce(l.n, 0) AS lake_rows, coalesce(w.n, 0) AS warehouse_rows
FROM l FULL OUTER JOIN w ON l.y = w.y AND l.m = w.m AND l.d = w.d AND l.h = w.h
WHERE coalesce(l.n, 0) <> coalesce(w.n, 0)
"""

PARTITION_CONSISTENCY_SQL = """
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '-?[0-9]{1,19}')
                  AND try_cast(ts AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
             THEN make_timestamp(try_cast(ts AS BIGINT) * 1000) END AS t
  FROM lake_listens),
expected AS (
  SELECT *, strftime(t, '%Y-%m-%d %H:%M:%S')
            || CASE WHEN epoch_ms(t) % 1000 <> 0
                    THEN '.' || rtrim(lpad(CAST(((epoch_ms(t) % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0')
                    ELSE '' END AS e_text,
         CAST(year(t) AS INTEGER) AS e_year, CAST(month(t) AS INTEGER) AS e_month,
         CAST(day(t) AS INTEGER) AS e_day, CAST(hour(t) + 1 AS INTEGER) AS e_hour,
         strftime(t, '%b') AS e_mon
  FROM timed)
SELECT load_year, load_month, load_day, load_hour, count(*) AS rows,
       count(*) FILTER (WHERE load_year IS DISTINCT FROM e_year OR load_month IS DISTINCT FROM e_mon
                         OR load_day IS DISTINCT FROM e_day OR load_hour IS DISTINCT FROM e_hour
                         OR year IS DISTINCT FROM e_year OR month IS DISTINCT FROM e_month
                         OR day IS DISTINCT FROM e_day OR hour IS DISTINCT FROM e_hour
                         OR timestamp IS DISTINCT FROM e_text) AS mismatched,
       count(*) FILTER (WHERE t IS NULL) AS no_time
FROM expected GROUP BY ALL
"""
