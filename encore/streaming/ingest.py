"""Stream ingest: topic records to the hourly Parquet lake.

Each query reads one topic, decodes and enriches it with the same transform
as batch jobs, and appends Parquet partitioned by the hour labels.  The
checkpoint stores the consumed offsets and the file sink's commit log makes
each micro-batch's files visible at once, so a restart continues where the
last committed batch ended, with no loss and no repeat.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.operators import decode
from encore.operators.shared_lake import SharedLake
from encore.session import use_utc
from encore.sources import topics


def lake_rows(stream: DataFrame, topic: str) -> DataFrame:
    """The decoded, enriched rows of one topic's record stream."""
    return decode.enrich_events(stream, topic)


def start_ingest(
    spark: SparkSession,
    source: dict,
    topic: str,
    lake: str,
    checkpoint: str,
    trigger: str = "300 seconds",
    available_now: bool = False,
    starting_offsets: str = "latest",
    max_per_trigger: int | None = None,
    query_name: str | None = None,
    files_per_hour: int | None = None,
) -> StreamingQuery:
    """Start the ingest of ``topic`` into ``lake``.

    ``trigger`` is the micro-batch interval; ``available_now`` instead drains
    what is available and stops (backfills, tests).  Starting offsets apply
    only to a query without a checkpoint.

    A micro-batch of recent messages spans few hours, and each task writes a file to
    each of them.  A backfill spans very many; with ``files_per_hour`` its rows are
    shuffled first, so that each hour gets that many files at most.
    """
    use_utc(spark)
    stream = topics.read_topic(spark, source, topic, starting_offsets, max_per_trigger)
    rows = lake_rows(stream, topic)
    if files_per_hour:
        rows = rows.repartition(*schemas.PARTITION_COLUMNS, F.pmod(F.xxhash64("ts", "sessionId"), F.lit(files_per_hour)))
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(*schemas.PARTITION_COLUMNS)
        .option("path", lake)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_shared_ingest(
    spark: SparkSession,
    source: dict,
    topic: str,
    lake: SharedLake,
    checkpoint: str,
    trigger: str = "300 seconds",
    available_now: bool = False,
    starting_offsets: str = "latest",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest of ``topic`` into a lake that is maintained meanwhile.

    Works like ``start_ingest``.  The lake's manifest, not a sink log, tells which
    files count, so they may be merged, repaired and dropped while this runs.
    """
    use_utc(spark)
    stream = topics.read_topic(spark, source, topic, starting_offsets, max_per_trigger)

    def write(batch: DataFrame, number: int) -> None:
        # The id belongs to the checkpoint, so a restart keeps it and a new checkpoint has another.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        lake.append(lake_rows(batch, topic), (f"{topic}-{query}", number))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_all(
    spark: SparkSession,
    source: dict,
    root: str,
    topic_names: Iterable[str] = schemas.TOPICS,
    **kwargs,
) -> dict[str, StreamingQuery]:
    """One ingest query per topic, each with its own lake folder
    (``root/<topic>``) and checkpoint (``root/_checkpoints/<topic>``)."""
    started: dict[str, StreamingQuery] = {}
    # From here on, a query that ends counts, even before anyone waits for it.
    spark.streams.resetTerminated()
    try:
        for t in topic_names:
            started[t] = start_ingest(spark, source, t, f"{root}/{t}",
                                      f"{root}/_checkpoints/{t}", **kwargs)
    except Exception:
        stop_all(started.values())
        raise
    return started


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        try:
            q.stop()
        except Exception:
            pass


def run_until_any_ends(spark: SparkSession, queries: dict[str, StreamingQuery]) -> None:
    """Block until one query ends (or fails), then stop all of them; an
    interrupt stops all of them too."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        stop_all(queries.values())


def drain(queries: Iterable[StreamingQuery]) -> None:
    """Wait for ``available_now`` queries to finish, stopping all on failure."""
    queries = list(queries)
    try:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    finally:
        stop_all(queries)
