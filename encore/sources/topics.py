"""Broker topics as streaming or batch sources, and the replay sink.

A topic is read either from a Kafka broker (the ``kafka`` connector must be on
the classpath) or from a folder of Parquet files holding broker records with
the same columns as the Kafka source (``key value topic partition offset
timestamp timestampType``).  Both yield the same ``value`` column, so the
decoding downstream is identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.sources import tables


def read_topic(
    spark: SparkSession,
    source: dict,
    topic: str | None = None,
    starting_offsets: str = "latest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic (or all, when ``topic`` is None) as a stream.

    ``source`` is either ``{"kafka": "host:port"}`` or
    ``{"path": folder, "glob": "*.parquet"}`` for archived broker records.
    With a broker, ``starting_offsets`` applies only when the query has no
    checkpoint yet; afterwards the checkpoint's offsets win.  Rate limits map to
    ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``.
    """
    if "kafka" in source:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source["kafka"])
            .option("startingOffsets", starting_offsets)
        )
        reader = reader.option("subscribe", topic or ",".join(schemas.TOPICS))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        df = reader.load()
    else:
        reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA)
        if source.get("glob"):
            reader = reader.option("pathGlobFilter", source["glob"])
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        df = reader.parquet(source["path"])
    return df.where(F.col("topic") == topic) if topic else df


def table_source(spark: SparkSession, root: str, name: str = "topic_messages") -> dict:
    """Source options for broker records archived as ``<root>/<name>.parquet``, be
    it a folder of part files or a single file."""
    table = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(root, name))
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return {"path": tables.table_path(root, name)}
    # A file stream reads folders only.
    return {"path": root.rstrip("/"), "glob": f"{name}.parquet"}


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Batch selection of one topic's records."""
    return messages.where(F.col("topic") == F.lit(topic))
