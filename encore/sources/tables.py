"""Reading the input tables of a data folder.

Each table is a Parquet dataset named ``<root>/<name>.parquet``.  Readers only
declare the scan; column pruning and filter pushdown are left to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Broker records of all topics, as a batch."""
    return read_table(spark, root, "topic_messages")


def lake_listens(spark: SparkSession, root: str) -> DataFrame:
    """Enriched song plays as read back from the hourly lake."""
    return read_table(spark, root, "lake_listens")


def warehouse_listens(spark: SparkSession, root: str) -> DataFrame:
    """The listening fact table."""
    return read_table(spark, root, "warehouse_listens")


def nested_events(spark: SparkSession, root: str) -> DataFrame:
    """Nested experiment records."""
    return read_table(spark, root, "nested_events")


def read_lake(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a partitioned lake folder with an explicit schema.

    The schema fixes the partition column types (``load_month`` stays text),
    and a streaming sink's commit log, when present, decides which files count.
    """
    return spark.read.schema(schema or schemas.LAKE_LISTEN_SCHEMA).parquet(path)
