"""Intermediate tables in the shared folder of the session.

A table that several jobs read is written once below ``spark.checkpoint.dir``
and read back, which cuts its lineage: executors lost later recompute nothing
before it.  The shuffle files behind it are then of no more use; they are removed
with the write, not whenever the driver next collects garbage.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from encore.session import scratch_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = 16 << 20
#: Folders written since the innermost ``stored_alone`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a new shared folder and return it as read from there."""
    path = scratch_dir(table.sparkSession, name)
    spark, schema = table.sparkSession, table.schema
    if _written.get() is not None:
        _written.get().append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(schema).parquet(path)


def stored_alone(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Store the table that ``build`` returns and remove those it stored on the way.

    Only folders that this very call has made are removed.
    """
    working: list[str] = []
    outer = _written.set(working)
    try:
        try:
            table = build()
        finally:
            _written.reset(outer)
        return stored(table, name)
    finally:
        for folder in working:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def batch_rows(spark: SparkSession, rows: int = 2000) -> None:
    """Rows that Python workers get at once from here on.

    Texts and shingle sets are wide; the session's default suits narrow rows.  A
    run of very long texts is cut by its bytes.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
