"""Archived JSON-lines event files: one message payload per line.

Read as a batch or as a stream of new files; each line decodes exactly as
the broker record it came from.  Empty lines are kept and decode to NULL
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import decode


def read_event_files(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Batch read of a topic's JSON-lines files, decoded and enriched."""
    return decode.enrich_events(spark.read.text(path), topic)


def stream_event_files(spark: SparkSession, path: str, topic: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream over new files in ``path``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return decode.enrich_events(reader.load(path), topic)
