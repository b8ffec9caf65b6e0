"""The warehouse fact table: hourly loads, reconciliation and backfill.

The fact table is a Parquet dataset partitioned by ``year / month / day /
hour`` (the event-hour labels, widened to bigint).  A load takes one lake hour
and, by default, replaces that hour (dynamic partition overwrite), so reruns
are safe; ``mode="append"`` adds the rows again, as a plain append does.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import calendar
from encore.operators import decode, lake
from encore.operators.shared_lake import SharedLake
from encore.sources import tables

HOUR = schemas.WAREHOUSE_PARTITIONS


def hour_partition(logical_time: dt.datetime | str) -> dict:
    """Partition labels of the hour a scheduler run at ``logical_time`` loads.

    The run loads the labels of ``logical_time - 1 hour``: 11:30 loads
    ``load_hour = 11`` (events 10:00-10:59) and 00:30 loads hour 24 of the
    previous day.
    """
    if isinstance(logical_time, str):
        logical_time = dt.datetime.fromisoformat(logical_time)
    t = logical_time - dt.timedelta(hours=1)
    return {"load_year": t.year, "load_month": calendar.MONTH_NAMES[t.month - 1],
            "load_day": t.day, "load_hour": t.hour + 1}


def hour_predicate(labels: dict):
    """Filter on the four partition columns (pruned at the scan)."""
    cond = None
    for k, v in labels.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    return cond


def read_hour(spark: SparkSession, lake_path: str, logical_time) -> DataFrame:
    """The lake rows of the hour a run at ``logical_time`` loads; no rows for an
    absent hour."""
    return tables.read_lake(spark, lake_path).where(hour_predicate(hour_partition(logical_time)))


def partition_files(spark: SparkSession, lake_path: str, logical_time) -> DataFrame:
    """The Parquet files of the hour a run at ``logical_time`` loads, with
    their size and row count (one aggregate over the pruned scan)."""
    rows = read_hour(spark, lake_path, logical_time)
    return rows.groupBy(F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_size").alias("bytes")).agg(
        F.count(F.lit(1)).alias("rows"))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table, columns in warehouse order."""
    df = spark.read.schema(schemas.WAREHOUSE_SCHEMA).parquet(path)
    return df.select(*[n for n, _ in schemas.WAREHOUSE_COLUMNS])


def write_fact(rows: DataFrame, path: str, mode: str = "replace") -> None:
    """Write warehouse rows; ``replace`` overwrites only their hours."""
    writer = rows.hint("rebalance", *HOUR).write.partitionBy(*HOUR)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError("mode must be 'replace' or 'append'")
    writer.parquet(path)


def load_hour(spark: SparkSession, lake_path: str, fact_path: str, logical_time,
              mode: str = "replace") -> DataFrame:
    """Load one lake hour into the fact table and return the table's rows for
    that hour after the load.  An hour absent from the lake is a no-op."""
    labels = hour_partition(logical_time)
    rows = decode.warehouse_projection(read_hour(spark, lake_path, logical_time))
    if rows.limit(1).count() > 0:
        write_fact(rows, fact_path, mode)
    target = {"year": labels["load_year"], "month": calendar.MONTH_NAMES.index(labels["load_month"]) + 1,
              "day": labels["load_day"], "hour": labels["load_hour"]}
    return read_fact(spark, fact_path).where(hour_predicate(target))


def load_changed_hours(shared: SharedLake, fact_path: str) -> int:
    """Load every hour that changed in the lake since the last call, replacing it in
    the fact table; return the number of hours.

    The lake's manifest remembers how far ``fact_path`` was loaded.  A late message
    makes only its own hour load again, and without new rows nothing is written.  Rows
    without hour labels stay in the lake.  A load that is interrupted is repeated.
    """
    manifest = shared.manifest()
    hours = {h: n for h, n in shared.changed_hours(fact_path, manifest).items() if None not in h}
    if any(hours.values()):
        write_fact(decode.warehouse_projection(shared.read(hours, manifest)), fact_path, "replace")
    emptied = [dict(zip(HOUR, (y, calendar.MONTH_NAMES.index(m) + 1, d, h), strict=True)) for (y, m, d, h), n in hours.items() if not n]
    lake.empty_partitions(shared.spark, fact_path, schemas.WAREHOUSE_SCHEMA, emptied, partitions=HOUR)
    if hours:
        shared.note_loaded(fact_path, manifest.version)
    return len(hours)


def hour_counts(rows: DataFrame, name: str) -> DataFrame:
    """Rows per event hour label; rows with a NULL label are ignored."""
    keyed = rows.select(*[F.col(c).cast("long").alias(c) for c in HOUR])
    keyed = keyed.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                        & F.col("day").isNotNull() & F.col("hour").isNotNull())
    return keyed.groupBy(*HOUR).agg(F.count(F.lit(1)).alias(name))


def reconcile(lake_rows: DataFrame, fact_rows: DataFrame, start=None, end=None) -> DataFrame:
    """Hours whose lake and warehouse row counts differ (an absent side is 0).

    Two partial aggregates and one full outer join on the hour labels; only
    per-hour counts are shuffled.  ``start``/``end`` bound the hour's start.
    """
    a = hour_counts(lake_rows, "lake_rows")
    b = hour_counts(fact_rows, "warehouse_rows")
    j = a.join(b, HOUR, "full_outer").select(
        *HOUR, F.coalesce("lake_rows", F.lit(0)).alias("lake_rows"),
        F.coalesce("warehouse_rows", F.lit(0)).alias("warehouse_rows"))
    starts = calendar.label_hour_start(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    if start is not None:
        j = j.where(starts >= F.to_timestamp(F.lit(str(start))))
    if end is not None:
        j = j.where(starts < F.to_timestamp(F.lit(str(end))))
    return j.where(F.col("lake_rows") != F.col("warehouse_rows"))


def backfill(spark: SparkSession, lake_rows: DataFrame, fact_path: str, start=None, end=None) -> DataFrame:
    """Reload every hour whose counts differ, in one job, and empty hours that
    exist only in the warehouse.  Afterwards reconciliation over the same range
    is empty, and a rerun changes nothing.

    The differing hours are one row per hour, so they are collected to plan the
    reload; the reload itself is a semi-join of the lake rows with those hours
    and one dynamic-overwrite write.
    """
    diff_rows = reconcile(lake_rows, read_fact(spark, fact_path), start, end).collect()
    if not diff_rows:
        return spark.createDataFrame([], "year bigint, month bigint, day bigint, hour bigint, "
                                         "lake_rows bigint, warehouse_rows_before bigint, "
                                         "warehouse_rows_after bigint")
    hours = spark.createDataFrame([tuple(r[c] for c in HOUR) for r in diff_rows if r["lake_rows"] > 0],
                                  "year bigint, month bigint, day bigint, hour bigint")
    reload = decode.warehouse_projection(lake_rows).join(F.broadcast(hours), HOUR, "left_semi")
    if any(r["lake_rows"] > 0 for r in diff_rows):
        write_fact(reload, fact_path, "replace")
    only_fact = [{c: int(r[c]) for c in HOUR} for r in diff_rows if r["lake_rows"] == 0]
    lake.empty_partitions(spark, fact_path, schemas.WAREHOUSE_SCHEMA, only_fact, partitions=HOUR)
    before = spark.createDataFrame(
        [tuple(r[c] for c in HOUR) + (r["lake_rows"], r["warehouse_rows"]) for r in diff_rows],
        "year bigint, month bigint, day bigint, hour bigint, lake_rows bigint, warehouse_rows_before bigint")
    after = hour_counts(read_fact(spark, fact_path), "warehouse_rows_after")
    return before.join(after, HOUR, "left").select(
        *HOUR, "lake_rows", "warehouse_rows_before",
        F.coalesce("warehouse_rows_after", F.lit(0)).alias("warehouse_rows_after"))

