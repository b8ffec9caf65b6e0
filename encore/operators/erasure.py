"""Erasing users from partitioned stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import lake
from encore.session import cut_lineage


def erase_users(spark: SparkSession, path: str, users: DataFrame, schema: T.StructType, partitions: Sequence[str]) -> DataFrame:
    """Delete all rows of the given users; return (userId, rows) for those found.

    ``users`` has one distinct, non-null ``userId`` per row.  A first scan, of the ids
    and partition labels only, finds the partitions that hold one of them.  Only
    these are rewritten, without the users' rows, so afterwards no data file of the
    store has any; all other files stay as they are.  Rows without a user stay.  A
    run that was interrupted can be repeated.
    """
    lake.require_batch_lake(spark, path)
    store = spark.read.schema(schema).parquet(path).withColumn("_user", F.col("userId").cast("long"))
    users = users.select(F.col("userId").cast("long").alias("_user"))
    wanted = users.withColumn("_erase", F.lit(True))
    counts = store.join(wanted, "_user", "left").groupBy(*partitions, F.when(F.col("_erase"), F.col("_user")).alias("userId"))
    # Kept apart from the store, whose files are replaced below.
    counts = cut_lineage(counts.agg(F.count("*").alias("rows")))
    touched = counts.groupBy(*partitions).agg(F.max("userId").alias("some"), F.count_if(F.col("userId").isNull()).alias("others"))
    touched = touched.where(F.col("some").isNotNull()).select(*partitions, F.col("others").alias("_others")).collect()  # one row per partition
    rewritten = [r for r in touched if r["_others"]]
    if rewritten:
        places = spark.createDataFrame(rewritten, T.StructType([f for f in schema if f.name in partitions] + [T.StructField("_others", T.LongType())]))
        here = store.join(F.broadcast(places), [store[p].eqNullSafe(places[p]) for p in partitions], "left_semi")
        # Old files go when the job commits, after they have been read.
        lake.write_lake(here.join(users, "_user", "left_anti").select(*schema.names), path, "replace", partitions)
    lake.empty_partitions(spark, path, schema, [{p: r[p] for p in partitions} for r in touched if not r["_others"]], partitions)
    return counts.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.sum("rows").alias("rows"))


def forget_users(spark: SparkSession, users: DataFrame, stores: dict[str, tuple[str, T.StructType, Sequence[str]]]) -> DataFrame:
    """Erase users from several stores; one row per distinct user with the rows
    deleted from each, 0 where there were none.

    ``stores`` gives each store's path, schema and partition columns; its key names
    the output column.
    """
    users = cut_lineage(users.select(F.col("userId").cast("long").alias("userId")).where("userId is not null").distinct())
    report = users
    for name, (path, schema, partitions) in stores.items():
        found = erase_users(spark, path, users, schema, partitions).withColumnRenamed("rows", name)
        report = report.join(found, "userId", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return report
