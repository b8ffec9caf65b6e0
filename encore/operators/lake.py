"""The hourly Parquet lake: writing, inventory, compaction, retention, repair.

The lake is a Parquet dataset partitioned by ``load_year / load_month /
load_day / load_hour`` (event-time labels, hours 1..24).  Batch writers
rebalance rows on the partition columns so that each hour gets few files of
about the advisory size; adaptive execution splits a very large hour over
several tasks instead of sending it to one.

Partition replacement uses Spark's own overwrite semantics: dynamic
partition overwrite for the partitions present in the new rows, and
``INSERT OVERWRITE ... PARTITION (...)`` with no rows for partitions that must
end up empty.  A folder written by a streaming sink is governed by the sink's
commit log; these maintenance jobs are for batch-written lakes.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import calendar
from encore.session import scratch_dir
from encore.sources import tables

PCOLS = schemas.PARTITION_COLUMNS


def write_lake(df: DataFrame, path: str, mode: str = "append",
               partitions: Sequence[str] = PCOLS) -> None:
    """Write lake rows partitioned by the hour labels.

    ``mode="replace"`` overwrites only the partitions present in ``df``.
    """
    writer = df.hint("rebalance", *partitions).write.partitionBy(*partitions)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def inventory(spark: SparkSession, path: str, schema: T.StructType | None = None,
              partitions: Sequence[str] = PCOLS) -> DataFrame:
    """One row per partition present: rows, data files and their bytes.

    Files are grouped by the scan's hidden ``_metadata`` columns, so the
    inventory is one aggregate over the data, with no file listing on the
    driver beyond the scan's own.
    """
    df = tables.read_lake(spark, path, schema)
    per_file = df.groupBy(*partitions, F.col("_metadata.file_path").alias("f"),
                          F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*partitions).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("size").cast("long").alias("bytes"))


def _spec_sql(spec: dict) -> str:
    def lit(v):
        return "'" + str(v).replace("'", "\\'") + "'" if isinstance(v, str) else str(v)
    return ", ".join(f"`{k}` = {lit(v)}" for k, v in spec.items())


def require_batch_lake(spark: SparkSession, path: str) -> None:
    """Refuse a folder written by a stream: its sink log names each data file,
    so readers would fail once files are replaced."""
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_spark_metadata")
    if log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"{path} is written by a stream; copy it with write_lake before changing its files")


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType,
                     specs: Iterable[dict], partitions: Sequence[str] = PCOLS) -> int:
    """Make the partitions matching each (possibly partial) spec empty.

    Each spec becomes ``INSERT OVERWRITE TABLE t PARTITION (spec) SELECT``
    over no rows, on a temporary external table over ``path``: Spark clears the
    matching partition folders as part of the overwrite and writes nothing.
    The temporary table is dropped afterwards; the data folder stays.  A spec with
    NULL labels, which SQL can't name, must be complete.
    """
    specs = list(specs)
    if not specs:
        return 0
    require_batch_lake(spark, path)
    unlabelled = [s for s in specs if None in s.values()]
    specs = [s for s in specs if None not in s.values()]
    for spec in unlabelled:
        labels = (f"{p}={'__HIVE_DEFAULT_PARTITION__' if spec[p] is None else spec[p]}" for p in partitions)
        nothing = spark.createDataFrame([], schema).drop(*partitions)
        nothing.write.mode("overwrite").parquet("/".join([path, *labels]))
    if not specs:
        return len(unlabelled)
    # Only a static overwrite clears partitions that get no rows.
    setting = "spark.sql.sources.partitionOverwriteMode"
    mode = spark.conf.get(setting)
    name = f"encore_tmp_{uuid.uuid4().hex[:12]}"
    view = f"{name}_rows"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY "
        f"({', '.join('`' + p + '`' for p in partitions)}) LOCATION '{path}'")
    try:
        spark.conf.set(setting, "static")
        spark.createDataFrame([], schema).createOrReplaceTempView(view)
        data = [f.name for f in schema.fields if f.name not in partitions]
        for spec in specs:
            dynamic = [p for p in partitions if p not in spec]
            clause = ", ".join([_spec_sql({p: spec[p]}) if p in spec else f"`{p}`" for p in partitions])
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({clause}) "
                f"SELECT {', '.join('`' + c + '`' for c in data + dynamic)} FROM {view}")
    finally:
        spark.conf.set(setting, mode)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(view)
    return len(specs) + len(unlabelled)


def compact(spark: SparkSession, path: str, target_file_mb: int = 128,
            schema: T.StructType | None = None) -> DataFrame:
    """Rewrite each partition into about ``bytes / target`` files, at least one
    and never more than it had, without changing its rows.

    The rows are first copied to a staging table in the checkpoint folder (a
    job may not overwrite the files it reads), then written back with dynamic
    partition overwrite: each partition's new files are committed in one step
    that replaces the old ones, so readers never see both.
    """
    require_batch_lake(spark, path)
    schema = schema or schemas.LAKE_LISTEN_SCHEMA
    inv = inventory(spark, path, schema)
    before_rows = inv.collect()
    # Kept as local rows: the files behind the inventory are replaced below.
    before = spark.createDataFrame(before_rows, inv.schema)
    target = target_file_mb * 1024 * 1024
    plan = [dict(r.asDict(), n=max(1, min(r["files"], math.ceil(r["bytes"] / target))))
            for r in before_rows]
    stage = scratch_dir(spark, "compact")
    tables.read_lake(spark, path, schema).write.parquet(stage)
    staged = spark.read.schema(schema).parquet(stage)
    # One row per partition: a bounded lookup table.
    sizes = spark.createDataFrame(
        [tuple(p[c] for c in PCOLS) + (int(p["n"]),) for p in plan],
        T.StructType(list(schemas.PARTITION_SCHEMA.fields) + [T.StructField("_n", T.IntegerType())]))
    salted = staged.join(F.broadcast(sizes), [staged[c].eqNullSafe(sizes[c]) for c in PCOLS], "left") \
        .select(*[staged[c] for c in staged.columns], sizes["_n"])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in staged.columns]), F.coalesce(F.col("_n"), F.lit(1)))
    out = salted.withColumn("_salt", salt).repartition(max(1, sum(p["n"] for p in plan)), *PCOLS, "_salt")
    (out.drop("_n", "_salt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PCOLS).parquet(path))
    after = inventory(spark, path, schema)
    b = before.select(*PCOLS, F.col("rows").alias("rows_before"), F.col("files").alias("files_before"))
    a = after.select(*PCOLS, F.col("rows").alias("rows_after"), F.col("files").alias("files_after"))
    cond = [b[c].eqNullSafe(a[c]) for c in PCOLS]
    return b.join(a, cond, "full_outer").select(
        *[F.coalesce(b[c], a[c]).alias(c) for c in PCOLS],
        "rows_before", "rows_after", "files_before", "files_after")


def partition_date(prefix: str = "load_"):
    """Calendar date named by a partition's labels; NULL for missing or impossible labels."""
    return F.try_make_timestamp(
        F.col(f"{prefix}year"), calendar.month_number(F.col(f"{prefix}month")), F.col(f"{prefix}day"),
        F.lit(0), F.lit(0), F.lit(0)).cast("date")


def apply_retention(spark: SparkSession, path: str, as_of: str, days: int = 90,
                    schema: T.StructType | None = None) -> DataFrame:
    """Drop partitions dated before ``as_of - days``; return each one's rows.

    Partitions with NULL labels never expire.  Expiry is by date, so all
    hours of an expired date go together: one overwrite per expired date.
    """
    schema = schema or schemas.LAKE_LISTEN_SCHEMA
    inv = inventory(spark, path, schema)
    d = partition_date()
    cutoff = F.date_sub(F.to_date(F.lit(as_of)), days)
    expired = inv.where(d.isNotNull() & (d < cutoff)).select(*PCOLS, "rows")
    rows = expired.collect()
    days_out = sorted({(r["load_year"], r["load_month"], r["load_day"]) for r in rows})
    empty_partitions(spark, path, schema, [
        {"load_year": y, "load_month": m, "load_day": dd} for y, m, dd in days_out])
    return spark.createDataFrame(rows, expired.schema) if rows else spark.createDataFrame([], expired.schema)


def rebuild_hours(spark: SparkSession, rows: DataFrame, path: str, hours: Sequence[tuple],
                  schema: T.StructType | None = None) -> DataFrame:
    """Replace exactly the listed partitions with the matching ``rows``.

    ``hours`` lists ``(load_year, load_month, load_day, load_hour)`` labels.
    Partitions with new rows are replaced by dynamic overwrite; listed hours
    without rows are emptied.  Other partitions, the NULL one included, are
    untouched, and a rerun gives the same lake.  Returns the rebuilt
    partitions read back.
    """
    require_batch_lake(spark, path)
    schema = schema or schemas.LAKE_LISTEN_SCHEMA
    wanted = spark.createDataFrame([tuple(h) for h in hours], schemas.PARTITION_SCHEMA)
    # The label list is a parameter of the job, so its size is bounded.
    chosen = rows.join(F.broadcast(wanted), PCOLS, "left_semi").select(*[f.name for f in schema.fields])
    present = {tuple(r) for r in chosen.select(*PCOLS).distinct().collect()}
    if present:
        write_lake(chosen, path, mode="replace")
    missing = [dict(zip(PCOLS, h)) for h in hours if tuple(h) not in present]
    empty_partitions(spark, path, schema, missing)
    back = tables.read_lake(spark, path, schema)
    return back.join(F.broadcast(wanted), PCOLS, "left_semi").select(*[f.name for f in schema.fields])
