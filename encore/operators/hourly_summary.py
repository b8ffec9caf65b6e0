"""Small stored summaries of each hour of plays, and totals of any range from them.

Distinct listeners, songs and artists are kept as sketches, which can be merged, so
a range of any length is answered without the plays.  A sketch takes at most a few
kilobytes, however many plays its hour has, and its estimate has a standard error
of 0.8 %.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import calendar

#: Logarithm of the sketches' number of registers.
PRECISION = 14
MONTH = ["summary_year", "summary_month"]
SCHEMA = "hour_start timestamp, plays long, seconds double, listeners binary, songs binary, artists binary, summary_year int, summary_month int"


def summarise_hours(fact: DataFrame) -> DataFrame:
    """One row per clock hour; rows whose labels name no real hour are left out."""
    start = calendar.label_hour_start(*[F.col(c) for c in ("year", "month", "day", "hour")])
    # Labels outside 1 to 24 have no hour, also where the clock would accept them.
    rows = fact.withColumn("hour_start", F.when(F.col("hour").between(1, 24), start)).where("hour_start is not null")
    both = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), F.xxhash64("artist", "song"))
    return rows.groupBy("hour_start").agg(
        F.count("*").alias("plays"), F.coalesce(F.sum("duration"), F.lit(0.0)).alias("seconds"),
        F.hll_sketch_agg("userId", PRECISION).alias("listeners"), F.hll_sketch_agg(both, PRECISION).alias("songs"),
        F.hll_sketch_agg("artist", PRECISION).alias("artists"),
    ).withColumns({"summary_year": F.year("hour_start"), "summary_month": F.month("hour_start")})


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Add summaries to the table at ``path``, replacing those of the same hours.

    Only the months concerned are rewritten.
    """
    spark = summaries.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        there = read_summaries(spark, path).join(summaries.select(*MONTH).distinct(), MONTH, "left_semi")
        summaries = summaries.unionByName(there.join(summaries.select("hour_start"), "hour_start", "left_anti"))
    writer = summaries.hint("rebalance", *MONTH).write.partitionBy(*MONTH)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def last_days(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For every date from the first to the last with plays, the ranges of so many
    days that end with it."""
    span = summaries.agg(F.min(F.to_date("hour_start")).alias("first"), F.max(F.to_date("hour_start")).alias("last"))
    dates = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("date"))
    ranges = dates.withColumn("days", F.explode(F.array(*map(F.lit, lengths))))
    return ranges.select((F.date_add("date", 1) - F.col("days")).cast("timestamp").alias("range_start"), F.date_add("date", 1).cast("timestamp").alias("range_end"))


def totals_of_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Plays, seconds and estimated distinct listeners, songs and artists per range.

    ``ranges`` holds full hours, ``range_end`` excluded.  Each range gets one row,
    also without plays, and doesn't depend on the others.
    """
    ranges = ranges.select("range_start", "range_end").distinct()
    hour = F.expr("interval 1 hour")
    hours = F.when(F.col("range_start") < F.col("range_end"), F.sequence("range_start", F.col("range_end") - hour, hour))
    found = ranges.withColumn("hour_start", F.explode_outer(hours)).join(summaries, "hour_start", "left")

    def estimate(name: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).alias(name)

    return found.groupBy("range_start", "range_end").agg(
        F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"), F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
        estimate("listeners"), estimate("songs"), estimate("artists"))
