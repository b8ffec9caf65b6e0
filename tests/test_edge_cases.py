"""Edge cases of session and lake jobs, on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import lake, sessions


def test_daily_cycle_of_no_sessions(spark):
    rows = sessions.daily_cycle(spark.createDataFrame([], "start_time timestamp")).collect()
    assert [(r.sessions, r.ratio) for r in rows] == [(0, None)] * 24


def test_sequence_gaps_with_the_largest_item(spark):
    rows = spark.createDataFrame([(1, 0), (1, 2147483647), (2, 0), (2, 1)], "sessionId long, itemInSession int")
    assert [(r.sessionId, r.missing) for r in sessions.sequence_gaps(rows).collect()] == [(1, 2147483646)]


def test_emptying_partitions_in_a_session_with_dynamic_overwrite(spark, tmp_path):
    path = str(tmp_path / "lake")
    spark.range(4).select("id", (F.col("id") % 2).cast("int").alias("p")).write.partitionBy("p").parquet(path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("p", T.IntegerType())])
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        lake.empty_partitions(spark, path, schema, [{"p": 1}], ["p"])
        assert spark.conf.get(setting).lower() == "dynamic"
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.id for r in spark.read.schema(schema).parquet(path).collect()) == [0, 2]
