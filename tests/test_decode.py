"""Decoding: hand-written edge cases and a brute-force check over real records."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import decode, encode
from encore.plans import events

from tests.reference_decode import decode as py_decode


def _messages(spark, payloads, topic=schemas.LISTEN):
    rows = [(topic, None if p is None else p.encode("utf-8")) for p in payloads]
    return spark.createDataFrame(rows, "topic string, value binary")


# Payloads made up for the test, including broken and mistyped ones.
EDGE = [
    '{"ts":1704067200000,"firstName":"A","lastName":"B"}',
    '{"ts":1704067200120}',
    '{"ts":1704067199999}',
    '{"ts":1709164800000}',
    '{"ts":-1}',
    '{"ts":"x"}',
    '{"ts":9223372036854775807}',
    '{"firstName":"A"}',
    '{"ts":1,"sessionId":17,"userId":"","duration":218.93179}',
    '{"ts":1,"userId":"12"}',
    '{"ts":1,"userId":3000000000,"UserId":5,"extra":1}',
    '{"ts":1,',
    '[{"ts":1}]',
    'null',
    '',
    None,
    '  {"ts":2, "lastName": "Ünïcødé", "firstName": "名前"}  ',
]


def test_edge_cases_match_rules(spark):
    got = events.decode.enrich_events(_messages(spark, EDGE), schemas.LISTEN).collect()
    assert len(got) == len(EDGE)
    by = [r.asDict() for r in got]
    assert by[0]["timestamp"] == "2024-01-01 00:00:00" and by[0]["load_hour"] == 1
    assert by[0]["full_name"] == "A B" and by[0]["load_month"] == "Jan"
    assert by[1]["timestamp"] == "2024-01-01 00:00:00.12"
    assert (by[2]["year"], by[2]["load_month"], by[2]["day"], by[2]["hour"]) == (2023, "Dec", 31, 24)
    assert (by[3]["month"], by[3]["day"], by[3]["hour"]) == (2, 29, 1)
    assert by[4]["timestamp"] == "1969-12-31 23:59:59.999"
    for i in (5, 6):
        assert by[i]["timestamp"] is None and by[i]["load_hour"] is None
    assert by[7]["full_name"] is None
    assert by[8]["sessionId"] == "17" and by[8]["userId"] is None
    assert abs(by[8]["duration"] - 218.93179) < 1e-4
    assert by[9]["userId"] is None and by[10]["userId"] is None and by[10]["ts"] == "1"
    for i in (11, 12, 13, 14, 15):
        assert all(v is None for v in by[i].values())
    assert by[16]["full_name"] == "名前 Ünïcødé"


def test_duration_widens_with_float_error(spark):
    df = events.decode.warehouse_projection(
        events.decode.enrich_events(_messages(spark, ['{"duration":218.93179,"ts":1}']), schemas.LISTEN))
    assert df.first()["duration"] == 218.93179321289062


def _key(row: dict, cols):
    return tuple((round(v, 4) if isinstance(v, float) else v) for v in (row[c] for c in cols))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("topic", schemas.TOPICS)
def test_decoding_matches_brute_force(spark, data_dir, folder, topic):
    messages = spark.read.parquet(f"{data_dir}/{folder}/topic_messages.parquet").where(F.col("topic") == topic)
    got = decode.enrich_events(messages, topic)
    cols = got.columns
    spark_rows = Counter(_key(r.asDict(), cols) for r in got.collect())
    py_rows = Counter(_key(py_decode(r["value"], topic), cols)
                      for r in messages.select("value").collect())
    assert spark_rows == py_rows


def test_encode_decode_round_trip(spark, sf001):
    lake = spark.read.parquet(f"{sf001}/lake_listens.parquet")
    back = decode.enrich_events(encode.encode_messages(lake, schemas.LISTEN), schemas.LISTEN)
    fields = [schemas.renamed(f.name) for f in schemas.TOPIC_SCHEMAS[schemas.LISTEN].fields]
    assert lake.select(*fields).exceptAll(back.select(*fields)).count() == 0
    assert back.select(*fields).exceptAll(lake.select(*fields)).count() == 0
    # Derived columns agree wherever ts is a valid time.
    valid = lake.where(F.col("timestamp").isNotNull())
    assert valid.exceptAll(back.where(F.col("timestamp").isNotNull())).count() == 0


def test_page_views_keep_smallest_copy(spark):
    p = '{"ts":1704067200000,"sessionId":1,"page":"Home","userId":3}'
    rows = [("page_view_events", p.encode(), 2, 10), ("page_view_events", p.encode(), 1, 50),
            ("page_view_events", p.encode(), 1, 40)]
    df = spark.createDataFrame(rows, "topic string, value binary, partition int, offset long") \
        .withColumn("timestamp", F.current_timestamp())
    got = decode.page_views(df).collect()
    assert [(r["partition"], r["offset"]) for r in got] == [(1, 40)]
