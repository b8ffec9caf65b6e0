"""Validation reasons and payload key profiles against plain-Python rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import quality
from encore.plans import maintenance
from tests.reference_decode import decode, raw_object, reasons


@pytest.fixture(scope="module")
def messages(spark, sf001):
    return spark.read.parquet(f"{sf001}/topic_messages.parquet")


def test_validation_matches_rules(messages):
    got = {(r["topic"], r["partition"], r["offset"]): (r["valid"], list(r["reasons"]))
           for r in quality.validate_all(messages).collect()}
    want = {}
    for r in messages.select("topic", "partition", "offset", "value").collect():
        rs = reasons(r["value"], r["topic"])
        want[(r["topic"], r["partition"], r["offset"])] = (not rs, rs)
    assert got == want


@pytest.mark.parametrize("topic", schemas.TOPICS)
def test_field_profile_matches_rules(messages, topic):
    names = [f.name for f in schemas.TOPIC_SCHEMAS[topic].fields]
    has, nulls, mistyped = Counter(), Counter(), Counter()
    for r in messages.where(F.col("topic") == topic).select("value").collect():
        obj = raw_object(r["value"])
        if obj is None:
            continue
        row = decode(r["value"], topic)
        for k, v in obj.items():
            has[k] += 1
            if v is None:
                nulls[k] += 1
            elif k in names and row[schemas.renamed(k)] is None:
                mistyped[k] += 1
    want = {}
    for k in set(names) | set(has):
        declared = k in names
        want[k] = (declared, has[k], nulls[k], mistyped[k] if declared else None)
    got = {r["field"]: (r["declared"], r["messages"], r["null_values"], r["mistyped"])
           for r in quality.payload_field_profile(messages, topic).collect()}
    assert got == want


def test_records_without_a_known_topic_are_quarantined(spark, tmp_path):
    # Made-up records: one of each odd kind, and a listen that lacks everything but its time.
    rows = [(None, 0, 1, bytearray(b'{"ts": 1}')), ("no_such_events", 0, 2, bytearray(b'{"ts": 1}')), (None, 0, 3, None),
            (schemas.LISTEN, 0, 4, bytearray(b'{"ts": 1}'))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    verdicts = {r["offset"]: (r["valid"], r["reasons"]) for r in
                maintenance.quarantine(spark, records, f"{tmp_path}/lake", f"{tmp_path}/rejects").collect()}
    assert sorted(verdicts) == [1, 2, 3, 4]
    assert verdicts[1] == verdicts[2] == (False, ["unknown_topic"])
    assert verdicts[3] == (False, ["unparsable"])
    kept = spark.read.parquet(f"{tmp_path}/rejects/{maintenance.OTHER_TOPICS}").collect()
    assert {r["offset"]: r["value"] for r in kept} == {offset: value for _, _, offset, value in rows[:3]}
