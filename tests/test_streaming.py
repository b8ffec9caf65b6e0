"""Streaming jobs: stream equals batch, restarts add nothing, windows and
dedupe agree with batch computations of the same rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import decode, sessions
from encore.session import scratch_dir
from encore.sources import files, tables
from encore.streaming import ingest, live


@pytest.fixture(scope="module")
def messages(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/topic_messages.parquet")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_ingest_equals_batch_and_restart_adds_nothing(spark, messages):
    base = scratch_dir(spark, "t-ingest")
    listen = messages.where(F.col("topic") == schemas.LISTEN)
    cut = listen.agg(F.percentile_approx("timestamp", 0.5).alias("c")).first()["c"]
    half = listen.where(F.col("timestamp") <= F.lit(cut))
    other = listen.where(F.col("timestamp") > F.lit(cut))
    src = {"path": f"{base}/in"}
    half.write.mode("append").parquet(f"{base}/in")
    ingest.drain([ingest.start_ingest(spark, src, schemas.LISTEN, f"{base}/lake", f"{base}/ck",
                                      available_now=True)])
    other.write.mode("append").parquet(f"{base}/in")
    ingest.drain([ingest.start_ingest(spark, src, schemas.LISTEN, f"{base}/lake", f"{base}/ck",
                                      available_now=True, starting_offsets="earliest")])
    files_before = sum(len(f) for _, _, f in os.walk(f"{base}/lake"))
    ingest.drain([ingest.start_ingest(spark, src, schemas.LISTEN, f"{base}/lake", f"{base}/ck",
                                      available_now=True)])
    files_after = sum(len(f) for _, _, f in os.walk(f"{base}/lake"))
    assert files_before == files_after
    streamed = tables.read_lake(spark, f"{base}/lake")
    batch = decode.enrich_events(listen, schemas.LISTEN)
    assert _bag(streamed) == _bag(batch.select(*streamed.columns))


def test_event_files_batch_and_stream(spark, messages):
    path = scratch_dir(spark, "t-jsonl")
    listen = messages.where((F.col("topic") == schemas.LISTEN) & F.col("value").isNotNull())
    listen.select(F.regexp_replace(F.col("value").cast("string"), r"[\r\n]+$", "").alias("v")).write.text(path)
    batch = files.read_event_files(spark, path, schemas.LISTEN)
    q = (files.stream_event_files(spark, path, schemas.LISTEN).writeStream.format("memory")
         .queryName("t_jsonl").trigger(availableNow=True).start())
    ingest.drain([q])
    assert _bag(batch) == _bag(spark.table("t_jsonl"))
    assert batch.count() == listen.count()


def test_live_hourly_plays_equals_batch(spark, messages, sf0001):
    base = scratch_dir(spark, "t-hourly")
    stream = live.topics.read_topic(spark, live.topics.table_source(spark, sf0001))
    live.run_update_query(live.hourly_plays(stream, "3650 days"), f"{base}/out", f"{base}/ck")
    got = live.latest_versions(spark, f"{base}/out", ["window_start"],
                               "window_start timestamp, window_end timestamp, plays long, seconds double")
    rows = decode.decode_topic(messages, schemas.LISTEN).where(F.col("t").isNotNull())
    want = rows.groupBy(F.date_trunc("hour", "t").alias("window_start")).agg(F.count(F.lit(1)).alias("plays"))
    assert {r["window_start"]: r["plays"] for r in got.collect()} == \
        {r["window_start"]: r["plays"] for r in want.collect()}


def test_live_sessions_equal_batch_sessions(spark, messages):
    base = scratch_dir(spark, "t-sess")
    messages.write.parquet(f"{base}/in")
    # A made-up marker record far in the future closes every session.
    marker = spark.createDataFrame(
        [(None, '{"ts": 253402300799000, "page": "Home", "userId": -1}', schemas.PAGE_VIEW, -1, -1)],
        "key binary, v string, topic string, partition int, offset long",
    ).select("key", F.col("v").cast("binary").alias("value"), "topic", "partition", "offset",
             F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    marker.coalesce(1).write.mode("append").parquet(f"{base}/in")
    marker.coalesce(1).write.mode("append").parquet(f"{base}/in")
    got = live.run_closed_sessions(spark, {"path": f"{base}/in"}, f"{base}/out",
                                   lateness="3650 days", max_files_per_trigger=1)
    numbered = sessions.sessionize(decode.page_views(messages), gap_seconds=1800)
    want = numbered.groupBy("userId", "session_number").agg(
        F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n"))
    assert Counter((r["userId"], r["session_start"], r["session_end"], r["events"]) for r in got.collect()) == \
        Counter((r["userId"], r["s"], r["e"], r["n"]) for r in want.collect())


def test_stream_dedupe_matches_rule(spark, messages, sf0001):
    got = live.stream_dedupe_messages(spark, sf0001, horizon_seconds=600)
    rows = [r.asDict() for r in messages.collect()]
    by = defaultdict(list)
    keep = set()
    for r in rows:
        if r["value"] is None:
            keep.add((r["topic"], r["partition"], r["offset"]))
        else:
            by[(r["topic"], bytes(r["value"]))].append(r)
    for group in by.values():
        group.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        last = None
        for r in group:
            if last is None or (r["timestamp"] - last).total_seconds() > 600:
                keep.add((r["topic"], r["partition"], r["offset"]))
            last = r["timestamp"] if last is None else max(last, r["timestamp"])
    assert {(r["topic"], r["partition"], r["offset"]) for r in got.collect()} == keep


def _kept_by_rule(rows, horizon):
    by = defaultdict(list)
    keep = set()
    for r in rows:
        if r["value"] is None:
            keep.add((r["topic"], r["partition"], r["offset"]))
        else:
            by[(r["topic"], bytes(r["value"]))].append(r)
    for group in by.values():
        group.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        for prev, r in zip([None] + group[:-1], group):
            if prev is None or (r["timestamp"] - prev["timestamp"]).total_seconds() > horizon:
                keep.add((r["topic"], r["partition"], r["offset"]))
    return keep


def test_dedupe_state_carries_across_batches(spark, messages):
    from encore.streaming import resent
    base = scratch_dir(spark, "t-dedupe")
    cut = messages.agg(F.percentile_approx("timestamp", 0.5).alias("c")).first()["c"]
    messages.where(F.col("timestamp") <= F.lit(cut)).coalesce(1).write.mode("append").parquet(f"{base}/in")
    messages.where(F.col("timestamp") > F.lit(cut)).coalesce(1).write.mode("append").parquet(f"{base}/in")
    stream = live.topics.read_topic(spark, {"path": f"{base}/in"}, max_per_trigger=1).select(*resent.OUT_COLUMNS)
    q = (stream.writeStream.foreachBatch(resent.batch_step(f"{base}/state", f"{base}/out", 3600))
         .option("checkpointLocation", f"{base}/ck").trigger(availableNow=True).start())
    ingest.drain([q])
    got = {(r["topic"], r["partition"], r["offset"]) for r in resent.read_kept(spark, f"{base}/out").collect()}
    assert got == _kept_by_rule([r.asDict() for r in messages.collect()], 3600)
    batch = {(r["topic"], r["partition"], r["offset"]) for r in resent.drop_copies(messages, 3600).collect()}
    assert batch == got


def test_dedupe_shuffles_no_messages(spark, messages):
    """Copies are taken out where the messages lie; a record delivered twice isn't its own copy."""
    from encore.streaming import resent
    base = scratch_dir(spark, "t-twice")
    rows = messages.select(*resent.OUT_COLUMNS).limit(50)
    copies = resent.with_payload(rows.where("offset % 2 = 0")).select(*resent.MESSAGE_ID, "timestamp", "payload")
    plan = resent.without(messages, copies)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
    one = messages.where(F.col("value").isNotNull()).limit(1).select(*resent.OUT_COLUMNS)
    resent.batch_step(f"{base}/state", f"{base}/out", 600)(one.union(one), 0)
    assert resent.read_kept(spark, f"{base}/out").count() == 1
    state = spark.read.parquet(f"{base}/state/state/*").first()
    assert len(state["payload"]) == 32


def test_session_state_keeps_digests_of_payloads(spark, sf0001):
    base = scratch_dir(spark, "t-state")
    live.run_closed_sessions(spark, live.topics.table_source(spark, sf0001), base)
    state = spark.read.format("state-metadata").load(f"{base}/_checkpoint")
    dedupe = state.where("operatorName = 'dedupe'").first()["operatorId"]
    keys = spark.read.format("statestore").option("operatorId", dedupe).load(f"{base}/_checkpoint").schema["key"].dataType
    assert set(keys.names) == {"payload", "t"}
