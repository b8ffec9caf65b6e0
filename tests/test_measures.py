"""Listening, audience, quality and nested-record jobs on hand-built rows and
brute-force checks."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import audience, decode, listening, nested, quality
from encore.plans import dimension
from encore.session import scratch_dir
from encore.sources import avro

T0 = 1704067200000  # 2024-01-01 00:00 UTC


def _plays(spark, rows):
    """Lake-like song plays: (sessionId, ts_ms, itemInSession, song, duration, userId)."""
    return spark.createDataFrame(
        [("A", s, float(d) if d is not None else None, str(ts), sid, i, u)
         for sid, ts, i, s, d, u in rows],
        "artist string, song string, duration float, ts string, sessionId string, itemInSession int, userId int")


def test_play_completion_example(spark):
    df = _plays(spark, [("1", T0, 0, "a", 200, 7), ("1", T0 + 200_000, 1, "b", 200, 7),
                        ("1", T0 + 250_000, 2, "c", 200, 7), ("1", T0 + 250_000, 2, "c", 200, 7)])
    got = {r["song"]: (r["considered"], r["complete"]) for r in listening.play_completion(df).collect()}
    assert got == {"a": (1, 1), "b": (1, 0)}


def test_listening_streaks(spark):
    day = 86_400_000
    rows = [("1", T0 + d * day, 0, "s", 1, 7) for d in (0, 1, 2, 5, 6, 7, 9)]
    rows += [("2", T0 + d * day + 5, 0, "s", 1, 8) for d in (3, 3, 4)]
    got = {r["userId"]: (r["active_days"], r["longest_streak"], r["streak_start"])
           for r in listening.listening_streaks(_plays(spark, rows)).collect()}
    assert got == {7: (7, 3, dt.date(2024, 1, 1)), 8: (2, 2, dt.date(2024, 1, 4))}


@pytest.mark.parametrize("block", [2000, 3])
def test_similar_songs_brute_force(spark, sf001, block):
    lake = spark.read.parquet(f"{sf001}/lake_listens.parquet")
    got = {(r["artist"], r["song"], r["rank"]): (r["similar_artist"], r["similar_song"], r["shared"],
                                                  round(r["cosine"], 12))
           for r in listening.similar_songs(lake, k=10, min_shared=2, block_songs=block).collect()}
    sets = defaultdict(set)
    for r in lake.where(F.col("artist").isNotNull() & F.col("song").isNotNull()
                        & F.col("sessionId").isNotNull()).select("artist", "song", "sessionId").collect():
        sets[(r["artist"], r["song"])].add(r["sessionId"])
    cand = defaultdict(list)
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared >= 2:
            cos = shared / math.sqrt(len(sets[a]) * len(sets[b]))
            cand[a].append((-cos, -shared, b))
            cand[b].append((-cos, -shared, a))
    want = {}
    for a, lst in cand.items():
        lst.sort(key=lambda x: (round(x[0], 12), x[1], x[2][0].encode(), x[2][1].encode()))
        for i, (c, s, b) in enumerate(lst[:10]):
            want[(a[0], a[1], i + 1)] = (b[0], b[1], -s, round(-c, 12))
    assert got == want


def test_validation_reasons(spark):
    # Payloads made up for the test.
    payloads = ['{"ts":1,"sessionId":1,"level":"free","itemInSession":0,"auth":"Logged In",'
                '"artist":"a","song":"s","duration":1.5}',
                '{"ts":"x","sessionId":1,"level":"free","itemInSession":"0","auth":"Logged In",'
                '"artist":"a","song":"s","duration":1.5,"userId":""}',
                '{"ts":1', None, '[1]']
    df = spark.createDataFrame([(schemas.LISTEN, p.encode() if p else None, 0, i)
                                for i, p in enumerate(payloads)],
                               "topic string, value binary, partition int, offset long")
    got = {r["offset"]: (r["valid"], r["reasons"]) for r in quality.validate_all(df, [schemas.LISTEN]).collect()}
    assert got[0] == (True, [])
    assert got[1] == (False, ["bad_ts", "missing:itemInSession", "mistyped:itemInSession", "mistyped:userId"])
    for i in (2, 3, 4):
        assert got[i] == (False, ["unparsable"])


def test_nested_flatten_lookup_rules(spark):
    row = {"record_type": "Listen", "ts": T0, "userId": 5, "sessionId": 9, "page": None, "auth": "Logged In",
           "method": None, "status": None, "level": "paid", "itemInSession": 3,
           "userDetails": {"firstName": ("Ana", None, None), "zip": (None, 2134, None),
                           "registration": ("1700000000000", None, None)},
           "deviceDetails": {"lon": (None, None, -100.5), "lat": (None, 33, None),
                             "firstName": ("Other", None, None), "userAgent": ("UA", None, None)},
           "songProperties": ("Art", "Title", 210.5), "tag": "test", "success": None}
    df = spark.createDataFrame([row], schemas.NESTED_SCHEMA)
    r = nested.flatten_nested(df).first().asDict()
    assert (r["firstName"], r["zip"], r["registration"], r["lon"], r["lat"], r["userAgent"]) == \
        ("Ana", "2134", 1700000000000, -100.5, 33.0, "UA")
    assert (r["artist"], r["song"], r["duration"], r["lastName"]) == ("Art", "Title", 210.5, None)


def _canon(v):
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in v.items())
    if isinstance(v, (tuple, list)):
        return tuple(_canon(x) for x in v)
    return v


def test_avro_round_trip(spark, sf001):
    src = spark.read.parquet(f"{sf001}/nested_events.parquet")
    path = scratch_dir(spark, "t-avro")
    avro.write_archive(src, path)
    back = avro.read_archive(spark, path)
    assert back.schema.simpleString() == src.schema.simpleString()
    def entries(df):
        cols = [F.map_entries(c).alias(c) if c.endswith("Details") else F.col(c) for c in df.columns]
        return Counter(_canon(tuple(r)) for r in df.select(*cols).collect())
    assert entries(back) == entries(src)


def test_user_growth_daily(spark):
    day = 86_400_000
    rows = [(1, T0), (2, T0), (1, T0 + day), (3, T0 + 3 * day)]
    df = spark.createDataFrame([(u, ms) for u, ms in rows], "userId int, ms long") \
        .select("userId", F.timestamp_millis("ms").alias("t"))
    got = [tuple(r) for r in audience.user_growth(df, "day").orderBy("period_start").collect()]
    d = dt.date(2024, 1, 1)
    assert got == [
        (d, 2, 2, 0, None, None),
        (d + dt.timedelta(1), 1, 0, 1, 0.0, 0.5),
        (d + dt.timedelta(2), 0, 0, 1, 0.0, 1.0),
        (d + dt.timedelta(3), 1, 1, 0, None, None),
    ]


def test_dimension_upsert_equals_profiles(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    cut = F.to_timestamp(F.lit("2024-03-01 00:00:00"))
    path = scratch_dir(spark, "t-dim")
    dimension.merge_batch(spark, path, messages.where(F.col("timestamp") >= cut), "late")
    dimension.merge_batch(spark, path, messages.where(F.col("timestamp") < cut), "early")
    got = dimension.merge_batch(spark, path, messages.where(F.col("timestamp") >= cut), "late")
    want = audience.user_profiles(decode.page_views(messages))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))


def test_tag_datasets_and_merge(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "userId long, record_type string")
    b = spark.createDataFrame([(2,), (3,)], "userId long")
    merged = audience.tag_datasets({"control": a, "test": b})
    assert merged.count() == 4
    got = {r["userId"]: (r["tags"], r["records"]) for r in audience.merge_cohorts(merged).collect()}
    assert got == {2: (["control", "test"], 2)}


def test_device_mix(spark):
    # User agents made up for the test.
    agents = ["Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
              "Chrome/120.0.0.0 Safari/537.36 Edg/120.0",
              "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) "
              "Version/17.1 Safari/605.1.15",
              "Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0",
              None]
    df = spark.createDataFrame([(a, str(T0), 7, 200.0) for a in agents],
                               "userAgent string, ts string, userId int, duration float")
    got = {(r["browser"], r["os"]): r["plays"] for r in listening.device_mix(df).collect()}
    assert got == {("Edge", "Windows"): 1, ("Safari", "macOS"): 1, ("Firefox", "Linux"): 1, (None, None): 1}


def test_summary_of_no_plays(spark):
    empty = spark.createDataFrame([], "userId long, artist string, song string, duration double")
    row = listening.listening_summary(empty).first()
    assert (row["plays"], row["users"], row["songs"], row["artists"]) == (0, 0, 0, 0)
    assert row["mean_seconds"] is None
