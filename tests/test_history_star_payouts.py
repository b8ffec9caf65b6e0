"""Activity history, star schema and payouts against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from encore import schemas
from encore.operators import decode
from encore.plans import events, listening
from encore.session import scratch_dir
from encore.sources import tables


def bag(rows):
    return sorted(map(repr, map(tuple, rows)))


def test_activity_history(spark, sf0001):
    messages = tables.topic_messages(spark, sf0001)
    groups = defaultdict(list)
    for topic in schemas.TOPICS:
        for row in decode.decode_topic(messages, topic, keep=["partition", "offset"]).collect():
            r = row.asDict()
            if r["t"] is None or r["sessionId"] is None:
                continue
            if topic == schemas.PAGE_VIEW:
                action = r["page"]
            elif topic == schemas.STATUS_CHANGE:
                action = "Cancellation Confirmation" if r["auth"] == "Cancelled" else "Submit Upgrade" if r["level"] == "paid" else "Submit Downgrade"
            else:
                action = "NextSong" if topic == schemas.LISTEN else "Login"
            groups[r["sessionId"], r["t"], action].append(((topic != schemas.PAGE_VIEW, r["partition"], r["offset"]), r))
    expected = []
    for key, found in groups.items():
        found.sort(key=lambda x: x[0])
        values = [next((r[c] for _, r in found if r.get(c) is not None), None) for c in ("userId", "itemInSession", "artist", "song", "duration", "success")]
        others = sum(order[0] for order, _ in found)
        expected.append((*key, *values, len(found) - others, others))
    assert any(r[-1] and r[-2] for r in expected)
    assert bag(events.activity_history(spark, sf0001).collect()) == bag(expected)


def test_star_schema(spark, sf001):
    path = scratch_dir(spark, "t-star")
    found = listening.build_star_schema(spark, sf001, path).collect()
    rows = tables.lake_listens(spark, sf001).selectExpr("try_cast(ts as long) as ms", "*").where("ms is not null").collect()
    latest = defaultdict(dict)
    for r in rows:
        for c in ("full_name", "gender", "level"):
            if r.userId is not None and r[c] is not None:
                now = latest[r.userId].get(c)
                if now is None or (-r.ms, r[c]) < now:
                    latest[r.userId][c] = (-r.ms, r[c])
    expected = [(r.ms, r.ms // 3_600_000, r.userId, *[latest[r.userId].get(c, (0, None))[1] for c in ("full_name", "gender", "level")],
                 r.artist, r.song, r.state, r.city, r.duration) for r in rows]
    assert bag((round(r.t.timestamp() * 1000), int(r.hour_start.timestamp()) // 3600, *r[2:]) for r in found) == bag(expected)
    plays = spark.read.parquet(f"{path}/plays")
    assert set(plays.columns) == {"t", "duration", "hour_start", "user_key", "song_key", "place_key"}
    for name, key in (("users", "user_key"), ("songs", "song_key"), ("places", "place_key"), ("hours", "hour_start")):
        keys = [r[0] for r in spark.read.parquet(f"{path}/{name}").select(key).collect()]
        assert len(keys) == len(set(keys))
        assert {r[0] for r in plays.select(key).distinct().collect()} == set(keys)


def test_artist_payouts(spark, sf001):
    names = {r.artist: r.catalogue_artist for r in listening.song_catalogue(spark, sf001).collect()}
    seconds = Counter()
    for r in set(tables.lake_listens(spark, sf001).collect()):
        if r.timestamp and r.level == "paid" and None not in (r.userId, r.artist, r.song, r.duration) and 0 < r.duration < math.inf:
            seconds[r.timestamp[:7], r.userId, names[r.artist]] += r.duration
    whole = Counter()
    for (month, user, _), s in seconds.items():
        whole[month, user] += s
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for (month, user, artist), s in seconds.items():
        for i, v in enumerate((1, s, s / whole[month, user])):
            expected[month, artist][i] += v
    rows = listening.artist_payouts(spark, sf001).collect()
    assert {(str(r.month)[:7], r.artist): tuple(r)[2:] for r in rows} == {k: pytest.approx(tuple(v)) for k, v in expected.items()}
    assert sum(r.fees for r in rows) == pytest.approx(len(whole))
