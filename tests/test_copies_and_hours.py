"""Measures that resent copies can't change, open sessions per hour, and stream-written lakes."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from encore.operators import audience, decode, lake, sessions
from encore.sources import tables

MEASURES = {
    "entry states": sessions.entry_states,
    "new users' entry states": sessions.new_user_entry_states,
    "upgrade funnel": sessions.upgrade_funnel,
    "growth": audience.user_growth,
    "retention": audience.weekly_retention,
    "session times": lambda v: sessions.session_summary(v).select("sessionId", "userId", "start_time", "end_time"),
}


@pytest.mark.parametrize("name", MEASURES)
def test_copies_change_nothing(spark, sf0001, name):
    messages = tables.topic_messages(spark, sf0001)
    messages = messages.union(messages)
    once, copies = (MEASURES[name](f(messages)).collect() for f in (decode.page_views, decode.page_view_copies))
    assert once and Counter(map(str, once)) == Counter(map(str, copies))


def test_open_sessions_per_hour(spark):
    start = datetime(2023, 12, 30, 22, 10)
    # Made-up sessions: minutes from the start, and their length in minutes.
    spans = [(0, 0), (5, 49), (5, 50), (30, 200), (60 * 30, 60 * 24 * 400), (60 * 50, 1)]
    rows = [(start + timedelta(minutes=a), start + timedelta(minutes=a + n)) for a, n in spans]
    found = sessions.concurrent_sessions(spark.createDataFrame(rows, "start_time timestamp, end_time timestamp")).collect()
    hour, last, expected = start.replace(minute=0), max(b for _, b in rows), {}
    while hour <= last:
        expected[hour] = sum(a < hour + timedelta(hours=1) and b >= hour for a, b in rows)
        hour += timedelta(hours=1)
    assert len(found) == len(expected)
    assert {r.hour_start: r.sessions for r in found} == expected
    assert sessions.concurrent_sessions(spark.createDataFrame([], "start_time timestamp, end_time timestamp")).count() == 0


def test_stream_written_lake_is_refused(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="written by a stream"):
        lake.compact(spark, str(tmp_path))
