"""Stored hourly summaries, unusual hours and common paths against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from statistics import median

import pytest

from encore.operators import hourly_summary, paths, unusual
from encore.plans import events, listening
from encore.session import scratch_dir
from encore.sources import tables


def start_of(row):
    return datetime(row.year, row.month, row.day) + timedelta(hours=row.hour - 1)


def test_ranges_from_summaries(spark, sf001):
    plays = [(start_of(r), r) for r in tables.warehouse_listens(spark, sf001).collect()]
    rows = listening.listening_by_range(spark, sf001).collect()
    first, last = min(s for s, _ in plays).date(), max(s for s, _ in plays).date()
    assert len({(r.range_start, r.range_end) for r in rows}) == len(rows) == 3 * ((last - first).days + 1)
    for r in rows:
        inside = [p for s, p in plays if r.range_start <= s < r.range_end]
        assert r.plays == len(inside)
        assert r.seconds == pytest.approx(sum(p.duration or 0 for p in inside))
        exact = ({p.userId for p in inside} - {None}, {(p.artist, p.song) for p in inside if None not in (p.artist, p.song)}, {p.artist for p in inside} - {None})
        for estimate, values in zip((r.listeners, r.songs, r.artists), exact, strict=True):
            assert abs(estimate - len(values)) <= 0.05 * len(values)


def test_an_hour_summarised_again_replaces_its_summary(spark, sf0001):
    path = scratch_dir(spark, "t-summaries")
    fact = tables.warehouse_listens(spark, sf0001)
    hourly_summary.store_summaries(hourly_summary.summarise_hours(fact), path)
    before = {r.hour_start: r.plays for r in hourly_summary.read_summaries(spark, path).collect()}
    chosen = max(before, key=before.get)
    part = fact.where(f"make_timestamp(year, month, day, hour - 1, 0, 0) = '{chosen}'").limit(1)
    hourly_summary.store_summaries(hourly_summary.summarise_hours(part), path)
    assert {r.hour_start: r.plays for r in hourly_summary.read_summaries(spark, path).collect()} == before | {chosen: 1}


def test_ranges_without_plays_and_rows_without_an_hour(spark):
    # Made-up plays with impossible labels.
    labels = "userId long, song string, artist string, duration double, year long, month long, day long, hour long"
    fact = spark.createDataFrame([(1, "s", "a", 2.5, 2024, 2, 30, 5), (1, "s", "a", 2.5, 2024, 2, 1, 25), (1, "s", "a", 2.5, 2024, 2, 1, 24)], labels)
    ranges = spark.createDataFrame([(datetime(2024, 2, 1), datetime(2024, 2, 2)), (datetime(2024, 2, 2), datetime(2024, 2, 3))] * 2, "range_start timestamp, range_end timestamp")
    rows = hourly_summary.totals_of_ranges(hourly_summary.summarise_hours(fact), ranges).orderBy("range_start").collect()
    assert [tuple(r)[2:] for r in rows] == [(1, 2.5, 1, 1, 1), (0, 0.0, 0, 0, 0)]


def test_unusual_hours(spark):
    # Twelve made-up weeks with an outage, a rush and a quiet holiday.
    start, rush, outage = datetime(2024, 1, 1), datetime(2024, 2, 6, 9), datetime(2024, 3, 7, 14)
    holidays = ["2024-01-15", "2024-02-05", "2024-03-04"]
    counts = {}
    for i in range(12 * 7 * 24):
        hour = start + timedelta(hours=i)
        counts[hour] = 20 + hour.hour % 5 + 3 * (hour.weekday() > 4) + i % 3
        if str(hour.date()) in holidays:
            counts[hour] = 5
    counts |= {rush: 90, outage: 0}
    views = spark.createDataFrame([(h + timedelta(minutes=n % 60),) for h, c in counts.items() for n in range(c)], "t timestamp")
    rows = {r.hour_start: r for r in unusual.unusual_hours(views, holidays).collect()}
    groups = defaultdict(list)
    for h, c in counts.items():
        groups[str(h.date()) in holidays or h.weekday(), h.hour, str(h.date()) in holidays].append(c)
    assert set(rows) == set(counts)
    for h, r in rows.items():
        alike = groups[str(h.date()) in holidays or h.weekday(), h.hour, str(h.date()) in holidays]
        usual = median(alike)
        spread = max(1, usual**0.5, 1.4826 * median(abs(c - usual) for c in alike))
        assert (r.requests, r.usual, r.score) == (counts[h], usual, pytest.approx((counts[h] - usual) / spread))
    assert {h for h, r in rows.items() if r.unusual} == {rush, outage}
    assert unusual.unusual_hours(views.limit(0), holidays).count() == 0


def test_common_paths(spark):
    # Made-up sessions; one is very long, one has a page without a name.
    walks = {"a": "HHSSHL", "b": "HSL", "c": "SH", "d": "HSHSHS", "e": "H" * 30 + "S" + "LH" * 40, "f": "H?L", "g": "H"}
    names = {"H": "Home", "S": "NextSong", "L": "Logout", "?": None}
    rows = [(s, datetime(2024, 2, 1) + timedelta(minutes=17 * i), i, names[p], 0, i) for s, walk in walks.items() for i, p in enumerate(walk)]
    views = spark.createDataFrame(rows, "sessionId string, t timestamp, itemInSession int, page string, partition int, offset long").repartition(3)
    sessions = defaultdict(int)
    for walk in walks.values():
        visits = [p for i, p in enumerate(walk) if i == 0 or walk[i - 1] != p]
        for path in {c for n in range(2, 7) for c in combinations(visits[:14], n)}:
            sessions[tuple(names[p] for p in path)] += 1
    for share in (0.4, 3 / 7):
        expected = {(p, n, n / 7) for p, n in sessions.items() if n >= 3}
        assert {(tuple(r.path), r.sessions, r.share) for r in paths.common_paths(views, share).collect()} == expected
    with_unnamed = {tuple(r.path) for r in paths.common_paths(views.where("sessionId in ('f', 'g')"), 0.5).collect()}
    assert with_unnamed == {("Home", None), ("Home", "Logout"), (None, "Logout"), ("Home", None, "Logout")}
    assert paths.common_paths(views.limit(0)).count() == 0


def test_every_part_of_a_common_path_is_common(spark, sf001):
    found = {tuple(r.path): r.sessions for r in events.common_session_paths(spark, sf001).collect()}
    assert Counter(map(len, found)).most_common(1)[0][0] > 3
    for path, n in found.items():
        for i in range(len(path)):
            if len(path) > 2:
                assert found[path[:i] + path[i + 1 :]] >= n
