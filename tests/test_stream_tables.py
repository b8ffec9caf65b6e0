"""Streams over a table kept as one file or as a folder, and late events.

The session and day-type measures of the same table are checked here too.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import quality, sessions
from encore.plans import events
from encore.sources import tables
from encore.streaming import ingest, live


def bag(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The records as Spark itself writes a table: a folder of part files."""
    root = str(tmp_path_factory.mktemp("table"))
    tables.topic_messages(spark, sf0001).repartition(3).write.parquet(f"{root}/topic_messages.parquet")
    return root


@pytest.mark.parametrize("job", [live.ingest_listen_stream, live.ingest_all_topics, live.live_hourly_plays, live.live_active_users,
                                 live.live_error_rate, live.stream_dedupe_messages])
def test_a_folder_is_streamed_like_a_file(spark, sf0001, folder, job):
    rows = bag(job(spark, sf0001))
    assert rows
    assert bag(job(spark, folder)) == rows


def test_rows_of_every_topic_are_ingested(spark, sf0001):
    expected = Counter()
    for topic, job in [(schemas.LISTEN, events.enrich_listen_events), (schemas.PAGE_VIEW, events.enrich_page_view_events),
                       (schemas.AUTH, events.enrich_auth_events), (schemas.STATUS_CHANGE, events.enrich_status_change_events)]:
        expected.update((topic, *r) for r in job(spark, sf0001).select(*schemas.PARTITION_COLUMNS).collect())
    assert {tuple(r)[:-1]: r.rows for r in live.ingest_all_topics(spark, sf0001).collect()} == expected


def test_errors_and_active_users_per_window(spark, sf0001):
    views = [r for r in events._page_view_copies(spark, sf0001).select("t", "status", "userId").collect()]

    def window(t, minutes):
        return t - timedelta(minutes=t.minute % minutes, seconds=t.second, microseconds=t.microsecond)

    requests, errors = Counter(window(r.t, 5) for r in views), Counter(window(r.t, 5) for r in views if (r.status or 0) >= 400)
    assert {r.window_start: (r.requests, r.errors, r.rate) for r in live.live_error_rate(spark, sf0001).collect()} == {
        w: (n, errors[w], errors[w] / n) for w, n in requests.items()}
    known = {(window(r.t, 15), r.userId) for r in views if r.userId is not None}
    active = Counter(window(r.t, 15) for r in views if r.userId is not None)
    assert {r.window_start: (r.users, r.events) for r in live.live_active_users(spark, sf0001).collect()} == {
        w: (sum(k[0] == w for k in known), n) for w, n in active.items()}


def test_plays_later_than_the_watermark_are_dropped(spark, tmp_path):
    # Made-up plays: the third file comes two hours late, the fourth ten minutes.
    noon = 1709294400000
    for n, minutes in enumerate([0, 130, 5, 125]):
        row = (None, bytearray(f'{{"ts": {noon + minutes * 60000}, "duration": 60}}'.encode()), schemas.LISTEN, 0, n, datetime(2024, 3, 1), 0)
        spark.createDataFrame([row], schemas.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = live.topics.read_topic(spark, {"path": f"{tmp_path}/in"})
        live.run_update_query(live.hourly_plays(stream, "20 minutes"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    rows = live.latest_versions(spark, f"{tmp_path}/out", ["window_start"], "window_start timestamp, window_end timestamp, plays long, seconds double")
    assert {r.window_start.hour: (r.plays, r.seconds) for r in rows.collect()} == {12: (1, 60.0), 14: (2, 120.0)}


def test_files_of_a_backfill(spark, folder, tmp_path):
    source = {"path": f"{folder}/topic_messages.parquet"}
    files = []
    for name, limit in (("plain", None), ("few", 1)):
        ingest.drain([ingest.start_ingest(spark, source, schemas.LISTEN, f"{tmp_path}/{name}", f"{tmp_path}/c-{name}", available_now=True, files_per_hour=limit)])
        rows = tables.read_lake(spark, f"{tmp_path}/{name}")
        files.append((rows.count(), rows.select("_metadata.file_path").distinct().count(), rows.select(*schemas.PARTITION_COLUMNS).distinct().count()))
    assert files[0][0] == files[1][0]
    assert files[0][1] > files[1][1] == files[1][2]


def test_hidden_user_details(spark, sf0001):
    rows = events.enrich_page_view_events(spark, sf0001)
    hidden = {"userId", "firstName", "lastName", "full_name", "gender", "registration"}
    before, after = rows.collect(), quality.mask_user_details(rows, ["Logged Out", "Cancelled"]).collect()
    assert {r.auth for r in before} >= {"Logged In", "Logged Out"}
    expected = [tuple(None if r.auth in ("Logged Out", "Cancelled") and c in hidden else r[c] for c in rows.columns) for r in before]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in after)


def test_keys_of_unknown_topics_are_profiled(spark):
    # Made-up messages of a topic without a schema.
    messages = spark.createDataFrame([("new", '{"a": 1, "b": null}'), ("new", '{"a": null}'), ("new", "x"), (schemas.AUTH, '{"a": 1}')], "topic string, value string")
    rows = quality.other_topics_profile(messages.withColumn("value", F.col("value").cast("binary")))
    assert {tuple(r) for r in rows.collect()} == {("new", "a", False, 2, 1, None), ("new", "b", False, 1, 1, None)}


def test_daily_cycle_and_day_types(spark):
    # Made-up session starts: Friday to Monday, a holiday among them, none on Sunday.
    starts = [(datetime(2024, 3, d, h),) for d, h, n in [(1, 9, 4), (1, 23, 2), (2, 9, 3), (4, 0, 5)] for _ in range(n)]
    rows = spark.createDataFrame(starts, "start_time timestamp")
    hours = {tuple(r) for r in sessions.daily_cycle(rows).collect()}
    assert len(hours) == 24
    assert sorted(h for h in hours if h[1]) == [(h, n, pytest.approx(n * 24 / 14)) for h, n in ((0, 5), (9, 7), (23, 2))]
    found = {r.day_type: tuple(r)[1:] for r in sessions.day_type_traffic(rows, [str(date(2024, 3, 4))]).collect()}
    assert found == {"weekday": (1, 6, 6.0, 1.0), "weekend": (2, 3, 1.5, 0.25), "holiday": (1, 5, 5.0, 5 / 6)}
