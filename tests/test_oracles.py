"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from encore.plans import cohorts, events, listening, maintenance

CASES = {
    "song_play_counts": (listening.song_play_counts, listening.SONG_PLAY_COUNTS_SQL),
    "artist_play_counts": (listening.artist_play_counts, listening.ARTIST_PLAY_COUNTS_SQL),
    "listening_summary": (listening.listening_summary, listening.LISTENING_SUMMARY_SQL),
    "listening_breakdown": (listening.listening_breakdown, listening.LISTENING_BREAKDOWN_SQL),
    "top_songs": (listening.top_songs, listening.TOP_SONGS_SQL),
    "top_songs_per_state": (listening.top_songs_per_state, listening.TOP_SONGS_PER_STATE_SQL),
    "listener_geography": (listening.listener_geography, listening.LISTENER_GEOGRAPHY_SQL),
    "plays_by_level": (listening.plays_by_level, listening.PLAYS_BY_LEVEL_SQL),
    "device_mix": (listening.device_mix, listening.DEVICE_MIX_SQL),
    "approx_top_songs": (listening.approx_top_songs, listening.APPROX_TOP_SONGS_SQL),
    "listening_streaks": (listening.listening_streaks, listening.LISTENING_STREAKS_SQL),
    "dashboard_metrics": (listening.dashboard_metrics, listening.DASHBOARD_METRICS_SQL),
    "merge_cohorts": (cohorts.merge_cohorts, cohorts.MERGE_COHORTS_SQL),
    "compare_cohorts": (cohorts.compare_cohorts, cohorts.COMPARE_COHORTS_SQL),
    "nested_archive_flatten": (cohorts.nested_archive_flatten, cohorts.NESTED_ARCHIVE_FLATTEN_SQL),
    "unify_flat_and_nested_listens": (cohorts.unify_flat_and_nested_listens,
                                      cohorts.UNIFY_FLAT_AND_NESTED_LISTENS_SQL),
    "duplicate_messages": (events.duplicate_messages, events.DUPLICATE_MESSAGES_SQL),
    "hourly_topic_volume": (events.hourly_topic_volume, events.HOURLY_TOPIC_VOLUME_SQL),
    "partition_consistency": (maintenance.partition_consistency, maintenance.PARTITION_CONSISTENCY_SQL),
    "reconcile_lake_warehouse": (maintenance.reconcile_lake_warehouse,
                                 maintenance.RECONCILE_LAKE_WAREHOUSE_SQL),
}

TABLES = ["topic_messages", "nested_events", "lake_listens", "warehouse_listens"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    job, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, root).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck(root, sql))
    assert got == want
