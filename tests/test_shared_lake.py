"""The shared lake: ingest, maintenance, readers and warehouse loads side by side.

All events are made up for these tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from encore import schemas
from encore.operators import decode, warehouse
from encore.operators.shared_lake import SharedLake, maintain
from encore.session import scratch_dir
from encore.streaming import ingest

HOUR_MS = 3_600_000
FEBRUARY = 1706745600000  # 2024-02-01 00:00 UTC


def messages(spark, stamps, first_offset=0):
    rows = [(None, bytearray(f'{{"ts": {t}, "sessionId": {i % 3}, "song": "S{i % 4}", "userId": {i % 5}}}'.encode()), schemas.LISTEN, 0,
             first_offset + i, datetime(2024, 3, 1), 0) for i, t in enumerate(stamps)]
    return spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)


def bag(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


def hour(day, clock, month="Feb"):
    return (2024, month, day, clock + 1)


@pytest.fixture
def shared(spark):
    return SharedLake(spark, scratch_dir(spark, "t-shared"))


def test_every_message_once_with_maintenance_between_runs(spark, shared):
    base = scratch_dir(spark, "t-arrivals")
    everything = None
    # Hours of 1 February expire; some messages have no usable time.
    for run in range(4):
        stamps = [FEBRUARY + h * HOUR_MS + run for h in (0, 23, 24 * 20, 24 * 20 + 1 + run % 2)] * 3 + ['"x"']
        new = messages(spark, stamps, 100 * run)
        new.repartition(2).write.mode("append").parquet(f"{base}/input")
        everything = new if everything is None else everything.union(new)
        ingest.drain([ingest.start_shared_ingest(spark, {"path": f"{base}/input"}, schemas.LISTEN, shared, f"{base}/_checkpoint", available_now=True, max_per_trigger=1)])
        reader = shared.read()
        before = bag(reader)
        rows = decode.enrich_events(everything, schemas.LISTEN)
        maintain(shared, "2024-05-15", 90, repair=[hour(21, 0), hour(21, 5)] if run == 2 else (), ingested=rows)
        assert bag(reader) == before  # planned before the maintenance
        kept = rows.where("load_day is null or load_day > 14")
        assert bag(shared.read()) == bag(kept)
    slices = shared.manifest().slices
    assert len({s.hour for s in slices if s.rows}) == len([s for s in slices if s.rows]) == 4
    assert all(s.files == 1 for s in slices if s.rows)


def test_a_batch_counts_once_and_writers_do_not_lose_each_others_rows(spark, shared):
    rows = decode.enrich_events(messages(spark, [FEBRUARY, FEBRUARY + HOUR_MS]), schemas.LISTEN)
    assert shared.append(rows, ("stream", 0))
    assert shared.append(rows, ("stream", 0)) is None
    other = SharedLake(spark, shared.path)
    stale = other.manifest
    waiting = [shared.manifest()]
    shared.append(rows, ("stream", 1))
    # The other writer sees an old manifest first, as if both had written at once.
    other.manifest = lambda: waiting.pop() if waiting else stale()
    other.append(rows)
    assert shared.read().count() == 6


def test_replacing_what_another_job_replaced_is_refused(spark, shared):
    rows = decode.enrich_events(messages(spark, [FEBRUARY]), schemas.LISTEN)
    shared.append(rows)
    shared.append(rows)
    old = shared.manifest().slices
    shared.merge_files()
    with pytest.raises(RuntimeError, match="another maintenance job"):
        shared._replace(old, [], rows_changed=False)
    assert shared.read().count() == 2


def test_replaced_folders_are_emptied_two_maintenances_later(spark, shared):
    rows = decode.enrich_events(messages(spark, [FEBRUARY, FEBRUARY + 24 * 20 * HOUR_MS]), schemas.LISTEN)
    commit = shared.append(rows)
    folder = spark.read.schema(shared.schema).parquet
    maintain(shared, "2024-05-15")
    assert folder(f"{shared.path}/commit={commit}").count() == 2
    maintain(shared, "2024-05-15")
    assert bag(folder(f"{shared.path}/commit={commit}")) == bag(shared.read()) != []


def test_only_changed_hours_are_loaded(spark, shared):
    fact = scratch_dir(spark, "t-fact")
    first = messages(spark, [FEBRUARY + i * HOUR_MS for i in range(24)] + ['"x"'])
    shared.append(decode.enrich_events(first, schemas.LISTEN))
    assert warehouse.load_changed_hours(shared, fact) == 24
    files = {r[0] for r in spark.read.parquet(fact).select("_metadata.file_path").distinct().collect()}
    late = messages(spark, [FEBRUARY + 23 * HOUR_MS + 5], 50)
    shared.append(decode.enrich_events(late, schemas.LISTEN))
    shared.merge_files()
    assert warehouse.load_changed_hours(shared, fact) == 1
    now = {r[0] for r in spark.read.parquet(fact).select("_metadata.file_path").distinct().collect()}
    assert len(files & now) == 23
    version = shared.manifest().version
    assert warehouse.load_changed_hours(shared, fact) == 0
    assert shared.manifest().version == version
    expected = decode.warehouse_projection(decode.enrich_events(first.union(late), schemas.LISTEN).where("year is not null"))
    assert bag(warehouse.read_fact(spark, fact)) == bag(expected)
    shared.repair(decode.enrich_events(first.limit(0), schemas.LISTEN), [hour(1, 3)])
    assert warehouse.load_changed_hours(shared, fact) == 1
    assert warehouse.read_fact(spark, fact).count() == 24


def test_missing_rows_are_added_once(spark, shared):
    rows = decode.enrich_events(messages(spark, [FEBRUARY, FEBRUARY + 1, FEBRUARY + HOUR_MS]), schemas.LISTEN)
    shared.append(rows.where("hour = 2"))
    keys = ["sessionId", "timestamp"]
    assert shared.append_missing(rows, keys).count() == 2
    assert shared.append_missing(rows, keys).count() == 0
    assert bag(shared.read()) == bag(rows)
