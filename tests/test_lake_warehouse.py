"""Lake and warehouse maintenance on small tables built by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import decode, encode, lake, warehouse
from encore.session import scratch_dir
from encore.sources import tables


def _lake_rows(spark, stamps_ms, extra_null=1):
    """Listen rows at the given epoch milliseconds, decoded as the lake stores
    them, plus rows without a usable time.  Names and songs are made up."""
    rows = [{"artist": f"A{i % 3}", "song": f"S{i % 5}", "duration": 200.0, "ts": str(ms),
             "sessionId": str(i % 4), "auth": "Logged In", "level": "free", "itemInSession": i,
             "userId": 10 + i % 2, "firstName": "F", "lastName": "L"} for i, ms in enumerate(stamps_ms)]
    rows += [{"ts": "x", "song": "S0", "artist": "A0"}] * extra_null
    full = [{f.name: r.get(schemas.renamed(f.name)) for f in schemas.TOPIC_SCHEMAS[schemas.LISTEN].fields}
            for r in rows]
    plain = spark.createDataFrame(full, schemas.TOPIC_SCHEMAS[schemas.LISTEN]).withColumnsRenamed(
        {"lon": "longitude", "lat": "latitude"})
    return decode.enrich_events(encode.encode_messages(plain, schemas.LISTEN), schemas.LISTEN)


H = 3_600_000
BASE = 1704067200000  # 2024-01-01 00:00 UTC


@pytest.mark.parametrize("when,labels", [
    ("2024-01-05 11:30:00", (2024, "Jan", 5, 11)),
    ("2024-01-06 00:30:00", (2024, "Jan", 5, 24)),
    ("2024-01-01 00:30:00", (2023, "Dec", 31, 24)),
])
def test_hour_partition(when, labels):
    got = warehouse.hour_partition(when)
    assert (got["load_year"], got["load_month"], got["load_day"], got["load_hour"]) == labels


def test_inventory_counts_every_partition(spark):
    rows = _lake_rows(spark, [BASE + i * 600_000 for i in range(30)], extra_null=2)
    path = scratch_dir(spark, "t-lake")
    lake.write_lake(rows, path)
    inv = {tuple(r[c] for c in schemas.PARTITION_COLUMNS): r["rows"] for r in lake.inventory(spark, path).collect()}
    assert sum(inv.values()) == 32
    assert inv[(None, None, None, None)] == 2
    assert inv[(2024, "Jan", 1, 1)] == 6


def test_compaction_keeps_rows(spark):
    rows = _lake_rows(spark, [BASE + i * 60_000 for i in range(200)])
    path = scratch_dir(spark, "t-compact")
    rows.repartition(12).write.partitionBy(*schemas.PARTITION_COLUMNS).parquet(path)
    before_rows = sorted(map(tuple, tables.read_lake(spark, path).collect()), key=repr)
    report = lake.compact(spark, path, target_file_mb=128).collect()
    after_rows = sorted(map(tuple, tables.read_lake(spark, path).collect()), key=repr)
    assert before_rows == after_rows
    for r in report:
        assert r["rows_before"] == r["rows_after"] and r["files_after"] == 1
        assert r["files_after"] <= r["files_before"]


def test_retention_and_rebuild(spark):
    day = 24 * H
    rows = _lake_rows(spark, [BASE + d * day + 5 * H for d in range(10)])
    path = scratch_dir(spark, "t-ret")
    lake.write_lake(rows, path)
    dropped = lake.apply_retention(spark, path, as_of="2024-01-08", days=3).collect()
    assert sorted((r["load_day"], r["rows"]) for r in dropped) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    left = tables.read_lake(spark, path)
    assert left.count() == 7  # six dated rows and the row without a time
    assert left.where(F.col("load_day") < 5).count() == 0
    # Rebuild: hour 6 of Jan 6 from fresh rows (two of them) and an hour with none.
    fresh = _lake_rows(spark, [BASE + 5 * day + 5 * H + 1, BASE + 5 * day + 5 * H + 2], extra_null=0)
    back = lake.rebuild_hours(spark, fresh, path, [(2024, "Jan", 6, 6), (2024, "Jan", 7, 6)])
    assert back.count() == 2
    again = lake.rebuild_hours(spark, fresh, path, [(2024, "Jan", 6, 6), (2024, "Jan", 7, 6)])
    assert again.count() == 2
    assert tables.read_lake(spark, path).count() == 7 - 1 - 1 + 2


def test_load_replace_append_and_backfill(spark):
    rows = _lake_rows(spark, [BASE + 23 * H + i for i in range(3)] + [BASE + 2 * H], extra_null=1)
    lake_path = scratch_dir(spark, "t-lake2")
    fact = scratch_dir(spark, "t-fact")
    lake.write_lake(rows, lake_path)
    # Hour 24 of Jan 1 is loaded by the run at 00:30 on Jan 2.
    first = warehouse.load_hour(spark, lake_path, fact, "2024-01-02 00:30:00").collect()
    assert len(first) == 3 and {r["hour"] for r in first} == {24}
    again = warehouse.load_hour(spark, lake_path, fact, "2024-01-02 00:30:00").collect()
    assert len(again) == 3
    doubled = warehouse.load_hour(spark, lake_path, fact, "2024-01-02 00:30:00", mode="append").collect()
    assert len(doubled) == 6
    nothing = warehouse.load_hour(spark, lake_path, fact, "2024-03-02 00:30:00").collect()
    assert nothing == []
    diff = warehouse.reconcile(rows, warehouse.read_fact(spark, fact)).collect()
    assert sorted((r["hour"], r["lake_rows"], r["warehouse_rows"]) for r in diff) == [(3, 1, 0), (24, 3, 6)]
    report = warehouse.backfill(spark, rows, fact).collect()
    assert sorted((r["hour"], r["warehouse_rows_before"], r["warehouse_rows_after"]) for r in report) == \
        [(3, 0, 1), (24, 6, 3)]
    assert warehouse.reconcile(rows, warehouse.read_fact(spark, fact)).count() == 0
    assert warehouse.backfill(spark, rows, fact).count() == 0


def test_backfill_empties_hours_only_in_warehouse(spark):
    rows = _lake_rows(spark, [BASE + 2 * H], extra_null=0)
    fact = scratch_dir(spark, "t-fact2")
    stale = _lake_rows(spark, [BASE + 7 * H, BASE + 7 * H + 5], extra_null=0)
    warehouse.write_fact(decode.warehouse_projection(stale), fact, "append")
    report = warehouse.backfill(spark, rows, fact).collect()
    assert sorted((r["hour"], r["lake_rows"], r["warehouse_rows_after"]) for r in report) == [(3, 1, 1), (8, 0, 0)]
    assert warehouse.read_fact(spark, fact).count() == 1


def test_partition_files_of_an_hour(spark):
    rows = _lake_rows(spark, [BASE + 23 * H + i for i in range(4)], extra_null=0)
    path = scratch_dir(spark, "t-files")
    rows.repartition(2).write.partitionBy(*schemas.PARTITION_COLUMNS).parquet(path)
    files = warehouse.partition_files(spark, path, "2024-01-02 00:30:00").collect()
    assert sum(r["rows"] for r in files) == 4
    assert all("load_hour=24" in r["file"] and r["bytes"] > 0 for r in files)
