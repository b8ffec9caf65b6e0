"""Waiting time of event hours for their load, and signs of users leaving.

All messages and users here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from encore.operators import audience, traffic


def test_warehouse_latency(spark):
    def message(event: str, broker: str):
        return json.dumps({"ts": str(int(datetime.fromisoformat(event + "+00:00").timestamp() * 1000))}).encode(), datetime.fromisoformat(broker + "+00:00")

    rows = [
        message("2024-03-01T10:00:00", "2024-03-01T10:00:01"),
        message("2024-03-01T10:59:59", "2024-03-01T11:02:00"),
        message("2024-03-01T23:10:00", "2024-03-02T01:29:30"),
        message("2024-03-02T00:10:00", "2024-03-02T02:30:00"),  # at the run itself: too late
        (b"{}", datetime(2024, 3, 1)),
        (None, datetime(2024, 3, 1)),
    ]
    table = spark.createDataFrame(rows, "value binary, timestamp timestamp")
    found = {(r.year, r.month, r.day, r.hour): r.minutes for r in traffic.warehouse_latency(table).collect()}
    assert found == {(2024, 3, 1, 11): 88.0, (2024, 3, 1, 24): 0.5, (2024, 3, 2, 1): None}
    assert traffic.warehouse_latency(table.limit(0)).count() == 0


def test_churn_signals(spark):
    def table(rows, field):
        rows = [(user, datetime.fromisoformat(t + "+00:00"), item, 0, i, value) for i, (user, t, item, value) in enumerate(rows)]
        return spark.createDataFrame(rows, f"userId int, t timestamp, itemInSession int, partition int, offset long, {field} string")

    views = table([
        (1, "2024-03-01T10:00:00", 1, "free"),
        (1, "2024-03-01T10:00:00", None, "paid"),  # a missing item number comes first
        (2, "2024-03-04T23:59:59", 0, "free"),
        (2, "2024-03-05T00:00:00", 0, None),
        (3, "2024-03-02T00:00:00", 2147483647, "paid"),
        (None, "2024-03-30T00:00:00", 0, "free"),
    ], "level")
    changes = table([
        (1, "2024-02-01T00:00:00", 0, "Logged In"),
        (1, "2024-02-02T00:00:00", 0, "Cancelled"),
        (3, "2024-02-01T00:00:00", 0, "Cancelled"),
        (3, "2024-02-01T00:00:00", 1, None),
        (4, "2024-03-07T00:00:00", 0, "Cancelled"),  # no page view, but the latest date
    ], "auth")

    def signals(*arguments):
        return {tuple(r) for r in audience.churn_signals(*arguments).collect()}

    assert signals(views, changes) == {(1, 6, "free", True), (2, 2, None, False), (3, 5, "paid", False)}
    assert signals(views, changes, date(2024, 3, 4)) == {(1, 3, "free", True), (2, 0, "free", False), (3, 2, "paid", False)}
    assert signals(views.limit(0), changes) == set()
