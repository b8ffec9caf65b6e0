"""Simulator settings against a plain version."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from encore.plans import events
from encore.session import scratch_dir


def test_settings(spark, sf0001):
    path = scratch_dir(spark, "t-config")
    rows = [tuple(r) for r in events.fit_simulator_config(spark, sf0001, path).collect()]
    walks, states, moves, starts, first = defaultdict(list), Counter(), Counter(), Counter(), {}
    for r in events._page_views(spark, sf0001).where("sessionId is not null").collect():
        order = (r.t, *[(v is not None, v or "" if isinstance(v, str | None) else v) for v in (r.page, r.level, r.auth)])
        item, status = (-1 if v is None else v for v in (r.itemInSession, r.status))
        walks[r.sessionId].append(((order[0], item, order[1], status, *order[2:], r.partition, r.offset), (r.page, r.status, r.level, r.auth), r.userId))
    for session, walk in walks.items():
        walk.sort(key=lambda x: x[0])
        path_of = [state for _, state, _ in walk]
        states.update(path_of)
        moves.update(zip(path_of, path_of[1:], strict=False))
        starts[path_of[0]] += 1
        user = min((u for _, _, u in walk if u is not None), default=None)
        if user is not None:
            first[user] = min(first.get(user, ((walk[0][0][0], session), path_of[0])), ((walk[0][0][0], session), path_of[0]), key=lambda x: x[0])
    arrivals = Counter(state for _, state in first.values())
    none = (None,) * 4
    expected = {("transition", *a, *b): n / states[a] for (a, b), n in moves.items()}
    expected |= {("new-session", *s, *none): n / len(walks) for s, n in starts.items()}
    expected |= {("new-user", *s, *none): n / len(first) for s, n in arrivals.items()}
    for name, job in (("alpha", events.event_gap_stats), ("beta", events.session_gap_stats)):
        means = [r.mean_gap for r in job(spark, sf0001).collect()]
        expected[(name, *none, *none)] = sum(means) / len(means)
    assert len(rows) == len(expected)
    assert {r[:-1]: r[-1] for r in rows} == pytest.approx(expected)
    config = json.loads(spark.read.text(path, wholetext=True).where("value != ''").first()[0])
    assert {k: len(v) for k, v in config.items()} == Counter(r[0] for r in rows)
