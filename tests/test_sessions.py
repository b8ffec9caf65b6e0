"""Session and per-user measures against brute-force Python over the same rows.

The ordered scans are run with small buckets too, so that neighbours across
bucket edges are exercised.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.operators import audience, decode, sessions


@pytest.fixture(scope="module")
def views(spark, sf001):
    pv = decode.page_views(spark.read.parquet(f"{sf001}/topic_messages.parquet")).cache()
    rows = [r.asDict() for r in pv.collect()]
    return pv, rows


def _nf(v):
    """NULL sorts first."""
    return (0, 0) if v is None else (1, v)


def _session_order(r):
    return (r["t"], _nf(r["itemInSession"]), _nf(r["page"]), r["partition"], r["offset"])


def _by_session(rows):
    out = defaultdict(list)
    for r in rows:
        if r["sessionId"] is not None:
            out[r["sessionId"]].append(r)
    for v in out.values():
        v.sort(key=_session_order)
    return out


def test_session_summary(views):
    pv, rows = views
    want = {}
    for sid, rs in _by_session(rows).items():
        users = [r["userId"] for r in rs if r["userId"] is not None]
        want[sid] = (min(users) if users else None, rs[0]["t"], rs[-1]["t"], len(rs),
                     sum(r["page"] == "NextSong" for r in rs), rs[0]["page"], rs[-1]["page"])
    got = {r["sessionId"]: (r["userId"], r["start_time"], r["end_time"], r["events"], r["plays"],
                            r["first_page"], r["last_page"])
           for r in sessions.session_summary(pv).collect()}
    assert got == want


@pytest.mark.parametrize("bucket", [3600, 60])
def test_page_transitions(views, bucket):
    pv, rows = views
    counts = Counter()
    for rs in _by_session(rows).values():
        for a, b in zip(rs, rs[1:] + [None]):
            counts[(a["page"], b["page"] if b else "END")] += 1
    got = {(r["from_page"], r["to_page"]): r["transitions"]
           for r in sessions.page_transitions(pv, bucket_seconds=bucket).collect()}
    assert got == dict(counts)
    probs = defaultdict(float)
    for r in sessions.page_transitions(pv, bucket_seconds=bucket).collect():
        probs[r["from_page"]] += r["probability"]
    assert all(abs(p - 1) < 1e-9 for p in probs.values())


def test_stationary_solves_balance(views):
    np = pytest.importorskip("numpy")
    pv, _ = views
    trans = sessions.page_transitions(pv).collect()
    entry = sessions.entry_states(pv).groupBy("page").agg(F.sum("share").alias("e")).collect()
    pages = sorted({r["from_page"] for r in trans}, key=lambda p: (p is None, p or ""))
    ix = {p: i for i, p in enumerate(pages)}
    m = np.zeros((len(pages), len(pages)))
    e = np.zeros(len(pages))
    for r in entry:
        e[ix[r["page"]]] = r["e"]
    for r in trans:
        if r["to_page"] == "END":
            m[ix[r["from_page"]]] += r["probability"] * e
        else:
            m[ix[r["from_page"]], ix[r["to_page"]]] += r["probability"]
    a = np.vstack([(m.T - np.eye(len(pages))), np.ones(len(pages))])
    b = np.zeros(len(pages) + 1)
    b[-1] = 1
    exact = np.linalg.lstsq(a, b, rcond=None)[0]
    got = {r["page"]: r["share"] for r in sessions.page_stationary(pv).collect()}
    for p, i in ix.items():
        assert abs(got[p] - exact[i]) <= 1e-6 * max(exact[i], 1e-12) + 1e-12


def _user_order(r):
    return (r["t"], _nf(r["itemInSession"]), r["partition"], r["offset"])


def _by_user(rows):
    out = defaultdict(list)
    for r in rows:
        if r["userId"] is not None:
            out[r["userId"]].append(r)
    for v in out.values():
        v.sort(key=_user_order)
    return out


@pytest.mark.parametrize("gap,bucket", [(1800, 3600), (43200, 600)])
def test_sessionize_by_gap(views, gap, bucket):
    pv, rows = views
    want = {}
    for rs in _by_user(rows).values():
        n, prev = 0, None
        for r in rs:
            if prev is None or (r["t"] - prev).total_seconds() >= gap:
                n += 1
            want[(r["partition"], r["offset"])] = n
            prev = r["t"]
    got = {(r["partition"], r["offset"]): r["session_number"]
           for r in sessions.sessionize(pv, gap_seconds=gap, bucket_seconds=bucket).collect()}
    assert got == want


def test_sessionize_gap_edge(spark):
    rows = [(0, 1, 7, 0), (0, 2, 7, 1_799_999), (0, 3, 7, 3_599_999)]
    df = spark.createDataFrame(rows, "partition int, offset long, userId int, ms long") \
        .select("partition", "offset", "userId", F.timestamp_millis("ms").alias("t"),
                F.lit(None).cast("int").alias("itemInSession"))
    got = sorted(r["session_number"] for r in sessions.sessionize(df, gap_seconds=1800).collect())
    assert got == [1, 1, 2]


@pytest.mark.parametrize("bucket", [3600, 120])
def test_event_gaps(views, bucket):
    pv, rows = views
    per_user = defaultdict(list)
    for rs in _by_session(rows).values():
        users = [r["userId"] for r in rs if r["userId"] is not None]
        if not users:
            continue
        for a, b in zip(rs, rs[1:]):
            g = (b["t"] - a["t"]).total_seconds()
            if g == 0 or a["page"] == "NextSong" or (a["status"] is not None and 300 <= a["status"] <= 399):
                continue
            per_user[min(users)].append(g)
    got = {r["userId"]: r for r in sessions.event_gaps(pv, bucket_seconds=bucket).collect()}
    assert set(got) == set(per_user)
    for u, gs in per_user.items():
        assert got[u]["gaps"] == len(gs)
        assert math.isclose(got[u]["mean_gap"], sum(gs) / len(gs), rel_tol=1e-9)
        logs = [math.log(g) for g in gs]
        assert math.isclose(got[u]["mean_log"], sum(logs) / len(logs), rel_tol=1e-9, abs_tol=1e-12)


def test_level_history(views):
    pv, rows = views
    want = {}
    for u, rs in _by_user(rows).items():
        rs = [r for r in rs if r["level"] is not None]
        runs = []
        for r in rs:
            if not runs or runs[-1][1] != r["level"]:
                runs.append([r["t"], r["level"], 0])
            runs[-1][2] += 1
        for i, (start, level, n) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            want[(u, start)] = (level, nxt, n)
    got = {(r["userId"], r["valid_from"]): (r["level"], r["valid_to"], r["events"])
           for r in audience.level_history(pv, bucket_seconds=600).collect()}
    assert got == want


def test_user_profiles(views):
    pv, rows = views
    got = {r["userId"]: r.asDict() for r in audience.user_profiles(pv).collect()}
    for u, rs in _by_user(rows).items():
        last = rs[-1]
        g = got[u]
        assert g["events"] == len(rs) and g["first_seen"] == rs[0]["t"] and g["last_seen"] == last["t"]
        for c in audience.PROFILE_FIELDS:
            assert g[c] == last[c]


def test_session_gaps(views):
    pv, rows = views
    summ = sessions.session_summary(pv)
    ss = [r.asDict() for r in summ.where(F.col("userId").isNotNull()).collect()]
    per = defaultdict(list)
    for s in ss:
        per[s["userId"]].append(s)
    want = {}
    for u, lst in per.items():
        lst.sort(key=lambda s: (s["start_time"], s["sessionId"]))
        gaps = [(b["start_time"] - a["end_time"]).total_seconds() for a, b in zip(lst, lst[1:])]
        if gaps:
            want[u] = (len(gaps), sum(gaps) / len(gaps))
    got = {r["userId"]: (r["gaps"], r["mean_gap"]) for r in sessions.session_gaps(summ, bucket_seconds=3600).collect()}
    assert set(got) == set(want)
    for u in want:
        assert got[u][0] == want[u][0] and math.isclose(got[u][1], want[u][1], rel_tol=1e-9)


def test_sample_is_whole_sessions_within_bound(views):
    pv, rows = views
    sample = sessions.sample_sessions(pv, fraction=0.1, seed=11)
    got = sample.collect()
    chosen = {r["sessionId"] for r in got}
    per = _by_session(rows)
    assert len(got) == sum(len(per[s]) for s in chosen)
    strata = Counter(rs[0]["level"] for rs in per.values())
    picked = Counter(per[s][0]["level"] for s in chosen)
    for level, n in strata.items():
        assert abs(picked[level] - n * 0.1) <= 3 * math.sqrt(n * 0.1 * 0.9) + 1
    again = {r["sessionId"] for r in sessions.sample_sessions(pv, fraction=0.1, seed=11).collect()}
    assert again == chosen
