"""Lost plays, the song catalogue, recommendations and erasure against plain versions."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest

from encore import schemas
from encore.operators import catalogue, decode, erasure, lake, recommend, warehouse
from encore.plans import events, listening, maintenance
from encore.session import scratch_dir
from encore.sources import tables


def bag(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


def test_lost_plays(spark, sf0001):
    path = scratch_dir(spark, "t-recovered")
    listens = events.enrich_listen_events(spark, sf0001)
    known = {(r.sessionId, r.timestamp) for r in listens.select("sessionId", "timestamp").collect()}
    messages = tables.topic_messages(spark, sf0001)
    views = decode.decode_topic(messages, schemas.PAGE_VIEW, keep=["partition", "offset"], with_t=False)
    first = {}
    for r in sorted(views.where("page = 'NextSong'").collect(), key=lambda r: (r.partition, r.offset)):
        if r.timestamp and r.sessionId and (r.sessionId, r.timestamp) not in known:
            first.setdefault((r.sessionId, r.timestamp), tuple(r[c] for c in listens.columns))
    assert len(first) > 2
    assert bag(maintenance.recover_lost_plays(spark, sf0001)) == sorted(first.values(), key=repr)
    # Into an empty lake all of them are new; the second time none is.
    assert maintenance.recover_lost_plays(spark, sf0001, path).count() == len(first)
    assert maintenance.recover_lost_plays(spark, sf0001, path).count() == 0


def plain_catalogue(plays: Counter) -> set[tuple]:
    def key(text):
        text = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
        return tuple(text.split())

    artists, songs = defaultdict(Counter), defaultdict(Counter)
    for (artist, song), n in plays.items():
        artists[key(artist)][artist] += n
        songs[key(artist), key(song)][song] += n

    def best(counts):
        return min(counts, key=lambda text: (-counts[text], text))

    return {(a, s, best(artists[key(a)]), best(songs[key(a), key(s)]), n) for (a, s), n in plays.items()}


def test_song_catalogue(spark, sf001):
    rows = [(r.artist, r.song) for r in tables.lake_listens(spark, sf001).select("artist", "song").collect()]
    plays = Counter(r for r in rows if None not in r)
    assert {tuple(r) for r in listening.song_catalogue(spark, sf001).collect()} == plain_catalogue(plays)


def test_spellings_that_match_and_that_do_not(spark):
    # Made-up names: composed and decomposed accents, full case folding, white space, ties.
    spellings = [("Beyoncé", "Halo"), ("BEYONCÉ", " halo "), ("Beyonce", "Halo"), ("Straße", "a  b"), ("STRASSE", "A\tB"),
                 ("ᾳ", "x"), ("ΑΙ", "X"), ("Band", "Song (Live)"), ("Band", "Song"), ("", ""), (None, "x"), ("x", None)]
    plays = Counter({s: 1 + i % 3 for i, s in enumerate(spellings)})
    rows = spark.createDataFrame(list(plays.elements()), "artist string, song string")
    found = {tuple(r) for r in catalogue.song_catalogue(rows).collect()}
    assert found == plain_catalogue(Counter({s: n for s, n in plays.items() if None not in s}))
    entry = {(a, s): (ca, cs) for a, s, ca, cs, _ in found}
    assert entry["Beyoncé", "Halo"] == entry["BEYONCÉ", " halo "] != entry["Beyonce", "Halo"]
    assert entry["Straße", "a  b"] == entry["STRASSE", "A\tB"]
    assert entry["Band", "Song"] != entry["Band", "Song (Live)"]


@pytest.mark.parametrize("k", [1, 10])
def test_recommendations(spark, sf001, k):
    similar = listening.similar_songs(spark, sf001).cache()
    listens = tables.lake_listens(spark, sf001)
    near = defaultdict(list)
    for r in similar.collect():
        near[r.artist, r.song].append(((r.similar_artist, r.similar_song), r.cosine))
    played = defaultdict(set)
    for r in listens.select("userId", "artist", "song").collect():
        if None not in r:
            played[r.userId].add((r.artist, r.song))
    expected = {}
    for user, songs in played.items():
        scores = defaultdict(float)
        for song in songs:
            for other, cosine in near[song]:
                scores[other] += cosine
        ranked = sorted((-round(s, 6), song) for song, s in scores.items() if song not in songs)[:k]
        expected |= {(user, i + 1): (*song, -minus) for i, (minus, song) in enumerate(ranked)}
    rows = recommend.recommend_songs(listens, similar, k).collect()
    assert len(expected) > 50
    assert {(r.userId, r.rank): (r.artist, r.song, r.score) for r in rows} == expected


def test_erased_users(spark, sf0001):
    listens, facts = tables.lake_listens(spark, sf0001), tables.warehouse_listens(spark, sf0001)
    stores = {"lake_rows": (scratch_dir(spark, "t-lake"), schemas.LAKE_LISTEN_SCHEMA, schemas.PARTITION_COLUMNS),
              "warehouse_rows": (scratch_dir(spark, "t-fact"), schemas.WAREHOUSE_SCHEMA, schemas.WAREHOUSE_PARTITIONS)}
    lake.write_lake(listens, stores["lake_rows"][0])
    warehouse.write_fact(facts, stores["warehouse_rows"][0], "append")
    # The shared account, users from hours of their own and from the hour without labels, and one unknown.
    lone = listens.groupBy(*schemas.PARTITION_COLUMNS).agg({"userId": "max"}).where("`max(userId)` is not null").orderBy("load_year").limit(3)
    ids = {100, 999999999999, *(r[4] for r in lone.collect())}
    users = spark.createDataFrame([(i,) for i in [*ids, 100, None]], "userId long")
    counts = [Counter(r.userId for r in t.select("userId").collect()) for t in (listens, facts)]
    report = erasure.forget_users(spark, users, stores)
    assert {tuple(r) for r in report.collect()} == {(i, counts[0][i], counts[1][i]) for i in ids}
    gone = f"userId in ({','.join(map(str, ids))})"
    for (path, schema, _), table in zip(stores.values(), (listens, facts), strict=True):
        left = spark.read.schema(schema).parquet(path).select(*table.columns)
        assert bag(left) == bag(table.where(f"userId is null or not {gone}"))
        assert spark.read.option("recursiveFileLookup", "true").parquet(path).where(gone).count() == 0
    assert {tuple(r) for r in erasure.forget_users(spark, users, stores).collect()} == {(i, 0, 0) for i in ids}


def test_erasing_the_only_rows_of_hours(spark, sf0001):
    path = scratch_dir(spark, "t-lone")
    rows = tables.lake_listens(spark, sf0001).where("userId = 100 or load_year is null")
    rows = rows.where("userId = 100").unionByName(rows.where("load_year is null").limit(1).selectExpr("* except (userId)", "100 as userId"))
    lake.write_lake(rows, path)
    users = spark.createDataFrame([(100,)], "userId long")
    args = schemas.LAKE_LISTEN_SCHEMA, schemas.PARTITION_COLUMNS
    assert erasure.erase_users(spark, path, users, *args).first()["rows"] == rows.count()
    assert tables.read_lake(spark, path).count() == 0
