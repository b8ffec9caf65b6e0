"""Listening measures over song plays (lake rows or warehouse rows).

A song is the pair ``(artist, song)`` compared exactly as text.  Anonymous
plays (NULL ``userId``) count as plays but never as listeners.  All measures
are hash aggregates with map-side partial aggregation, so a very popular song
or a hot user is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import calendar
from encore.operators import ordered
from encore.operators.totals import attach_total

SONG = ("artist", "song")


def _seconds(col: str = "duration") -> Column:
    return F.sum(F.col(col).cast("double"))


def listen_counts(listens: DataFrame, by: Sequence[str] = SONG) -> DataFrame:
    """Plays, distinct listeners and total seconds per key."""
    return listens.groupBy(*by).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userId").alias("listeners"),
        _seconds().alias("seconds"),
    )


def artist_counts(listens: DataFrame) -> DataFrame:
    """Plays, listeners, distinct songs and seconds per artist.

    Plays are first reduced to one row per (artist, listener, song), so the
    two distinct counts expand that reduced table rather than every play.
    """
    reduced = listens.groupBy("artist", "userId", "song").agg(
        F.count(F.lit(1)).alias("_plays"), _seconds().alias("_seconds"))
    return reduced.groupBy("artist").agg(
        F.sum("_plays").cast("long").alias("plays"),
        F.count_distinct("userId").alias("listeners"),
        F.count_distinct("song").alias("songs"),
        F.sum("_seconds").alias("seconds"),
    )


def listening_summary(fact: DataFrame) -> DataFrame:
    """One row: plays; distinct users, songs and artists; total and mean seconds.

    Plays are first reduced to one row per (user, artist, song), so the three
    distinct counts expand that reduced table rather than every play.
    """
    reduced = fact.groupBy("userId", "artist", "song").agg(
        F.count(F.lit(1)).alias("_plays"),
        _seconds().alias("_seconds"),
        F.count("duration").alias("_timed"))
    song = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(),
                  F.struct("artist", "song"))
    return reduced.agg(
        F.coalesce(F.sum("_plays"), F.lit(0)).cast("long").alias("plays"),
        F.count_distinct("userId").alias("users"),
        F.count_distinct(song).alias("songs"),
        F.count_distinct("artist").alias("artists"),
        F.sum("_seconds").alias("total_seconds"),
        F.try_divide(F.sum("_seconds"), F.sum("_timed")).alias("mean_seconds"),
    )


BREAKDOWN_SETS: dict[str, tuple[str, ...]] = {
    "place": ("state", "city"),
    "gender": ("gender",),
    "auth": ("auth",),
    "hour": ("year", "month", "day", "hour"),
    "total": (),
}


def listening_breakdown(fact: DataFrame, sets: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Plays, listeners and seconds per grouping set, with a ``grouping`` label.

    Plays are first reduced to one row per listener and combination of all
    grouping columns (a partial aggregate, far fewer rows than plays), so the
    grouping-sets expansion that distinct listeners need runs on that reduced
    table; ``grouping_id`` tells a subtotal's NULL apart from a NULL group
    value.
    """
    sets = sets or BREAKDOWN_SETS
    cols = [c for cols in sets.values() for c in cols]
    cols = list(dict.fromkeys(cols))
    reduced = fact.groupBy(*cols, "userId").agg(
        F.count(F.lit(1)).alias("_plays"), _seconds().alias("_seconds"))
    grouped = reduced.groupingSets([[F.col(c) for c in s] for s in sets.values()], *cols)
    agg = grouped.agg(
        F.sum("_plays").cast("long").alias("plays"),
        F.count_distinct("userId").alias("listeners"),
        F.sum("_seconds").alias("seconds"),
        F.grouping_id(*cols).alias("_gid"),
    )
    # grouping_id sets bit (n-1-i) when column i is aggregated away.
    n = len(cols)
    label = None
    for name, s in sets.items():
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in s)
        cond = F.col("_gid") == F.lit(gid)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return agg.select(label.alias("grouping"), *cols, "plays", "listeners", "seconds")


def top_played(fact: DataFrame, k: int = 10, by: Sequence[str] = SONG,
               extra: dict[str, Column] | None = None) -> DataFrame:
    """The ``k`` most played keys; ties by key ascending, NULL last.

    ``orderBy().limit(k)`` plans as a top-k per task followed by one merge of
    ``k`` rows per task, so only the aggregated counts are shuffled.
    """
    counts = fact.groupBy(*by).agg(F.count(F.lit(1)).alias("plays"), *(
        [v.alias(n) for n, v in (extra or {}).items()]))
    order = [F.col("plays").desc()] + [F.col(c).asc_nulls_last() for c in by]
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *by, "plays",
                      *list((extra or {}).keys()))


def top_played_within(fact: DataFrame, group: Sequence[str], k: int = 5,
                      by: Sequence[str] = SONG) -> DataFrame:
    """Top ``k`` keys per group by plays, ties by key ascending, NULL last.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    counts = fact.groupBy(*group, *by).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy(*group).orderBy(
        F.col("plays").desc(), *[F.col(c).asc_nulls_last() for c in by])
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*group, "rank", *by, "plays")


def listener_geography(listens: DataFrame) -> DataFrame:
    """Plays, listeners and mean coordinates per state and city."""
    return listens.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userId").alias("listeners"),
        F.avg(F.col("latitude").cast("double")).alias("mean_latitude"),
        F.avg(F.col("longitude").cast("double")).alias("mean_longitude"),
    )


def with_event_time(listens: DataFrame) -> DataFrame:
    """Add the event time ``t`` recomputed from ``ts`` and keep rows where it is valid."""
    return listens.withColumn("t", calendar.event_time(F.col("ts"))).where(F.col("t").isNotNull())


def plays_by_level(listens: DataFrame) -> DataFrame:
    """Daily plays, listeners and seconds per level."""
    return with_event_time(listens).groupBy(
        calendar.event_date("t").alias("date"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userId").alias("listeners"),
        _seconds().alias("seconds"),
    )


def approx_daily_listeners(listens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact daily plays and HyperLogLog++ distinct listeners (``rsd`` relative
    standard error); the sketch is deterministic, so reruns agree."""
    return with_event_time(listens).groupBy(calendar.event_date("t").alias("date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("userId", rsd).alias("listeners"),
    )


def heavy_hitters(listens: DataFrame, phi: float = 0.001) -> DataFrame:
    """Songs with at least ``phi`` of all plays (NULL songs excluded).

    The per-song counts are a partial hash aggregate, so each task holds one
    counter per distinct song it sees and the shuffle carries counters, not
    plays.  Counts are exact, which meets any error bound; the total ``N`` is
    a one-row aggregate of the same counters.
    """
    plays = listens.where(F.col("song").isNotNull())
    counts = plays.groupBy(*SONG).agg(F.count(F.lit(1)).alias("plays"))
    total = counts.agg(F.sum("plays").alias("n"))
    return (attach_total(counts, total)
            .where(F.col("plays") >= F.lit(phi) * F.col("n"))
            .select(*SONG, "plays"))


def listening_streaks(listens: DataFrame) -> DataFrame:
    """Active days and the longest run of consecutive active days per listener.

    Rows are first reduced to distinct ``(userId, date)`` pairs, at most one per
    day per user, so the per-user window is bounded by the calendar, not by the
    user's play count.
    """
    days = (with_event_time(listens).where(F.col("userId").isNotNull())
            .select("userId", calendar.event_date("t").alias("d")).distinct())
    w = Window.partitionBy("userId").orderBy("d")
    islands = days.withColumn("_grp", F.date_sub(F.col("d"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("userId", "_grp").agg(
        F.count(F.lit(1)).alias("len"), F.min("d").alias("start"))
    return runs.groupBy("userId").agg(
        F.sum("len").alias("active_days"),
        F.max_by(F.struct(F.col("len").cast("int").alias("len"), F.col("start")),
                 F.struct(F.col("len"), F.date_diff(F.lit("9999-12-31"), F.col("start")))).alias("_best"),
    ).select("userId", "active_days", F.col("_best.len").alias("longest_streak"),
             F.col("_best.start").alias("streak_start"))


def play_completion(listens: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per song, the share of plays heard to the end before the next play of
    the same session began.  A session's last play is not considered."""
    rows = with_event_time(listens.distinct()).where(F.col("sessionId").isNotNull())
    # A row hash closes ties so that every step sees the same total order.
    rows = rows.withColumn("_h", F.xxhash64(*[F.col(c) for c in listens.columns]))
    rows = rows.select("sessionId", "t", "itemInSession", "duration", "_h", *SONG)
    linked = ordered.with_neighbors(
        rows, keys=["sessionId"], order=["t", "itemInSession", "song", "_h"],
        bucket=ordered.hour_bucket("t", bucket_seconds), carry=["t"], prev=False)
    considered = linked.where(F.col("has_next") & F.col("duration").isNotNull())
    gap = (F.unix_micros(F.col("next_t")) - F.unix_micros(F.col("t"))) / F.lit(1e6)
    return considered.groupBy(*SONG).agg(
        F.count(F.lit(1)).alias("considered"),
        F.count_if(gap >= F.col("duration").cast("double")).alias("complete"),
    ).withColumn("rate", F.col("complete") / F.col("considered"))


def similar_songs(listens: DataFrame, k: int = 10, min_shared: int = 2,
                  block_songs: int = 2000) -> DataFrame:
    """The ``k`` most similar songs to each song by cosine over shared sessions.

    Plays are reduced to distinct ``(session, song)`` pairs.  Every
    co-occurring pair ``a < b`` must be counted, so a session's songs are
    split into ``B = ceil(songs / block_songs)`` hash blocks and the self-join
    runs on ``(session, block of a, block of b)``: each pair meets exactly once,
    and no join group holds more than about ``block_songs`` songs a side, so a
    session with very many songs is spread over ``B * B`` tasks instead of
    one.  Small sessions have one block and are not replicated.  Pair counts
    are combined by a partial aggregate; the work grows with the sum over
    sessions of distinct songs squared, which exact cosine requires.
    """
    pairs = (listens.where(F.col("artist").isNotNull() & F.col("song").isNotNull()
                           & F.col("sessionId").isNotNull())
             .select("sessionId", *SONG).distinct())
    sizes = pairs.groupBy(*SONG).agg(F.count(F.lit(1)).alias("n"))
    per_session = pairs.groupBy("sessionId").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_songs)).cast("int").alias("_b"))
    blocked = pairs.join(per_session, "sessionId").withColumn(
        "_mine", F.pmod(F.xxhash64("artist", "song"), F.col("_b")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_b") - 1))
    a = blocked.select("sessionId", F.col("artist").alias("a_artist"), F.col("song").alias("a_song"),
                       F.col("_mine").alias("_x"), others.alias("_y"))
    b = blocked.select("sessionId", F.col("artist").alias("b_artist"), F.col("song").alias("b_song"),
                       others.alias("_x"), F.col("_mine").alias("_y"))
    first = F.struct("a_artist", "a_song") < F.struct("b_artist", "b_song")
    co = (a.join(b, ["sessionId", "_x", "_y"]).where(first)
          .groupBy("a_artist", "a_song", "b_artist", "b_song")
          .agg(F.count(F.lit(1)).alias("shared"))
          .where(F.col("shared") >= min_shared))
    both = co.unionByName(co.select(
        F.col("b_artist").alias("a_artist"), F.col("b_song").alias("a_song"),
        F.col("a_artist").alias("b_artist"), F.col("a_song").alias("b_song"), "shared"))
    na = sizes.select(F.col("artist").alias("a_artist"), F.col("song").alias("a_song"),
                      F.col("n").alias("na"))
    nb = sizes.select(F.col("artist").alias("b_artist"), F.col("song").alias("b_song"),
                      F.col("n").alias("nb"))
    scored = (both.join(na, ["a_artist", "a_song"]).join(nb, ["b_artist", "b_song"])
              .withColumn("cosine", F.col("shared") / F.sqrt(F.col("na") * F.col("nb"))))
    # Ranked on the squared cosine as one division, so that equal ratios from
    # different counts are equal doubles and ``shared`` breaks the tie.
    square = (F.col("shared") * F.col("shared")) / (F.col("na") * F.col("nb"))
    w = Window.partitionBy("a_artist", "a_song").orderBy(
        square.desc(), F.col("shared").desc(),
        F.col("b_artist").asc(), F.col("b_song").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("a_artist").alias("artist"), F.col("a_song").alias("song"), "rank",
                         F.col("b_artist").alias("similar_artist"),
                         F.col("b_song").alias("similar_song"),
                         F.col("shared").cast("long").alias("shared"), "cosine")


def browser_family(agent: Column) -> Column:
    """Browser family of a user-agent string (Edge before Chrome, Chrome before
    Safari, since their agents name the engines they build on)."""
    return (F.when(agent.isNull(), F.lit(None))
            .when(agent.contains("Edg/"), F.lit("Edge"))
            .when(agent.contains("Firefox/"), F.lit("Firefox"))
            .when(agent.contains("Chrome/") | agent.contains("CriOS/"), F.lit("Chrome"))
            .when(agent.contains("Safari/"), F.lit("Safari"))
            .otherwise(F.lit("Other")))


def os_family(agent: Column) -> Column:
    """Operating-system family of a user-agent string."""
    return (F.when(agent.isNull(), F.lit(None))
            .when(agent.contains("iPhone") | agent.contains("iPad"), F.lit("iOS"))
            .when(agent.contains("Android"), F.lit("Android"))
            .when(agent.contains("Windows"), F.lit("Windows"))
            .when(agent.contains("Mac OS X"), F.lit("macOS"))
            .when(agent.contains("CrOS"), F.lit("ChromeOS"))
            .when(agent.contains("Linux"), F.lit("Linux"))
            .otherwise(F.lit("Other")))


def device_mix(listens: DataFrame) -> DataFrame:
    """Daily plays, listeners and seconds per browser and operating-system
    family of the listener's user agent."""
    agent = F.col("userAgent")
    return with_event_time(listens).groupBy(
        calendar.event_date("t").alias("date"), browser_family(agent).alias("browser"),
        os_family(agent).alias("os")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userId").alias("listeners"),
        _seconds().alias("seconds"),
    )
