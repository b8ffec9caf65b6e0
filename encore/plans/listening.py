"""Listening jobs over the lake's song plays and the warehouse fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import calendar
from encore.operators import catalogue, hourly_summary, listening, payouts, recommend, star_schema
from encore.session import scratch_dir, use_utc
from encore.sources import tables


def song_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays, distinct listeners and seconds per song of the lake."""
    use_utc(spark)
    return listening.listen_counts(tables.lake_listens(spark, root))


def artist_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners, distinct songs and seconds per artist of the lake."""
    use_utc(spark)
    return listening.artist_counts(tables.lake_listens(spark, root))


def listening_summary(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's headline row over the warehouse."""
    use_utc(spark)
    return listening.listening_summary(tables.warehouse_listens(spark, root))


def listening_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and seconds by place, gender, login status and hour, plus a total."""
    use_utc(spark)
    return listening.listening_breakdown(tables.warehouse_listens(spark, root))


def top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of the warehouse."""
    use_utc(spark)
    fact = tables.warehouse_listens(spark, root).where(F.col("song").isNotNull())
    return listening.top_played(fact, k=k)


def top_songs_per_state(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most played songs within each state of the warehouse."""
    use_utc(spark)
    fact = tables.warehouse_listens(spark, root).where(
        F.col("state").isNotNull() & F.col("song").isNotNull())
    return listening.top_played_within(fact, ["state"], k=k)


def listener_geography(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and mean coordinates per state and city of the lake."""
    use_utc(spark)
    return listening.listener_geography(tables.lake_listens(spark, root))


def plays_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Daily plays, listeners and seconds of free and paid users."""
    use_utc(spark)
    return listening.plays_by_level(tables.lake_listens(spark, root))


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Daily plays and sketched distinct listeners."""
    use_utc(spark)
    return listening.approx_daily_listeners(tables.lake_listens(spark, root))


def approx_top_songs(spark: SparkSession, root: str, phi: float = 0.001) -> DataFrame:
    """Songs holding at least ``phi`` of all plays."""
    use_utc(spark)
    return listening.heavy_hitters(tables.lake_listens(spark, root), phi=phi)


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Active days and longest daily streak per listener."""
    use_utc(spark)
    return listening.listening_streaks(tables.lake_listens(spark, root))


def play_completion(spark: SparkSession, root: str) -> DataFrame:
    """Per song, the share of plays heard to the end."""
    use_utc(spark)
    return listening.play_completion(tables.lake_listens(spark, root))


def similar_songs(spark: SparkSession, root: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each song, the ``k`` most similar songs by session cosine."""
    use_utc(spark)
    return listening.similar_songs(tables.lake_listens(spark, root), k=k, min_shared=min_shared)


def recommend_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each listener, the ``k`` songs most similar to those they played."""
    return recommend.recommend_songs(tables.lake_listens(spark, root), similar_songs(spark, root), k)


def song_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of an artist and song with its catalogue entry."""
    return catalogue.song_catalogue(tables.lake_listens(spark, root))


def artist_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly shares of the paying listeners' fees per artist."""
    use_utc(spark)
    listens = tables.lake_listens(spark, root)
    return payouts.artist_payouts(listens, catalogue.song_catalogue(listens))


def build_star_schema(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the lake's plays as a star schema and read them back with all details."""
    use_utc(spark)
    path = path or scratch_dir(spark, "star")
    star_schema.write_star_schema(tables.lake_listens(spark, root), path)
    return star_schema.read_plays(spark, path)


def listening_by_range(spark: SparkSession, root: str, ranges: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Headline numbers of time ranges, from stored hourly summaries of the warehouse.

    By default the 1, 7 and 30 days that end with each date.
    """
    use_utc(spark)
    path = path or scratch_dir(spark, "hourly-summaries")
    hourly_summary.store_summaries(hourly_summary.summarise_hours(tables.warehouse_listens(spark, root)), path)
    summaries = hourly_summary.read_summaries(spark, path)
    return hourly_summary.totals_of_ranges(summaries, hourly_summary.last_days(summaries) if ranges is None else ranges)


def device_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily plays, listeners and seconds per browser and operating system."""
    use_utc(spark)
    return listening.device_mix(tables.lake_listens(spark, root))


def dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly dashboard tiles from the warehouse.

    One row per loaded event hour: plays, listeners, distinct songs and
    artists, seconds, the share of plays by logged-in users, the hour's most
    played song, and running totals of plays and seconds since the first hour.
    """
    use_utc(spark)
    fact = tables.warehouse_listens(spark, root)
    hour = ["year", "month", "day", "hour"]
    # Plays reduced to one row per hour, listener and song before the
    # distinct counts, which then expand far fewer rows.
    reduced = fact.groupBy(*hour, "userId", "artist", "song").agg(
        F.count(F.lit(1)).alias("_plays"),
        F.sum("duration").alias("_seconds"),
        F.count_if(F.col("auth") == "Logged In").alias("_logged_in"))
    song = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), F.struct("artist", "song"))
    tiles = reduced.groupBy(*hour).agg(
        F.sum("_plays").cast("long").alias("plays"),
        F.count_distinct("userId").alias("listeners"),
        F.count_distinct(song).alias("songs"),
        F.count_distinct("artist").alias("artists"),
        F.sum("_seconds").alias("seconds"),
        (F.sum("_logged_in") / F.sum("_plays")).alias("logged_in_share"),
    )
    per_song = reduced.where(F.col("song").isNotNull()).groupBy(*hour, "artist", "song").agg(
        F.sum("_plays").cast("long").alias("plays"))
    w_top = Window.partitionBy(*hour).orderBy(
        F.col("plays").desc(), F.col("artist").asc_nulls_last(), F.col("song").asc_nulls_last())
    top = (per_song.withColumn("_r", F.row_number().over(w_top)).where(F.col("_r") == 1)
           .select(*hour, F.col("artist").alias("top_artist"), F.col("song").alias("top_song"),
                   F.col("plays").alias("top_song_plays")))
    # One row per hour: the running totals window spans the calendar, not the plays.
    w = Window.orderBy(*hour).rowsBetween(Window.unboundedPreceding, 0)
    out = tiles.join(top, hour, "left")
    return out.select(
        *hour, calendar.label_hour_start(F.col("year"), F.col("month"), F.col("day"),
                                         F.col("hour")).alias("hour_start"),
        "plays", "listeners", "songs", "artists", "seconds", "logged_in_share",
        "top_artist", "top_song", "top_song_plays",
        F.sum("plays").over(w).alias("plays_to_date"),
        F.sum("seconds").over(w).alias("seconds_to_date"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the jobs above return; the tests compare the jobs with it.

SONG_PLAY_COUNTS_SQL = """
SELECT artist, song, count(*) AS plays, count(DISTINCT userId) AS listeners,
       sum(CAST(duration AS DOUBLE)) AS seconds
FROM lake_listens GROUP BY artist, song
"""

ARTIST_PLAY_COUNTS_SQL = """
SELECT artist, count(*) AS plays, count(DISTINCT userId) AS listeners,
       count(DISTINCT song) AS songs, sum(CAST(duration AS DOUBLE)) AS seconds
FROM lake_listens GROUP BY artist
"""

LISTENING_SUMMARY_SQL = """
SELECT count(*) AS plays, count(DISTINCT userId) AS users,
       (SELECT count(*) FROM (SELECT DISTINCT artist, song FROM warehouse_listens
                              WHERE artist IS NOT NULL AND song IS NOT NULL)) AS songs,
       count(DISTINCT artist) AS artists, sum(duration) AS total_seconds,
       avg(duration) AS mean_seconds
FROM warehouse_listens
"""

LISTENING_BREAKDOWN_SQL = """
SELECT CASE grouping(state, city, gender, auth, year, month, day, hour)
         WHEN 63 THEN 'place' WHEN 223 THEN 'gender' WHEN 239 THEN 'auth'
         WHEN 240 THEN 'hour' WHEN 255 THEN 'total' END AS grouping,
       state, city, gender, auth, year, month, day, hour,
       count(*) AS plays, count(DISTINCT userId) AS listeners, sum(duration) AS seconds
FROM warehouse_listens
GROUP BY GROUPING SETS ((state, city), (gender), (auth), (year, month, day, hour), ())
"""

TOP_SONGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist ASC NULLS LAST, song ASC) AS INTEGER) AS rank,
       artist, song, plays
FROM (SELECT artist, song, count(*) AS plays FROM warehouse_listens
      WHERE song IS NOT NULL GROUP BY artist, song)
ORDER BY plays DESC, artist ASC NULLS LAST, song ASC LIMIT 10
"""

TOP_SONGS_PER_STATE_SQL = """
SELECT state, rank, artist, song, plays FROM (
  SELECT state, artist, song, plays,
         CAST(row_number() OVER (PARTITION BY state
              ORDER BY plays DESC, artist ASC NULLS LAST, song ASC) AS INTEGER) AS rank
  FROM (SELECT state, artist, song, count(*) AS plays FROM warehouse_listens
        WHERE state IS NOT NULL AND song IS NOT NULL GROUP BY state, artist, song))
WHERE rank <= 5
"""

LISTENER_GEOGRAPHY_SQL = """
SELECT state, city, count(*) AS plays, count(DISTINCT userId) AS listeners,
       avg(CAST(latitude AS DOUBLE)) AS mean_latitude, avg(CAST(longitude AS DOUBLE)) AS mean_longitude
FROM lake_listens GROUP BY state, city
"""

# Event time from ts: a whole number of epoch milliseconds within years 1..9999.
_LAKE_T = """
(SELECT *, CASE WHEN regexp_full_match(ts, '-?[0-9]{1,19}')
                 AND try_cast(ts AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(try_cast(ts AS BIGINT) * 1000) END AS t
 FROM lake_listens)
"""

PLAYS_BY_LEVEL_SQL = f"""
SELECT CAST(t AS DATE) AS date, level, count(*) AS plays, count(DISTINCT userId) AS listeners,
       sum(CAST(duration AS DOUBLE)) AS seconds
FROM {_LAKE_T} WHERE t IS NOT NULL GROUP BY CAST(t AS DATE), level
"""

DEVICE_MIX_SQL = f"""
SELECT CAST(t AS DATE) AS date,
       CASE WHEN userAgent IS NULL THEN NULL
            WHEN contains(userAgent, 'Edg/') THEN 'Edge'
            WHEN contains(userAgent, 'Firefox/') THEN 'Firefox'
            WHEN contains(userAgent, 'Chrome/') OR contains(userAgent, 'CriOS/') THEN 'Chrome'
            WHEN contains(userAgent, 'Safari/') THEN 'Safari' ELSE 'Other' END AS browser,
       CASE WHEN userAgent IS NULL THEN NULL
            WHEN contains(userAgent, 'iPhone') OR contains(userAgent, 'iPad') THEN 'iOS'
            WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Mac OS X') THEN 'macOS'
            WHEN contains(userAgent, 'CrOS') THEN 'ChromeOS'
            WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS os,
       count(*) AS plays, count(DISTINCT userId) AS listeners, sum(CAST(duration AS DOUBLE)) AS seconds
FROM {_LAKE_T} WHERE t IS NOT NULL GROUP BY ALL
"""

APPROX_TOP_SONGS_SQL = """
WITH c AS (SELECT artist, song, count(*) AS plays FROM lake_listens WHERE song IS NOT NULL GROUP BY ALL)
SELECT artist, song, plays FROM c WHERE plays >= 0.001 * (SELECT sum(plays) FROM c)
"""

LISTENING_STREAKS_SQL = f"""
WITH days AS (SELECT DISTINCT userId, CAST(t AS DATE) AS d FROM {_LAKE_T}
              WHERE userId IS NOT NULL AND t IS NOT NULL),
islands AS (SELECT userId, d, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER) AS grp
            FROM days),
runs AS (SELECT userId, grp, count(*) AS len, min(d) AS start FROM islands GROUP BY ALL)
SELECT userId, sum(len) AS active_days, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, [-len, epoch(start)]) AS streak_start
FROM runs GROUP BY userId
"""

DASHBOARD_METRICS_SQL = """
WITH tiles AS (
  SELECT year, month, day, hour, count(*) AS plays, count(DISTINCT userId) AS listeners,
         count(DISTINCT [artist, song]) FILTER (WHERE artist IS NOT NULL AND song IS NOT NULL) AS songs,
         count(DISTINCT artist) AS artists, sum(duration) AS seconds,
         count(*) FILTER (WHERE auth = 'Logged In') / count(*) AS logged_in_share
  FROM warehouse_listens GROUP BY ALL),
song_plays AS (
  SELECT year, month, day, hour, artist, song, count(*) AS plays
  FROM warehouse_listens WHERE song IS NOT NULL GROUP BY ALL),
per_song AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, hour
                               ORDER BY plays DESC, artist ASC NULLS LAST, song ASC NULLS LAST) AS r
  FROM song_plays)
SELECT t.year, t.month, t.day, t.hour,
       make_timestamp(t.year, t.month, t.day, t.hour - 1, 0, 0) AS hour_start,
       t.plays, t.listeners, t.songs, t.artists, t.seconds, t.logged_in_share,
       p.artist AS top_artist, p.song AS top_song, p.plays AS top_song_plays,
       sum(t.plays) OVER (ORDER BY t.year, t.month, t.day, t.hour
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS plays_to_date,
       sum(t.seconds) OVER (ORDER BY t.year, t.month, t.day, t.hour
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seconds_to_date
FROM tiles t LEFT JOIN per_song p
  ON p.r = 1 AND t.year = p.year AND t.month = p.month AND t.day = p.day AND t.hour = p.hour
"""
