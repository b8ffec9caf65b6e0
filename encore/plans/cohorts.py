"""Jobs over the nested experiment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import audience, nested
from encore.session import use_utc
from encore.sources import tables


def nested_archive_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Nested records as flat rows with wide types and the cohort tag."""
    use_utc(spark)
    return nested.flatten_nested(tables.nested_events(spark, root))


def unify_flat_and_nested_listens(spark: SparkSession, root: str) -> DataFrame:
    """Song plays of the lake and of the nested archive in one table."""
    use_utc(spark)
    return nested.unify_listens(tables.lake_listens(spark, root), tables.nested_events(spark, root))


def merge_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """User ids found under more than one cohort tag."""
    use_utc(spark)
    return audience.merge_cohorts(tables.nested_events(spark, root))


def compare_cohorts(spark: SparkSession, root: str, control: str = "control") -> DataFrame:
    """Plays per user by cohort, with lift and Welch's t against the control."""
    use_utc(spark)
    return audience.compare_cohorts(tables.nested_events(spark, root), control=control)


# Reference SQL (DuckDB) for the cohort jobs; the tests compare with it.

MERGE_COHORTS_SQL = """
SELECT userId, list_sort(list(DISTINCT tag)) AS tags, count(*) AS records
FROM nested_events WHERE userId IS NOT NULL AND tag IS NOT NULL
GROUP BY userId HAVING count(DISTINCT tag) >= 2
"""

COMPARE_COHORTS_SQL = """
WITH users AS (
  SELECT tag, userId, count(*) FILTER (WHERE record_type = 'Listen') AS m
  FROM nested_events WHERE userId IS NOT NULL AND tag IS NOT NULL GROUP BY tag, userId),
per_tag AS (
  SELECT tag, count(*) AS users, avg(m) AS mean, var_samp(m) AS variance FROM users GROUP BY tag),
ctl AS (SELECT * FROM per_tag WHERE tag = 'control')
SELECT p.tag, p.users, p.mean, p.variance,
       CASE WHEN p.tag = 'control' THEN 0.0 ELSE p.mean / nullif(c.mean, 0) - 1 END AS lift,
       CASE WHEN p.tag = 'control' THEN NULL
            ELSE (p.mean - c.mean) / nullif(sqrt(p.variance / p.users + c.variance / c.users), 0) END AS welch_t
FROM per_tag p LEFT JOIN ctl c ON true
"""

UNIFY_FLAT_AND_NESTED_LISTENS_SQL = """
SELECT 'lake' AS source, CAST(userId AS BIGINT) AS userId, sessionId, artist, song,
       CAST(duration AS DOUBLE) AS duration,
       CASE WHEN regexp_full_match(ts, '-?[0-9]{1,19}')
             AND try_cast(ts AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(try_cast(ts AS BIGINT) * 1000) END AS t,
       level, CAST(NULL AS VARCHAR) AS tag
FROM lake_listens
UNION ALL
SELECT 'nested', userId, CAST(sessionId AS VARCHAR), songProperties.artist, songProperties.title,
       songProperties.duration,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(ts * 1000) END,
       level, tag
FROM nested_events WHERE record_type = 'Listen'
"""

NESTED_ARCHIVE_FLATTEN_SQL = """
WITH v AS (
  SELECT *,
         CASE WHEN coalesce(map_contains(userDetails, 'firstName'), false) THEN userDetails['firstName'] ELSE deviceDetails['firstName'] END AS v_firstName,
         CASE WHEN coalesce(map_contains(userDetails, 'lastName'), false) THEN userDetails['lastName'] ELSE deviceDetails['lastName'] END AS v_lastName,
         CASE WHEN coalesce(map_contains(userDetails, 'gender'), false) THEN userDetails['gender'] ELSE deviceDetails['gender'] END AS v_gender,
         CASE WHEN coalesce(map_contains(userDetails, 'registration'), false) THEN userDetails['registration'] ELSE deviceDetails['registration'] END AS v_registration,
         CASE WHEN coalesce(map_contains(userDetails, 'city'), false) THEN userDetails['city'] ELSE deviceDetails['city'] END AS v_city,
         CASE WHEN coalesce(map_contains(userDetails, 'state'), false) THEN userDetails['state'] ELSE deviceDetails['state'] END AS v_state,
         CASE WHEN coalesce(map_contains(userDetails, 'zip'), false) THEN userDetails['zip'] ELSE deviceDetails['zip'] END AS v_zip,
         CASE WHEN coalesce(map_contains(userDetails, 'userAgent'), false) THEN userDetails['userAgent'] ELSE deviceDetails['userAgent'] END AS v_userAgent,
         CASE WHEN coalesce(map_contains(userDetails, 'lon'), false) THEN userDetails['lon'] ELSE deviceDetails['lon'] END AS v_lon,
         CASE WHEN coalesce(map_contains(userDetails, 'lat'), false) THEN userDetails['lat'] ELSE deviceDetails['lat'] END AS v_lat
  FROM nested_events)
SELECT record_type, ts, userId, sessionId, page, auth, method, status, level, itemInSession,
       coalesce(v_firstName.member0, CAST(v_firstName.member1 AS VARCHAR), CAST(v_firstName.member2 AS VARCHAR)) AS firstName,
       coalesce(v_lastName.member0, CAST(v_lastName.member1 AS VARCHAR), CAST(v_lastName.member2 AS VARCHAR)) AS lastName,
       coalesce(v_gender.member0, CAST(v_gender.member1 AS VARCHAR), CAST(v_gender.member2 AS VARCHAR)) AS gender,
       coalesce(v_registration.member1, CASE WHEN regexp_full_match(v_registration.member0, '-?[0-9]{1,19}') THEN try_cast(v_registration.member0 AS BIGINT) END) AS registration,
       coalesce(v_city.member0, CAST(v_city.member1 AS VARCHAR), CAST(v_city.member2 AS VARCHAR)) AS city,
       coalesce(v_state.member0, CAST(v_state.member1 AS VARCHAR), CAST(v_state.member2 AS VARCHAR)) AS state,
       coalesce(v_zip.member0, CAST(v_zip.member1 AS VARCHAR), CAST(v_zip.member2 AS VARCHAR)) AS zip,
       coalesce(v_userAgent.member0, CAST(v_userAgent.member1 AS VARCHAR), CAST(v_userAgent.member2 AS VARCHAR)) AS userAgent,
       coalesce(v_lon.member2, CAST(v_lon.member1 AS DOUBLE)) AS lon,
       coalesce(v_lat.member2, CAST(v_lat.member1 AS DOUBLE)) AS lat,
       songProperties.artist AS artist, songProperties.title AS song, songProperties.duration AS duration,
       tag, success
FROM v
"""
