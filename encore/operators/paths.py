"""Paths through the site that many sessions share."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import sessions

LONGEST = (1 << 31) - 1


def session_visits(page_views: DataFrame) -> DataFrame:
    """(sessionId, visits): the pages of each session in order, equal neighbours once.

    Each hour of a session is put in order on its own before the hours are joined, so
    a very long session is spread over tasks until only its list of pages is left.
    A page is written with a leading ``=``, so that a missing one, written as an empty
    text, is a value of its own.
    """

    def runs(pages):
        return F.filter(pages, lambda page, i: (i == 0) | (page != F.get(pages, i - 1)))

    page = F.coalesce(F.concat(F.lit("="), "page"), F.lit(""))
    rows = sessions.session_rows(page_views).withColumn("hour", F.date_trunc("hour", "t"))
    steps = F.sort_array(F.collect_list(F.struct("t", "itemInSession", "page", "partition", "offset", page.alias("visit"))))
    hours = rows.groupBy("sessionId", "hour").agg(steps["visit"].alias("steps")).withColumn("steps", runs(F.col("steps")))
    joined = hours.groupBy("sessionId").agg(F.flatten(F.sort_array(F.collect_list(F.struct("hour", "steps")))["steps"]).alias("steps"))
    return joined.select("sessionId", runs(F.col("steps")).alias("visits"))


def common_paths(page_views: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Lists of two or more pages that at least ``min_share`` of all sessions visit in
    that order, with or without other pages between them.

    Paths are grown page by page, each within the rest of the sessions that contain it
    (prefix projection), so only paths that can still be common are looked at.
    """
    visits = session_visits(page_views).select(F.transform("visits", lambda page: F.array(page)).alias("sequence")).persist()
    try:
        total = visits.count()
        if not total:
            return page_views.sparkSession.createDataFrame([], "path array<string>, sessions long, share double")
        # Half a session below the least whole number, so rounding can't lose a path.
        needed = max(1, math.ceil(Fraction(str(min_share)) * total))
        found = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=LONGEST).findFrequentSequentialPatterns(visits)
        path = F.transform(F.flatten("sequence"), lambda page: F.when(page != "", F.substring(page, 2, LONGEST)))
        common = found.where(F.size("sequence") > 1).select(path.alias("path"), F.col("freq").alias("sessions"))
        return common.withColumn("share", F.col("sessions") / total)
    finally:
        visits.unpersist()
