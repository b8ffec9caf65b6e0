"""Hours with far more or far fewer requests than usual for their hour of the week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Makes the median distance from the median comparable to a standard deviation.
NORMAL_SPREAD = 1.4826


def unusual_hours(page_views: DataFrame, holidays: Sequence[str] = (), threshold: float = 3.5) -> DataFrame:
    """One row per clock hour, from the first to the last with a request.

    An hour is compared with those of the same weekday and hour, or, on a holiday, with
    the same hour of other holidays.  ``usual`` is their median, which an outage or a
    rush hardly moves.  ``score`` is the distance from it in units of their spread.
    """
    counts = page_views.groupBy(F.date_trunc("hour", "t").alias("hour_start")).agg(F.count("*").alias("requests"))
    span = counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where("first is not null")
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour_start"))
    hours = hours.join(counts, "hour_start", "left").withColumn("requests", F.coalesce("requests", F.lit(0)))
    # One row per hour is left here, so each group holds about one in 168 of them.
    holiday = F.to_date("hour_start").isin([F.to_date(F.lit(h)) for h in holidays]) if holidays else F.lit(False)
    alike = Window.partitionBy(F.when(holiday, 0).otherwise(F.dayofweek("hour_start")), F.hour("hour_start"))
    judged = hours.withColumn("usual", F.percentile("requests", F.lit(0.5)).over(alike))
    away = F.percentile(F.abs(F.col("requests") - F.col("usual")), F.lit(0.5)).over(alike)
    spread = F.greatest(F.lit(1.0), F.sqrt("usual"), NORMAL_SPREAD * away)
    judged = judged.withColumn("score", (F.col("requests") - F.col("usual")) / spread)
    return judged.select("hour_start", "requests", "usual", "score", (F.abs("score") > threshold).alias("unusual"))
