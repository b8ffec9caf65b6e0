"""How likely users are to cancel their account in the coming weeks.

A discrete-time hazard model: each week that a user starts with an open account is
one observation, which ends with a cancellation or without.  A week's features come
from events before its first day only.  A logistic regression over all these weeks
gives the chance of a cancellation in the next one, and from it the chance within
several weeks.  Spark sums the gradients where the rows are, so the fit takes the
whole history.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import cut_lineage

CONFIRMATION = "Cancellation Confirmation"
#: Pages whose visits are counted one by one.
PAGES = {"songs": "NextSong", "downgrades": "Downgrade", "upgrades": "Upgrade", "helps": "Help", "settings": "Settings"}
COUNTS = ["events", "sessions", "errors", *PAGES]
FEATURES = [*(f"{c}_last_week" for c in COUNTS), *(f"{c}_before" for c in COUNTS), "idle_weeks", "weeks_known", "paid"]


def day_after(page_views: DataFrame) -> date | None:
    """The first day without any event yet; None without events."""
    return page_views.where("userId is not null").agg(F.date_add(F.max(F.to_date("t")), 1)).first()[0]


def weekly_activity(page_views: DataFrame, as_of: date) -> DataFrame:
    """What each user did in each week; week 0 ends the day before ``as_of``, week 1 is
    the one before it, and so on.

    Events from ``as_of`` on are ignored.
    """
    day = F.to_date("t")
    rows = page_views.where("userId is not null").where(day < F.lit(as_of)).withColumn("week", F.floor((F.datediff(F.lit(as_of), day) - 1) / 7).cast("int"))
    return rows.groupBy("userId", "week").agg(
        F.count("*").alias("events"), F.approx_count_distinct("sessionId").alias("sessions"), F.count_if(F.col("status") >= 400).alias("errors"),
        *[F.count_if(F.col("page") == page).alias(name) for name, page in PAGES.items()],
        F.max_by("level", "t").alias("level"), F.max(F.coalesce(F.col("page") == CONFIRMATION, F.lit(False))).alias("cancelled"))


def observations(activity: DataFrame) -> DataFrame:
    """One row per user and week that starts with an open account, with its features.

    ``week`` is the week ahead: -1 is the one after the data, whose outcome isn't
    known yet.  ``label`` tells whether the user cancels in it.
    """
    # A cancellation ends the account; what follows it isn't looked at.
    span = activity.groupBy("userId").agg(F.max("week").alias("first"), F.max(F.when(F.col("cancelled"), F.col("week"))).alias("end"))
    weeks = span.select("userId", F.explode(F.sequence(F.coalesce("end", F.lit(-1)), "first")).alias("week"), "first")
    panel = weeks.join(activity, ["userId", "week"], "left").fillna(0, COUNTS)
    # At most one row per week is left of each user, however active.
    past = Window.partitionBy("userId").orderBy(F.desc("week"))
    earlier = past.rowsBetween(Window.unboundedPreceding, -1)
    last_active = F.min(F.when(F.col("events") > 0, F.col("week"))).over(earlier)
    panel = panel.select(
        "userId", "week", F.coalesce("cancelled", F.lit(False)).cast("double").alias("label"),
        *[F.log1p(F.lag(c).over(past)).alias(f"{c}_last_week") for c in COUNTS],
        *[F.log1p(F.avg(c).over(earlier)).alias(f"{c}_before") for c in COUNTS],
        F.log1p(last_active - F.col("week") - 1).alias("idle_weeks"), F.log1p(F.col("first") - F.col("week")).alias("weeks_known"),
        (F.last("level", ignorenulls=True).over(earlier) == "paid").cast("double").alias("paid"), (F.col("week") == F.col("first")).alias("new"))
    return panel.where("not new").drop("new").fillna(0.0, ["paid"])


def fit(known: DataFrame, strength: float = 0.01) -> PipelineModel:
    """A model of the weekly chance to cancel, from observations with their outcome."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              LogisticRegression(regParam=strength)]
    return Pipeline(stages=stages).fit(known)


def weekly_chance(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Observations with ``chance``, the probability of a cancellation in their week."""
    return model.transform(rows).withColumn("chance", vector_to_array("probability")[1]).drop("raw", "features", "rawPrediction", "probability", "prediction")


def predict_cancellations(page_views: DataFrame, weeks: int = 4, as_of: date | None = None, active_weeks: int = 4) -> DataFrame:
    """The chance that each active user cancels within so many weeks from ``as_of``.

    Returns userId, as_of (by default the day after the last event), idle_weeks
    (whole weeks since the last one with an event) and chance.  Active users have an
    open account and an event in the last ``active_weeks`` weeks.  The model learns from
    all weeks that ended before ``as_of``; without any there is nothing to predict from,
    and no row is returned.
    """
    as_of = as_of or day_after(page_views)
    rows = observations(cut_lineage(weekly_activity(page_views, as_of))) if as_of else None
    if rows is None or rows.where("week >= 0").isEmpty():
        return page_views.sparkSession.createDataFrame([], "userId int, as_of date, idle_weeks int, chance double")
    idle = F.round(F.expm1("idle_weeks")).cast("int")
    ahead = weekly_chance(fit(rows.where("week >= 0")), rows.where((F.col("week") == -1) & (idle < active_weeks)))
    return ahead.select("userId", F.lit(as_of).alias("as_of"), idle.alias("idle_weeks"), (1 - F.pow(1 - F.col("chance"), weeks)).alias("chance"))
