"""Audience measures: growth, retention, profiles, level history, cohorts.

Per-user facts are aggregates (``min``, ``max_by``) with partial aggregation;
per-period facts first reduce the rows to distinct ``(user, period)`` pairs,
which is bounded by users times periods, before any join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import calendar
from encore.operators import ordered
from encore.operators.totals import attach_total
from encore.session import cut_lineage

PROFILE_FIELDS = ["firstName", "lastName", "gender", "city", "state", "userAgent", "level"]
LATEST_ORDER = ["t", "itemInSession", "partition", "offset"]


def period_start(t: Column, period: str) -> Column:
    """First date of the UTC calendar period holding ``t``."""
    d = calendar.event_date(t)
    if period == "day":
        return d
    if period == "week":
        return F.date_trunc("week", d).cast("date")
    if period == "month":
        return F.trunc(d, "month")
    raise ValueError(f"period must be day, week or month, not {period!r}")


def _next_period(d: Column, period: str) -> Column:
    if period == "month":
        return F.add_months(d, 1)
    return F.date_add(d, 7 if period == "week" else 1)


def _step(period: str) -> Column:
    return F.expr({"day": "interval 1 day", "week": "interval 7 days", "month": "interval 1 month"}[period])


def user_growth(page_views: DataFrame, period: str = "month") -> DataFrame:
    """Active, new and lost users per period, with growth and attrition rates.

    Periods run from the first to the last with activity, empty ones included.
    Lost users are the previous period's users missing from this one: an
    anti-join of the distinct ``(user, period)`` pairs shifted by one period.
    """
    # Six branches read these few rows; the page views are decoded once.
    active = cut_lineage(page_views.where(F.col("userId").isNotNull())
                         .select("userId", period_start(F.col("t"), period).alias("p")).distinct())
    firsts = active.groupBy("userId").agg(F.min("p").alias("p"))
    shifted = active.select("userId", _next_period(F.col("p"), period).alias("p"))
    lost = shifted.join(active, ["userId", "p"], "left_anti")
    n_active = active.groupBy("p").agg(F.count(F.lit(1)).alias("active"))
    n_new = firsts.groupBy("p").agg(F.count(F.lit(1)).alias("new"))
    n_lost = lost.groupBy("p").agg(F.count(F.lit(1)).alias("lost"))
    span = active.agg(F.min("p").alias("lo"), F.max("p").alias("hi"))
    periods = span.select(F.explode(F.sequence("lo", "hi", _step(period))).alias("p"))
    grid = (periods.join(n_active, "p", "left").join(n_new, "p", "left").join(n_lost, "p", "left")
            .fillna(0, ["active", "new", "lost"]))
    # One row per period: the window spans the calendar.
    prev = F.lag("active").over(Window.orderBy("p"))
    return grid.select(
        F.col("p").alias("period_start"),
        F.col("active").cast("long").alias("active"),
        F.col("new").cast("long").alias("new"),
        F.col("lost").cast("long").alias("lost"),
        F.try_divide(F.col("new"), F.nullif(prev, F.lit(0))).cast("double").alias("growth_rate"),
        F.try_divide(F.col("lost"), F.nullif(prev, F.lit(0))).cast("double").alias("attrition_rate"),
    )


def weekly_retention(page_views: DataFrame) -> DataFrame:
    """Per cohort week and week number n: cohort size, users active n weeks
    later, and their share.  Weeks start on Monday (UTC)."""
    weeks = cut_lineage(page_views.where(F.col("userId").isNotNull())
                        .select("userId", period_start(F.col("t"), "week").alias("w")).distinct())
    cohort = weeks.groupBy("userId").agg(F.min("w").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    activity = (weeks.join(cohort, "userId")
                .select("cohort_week",
                        (F.date_diff("w", "cohort_week") / 7).cast("int").alias("week_number"))
                .groupBy("cohort_week", "week_number").agg(F.count(F.lit(1)).alias("active")))
    last = weeks.agg(F.max("w").alias("last_week"))
    grid = attach_total(sizes, last).select(
        "cohort_week", "cohort_users",
        F.explode(F.sequence(F.lit(0), (F.date_diff("last_week", "cohort_week") / 7).cast("int")))
        .alias("week_number"))
    out = grid.join(activity, ["cohort_week", "week_number"], "left").fillna(0, ["active"])
    return out.select("cohort_week", F.col("week_number").cast("int").alias("week_number"),
                      F.col("cohort_users").cast("long").alias("cohort_users"),
                      F.col("active").cast("long").alias("active"),
                      (F.col("active") / F.col("cohort_users")).alias("retention"))


def latest_order_key() -> Column:
    return F.struct(*[F.col(c) for c in LATEST_ORDER])


def user_profiles(page_views: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per user: the latest row's profile fields, first and last seen,
    and the event count.  With ``keep_order`` the latest row's order key is
    kept as ``_latest`` for incremental merges."""
    rows = page_views.where(F.col("userId").isNotNull())
    agg = rows.groupBy("userId").agg(
        F.max_by(F.struct(*PROFILE_FIELDS), latest_order_key()).alias("_p"),
        F.max(latest_order_key()).alias("_latest"),
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )
    cols = ["userId", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_FIELDS],
            "first_seen", "last_seen", "events"]
    return agg.select(*cols, *(["_latest"] if keep_order else []))


def churn_signals(page_views: DataFrame, status_changes: DataFrame, as_of: date | None = None) -> DataFrame:
    """Per user with a page view: days since the latest one, its level, and
    whether the user's latest status change was a cancellation.

    Both inputs hold each payload once.  ``as_of`` defaults to the latest date
    in either input; rows of later dates are ignored.
    """
    def latest(rows: DataFrame, field: str) -> DataFrame:
        rows = rows.where(F.col("userId").isNotNull() & F.col("t").isNotNull())
        if as_of is not None:
            rows = rows.where(calendar.event_date("t") <= F.lit(as_of))
        # In a struct, a NULL field of the latest row counts as its value.
        return rows.groupBy("userId").agg(
            F.max_by(F.struct(field), latest_order_key())[field].alias(field), F.max("t").alias("t"))

    views, changes = latest(page_views, "level"), latest(status_changes, "auth")
    if as_of is None:
        day = views.select("t").union(changes.select("t")).agg(calendar.event_date(F.max("t")).alias("_day"))
        views = attach_total(views, day)
    else:
        views = views.withColumn("_day", F.lit(as_of))
    return views.join(changes.select("userId", "auth"), "userId", "left").select(
        "userId",
        F.datediff("_day", calendar.event_date("t")).alias("days_inactive"),
        F.col("level").alias("last_level"),
        F.coalesce(F.col("auth") == "Cancelled", F.lit(False)).alias("cancelled"))


def merge_profiles(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert batch profiles (with ``_latest``) into current ones by ``userId``.

    First seen is the minimum, last seen the maximum, events the sum, and the
    profile fields come from the side whose latest row is later.
    """
    a = current.alias("a")
    b = batch.alias("b")
    j = a.join(b, F.col("a.userId") == F.col("b.userId"), "full_outer")
    take_b = F.col("a.userId").isNull() | (
        F.col("b.userId").isNotNull() & (F.col("b._latest") > F.col("a._latest")))

    def pick(c: str) -> Column:
        return F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c)

    return j.select(
        F.coalesce(F.col("a.userId"), F.col("b.userId")).alias("userId"),
        *[pick(c) for c in PROFILE_FIELDS],
        F.least(F.col("a.first_seen"), F.col("b.first_seen")).alias("first_seen"),
        F.greatest(F.col("a.last_seen"), F.col("b.last_seen")).alias("last_seen"),
        (F.coalesce(F.col("a.events"), F.lit(0)) + F.coalesce(F.col("b.events"), F.lit(0)))
        .cast("long").alias("events"),
        pick("_latest"),
    )


def level_history(page_views: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per user, maximal runs of rows on one level: start, level, the start of
    the next run (NULL for the last) and the run's row count."""
    rows = page_views.where(F.col("userId").isNotNull() & F.col("level").isNotNull()).select(
        "userId", "level", *LATEST_ORDER)
    bucket = ordered.hour_bucket("t", bucket_seconds)
    linked = ordered.with_neighbors(rows, ["userId"], LATEST_ORDER, bucket, carry=["level"],
                                    next=False, running_count=True)
    starts = linked.where(~F.col("has_prev") | (F.col("prev_level") != F.col("level"))).select(
        "userId", "level", "row_index", *LATEST_ORDER)
    totals = linked.groupBy("userId").agg(F.count(F.lit(1)).alias("_rows"))
    runs = ordered.with_neighbors(starts, ["userId"], LATEST_ORDER, bucket,
                                  carry=["t", "row_index"], prev=False)
    runs = runs.join(totals, "userId")
    events = F.when(F.col("has_next"), F.col("next_row_index")).otherwise(F.col("_rows") + 1) - F.col("row_index")
    return runs.select(
        "userId", F.col("t").alias("valid_from"), "level",
        F.when(F.col("has_next"), F.col("next_t")).alias("valid_to"),
        events.cast("long").alias("events"))


def heavy_users(page_views: DataFrame, threshold: int = 60) -> DataFrame:
    """``(user, clock hour)`` pairs with more than ``threshold`` page requests."""
    rows = page_views.where(F.col("userId").isNotNull())
    return (rows.groupBy("userId", calendar.hour_start("t").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"))
            .where(F.col("events") > threshold))


def tag_datasets(datasets_by_tag: dict[str, DataFrame]) -> DataFrame:
    """Label each dataset with its cohort tag and concatenate them by column
    name (columns missing from a dataset become NULL)."""
    out = None
    for tag, df in datasets_by_tag.items():
        part = df.withColumn("tag", F.lit(tag))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def merge_cohorts(records: DataFrame) -> DataFrame:
    """User ids that occur under two or more cohort tags, with their tags and
    record count."""
    rows = records.where(F.col("userId").isNotNull() & F.col("tag").isNotNull())
    per = rows.groupBy("userId").agg(
        F.sort_array(F.collect_set("tag")).alias("tags"),
        F.count(F.lit(1)).alias("records"))
    return per.where(F.size("tags") >= 2)


def compare_cohorts(records: DataFrame, control: str = "control", metric_type: str = "Listen") -> DataFrame:
    """Per tag: users, mean and sample variance of the per-user count of
    ``metric_type`` records, lift over the control and Welch's t.

    The per-tag table holds one row per tag, so the control's figures are
    attached with a window over it.
    """
    rows = records.where(F.col("userId").isNotNull() & F.col("tag").isNotNull())
    per_user = rows.groupBy("tag", "userId").agg(
        F.count_if(F.col("record_type") == metric_type).alias("m"))
    per_tag = per_user.groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("m").cast("double")).alias("mean"),
        F.var_samp(F.col("m").cast("double")).alias("variance"))
    w = Window.partitionBy(F.lit(0))

    def ctl(c: str) -> Column:
        return F.max(F.when(F.col("tag") == control, F.col(c))).over(w)

    se = F.sqrt(F.col("variance") / F.col("users") + ctl("variance") / ctl("users"))
    is_ctl = F.col("tag") == control
    return per_tag.select(
        "tag", "users", "mean", "variance",
        F.when(is_ctl, F.lit(0.0)).otherwise(F.try_divide(F.col("mean"), ctl("mean")) - 1).alias("lift"),
        F.when(is_ctl, F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.col("mean") - ctl("mean"), F.nullif(se, F.lit(0.0)))).alias("welch_t"),
    )
