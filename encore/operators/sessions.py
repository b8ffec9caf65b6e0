"""Session measures over decoded page views.

Input is the page-view stream decoded with a valid event time ``t``, one row
per distinct payload, carrying the broker ``partition`` and ``offset`` of its
first copy (see :func:`encore.operators.decode.page_views`).  Within a session
rows are ordered by ``t``, then ``itemInSession`` (NULL first), then ``page``;
``partition, offset`` close remaining ties so every step sees one total order.

Whole-session facts (first and last page, counts, times) are aggregates with
``min_by``/``max_by``, which combine partially inside each task, so even a
session holding a large share of all rows is reduced before the shuffle.
Measures that need the neighbouring row use :mod:`encore.operators.ordered`,
which splits each session by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import calendar
from encore.operators import ordered
from encore.operators.totals import with_shares

SESSION_ORDER = ["t", "itemInSession", "page", "partition", "offset"]
USER_ORDER = ["t", "itemInSession", "partition", "offset"]
STATE = ["page", "status", "level", "auth"]


def _order_key(cols=SESSION_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def session_rows(page_views: DataFrame) -> DataFrame:
    """Page views that belong to a session (non-NULL ``sessionId``)."""
    return page_views.where(F.col("sessionId").isNotNull())


def session_summary(page_views: DataFrame) -> DataFrame:
    """One row per session: user, start and end, event and play counts,
    first and last page."""
    rows = session_rows(page_views)
    key = _order_key()
    return rows.groupBy("sessionId").agg(
        F.min("userId").alias("userId"),
        F.min("t").alias("start_time"),
        F.max("t").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.min_by("page", key).alias("first_page"),
        F.max_by("page", key).alias("last_page"),
    )


def session_entries(page_views: DataFrame) -> DataFrame:
    """Per session: start time, user and the state ``(page, status, level,
    auth)`` of its first row."""
    rows = session_rows(page_views)
    return rows.groupBy("sessionId").agg(
        F.min("userId").alias("userId"),
        F.min("t").alias("start_time"),
        F.min_by(F.struct(*STATE), _order_key()).alias("_s"),
    ).select("sessionId", "userId", "start_time", *[F.col(f"_s.{c}").alias(c) for c in STATE])


def entry_states(page_views: DataFrame) -> DataFrame:
    """Count and share of sessions per entry state."""
    counts = session_entries(page_views).groupBy(*STATE).agg(F.count(F.lit(1)).alias("sessions"))
    return with_shares(counts, "sessions").select(*STATE, "sessions", "share")


def new_user_entry_states(page_views: DataFrame) -> DataFrame:
    """Count and share of users per entry state of their first session."""
    entries = session_entries(page_views).where(F.col("userId").isNotNull())
    first = entries.groupBy("userId").agg(
        F.min_by(F.struct(*STATE), F.struct("start_time", "sessionId")).alias("_s"))
    counts = first.groupBy(*[F.col(f"_s.{c}").alias(c) for c in STATE]).agg(
        F.count(F.lit(1)).alias("users"))
    return with_shares(counts, "users").select(*STATE, "users", "share")


def daily_cycle(sessions: DataFrame) -> DataFrame:
    """Session starts per UTC hour of day (all 24 hours) and the ratio to the mean hour."""
    spark = sessions.sparkSession
    per_hour = sessions.groupBy(F.hour("start_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("sessions"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    full = hours.join(F.broadcast(per_hour), "hour_of_day", "left").fillna(0, ["sessions"])
    # 24 rows: the total is taken over the day's hours, not over sessions.
    w = Window.partitionBy(F.lit(0))
    return full.select(
        "hour_of_day", F.col("sessions").cast("long").alias("sessions"),
        F.try_divide(F.col("sessions"), F.sum("sessions").over(w) / F.lit(24.0)).alias("ratio"),
    )


def day_type_traffic(sessions: DataFrame, holidays: list[str]) -> DataFrame:
    """Mean session starts per weekday, weekend day and holiday, with the ratio
    to weekdays.  Days without sessions count."""
    spark = sessions.sparkSession
    per_day = sessions.groupBy(F.to_date("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"))
    span = per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar_days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    hol = spark.createDataFrame([(h,) for h in holidays], "h string").select(
        F.to_date("h").alias("date"), F.lit(True).alias("holiday"))
    days = (calendar_days.join(F.broadcast(hol.distinct()), "date", "left")
            .join(per_day, "date", "left"))
    dow = F.dayofweek("date")
    kind = (F.when(F.col("holiday"), F.lit("holiday"))
            .when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday")))
    by_type = days.groupBy(kind.alias("day_type")).agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("sessions"),
    ).withColumn("mean_per_day", F.col("sessions") / F.col("days"))
    # At most three rows.
    w = Window.partitionBy(F.lit(0))
    weekday = F.max(F.when(F.col("day_type") == "weekday", F.col("mean_per_day"))).over(w)
    return by_type.select("day_type", "days", "sessions", "mean_per_day",
                          F.try_divide(F.col("mean_per_day"), weekday).alias("ratio"))


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions open at some moment of each clock hour, from the first start
    hour to the last end hour, zero hours included."""
    hour = F.expr("interval 1 hour")
    spans = sessions.select(
        calendar.hour_start("start_time").alias("a"), calendar.hour_start("end_time").alias("b"))
    # A session counts from its start hour on and no longer after its end hour.
    steps = spans.select(F.explode(F.array(
        F.struct(F.col("a").alias("hour_start"), F.lit(1).alias("step")),
        F.struct((F.col("b") + hour).alias("hour_start"), F.lit(-1).alias("step")))).alias("s"))
    per_hour = steps.groupBy("s.hour_start").agg(F.sum("s.step").alias("step"))
    span = spans.agg(F.min("a").alias("lo"), F.max("b").alias("hi"))
    days = span.select("lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"))
    hours = days.select("lo", "hi", F.explode(F.sequence(
        F.col("day").cast("timestamp"), F.col("day").cast("timestamp") + F.expr("interval 23 hours"), hour,
    )).alias("hour_start")).where(F.col("hour_start").between(F.col("lo"), F.col("hi")))
    changes = hours.join(per_hour, "hour_start", "left").select(
        "hour_start", F.coalesce(F.col("step"), F.lit(0)).alias("step"))
    counted = ordered.running_sum(
        changes, [], ["hour_start"], ordered.hour_bucket("hour_start", 365 * 86400), "step", "sessions")
    return counted.select("hour_start", F.col("sessions").cast("long").alias("sessions"))


def upgrade_funnel(page_views: DataFrame) -> DataFrame:
    """Per start date: sessions that opened ``Upgrade`` and those that later
    submitted the upgrade in the same session."""
    rows = session_rows(page_views)
    key = _order_key()
    per = rows.groupBy("sessionId").agg(
        F.min("t").alias("start_time"),
        F.min(F.when(F.col("page") == "Upgrade", key)).alias("_up"),
        F.max(F.when(F.col("page") == "Submit Upgrade", key)).alias("_submit"),
    ).where(F.col("_up").isNotNull())
    return per.groupBy(F.to_date("start_time").alias("date")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("_submit") > F.col("_up")).alias("converted"),
    ).withColumn("rate", F.col("converted") / F.col("visitors"))


def session_gaps(sessions: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Per user: number and mean of the pauses from one session's end to the
    next session's start (negative where sessions overlap)."""
    s = sessions.where(F.col("userId").isNotNull()).select("userId", "sessionId", "start_time", "end_time")
    linked = ordered.with_neighbors(
        s, keys=["userId"], order=["start_time", "sessionId"],
        bucket=ordered.hour_bucket("start_time", bucket_seconds), carry=["start_time"], prev=False)
    gaps = linked.where(F.col("has_next")).select(
        "userId",
        ((F.unix_micros("next_start_time") - F.unix_micros("end_time")) / F.lit(1e6)).alias("gap"))
    return gaps.groupBy("userId").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_gap"))


def page_transitions(page_views: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Count and probability of each next page after each page, ``END`` after
    a session's last row."""
    rows = session_rows(page_views).select("sessionId", *SESSION_ORDER)
    linked = ordered.with_neighbors(
        rows, keys=["sessionId"], order=SESSION_ORDER,
        bucket=ordered.hour_bucket("t", bucket_seconds), carry=["page"], prev=False)
    pairs = linked.select(
        F.col("page").alias("from_page"),
        F.when(F.col("has_next"), F.col("next_page")).otherwise(F.lit("END")).alias("to_page"))
    counts = pairs.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))
    # One row per page pair: the window runs over the aggregated matrix.
    w = Window.partitionBy("from_page")
    return counts.withColumn("probability", F.col("transitions") / F.sum("transitions").over(w))


def page_stationary(page_views: DataFrame) -> DataFrame:
    """Stationary distribution of the page chain with session ends restarting
    at the entry pages.

    For the chain estimated from the same sessions, M(a, b) = P(a, b) +
    P(a, END) entry(b), the balance equations are met by the page
    frequencies themselves: every row is entered either from the row before it
    (counted in P) or as a session's first row (counted in entry), and is left
    either to the next row or to END.  Hence s(b) = rows on page b / all rows,
    one aggregate, with no iteration.
    """
    rows = session_rows(page_views)
    counts = rows.groupBy("page").agg(F.count(F.lit(1)).alias("n"))
    return with_shares(counts, "n").select("page", "share")


def event_gaps(page_views: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per user: count, mean and log-normal fit of in-session think times.

    Gaps of zero, gaps after a song and gaps after a 3xx redirect are skipped.
    The user of a gap is its session's user (smallest non-NULL ``userId``).
    """
    rows = session_rows(page_views).select("sessionId", "userId", "status", *SESSION_ORDER)
    linked = ordered.with_neighbors(
        rows, keys=["sessionId"], order=SESSION_ORDER,
        bucket=ordered.hour_bucket("t", bucket_seconds), carry=["t"], prev=False)
    gap = (F.unix_micros("next_t") - F.unix_micros("t")) / F.lit(1e6)
    kept = linked.where(
        F.col("has_next") & (gap != 0)
        & ~F.coalesce(F.col("page") == "NextSong", F.lit(False))
        & ~F.coalesce(F.col("status").between(300, 399), F.lit(False))
    ).select("sessionId", gap.alias("gap"))
    users = linked.groupBy("sessionId").agg(F.min("userId").alias("userId"))
    per = kept.join(users, "sessionId").where(F.col("userId").isNotNull())
    return per.groupBy("userId").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap").alias("mean_gap"),
        F.avg(F.log("gap")).alias("mean_log"),
        F.stddev_samp(F.log("gap")).alias("sd_log"),
    )


def sessionize(page_views: DataFrame, gap_seconds: float = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Number each user's sessions from time gaps alone.

    A row opens a session when it is the user's first or comes at least
    ``gap_seconds`` after the user's previous row.  The session number is a
    running count of openings, computed per user and hour bucket and stitched
    across buckets, so a very active account is spread over many tasks.
    """
    rows = page_views.where(F.col("userId").isNotNull()).select(
        "partition", "offset", "userId", "t", "itemInSession")
    order = ["t", "itemInSession", "partition", "offset"]
    bucket = ordered.hour_bucket("t", bucket_seconds)
    linked = ordered.with_neighbors(rows, ["userId"], order, bucket, carry=["t"], next=False)
    gap_us = F.unix_micros("t") - F.unix_micros("prev_t")
    opens = linked.withColumn(
        "_open", F.when(~F.col("has_prev") | (gap_us >= F.lit(int(gap_seconds * 1e6))), 1).otherwise(0))
    numbered = ordered.running_sum(opens, ["userId"], order, bucket, "_open", "session_number")
    return numbered.select("partition", "offset", "userId", "t",
                           F.col("session_number").cast("int").alias("session_number"))


def sample_sessions(page_views: DataFrame, fraction: float = 0.1, seed: int = 7,
                    accuracy: int = 100_000) -> DataFrame:
    """A repeatable stratified sample of whole sessions.

    Every session gets a seeded hash ``u`` in [0, 1) of its id and a stratum,
    the level of its first row.  Per stratum, the ``fraction`` quantile of
    ``u`` (a mergeable ``percentile_approx`` sketch with rank error at most
    n / ``accuracy``) is the threshold, and sessions at or below it are
    chosen: the count per stratum is n * fraction within that rank error, the
    choice is per session (so sessions are sampled whole), and the same seed
    and input give the same sample on any cluster.
    """
    rows = session_rows(page_views)
    u = (F.xxhash64(F.col("sessionId"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    strata = rows.groupBy("sessionId").agg(F.min_by("level", _order_key()).alias("stratum")) \
        .withColumn("_u", u)
    cut = strata.groupBy(F.col("stratum").alias("_s")).agg(
        F.percentile_approx("_u", fraction, accuracy).alias("_cut"))
    chosen = strata.join(cut, F.col("stratum").eqNullSafe(F.col("_s"))) \
        .where(F.col("_u") <= F.col("_cut")) \
        .select("sessionId", "stratum")
    return rows.join(chosen, "sessionId").select("sessionId", "partition", "offset", "stratum")


def session_length_quantiles(sessions: DataFrame, quantiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of session length in seconds.

    ``percentile_approx`` keeps a mergeable sketch per task; with ``accuracy``
    A the rank error is at most N / A, and the answer is a length that occurs.
    """
    length = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    qs = list(quantiles)
    got = sessions.agg(F.percentile_approx(length, qs, accuracy).alias("v"))
    return got.select(F.posexplode("v").alias("i", "seconds")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("seconds").cast("double").alias("seconds"))


def sequence_gaps(page_views_all: DataFrame) -> DataFrame:
    """Sessions with holes in their event numbering (numbering starts at 0)."""
    rows = page_views_all.where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
    per = rows.groupBy("sessionId").agg(
        F.count_distinct("itemInSession").alias("items_seen"),
        F.max("itemInSession").alias("last_item"))
    return per.withColumn("missing", F.col("last_item").cast("long") + 1 - F.col("items_seen")).where(
        F.col("missing") > 0).select("sessionId", "items_seen", "last_item",
                                     F.col("missing").cast("long").alias("missing"))
