"""The chance to cancel: learned from earlier weeks, judged on later ones."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from encore.operators import cancellations
from encore.plans import events

START, WEEKS = datetime(2024, 1, 1), 12
SCHEMA = "userId int, sessionId string, t timestamp, page string, status int, level string"


@pytest.fixture(scope="module")
def page_views(spark):
    """Made-up users; those who look at the downgrade page often cancel a week later."""
    rng = random.Random(1)
    rows = []
    for user in range(900):
        unhappy = False
        for week in range(rng.randrange(6), WEEKS):
            at = START + timedelta(weeks=week, hours=rng.randrange(24 * 6))
            if rng.random() < (0.5 if unhappy else 0.01):
                rows.append((user, f"{user}-{week}", at, cancellations.CONFIRMATION, 200, "paid"))
                break
            unhappy = rng.random() < 0.1
            pages = ["Home"] + ["NextSong"] * rng.randrange(8) + ["Downgrade"] * (3 * unhappy)
            rows += [(user, f"{user}-{week}", at + timedelta(minutes=i), p, 200, "paid") for i, p in enumerate(pages)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_later_weeks_are_predicted_better_than_by_the_base_rate(page_views):
    rows = cancellations.observations(cancellations.weekly_activity(page_views, date(2024, 3, 25))).cache()
    early, late = rows.where("week >= 4"), rows.where("week between 0 and 3")
    rate = early.agg(F.avg("label")).first()[0]
    judged = cancellations.weekly_chance(cancellations.fit(early), late).cache()

    def loss(chance):
        return judged.agg(F.avg(-F.col("label") * F.log(chance) - (1 - F.col("label")) * F.log(1 - chance))).first()[0]

    assert loss(F.col("chance")) < 0.9 * loss(F.lit(rate))
    assert BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(judged) > 0.75


def test_events_from_the_prediction_date_on_change_nothing(page_views):
    day = date(2024, 3, 4)
    full = cancellations.predict_cancellations(page_views, as_of=day)
    cut = cancellations.predict_cancellations(page_views.where(F.to_date("t") < F.lit(day)), as_of=day)
    known = {r.userId: r.chance for r in cut.collect()}
    assert {r.userId: r.chance for r in full.collect()} == pytest.approx(known)
    gone = {r.userId for r in page_views.where((F.col("page") == cancellations.CONFIRMATION) & (F.to_date("t") < F.lit(day))).collect()}
    assert gone
    assert not gone & set(known)
    assert all(0 < c < 1 for c in known.values())


def test_observations_of_one_user(spark):
    # Active in weeks 3 and 1 before the date; cancels in week 0.
    days = [(3, "Home"), (3, "NextSong"), (1, "Downgrade"), (0, cancellations.CONFIRMATION)]
    rows = [(7, "s", datetime(2024, 3, 1) - timedelta(weeks=w, days=1), p, 500 if p == "Home" else 200, "free") for w, p in days]
    found = cancellations.observations(cancellations.weekly_activity(spark.createDataFrame(rows, SCHEMA), date(2024, 3, 1))).orderBy(F.desc("week")).collect()
    assert [(r.week, r.label, round(r.idle_weeks, 4), round(r.errors_last_week, 4), r.paid) for r in found] == [
        (2, 0.0, 0.0, 0.6931, 0.0), (1, 0.0, 0.6931, 0.0, 0.0), (0, 1.0, 0.0, 0.0, 0.0)]


def test_without_history(spark, sf0001, page_views):
    assert cancellations.predict_cancellations(page_views.limit(0)).count() == 0
    assert cancellations.predict_cancellations(page_views.where("t < '2024-01-02'")).count() == 0
    rows = events.predict_cancellations(spark, sf0001).collect()
    assert rows
    assert len({r.userId for r in rows}) == len(rows)
