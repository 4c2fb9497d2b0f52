"""Churn risk: what the signs see, ranking quality on held-out users, and the saved model."""

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakeshore.operators import churn
from lakeshore.plans import churn as jobs
from lakeshore.plans.transactions import silver

CUTOFF = dt.datetime(2026, 1, 11, tzinfo=dt.timezone.utc)


def events(spark, rows):
    return spark.createDataFrame(rows, "user_id string, timestamp timestamp, amount double, event_type string")


def test_signs_see_nothing_after_the_cutoff(spark):
    early = [("a", CUTOFF - dt.timedelta(days=d), 5.0, "purchase") for d in (1, 4, 8)] + [("b", CUTOFF, 7.0, "click"), ("c", None, 1.0, "click")]
    late = [("a", CUTOFF + dt.timedelta(microseconds=1), 900.0, "refund"), ("new", CUTOFF + dt.timedelta(days=1), 1.0, "click")]
    before = {r.user_id: r for r in churn.activity_signs(events(spark, early), CUTOFF).collect()}
    after = {r.user_id: r for r in churn.activity_signs(events(spark, early + late), CUTOFF).collect()}
    assert set(before) == set(after) == {"a", "b"}
    assert all(before[u][s] == after[u][s] for u in before for s in churn.SIGNS)
    assert before["a"].is_churned and not after["a"].is_churned and after["b"].is_churned
    assert before["a"].silent_days == 1 and before["a"].tenure_days == 8


def test_risk_ranks_held_out_users_and_the_saved_model_scores_alike(spark, data_root, scratch):
    scores = jobs.churn_risk(silver(spark, os.path.join(data_root, "sf0.01")), scratch, CUTOFF)
    rows = scores.collect()
    assert all(0 <= r.churn_risk <= 1 for r in rows) and len({r.user_id for r in rows}) == len(rows)
    held = [r for r in rows if r.held_out]
    assert 0.2 < len(held) / len(rows) < 0.4
    gone, stay = [r.churn_risk for r in held if r.is_churned], [r.churn_risk for r in held if not r.is_churned]
    wins = sum((a > b) + (a == b) / 2 for a in gone for b in stay) / (len(gone) * len(stay))
    assert wins >= 0.85
    quality = spark.read.parquet(f"{scratch}/quality").first()
    assert abs(quality.ranking_quality - wins) < 0.01 and quality.churned_users == len(gone)
    again = jobs.score_churn(PipelineModel.load(f"{scratch}/model"), spark.read.parquet(f"{scratch}/signs"))
    assert {r.user_id: r.churn_risk for r in again.collect()} == {r.user_id: r.churn_risk for r in rows}


def test_quality_needs_both_kinds_of_users(spark):
    rows = spark.range(5).select(F.lit(0.5).alias("churn_risk"), F.lit(True).alias("is_churned"), F.lit(True).alias("held_out"))
    assert jobs.ranking_quality(rows) is None
