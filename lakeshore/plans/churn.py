"""Churn foreseen: a model that learns from users' behaviour until a cut-off who stays away after it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import churn
from lakeshore.plans.transactions import silver
from lakeshore.session import run_dir

CUTOFF = datetime(2026, 1, 11, tzinfo=timezone.utc)


def train_churn_model(signs: DataFrame, model_path: str) -> PipelineModel:
    """Train on users who are not held out, save the model in a new folder ``model_path``, and return it as saved."""
    known = signs.filter(~churn.is_held_out()).withColumn("label", F.col("is_churned").cast("double"))
    if known.isEmpty():
        raise ValueError("no user with an event at or before the cut-off to learn from")
    stages = [VectorAssembler(inputCols=churn.SIGNS, outputCol="features"), RandomForestClassifier(numTrees=60, maxDepth=6, seed=1)]
    Pipeline(stages=stages).fit(known).save(model_path)
    return PipelineModel.load(model_path)


def score_churn(model: PipelineModel, signs: DataFrame) -> DataFrame:
    """``signs`` with ``churn_risk``, the chance from 0 to 1 that a user stays away."""
    scored = model.transform(signs).withColumn("churn_risk", vector_to_array("probability")[1])
    return scored.select(*signs.columns, "churn_risk")


def ranking_quality(scored: DataFrame) -> float | None:
    """How often a held-out user who churned has the higher risk than one who did not; None if either kind is missing."""
    rows = scored.filter("held_out").select("churn_risk", F.col("is_churned").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="churn_risk", numBins=0).evaluate(rows)


def churn_risk(clean: DataFrame, out: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Train, save and apply a churn model to cleaned transactions; one row per user seen by ``cutoff``.

    Writes ``<out>/model`` for later scoring, ``<out>/scores`` and ``<out>/quality`` (one row: the ranking
    quality on held-out users, and how many there are).
    """
    spark = clean.sparkSession
    churn.activity_signs(clean, cutoff).write.parquet(f"{out}/signs")
    signs = spark.read.parquet(f"{out}/signs")
    scored = score_churn(train_churn_model(signs, f"{out}/model"), signs).withColumn("held_out", churn.is_held_out())
    scored.select("user_id", "churn_risk", "is_churned", "held_out").write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    (scores.agg(F.count_if("held_out").alias("held_out_users"), F.count_if(F.col("held_out") & F.col("is_churned")).alias("churned_users"))
     .withColumn("ranking_quality", F.lit(ranking_quality(scores)).cast("double")).write.parquet(f"{out}/quality"))
    return scores


def run_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """The churn risk of every user, judged from events until January 11."""
    return churn_risk(silver(spark, root), run_dir(spark, "churn_risk"))
