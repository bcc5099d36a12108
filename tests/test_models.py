"""Learned models: scored on held-out rows against trivial predictors."""

from pyspark.sql import functions as F

from tessera.plans import models
from tests.conftest import dataset


def test_grade_model_beats_the_most_common_grade(spark):
    accuracy, baseline = models.grade_model_score(spark, dataset("sf0.01"))
    assert accuracy > baseline + 0.1


def test_grade_predictions_cover_every_product_without_grade(spark):
    base = dataset("odd")
    predicted = models.nutrition_grade_model(spark, base)
    missing = models.grade_features(spark, base).where(F.col("grade").isNull())
    assert predicted.count() == missing.count()
    assert {r[0] for r in predicted.select("predicted_grade").distinct().collect()} <= set("abcde")


def test_overall_model_beats_the_mean(spark):
    rmse, baseline = models.overall_model_score(spark, dataset("sf0.01"))
    assert rmse < 0.5 * baseline


def test_every_current_rating_gets_one_profile(spark):
    base = dataset("odd")
    clusters = models.player_profile_clusters(spark, base, k=5)
    current = models.player_features(spark, base)
    assert clusters.count() == current.count()
    assert clusters.select("player_id", "edition").distinct().count() == current.count()
    assert {r[0] for r in clusters.select("profile").distinct().collect()} == set(range(5))
