"""Learned models over the catalogue and the ratings, trained and applied with Spark MLlib.

Training is distributed (tree statistics and k-means updates are aggregated across executors);
features are built with built-in expressions before the MLlib stages. The jobs train on every
labelled row and predict for every row. The scoring functions (:func:`grade_model_score`,
:func:`overall_model_score`) instead train on a fixed, hash-chosen 80% of the labelled rows and
score on the other 20%, so the score is honest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (IndexToString, Imputer, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.current import latest_per_key
from tessera.plans.catalogue import grade_of
from tessera.plans.ratings import current_ratings, height_cm, money_eur, weight_kg
from tessera.sources.tables import players as read_players
from tessera.sources.tables import products as read_products

SEED = 7
HELD_OUT_SHARE = 0.2

# Nutrient columns and the largest plausible value per 100 g (energy in kJ).
NUTRIENTS = (("energy_100g", 4000.0), ("fat_100g", 100.0), ("sugars_100g", 100.0), ("salt_100g", 100.0))


def held_out(key: Column) -> Column:
    """A stable 20% of rows by key hash: the same rows are held out on every run."""
    return F.abs(F.xxhash64(key)) % 1000 < int(HELD_OUT_SHARE * 1000)


def _fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit with the training rows kept, since every stage and iteration reads them again."""
    rows.persist()
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def _plausible(c: str, upper: float) -> Column:
    v = F.col(c)
    return F.when((v >= 0) & (v <= upper), v)


# ---------------------------------------------------------------- nutrition grade

def grade_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current catalogue (one row per code) with plausible nutrients and the normalised grade.

    Of versions with the same edit time, the greatest by these columns counts.
    """
    used = read_products(spark, base_dir).select("code", "last_modified_t", *[c for c, _ in NUTRIENTS], "nutrition_grade")
    current = latest_per_key(used, ["code"], "last_modified_t")
    return current.select("code", grade_of().alias("grade"),
                          *[_plausible(c, upper).alias(c) for c, upper in NUTRIENTS])


def _grade_pipeline() -> Pipeline:
    names = [c for c, _ in NUTRIENTS]
    imputed = [f"{c}_filled" for c in names]
    return Pipeline(stages=[
        StringIndexer(inputCol="grade", outputCol="label", handleInvalid="keep"),
        Imputer(inputCols=names, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed + [f"{c}_missing" for c in names], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, seed=SEED),
    ])


def _with_missing_flags(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c, _ in NUTRIENTS])


def train_grade_model(features: DataFrame, hold_out: bool = False) -> PipelineModel:
    """Fit on the graded products (all of them, or all but the held-out share)."""
    labelled = features.where(F.col("grade").isNotNull())
    if hold_out:
        labelled = labelled.where(~held_out(F.col("code")))
    return _fit(_grade_pipeline(), _with_missing_flags(labelled))


def nutrition_grade_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted nutrition grade, with its probability, for every current product lacking one."""
    features = grade_features(spark, base_dir)
    model = train_grade_model(features)
    labels = model.stages[0].labels
    missing = _with_missing_flags(features.where(F.col("grade").isNull()))
    scored = model.transform(missing)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_grade", labels=labels).transform(scored)
    return scored.select("code", "predicted_grade",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def grade_model_score(spark: SparkSession, base_dir: str) -> tuple[float, float]:
    """(held-out accuracy, accuracy of always answering the most common grade)."""
    features = grade_features(spark, base_dir)
    model = train_grade_model(features, hold_out=True)
    test = _with_missing_flags(features.where(F.col("grade").isNotNull() & held_out(F.col("code"))))
    scored = model.transform(test)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    train = features.where(F.col("grade").isNotNull() & ~held_out(F.col("code")))
    top = train.groupBy("grade").count().orderBy(F.desc("count")).first()["grade"]
    baseline = test.agg(F.avg((F.col("grade") == top).cast("double"))).first()[0]
    return accuracy, baseline


# ---------------------------------------------------------------- overall rating

def player_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings with numeric age, potential, size and value plus the position."""
    cur = current_ratings(read_players(spark, base_dir),
                          ["overall", "age", "potential", "position", "height", "weight", "value"])
    return cur.select("player_id", "edition", "overall", F.col("age").cast("double").alias("age"),
                      F.col("potential").cast("double").alias("potential"),
                      F.coalesce(F.col("position"), F.lit("unknown")).alias("position"),
                      height_cm().cast("double").alias("height_cm"), weight_kg().cast("double").alias("weight_kg"),
                      F.log1p(money_eur("value")).alias("log_value"))


_NUMERIC = ["age", "potential", "height_cm", "weight_kg", "log_value"]


def _overall_pipeline() -> Pipeline:
    filled = [f"{c}_filled" for c in _NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCol="position", outputCol="position_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["position_ix"], outputCols=["position_vec"], handleInvalid="keep"),
        Imputer(inputCols=_NUMERIC, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled + ["position_vec"], outputCol="features"),
        GBTRegressor(labelCol="overall", maxIter=20, maxDepth=5, seed=SEED),
    ])


def train_overall_model(features: DataFrame, hold_out: bool = False) -> PipelineModel:
    """Fit on the rated rows (all of them, or all but the held-out players)."""
    train = features.where(F.col("overall").isNotNull())
    if hold_out:
        train = train.where(~held_out(F.col("player_id")))
    return _fit(_overall_pipeline(), train)


def player_overall_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted overall rating for every current rating row (rated or not)."""
    features = player_features(spark, base_dir)
    model = train_overall_model(features)
    return model.transform(features).select("player_id", "edition", "overall",
                                            F.col("prediction").alias("predicted_overall"))


def overall_model_score(spark: SparkSession, base_dir: str) -> tuple[float, float]:
    """(held-out RMSE of the model, RMSE of predicting the training mean)."""
    features = player_features(spark, base_dir)
    model = train_overall_model(features, hold_out=True)
    test = features.where(F.col("overall").isNotNull() & held_out(F.col("player_id")))
    rmse = RegressionEvaluator(labelCol="overall", metricName="rmse").evaluate(model.transform(test))
    mean = features.where(F.col("overall").isNotNull() & ~held_out(F.col("player_id"))).agg(F.avg("overall")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("overall") - F.lit(mean)) ** 2))).first()[0]
    return rmse, base


# ---------------------------------------------------------------- profiles

PROFILE_FEATURES = ["age", "overall", "height_cm", "weight_kg", "log_value"]


def player_profile_clusters(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Current ratings grouped into ``k`` profiles by k-means on standardised features.

    Missing features take the median; k-means|| picks the starting centres and Lloyd
    iterations refine them, each iteration one distributed pass over the rows.
    """
    features = player_features(spark, base_dir).withColumn("overall", F.col("overall").cast("double"))
    filled = [f"{c}_filled" for c in PROFILE_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=PROFILE_FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, maxIter=30),
    ])
    model = _fit(pipeline, features)
    return model.transform(features).select("player_id", "edition", F.col("prediction").cast("int").alias("profile"),
                                            "age", "overall", "height_cm", "weight_kg", "log_value")
