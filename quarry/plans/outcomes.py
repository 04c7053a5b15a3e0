"""Predicting a petition's outcome from what is known when it is filed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import last_part
from quarry.operators import metrics, models, relational
from quarry.plans.petitions import CERTIFIED, raw_petitions, typed_petitions

CATEGORIES = ["soc_name", "state", "full_time", "wage_band"]
#: Values of a column that get a weight of their own, the most frequent first; all others share one.
MAX_VALUES = 5000


def decided_petitions(raw: DataFrame) -> DataFrame:
    """Certified (label 1) and denied (0) petitions with a year, once each, and their four features as text.

    Wages go into bands that each reach 1.4 times as far as the one below, so odd amounts need no cleaning.
    """
    label = F.when(F.col("case_status") == CERTIFIED, 1.0).when(F.col("case_status") == "DENIED", 0.0)
    band = F.floor(2 * F.log2(F.greatest(F.col("prevailing_wage"), F.lit(0)) + 1.0))
    return typed_petitions(raw).select(
        "case_id", "year", label.alias("label"), "soc_name", last_part("worksite", ",").alias("state"),
        F.col("full_time_position").cast("string").alias("full_time"), band.cast("string").alias("wage_band"),
    ).where("label IS NOT NULL AND year IS NOT NULL").distinct()


def fit_outcomes(train: DataFrame) -> PipelineModel:
    """Logistic regression over one weight per category value, all learned from ``train``.

    Null, rare and unseen values of a column share a weight, so every row can be scored.
    """
    indexes, flags = ([f"{c}_{kind}" for c in CATEGORIES] for kind in ("index", "flags"))
    values = [[r[c] for r in relational.top_counts(train.where(F.col(c).isNotNull()), c, MAX_VALUES).collect()] or [""] for c in CATEGORIES]
    return Pipeline(stages=[
        *(StringIndexerModel.from_labels(v, c, index, handleInvalid="keep") for v, c, index in zip(values, CATEGORIES, indexes)),
        OneHotEncoder(inputCols=indexes, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=50),
    ]).fit(train)


def outcome_model(spark: SparkSession, data_dir: str, first_test_year: int = 2016) -> DataFrame:
    """Learn from the years before ``first_test_year`` whether petitions are certified or denied, and measure it on the rest.

    One row: n_train, n_test, n_test_denied and test_auc, which is null if the training or the test
    petitions all have one outcome.
    """
    rows = decided_petitions(raw_petitions(spark, data_dir))
    test = rows.where(F.col("year") >= first_test_year)
    certified, denied = metrics.class_counts(test)
    with models.training_set(rows.where(F.col("year") < first_test_year)) as train:
        known = metrics.class_counts(train)
        auc = metrics.score_auc(fit_outcomes(train).transform(test), "probability") if all((*known, certified, denied)) else None
    return models.one_row(spark, {"n_train": sum(known), "n_test": certified + denied, "n_test_denied": denied, "test_auc": auc},
                          "n_train bigint, n_test bigint, n_test_denied bigint, test_auc double")
