"""Scoring churn accounts as they arrive, with a model that was saved before."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.plans.churn import FEATURES, clean_features, load, model_rows, tree_pipeline
from quarry.sources import tables
from quarry.streaming.runner import StreamLocations

SCORED_SCHEMA = "account_id bigint, missing_features array<string>, probability double, prediction double"


def save_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the default churn tree on the training file and save it under ``path``, replacing an earlier model there."""
    with models.training_set(model_rows(load(spark, data_dir, "train"))) as train:
        tree_pipeline(5)[0].fit(train).write().overwrite().save(path)


def scored_accounts(accounts: DataFrame, model: PipelineModel) -> DataFrame:
    """``accounts`` with their churn probability, or with the names of the features that are missing for one.

    The churn column is not used. A feature that is no number counts as missing.
    """
    rows = clean_features(accounts).drop("churn")
    absent = F.array_compact(F.array(*(F.when(F.col(c).isNull() | F.isnan(c), c) for c in FEATURES)))
    rows = rows.withColumn("missing_features", absent)
    complete = F.size("missing_features") == 0
    # the model takes no nulls; what it says about a filled row is thrown away
    scored = model.transform(rows.withColumns({c: F.when(complete, F.col(c)).otherwise(0.0) for c in FEATURES}))
    probability = F.when(complete, vector_to_array("probability")[1])
    return scored.select("account_id", "missing_features", probability.alias("probability"),
                         (probability > 0.5).cast("double").alias("prediction"))


def stream_scores(spark: SparkSession, data_dir: str, model_path: str, where: StreamLocations,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Score all accounts that have arrived since the last run with ``where``; returns every account seen so far.

    Each batch writes its complete accounts to ``<table>/scored`` and the others to ``<table>/quarantine``,
    in folders named by the number of the batch. After a failure the checkpoint gives the same
    batch the same number and the same files, so its folders are replaced, and nothing is lost or doubled.
    """
    model = PipelineModel.load(model_path)
    accounts = tables.stream_table(spark, data_dir, "churn_test", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = scored_accounts(batch, model).persist()
        try:
            complete = F.col("probability").isNotNull()
            for kind, part in (("scored", rows.where(complete)), ("quarantine", rows.where(~complete))):
                part.write.mode("overwrite").parquet(f"{where.table}/{kind}/batch={batch_id}")
        finally:
            rows.unpersist()

    query = (accounts.writeStream.queryName("churn_scores").option("checkpointLocation", where.checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    if not tables.is_directory(spark, where.table):  # no account has arrived yet
        return spark.createDataFrame([], SCORED_SCHEMA)
    both = [spark.read.schema(SCORED_SCHEMA).parquet(f"{where.table}/{kind}") for kind in ("scored", "quarantine")]
    return both[0].unionByName(both[1])


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the churn model, then score the held-out accounts as a stream with the loaded model.

    One row per account: account_id, missing_features (empty if none is), and probability and
    prediction (1.0 above one half), both null if a feature is missing.
    """
    model_path = tables.fresh_output_dir(spark, "churn_model")
    save_model(spark, data_dir, model_path)
    return stream_scores(spark, data_dir, model_path, StreamLocations.fresh(spark, "churn_scores"))
