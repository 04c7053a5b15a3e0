"""Scores from the stream: equal to the fitted model's, and the same after stops and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quarry.plans import churn
from quarry.streaming import churn as scoring
from quarry.streaming.runner import StreamLocations


def rows(df):
    return sorted((r.account_id, tuple(r.missing_features), r.probability, r.prediction) for r in df.collect())


def expected(spark, data_dir):
    scores = {r.account_id: r.probability for r in churn.test_scores(spark, data_dir).collect()}
    for r in churn.clean_features(churn.load(spark, data_dir, "test")).collect():
        missing = tuple(c for c in churn.FEATURES if r[c] is None)
        p = None if missing else scores[r.account_id]
        yield r.account_id, missing, p, None if missing else float(p > 0.5)


def test_stops_failures_and_new_files(spark, odd_dir, scratch, monkeypatch):
    """Three deliveries, one file a batch; the second batch fails between its two tables."""
    arriving = f"{scratch}/churn_test.parquet"
    os.makedirs(arriving)
    accounts = spark.read.parquet(f"{odd_dir}/churn_test.parquet").withColumn("churn", F.lit(False))  # must not matter
    for i in range(3):
        accounts.where(F.col("account_id") % 3 == i).coalesce(1).write.parquet(f"{scratch}/part{i}")

    def deliver(i):
        [name] = [f for f in os.listdir(f"{scratch}/part{i}") if f.endswith(".parquet")]
        os.link(f"{scratch}/part{i}/{name}", f"{arriving}/{i}.parquet")

    model, where = f"{scratch}/model", StreamLocations(f"{scratch}/checkpoint", f"{scratch}/table")
    scoring.save_model(spark, odd_dir, model)
    deliver(0)
    first = rows(scoring.stream_scores(spark, scratch, model, where, 1))
    assert {r[0] % 3 for r in first} == {0}
    deliver(1)
    write = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if "quarantine/batch=1" in path:
            raise RuntimeError("lost")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", failing)
        with pytest.raises(Exception, match="lost"):
            scoring.stream_scores(spark, scratch, model, where, 1)
    deliver(2)
    want = sorted(expected(spark, odd_dir))
    assert rows(scoring.stream_scores(spark, scratch, model, where, 1)) == want
    assert rows(scoring.stream_scores(spark, scratch, model, where, 1)) == want
    assert any(r[1] for r in want)
