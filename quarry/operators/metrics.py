"""Evaluation metrics as aggregates.

Hard-label metrics (confusion counts, the AUC of 0/1 predictions, accuracy, RMSE, R²) are
one aggregate over (label, prediction) and stay DataFrames. The AUC of continuous scores is
exact: a score histogram in one aggregate, finished on the driver when it is small (checked),
else MLlib's evaluator with ``numBins=0``, which sorts the distinct scores across the
cluster; its default of 1000 bins would down-sample the curve.
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.try_divide(num, den)


def confusion_auc(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fn, fp, tn; ``auc`` of the 0/1 predictions, (TPR + TNR) / 2; ``accuracy``.

    Positive means a value of 1. A ratio with a zero denominator is NULL.
    """
    y, p = F.col(label), F.col(prediction)
    row = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    )
    tpr = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    total = F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")
    return row.select(
        "tp", "fn", "fp", "tn",
        ((tpr + tnr) / 2).alias("auc"),
        _ratio(F.col("tp") + F.col("tn"), total).alias("accuracy"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, n_correct, accuracy and test_error = 1 - accuracy."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"),
    )
    acc = _ratio(F.col("n_correct"), F.col("n"))
    return row.select("n", "n_correct", acc.alias("accuracy"), (1 - acc).alias("test_error"))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, rmse and r2 (NULL when the label is constant), in one pass over (label, prediction)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.var_pop(y).alias("var_y"),
    )
    sst = F.col("var_y") * F.col("n")
    return row.select(
        "n",
        F.sqrt(F.try_divide(F.col("sse"), F.col("n"))).alias("rmse"),
        F.when(sst > 0, 1 - F.try_divide(F.col("sse"), sst)).alias("r2"),
    )


def class_counts(df: DataFrame, label: str = "label") -> tuple[int, int]:
    """Positives (label 1) and negatives among the rows, as two numbers."""
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("q")).first()
    return int(row["p"]), int(row["q"])


def score_auc(df: DataFrame, score: str, label: str = "label") -> float | None:
    """Exact ROC AUC of a score (double, or the positive entry of a probability vector).

    Ties between a positive and a negative count one half. NULL scores must be removed by
    the caller. Returns None when either class is absent.
    """
    auc = ScoreAUC(score, label).evaluate(df)
    return None if math.isnan(auc) else auc


class HardLabelAUC(Evaluator):
    """ROC AUC of 0/1 predictions, (TPR + TNR) / 2, as one aggregate per evaluation.

    Equal to MLlib's binary evaluator on a 0/1 prediction column, without its distributed
    sort of the scores; cross-validation evaluates every grid point on every fold, so the
    saved jobs add up.
    """

    def __init__(self, label: str = "label", prediction: str = "prediction"):
        super().__init__()
        self.label, self.prediction = label, prediction

    def _evaluate(self, dataset: DataFrame) -> float:
        auc = confusion_auc(dataset, self.label, self.prediction).first()["auc"]
        return float("nan") if auc is None else float(auc)

    def isLargerBetter(self) -> bool:
        return True


class ScoreAUC(Evaluator):
    """Exact ROC AUC of a score column (a double, or a probability vector's positive entry).

    MLlib's evaluator with ``numBins=0`` sorts all scores across the cluster. With labels of one
    class only there is no AUC, and the value is NaN.
    """

    def __init__(self, score: str = "probability", label: str = "label"):
        super().__init__()
        self.score, self.label = score, label

    def _score_column(self, dataset: DataFrame):
        from pyspark.ml.functions import vector_to_array
        from pyspark.sql import types as T

        if isinstance(dataset.schema[self.score].dataType, T.NumericType):
            return F.col(self.score).cast("double")
        return vector_to_array(self.score)[1]

    def _evaluate(self, dataset: DataFrame) -> float:
        if 0 in class_counts(dataset, self.label):
            return float("nan")
        rows = dataset.select(self._score_column(dataset).alias("score"), F.col(self.label).cast("double").alias("label"))
        return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(rows)

    def isLargerBetter(self) -> bool:
        return True
