"""Model fitting, tuning and model facts.

The learners are MLlib's (distributed tree induction, L-BFGS/OWL-QN solvers); this module
fixes their settings, seeds them, and runs cross-validation on a fold column computed from a
hash of the row key, so folds do not change with partitioning. Training data is persisted
once before a search and released afterwards: a grid of g points on f folds reads it
g * f + 1 times.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

SEED = 1234


def decision_tree(max_depth: int = 5, max_bins: int = 32, features: str = "features", label: str = "label",
                  seed: int = SEED) -> DecisionTreeClassifier:
    """A Gini classification tree."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth, maxBins=max_bins,
                                  impurity="gini", seed=seed)


def random_forest(num_trees: int = 3, max_depth: int = 4, max_bins: int = 200, features: str = "features",
                  label: str = "label", seed: int = SEED) -> RandomForestClassifier:
    """Bagged Gini trees."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed)


def perceptron(layers: Sequence[int], max_iter: int = 100, block_size: int = 128, seed: int = SEED,
               features: str = "features", label: str = "label") -> MultilayerPerceptronClassifier:
    """A feed-forward network trained with L-BFGS."""
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=list(layers),
                                          maxIter=max_iter, blockSize=block_size, seed=seed)


def elastic_net(reg: float = 0.3, l1_share: float = 0.8, max_iter: int = 100, features: str = "features",
                label: str = "label") -> LinearRegression:
    """Least squares with an elastic-net penalty and an intercept."""
    return LinearRegression(featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=l1_share,
                            maxIter=max_iter, fitIntercept=True)


@contextmanager
def training_set(df: DataFrame) -> Iterator[DataFrame]:
    """The training rows persisted for the duration of a fit or search, then released.

    Iterative learners scan their input once per tree level or solver step; without the
    cache each scan would re-read and re-parse the source. The partitioning is left as the
    source gives it: on large inputs that is already many partitions, and on small ones
    more tasks per pass cost more than they save.
    """
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass
class SearchResult:
    """Mean metric per grid point (in grid order), the chosen index and the refitted model."""

    params: list[dict]
    mean_metrics: list[float]
    best_index: int
    model: object


def unique_grid(estimator: Estimator, axes: dict) -> list[dict]:
    """A parameter grid over ``axes`` ({param name: values}); repeated points are kept once."""
    builder = ParamGridBuilder()
    for name, values in axes.items():
        seen = list(dict.fromkeys(values))
        builder = builder.addGrid(estimator.getParam(name), seen)
    return builder.build()


def cross_validate(
    estimator: Estimator,
    grid: list,
    evaluator: Evaluator,
    data: DataFrame,
    fold_col: str,
    num_folds: int = 3,
    parallelism: int = 4,
    prefer=None,
) -> SearchResult:
    """Cross-validate every grid point on the folds named by ``fold_col`` and refit the best on all rows.

    ``prefer`` orders grid indices for breaking ties between equal mean metrics (the first
    in that order wins); by default the earlier grid point wins.
    """
    owned = not data.is_cached
    if owned:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                            numFolds=num_folds, foldCol=fold_col, parallelism=parallelism, seed=SEED)
        cv_model: CrossValidatorModel = cv.fit(data)
        metrics = [float(m) for m in cv_model.avgMetrics]
        order = list(prefer) if prefer is not None else list(range(len(grid)))
        larger_better = evaluator.isLargerBetter()
        best = order[0]
        for i in order[1:]:
            if (metrics[i] > metrics[best]) if larger_better else (metrics[i] < metrics[best]):
                best = i
        cv_best = metrics.index(max(metrics)) if larger_better else metrics.index(min(metrics))
        model = cv_model.bestModel if cv_best == best else estimator.fit(data, grid[best])
        params = [{p.name: v for p, v in pm.items()} for pm in grid]
        return SearchResult(params, metrics, best, model)
    finally:
        if owned:
            data.unpersist()


def tree_facts(model) -> tuple[int, int]:
    """Depth and node count of a fitted decision tree."""
    return int(model.depth), int(model.numNodes)


def one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    """A one-row report of bounded facts gathered from fitted models and metrics."""
    return spark.createDataFrame([tuple(values.values())], schema)
