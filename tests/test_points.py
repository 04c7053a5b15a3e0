"""LIBSVM point jobs: exact answers against their SQL statements, parser cases, model properties."""

from __future__ import annotations

import math
import os

import pytest

from compare import assert_same_rows
from quarry.plans import points as V
from quarry.sources.libsvm import parse_libsvm

EXACT = [
    (V.parse_points, V.PARSE_POINTS_SQL),
    (V.label_counts, V.LABEL_COUNTS_SQL),
    (V.split_60_40, V.SPLIT_60_40_SQL),
    (V.rule_accuracy, V.RULE_ACCURACY_SQL),
    (V.category_index, V.CATEGORY_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_parser_cases(spark):
    lines = ["1 1:2 3:4", "  0 2:1.3e-07   4:-1 ", "2", "1 5:9 1:0.5", "0 2:1 2:3"]
    df = spark.createDataFrame([(s,) for s in lines], "line string").select(parse_libsvm("line", 4).alias("p"))
    got = [(r.p.label, list(r.p.features)) for r in df.collect()]
    assert got == [(1.0, [2.0, 0.0, 4.0, 0.0]), (0.0, [0.0, 1.3e-07, 0.0, -1.0]), (2.0, [0.0] * 4), (1.0, [0.5, 0, 0, 0]), (0.0, [0.0, 3.0, 0.0, 0.0])]


def test_libsvm_file_source_agrees(spark, scratch):
    """The column parser and Spark's LIBSVM file reader read the same lines alike."""
    from pyspark.ml.functions import vector_to_array

    from quarry.sources.libsvm import scan_libsvm

    lines = ["1 1:2 3:4", "0 2:1.5 4:-1", "2 1:-0.25"]
    path = os.path.join(scratch, "points.txt")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    from_file = sorted((r.label, tuple(r.f)) for r in scan_libsvm(spark, path, 4).select("label", vector_to_array("features").alias("f")).collect())
    parsed = spark.createDataFrame([(s,) for s in lines], "line string").select(parse_libsvm("line", 4).alias("p"))
    from_col = sorted((r.p.label, tuple(r.p.features)) for r in parsed.collect())
    assert from_file == from_col


def test_perceptron_and_tree(spark, sf001):
    job = V.perceptron_job(spark, sf001).first()
    assert job.n_train > job.n_test > 0 and 0 <= job.accuracy <= 1
    assert math.isclose(job.test_error, 1 - job.accuracy)
    scores = V.perceptron_scores(spark, sf001).collect()
    assert len(scores) == job.n_test == len({s.point_id for s in scores})
    for s in scores:
        probs = [s.probability_0, s.probability_1, s.probability_2]
        assert abs(sum(probs) - 1) < 1e-9 and all(0 <= p <= 1 for p in probs)
        assert s.prediction == float(probs.index(max(probs)))
    tree = V.indexed_tree_job(spark, sf001).first()
    assert tree.tree_depth <= 5 and tree.num_nodes % 2 == 1 and tree.num_nodes <= 63
    assert 0 <= tree.test_error <= 1 and tree.n_train > tree.n_test > 0


def test_models_beat_the_majority_class(spark, sf001):
    counts = {r.label: r.n_points for r in V.label_counts(spark, sf001).collect()}
    majority = max(counts.values()) / sum(counts.values())
    job = V.perceptron_job(spark, sf001).first()
    assert job.accuracy > majority + 0.1
    tree = V.indexed_tree_job(spark, sf001).first()
    assert 1 - tree.test_error > majority + 0.1
