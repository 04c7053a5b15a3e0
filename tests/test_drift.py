"""Distances between tables: against SQL, against a plain computation, and their laws."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter

import pytest

from compare import assert_same_rows
from quarry.operators.drift import column_distances
from quarry.plans import churn


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_churn_files(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(churn.file_drift(spark, data_dir), churn.FILE_DRIFT_SQL, data_dir)


def test_numbers_and_texts(spark):
    rng = random.Random(5)
    first = [(rng.choice([None, rng.gauss(0, 1), 0.0]), rng.choice([None, "a", "b"]), None) for _ in range(900)]
    second = [(rng.choice([rng.gauss(0.3, 2), 0.0]), rng.choice("bc"), 1.0) for _ in range(700)]
    a, b = (spark.createDataFrame(rows, "x double, t string, empty double") for rows in (first, second))

    def distances(left, right):
        return {r.column_name: (r.n_first, r.n_second, r.distance) for r in column_distances(left, right, ["x", "empty"], ["t"]).collect()}

    got = distances(a, b)
    xs = [sorted(r[0] for r in rows if r[0] is not None) for rows in (first, second)]
    largest = max(abs(bisect_right(xs[0], v) / len(xs[0]) - bisect_right(xs[1], v) / len(xs[1])) for v in xs[0] + xs[1])
    ts = [Counter(r[1] for r in rows) for rows in (first, second)]
    half = sum(abs(ts[0][v] / 900 - ts[1][v] / 700) for v in {*ts[0], *ts[1]}) / 2
    assert got["x"] == (len(xs[0]), 700, pytest.approx(largest)) and got["t"] == (900, 700, pytest.approx(half))
    assert got["empty"] == (0, 700, None)
    assert distances(b, a)["x"] == (700, len(xs[0]), pytest.approx(largest))
    assert distances(a, a.union(a))["x"][2] == pytest.approx(0) and distances(a, a)["t"][2] == 0
    assert distances(a.limit(0), b.limit(0)) == {c: (0, 0, None) for c in ("x", "t", "empty")}
