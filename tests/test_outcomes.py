"""The outcome model: every test row is scored, and test rows teach it nothing."""

from __future__ import annotations

import random

from pyspark.ml.functions import vector_to_array

from quarry.plans import outcomes as O
from quarry.sources.tables import PETITIONS_RAW_SCHEMA


def petition(i, rng, year):
    """Made-up: one occupation and low wages are mostly denied."""
    job = rng.choice(["COOK", "CLERK", None, "PILOT"])
    wage = rng.choice([None, "20", "50000", "90000.5"])
    denied = rng.random() < (0.8 if job == "COOK" else 0.5 if wage == "20" else 0.05)
    return i, "DENIED" if denied else "CERTIFIED", "E", job, "J", rng.choice(["Y", "N", None]), wage, year, rng.choice(["X, OHIO", "X", None]), None, None, None


def test_measures_later_years(spark, scratch):
    rng = random.Random(7)
    rows = [petition(i, rng, rng.choice(["2014", "2015", "2016"])) for i in range(3000)]
    rows += rows[:50] + [(9001, "CERTIFIED", "E", "NEVER SEEN", "J", "Y", "1", "2017", "Y, MARS", None, None, None), petition(9002, rng, "NA"),
                         (9003, "WITHDRAWN", "E", "COOK", "J", "Y", "1", "2016", "Y", None, None, None)]
    spark.createDataFrame(rows, PETITIONS_RAW_SCHEMA).write.parquet(f"{scratch}/visa_petitions.parquet")
    row = O.outcome_model(spark, scratch).first()
    test = {r for r in rows if r[7] in ("2016", "2017") and r[1] != "WITHDRAWN"}
    assert (row.n_train, row.n_test) == (len({r for r in rows if r[7] in ("2014", "2015")}), len(test))
    assert row.n_test_denied == sum(r[1] == "DENIED" for r in test) and 0.75 < row.test_auc < 0.95


def test_new_and_missing_values_share_a_weight(spark):
    rng = random.Random(8)
    train = O.decided_petitions(spark.createDataFrame([petition(i, rng, "2015") for i in range(500)], PETITIONS_RAW_SCHEMA))
    model = O.fit_outcomes(train)
    rows = [(1, 1.0, None, None, None, None), (2, 1.0, "NEW", "NEW", "NEW", "NEW")]
    test = spark.createDataFrame(rows, "case_id long, label double, soc_name string, state string, full_time string, wage_band string")
    a, b = (r[0] for r in model.transform(test).select(vector_to_array("probability")[1]).collect())
    assert a == b


def test_one_outcome_only(spark, scratch):
    rng = random.Random(9)
    rows = [petition(i, rng, "2016") for i in range(20)]
    spark.createDataFrame(rows, PETITIONS_RAW_SCHEMA).write.parquet(f"{scratch}/visa_petitions.parquet")
    assert tuple(O.outcome_model(spark, scratch).first())[::3] == (0, None)
