"""Operators on small rows built here, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.functions.casts import flag_to_double, lenient_double, lenient_integral
from quarry.functions.hashing import md5_bucket
from quarry.functions.text import concat_with_fill, name_key, words
from quarry.operators import features, metrics, profiling, relational, udfs


def test_lenient_integral_truncates_and_nulls(spark):
    df = spark.createDataFrame([("12.7",), ("-12.7",), ("NA",), ("",), (" 2016 ",), ("1e3",), ("99999999999999999999",)], "s string")
    got = [r[0] for r in df.select(lenient_integral("s", "bigint")).collect()]
    assert got == [12, -12, None, None, 2016, 1000, None]


def test_flags_and_doubles(spark):
    df = spark.createDataFrame([("Y",), (" No ",), ("NA",), (None,), ("true",), ("0",)], "s string")
    assert [r[0] for r in df.select(flag_to_double("s")).collect()] == [1.0, 0.0, None, None, 1.0, 0.0]
    df = spark.createDataFrame([("-73.98",), ("NaN",), ("Infinity",), ("1d",), ("1.3e-07",), (" 5 ",)], "s string")
    assert [r[0] for r in df.select(lenient_double("s")).collect()] == [-73.98, None, None, None, 1.3e-07, 5.0]


def test_division_by_zero_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(F.try_divide("a", "b")).collect()] == [None, None, 1.5]


def test_punctuation_and_tokens(spark):
    # made-up headline text for the test
    df = spark.createDataFrame([("The U.S. can't stop oil-price rises!",), ("“quoted” — dash",)], "t string")
    got = [list(r[0]) for r in df.select(words("t")).collect()]
    assert got == [["The", "can", "stop", "oil", "price", "rises"], ["“quoted”", "dash"]]
    native = df.select(words("t").alias("w"))
    python = df.select(udfs.tokenize_udf(udfs.strip_punctuation_udf("t")).alias("w"))
    assert native.collect() == python.collect()


def test_concat_fills_nulls(spark):
    df = spark.createDataFrame([("a", None, " b ")], "x string, y string, z string")
    assert df.select(concat_with_fill(["x", "y", "z"])).first()[0] == "a    b "


def test_name_key(spark):
    df = spark.createDataFrame([("  Acme  Corp. ",), ("ACME CORP",), ("acme\tcorp.",), ("Émile Ltd",)], "n string")
    assert [r[0] for r in df.select(name_key("n")).collect()] == ["ACME CORP", "ACME CORP", "ACME CORP", "ÉMILE LTD"]


def test_stop_words_and_bigrams(spark):
    from pyspark.ml.feature import NGram, StopWordsRemover

    df = spark.createDataFrame([(["The", "Cat", "sat", "on", "Mat"],), (["one"],)], "w array<string>")
    kept = StopWordsRemover(inputCol="w", outputCol="k", caseSensitive=False, locale="en_US").transform(df)
    out = NGram(n=2, inputCol="k", outputCol="b").transform(kept)
    assert [list(r.b) for r in out.collect()] == [["Cat sat", "sat Mat"], []]


def test_scaler_does_not_centre(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (5.0,)], "x double")
    vecs = features.assemble(df, ["x"])
    scaled = features.scaler("features", "s").fit(vecs).transform(vecs)
    got = [round(r[0][0], 4) for r in scaled.select(vector_to_array("s")).collect()]
    assert got == [-0.3111, 0.0, 1.5554]


def test_label_indexer_orders_by_count_then_text(spark):
    df = spark.createDataFrame([("1",), ("1",), ("2",), ("10",)], "v string")
    assert features.label_indexer("v", "i").fit(df).labels == ["1", "10", "2"]


def test_category_indexer_puts_zero_first(spark):
    df = features.assemble(spark.createDataFrame([(-1.0,), (0.0,), (5.0,)], "x double"), ["x"])
    model = features.category_indexer("features", "idx", 4).fit(df)
    assert model.categoryMaps[0] == {0.0: 0, -1.0: 1, 5.0: 2}


def test_confusion_auc_and_accuracy(spark):
    rows = [(1, 1)] * 2 + [(1, 0)] * 3 + [(0, 0)] * 15
    df = spark.createDataFrame(rows, "label int, prediction int")
    r = metrics.confusion_auc(df).first()
    assert (r.tp, r.fn, r.fp, r.tn) == (2, 3, 0, 15)
    assert math.isclose(r.auc, 0.7) and math.isclose(r.accuracy, 0.85)


def test_score_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (2.0, 1.0), (0.0, 0.0)], "score double, label double")
    # pairs (pos, neg): (1,1)->tie 0.5, (1,0)->1, (2,1)->1, (2,0)->1 => 3.5 / 4
    assert math.isclose(metrics.score_auc(df, "score"), 0.875)


def test_prune_keeps_constant_and_partly_missing_columns(spark):
    rows = [(float(i), 3.0 * i + 1, 7.0, float(i % 4) if i % 3 else None) for i in range(24)]
    df = spark.createDataFrame(rows, "base double, scaled double, constant double, gaps double")
    pairs = profiling.correlation_pairs(df, df.columns)
    out = {r.column_name: r.kept for r in profiling.prune_correlated(spark, pairs, df.columns).collect()}
    assert out == {"base": True, "scaled": False, "constant": True, "gaps": True}


def test_crosstab_fills_zeros_and_keeps_null(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "x"), (None, "y")], "r string, c string")
    got = {(r.r, r.c): r.n for r in profiling.crosstab_long(df, "r", "c").collect()}
    assert got == {("a", "x"): 1, ("a", None): 1, ("a", "y"): 0, ("b", "x"): 1, ("b", None): 0, ("b", "y"): 0,
                   (None, "x"): 0, (None, None): 0, (None, "y"): 1}


def test_lookup_join_with_repeated_null_and_missing_keys(spark):
    left = relational.inline_table(spark, [("a", 1), ("a", 2), (None, 3), ("only left", 4)], "key string, v bigint")
    right = relational.inline_table(spark, [("a", 10), (None, 20), ("only right", 30)], "k string, w bigint")
    got = sorted(tuple(r) for r in relational.lookup_join(left, right, "key", "k").select("key", "v", "w").collect())
    assert got == [("a", 1, 10), ("a", 2, 10)]


def test_numbers_at_the_edges_of_their_types(spark):
    texts = ["12.9999999999999999999", "-12.99999999999999999999", "1e999", "１２", "1.5e1", "\t7\r", "9" * 30]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(lenient_integral("t")).collect()] == [12, -12, None, None, 15, 7, None]
    assert [r[0] for r in df.select(lenient_double("t")).collect()][2:4] == [None, None]


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r.k for r in df.where(md5_bucket("1234", "k") < 6000).collect()}
    b = {r.k for r in df.repartition(7).where(md5_bucket("1234", "k") < 6000).collect()}
    assert a == b and 2700 < len(a) < 3300


def test_term_counts(spark):
    df = spark.createDataFrame([(["a b", "a b", "b c"],), (["a b"],), ([],), (None,)], "terms array<string>")
    got = {tuple(r) for r in features.term_counts(df, "terms").collect()}
    assert got == {("a b", 3, 2), ("b c", 1, 1)}


def test_map_rows_in_batches(spark):
    df = spark.range(0, 100).withColumnRenamed("id", "x")
    out = udfs.map_rows(df, lambda pdf: pdf.assign(y=pdf.x * 2), "x long, y long")
    assert out.agg(F.sum("y")).first()[0] == 2 * sum(range(100))


def test_top_k_ranks_and_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), (None, 5)], "k string, n int")
    got = [tuple(r) for r in relational.top_k(df, [F.col("n").desc(), F.col("k").asc_nulls_last()], 3).collect()]
    assert got == [(1, "c", 5), (2, None, 5), (3, "a", 2)]


def test_each_partition_reaches_user_code_once(spark, scratch):
    from quarry.sources import sinks

    def note(partition_id, batches):
        ids = [i for batch in batches for i in batch.column("id").to_pylist()]
        with open(os.path.join(scratch, str(partition_id)), "w") as f:
            f.write(" ".join(map(str, ids)))
        return len(ids)

    report = sinks.for_each_partition(spark.range(0, 10, 1, 4), note).collect()
    seen = {int(name): open(os.path.join(scratch, name)).read().split() for name in os.listdir(scratch)}
    assert {r.partition_id: r.n_rows for r in report} == {k: len(v) for k, v in seen.items()}
    assert sorted(int(i) for ids in seen.values() for i in ids) == list(range(10)) and len(seen) == 4


def test_metrics_equal_mllib_evaluators(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

    reg = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 3.0)], "label double, prediction double")
    m = metrics.regression_metrics(reg).first()
    assert math.isclose(m.rmse, RegressionEvaluator(metricName="rmse").evaluate(reg))
    assert math.isclose(m.r2, RegressionEvaluator(metricName="r2").evaluate(reg))
    cls = spark.createDataFrame([(0.0, 0.0), (1.0, 2.0), (2.0, 2.0), (1.0, 1.0)], "label double, prediction double")
    a = metrics.accuracy(cls).first()
    assert math.isclose(a.accuracy, MulticlassClassificationEvaluator(metricName="accuracy").evaluate(cls))
    assert math.isclose(a.test_error, 0.25)


def test_hard_label_auc_equals_mllib(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 11
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = metrics.HardLabelAUC().evaluate(df)
    theirs = BinaryClassificationEvaluator(rawPredictionCol="prediction", numBins=0).evaluate(df)
    assert math.isclose(ours, theirs)


def test_degenerate_inputs_give_null_not_errors(spark):
    """Constant and empty inputs: statistics come back NULL instead of failing the job."""
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    r = profiling.correlation_pairs(const, ["a", "b"]).first()
    assert r.n_pairs == 2 and r.r is None
    none = profiling.correlation_pairs(const.limit(0), ["a", "b"]).collect()
    assert [(x.col_a, x.col_b, x.n_pairs, x.r) for x in none] == [("a", "b", 0, None)]
    empty = spark.createDataFrame([], "label double, prediction double")
    m = metrics.regression_metrics(empty).first()
    assert m.n == 0 and m.rmse is None and m.r2 is None
    acc = metrics.accuracy(empty).first()
    assert acc.accuracy is None


def test_score_auc_evaluator_matches_mllib(spark):
    import random

    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    rng = random.Random(7)
    rows = [(float(rng.randint(0, 30)) / 30, float(rng.random() < 0.3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "s double, label double").withColumn(
        "probability", array_to_vector(F.array(1 - F.col("s"), F.col("s")))
    )
    theirs = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(df)
    assert math.isclose(metrics.ScoreAUC("probability").evaluate(df), theirs, rel_tol=1e-12)
    assert math.isclose(metrics.ScoreAUC("probability").evaluate(df), theirs, rel_tol=1e-12)
    assert math.isclose(metrics.ScoreAUC("s").evaluate(df), theirs, rel_tol=1e-12)


def test_crosstab_with_a_long_header(spark):
    df = spark.range(3000).selectExpr("id % 2 as r", "cast(id % 1500 as string) as c")
    out = profiling.crosstab_long(df, "r", "c").agg(F.count("*"), F.sum("n"), F.count_if(F.col("n") == 0)).first()
    assert tuple(out) == (3000, 3000, 1500)


def test_command_line_runs_a_job(spark, sf0001, scratch, capsys):
    from quarry.__main__ import main, resolve
    from quarry.plans import petitions

    assert resolve("petitions.top_certified_employers") is petitions.top_certified_employers
    assert main(["petitions.top_certified_employers", sf0001, "--show", "3"]) == 0
    assert "certified_count" in capsys.readouterr().out
    out = os.path.join(scratch, "top")
    main(["churn.class_balance", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 4


def test_command_line_rejects_unknown_jobs():
    from quarry.__main__ import resolve

    try:
        resolve("petitions.no_such_job")
    except SystemExit as exit_:
        assert "no job named" in str(exit_)
    else:
        raise AssertionError("an unknown job name must stop the runner")


def test_numbers_as_decimal_text(spark):
    from decimal import Decimal

    from quarry.functions.numbers import decimal_text

    values = [0.0, -0.5, 1.2e-4, -1.23456785e7, 1e7, 12345678.5, 9.007199254740993e15, -3e-300, 1.5e300, 100.0, 123456789012345680.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(decimal_text("v")).collect()]
    assert all("E" not in t and float(t) == v and Decimal(t) == Decimal(repr(v)) for t, v in zip(got, values)), got
    assert got[2:5] == ["0.00012", "-12345678.5", "10000000.0"]


def test_exponents_move_far_digits(spark):
    from quarry.functions.casts import lenient_integral

    texts = ["0.00000000000000000012e20", "0.9999999999999999999999", "12.5e0", "-1.9999999999999999999", "1200e-2"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_integral("t")).collect()]
    assert got == [12, 0, 12, -1, 12]


def test_empty_tables_give_empty_reports(spark, scratch):
    from quarry.plans import petitions, points
    from quarry.sources.tables import PETITIONS_RAW_SCHEMA

    spark.createDataFrame([], PETITIONS_RAW_SCHEMA).write.parquet(f"{scratch}/visa_petitions.parquet")
    spark.createDataFrame([], "point_id bigint, line string").write.parquet(f"{scratch}/svm_points.parquet")
    assert petitions.export_by_year(spark, scratch).collect() == points.category_index(spark, scratch).collect() == []
