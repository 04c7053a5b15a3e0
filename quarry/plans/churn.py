"""Jobs over the telecom churn files: cleaning, profiles, correlation pruning, trees and AUC.

Both files share one layout. The model uses 13 account features: plans are encoded 1.0 /
0.0 by the lenient yes/no cast, and the four charge columns are left out because each is
the matching minutes times a fixed rate (the pruning job finds them from the data).
Training, tuning and any fitted statistic only ever see the training file.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip
from quarry.functions.casts import flag_to_double
from quarry.functions.hashing import md5_bucket
from quarry.functions.numbers import round_places, round_places_sql, round_significant, round_significant_sql
from quarry.operators import drift, features, metrics, models, profiling, relational
from quarry.sources import tables

# The 13 model features, in vector order.
FEATURES = [
    "account_length",
    "international_plan",
    "voice_mail_plan",
    "number_vmail_messages",
    "total_day_minutes",
    "total_day_calls",
    "total_eve_minutes",
    "total_eve_calls",
    "total_night_minutes",
    "total_night_calls",
    "total_intl_minutes",
    "total_intl_calls",
    "customer_service_calls",
]
FOLD_SEED = "7"


def load(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    """``which`` is 'train' or 'test'; read with the declared schema."""
    return tables.read_table(spark, data_dir, f"churn_{which}", declared=True)


def both_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out rows in one DataFrame with a ``dataset`` column."""
    return load(spark, data_dir, "train").withColumn("dataset", F.lit("train")).unionByName(
        load(spark, data_dir, "test").withColumn("dataset", F.lit("test"))
    )


def clean_features(df: DataFrame, keep=()) -> DataFrame:
    """Drop unused and charge columns; plans and churn to 1.0/0.0; other kept columns to double."""
    out = []
    for c in FEATURES:
        out.append((flag_to_double(c) if c in ("international_plan", "voice_mail_plan") else F.col(c).cast("double")).alias(c))
    return df.select(*keep, "account_id", *out, F.col("churn").cast("double").alias("churn"))


def model_rows(df: DataFrame) -> DataFrame:
    """Cleaned rows with no NULL feature: account_id, the 13 features and label (churn as 1.0/0.0)."""
    return clean_features(df).na.drop(subset=FEATURES).withColumnRenamed("churn", "label")


def tree_pipeline(max_depth: int = 5):
    """Feature vector assembly followed by a Gini tree with 32 bins."""
    tree = models.decision_tree(max_depth=max_depth, max_bins=32)
    return Pipeline(stages=[features.assembler(FEATURES, "features"), tree]), tree


# ---------------------------------------------------------------- cleaning and profiles


def clean_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both files as numeric feature rows with a ``dataset`` column; nothing dropped."""
    return clean_features(both_files(spark, data_dir), keep=["dataset"])


CLEAN_FEATURES_SQL = """
SELECT dataset, account_id, CAST(account_length AS DOUBLE) AS account_length,
  CASE WHEN upper(trim(international_plan)) IN ('Y','YES','T','TRUE','1') THEN 1.0
       WHEN upper(trim(international_plan)) IN ('N','NO','F','FALSE','0') THEN 0.0 END AS international_plan,
  CASE WHEN upper(trim(voice_mail_plan)) IN ('Y','YES','T','TRUE','1') THEN 1.0
       WHEN upper(trim(voice_mail_plan)) IN ('N','NO','F','FALSE','0') THEN 0.0 END AS voice_mail_plan,
  CAST(number_vmail_messages AS DOUBLE) AS number_vmail_messages,
  total_day_minutes, CAST(total_day_calls AS DOUBLE) AS total_day_calls,
  total_eve_minutes, CAST(total_eve_calls AS DOUBLE) AS total_eve_calls,
  total_night_minutes, CAST(total_night_calls AS DOUBLE) AS total_night_calls,
  total_intl_minutes, CAST(total_intl_calls AS DOUBLE) AS total_intl_calls,
  CAST(customer_service_calls AS DOUBLE) AS customer_service_calls,
  CAST(churn AS DOUBLE) AS churn
FROM (SELECT 'train' AS dataset, * FROM churn_train UNION ALL SELECT 'test' AS dataset, * FROM churn_test)
"""


def numeric_profile_columns(df: DataFrame) -> list[str]:
    """int and double columns except the account key, in table order."""
    from pyspark.sql import types as T

    return profiling.numeric_columns(df, (T.IntegerType, T.DoubleType), exclude=("account_id",))


def describe_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of every numeric column in each file."""
    parts = []
    for which in ("train", "test"):
        df = load(spark, data_dir, which)
        parts.append(profiling.describe_numeric(df, numeric_profile_columns(df)).select(F.lit(which).alias("dataset"), "*"))
    both = parts[0].unionByName(parts[1])
    return both.withColumns({c: round_significant(c) for c in ("mean", "stddev")})


_NUMERIC = ["account_length", "area_code", "number_vmail_messages", "total_day_minutes", "total_day_calls",
            "total_day_charge", "total_eve_minutes", "total_eve_calls", "total_eve_charge", "total_night_minutes",
            "total_night_calls", "total_night_charge", "total_intl_minutes", "total_intl_calls", "total_intl_charge",
            "customer_service_calls"]

DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, "
    f"{round_significant_sql(f'avg({c})')} AS mean, {round_significant_sql(f'stddev_samp({c})')} AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value "
    f"FROM churn_{d}"
    for d in ("train", "test")
    for c in _NUMERIC
)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per dataset and churn value, with the share of that dataset."""
    counts = both_files(spark, data_dir).groupBy("dataset", "churn").agg(F.count(F.lit(1)).alias("n_accounts"))
    total = F.sum("n_accounts").over(Window.partitionBy("dataset"))
    return counts.withColumn("share", F.col("n_accounts") / total)


CLASS_BALANCE_SQL = """
SELECT dataset, churn, CAST(n AS BIGINT) AS n_accounts, n / sum(n) OVER (PARTITION BY dataset) AS share
FROM (SELECT dataset, churn, count(*) AS n FROM
      (SELECT 'train' AS dataset, churn FROM churn_train UNION ALL SELECT 'test', churn FROM churn_test) GROUP BY 1, 2)
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric training columns, over the rows where both are present."""
    df = load(spark, data_dir, "train")
    return profiling.correlation_pairs(df, numeric_profile_columns(df)).withColumn("r", round_places("r", 10))


FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n_pairs, "
    f"{round_places_sql(f'CASE WHEN isfinite(corr({a}, {b})) THEN corr({a}, {b}) END', 10)} AS r FROM churn_train"
    for i, a in enumerate(_NUMERIC)
    for b in _NUMERIC[i + 1 :]
)


def prune_correlated(spark: SparkSession, data_dir: str, threshold: float = 0.999) -> DataFrame:
    """Which numeric training columns to keep, walking in table order; |r| >= threshold with a kept one drops it."""
    df = load(spark, data_dir, "train")
    cols = numeric_profile_columns(df)
    return profiling.prune_correlated(spark, profiling.correlation_pairs(df, cols), cols, threshold)


def fill_and_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL/NaN -> 50, then 0 -> 20, in the vmail, intl calls, service calls and day minutes columns."""
    cols = ["number_vmail_messages", "total_intl_calls", "customer_service_calls", "total_day_minutes"]
    df = load(spark, data_dir, "train").select("account_id", *cols)
    return df.na.fill(50, subset=cols).na.replace(0, 20, subset=cols)


FILL_AND_REPLACE_SQL = """
SELECT account_id,
  CAST(CASE WHEN coalesce(number_vmail_messages, 50) = 0 THEN 20 ELSE coalesce(number_vmail_messages, 50) END AS INTEGER) AS number_vmail_messages,
  CAST(CASE WHEN coalesce(total_intl_calls, 50) = 0 THEN 20 ELSE coalesce(total_intl_calls, 50) END AS INTEGER) AS total_intl_calls,
  CAST(CASE WHEN coalesce(customer_service_calls, 50) = 0 THEN 20 ELSE coalesce(customer_service_calls, 50) END AS INTEGER) AS customer_service_calls,
  CASE WHEN coalesce(CASE WHEN isnan(total_day_minutes) THEN NULL ELSE total_day_minutes END, 50) = 0 THEN 20.0
       ELSE coalesce(CASE WHEN isnan(total_day_minutes) THEN NULL ELSE total_day_minutes END, 50) END AS total_day_minutes
FROM churn_train
"""


def file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the held-out file differs from the training file, per column, before a score on it is trusted.

    Numbers are compared by their running shares, texts (any case, without white space around them)
    and the label by the shares of their values. Columns: column_name, n_train, n_test, distance (0 to 1).
    """
    files = [load(spark, data_dir, which) for which in ("train", "test")]
    numbers = numeric_profile_columns(files[0])
    texts = [c for c, kind in files[0].dtypes if kind == "string"]
    files = [f.withColumns({c: F.lower(strip(c)) for c in texts}) for f in files]
    return drift.column_distances(*files, numbers, [*texts, "churn"]).withColumnsRenamed({"n_first": "n_train", "n_second": "n_test"})


_SHARES_SQL = """
SELECT '{c}' AS column_name, CAST(max(a) AS BIGINT) AS n_train, CAST(max(b) AS BIGINT) AS n_test, {distance} AS distance FROM (
  SELECT {value} AS v, sum(t) AS x, sum(1 - t) AS y, sum(sum(t)) OVER () AS a, sum(sum(1 - t)) OVER () AS b,
         sum(sum(t)) OVER (ORDER BY {value}) AS run_x, sum(sum(1 - t)) OVER (ORDER BY {value}) AS run_y
  FROM (SELECT {c}, 1 AS t FROM churn_train UNION ALL SELECT {c}, 0 FROM churn_test) {where} GROUP BY 1)"""
FILE_DRIFT_SQL = "\nUNION ALL\n".join(
    [_SHARES_SQL.format(c=c, value=c, where=f"WHERE {c} IS NOT NULL", distance="max(abs(run_x / a - run_y / b))") for c in _NUMERIC]
    + [_SHARES_SQL.format(c=c, value=f"lower(trim(CAST({c} AS VARCHAR)))", where="", distance="sum(abs(x / a - y / b)) / 2")
       for c in ("state", "international_plan", "voice_mail_plan", "churn")])


def state_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, churned accounts and churn rate per state code (trimmed, upper case)."""
    df = load(spark, data_dir, "train").select(F.upper(strip("state")).alias("state_code"), "churn")
    return (
        df.groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("n_accounts"), F.count_if(F.col("churn")).alias("n_churned"))
        .withColumn("churn_rate", F.col("n_churned") / F.col("n_accounts"))
    )


STATE_CHURN_RATES_SQL = """
SELECT upper(trim(state)) AS state_code, CAST(count(*) AS BIGINT) AS n_accounts,
       CAST(count(*) FILTER (WHERE churn) AS BIGINT) AS n_churned,
       count(*) FILTER (WHERE churn) / count(*) AS churn_rate
FROM churn_train GROUP BY 1
"""


def top_service_callers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` training accounts with the most service calls, shortest tenure first among equals."""
    df = load(spark, data_dir, "train").select("account_id", "customer_service_calls", "account_length", "churn")
    order = [
        F.col("customer_service_calls").desc_nulls_last(),
        F.col("account_length").asc_nulls_last(),
        F.col("account_id").asc(),
    ]
    return relational.top_k(df, order, k)


TOP_SERVICE_CALLERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_service_calls DESC NULLS LAST, account_length ASC NULLS LAST, account_id) AS INTEGER) AS rank,
       account_id, customer_service_calls, account_length, churn
FROM churn_train
ORDER BY customer_service_calls DESC NULLS LAST, account_length ASC NULLS LAST, account_id LIMIT 20
"""


# ---------------------------------------------------------------- rules and scores


def rule_auc_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, AUC of hard predictions and accuracy of a fixed rule on the held-out file.

    The rule flags churn at four or more service calls or with an international plan.
    """
    df = load(spark, data_dir, "test")
    rule = (F.coalesce(F.col("customer_service_calls") >= 4, F.lit(False))) | (
        F.coalesce(F.lower(strip("international_plan")) == "yes", F.lit(False))
    )
    scored = df.select(F.col("churn").cast("int").alias("label"), rule.cast("int").alias("prediction"))
    return metrics.confusion_auc(scored)


RULE_AUC_FROM_LABELS_SQL = """
WITH s AS (SELECT CAST(churn AS INTEGER) AS y,
  CASE WHEN coalesce(customer_service_calls >= 4, false) OR coalesce(lower(trim(international_plan)) = 'yes', false) THEN 1 ELSE 0 END AS p
  FROM churn_test),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn,
             count(*) FILTER (WHERE y = 0 AND p = 1) AS fp, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn FROM s)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fn AS BIGINT) AS fn, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn,
  (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END) / 2 AS auc,
  CASE WHEN tp + fn + fp + tn > 0 THEN (tp + tn) / (tp + fn + fp + tn) END AS accuracy
FROM c
"""


def service_calls_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the service-call count as a churn score on the held-out file (ties count one half)."""
    df = (
        load(spark, data_dir, "test")
        .where(F.col("customer_service_calls").isNotNull())
        .select(F.col("customer_service_calls").cast("double").alias("score"), F.col("churn").cast("double").alias("label"))
    )
    p, q = metrics.class_counts(df)
    auc = metrics.score_auc(df, "score") if p and q else None
    row = models.one_row(spark, {"n_positive": p, "n_negative": q, "auc": auc},
                         "n_positive bigint, n_negative bigint, auc double")
    return row.withColumn("auc", round_significant("auc"))


SERVICE_CALLS_AUC_SQL = f"""
WITH g AS (SELECT customer_service_calls AS s, count(*) FILTER (WHERE churn) AS p, count(*) FILTER (WHERE NOT churn) AS q
           FROM churn_test WHERE customer_service_calls IS NOT NULL GROUP BY 1),
r AS (SELECT p, q, sum(q) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM g),
t AS (SELECT sum(p) AS pp, sum(q) AS qq, sum(p * (c - q / 2.0)) AS num FROM r)
SELECT CAST(coalesce(pp, 0) AS BIGINT) AS n_positive, CAST(coalesce(qq, 0) AS BIGINT) AS n_negative,
       {round_significant_sql('CASE WHEN pp > 0 AND qq > 0 THEN num / (pp * qq) END')} AS auc FROM t
"""


# ---------------------------------------------------------------- models


def _fold_rows(train: DataFrame) -> DataFrame:
    return train.withColumn("fold", md5_bucket(FOLD_SEED, "account_id", buckets=3))


def _untuned(spark: SparkSession, data_dir: str):
    test = model_rows(load(spark, data_dir, "test"))
    with models.training_set(model_rows(load(spark, data_dir, "train"))) as train:
        model = tree_pipeline(5)[0].fit(train)
    return test, model


def test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out account with no NULL feature, scored by a depth-5 tree fitted on the training file."""
    test, model = _untuned(spark, data_dir)
    return model.transform(test).select(
        "account_id", "label", "prediction", vector_to_array("probability")[1].alias("probability")
    )


def calibration(scores: DataFrame, bands: int = 10) -> DataFrame:
    """Bands of equal width of ``scores(label, probability)`` with their mean probability and observed rate.

    A probability on a border belongs to the upper band, 1 to the last. Bands without rows are left out.
    """
    borders = F.array(*(F.lit(b / bands) for b in range(1, bands)))
    band = F.size(F.filter(borders, lambda low: low <= F.col("probability")))
    return scores.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(F.col("label") == 1).alias("n_churned"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the default tree's churn probabilities can be taken at their word, on the held-out file."""
    return calibration(test_scores(spark, data_dir))


def untuned_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, node count, AUC of hard labels and AUC of probabilities of the default tree."""
    test, model = _untuned(spark, data_dir)
    scored = model.transform(test).withColumn("p1", vector_to_array("probability")[1]).persist()
    try:
        auc_labels = metrics.confusion_auc(scored).first()["auc"]
        auc_prob = metrics.score_auc(scored, "p1")
    finally:
        scored.unpersist()
    depth, nodes = models.tree_facts(model.stages[-1])
    return models.one_row(
        spark,
        {"tree_depth": depth, "num_nodes": nodes, "auc_labels": auc_labels, "auc_probability": auc_prob},
        "tree_depth int, num_nodes int, auc_labels double, auc_probability double",
    )


def _depth_search(train: DataFrame, depths=range(2, 8)):
    pipeline, tree = tree_pipeline()
    grid = models.unique_grid(tree, {"maxDepth": list(depths)})
    evaluator = metrics.HardLabelAUC("label", "prediction")
    return models.cross_validate(pipeline, grid, evaluator, train, "fold", num_folds=3, parallelism=min(len(grid), 4))


def depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold AUC of hard predictions for tree depths 2 to 7; the best is flagged (ties to the smaller depth)."""
    with models.training_set(_fold_rows(model_rows(load(spark, data_dir, "train")))) as train:
        result = _depth_search(train)
    rows = [
        (int(p["maxDepth"]), m, i == result.best_index)
        for i, (p, m) in enumerate(zip(result.params, result.mean_metrics))
    ]
    return spark.createDataFrame(rows, "max_depth int, mean_auc double, is_best boolean")


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both files, fit the default tree, tune its depth by 3-fold CV, report held-out AUC before and after."""
    test = model_rows(load(spark, data_dir, "test")).persist()
    try:
        with models.training_set(_fold_rows(model_rows(load(spark, data_dir, "train")))) as train:
            untuned = tree_pipeline(5)[0].fit(train)
            result = _depth_search(train)
            n_train = train.count()
        tuned = result.model
        auc_untuned = metrics.confusion_auc(untuned.transform(test)).first()["auc"]
        auc_tuned = metrics.confusion_auc(tuned.transform(test)).first()["auc"]
        n_test = test.count()
    finally:
        test.unpersist()
    depth, nodes = models.tree_facts(tuned.stages[-1])
    return models.one_row(
        spark,
        {
            "n_train": n_train, "n_test": n_test, "auc_untuned": auc_untuned, "auc_tuned": auc_tuned,
            "best_depth": int(result.params[result.best_index]["maxDepth"]), "tree_depth": depth, "num_nodes": nodes,
        },
        "n_train bigint, n_test bigint, auc_untuned double, auc_tuned double, best_depth int, tree_depth int, num_nodes int",
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which account facts drive the default tree: each feature's importance (they sum to 1), ranked.

    Importance is the tree's total Gini gain from splits on the feature, weighted by the rows
    reaching each split and normalised. Columns: rank, feature, importance.
    """
    _, model = _untuned(spark, data_dir)
    weights = model.stages[-1].featureImportances.toArray()
    ranked = sorted(zip(FEATURES, (float(w) for w in weights)), key=lambda fw: (-fw[1], fw[0]))
    return spark.createDataFrame(
        [(i + 1, f, w) for i, (f, w) in enumerate(ranked)], "rank int, feature string, importance double"
    )
