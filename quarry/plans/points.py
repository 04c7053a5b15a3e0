"""Jobs over labelled LIBSVM points: parsing, splits, a banding rule, a perceptron and an indexed tree.

Splits use an MD5 bucket of the point id, so train and test never share a point and do not
change with partitioning. Label and category indexers are fitted over all points (listing
the values a column takes does not leak labels); models are fitted on training points only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_bucket
from quarry.operators import features, metrics, models
from quarry.sources import tables
from quarry.sources.libsvm import parse_libsvm

NUM_FEATURES = 4
SPLIT_SEED = "1234"
#: Labels are 0, 1 and 2, whichever of them the training rows hold.
CLASSES = 3
HIDDEN_LAYERS = [5, 4]


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(point_id, label, features array<double> of 4 values) for every line."""
    p = tables.read_table(spark, data_dir, "svm_points").select("point_id", parse_libsvm("line", NUM_FEATURES).alias("p"))
    return p.select("point_id", "p.label", "p.features")


def _num(x: str) -> str:
    return f"COALESCE(list_filter(pairs, lambda q: q[1] = {x})[-1][2], 0.0)"


PARSE_POINTS_SQL = f"""
WITH t AS (SELECT point_id, list_filter(regexp_split_to_array(line, '\\s+'), lambda t: t <> '') AS tok FROM svm_points),
p AS (SELECT point_id, TRY_CAST(tok[1] AS DOUBLE) AS label,
             list_transform(tok[2:], lambda s: [TRY_CAST(split_part(s, ':', 1) AS DOUBLE),
                                                TRY_CAST(split_part(s, ':', 2) AS DOUBLE)]) AS pairs FROM t)
SELECT point_id, label, [{_num('1')}, {_num('2')}, {_num('3')}, {_num('4')}] AS features FROM p
"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per label with the share of all points."""
    counts = parse_points(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n_points"))
    return counts.withColumn("share", F.col("n_points") / F.sum("n_points").over(Window.partitionBy()))


LABEL_COUNTS_SQL = f"""
WITH pts AS ({PARSE_POINTS_SQL})
SELECT label, CAST(count(*) AS BIGINT) AS n_points, count(*) / sum(count(*)) OVER () AS share FROM pts GROUP BY label
"""


def with_split(df: DataFrame, train_below: int) -> DataFrame:
    return df.withColumn("split", F.when(md5_bucket(SPLIT_SEED, "point_id") < train_below, "train").otherwise("test"))


def split_60_40(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per side of the 60/40 hash split and label."""
    return with_split(parse_points(spark, data_dir), 6000).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_points"))


SPLIT_60_40_SQL = f"""
WITH pts AS ({PARSE_POINTS_SQL})
SELECT CASE WHEN CAST(('0x' || substr(md5('1234:' || CAST(point_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 6000
            THEN 'train' ELSE 'test' END AS split, label, CAST(count(*) AS BIGINT) AS n_points
FROM pts GROUP BY 1, 2
"""


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a fixed banding rule on f0 + f1 (< -0.375 -> 0, < 0.375 -> 1, else 2) over all points."""
    p = parse_points(spark, data_dir)
    s = F.col("features")[0] + F.col("features")[1]
    pred = F.when(s < -0.375, 0.0).when(s < 0.375, 1.0).otherwise(2.0)
    m = metrics.accuracy(p.select("label", pred.alias("prediction")))
    return m.select(F.col("n").alias("n_points"), "n_correct", "accuracy", "test_error")


RULE_ACCURACY_SQL = f"""
WITH pts AS ({PARSE_POINTS_SQL}),
s AS (SELECT label, CASE WHEN features[1] + features[2] < -0.375 THEN 0.0
                         WHEN features[1] + features[2] < 0.375 THEN 1.0 ELSE 2.0 END AS prediction FROM pts)
SELECT CAST(count(*) AS BIGINT) AS n_points, CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS n_correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy,
       1 - count(*) FILTER (WHERE label = prediction) / count(*) AS test_error
FROM s
"""


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_points(spark, data_dir).withColumn("features", array_to_vector("features"))


def category_index(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Features with at most ``max_categories`` distinct values, and the category number of each value.

    ``VectorIndexer`` finds them with a bounded per-task summary (it stops tracking a
    feature's values once it has more than ``max_categories``); the counts per value are then
    one aggregate over the categorical positions only.
    """
    vecs = _vectors(spark, data_dir)
    if vecs.isEmpty():  # which the indexer refuses
        return spark.createDataFrame([], "feature_index int, value double, category int, n_points bigint")
    model = features.category_indexer("features", "indexed", max_categories).fit(vecs)
    mapping = [(int(pos), float(v), int(c)) for pos, m in model.categoryMaps.items() for v, c in m.items()]
    if not mapping:
        return spark.createDataFrame([], "feature_index int, value double, category int, n_points bigint")
    cats = spark.createDataFrame(mapping, "feature_index int, value double, category int")
    positions = sorted({m[0] for m in mapping})
    exploded = parse_points(spark, data_dir).select(
        F.posexplode(F.array(*[F.struct(F.lit(p).alias("i"), F.col("features")[p].alias("v")) for p in positions]))
    ).select(F.col("col.i").alias("feature_index"), F.col("col.v").alias("value"))
    counts = exploded.groupBy("feature_index", "value").agg(F.count(F.lit(1)).alias("n_points"))
    return counts.join(F.broadcast(cats), ["feature_index", "value"]).select("feature_index", "value", "category", "n_points")


CATEGORY_INDEX_SQL = f"""
WITH pts AS ({PARSE_POINTS_SQL}),
v AS (SELECT i - 1 AS feature_index, features[i] AS value FROM pts, range(1, 5) r(i)),
c AS (SELECT feature_index, value, count(*) AS n FROM v GROUP BY 1, 2),
k AS (SELECT feature_index FROM c GROUP BY 1 HAVING count(*) <= 4)
SELECT CAST(c.feature_index AS INTEGER) AS feature_index, value,
       CAST(CASE WHEN value = 0.0 THEN 0
            ELSE row_number() OVER (PARTITION BY c.feature_index, value = 0.0 ORDER BY value)
                 - CASE WHEN bool_or(value = 0.0) OVER (PARTITION BY c.feature_index) THEN 0 ELSE 1 END END AS INTEGER) AS category,
       CAST(n AS BIGINT) AS n_points
FROM c JOIN k ON c.feature_index = k.feature_index
"""


def _perceptron_split(spark: SparkSession, data_dir: str):
    vecs = with_split(_vectors(spark, data_dir), 6000)
    return vecs.where(F.col("split") == "train"), vecs.where(F.col("split") == "test")


def _fit_perceptron(train: DataFrame):
    layers = [NUM_FEATURES, *HIDDEN_LAYERS, CLASSES]
    return models.perceptron(layers, max_iter=100, block_size=128, seed=1234).fit(train)


def perceptron_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron (4, 5, 4, classes) on the 60/40 split; test accuracy and error."""
    train, test = _perceptron_split(spark, data_dir)
    with models.training_set(train) as rows:
        model = _fit_perceptron(rows)
        n_train = rows.count()
    m = metrics.accuracy(model.transform(test)).first()
    return models.one_row(
        spark,
        {"n_train": n_train, "n_test": m["n"], "accuracy": m["accuracy"], "test_error": m["test_error"]},
        "n_train bigint, n_test bigint, accuracy double, test_error double",
    )


def perceptron_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted class of every test point."""
    train, test = _perceptron_split(spark, data_dir)
    with models.training_set(train) as rows:
        model = _fit_perceptron(rows)
    probs = vector_to_array("probability")
    return model.transform(test).select(
        "point_id", "label", *[probs[i].alias(f"probability_{i}") for i in range(CLASSES)], "prediction"
    )


def indexed_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labels and low-cardinality features, fit a depth-5 tree on the 70/30 split, report test error and size."""
    vecs = with_split(_vectors(spark, data_dir), 7000).withColumn("label_text", F.col("label").cast("string"))
    label_idx = features.label_indexer("label_text", "indexed_label").fit(vecs)
    cat_idx = features.category_indexer("features", "indexed_features", 4).fit(vecs)
    tree = models.decision_tree(max_depth=5, max_bins=32, features="indexed_features", label="indexed_label")
    test = vecs.where(F.col("split") == "test")
    with models.training_set(vecs.where(F.col("split") == "train")) as train:
        model = Pipeline(stages=[label_idx, cat_idx, tree]).fit(train)
        n_train = train.count()
    m = metrics.accuracy(model.transform(test), label="indexed_label").first()
    depth, nodes = models.tree_facts(model.stages[-1])
    return models.one_row(
        spark,
        {"n_train": n_train, "n_test": m["n"], "test_error": m["test_error"], "tree_depth": depth, "num_nodes": nodes},
        "n_train bigint, n_test bigint, test_error double, tree_depth int, num_nodes int",
    )
