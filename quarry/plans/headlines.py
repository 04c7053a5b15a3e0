"""Jobs over daily news headlines: text cleaning, bigrams, vocabulary, a tuned forest, quotes.

Text work is column expressions (``concat_ws``, ``translate``, ``split``, ``filter``) plus
MLlib's ``StopWordsRemover`` and ``NGram`` transformers, all on the JVM. The vocabulary is
counted in one partial aggregation and capped at 1,000 terms, the only text that reaches
the driver. The vocabulary and the forest are fitted on training dates only.

A feed has at most one distinct row per date and a repeat is a copy of the whole row, so
exact repeats are removed on the few columns that a job needs, by hashing instead of sorting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_bucket
from quarry.functions.text import ASCII_PUNCTUATION, concat_with_fill, words
from quarry.operators import approx, features, metrics, models
from quarry.sources import tables
from quarry.sources.tables import HEADLINE_COLUMNS

CUTOFF = dt.date(2015, 1, 1)
KEY = ["feed_id", "news_date"]
VOCAB_SIZE = 1000
FOLD_SEED = "7"
FOREST_GRID = {"numTrees": [2, 5], "maxDepth": [2, 5]}


def raw_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "daily_headlines", declared=True)


def distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and label of each distinct row."""
    return raw_headlines(spark, data_dir).select(*KEY, "label").distinct()


def add_all_news(df: DataFrame) -> DataFrame:
    return df.withColumn("all_news", concat_with_fill(HEADLINE_COLUMNS, " ", " "))


def add_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", words(F.col("all_news")))


def add_bigrams(df: DataFrame) -> DataFrame:
    """Stop words removed ignoring case (standard English list), then adjacent pairs joined by a space."""
    remover = StopWordsRemover(inputCol="words", outputCol="_kept", caseSensitive=False, locale="en_US")
    ngram = NGram(n=2, inputCol="_kept", outputCol="bigrams")
    return ngram.transform(remover.transform(df)).drop("_kept")


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row's 25 headlines joined with single spaces, a NULL headline read as one space."""
    return add_all_news(raw_headlines(spark, data_dir)).select(*KEY, "label", "all_news").distinct()


# DuckDB expressions for the joined text and its words, shared by the SQL statements.
ALL_NEWS_SQL = "concat_ws(' ', " + ", ".join(f"coalesce(top{i}, ' ')" for i in range(1, 26)) + ")"
_PUNCT_SQL = ASCII_PUNCTUATION.replace("'", "''")
WORDS_SQL = (
    "list_filter(string_split(translate(TEXT, '" + _PUNCT_SQL + "', '" + " " * len(ASCII_PUNCTUATION) + "'), ' '), "
    "lambda w: length(w) >= 2)"
)
CONCAT_TEXT_SQL = f"SELECT DISTINCT feed_id, news_date, label, {ALL_NEWS_SQL} AS all_news FROM daily_headlines"


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each distinct row: ASCII punctuation to spaces, split on spaces, 2+ characters."""
    return add_words(concat_text(spark, data_dir)).select(*KEY, "label", "words")


TOKENS_SQL = (
    f"WITH t AS ({CONCAT_TEXT_SQL})\n"
    f"SELECT feed_id, news_date, label, {WORDS_SQL.replace('TEXT', 'all_news')} AS words FROM t"
)


def tokens_python_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same words as :func:`tokens`, computed by vectorised Python UDFs instead of native expressions.

    Kept for plugging in custom text logic; Arrow batches carry the text to Python and back.
    """
    from quarry.operators.udfs import strip_punctuation_udf, tokenize_udf

    rows = concat_text(spark, data_dir)
    return rows.select(*KEY, "label", tokenize_udf(strip_punctuation_udf("all_news")).alias("words"))


def stopword_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent pairs of each distinct row's words after removing English stop words."""
    return add_bigrams(tokens(spark, data_dir)).select(*KEY, "label", "bigrams")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the distinct rows (case-sensitive)."""
    w = tokens(spark, data_dir).select(F.explode("words").alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n_occurrences"))


WORD_COUNTS_SQL = f"""
WITH t AS ({TOKENS_SQL}), w AS (SELECT unnest(words) AS word FROM t)
SELECT word, CAST(count(*) AS BIGINT) AS n_occurrences FROM w GROUP BY word
"""


def direction_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, how often the index rose on days with it, to explain the direction model.

    A distinct row counts once for each of its words; English stop words are left out. ``lift``
    compares ``up_share`` with the share of all rows, and is null if the index never rose.
    """
    up = F.col("label") == 1
    remover = StopWordsRemover(inputCol="words", outputCol="kept", caseSensitive=False, locale="en_US")
    word_rows = remover.transform(tokens(spark, data_dir)).select("label", F.explode(F.array_distinct("kept")).alias("word"))
    rose = tokens(spark, data_dir).agg(F.avg(up.cast("double"))).first()[0]
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(up).alias("n_up")).withColumns({
        "up_share": F.col("n_up") / F.col("n_rows"),
        "lift": F.try_divide(F.col("n_up") / F.col("n_rows"), F.lit(rose).cast("double")),
    })


def date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training (before 2015-01-01) and test periods: rows, dates, first and last date, label-one rows."""
    df = distinct_headlines(spark, data_dir).withColumn(
        "split", F.when(F.col("news_date") < F.lit(CUTOFF), "train").otherwise("test")
    )
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("news_date").alias("n_dates"),
        F.min("news_date").alias("first_date"),
        F.max("news_date").alias("last_date"),
        F.count_if(F.col("label") == 1).alias("n_label_one"),
    )


DATE_SPLIT_SQL = """
SELECT CASE WHEN news_date < DATE '2015-01-01' THEN 'train' ELSE 'test' END AS split,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT news_date) AS BIGINT) AS n_dates,
       min(news_date) AS first_date, max(news_date) AS last_date,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_label_one
FROM (SELECT DISTINCT * FROM daily_headlines) GROUP BY 1
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values numbered by falling row count, ties in string order ('10' before '2')."""
    df = raw_headlines(spark, data_dir).select(F.col("label").cast("string").alias("label_text"))
    indexer = features.label_indexer("label_text", "label_index").fit(df)
    order = spark.createDataFrame(list(enumerate(indexer.labels)), "label_index int, label_text string")
    counts = df.groupBy("label_text").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(F.broadcast(order), "label_text").select(
        "label_text", "n_rows", F.col("label_index").cast("double").alias("label_index")
    )


LABEL_INDEX_SQL = """
SELECT label_text, CAST(n AS BIGINT) AS n_rows,
       CAST(row_number() OVER (ORDER BY n DESC, label_text) - 1 AS DOUBLE) AS label_index
FROM (SELECT CAST(label AS VARCHAR) AS label_text, count(*) AS n FROM daily_headlines GROUP BY 1)
"""


def with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct headline row with the index quote of its trading day (inner join)."""
    quotes = tables.read_table(spark, data_dir, "index_quotes").select(
        F.col("quote_date").alias("news_date"), "open", "close", "volume"
    )
    rows = distinct_headlines(spark, data_dir)
    return rows.join(quotes, "news_date").select(*KEY, "label", "open", "close", "volume")


WITH_QUOTES_SQL = """
SELECT h.feed_id, h.news_date, h.label, q.open, q.close, q.volume
FROM (SELECT DISTINCT feed_id, news_date, label FROM daily_headlines) h JOIN index_quotes q ON h.news_date = q.quote_date
"""


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per headline date: rows, label-one rows, the index direction that day and whether they agree.

    Direction compares a quote's adjusted close with the previous quote date's. The quotes
    table has one row per trading day, so the ordered window over it is small and bounded.
    """
    quotes = tables.read_table(spark, data_dir, "index_quotes")
    prev = F.lag("adj_close").over(Window.orderBy("quote_date"))
    direction = quotes.select(
        F.col("quote_date").alias("news_date"),
        F.when(prev.isNotNull(), F.when(F.col("adj_close") >= prev, 1).otherwise(0)).alias("direction"),
    )
    per_date = raw_headlines(spark, data_dir).groupBy("news_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_label_one"),
        F.min("label").alias("_lo"),
        F.max("label").alias("_hi"),
    )
    joined = per_date.join(direction, "news_date", "left")
    d = F.col("direction")
    consistent = F.when(d.isNull(), F.lit(None)).otherwise((F.col("_lo") == d) & (F.col("_hi") == d))
    return joined.select("news_date", "n_rows", "n_label_one", d.cast("int").alias("direction"), consistent.alias("consistent"))


LABEL_AUDIT_SQL = """
WITH d AS (SELECT quote_date, CASE WHEN lag(adj_close) OVER (ORDER BY quote_date) IS NULL THEN NULL
                                   WHEN adj_close >= lag(adj_close) OVER (ORDER BY quote_date) THEN 1 ELSE 0 END AS direction
           FROM index_quotes),
h AS (SELECT news_date, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_label_one,
             min(label) AS lo, max(label) AS hi FROM daily_headlines GROUP BY news_date)
SELECT h.news_date, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_label_one AS BIGINT) AS n_label_one,
       CAST(direction AS INTEGER) AS direction,
       CASE WHEN direction IS NULL THEN NULL ELSE lo = direction AND hi = direction END AS consistent
FROM h LEFT JOIN d ON h.news_date = d.quote_date
"""


def heavy_bigrams_approx(spark: SparkSession, data_dir: str, share: float = 0.002) -> DataFrame:
    """Bigrams holding at least ``share`` of all bigram occurrences (repeats included), estimated by a sketch."""
    b = add_bigrams(add_words(add_all_news(raw_headlines(spark, data_dir)))).select(F.explode("bigrams").alias("bigram"))
    return approx.heavy_hitters(b, "bigram", share).withColumnRenamed("item", "bigram")


# ---------------------------------------------------------------- vocabulary and forest


def training_and_test_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = stopword_bigrams(spark, data_dir)
    before = F.col("news_date") < F.lit(CUTOFF)
    return rows.where(before), rows.where(~before)


def vocabulary(train: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` most frequent training bigrams: rank (0-based feature index), term, occurrences, rows."""
    return features.top_vocabulary(features.term_counts(train, "bigrams"), size)


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 most frequent bigrams of the training period, with occurrence and row counts."""
    train, _ = training_and_test_rows(spark, data_dir)
    return vocabulary(train).select("rank", F.col("term").alias("bigram"), "n_occurrences", "n_rows")


def _featurize(spark: SparkSession, data_dir: str):
    train, test = training_and_test_rows(spark, data_dir)
    vocab = vocabulary(train)
    vectorizer = features.vocabulary_model(vocab, "bigrams", "features")
    cols = [*KEY, F.col("label").cast("double").alias("label"), "features"]
    fold = md5_bucket(FOLD_SEED, "feed_id", "news_date", buckets=3).alias("fold")
    train_rows = vectorizer.transform(train).select(*cols, fold)
    return train_rows, vectorizer.transform(test).select(*cols), len(vectorizer.vocabulary)


def _forest_search(train: DataFrame):
    forest = models.random_forest(max_bins=200)
    grid = models.unique_grid(forest, FOREST_GRID)
    evaluator = metrics.ScoreAUC("probability", "label")
    return models.cross_validate(forest, grid, evaluator, train, "fold", num_folds=3, parallelism=min(len(grid), 4))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold AUC of predicted probability for each forest size and depth; best flagged."""
    train, _, _ = _featurize(spark, data_dir)
    with models.training_set(train) as rows:
        result = _forest_search(rows)
    report = [
        (int(p["numTrees"]), int(p["maxDepth"]), m, i == result.best_index)
        for i, (p, m) in enumerate(zip(result.params, result.mean_metrics))
    ]
    return spark.createDataFrame(report, "num_trees int, max_depth int, mean_auc double, is_best boolean")


def _scored_test(spark: SparkSession, data_dir: str):
    train, test, vocab_size = _featurize(spark, data_dir)
    with models.training_set(train) as rows:
        result = _forest_search(rows)
        n_train = rows.count()
    p1 = vector_to_array("probability")[1]
    scored = result.model.transform(test).select(
        *KEY, F.col("label").cast("int").alias("label"), p1.alias("probability"),
        F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )
    return scored, result, n_train, vocab_size


def test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of an up day for every distinct test-period row, from the tuned forest."""
    scored, _, _, _ = _scored_test(spark, data_dir)
    return scored


def direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines to bigram counts to a tuned random forest; held-out AUC of the up-day probability."""
    scored, result, n_train, vocab_size = _scored_test(spark, data_dir)
    scored = scored.withColumn("label", F.col("label").cast("double")).persist()
    try:
        n_test = scored.count()
        auc = metrics.score_auc(scored, "probability")
    finally:
        scored.unpersist()
    best = result.params[result.best_index]
    return models.one_row(
        spark,
        {"n_train": n_train, "n_test": n_test, "vocab_size": vocab_size, "best_num_trees": int(best["numTrees"]),
         "best_max_depth": int(best["maxDepth"]), "test_auc": auc},
        "n_train bigint, n_test bigint, vocab_size int, best_num_trees int, best_max_depth int, test_auc double",
    )
