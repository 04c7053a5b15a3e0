"""Feature building: vectors, scaling, label and category indexing, vocabularies.

Every fitted stage is a ``pyspark.ml`` estimator, so it can sit in a ``Pipeline`` and be
fitted on training rows only. What reaches the driver is bounded: one standard deviation
per feature, at most a few values per categorical feature, a capped vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, StandardScaler, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import relational


def assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack numeric columns into one vector in the given order; a NULL is an error."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Vector of ``columns`` as a column expression (no fitting needed)."""
    return df.withColumn(output, array_to_vector(F.array(*[F.col(c).cast("double") for c in columns])))


def to_labeled(df: DataFrame, label: str, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., label, features): the label as double and the other columns as a dense vector."""
    return df.select(
        *keep,
        F.col(label).cast("double").alias("label"),
        array_to_vector(F.array(*[F.col(c).cast("double") for c in columns])).alias("features"),
    )


def scaler(input_col: str = "features", output_col: str = "scaled") -> StandardScaler:
    """Divide each feature by its sample standard deviation without centring (0 when it is 0)."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True)


def label_indexer(input_col: str, output_col: str) -> StringIndexer:
    """Number label values by falling frequency, ties in string order; unseen values raise."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc", handleInvalid="error")


def category_indexer(input_col: str, output_col: str, max_categories: int = 4) -> VectorIndexer:
    """Treat vector slots with at most ``max_categories`` values as categories (0.0 first, then ascending)."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories, handleInvalid="error")


def vector_column(c: str) -> Column:
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(c))


def term_counts(df: DataFrame, terms: str) -> DataFrame:
    """Per term: total occurrences over all rows' arrays and the number of rows containing it.

    A row gives each occurrence, and once more each distinct term as a mark of the row. Both are
    summed per term before the only shuffle, which so moves one row per term and task.
    """
    def entries(values: Column, occurrence: int) -> Column:
        return F.transform(values, lambda t: F.struct(
            t.alias("term"), F.lit(occurrence).alias("occurrence"), F.lit(1 - occurrence).alias("row")))

    each = df.select(F.explode(F.concat(entries(F.col(terms), 1), entries(F.array_distinct(terms), 0))).alias("e"))
    return each.groupBy("e.term").agg(F.sum("e.occurrence").alias("n_occurrences"), F.sum("e.row").alias("n_rows"))


def top_vocabulary(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent terms, ties in binary order, with a 0-based rank (the feature index)."""
    order = [F.col("n_occurrences").desc(), F.col("term").asc()]
    return relational.add_rank(counts.orderBy(*order).limit(size), order, "rank", start=0)


def vocabulary_model(vocab: DataFrame, input_col: str, output_col: str = "features") -> CountVectorizerModel:
    """A count vectorizer over a ranked vocabulary table (bounded by its size)."""
    terms = [r["term"] for r in vocab.orderBy("rank").collect()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)
