"""LIBSVM text: ``label index:value ...`` with 1-based indices and absent entries meaning 0.

Two entry points. :func:`scan_libsvm` reads LIBSVM files with Spark's own data source
(``numFeatures`` declared, so no sizing pass). :func:`parse_libsvm` parses a text column of
a table with column expressions, which keeps the table's other columns (a row key, for
example) next to the parsed point; files carry no key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.util import as_col


def scan_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """(label double, features vector) from LIBSVM files."""
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)


def _has_index(i: int):
    """A one-argument predicate on (i, v) entries; array functions read two arguments as (entry, position)."""
    return lambda p: p["i"] == i


def parse_libsvm(c, num_features: int) -> Column:
    """struct(label double, features array<double>) from one LIBSVM line.

    Tokens are separated by runs of white space; leading and trailing white space is ignored.
    Index i fills position i - 1; absent positions are 0.0 and indices beyond
    ``num_features`` are ignored. A repeated index (not valid LIBSVM, but text may hold
    anything) takes its last value instead of failing the job.
    """
    tokens = F.filter(F.split(as_col(c), r"\s+", -1), lambda t: t != "")
    pairs = F.transform(
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda t: F.struct(
            F.substring_index(t, ":", 1).try_cast("int").alias("i"),
            F.substring_index(t, ":", -1).try_cast("double").alias("v"),
        ),
    )
    values = [
        F.coalesce(F.try_element_at(F.filter(pairs, _has_index(i)), F.lit(-1))["v"], F.lit(0.0))
        for i in range(1, num_features + 1)
    ]
    return F.struct(F.get(tokens, 0).try_cast("double").alias("label"), F.array(*values).alias("features"))
