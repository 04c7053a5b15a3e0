"""Plugging user Python into a job: vectorised column UDFs and whole-batch row mapping.

The native expressions in ``quarry.functions`` are the fast path. These forms exist for
logic that has no built-in equivalent; they move data in Arrow batches (``pandas_udf``,
``mapInPandas``) rather than one pickled row at a time, and they pass NULL through.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PUNCT_TABLE = str.maketrans(string.punctuation, " " * len(string.punctuation))


def text_udf(fn: Callable[[str], str]) -> Callable[..., Column]:
    """Wrap a str -> str function as a vectorised string UDF; NULL stays NULL."""

    @F.pandas_udf(T.StringType())
    def apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else fn(v))

    return apply


def array_udf(fn: Callable[[str], list[str]]) -> Callable[..., Column]:
    """Wrap a str -> list[str] function as a vectorised array<string> UDF; NULL stays NULL."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else fn(v))

    return apply


def _strip(v: str) -> str:
    return v.translate(_PUNCT_TABLE)


def _split_words(v: str) -> list[str]:
    return [w for w in v.split(" ") if len(w) >= 2]


strip_punctuation_udf = text_udf(_strip)
tokenize_udf = array_udf(_split_words)


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows (as pandas), producing rows of ``schema``."""

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield fn(pdf)

    return df.mapInPandas(batches, schema)
