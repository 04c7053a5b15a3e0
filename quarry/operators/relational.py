"""Relational operators: top-k reports, ranks, distinct values, predicate counts, lookups.

Top-k is written as ``orderBy(...).limit(k)`` so Catalyst plans ``TakeOrderedAndProject``:
each task keeps only its k best rows and one final task merges them, with no full sort.
Counts per key use ``groupBy().agg()``, which aggregates partially on the map side, so a
key holding a third of all rows still shuffles one partial count per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.util import as_col


def add_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Number rows 1.. (or ``start``..) in ``order``.

    Only for inputs already cut to a bounded size (a top-k result or a small aggregate):
    a window without a partition key runs in one task.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (ties broken by the caller's keys), with a 1-based rank."""
    best = df.orderBy(*order).limit(k)
    if rank_name is None:
        return best
    ranked = add_rank(best, order, rank_name)
    return ranked.select(rank_name, *[c for c in df.columns])


def top_counts(
    df: DataFrame,
    key: str,
    k: int,
    count_name: str = "n",
    counted: str | None = None,
    nulls_last: bool = True,
) -> DataFrame:
    """Top-k keys by row count: count per ``key``, order by count descending then key ascending.

    ``counted`` names a column to count instead of rows (its NULLs are not counted).
    """
    measure = F.count(F.lit(1)) if counted is None else F.count(counted)
    grouped = df.groupBy(key).agg(measure.alias(count_name))
    key_order = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc_nulls_first()
    return top_k(grouped, [F.col(count_name).desc(), key_order], k).select("rank", key, count_name)


def top_counts_per_group(
    df: DataFrame, group: str, key: str, k: int, count_name: str = "n"
) -> DataFrame:
    """For every ``group``, the ``k`` keys with the most rows, ties by key.

    The count is a partial/final aggregate; the window then ranks the per-key counts inside
    each group, so a group holds one row per distinct key rather than one per input row.
    """
    counts = df.groupBy(group, key).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(group).orderBy(F.col(count_name).desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", key, count_name)
    )


def distinct_values(df: DataFrame, column: str, k: int, nulls_first: bool = True) -> DataFrame:
    """The first ``k`` distinct values of ``column`` in ascending order, with a 1-based rank."""
    order = F.col(column).asc_nulls_first() if nulls_first else F.col(column).asc_nulls_last()
    vals = df.select(column).distinct()
    return top_k(vals, [order], k)


def count_matching(df: DataFrame, predicates: dict[str, Column], total: str | None = "n_rows") -> DataFrame:
    """One row counting, in a single scan, the rows that meet each named predicate."""
    aggs = []
    if total:
        aggs.append(F.count(F.lit(1)).alias(total))
    aggs += [F.count_if(p).alias(name) for name, p in predicates.items()]
    return df.agg(*aggs)


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A small literal table, as ``VALUES`` would give; the size is whatever the caller lists."""
    return spark.createDataFrame(list(rows), schema)


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, null_safe: bool = False) -> DataFrame:
    """Inner equi-join to a literal lookup table.

    The lookup is a fixed list written in code, so its size is known; it is broadcast and
    the large side is never shuffled.
    """
    cond = as_col(df[left_key]).eqNullSafe(lookup[right_key]) if null_safe else df[left_key] == lookup[right_key]
    return df.join(F.broadcast(lookup), cond, "inner")
