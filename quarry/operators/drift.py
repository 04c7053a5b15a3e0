"""How far the values of a column differ between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that the distinct values of a number column are split into, so that no task sorts a whole column.
RANGES = 256


def value_counts(first: DataFrame, second: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """``(column_name, value, n_first, n_second)``: rows of each table with each value, as ``kind``."""
    entries = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns)))
    both = first.select(F.lit(True).alias("in_first"), entries).unionByName(second.select(F.lit(False).alias("in_first"), entries))
    return both.groupBy("column_name", "value").agg(F.count_if("in_first").alias("n_first"), F.count_if(~F.col("in_first")).alias("n_second"))


def with_totals(counts: DataFrame) -> DataFrame:
    """``counts`` with the totals of its column, and the two shares of each row."""
    totals = counts.groupBy("column_name").agg(F.sum("n_first").alias("all_first"), F.sum("n_second").alias("all_second"))
    return counts.join(F.broadcast(totals), "column_name")  # one row per column


def number_distances(first: DataFrame, second: DataFrame, columns: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """Per column: values that are not null in each table, and the largest difference between their running shares.

    The shares run over ranges of values: each range adds what all lower ranges hold.
    """
    counts = value_counts(first, second, columns, "double").where("value IS NOT NULL")
    cuts = counts.groupBy("column_name").agg(F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("cuts"))
    placed = with_totals(counts).join(F.broadcast(cuts), "column_name")
    placed = placed.withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")
    held = placed.groupBy("column_name", "range").agg(F.sum("n_first").alias("n_first"), F.sum("n_second").alias("n_second"))
    lower = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("column_name", "range", *(F.coalesce(F.sum(f"n_{t}").over(lower), F.lit(0)).alias(f"before_{t}") for t in ("first", "second")))
    upto = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.col(f"before_{t}") + F.sum(f"n_{t}").over(upto), F.col(f"all_{t}")) for t in ("first", "second")]
    # at most ``ranges`` rows per column
    compared = placed.join(F.broadcast(before), ["column_name", "range"]).withColumn("difference", F.abs(shares[0] - shares[1]))
    return compared.groupBy("column_name").agg(
        F.max("all_first").alias("n_first"), F.max("all_second").alias("n_second"), F.max("difference").alias("distance"))


def category_distances(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows in each table, and half the sum of the differences between the values' shares; null is a value."""
    counts = with_totals(value_counts(first, second, columns, "string"))
    difference = F.abs(F.try_divide("n_first", "all_first") - F.try_divide("n_second", "all_second"))
    return counts.groupBy("column_name").agg(
        F.max("all_first").alias("n_first"), F.max("all_second").alias("n_second"), (F.sum(difference) / 2).alias("distance"))


def column_distances(first: DataFrame, second: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """``(column_name, n_first, n_second, distance)`` for every named column.

    The distance is 0 for equal shares, 1 for values that never meet, and null if a table has no value to compare.
    """
    found = number_distances(first, second, numbers).unionByName(category_distances(first, second, categories))
    names = first.sparkSession.createDataFrame([(c,) for c in (*numbers, *categories)], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_first", "n_second")]
    return names.join(found, "column_name", "left").select("column_name", *counts, "distance")
