"""Approximate aggregates built on mergeable sketches.

Each sketch is built per task and merged in the final aggregate, so the shuffle carries one
small sketch per task and group instead of the raw values. That is what makes distinct
counts and heavy hitters affordable over very large tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_group_with_total(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                                 out_name: str = "approx_distinct") -> DataFrame:
    """Rows and HyperLogLog distinct ``value`` estimate per non-NULL ``group``, plus one total row.

    The total row has ``group`` NULL and covers every row, including those whose group is
    NULL. Both levels come from one ``rollup`` aggregation. Columns: group, n_rows,
    ``out_name`` (double).
    """
    out = (
        df.rollup(group)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct(value, rsd).cast("double").alias("approx_distinct"),
            F.grouping(group).alias("_total"),
        )
        .where((F.col("_total") == 1) | F.col(group).isNotNull())
    )
    return out.select(group, "n_rows", F.col("approx_distinct").alias(out_name))


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values holding about ``share`` or more of the non-NULL rows, with estimated counts.

    A frequent-items sketch (``approx_top_k``) tracks enough counters for the share: its count
    error, about 3.5 / counters of N, stays below a quarter of ``share``. Values are reported when the
    estimate reaches 0.75 * share * N: every value at or above ``share`` is included and none
    below half of it. At most ``1 / (0.75 * share)`` values can pass, which bounds the result.
    Columns: item, est_count (double).
    """
    n_expr = F.count(F.col(column))
    k = int(math.ceil(1.0 / (0.75 * share))) + 1
    counters = max(16384, 2 ** math.ceil(math.log2(14 / share)))
    sketch = df.agg(
        n_expr.alias("n"),
        F.expr(f"approx_top_k({_q(column)}, {k}, {counters})").alias("top"),
    )
    return (
        sketch.select("n", F.inline("top"))
        .where(F.col("count") >= F.lit(0.75 * share) * F.col("n"))
        .select(F.col("item"), F.col("count").cast("double").alias("est_count"))
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
