"""Numeric presentation of computed figures.

Floating aggregates (means, deviations, correlations, sums of doubles) depend in their last
bits on the order in which rows were added, which differs between runs, partitionings and
engines. Reports round such figures to a fixed number of significant digits, far below any
meaningful precision but enough that the same figure prints the same everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.util import as_col

REPORT_DIGITS = 12


def round_significant(c, digits: int = REPORT_DIGITS) -> Column:
    """``c`` rounded half-even to ``digits`` significant digits.

    Only exact powers of ten are used (multiplying by 10^s, or dividing by 10^-s when s is
    negative), so any engine doing the same IEEE steps gets the same double. NULL, NaN and
    magnitudes outside [1e-10, 1e22) pass unchanged.
    """
    x = as_col(c).cast("double")
    ax = F.abs(x)
    s = F.lit(float(digits - 1)) - F.floor(F.log10(ax))
    up = F.rint(x * F.pow(F.lit(10.0), s)) / F.pow(F.lit(10.0), s)
    down = F.rint(x / F.pow(F.lit(10.0), -s)) * F.pow(F.lit(10.0), -s)
    untouched = x.isNull() | F.isnan(x) | (ax < F.lit(1e-10)) | (ax >= F.lit(1e22))
    return F.when(untouched, x).when(s >= 0, up).otherwise(down)


def round_significant_sql(expr: str, digits: int = REPORT_DIGITS) -> str:
    """The same rounding as a DuckDB expression over ``expr``."""
    s = f"({digits - 1} - floor(log10(abs({expr}))))"
    return (
        f"(CASE WHEN ({expr}) IS NULL OR isnan({expr}) OR abs({expr}) < 1e-10 OR abs({expr}) >= 1e22 THEN ({expr}) "
        f"WHEN {s} >= 0 THEN round_even(({expr}) * pow(10.0, {s}), 0) / pow(10.0, {s}) "
        f"ELSE round_even(({expr}) / pow(10.0, -{s}), 0) * pow(10.0, -{s}) END)"
    )


def round_places(c, places: int = 10) -> Column:
    """``c`` rounded half-even to ``places`` decimal places (for figures on a fixed scale, such as r in [-1, 1])."""
    x = as_col(c).cast("double")
    scale = F.lit(10.0**places)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.rint(x * scale) / scale)


def round_places_sql(expr: str, places: int = 10) -> str:
    """The same rounding as a DuckDB expression over ``expr``."""
    scale = repr(10.0**places)
    return f"(CASE WHEN ({expr}) IS NULL OR isnan({expr}) THEN ({expr}) ELSE round_even(({expr}) * {scale}, 0) / {scale} END)"


def decimal_text(c) -> Column:
    """A number as plain decimal text: 0.00012 and 12345678.5, where a cast gives 1.2E-4 and 1.23456785E7."""
    text = as_col(c).cast("string")
    power = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.regexp_replace(F.translate(F.substring_index(text, "E", 1), "-.", ""), "(?<=.)0+$", "")
    long = F.rpad(digits, F.greatest(power + 2, F.length(digits)), "0")
    moved = F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)).otherwise(
        F.concat(F.substring(long, F.lit(1), power + 1), F.lit("."), F.substring(long, power + 2, F.length(long))))
    return F.when(text.contains("E"), F.concat(F.when(text.startswith("-"), "-").otherwise(""), moved)).otherwise(text)
