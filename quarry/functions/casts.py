"""Lenient casts: text that does not read as the target type becomes NULL, never an error.

Spark 4 runs in ANSI mode, where ``cast`` raises on bad text. These helpers use
``try_cast`` so a single malformed value cannot fail a job over a very large table, and they
stay plain Catalyst expressions (whole-stage code generation, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.util import as_col

# A decimal number with optional sign, fraction and exponent, allowing surrounding white space
# and control characters (a trailing carriage return, for instance).
DECIMAL_TEXT = r"^[\s\p{Cntrl}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\p{Cntrl}]*$"

# Spellings read as true and as false by the flag cast, compared after trimming and
# upper-casing: Y, YES, T, TRUE, 1 and N, NO, F, FALSE, 0.
TRUE_WORDS = ("Y", "YES", "T", "TRUE", "1")
FALSE_WORDS = ("N", "NO", "F", "FALSE", "0")


def lenient_integral(c, type_name: str = "bigint") -> Column:
    """Text read as a decimal number and truncated toward zero ('12.7' -> 12, '-12.7' -> -12).

    The value goes through ``decimal(38,18)`` so that fractions are accepted and then cut; digits
    beyond the 18th are cut before, because the cast would round them up, unless an exponent moves them. Values that do not fit
    the integer type and digits other than 0 to 9 give NULL.
    """
    col = as_col(c).cast("string")
    cut = F.regexp_replace(col, r"(\.[0-9]{18})[0-9]+(?![0-9]*[eE])", "$1")
    return F.when(col.rlike(DECIMAL_TEXT), cut.try_cast("decimal(38,18)").try_cast(type_name))


def lenient_double(c) -> Column:
    """Text read as a decimal number (exponent allowed); anything else, or a number too large, gives NULL."""
    return _finite(as_col(c), "double")


def lenient_float(c) -> Column:
    """Text read as a decimal number and rounded to the nearest 32-bit float; too large or no number gives NULL."""
    return _finite(as_col(c), "float")


def _finite(col: Column, type_name: str) -> Column:
    value = col.try_cast(type_name)
    return F.when(col.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def lenient_flag(c) -> Column:
    """Yes/no text as a boolean, ignoring case and surrounding white space; anything else is NULL.

    Spark's boolean cast accepts exactly the spellings in ``TRUE_WORDS`` and ``FALSE_WORDS``
    after trimming, case-insensitively, and ``try_cast`` turns the rest into NULL.
    """
    return as_col(c).try_cast("boolean")


def flag_to_double(c) -> Column:
    """A boolean or yes/no text column encoded as 1.0 / 0.0, NULL when it is neither."""
    return lenient_flag(c).cast("double")
