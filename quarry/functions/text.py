"""Text columns: joining, punctuation, tokens, keys for name matching.

All of these compile to JVM expressions. ``translate`` maps punctuation one character at a
time, which is cheaper than a regular expression over long texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.util import as_col

# The 32 ASCII punctuation characters: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = string.punctuation


def split_fields(c, delimiter: str = ",") -> Column:
    """Split on a literal delimiter, keeping empty fields; quotes have no special meaning."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.split(as_col(c), escaped, -1)


def concat_with_fill(columns, fill: str = " ", sep: str = " ") -> Column:
    """Join columns in order with ``sep``, reading a NULL value as ``fill``.

    Plain ``concat_ws`` skips NULLs, which changes the spacing; filling first keeps one
    separator between every pair of neighbours.
    """
    return F.concat_ws(sep, *[F.coalesce(as_col(c), F.lit(fill)) for c in columns])


def strip_punctuation(c) -> Column:
    """Turn each ASCII punctuation character into one space; case and non-ASCII text stay."""
    return F.translate(as_col(c), ASCII_PUNCTUATION, " " * len(ASCII_PUNCTUATION))


def tokenize(c, sep: str = " ", min_length: int = 2) -> Column:
    """Split on ``sep`` (a literal) and keep tokens of at least ``min_length`` characters, in order."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.filter(F.split(as_col(c), escaped, -1), lambda t: F.length(t) >= min_length)


def tokenize_whitespace(c, min_length: int = 2) -> Column:
    """Split on any run of white space and keep tokens of at least ``min_length`` characters."""
    return F.filter(F.split(as_col(c), r"\s+", -1), lambda t: F.length(t) >= min_length)


def words(c) -> Column:
    """Punctuation to spaces, then tokens of two or more characters split on the space character."""
    return tokenize(strip_punctuation(c))


def name_key(c) -> Column:
    """A matching key for names: upper case, white space runs collapsed and trimmed, one trailing dot dropped."""
    collapsed = F.trim(F.regexp_replace(F.upper(as_col(c)), r"\s+", " "))
    return F.regexp_replace(collapsed, r"\.$", "")


def strip(c) -> Column:
    """The text without ASCII white space around it."""
    return F.trim(as_col(c), F.lit(" \t\n\r\f\v"))


def last_part(c, sep: str = ",") -> Column:
    """The text after the last ``sep``, trimmed and upper-cased; NULL when there is no ``sep``."""
    col = as_col(c)
    return F.when(F.instr(col, sep) > 0, F.upper(strip(F.substring_index(col, sep, -1))))


def text_lines(c) -> Column:
    """The lines of a text, split on '\\n'; an empty piece after a final newline is not a line.

    A carriage return stays part of its line. NULL text gives NULL (no lines once exploded).
    """
    col = as_col(c)
    trimmed = F.when(col.endswith("\n"), F.substr(col, F.lit(1), F.length(col) - 1)).otherwise(col)
    return F.split(trimmed, "\n", -1)
