"""Repeatable hash buckets for sampling, splitting and fold assignment, and digests that stand for long values.

A row's bucket depends only on a seed and its key, so a sample or split is the same for any
partitioning, any run and any engine that has MD5. ``randomSplit`` does not have that
property: its result changes when the input is repartitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.util import as_col

BUCKETS = 10000


def md5_bucket(seed: str, *keys, buckets: int = BUCKETS) -> Column:
    """``int(md5(seed + ':' + key)[:8], 16) % buckets``.

    ``keys`` are rendered as text and joined with ':'; dates render as YYYY-MM-DD and
    integers in decimal.
    """
    parts = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(as_col(k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def sha256_digest(*columns) -> Column:
    """The SHA-256 digest of several values together, 32 bytes that are equal only if every value is.

    Each value goes in with its length in front, and null as a sign of its own, so neither a text that is
    split otherwise between the columns nor an empty one gives the same digest.
    """
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in (as_col(c).cast("string") for c in columns)]
    return F.unhex(F.sha2(F.concat(*parts), 256))
