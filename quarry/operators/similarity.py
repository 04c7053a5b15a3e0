"""Similarity join of texts by the character runs that they share.

Comparing all pairs is out of the question for many texts, and so is comparing all that share any run:
some runs are in most of the texts. Every text's runs are therefore put into one common order, rare ones
first. Two texts that are alike enough must then share one of their first few runs, so only those are
joined on. Where a shared run stands in both texts bounds what they can still have in common, and so do
64 marks that each text has for its runs. That rules out nearly all unlike pairs inside the join, without
a look at their texts. What is left is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.util import as_col

#: How common runs are is counted in so many buckets. The order they give only decides how fast the join is.
RARITY_BUCKETS = 1 << 13


def character_runs(c, size: int = 3) -> Column:
    """The distinct runs of ``size`` consecutive characters, in order; none for a shorter text."""
    text = as_col(c)
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - (size - 1)), lambda i: F.substring(text, i, F.lit(size)))
    return F.when(F.length(text) >= size, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def run_marks(runs) -> Column:
    """64 marks as the bits of a number, set where a run's hash falls.

    A mark that only one of two texts has stands for at least one run that the other text lacks.
    """
    def mark(run: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(run), F.lit(64)))

    return F.aggregate(runs, F.lit(0).cast("bigint"), lambda marks, run: marks.bitwiseOR(mark(run)))


def rarity_bucket(run: Column) -> Column:
    return F.pmod(F.hash(run), F.lit(RARITY_BUCKETS))


def bucket_counts(rows: DataFrame, runs: str) -> DataFrame:
    """How many runs in the column ``runs`` of ``rows`` each bucket has."""
    # outer, or Spark would make the runs of all that ``rows`` groups, to leave out rows without any before it groups them
    return rows.select(F.explode_outer(runs).alias("run")).groupBy(rarity_bucket(F.col("run")).alias("bucket")).agg(F.count("run").alias("count"))


def rarest_first(rows: DataFrame, runs: str) -> Column:
    """The column ``runs`` of ``rows`` with the runs that few rows have in front; equal runs stand in the same order everywhere."""
    counts = [0] * RARITY_BUCKETS
    for row in bucket_counts(rows, runs).collect():
        counts[row["bucket"]] = row["count"]
    table = F.split(F.lit(",".join(map(str, counts))), ",").cast("array<long>")  # a constant once planned
    placed = F.sort_array(F.transform(runs, lambda run: F.struct(F.get(table, rarity_bucket(run)).alias("count"), run.alias("run"))))
    return placed["run"]


def similar_pairs(rows: DataFrame, column: str, threshold: float, size: int = 3) -> DataFrame:
    """All pairs of ``rows`` whose texts in ``column`` have a Jaccard similarity of at least ``threshold``.

    The similarity of two texts is the number of character runs that both have, divided by the number
    that at least one has. Texts must be distinct; null and shorter texts than a run are in no pair.
    Returns ``a`` and ``b``, the whole rows with the smaller text first, and ``similarity``.
    """
    # null and short texts have no runs and drop out below; a filter here would work out the texts of grouped rows twice
    texts = rows.select(F.struct("*").alias("row"), character_runs(column, size).alias("runs"))
    # never null, or Spark would check the runs of every input row for null before it groups them
    n = F.coalesce(F.size("runs"), F.lit(0))
    # alike texts share at least this part of their runs, so one of the runs before it
    first = F.slice(rarest_first(texts, "runs"), F.lit(1), n - F.ceil(n * threshold - 1e-9).cast("int") + 1)
    keyed = texts.withColumn("marks", run_marks("runs")).select("row", n.alias("n"), "marks", F.posexplode(first).alias("place", "run"))
    other = keyed.select(*(F.col(c).alias(f"other_{c}") for c in keyed.columns))
    text, other_text = F.col("row")[column], F.col("other_row")[column]
    total = F.col("n") + F.col("other_n")
    least = total * (threshold / (1 + threshold)) - 1e-9  # of the runs of both texts together, that both must have
    unshared = F.bit_count(F.col("marks").bitwiseXOR(F.col("other_marks")))  # at least
    in_common = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"), (total - unshared) / 2)  # at most
    common = F.size(F.array_intersect(character_runs(text, size), character_runs(other_text, size)))
    # nested, so that only possible pairs are compared run by run
    alike = F.when((text < other_text) & (in_common >= least), common >= least).otherwise(False)
    pairs = keyed.join(other, (F.col("run") == F.col("other_run")) & alike)
    pairs = pairs.select(F.col("row").alias("a"), F.col("other_row").alias("b"), total.alias("total"), common.alias("common")).distinct()
    return pairs.select("a", "b", (F.col("common") / (F.col("total") - F.col("common"))).alias("similarity"))
