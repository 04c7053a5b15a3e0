"""Jobs that bring together different spellings of one employer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import name_key
from quarry.operators.similarity import similar_pairs
from quarry.plans.petitions import raw_petitions


def similar_names(spark: SparkSession, data_dir: str, threshold: float = 0.75) -> DataFrame:
    """Pairs of employer names that are spelled almost alike, such as LTD for LIMITED, so that rankings can merge them.

    Names are compared in upper case, with single spaces and without a dot at the end, by their runs of
    three characters. Every pair with at least ``threshold`` of all their runs in common is found.
    Columns: name_a, name_b (the smaller name first), similarity, n_petitions_a, n_petitions_b.
    """
    names = raw_petitions(spark, data_dir).where("employer_name IS NOT NULL").groupBy(name_key("employer_name").alias("name")).agg(
        F.count(F.lit(1)).alias("n_petitions"))
    return similar_pairs(names, "name", threshold).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "similarity",
        F.col("a.n_petitions").alias("n_petitions_a"), F.col("b.n_petitions").alias("n_petitions_b"))
