"""Streaming job over headline rows: per-month rows, headlines and words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import concat_with_fill, words
from quarry.plans.headlines import ALL_NEWS_SQL, WORDS_SQL
from quarry.sources import tables
from quarry.sources.tables import HEADLINE_COLUMNS
from quarry.streaming.runner import StreamLocations, run_complete_aggregate


def monthly_tokens(spark: SparkSession, data_dir: str, where: StreamLocations | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-month counts of rows, non-NULL headlines and words; every delivered row counts."""
    where = where or StreamLocations.fresh(spark, "headlines_monthly_tokens")
    rows = tables.stream_table(spark, data_dir, "daily_headlines", max_files_per_trigger)
    present = sum((F.col(c).isNotNull().cast("int") for c in HEADLINE_COLUMNS), F.lit(0))
    n_words = F.size(words(concat_with_fill(HEADLINE_COLUMNS, " ", " ")))
    agg = rows.groupBy(F.trunc("news_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(present).cast("bigint").alias("n_headlines"),
        F.sum(n_words).cast("bigint").alias("n_words"),
    )
    return run_complete_aggregate(spark, agg, where, "headlines_monthly_tokens").select(
        "month", "n_rows", "n_headlines", "n_words"
    )


MONTHLY_TOKENS_SQL = (
    "SELECT CAST(date_trunc('month', news_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(sum(" + " + ".join(f"CAST(top{i} IS NOT NULL AS INTEGER)" for i in range(1, 26)) + ") AS BIGINT) AS n_headlines, "
    f"CAST(sum(len({WORDS_SQL.replace('TEXT', ALL_NEWS_SQL)})) AS BIGINT) AS n_words "
    "FROM daily_headlines GROUP BY 1"
)
