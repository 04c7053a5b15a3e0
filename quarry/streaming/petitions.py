"""Streaming jobs over petitions: running certified counts, weekly status windows, and the keyed upsert.

The petitions file arrives mostly in time order, with about 2% of rows up to a third of
the file late. The weekly windows therefore keep their state without a watermark: a late
row still lands in its window, and the state is one count per (week, status), which stays
small. The certified counts keep one count per (employer, year).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.petitions import CERTIFIED, filing_year
from quarry.sources import tables
from quarry.streaming.runner import StreamLocations, run_complete_aggregate


def certified_counts(spark: SparkSession, data_dir: str, where: StreamLocations | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of certified petitions per exact employer name and filing year."""
    where = where or StreamLocations.fresh(spark, "petitions_certified_counts")
    rows = tables.stream_table(spark, data_dir, "visa_petitions", max_files_per_trigger)
    agg = (
        rows.where((F.col("case_status") == CERTIFIED) & F.col("employer_name").isNotNull())
        .select("employer_name", filing_year().alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("employer_name", "year")
        .agg(F.count(F.lit(1)).alias("certified_count"))
    )
    return run_complete_aggregate(spark, agg, where, "petitions_certified_counts").select(
        "employer_name", "year", "certified_count"
    )


CERTIFIED_COUNTS_SQL = """
SELECT employer_name, TRY_CAST(trunc(TRY_CAST("year" AS DECIMAL(38,18))) AS SMALLINT) AS "year",
       CAST(count(*) AS BIGINT) AS certified_count
FROM visa_petitions
WHERE case_status = 'CERTIFIED' AND employer_name IS NOT NULL
  AND TRY_CAST(trunc(TRY_CAST("year" AS DECIMAL(38,18))) AS SMALLINT) IS NOT NULL
GROUP BY 1, 2
"""


def weekly_status(spark: SparkSession, data_dir: str, where: StreamLocations | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Filings per case status in tumbling 7-day windows of submission time (aligned to 1970-01-01 UTC)."""
    where = where or StreamLocations.fresh(spark, "petitions_weekly_status")
    rows = tables.stream_table(spark, data_dir, "visa_petitions", max_files_per_trigger)
    agg = rows.groupBy(F.window("submitted_at", "7 days").alias("w"), "case_status").agg(
        F.count(F.lit(1)).alias("n_petitions")
    )
    out = run_complete_aggregate(spark, agg, where, "petitions_weekly_status")
    return out.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "case_status", "n_petitions"
    )


WEEKLY_STATUS_SQL = """
WITH w AS (SELECT to_timestamp(floor(epoch(submitted_at) / 604800) * 604800) AS window_start, case_status FROM visa_petitions)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, case_status, CAST(count(*) AS BIGINT) AS n_petitions
FROM w GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- keyed upsert


def _batch_identity(batch: DataFrame) -> str:
    """A name for a delivered batch that follows from its rows: a replay has the same name, new content another."""
    row = F.xxhash64(*batch.columns)
    facts = batch.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()
    return hashlib.md5(repr(tuple(facts)).encode()).hexdigest()


def upsert_by_key(spark: SparkSession, batch: DataFrame, target: str, key: str, batch_name: str) -> None:
    """Add the batch's rows whose ``key`` the target does not hold yet, as the target's folder ``batch=<name>``.

    Rows with the same key are copies, so one per key is kept. Applying the same batch again
    rewrites its own folder with the same rows (the anti-join skips the batch's own folder),
    so repeats and replays change nothing.
    """
    rows = batch.dropDuplicates([key])
    if tables.is_directory(spark, target):  # else no batch has been committed yet
        existing = spark.read.parquet(target).where(F.col("batch") != batch_name).select(key)
        rows = rows.join(existing, key, "left_anti")
    rows.write.mode("overwrite").parquet(f"{target}/batch={batch_name}")


def dedup_upsert(spark: SparkSession, data_dir: str, where: StreamLocations | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge delivered petition files into one table keyed by case_id; returns the merged table.

    The files are read as a stream, one or more per micro-batch, with progress in the
    checkpoint: a restart resumes after the last committed batch, and each batch is upserted
    by case_id, so repeats within or across deliveries leave each case once.
    """
    where = where or StreamLocations.fresh(spark, "petitions_dedup_upsert")
    source = tables.stream_table(spark, data_dir, "visa_petitions", max_files_per_trigger)
    columns = source.columns

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        upsert_by_key(spark, batch, where.table, "case_id", _batch_identity(batch))

    query = (
        source.writeStream.queryName("petitions_dedup_upsert")
        .option("checkpointLocation", where.checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not tables.is_directory(spark, where.table):  # nothing was delivered
        return spark.createDataFrame([], tables.PETITIONS_RAW_SCHEMA).select(*columns)
    return spark.read.schema(tables.PETITIONS_RAW_SCHEMA).parquet(where.table).select(*columns)


DEDUP_UPSERT_SQL = "SELECT DISTINCT * FROM visa_petitions"
