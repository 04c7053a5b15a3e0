"""Jobs that take in, complete and hand on deliveries of raw petitions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.petitions import TYPED_PETITIONS_SQL, filing_year, raw_petitions, typed_fields, typed_petitions
from quarry.sources import sinks, tables


def ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Turn a raw delivery into a clean typed table and account for every row.

    Of rows that are equal in every column one stays. It is rejected if a value other than ``NA`` does
    not read as its column's type. Under ``output_dir`` (a fresh folder by default), ``clean`` holds the
    accepted rows, typed, and ``quarantine`` the rejected raw rows with the names of their
    ``failed_columns``. A run replaces what an earlier one left there.
    Returns per typed year: n_delivered, n_repeated, n_rejected, n_accepted.
    """
    out = output_dir or tables.fresh_output_dir(spark, "petitions_ingest")
    raw = raw_petitions(spark, data_dir)
    failed = F.array_compact(F.array(*(
        F.when(F.col(c).isNotNull() & (F.col(c) != "NA") & typed.isNull(), c) for c, typed in typed_fields().items())))
    # both tables and the report come from one pass over the delivery
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n_copies")).withColumn("failed_columns", failed)
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        accepted = F.size("failed_columns") == 0
        typed_petitions(rows.where(accepted)).write.mode("overwrite").parquet(f"{out}/clean")
        rows.where(~accepted).select(*raw.columns, "failed_columns").write.mode("overwrite").parquet(f"{out}/quarantine")
        rows.groupBy(filing_year().alias("year")).agg(
            F.sum("n_copies").alias("n_delivered"), F.sum(F.col("n_copies") - 1).alias("n_repeated"),
            F.count_if(~accepted).alias("n_rejected"), F.count_if(accepted).alias("n_accepted"),
        ).write.mode("overwrite").parquet(f"{out}/report")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out}/report")


INGEST_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
t AS (SELECT t.*, r.full_time_position AS raw_full_time, r.prevailing_wage AS raw_wage, r."year" AS raw_year, r.lon AS raw_lon, r.lat AS raw_lat
      FROM (SELECT DISTINCT * FROM typed) t JOIN (SELECT DISTINCT * FROM visa_petitions) r USING (case_id)),
u AS (SELECT "year", count(*) AS n, count(*) FILTER (WHERE
        (full_time_position IS NULL AND raw_full_time <> 'NA') OR (prevailing_wage IS NULL AND raw_wage <> 'NA')
        OR ("year" IS NULL AND raw_year <> 'NA') OR (lon IS NULL AND raw_lon <> 'NA') OR (lat IS NULL AND raw_lat <> 'NA')) AS rejected
      FROM t GROUP BY 1),
d AS (SELECT "year", count(*) AS n FROM typed GROUP BY 1)
SELECT d."year", d.n AS n_delivered, d.n - u.n AS n_repeated, rejected AS n_rejected, u.n - rejected AS n_accepted
FROM d JOIN u ON d."year" IS NOT DISTINCT FROM u."year"
"""


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case with its position, taken from other petitions of the same worksite if it has none of its own.

    A position is known if both coordinates are. Others take the pair that most cases of exactly the same
    worksite text have, the smaller longitude and then latitude among equals. ``position_source`` is
    ``given``, ``filled`` or ``missing``. Pairs are counted before they meet, so a worksite with
    very many cases gathers only its distinct pairs, and the cases that have none.
    """
    rows = typed_petitions(raw_petitions(spark, data_dir)).select("case_id", "worksite", "lon", "lat").distinct()
    known = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    placed = known & F.col("worksite").isNotNull()
    # most cases: they are counted and returned from one shuffle, and need no look at their worksite's usual pair
    given = rows.where(placed)
    pairs = given.groupBy("worksite", "lon", "lat").agg(F.count(F.lit(1)).alias("n"))
    usual = pairs.groupBy("worksite").agg(F.min_by(F.struct("lon", "lat"), F.struct(-F.col("n"), "lon", "lat")).alias("usual"))
    joined = rows.where(~placed).join(usual, "worksite", "left")
    filled = ~known & F.col("usual").isNotNull()
    source = F.when(known, "given").when(filled, "filled").otherwise("missing")
    others = joined.select("case_id", "worksite", *(F.when(filled, F.col("usual")[c]).otherwise(F.col(c)).alias(c) for c in ("lon", "lat")),
                           source.alias("position_source"))
    return given.withColumn("position_source", F.lit("given")).union(others)


FILL_COORDINATES_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
t AS (SELECT DISTINCT case_id, worksite, lon, lat FROM typed),
n AS (SELECT worksite, lon, lat, count(*) AS n FROM t WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2, 3),
u AS (SELECT worksite, lon AS x, lat AS y FROM n QUALIFY row_number() OVER (PARTITION BY worksite ORDER BY n DESC, lon, lat) = 1)
SELECT case_id, t.worksite,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL OR x IS NULL THEN lon ELSE x END AS lon,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL OR x IS NULL THEN lat ELSE y END AS lat,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 'given' WHEN x IS NOT NULL THEN 'filled' ELSE 'missing' END AS position_source
FROM t LEFT JOIN u ON t.worksite = u.worksite
"""


def acknowledged(petitions: pa.RecordBatch) -> pa.Array:
    """The default action: take note of the petitions' case numbers."""
    return petitions.column("case_id")


def row_delivery(spark: SparkSession, data_dir: str, action: Callable[[pa.RecordBatch], pa.Array] = acknowledged) -> DataFrame:
    """Hand every petition to ``action`` on the workers, such as sending it on, and reconcile the receipts.

    ``action`` gets whole raw rows, repeats included, and returns the case numbers it has delivered.
    Returns per exact case status: n_rows, n_cases (distinct case numbers) and n_delivered (those with a
    receipt from this run).
    """
    raw = raw_petitions(spark, data_dir)
    receipts = sinks.deliver_rows(raw, action, "case_id bigint", tables.fresh_output_dir(spark, "petition_receipts"))
    cases = raw.groupBy("case_status", "case_id").agg(F.count(F.lit(1)).alias("n"))
    matched = cases.join(receipts.distinct().withColumn("delivered", F.lit(True)), "case_id", "left")
    return matched.groupBy("case_status").agg(
        F.sum("n").alias("n_rows"), F.count("case_id").alias("n_cases"), F.count_if("delivered").alias("n_delivered"))


ROW_DELIVERY_SQL = """
SELECT case_status, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases, count(DISTINCT case_id) AS n_delivered
FROM visa_petitions GROUP BY 1
"""
