"""Ingest, filled positions and row delivery: against SQL, and their laws."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from compare import assert_same_rows
from quarry.plans import deliveries as D
from quarry.plans.petitions import raw_petitions
from test_plans import plan

JOBS = [(D.ingest, D.INGEST_SQL), (D.fill_coordinates, D.FILL_COORDINATES_SQL), (D.row_delivery, D.ROW_DELIVERY_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, job, sql, odd_dir):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def petitions(spark, folder, rows):
    """Made-up petitions: (case, worksite, lon, lat, wage)."""
    raw = [(c, "CERTIFIED", "E", "S", "J", "Y", wage, "2016", site, lon, lat, None) for c, site, lon, lat, wage in rows]
    spark.createDataFrame(raw, raw_petitions_schema()).write.mode("overwrite").parquet(f"{folder}/visa_petitions.parquet")


def raw_petitions_schema():
    from quarry.sources.tables import PETITIONS_RAW_SCHEMA

    return PETITIONS_RAW_SCHEMA


def test_ingest_replaces_both_tables(spark, scratch):
    out = f"{scratch}/out"
    petitions(spark, scratch, [(1, "A", "1", "2", "50"), (1, "A", "1", "2", "50"), (2, "A", "x", "NA", "much"), (3, "A", None, "NA", "NA")])
    assert [tuple(r) for r in D.ingest(spark, scratch, out).collect()] == [(2016, 4, 1, 1, 2)]
    assert [(r.case_id, r.prevailing_wage, r.lon) for r in spark.read.parquet(f"{out}/clean").orderBy("case_id").collect()] == [(1, 50, 1.0), (3, None, None)]
    [bad] = spark.read.parquet(f"{out}/quarantine").collect()
    assert (bad.case_id, bad.lon, bad.failed_columns) == (2, "x", ["prevailing_wage", "lon"])
    petitions(spark, scratch, [(9, "A", "1", "2", "50")])
    assert [tuple(r) for r in D.ingest(spark, scratch, out).collect()] == [(2016, 1, 0, 0, 1)]
    assert spark.read.parquet(f"{out}/clean").count() == 1 and spark.read.parquet(f"{out}/quarantine").count() == 0


def test_most_frequent_pair_fills(spark, scratch):
    petitions(spark, scratch, [
        (1, "A", "5", "5", "1"), (2, "A", "5", "5", "1"), (3, "A", "1", "1", "1"), (3, "A", "1", "1", "1"), (4, "A", "7", "NA", "1"),
        (5, "T", "2", "9", "1"), (6, "T", "2", "-1", "1"), (7, "T", "3", "-5", "1"), (8, "T", None, None, "1"),
        (9, "a", "4", None, "1"), (10, None, "6", "6", "1"), (11, None, None, None, "1")])
    got = {r.case_id: (r.lon, r.lat, r.position_source) for r in D.fill_coordinates(spark, scratch).collect()}
    assert got[4] == (5.0, 5.0, "filled") and got[3] == (1.0, 1.0, "given")
    assert got[8] == (2.0, -1.0, "filled")
    assert got[9] == (4.0, None, "missing") and got[11] == (None, None, "missing") and len(got) == 11


def test_null_worksites_and_repeated_cases(spark, scratch):
    petitions(spark, scratch, [
        (1, None, "6", "6", "1"), (1, None, "6", "6", "2"), (2, None, "NA", "6", "1"), (3, "", "1", "1", "1"), (4, "", None, "1", "1"), (4, "", None, "1", "1"),
        (5, "a", "2", "2", "1"), (5, "a", "3", "3", "1"), (5, "a", "x", "3", "1"), (6, "A", None, None, "1")])
    got = sorted((tuple(r) for r in D.fill_coordinates(spark, scratch).collect()), key=repr)
    assert got == [(1, None, 6.0, 6.0, "given"), (2, None, None, 6.0, "missing"), (3, "", 1.0, 1.0, "given"), (4, "", 1.0, 1.0, "filled"),
                   (5, "a", 2.0, 2.0, "filled"), (5, "a", 2.0, 2.0, "given"), (5, "a", 3.0, 3.0, "given"), (6, "A", None, None, "missing")]


def test_known_positions_are_shuffled_once(spark, sf001):
    filled = D.fill_coordinates(spark, sf001)
    filled.collect()
    assert "ReusedExchange" in plan(filled)


def test_actions(spark, odd_dir):
    """An action sees whole rows; what it leaves out is missing from the report, and its errors end the job."""
    raw = raw_petitions(spark, odd_dir)
    columns = raw.columns

    def even_only(batch: pa.RecordBatch) -> pa.Array:
        assert batch.schema.names == columns
        ids = batch.column("case_id")
        return ids.filter(pc.equal(pc.bit_wise_and(ids, 1), 0))

    def failing(batch: pa.RecordBatch) -> pa.Array:
        raise RuntimeError("cannot send")

    even = {r.case_status: r.n for r in raw.where("case_id % 2 = 0").groupBy("case_status").agg({"case_id": "approx_count_distinct"})
            .selectExpr("case_status", "1 AS n").collect()}
    got = D.row_delivery(spark, odd_dir, even_only).collect()
    assert sum(r.n_delivered for r in got) == raw.where("case_id % 2 = 0").select("case_status", "case_id").distinct().count()
    assert {r.case_status for r in got if r.n_delivered} == set(even)
    with pytest.raises(Exception, match="cannot send"):
        D.row_delivery(spark, odd_dir, failing)
