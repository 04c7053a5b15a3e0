"""Streaming jobs: final results against their SQL statements, restarts from the checkpoint, upsert laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows, norm
from quarry.streaming import petitions as petition_upsert
from quarry.functions.hashing import md5_bucket
from quarry.streaming import headlines as SH
from quarry.streaming import petitions as SP
from quarry.streaming.runner import StreamLocations

JOBS = [
    (SP.certified_counts, SP.CERTIFIED_COUNTS_SQL),
    (SP.weekly_status, SP.WEEKLY_STATUS_SQL),
    (SH.monthly_tokens, SH.MONTHLY_TOKENS_SQL),
    (SP.dedup_upsert, SP.DEDUP_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_final_result_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _split_table(spark, src_dir, dest_dir, parts, name="visa_petitions", key="case_id", seed="split"):
    """Write a table as ``parts`` files in a folder, each file one delivery."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    bucket = md5_bucket(seed, key, buckets=parts)
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(f"{dest_dir}/_stage/{i}")
        [f] = [p for p in os.listdir(f"{dest_dir}/_stage/{i}") if p.endswith(".parquet")]
        os.makedirs(f"{dest_dir}/{name}.parquet", exist_ok=True)
        os.replace(f"{dest_dir}/_stage/{i}/{f}", f"{dest_dir}/{name}.parquet/part-{i:03d}.parquet")
    return df


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_restart_does_not_double_count(spark, odd_dir, scratch):
    _split_table(spark, odd_dir, scratch, 3)
    where = StreamLocations(f"{scratch}/ckpt", f"{scratch}/table")
    first = _rows(SP.certified_counts(spark, scratch, where, max_files_per_trigger=1))
    again = _rows(SP.certified_counts(spark, scratch, where, max_files_per_trigger=1))
    assert first == again
    _, expected = duckdb_rows(SP.CERTIFIED_COUNTS_SQL, odd_dir)
    assert first == sorted((tuple(norm(v) for v in r) for r in expected), key=repr)


def test_late_delivery_counts_once(spark, odd_dir, scratch):
    """A file delivered after a stop is added once; earlier windows keep their counts."""
    _split_table(spark, odd_dir, scratch, 2)
    where = StreamLocations(f"{scratch}/ckpt", f"{scratch}/table")
    SP.weekly_status(spark, scratch, where, max_files_per_trigger=1)
    # deliver the first file a second time under a new name: its rows count again, once
    os.link(f"{scratch}/visa_petitions.parquet/part-000.parquet", f"{scratch}/visa_petitions.parquet/part-900.parquet")
    got = {(r.window_start, r.case_status): r.n_petitions for r in SP.weekly_status(spark, scratch, where).collect()}
    raw = spark.read.parquet(f"{odd_dir}/visa_petitions.parquet")
    first = spark.read.parquet(f"{scratch}/visa_petitions.parquet/part-000.parquet")
    expected = {
        (r.s, r.case_status): r.n
        for r in raw.unionByName(first)
        .groupBy(F.window("submitted_at", "7 days").start.alias("s"), "case_status")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert got == expected


def test_upsert_laws(spark, odd_dir, scratch):
    """Any split, any order and re-applied batches give the distinct rows, one per case."""
    expected = _rows(spark.read.parquet(f"{odd_dir}/visa_petitions.parquet").distinct())
    for parts in (1, 4):
        d = f"{scratch}/p{parts}"
        _split_table(spark, odd_dir, d, parts, seed=f"s{parts}")
        where = StreamLocations(f"{d}/ckpt", f"{d}/table")
        assert _rows(SP.dedup_upsert(spark, d, where)) == expected
        # a stop and restart with the same checkpoint changes nothing
        assert _rows(SP.dedup_upsert(spark, d, where)) == expected
        # re-applying every batch with a fresh checkpoint against the same table changes nothing
        again = StreamLocations(f"{d}/ckpt2", f"{d}/table")
        assert _rows(SP.dedup_upsert(spark, d, again)) == expected


def test_long_running_query_picks_up_new_files(spark, odd_dir, scratch):
    """A query started with a processing-time trigger keeps counting files that arrive later."""
    from quarry.sources import tables
    from quarry.streaming.runner import start_complete_aggregate

    _split_table(spark, odd_dir, scratch, 2)
    where = StreamLocations(f"{scratch}/ckpt", f"{scratch}/table")
    rows = tables.stream_table(spark, scratch, "visa_petitions")
    query = start_complete_aggregate(rows.groupBy().count(), where, "running_rows", processing_time="1 second")
    try:
        query.processAllAvailable()
        first = spark.read.parquet(where.table).first()[0]
        os.link(f"{scratch}/visa_petitions.parquet/part-000.parquet", f"{scratch}/visa_petitions.parquet/part-901.parquet")
        query.processAllAvailable()
        second = spark.read.parquet(where.table).first()[0]
    finally:
        query.stop()
    extra = spark.read.parquet(f"{scratch}/visa_petitions.parquet/part-000.parquet").count()
    assert first == spark.read.parquet(f"{odd_dir}/visa_petitions.parquet").count() and second == first + extra


def test_upsert_keeps_rows_when_a_file_name_returns_with_new_content(spark, scratch):
    target = f"{scratch}/table"
    for ids in ([1, 2, 3], [3, 4], [3, 4]):  # the last delivery is a replay
        spark.createDataFrame([(i, "x") for i in ids], "case_id long, v string").coalesce(1).write.mode("overwrite").parquet(f"{scratch}/in")
        batch = spark.read.parquet(f"{scratch}/in")
        petition_upsert.upsert_by_key(spark, batch, target, "case_id", petition_upsert._batch_identity(batch))
    assert sorted(r.case_id for r in spark.read.parquet(target).collect()) == [1, 2, 3, 4]
