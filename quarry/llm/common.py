"""Helpers shared by the text operators: materialised steps and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import fresh_output_dir, read_table

#: Has Spark delete a job's shuffle files when the job ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Words are runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]++"
#: Documents whose texts a Python worker holds as objects at a time.
WORKER_ROWS = 256


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the ``documents`` table."""
    return read_table(spark, data_dir, "documents").select(*columns)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``WORKER_ROWS``.

    Spark's batches are bounded by rows, not bytes. With whole documents in them, a worker that
    turns a batch into Python objects and a new batch at once needs several times its size, and
    keeps that memory between tasks.
    """
    for batch in batches:
        for at in range(0, len(batch), WORKER_ROWS):
            yield batch.slice(at, WORKER_ROWS)


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of repeating the work, also after an executor is lost. So what
    was shuffled to get there is deleted at once, or a job of many steps would fill the disks.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the graph with edges ``links(a, b)``, both of one sortable type.

    Returns ``(node, component)`` for every node on an edge with two different ends;
    ``component`` is the smallest node reachable. Rounds of hooking every neighbour to the
    smallest one, first upwards and then downwards, turn each component into a star in a number
    of rounds that grows with the logarithm of its diameter. Minima are aggregated before the
    join, so a node with very many neighbours is never gathered in one place.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialised(edges, "links")
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
        if state == seen or state[0] == 0:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = materialised(down.where("a != b").distinct(), "links")
