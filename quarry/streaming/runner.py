"""Running a streaming aggregate to a table, with its progress and state in a checkpoint.

A query started here reads whatever the source holds, processes it in micro-batches
(``availableNow``) and stops. Its offsets and aggregation state live in the checkpoint
folder, so a restart with the same checkpoint continues from the last committed batch:
files already read are not read again and counts are not doubled. Each micro-batch
replaces the output table with the complete current result; replaying a batch after a
failure writes the same result again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.sources import tables


@dataclass
class StreamLocations:
    """Where a streaming job keeps its state and writes its table."""

    checkpoint: str
    table: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamLocations":
        base = tables.fresh_output_dir(spark, job)
        return cls(f"{base}/checkpoint", f"{base}/table")


def start_complete_aggregate(
    aggregate: DataFrame, where: StreamLocations, name: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start a streaming aggregation whose every micro-batch replaces ``where.table`` with the full result.

    With ``processing_time`` (for example ``"1 minute"``) the query keeps running and picks up
    new files as they arrive; without it the query drains what the source holds and stops.
    """

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(where.table)

    writer = (
        aggregate.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", where.checkpoint)
        .foreachBatch(write_snapshot)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_complete_aggregate(spark: SparkSession, aggregate: DataFrame, where: StreamLocations, name: str) -> DataFrame:
    """Run a streaming aggregation until the source is drained; return the table it wrote."""
    query = start_complete_aggregate(aggregate, where, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(where.table)
