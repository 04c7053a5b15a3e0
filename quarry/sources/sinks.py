"""Side effects on the executors: hand each task's rows, in Arrow batches, to user code.

:func:`for_each_partition` runs ``fn(partition_id, batches)`` once per partition inside the
tasks and returns the number of rows each call reported, so nothing but counts reaches the
driver. A task may run more than once (retries, speculation, lost executors), so ``fn``
must make its effect idempotent. For files, use Spark's own writers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

PartitionFn = Callable[[int, Iterable[pa.RecordBatch]], int]


def for_each_partition(df: DataFrame, fn: PartitionFn) -> DataFrame:
    """Run ``fn`` on every partition's Arrow batches; one row per partition: (partition_id, n_rows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        n = fn(pid, batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array([pid], pa.int32()), pa.array([int(n)], pa.int64())], names=["partition_id", "n_rows"]
        )

    return df.mapInArrow(run, "partition_id int, n_rows long")


def deliver_rows(df: DataFrame, action: Callable[[pa.RecordBatch], pa.Array], receipt: str, path: str) -> DataFrame:
    """Run ``action`` on every row of ``df``, batch by batch in the tasks, and keep what it returns as receipts.

    ``action`` gets the rows with all their columns and returns one value for each row that it has
    delivered, of the type in ``receipt`` (such as ``"id bigint"``). Receipts go to the new folder
    ``path``; only those of tasks that end well are kept. A task that is run again repeats its action, so
    a row may be delivered more than once. An error in ``action`` ends the job.
    """
    name = receipt.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([action(batch)], names=[name])

    df.mapInArrow(run, receipt).write.parquet(path)
    return df.sparkSession.read.schema(receipt).parquet(path)
