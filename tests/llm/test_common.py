"""Batches of documents for Python workers."""

from __future__ import annotations

import pyarrow as pa

from quarry.llm.common import WORKER_ROWS, small_batches


def test_small_batches_hold_the_same_rows():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(n))}) for n in (0, 3, WORKER_ROWS, 5 * WORKER_ROWS + 1)]
    parts = list(small_batches(iter(batches)))
    assert max(map(len, parts)) == WORKER_ROWS
    assert [n for p in parts for n in p.column("n").to_pylist()] == [n for b in batches for n in b.column("n").to_pylist()]
