"""Digests: equal texts agree, shared halves show, and entropies match their definition."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np

from quarry.llm.rare_feature_digest import FULL, LEVELS, WINDOW, compare_with_next, document_digests, level_ranks, window_levels
from quarry.sources.tables import read_table


def test_levels_are_window_entropies():
    raw = bytes(random.Random(1).choices(b"aab c\0", k=300)) + bytes(range(100))
    got = window_levels(np.frombuffer(raw, np.uint8))
    assert len(got) == len(raw) - WINDOW + 1
    for at, level in enumerate(got.tolist()):
        entropy = -sum(c / WINDOW * math.log2(c / WINDOW) for c in Counter(raw[at:at + WINDOW]).values())
        assert abs(level - entropy * 2**20 * (LEVELS - 1) / FULL) < 1.01


def check(rows, got):
    rows = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    edits = {}
    for (key, text, *_), after in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        edits.setdefault(key, []).append(hashlib.sha256((text[:len(text) - half] + (after[1] or "")[:half]).encode()).hexdigest())
    found = {}
    for r in got:
        found.setdefault(r.doc_id, []).append(r.edited_sha256)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in edits.items()}


def test_order_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("abcdé ", k=rng.choice([0, 1, 63, 64, 65, 900]))), 1) for i in rng.sample(range(9999), 150)]
    rows += [(None, "x", 1), (3000, None, 1), (3000, None, 1), (3000, "tie", 1), (1, "long text " * 100_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    ranks = level_ranks(docs)
    check(rows, compare_with_next(docs, ranks, partitions=7).collect())
    check(rows[:1], compare_with_next(docs.where(f"doc_id = {rows[0][0]}"), ranks).collect())
    assert compare_with_next(docs.limit(0), ranks).count() == 0


def test_likeness_on_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    got = document_digests(spark, sf001).collect()
    check(rows, got)
    by_text = {}
    texts = dict(rows)
    for r in got:
        assert by_text.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    long = [r for r in got if r.n_chars > 500]
    assert sum(r.near_edited > 0.25 for r in long) > 0.97 * len(long)
    assert sum(r.near_next < 0.25 for r in long) > 0.95 * len(long)


def test_large_ids_beside_a_missing_one(spark):
    """Numbers that a double cannot hold keep their order and their neighbours."""
    rows = [(2**60 + i, f"text {i} " * 9) for i in range(300)] + [(None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(rows, compare_with_next(docs, level_ranks(docs), partitions=7).collect())
