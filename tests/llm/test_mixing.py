"""The mix: targets by weight, words near their target, whole and repeatable copies."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from quarry.llm.mixing import choose_copies, document_mix, mix


def plain_targets(sizes: dict, share=1.5, weights=(5, 2, 1)) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        free = total - sum(2 * sizes[s] for s in capped)
        target = {s: 2 * sizes[s] if s in capped else free * weight[s] / sum(weight[x] for x in names if x not in capped) for s in names}
        above = {s for s in names if target[s] > 2 * sizes[s] * (1 + 1e-12)}
        if not above:
            return target
        capped |= above


def check(rows):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2
    targets = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], rel_tol=1e-9, abs_tol=1e-6)
    return {s: abs(taken[s] - targets[s]) / max(sizes[s], 1) for s in sizes}


def test_targets_are_met(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "é", "Z", None, "b", "b", "b", "b"]), int(rng.paretovariate(1.1) * 20), 1) for i in range(12_000)]
    rows += [(None, "a", 3, 1), (5, "zero", 0, 1), (5, "zero", 0, 1), (7, "one", 100, 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, copies0 int").drop("copies0")
    got = choose_copies(df).collect()
    assert len(got) == len(rows)
    off = check(got)
    assert all(v < 0.02 for s, v in off.items() if s != "one"), off
    again = choose_copies(df.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert choose_copies(df.limit(0)).count() == 0


def test_documents(spark, sf001):
    off = check(document_mix(spark, sf001).collect())
    assert sum(off.values()) / len(off) < 0.02 and max(off.values()) < 0.1, off


def test_rows_are_repeated(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9), "s", i) for i in range(300)] + [(None, None, None, 0)],
                                 "doc_id long, text string, source string, copies int")
    out = mix(docs)
    assert out.schema == docs.schema
    assert abs(sum(len(r.text.split()) for r in out.collect()) - 1.5 * 1197) < 20


def test_large_ids_beside_a_missing_one(spark):
    """Numbers that a double cannot hold keep their last digits."""
    rows = [(2**60 + i, "w " * (1 + i % 9), "s") for i in range(200)] + [(None, "a b", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = docs.selectExpr("doc_id", "source", "size(split(trim(text), ' ')) * 1L as size")
    assert sorted(r.doc_id or 0 for r in choose_copies(sizes).collect()) == sorted(r[0] or 0 for r in rows)
    words = sum(len(r.text.split()) for r in mix(docs).collect())
    assert abs(words - 1.5 * sum(len(t.split()) for _, t, _ in rows)) < 20
