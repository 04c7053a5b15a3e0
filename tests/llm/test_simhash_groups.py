"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from quarry.llm.simhash_groups import document_groups, fingerprint, keep_one_per_group, near_groups
from quarry.sources.tables import read_table


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, max_bits: int) -> dict:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    prints = {}
    for i in range(200):  # chains and clusters of nearby fingerprints
        base = rng.choice(list(prints.values())) if prints and rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 3)):
            base ^= 1 << rng.randrange(64)
        prints[i] = base
    df = spark.createDataFrame([(k, v - 2**64 if v >= 2**63 else v) for k, v in prints.items()], "doc_id long, fp long")
    for max_bits in (0, 1, 2, 3):
        assert {r.doc_id: r.component_id for r in near_groups(df, max_bits).collect()} == plain_groups(prints, max_bits)


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    groups = plain_groups(prints, 2)
    got = document_groups(spark, sf0001).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{prints[k]:016x}", groups[k]) for k in texts}


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, " \t", 5), (4, "one two", 5), (4, "one two", 5), (None, "one two", 5), (None, "alone here now", 5), (7, "w " * 300_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    kept = sorted(keep_one_per_group(docs).collect(), key=str)
    assert sorted(str(r.doc_id) for r in kept) == ["1", "4", "4", "7", "None", "None"]
    assert keep_one_per_group(docs.limit(0)).count() == 0
    assert fingerprint("x " * 70_000, 3) % 2**64 == plain_fingerprint("x " * 70_000)


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c d", 7, 8), (2, "a b c d", 7, 8)], "doc_id long, text string, copy_id int, component_id int")
    assert [tuple(r) for r in keep_one_per_group(docs).collect()] == [(1, "a b c d", 7, 8)]
