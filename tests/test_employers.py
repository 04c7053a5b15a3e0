"""Similar names against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.similarity import bucket_counts, character_runs, run_marks, similar_pairs
from quarry.plans.employers import similar_names
from quarry.plans.petitions import raw_petitions
from test_plans import nodes, plan


def all_pairs(names, threshold, size=3):
    runs = {n: {n[i:i + size] for i in range(len(n) - size + 1)} for n in names if n and len(n) >= size}
    ordered = sorted(runs, key=lambda n: n.encode())
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            # sets of very different sizes cannot be alike
            if min(len(runs[a]), len(runs[b])) >= threshold * max(len(runs[a]), len(runs[b])):
                common = len(runs[a] & runs[b])
                similarity = common / (len(runs[a]) + len(runs[b]) - common)
                if similarity >= threshold:
                    yield a, b, similarity


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.75, 1.0])
def test_pairs_equal_all_pairs(spark, threshold):
    rng = random.Random(4)
    names = {"", "ab", "abc", "aaaa", "aaaaa", "\U0001F600\U0001F600x y", "\U0001F600\U0001F600x z"}
    while len(names) < 400:
        base = list(rng.choice(sorted(names)) if rng.random() < 0.8 else "".join(rng.choices("abcé ", k=rng.randrange(3, 40))))
        for _ in range(rng.randrange(1, 4)):
            base.insert(rng.randrange(len(base) + 1), rng.choice("abcé "))
        names.add("".join(base))
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    got = [(r.a.name, r.b.name, r.similarity) for r in similar_pairs(df, "name", threshold).collect()]
    assert sorted(got) == sorted(all_pairs(names, threshold))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_employers_equal_all_pairs(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    raw = [r[0] for r in spark.read.parquet(f"{data_dir}/visa_petitions.parquet").select("employer_name").collect() if r[0] is not None]
    counts = Counter(re.sub(r"\.$", "", re.sub(r"[ \t\n\x0b\f\r]+", " ", n.upper()).strip(" ")) for n in raw)
    got = similar_names(spark, data_dir)
    assert sorted(map(tuple, got.collect())) == sorted((a, b, s, counts[a], counts[b]) for a, b, s in all_pairs(counts, 0.75))


def test_plan_has_no_cross_join_and_no_python(spark, sf001):
    text = plan(similar_names(spark, sf001))
    assert nodes(text, "CartesianProduct") == nodes(text, "BroadcastNestedLoopJoin") == 0 and "Python" not in text


def test_runs_are_made_after_grouping(spark, sf001):
    names = raw_petitions(spark, sf001).groupBy(F.upper("employer_name").alias("name")).count()
    assert nodes(plan(bucket_counts(names.select(character_runs("name").alias("runs")), "runs")), "Filter") == 0


def test_marks_never_overstate_what_differs(spark):
    rng = random.Random(5)
    names = ["", "abc"] + ["".join(rng.choices("abé ", k=rng.randrange(3, 90))) for _ in range(60)]
    runs = {n: {n[i:i + 3] for i in range(len(n) - 2)} for n in names}
    marks = {r.name: r.marks for r in spark.createDataFrame([(n,) for n in names], "name string").select("name", run_marks(character_runs("name")).alias("marks")).collect()}
    apart = [(((marks[a] ^ marks[b]) % 2**64).bit_count(), len(runs[a] ^ runs[b])) for a in names for b in names]
    assert all(least <= n for least, n in apart) and any(least > 20 for least, _ in apart)


def test_null_and_short_names_of_groups(spark):
    rows = spark.createDataFrame([(n,) for n in (None, None, "", "ab", "AB", "abcde", "ABCDE", "abcdef")], "name string")
    names = rows.groupBy(F.upper("name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    assert [(tuple(r.a), tuple(r.b), r.similarity) for r in similar_pairs(names, "name", 0.75).collect()] == [(("ABCDE", 2), ("ABCDEF", 1), 0.75)]


def test_no_names(spark):
    assert similar_pairs(spark.createDataFrame([], "name string"), "name", 0.75).collect() == []
