"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import line_dedup
from quarry.llm.line_dedup import deduplicated_documents, drop_repeated_lines
from quarry.sources.tables import read_table


def plain_dedup(rows, similarity=0.8):
    """Texts without the lines that are similar to an earlier one, over any number of links."""
    lines = []
    for key, text in sorted(rows, key=lambda r: r[0]):
        for n, line in enumerate((text or "").split("\n")):
            line = line.strip().lower()
            if line:
                lines.append((key, n, {line[i:i + 5] for i in range(max(1, len(line) - 4))}))
    group = list(range(len(lines)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, _, a) in enumerate(lines):
        for j in range(i):
            b = lines[j][2]
            if (common := len(a & b)) and common >= similarity * (len(a) + len(b) - common):
                x, y = sorted((top(i), top(j)))
                group[y] = x
    gone = {lines[i][:2] for i in range(len(lines)) if top(i) != i}
    return {key: None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (key, n) not in gone) for key, text in rows}


def test_near_copies(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmn", k=rng.randint(2, 9)))
    first = [" ".join(word() for _ in range(rng.randint(25, 60))) for _ in range(40)]
    def changed(line):
        words = line.split()
        words[rng.randrange(len(words))] = word()
        return " ".join(words)
    rows = [(i, "\n".join([changed(rng.choice(first)) if rng.random() < 0.7 else rng.choice(first), "short", word() * 9])) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, first[0] + "\n" + first[0]), (204, "漢字仮名交文" * 9), (205, "漢字仮名交文" * 9 + "終")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    out = drop_repeated_lines(df)
    got = {r.doc_id: r.text for r in out.collect()}
    want = plain_dedup(rows)
    assert out.schema.names == df.schema.names and len(got) == len(rows)
    assert sum(got[k] != want[k] for k in got) <= 2  # a pair at the threshold may share no bucket
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_repeated_rows_and_null_ids(spark):
    line = "a line that is long enough to be judged"
    df = spark.createDataFrame([(5, line), (5, line), (6, line + "\nmore"), (None, "x\n" + line)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.text) for r in drop_repeated_lines(df).collect()) == [("5", ""), ("5", ""), ("6", "more"), ("None", "x\n" + line)]


def test_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").collect()]
    got = {r.doc_id: r.text for r in deduplicated_documents(spark, sf0001).collect()}
    want = plain_dedup(rows)
    assert sum(got[k] != want[k] for k in want) <= 2


def test_bit_bound_never_rules_out_alike_lines(spark):
    rng, pairs = random.Random(3), []
    for _ in range(400):
        own = rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 500))
        other = list(own)
        for _ in range(rng.randint(0, max(1, len(own) // 20))):
            other[rng.randrange(len(own))] = "0"
        pairs.append(("".join(own), "".join(other)))
    cut = lambda line: {line[i:i + 5] for i in range(max(1, len(line) - 4))}
    near = [len(cut(a) & cut(b)) / len(cut(a) | cut(b)) for a, b in pairs]
    assert np.allclose(line_dedup.similarities(*map(list, zip(*pairs))), near)
    sides = []
    for lines in zip(*pairs):
        sizes, drawn, _ = line_dedup.signatures(list(lines))
        sides.append([[int(n), *map(int, d.view(np.int64))] for n, d in zip(sizes, drawn)])
    names = ["size", *line_dedup.DRAWN]
    df = spark.createDataFrame([(s, *a, *b) for s, a, b in zip(near, *sides)], ["near", *names, *(f"hub_{n}" for n in names)])
    got = df.select("near", line_dedup.may_be_alike(0.8).alias("kept")).collect()
    assert all(r.kept for r in got if r.near >= 0.8)
    assert not all(r.kept for r in got)


def test_one_changed_character_in_a_sentence(spark):
    rng = random.Random(6)
    first = ["The committee approved the new budget for 2021 after a long debate."]
    first += [" ".join("".join(rng.choices("abcdefghijklmn", k=rng.randint(4, 8))) for _ in range(rng.randint(10, 20))) for _ in range(60)]
    def changed(line):
        at = rng.randrange(len(line))
        return line[:at] + "z" + line[at + 1:]
    copies = [first[0].replace("2021", "2022"), *map(changed, first[1:])]
    df = spark.createDataFrame(list(enumerate(first + copies)), "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_repeated_lines(df).where("text != ''").collect()) == list(range(61))


def test_short_lines(spark):
    rows = [(1, "Yes.\n\nab\n今日は。\n \t\n7"), (2, "yes. \n\nabc\n今日は。\r\n \t\n7\nNo"), (3, "\r\nNo")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\nabc\n \t\nNo", 3: "\r"}


def test_lines_at_the_threshold_are_found(spark):
    rng, pairs = random.Random(8), 3000
    rows = []
    for i in range(pairs):
        line = rng.choices("abcdefghijklmnopqrstuvwxyz", k=100)
        rows.append((2 * i, "".join(line)))
        line[30], line[70] = "0", "1"  # of 106 shingles, 86 are in both lines
        rows.append((2 * i + 1, "".join(line)))
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text != ''").count()
    assert (2 * pairs - kept) / pairs > 0.98


def test_only_keys_of_lines_go_into_the_buckets(spark, monkeypatch):
    seen, similar_lines = [], line_dedup.similar_lines
    monkeypatch.setattr(line_dedup, "similar_lines", lambda buckets, *rest: seen.append(buckets.dtypes) or similar_lines(buckets, *rest))
    df = spark.createDataFrame([(1, "a line with a few words"), (2, "a line with a few words."), (3, "another")], "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(df).collect()) == ["", "a line with a few words", "another"]
    assert sorted(seen[0]) == [("bucket", "bigint"), ("node", "bigint")]


def test_unlike_lines_of_one_language_seldom_share_a_bucket():
    rng = random.Random(11)
    syllables = "the er on an re he in ed nd ha at en es of or nt".split()
    lines = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(120)) for _ in range(2000)]
    buckets = np.concatenate([line_dedup.signatures(lines[i:i + 250])[2] for i in range(0, len(lines), 250)])
    _, sizes = np.unique(buckets, return_counts=True)
    assert (sizes * (sizes - 1) // 2).sum() < len(lines) // 100


def test_a_character_more_at_an_end_of_a_very_short_line(spark):
    rng, rows = random.Random(12), []
    for i in range(300):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9))
        rows += [(2 * i, line), (2 * i + 1, line[1:] if i % 2 else line[:-1])]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text != ''")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 600, 2))
