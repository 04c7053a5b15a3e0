"""Leaked words against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from quarry.llm.decontamination import document_leaks, find_leaks, remove_leaks
from quarry.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_leaks(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        run = words(item_text)
        for at in range(max(1, len(run) - window + 1) if run else 0):
            part = run[at:at + window]
            for i in range(len(doc) - len(part) + 1):
                if doc[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(item)
    return len(doc), sorted(hit), sorted(map(str, found))


def test_equal_to_plain_search(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices("a B c é, d9".split(), k=n))
    items = [(i, text(rng.randint(1, 14))) for i in range(20)] + [(20, ""), (21, None), (22, "a-b c")]
    docs = [(i, text(rng.randint(0, 60)), 0) for i in range(60)] + [(60, None, 0), (61, "", 0), (None, items[0][1], 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, hits int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for window, shard in ((4, 10**6), (4, 30), (10, 50)):
        got = {r.doc_id: r for r in find_leaks(df, tests, window, shard).collect()}
        for key, doc, _ in docs:
            n, hit, found = plain_leaks(doc, items, window)
            r = got[key]
            assert (r.n_words, sorted(i for h in r.hits for i in range(h.start, h.end)), r["items"]) == (n, hit, found)
    assert find_leaks(df.limit(0), tests).count() == 0 and find_leaks(df, tests.limit(0)).count() == len(docs)


def test_documents(spark, sf0001):
    items = [(r.item_id, r.text) for r in read_table(spark, sf0001, "benchmark").collect()]
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    got = document_leaks(spark, sf0001).collect()
    assert len(got) == len(texts) and any(r.contaminated for r in got)
    for r in got:
        n, hit, found = plain_leaks(texts[r.doc_id], items, 10)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_leaks_are_cut_out(spark):
    item = "One two three four five six seven eight nine ten eleven."
    docs = spark.createDataFrame([(1, f"Before it, {item} And after it all the rest of the long text stays here."), (2, item), (3, "Clean. "), (4, None)],
                                 "doc_id long, text string")
    out = {r.doc_id: r.text for r in remove_leaks(docs, spark.createDataFrame([(0, item)], "item_id long, text string")).collect()}
    assert out == {1: "Before it, . And after it all the rest of the long text stays here.", 3: "Clean. ", 4: None}


def test_cuts_do_not_depend_on_the_size_of_automata(spark):
    stem = "which of these answers to the question is"
    items = [(0, f"{stem} right for the first case"), (1, f"{stem} wrong for another case"), (2, "p1 p2 p3 p4 p5 p6 p7 p8 p9 p10 p11")]
    rest = " ".join(f"w{i}" for i in range(30))
    docs = [(0, f"{stem} right for {stem} wrong for another {rest}", 1), (1, f"{items[0][1]} {items[2][1]} {rest[:60]}", 1),
            (2, f"{stem} right for the wrong for another {rest}", 1), (3, f"{items[1][1]} {items[2][1]} w0 w1 w2", 1), (4, None, 1)]
    df = spark.createDataFrame(docs, "doc_id long, text string, hits int")
    tests = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    whole, parts = (sorted(map(tuple, remove_leaks(df, tests, shard_words=n).collect())) for n in (10**6, 1))
    assert whole == parts and [r[0] for r in whole] == [0, 2, 4]
