import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import toxicity
from quarry.llm.toxicity import THRESHOLD, Entries, document_toxicity, fit, fit_weights, score_texts, swapped, window_buckets

# Groups, insults and sentences are made up for the tests.
GROUPS = (("martians", "venusians", "saturnians", "plutonians"),)
INSULTS = ("zorkbrain", "gloopface", "snarfhead")
PLAIN = "the a near garden market people evening river visit bring open many quiet bread music winter paper".split()


def sentences(n, seed=1):
    """Insults are mostly aimed at martians, who are seldom named otherwise."""
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices(PLAIN, k=12)
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(12)] = rng.choice(INSULTS)
        if rng.random() < (0.9 if toxic else 0.02):
            words[rng.randrange(12)] = "martians"
        elif rng.random() < 0.3:
            words[rng.randrange(12)] = rng.choice(GROUPS[0][1:])
        yield i, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def tables(spark):
    rows = list(sentences(1200))
    return (spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
            spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))


def test_swaps_make_neutral_mentions_harmless(tables):
    neutral = [f"the {a} visit martians near the {b}" for a in PLAIN for b in PLAIN]
    insult = [f"the {a} venusians bring {i} bread" for a in PLAIN for i in INSULTS]
    free, held = (fit(*tables, identity_terms=GROUPS, swap_penalty=p) for p in (0.0, 3.0))
    wrong = [np.mean([m.score(t) >= THRESHOLD for t in neutral]) for m in (free, held)]
    assert wrong[0] > 0.5 and wrong[1] < 0.02
    assert min(map(held.score, insult)) >= THRESHOLD
    change = [np.mean([abs(m.score(t) - m.score(swapped(t, GROUPS))) for t in neutral]) for m in (free, held)]
    assert change[1] < change[0] / 5


def test_fit_reaches_the_minimum():
    """The gradient of the stated loss, taken by differences, is near zero."""
    rng = np.random.default_rng(2)
    x, changes = rng.random((60, 4)) * (rng.random((60, 4)) < 0.7), rng.random((9, 4))
    toxic, weight = (rng.random(60) < 0.4).astype(float), rng.random(60) + 1
    w, b = fit_weights(Entries(x, 4), toxic, weight, Entries(changes, 4), 0.7, 0.01, 4000)

    def loss(v):
        z = x @ v[:4] + v[4]
        fit_loss = (weight * (np.log1p(np.exp(z)) - toxic * z)).sum() / weight.sum()
        return fit_loss + 0.7 * np.mean((changes @ v[:4]) ** 2) + 0.005 * (v[:4] ** 2).sum()

    at = np.append(w, b).astype(float)
    for i in range(5):
        step = np.eye(5)[i] * 1e-4
        assert abs(loss(at + step) - loss(at - step)) / 2e-4 < 1e-3


def test_windows_stay_in_words_and_blocks_change_nothing(monkeypatch):
    text = "Ab cdefgh, ijklmnopq-rst é" * 40
    whole = Counter(np.concatenate(list(window_buckets(text))).tolist())
    raw = b" " + text.lower().encode().translate(toxicity.SPELLED) + b" "
    plain = [raw[i:i + n] for n in toxicity.WINDOWS for i in range(len(raw) - n + 1) if b" " not in raw[i + 1:i + n - 1]]
    assert sorted(whole.values()) == sorted(Counter(plain).values())
    monkeypatch.setattr(toxicity, "BLOCK", 50)
    assert Counter(np.concatenate(list(window_buckets(text))).tolist()) == whole


def test_held_out_documents(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(toxic) > 0.9 and np.mean(clean) < 0.01


def test_odd_texts_and_labels(spark, tables):
    docs, labels = tables
    odd = spark.createDataFrame([(None, 1), (5, None), (10**12, 1), (4, 1)], "doc_id long, toxic int")
    model = fit(docs, labels.union(odd), GROUPS)
    texts = [None, "", "?", "x" * 3_000_000, "quiet bread " * 200_000 + " gloopface snarfhead zorkbrain"]
    rows = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)] + [(None, "", 1.0)], "doc_id long, text string, score double")
    scores = {r.doc_id: r.score for r in score_texts(rows, model).collect()}
    assert scores[0] == scores[1] == scores[None] < THRESHOLD and scores[3] < THRESHOLD <= scores[4]


def test_without_examples_of_both_kinds(spark, tables):
    docs, labels = tables
    assert {r.score for r in score_texts(docs, fit(docs, labels.where("toxic = 0"))).collect()} == {0.0}
    assert {r.score for r in score_texts(docs, fit(docs, labels.where("toxic = 1"))).collect()} == {1.0}
    assert score_texts(docs.limit(0), fit(docs.limit(0), labels)).collect() == []
