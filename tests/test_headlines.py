"""Headline jobs: exact answers against their SQL statements, brute-force text checks, model properties."""

from __future__ import annotations

import collections
import os
import string

import pytest

from compare import assert_same_rows
from quarry.plans import headlines as N

EXACT = [
    (N.concat_text, N.CONCAT_TEXT_SQL),
    (N.tokens, N.TOKENS_SQL),
    (N.word_counts, N.WORD_COUNTS_SQL),
    (N.date_split, N.DATE_SPLIT_SQL),
    (N.label_index, N.LABEL_INDEX_SQL),
    (N.with_quotes, N.WITH_QUOTES_SQL),
    (N.label_audit, N.LABEL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _python_bigrams(row, stop):
    text = " ".join(" " if row[f"top{i}"] is None else row[f"top{i}"] for i in range(1, 26))
    text = text.translate(str.maketrans(string.punctuation, " " * 32))
    words = [w for w in text.split(" ") if len(w) >= 2]
    kept = [w for w in words if w.lower() not in stop]
    return [f"{a} {b}" for a, b in zip(kept, kept[1:])]


@pytest.fixture(scope="module")
def brute(spark, odd_dir):
    from pyspark.ml.feature import StopWordsRemover

    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    assert len(stop) >= 170
    raw = N.raw_headlines(spark, odd_dir).collect()
    distinct = {(r.feed_id, r.news_date): r for r in raw}
    return stop, raw, distinct


def test_bigrams_match_brute_force(spark, odd_dir, brute):
    stop, _, distinct = brute
    got = {(r.feed_id, r.news_date): list(r.bigrams) for r in N.stopword_bigrams(spark, odd_dir).collect()}
    assert got.keys() == distinct.keys()
    for k, r in distinct.items():
        assert got[k] == _python_bigrams(r.asDict(), stop), k


def test_vocabulary_matches_brute_force(spark, odd_dir, brute):
    stop, _, distinct = brute
    occ, rows = collections.Counter(), collections.Counter()
    for (fid, d), r in distinct.items():
        if d < N.CUTOFF:
            b = _python_bigrams(r.asDict(), stop)
            occ.update(b)
            rows.update(set(b))
    expected = sorted(occ, key=lambda t: (-occ[t], t.encode()))[:1000]
    got = N.bigram_vocabulary(spark, odd_dir).orderBy("rank").collect()
    assert [r.bigram for r in got] == expected
    assert [r.rank for r in got] == list(range(len(expected)))
    assert all(r.n_occurrences == occ[r.bigram] and r.n_rows == rows[r.bigram] for r in got)


def test_heavy_bigrams_bounds(spark, odd_dir, brute):
    stop, raw, _ = brute
    occ = collections.Counter()
    for r in raw:
        occ.update(_python_bigrams(r.asDict(), stop))
    n = sum(occ.values())
    got = {r.bigram: r.est_count for r in N.heavy_bigrams_approx(spark, odd_dir).collect()}
    assert {t for t, c in occ.items() if c >= 0.002 * n} <= set(got)
    assert all(occ[t] >= 0.001 * n and abs(c - occ[t]) <= 0.0005 * n for t, c in got.items())


def test_forest_tuning_and_job(spark, sf001):
    grid = N.forest_tuning(spark, sf001).collect()
    assert sorted((r.num_trees, r.max_depth) for r in grid) == [(2, 2), (2, 5), (5, 2), (5, 5)]
    assert sum(r.is_best for r in grid) == 1 and all(0 <= r.mean_auc <= 1 for r in grid)
    job = N.direction_job(spark, sf001).first()
    best = [r for r in grid if r.is_best][0]
    assert (job.best_num_trees, job.best_max_depth) == (best.num_trees, best.max_depth)
    assert job.vocab_size <= 1000 and 0 <= job.test_auc <= 1
    scores = N.test_scores(spark, sf001).collect()
    assert len(scores) == job.n_test == len({(s.feed_id, s.news_date) for s in scores})
    assert all(s.news_date >= N.CUTOFF and 0 <= s.probability <= 1 for s in scores)
    assert all(s.prediction == (1.0 if s.probability > 0.5 else 0.0) for s in scores)


def test_direction_job_reports_consistent_counts(spark, sf001):
    split = {r.split: r.n_rows for r in N.date_split(spark, sf001).collect()}
    job = N.direction_job(spark, sf001).first()
    assert (job.n_train, job.n_test) == (split["train"], split["test"])


def test_direction_words_over_lists(spark, odd_dir):
    """Every word's rows and rises, counted over the tokens in plain Python."""
    from collections import Counter

    from pyspark.ml.feature import StopWordsRemover

    from quarry.plans import headlines

    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    rows = headlines.tokens(spark, odd_dir).collect()
    seen, rises = Counter(), Counter()
    for r in rows:
        kept = {w for w in r.words if w.lower() not in stop}
        seen.update(kept)
        rises.update(kept if r.label == 1 else ())
    rose = sum(r.label == 1 for r in rows) / len(rows)
    got = headlines.direction_words(spark, odd_dir).collect()
    assert {r.word: (r.n_rows, r.n_up) for r in got} == {w: (n, rises[w]) for w, n in seen.items()}
    assert all(abs(r.lift - r.n_up / r.n_rows / rose) < 1e-9 for r in got)
