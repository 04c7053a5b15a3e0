"""Churn jobs: exact answers against their SQL statements, and properties of the fitted trees."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from quarry.plans import churn as C

EXACT = [
    (C.clean_feature_rows, C.CLEAN_FEATURES_SQL),
    (C.describe_both, C.DESCRIBE_SQL),
    (C.class_balance, C.CLASS_BALANCE_SQL),
    (C.feature_correlations, C.FEATURE_CORRELATIONS_SQL),
    (C.fill_and_replace, C.FILL_AND_REPLACE_SQL),
    (C.state_churn_rates, C.STATE_CHURN_RATES_SQL),
    (C.top_service_callers, C.TOP_SERVICE_CALLERS_SQL),
    (C.rule_auc_from_labels, C.RULE_AUC_FROM_LABELS_SQL),
    (C.service_calls_auc, C.SERVICE_CALLS_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_prune_drops_the_charge_columns(spark, sf001):
    rows = {r.column_name: (r.kept, r.dropped_for) for r in C.prune_correlated(spark, sf001).collect()}
    dropped = {c for c, (kept, _) in rows.items() if not kept}
    assert dropped == {"total_day_charge", "total_eve_charge", "total_night_charge", "total_intl_charge"}
    assert rows["total_day_charge"][1] == "total_day_minutes"


def test_test_scores_properties(spark, sf001):
    rows = C.test_scores(spark, sf001).collect()
    ids = [r.account_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_untuned_summary_properties(spark, sf001):
    r = C.untuned_tree_summary(spark, sf001).first()
    assert r.tree_depth <= 5 and r.num_nodes % 2 == 1 and r.num_nodes <= 63
    assert 0.5 < r.auc_labels <= 1 and 0.5 < r.auc_probability <= 1


def test_depth_tuning_and_job(spark, sf001):
    rows = C.depth_tuning(spark, sf001).collect()
    assert sorted(r.max_depth for r in rows) == list(range(2, 8))
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    top = max(r.mean_auc for r in rows)
    assert best[0].mean_auc == top and best[0].max_depth == min(r.max_depth for r in rows if r.mean_auc == top)
    job = C.training_job(spark, sf001).first()
    assert job.best_depth == best[0].max_depth
    assert job.tree_depth <= job.best_depth and job.num_nodes % 2 == 1
    assert job.num_nodes <= 2 ** (job.tree_depth + 1) - 1
    assert 0 <= job.auc_untuned <= 1 and 0 <= job.auc_tuned <= 1


def test_feature_importance(spark, sf001):
    rows = C.tree_feature_importance(spark, sf001).collect()
    assert [r.rank for r in rows] == list(range(1, 14)) and {r.feature for r in rows} == set(C.FEATURES)
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9 and all(r.importance >= 0 for r in rows)
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)


def test_calibration_bands_by_hand(spark):
    rows = [(0.0, 0), (0.05, 1), (0.3, 1), (0.7, 0), (0.95, 1), (1.0, 1)]
    got = C.calibration(spark.createDataFrame(rows, "probability double, label int")).orderBy("band").collect()
    assert [(r.band, r.n_accounts, r.n_churned, r.observed_rate) for r in got] == [(0, 2, 1, 0.5), (3, 1, 1, 1.0), (7, 1, 0, 0.0), (9, 2, 2, 1.0)]
    assert got[0].mean_probability == 0.025


def test_calibration_covers_all_scored_accounts(spark, sf001):
    got = C.probability_calibration(spark, sf001).collect()
    assert sum(r.n_accounts for r in got) == C.test_scores(spark, sf001).count()
    assert all(r.band / 10 - 1e-9 <= r.mean_probability <= (r.band + 1) / 10 + 1e-9 for r in got)
