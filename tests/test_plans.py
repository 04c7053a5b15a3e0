"""Physical plans: pushdown, pruning, top-k, window group limits, single scans, no Python in native paths."""

from __future__ import annotations

import contextlib
import io
import re

from quarry.plans import churn, headlines, petitions


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def nodes(text: str, name: str) -> int:
    """How many operators named ``name`` the plan has (from its numbered node details)."""
    return len(re.findall(rf"^\(\d+\) {re.escape(name)}\b", text, flags=re.M))


def test_flagship_pushes_filters_and_prunes_columns(spark, sf001):
    text = plan(petitions.top_certified_employers(spark, sf001))
    assert "EqualTo(case_status,CERTIFIED)" in text and "IsNotNull(employer_name)" in text
    assert re.search(r"ReadSchema: struct<case_status:string,employer_name:string>", text)
    assert "TakeOrderedAndProject" in text
    assert nodes(text, "HashAggregate") == 2 and nodes(text, "Exchange") == 1


def test_per_year_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(petitions.top_certified_employers_each_year(spark, sf001))
    assert nodes(text, "WindowGroupLimit") == 2


def test_profiles_scan_once(spark, sf001):
    for df in (petitions.null_profile(spark, sf001), petitions.wage_describe(spark, sf001),
               petitions.cast_failures(spark, sf001), petitions.status_checks(spark, sf001)):
        assert nodes(plan(df), "Scan parquet") == 1


def test_native_text_paths_run_no_python(spark, sf001):
    for df in (headlines.tokens(spark, sf001), headlines.word_counts(spark, sf001),
               petitions.employer_name_variants(spark, sf001), churn.clean_feature_rows(spark, sf001)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_python_udf_form_uses_arrow(spark, sf001):
    text = plan(headlines.tokens_python_udf(spark, sf001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_lookup_join_broadcasts_the_literal_table(spark, sf001):
    text = plan(petitions.status_group_counts(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
