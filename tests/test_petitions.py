"""Petition jobs: exact answers against their SQL statements, laws, and approximate bounds."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from quarry.plans import petitions as P
from quarry.sources.tables import PETITIONS_RAW_SCHEMA
from test_plans import plan

EXACT = [
    (P.top_certified_employers, P.TOP_CERTIFIED_EMPLOYERS_SQL),
    (P.top_certified_employers_in_year, P.TOP_CERTIFIED_EMPLOYERS_2016_SQL),
    (P.top_certified_employers_each_year, P.TOP_CERTIFIED_EMPLOYERS_EACH_YEAR_SQL),
    (P.top_certified_worksites, P.TOP_CERTIFIED_WORKSITES_SQL),
    (P.top_certified_job_titles, P.TOP_CERTIFIED_JOB_TITLES_SQL),
    (P.latest_filings, P.LATEST_FILINGS_SQL),
    (P.status_values, P.STATUS_VALUES_SQL),
    (P.status_checks, P.STATUS_CHECKS_SQL),
    (P.employer_certification_rates, P.EMPLOYER_CERTIFICATION_RATES_SQL),
    (P.worksite_state_counts, P.WORKSITE_STATE_COUNTS_SQL),
    (P.certified_wage_total_by_year, P.CERTIFIED_WAGE_TOTAL_BY_YEAR_SQL),
    (P.wage_by_state, P.WAGE_BY_STATE_SQL),
    (P.wage_outliers, P.WAGE_OUTLIERS_SQL),
    (P.employer_filing_cohorts, P.EMPLOYER_FILING_COHORTS_SQL),
    (P.full_time_flag_counts, P.FULL_TIME_FLAG_COUNTS_SQL),
    (P.employer_name_contains, P.EMPLOYER_NAME_CONTAINS_SQL),
    (P.status_group_counts, P.STATUS_GROUP_COUNTS_SQL),
    (P.employer_name_variants, P.EMPLOYER_NAME_VARIANTS_SQL),
    (P.employer_status_crosstab, P.EMPLOYER_STATUS_CROSSTAB_SQL),
    (P.year_status_crosstab, P.YEAR_STATUS_CROSSTAB_SQL),
    (P.duplicate_audit, P.DUPLICATE_AUDIT_SQL),
    (P.null_profile, P.NULL_PROFILE_SQL),
    (P.wage_describe, P.WAGE_DESCRIBE_SQL),
    (P.cast_failures, P.CAST_FAILURES_SQL),
    (P.sample_tenth, P.SAMPLE_TENTH_SQL),
    (P.export_by_year, P.EXPORT_BY_YEAR_SQL),
    (P.top_certified_employers_sql, P.TOP_CERTIFIED_EMPLOYERS_SQL),
    (P.job_title_trend, P.JOB_TITLE_TREND_SQL),
    (P.job_title_top_states, P.JOB_TITLE_TOP_STATES_SQL),
    (P.job_title_top_occupations, P.JOB_TITLE_TOP_OCCUPATIONS_SQL),
    (P.top_filing_employers_each_year, P.TOP_FILING_EMPLOYERS_EACH_YEAR_SQL),
    (P.null_profile_by_year, P.NULL_PROFILE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _exact(spark, data_dir, sql):
    from compare import duckdb_rows

    return duckdb_rows(sql, data_dir)[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_employers_within_bounds(spark, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = dict(_exact(spark, data_dir, "SELECT employer_name, count(*) FROM visa_petitions WHERE employer_name IS NOT NULL GROUP BY 1"))
    n = sum(exact.values())
    got = {r.employer_name: r.est_count for r in P.heavy_employers_approx(spark, data_dir).collect()}
    assert {e for e, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[e] >= 0.005 * n and abs(c - exact[e]) <= 0.001 * n for e, c in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = f"""WITH {P.TYPED_PETITIONS_SQL[1:]}
      SELECT "year", count(*), count(DISTINCT employer_name) FROM typed WHERE "year" IS NOT NULL GROUP BY 1
      UNION ALL SELECT NULL, count(*), count(DISTINCT employer_name) FROM typed"""
    exact = {r[0]: (r[1], r[2]) for r in _exact(spark, data_dir, sql)}
    got = {r.year: (r.n_rows, r.approx_employers) for r in P.approx_distinct_employers(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for y, (n, d) in exact.items():
        assert got[y][0] == n and abs(got[y][1] - d) <= 0.05 * d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wage_quantiles_rank_error(spark, folder):
    import math
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sql = f"""WITH {P.TYPED_PETITIONS_SQL[1:]}
      SELECT "year", list(prevailing_wage ORDER BY prevailing_wage) FROM typed
      WHERE case_status = 'CERTIFIED' AND "year" IS NOT NULL AND prevailing_wage IS NOT NULL GROUP BY 1"""
    wages = {r[0]: r[1] for r in _exact(spark, data_dir, sql)}
    for r in P.wage_quantiles_by_year(spark, data_dir).collect():
        w = wages[r.year]
        assert r.n_wages == len(w)
        for q, v in ((0.5, r.wage_p50), (0.9, r.wage_p90)):
            target = math.ceil(q * len(w))
            ranks = [i + 1 for i, x in enumerate(w) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(w) + 1


def test_typed_load_replaces_output(spark, odd_dir, scratch):
    out = f"{scratch}/typed"
    first = P.typed_load(spark, odd_dir, out).count()
    assert P.typed_load(spark, odd_dir, out).count() == first == spark.read.parquet(f"{odd_dir}/visa_petitions.parquet").count()


def test_export_reads_back_every_row(spark, odd_dir, scratch):
    import os

    out = f"{scratch}/export"
    report = P.export_by_year(spark, odd_dir, out)
    raw = spark.read.parquet(f"{odd_dir}/visa_petitions.parquet")
    assert report.agg(F.sum("n_rows")).first()[0] == raw.count()
    back = P.read_export(spark, out)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    folders = sorted(f for f in os.listdir(out) if f.startswith("year_folder="))
    years = {r.year for r in raw.select("year").distinct().collect()}
    assert len(folders) == len(years) and ("year_folder=__HIVE_DEFAULT_PARTITION__" in folders) == (None in years)


def test_export_keeps_empty_and_null_year_apart(spark, scratch):
    """Made-up rows: an empty year text and a NULL year must come back as they went in."""
    import datetime as dt

    from quarry.sources.tables import PETITIONS_RAW_SCHEMA

    rows = [(1, "CERTIFIED", "A", None, None, "Y", "1", "", None, None, None, dt.datetime(2016, 1, 1)),
            (2, "DENIED", "B", None, None, "N", "2", None, None, None, None, dt.datetime(2016, 1, 2)),
            (3, "DENIED", "C", None, None, "N", "3", "2016", None, None, None, dt.datetime(2016, 1, 3))]
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    spark.createDataFrame(rows, PETITIONS_RAW_SCHEMA).write.parquet(f"{src}/visa_petitions.parquet")
    report = {r.year: r.n_rows for r in P.export_by_year(spark, src, os.path.join(scratch, "out")).collect()}
    assert report == {"": 1, None: 1, "2016": 1}


def test_profile_agrees_with_null_profile(spark, odd_dir):
    prof = {r.column_name: r for r in P.petitions_profile(spark, odd_dir).collect()}
    nulls = {r.column_name: r for r in P.null_profile(spark, odd_dir).collect()}
    assert list(prof) == [c for c in nulls if c != "*"]
    for c, r in prof.items():
        assert r.non_missing == nulls[c].present and r.n_complete_rows == nulls["*"].present
    assert prof["full_time_position"].min_value is None and prof["employer_name"].mean is None
    assert prof["submitted_at"].min_value.endswith("Z")


def test_profile_figures_against_sql(spark, odd_dir):
    prof = {r.column_name: r for r in P.petitions_profile(spark, odd_dir).collect()}
    (n_rows, n_distinct), = _exact(spark, odd_dir, "SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM visa_petitions)) FROM visa_petitions")
    assert all(r.n_rows == n_rows and r.n_distinct_rows == n_distinct for r in prof.values())
    desc = {r.column_name: r for r in P.wage_describe(spark, odd_dir).collect()}
    for c in ("prevailing_wage", "year", "lon", "lat"):
        assert math.isclose(prof[c].mean, desc[c].mean, rel_tol=1e-9)
        assert float(prof[c].min_value) == desc[c].min_value and float(prof[c].max_value) == desc[c].max_value
    (lo, hi), = _exact(spark, odd_dir, "SELECT min(employer_name), max(employer_name) FROM visa_petitions")
    assert (prof["employer_name"].min_value, prof["employer_name"].max_value) == (lo, hi)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_load_round_trip(spark, folder, scratch):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = P.typed_load(spark, data_dir, f"{scratch}/typed")
    assert_same_rows(got, f"WITH {P.TYPED_PETITIONS_SQL[1:]} SELECT * FROM typed", data_dir)


def test_duplicate_audit_of_odd_rows(spark, scratch):
    """Null, empty text, bounds between columns, case, white space and microseconds all tell rows apart."""
    late = dt.datetime(2016, 1, 1, 0, 0, 0, 1)
    contents = [("A", "B", None), ("AB", "", None), ("AB", None, None), ("", "AB", None), (None, "AB", None), ("a", "B", None), ("A ", "B", None),
                ("-", None, None), (None, "-", None), ("A", "B", late), ("A", "B", late.replace(microsecond=2)), (None, None, None)]
    rows = [(i, *c) for i, c in enumerate(contents)]
    rows += [(0, *contents[0]), (0, *contents[0]), (50, *contents[0]), (51, *contents[-1]), (0, *contents[1]), (None, *contents[2]), (None, *contents[2])]
    raw = [(case, status, name, *[None] * 8, at) for case, status, name, at in rows]
    spark.createDataFrame(raw, PETITIONS_RAW_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/visa_petitions.parquet")
    assert tuple(P.duplicate_audit(spark, scratch).first()) == (19, 16, 14, 12, 3, 4)


def test_duplicate_audit_of_no_rows(spark, scratch):
    spark.createDataFrame([], PETITIONS_RAW_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/visa_petitions.parquet")
    assert tuple(P.duplicate_audit(spark, scratch).first()) == (0,) * 6


def test_duplicate_audit_shuffles_no_text(spark, sf001):
    shuffled = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan(P.duplicate_audit(spark, sf001)), flags=re.M)
    assert shuffled and not any("employer_name" in columns for columns in shuffled)
