"""Jobs over the work-visa petitions table.

The raw table arrives with every field but the case number and arrival time as text. Jobs
either count the raw text exactly (top-k reports, status checks, crosstabs) or first type
it with :func:`typed_petitions`, whose lenient casts turn bad text into NULL.

Scale notes. Filters on ``case_status`` and ``employer_name`` are pushed into the Parquet
scan and only the named columns are read. Counts per employer aggregate partially in every
task, so one employer with a tenth of all rows costs one partial count per task, not a hot
reducer. Top-k reports plan as ``TakeOrderedAndProject``.

Each job with a fixed answer has an equivalent SQL statement beside it (a ``*_SQL`` constant written for
DuckDB over the raw table registered as ``visa_petitions``); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.casts import lenient_double, lenient_flag, lenient_integral
from quarry.functions.hashing import md5_bucket, sha256_digest
from quarry.functions.numbers import round_significant, round_significant_sql
from quarry.functions.text import last_part, name_key
from quarry.operators import approx, profiling, relational
from quarry.sources import tables

CERTIFIED = "CERTIFIED"

# Outcome group of each case status, for the lookup join: (status, outcome).
STATUS_OUTCOMES = [
    ("CERTIFIED", "approved"),
    ("CERTIFIED-WITHDRAWN", "approved"),
    ("DENIED", "refused"),
    ("REJECTED", "refused"),
    ("INVALIDATED", "refused"),
    ("WITHDRAWN", "withdrawn"),
]


def raw_petitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw petitions with the declared all-text schema (no inference)."""
    return tables.read_table(spark, data_dir, "visa_petitions", declared=True)


def typed_fields() -> dict[str, Column]:
    """The columns that get another type than text, and how."""
    return {
        "full_time_position": lenient_flag("full_time_position"),
        "prevailing_wage": lenient_integral("prevailing_wage", "bigint"),
        "year": lenient_integral("year", "smallint"),
        "lon": lenient_double("lon"),
        "lat": lenient_double("lat"),
    }


def typed_petitions(raw: DataFrame) -> DataFrame:
    """Type the flag, wage, year and coordinates leniently; other columns are copied unchanged.

    full_time_position -> boolean (Y/YES/T/TRUE/1, N/NO/F/FALSE/0, case and white space
    ignored), prevailing_wage -> bigint and year -> smallint (decimal text truncated toward
    zero), lon and lat -> double. Text that does not read becomes NULL; no row is dropped.
    """
    typed = typed_fields()
    return raw.select(*(typed[c].alias(c) if c in typed else c for c in tables.PETITIONS_RAW_SCHEMA.fieldNames()))


def filing_year(c="year"):
    return lenient_integral(c, "smallint")


def wage_bigint(c="prevailing_wage"):
    return lenient_integral(c, "bigint")


# DuckDB form of typed_petitions, shared by the SQL statements below.
TYPED_PETITIONS_SQL = """
typed AS (
  SELECT case_id, case_status, employer_name, soc_name, job_title,
         CASE WHEN upper(trim(full_time_position)) IN ('Y','YES','T','TRUE','1') THEN TRUE
              WHEN upper(trim(full_time_position)) IN ('N','NO','F','FALSE','0') THEN FALSE END AS full_time_position,
         TRY_CAST(trunc(TRY_CAST(prevailing_wage AS DECIMAL(38,18))) AS BIGINT) AS prevailing_wage,
         TRY_CAST(trunc(TRY_CAST("year" AS DECIMAL(38,18))) AS SMALLINT) AS "year",
         worksite,
         CASE WHEN isfinite(TRY_CAST(lon AS DOUBLE)) THEN TRY_CAST(lon AS DOUBLE) END AS lon,
         CASE WHEN isfinite(TRY_CAST(lat AS DOUBLE)) THEN TRY_CAST(lat AS DOUBLE) END AS lat,
         submitted_at
  FROM visa_petitions
)"""


# ---------------------------------------------------------------- top-k reports


def top_certified_employers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` employers with the most certified petitions over all years.

    Exact employer text is the key (case and spaces matter) and repeated rows count every
    time. Ties go to the smaller name in binary order. Columns: rank, employer_name,
    certified_count.
    """
    rows = raw_petitions(spark, data_dir).where(
        (F.col("case_status") == CERTIFIED) & F.col("employer_name").isNotNull()
    )
    return relational.top_counts(rows, "employer_name", k, "certified_count")


TOP_CERTIFIED_EMPLOYERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY certified_count DESC, employer_name) AS INTEGER) AS rank,
       employer_name, certified_count
FROM (SELECT employer_name, CAST(count(*) AS BIGINT) AS certified_count
      FROM visa_petitions WHERE case_status = 'CERTIFIED' AND employer_name IS NOT NULL
      GROUP BY employer_name)
ORDER BY certified_count DESC, employer_name LIMIT 10
"""


def top_certified_employers_in_year(spark: SparkSession, data_dir: str, year: int = 2016, k: int = 10) -> DataFrame:
    """As :func:`top_certified_employers`, for petitions whose year text reads as ``year``."""
    rows = raw_petitions(spark, data_dir).where(
        (F.col("case_status") == CERTIFIED) & F.col("employer_name").isNotNull() & (filing_year() == year)
    )
    return relational.top_counts(rows, "employer_name", k, "certified_count")


TOP_CERTIFIED_EMPLOYERS_2016_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]}
SELECT CAST(row_number() OVER (ORDER BY certified_count DESC, employer_name) AS INTEGER) AS rank,
       employer_name, certified_count
FROM (SELECT employer_name, CAST(count(*) AS BIGINT) AS certified_count
      FROM typed WHERE case_status = 'CERTIFIED' AND employer_name IS NOT NULL AND "year" = 2016
      GROUP BY employer_name)
ORDER BY certified_count DESC, employer_name LIMIT 10
"""


def top_certified_employers_each_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every filing year, the ``k`` employers with the most certified petitions.

    The per-(year, employer) counts are ranked with ``row_number`` and a ``rank <= k``
    filter, which Spark turns into a window group limit: each task keeps its k best rows per
    year before the shuffle. Columns: year, rank, employer_name, certified_count.
    """
    rows = (
        raw_petitions(spark, data_dir)
        .where((F.col("case_status") == CERTIFIED) & F.col("employer_name").isNotNull())
        .select(filing_year().alias("year"), "employer_name")
        .where(F.col("year").isNotNull())
    )
    return relational.top_counts_per_group(rows, "year", "employer_name", k, "certified_count")


TOP_CERTIFIED_EMPLOYERS_EACH_YEAR_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
counts AS (SELECT "year", employer_name, CAST(count(*) AS BIGINT) AS certified_count
           FROM typed WHERE case_status = 'CERTIFIED' AND employer_name IS NOT NULL AND "year" IS NOT NULL
           GROUP BY "year", employer_name),
ranked AS (SELECT "year", CAST(row_number() OVER (PARTITION BY "year" ORDER BY certified_count DESC, employer_name) AS INTEGER) AS rank,
                  employer_name, certified_count FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""


def top_certified_worksites(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` worksites with the most certified petitions; a NULL worksite is one group, sorted last."""
    rows = raw_petitions(spark, data_dir).where(F.col("case_status") == CERTIFIED)
    return relational.top_counts(rows, "worksite", k, "certified_count")


TOP_CERTIFIED_WORKSITES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY certified_count DESC, worksite NULLS LAST) AS INTEGER) AS rank,
       worksite, certified_count
FROM (SELECT worksite, CAST(count(*) AS BIGINT) AS certified_count
      FROM visa_petitions WHERE case_status = 'CERTIFIED' GROUP BY worksite)
ORDER BY certified_count DESC, worksite NULLS LAST LIMIT 10
"""


def top_certified_job_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` job titles with the most certified petitions; a NULL title is one group, sorted last."""
    rows = raw_petitions(spark, data_dir).where(F.col("case_status") == CERTIFIED)
    return relational.top_counts(rows, "job_title", k, "certified_count")


TOP_CERTIFIED_JOB_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY certified_count DESC, job_title NULLS LAST) AS INTEGER) AS rank,
       job_title, certified_count
FROM (SELECT job_title, CAST(count(*) AS BIGINT) AS certified_count
      FROM visa_petitions WHERE case_status = 'CERTIFIED' GROUP BY job_title)
ORDER BY certified_count DESC, job_title NULLS LAST LIMIT 10
"""


def latest_filings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most recently submitted distinct petitions, newest first, ties by case number.

    Exact repeats count once. Rows equal in case_id are copies, so (submitted_at, case_id)
    identifies a distinct row and its copies sort next to each other. ``dense_rank() <= k``
    keeps every copy of the ``k`` newest keys; Spark applies that filter inside each task
    before the single final task (a window group limit), so no full shuffle or sort of the
    table happens. The few kept copies are then de-duplicated.
    """
    raw = raw_petitions(spark, data_dir).select("case_id", "employer_name", "case_status", "submitted_at")
    order = [F.col("submitted_at").desc_nulls_last(), F.col("case_id").desc()]
    newest = raw.withColumn("_r", F.dense_rank().over(Window.orderBy(*order))).where(F.col("_r") <= k)
    distinct_rows = newest.drop("_r").distinct()
    full_order = order + [F.col("employer_name").asc(), F.col("case_status").asc()]
    return relational.top_k(distinct_rows, full_order, k)


LATEST_FILINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY submitted_at DESC, case_id DESC, employer_name, case_status) AS INTEGER) AS rank,
       case_id, employer_name, case_status, submitted_at
FROM (SELECT DISTINCT case_id, employer_name, case_status, submitted_at FROM visa_petitions)
ORDER BY submitted_at DESC, case_id DESC, employer_name, case_status LIMIT 20
"""


def status_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` distinct case status texts in ascending binary order, NULL first."""
    return relational.distinct_values(raw_petitions(spark, data_dir), "case_status", k, nulls_first=True)


STATUS_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY case_status NULLS FIRST) AS INTEGER) AS rank, case_status
FROM (SELECT DISTINCT case_status FROM visa_petitions)
ORDER BY case_status NULLS FIRST LIMIT 10
"""


# ---------------------------------------------------------------- counts and checks


def status_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of several exact-text status and flag predicates, all in one scan."""
    s, ft, w = F.col("case_status"), F.col("full_time_position"), F.col("prevailing_wage")
    return relational.count_matching(
        raw_petitions(spark, data_dir),
        {
            "n_status_na": s == "NA",
            "n_status_null": s.isNull(),
            "n_certified": s == CERTIFIED,
            "n_denied": s == "DENIED",
            "n_full_time_na": ft == "NA",
            "n_wage_na": w == "NA",
        },
    )


STATUS_CHECKS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE case_status = 'NA') AS BIGINT) AS n_status_na,
       CAST(count(*) FILTER (WHERE case_status IS NULL) AS BIGINT) AS n_status_null,
       CAST(count(*) FILTER (WHERE case_status = 'CERTIFIED') AS BIGINT) AS n_certified,
       CAST(count(*) FILTER (WHERE case_status = 'DENIED') AS BIGINT) AS n_denied,
       CAST(count(*) FILTER (WHERE full_time_position = 'NA') AS BIGINT) AS n_full_time_na,
       CAST(count(*) FILTER (WHERE prevailing_wage = 'NA') AS BIGINT) AS n_wage_na
FROM visa_petitions
"""


def employer_certification_rates(spark: SparkSession, data_dir: str, min_petitions: int = 100) -> DataFrame:
    """Per employer with at least ``min_petitions`` distinct petitions: filed, certified, denied, share.

    Exact repeated rows count once. Rows equal in case_id are copies of each other, so
    comparing the three columns is the same as comparing whole rows.
    """
    rows = raw_petitions(spark, data_dir).select("case_id", "employer_name", "case_status").distinct()
    s = F.col("case_status")
    return (
        rows.where(F.col("employer_name").isNotNull())
        .groupBy("employer_name")
        .agg(
            F.count(F.lit(1)).alias("n_petitions"),
            F.count_if(s == CERTIFIED).alias("n_certified"),
            F.count_if(s == "DENIED").alias("n_denied"),
        )
        .where(F.col("n_petitions") >= min_petitions)
        .withColumn("certified_share", F.col("n_certified") / F.col("n_petitions"))
    )


EMPLOYER_CERTIFICATION_RATES_SQL = """
SELECT employer_name, CAST(count(*) AS BIGINT) AS n_petitions,
       CAST(count(*) FILTER (WHERE case_status = 'CERTIFIED') AS BIGINT) AS n_certified,
       CAST(count(*) FILTER (WHERE case_status = 'DENIED') AS BIGINT) AS n_denied,
       count(*) FILTER (WHERE case_status = 'CERTIFIED') / count(*) AS certified_share
FROM (SELECT DISTINCT * FROM visa_petitions) d
WHERE employer_name IS NOT NULL
GROUP BY employer_name HAVING count(*) >= 100
"""


def worksite_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petitions and certified petitions per worksite state (text after the last comma) and year."""
    rows = raw_petitions(spark, data_dir).select(
        last_part("worksite", ",").alias("state"), filing_year().alias("year"), "case_status"
    )
    return rows.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_petitions"), F.count_if(F.col("case_status") == CERTIFIED).alias("n_certified")
    )


WORKSITE_STATE_COUNTS_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]}
SELECT CASE WHEN strpos(worksite, ',') > 0 THEN upper(trim(string_split(worksite, ',')[-1])) END AS state,
       "year", CAST(count(*) AS BIGINT) AS n_petitions,
       CAST(count(*) FILTER (WHERE case_status = 'CERTIFIED') AS BIGINT) AS n_certified
FROM typed GROUP BY 1, 2
"""


def certified_wage_total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum (as decimal(38,0)) and count of certified prevailing wages per filing year."""
    rows = (
        raw_petitions(spark, data_dir)
        .where(F.col("case_status") == CERTIFIED)
        .select(filing_year().alias("year"), wage_bigint().alias("wage"))
    )
    return rows.groupBy("year").agg(
        F.count("wage").alias("n_wages"), F.sum(F.col("wage").cast("decimal(38,0)")).alias("wage_total")
    )


CERTIFIED_WAGE_TOTAL_BY_YEAR_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]}
SELECT "year", CAST(count(prevailing_wage) AS BIGINT) AS n_wages,
       CAST(sum(CAST(prevailing_wage AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS wage_total
FROM typed WHERE case_status = 'CERTIFIED' GROUP BY "year"
"""


def full_time_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petitions per encoded full-time flag: 1.0, 0.0, or NULL for anything else."""
    rows = raw_petitions(spark, data_dir).select(lenient_flag("full_time_position").cast("double").alias("full_time"))
    return rows.groupBy("full_time").agg(F.count(F.lit(1)).alias("n_petitions"))


FULL_TIME_FLAG_COUNTS_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]}
SELECT CAST(full_time_position AS DOUBLE) AS full_time, CAST(count(*) AS BIGINT) AS n_petitions
FROM typed GROUP BY 1
"""


def employer_name_contains(spark: SparkSession, data_dir: str, term: str = "UNIVERSITY") -> DataFrame:
    """Petitions whose employer name contains ``term`` literally and case-sensitively."""
    return (
        raw_petitions(spark, data_dir)
        .where(F.col("employer_name").contains(term))
        .select("case_id", "employer_name", "case_status", "year")
    )


EMPLOYER_NAME_CONTAINS_SQL = """
SELECT case_id, employer_name, case_status, "year" FROM visa_petitions
WHERE strpos(employer_name, 'UNIVERSITY') > 0
"""


def status_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petitions and distinct employers per outcome group, through an inline status lookup."""
    lookup = relational.inline_table(spark, STATUS_OUTCOMES, "status string, outcome string")
    rows = raw_petitions(spark, data_dir).select("case_status", "employer_name")
    joined = relational.lookup_join(rows, lookup, "case_status", "status")
    return joined.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_petitions"), F.count_distinct("employer_name").alias("n_employers")
    )


STATUS_GROUP_COUNTS_SQL = """
WITH lookup(status, outcome) AS (VALUES ('CERTIFIED','approved'), ('CERTIFIED-WITHDRAWN','approved'),
  ('DENIED','refused'), ('REJECTED','refused'), ('INVALIDATED','refused'), ('WITHDRAWN','withdrawn'))
SELECT outcome, CAST(count(*) AS BIGINT) AS n_petitions, CAST(count(DISTINCT employer_name) AS BIGINT) AS n_employers
FROM visa_petitions p JOIN lookup l ON p.case_status = l.status GROUP BY outcome
"""


def employer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name keys (upper case, white space collapsed, one trailing dot dropped) spelled two or more ways.

    Columns: name_key, n_spellings (distinct raw names), n_petitions (rows). The distinct
    count is planned as a two-level aggregate on (key, name), so a key with a third of all
    rows is first reduced map-side to its few spellings.
    """
    rows = (
        raw_petitions(spark, data_dir)
        .where(F.col("employer_name").isNotNull())
        .select(name_key("employer_name").alias("name_key"), "employer_name")
    )
    per_spelling = rows.groupBy("name_key", "employer_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_petitions"))
        .where(F.col("n_spellings") >= 2)
    )


EMPLOYER_NAME_VARIANTS_SQL = r"""
WITH k AS (
  SELECT regexp_replace(trim(regexp_replace(upper(employer_name), '\s+', ' ', 'g')), '\.$', '') AS name_key, employer_name
  FROM visa_petitions WHERE employer_name IS NOT NULL)
SELECT name_key, CAST(count(DISTINCT employer_name) AS BIGINT) AS n_spellings, CAST(count(*) AS BIGINT) AS n_petitions
FROM k GROUP BY name_key HAVING count(DISTINCT employer_name) >= 2
"""


# ---------------------------------------------------------------- crosstabs


def employer_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petitions per exact employer text and case status, 0 for every absent pair."""
    rows = raw_petitions(spark, data_dir).select("employer_name", "case_status")
    return profiling.crosstab_long(rows, "employer_name", "case_status", "n_petitions")


EMPLOYER_STATUS_CROSSTAB_SQL = """
WITH e AS (SELECT DISTINCT employer_name FROM visa_petitions),
     s AS (SELECT DISTINCT case_status FROM visa_petitions),
     c AS (SELECT employer_name, case_status, count(*) AS n FROM visa_petitions GROUP BY 1, 2)
SELECT e.employer_name, s.case_status, CAST(coalesce(c.n, 0) AS BIGINT) AS n_petitions
FROM e CROSS JOIN s
LEFT JOIN c ON c.employer_name IS NOT DISTINCT FROM e.employer_name AND c.case_status IS NOT DISTINCT FROM s.case_status
"""


def year_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petitions per filing year (lenient smallint, NULL its own year) and case status, zeros included."""
    rows = raw_petitions(spark, data_dir).select(filing_year().alias("year"), "case_status")
    return profiling.crosstab_long(rows, "year", "case_status", "n_petitions")


YEAR_STATUS_CROSSTAB_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
     y AS (SELECT DISTINCT "year" FROM typed),
     s AS (SELECT DISTINCT case_status FROM typed),
     c AS (SELECT "year", case_status, count(*) AS n FROM typed GROUP BY 1, 2)
SELECT y."year", s.case_status, CAST(coalesce(c.n, 0) AS BIGINT) AS n_petitions
FROM y CROSS JOIN s
LEFT JOIN c ON c."year" IS NOT DISTINCT FROM y."year" AND c.case_status IS NOT DISTINCT FROM s.case_status
"""


# ---------------------------------------------------------------- profiles and audits


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct case numbers, distinct content (all but case_id), and the repeats.

    Rows are grouped once, keeping each distinct row's multiplicity (so the row count needs no
    second scan); the case-number and content counts then run over the distinct rows only. The
    SHA-256 digest of the content stands for it, so no text is shuffled, however long it is.
    """
    raw = raw_petitions(spark, data_dir)
    # a point in time is told by its microseconds: as text it would be ambiguous when clocks are put back
    content = [F.unix_micros(c) if kind == "timestamp" else F.col(c) for c, kind in raw.dtypes if c != "case_id"]
    distinct_rows = raw.groupBy("case_id", sha256_digest(*content).alias("content")).agg(F.count(F.lit(1)).alias("_copies"))
    row = distinct_rows.agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct("case_id").alias("n_distinct_case_ids"),
        F.count_distinct("content").alias("n_distinct_content"),
    )
    return row.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "n_distinct_rows",
        "n_distinct_case_ids",
        "n_distinct_content",
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_distinct_rows")).cast("bigint").alias("repeated_rows"),
        (F.col("n_distinct_rows") - F.col("n_distinct_content")).alias("repeated_content"),
    )


DUPLICATE_AUDIT_SQL = """
WITH a AS (
  SELECT (SELECT count(*) FROM visa_petitions) AS n_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM visa_petitions)) AS n_distinct_rows,
         (SELECT count(DISTINCT case_id) FROM visa_petitions) AS n_distinct_case_ids,
         (SELECT count(*) FROM (SELECT DISTINCT case_status, employer_name, soc_name, job_title, full_time_position,
                 prevailing_wage, "year", worksite, lon, lat, submitted_at FROM visa_petitions)) AS n_distinct_content)
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct_rows AS BIGINT) AS n_distinct_rows,
       CAST(n_distinct_case_ids AS BIGINT) AS n_distinct_case_ids, CAST(n_distinct_content AS BIGINT) AS n_distinct_content,
       CAST(n_rows - n_distinct_rows AS BIGINT) AS repeated_rows,
       CAST(n_distinct_rows - n_distinct_content AS BIGINT) AS repeated_content
FROM a
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed column the rows where it is present, plus '*' for rows complete in every column."""
    return profiling.presence_profile(typed_petitions(raw_petitions(spark, data_dir))).select(
        "column_name", "n_rows", "present", "missing"
    )


NULL_PROFILE_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
p AS (
  SELECT count(*) AS n_rows,
    count(case_id) AS case_id, count(case_status) AS case_status, count(employer_name) AS employer_name,
    count(soc_name) AS soc_name, count(job_title) AS job_title, count(full_time_position) AS full_time_position,
    count(prevailing_wage) AS prevailing_wage, count("year") AS "year", count(worksite) AS worksite,
    count(lon) AS lon, count(lat) AS lat, count(submitted_at) AS submitted_at,
    count(*) FILTER (WHERE case_id IS NOT NULL AND case_status IS NOT NULL AND employer_name IS NOT NULL
      AND soc_name IS NOT NULL AND job_title IS NOT NULL AND full_time_position IS NOT NULL
      AND prevailing_wage IS NOT NULL AND "year" IS NOT NULL AND worksite IS NOT NULL AND lon IS NOT NULL
      AND lat IS NOT NULL AND submitted_at IS NOT NULL) AS "*"
  FROM typed)
SELECT column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(present AS BIGINT) AS present,
       CAST(n_rows - present AS BIGINT) AS missing
FROM p UNPIVOT (present FOR column_name IN (case_id, case_status, employer_name, soc_name, job_title,
  full_time_position, prevailing_wage, "year", worksite, lon, lat, submitted_at, "*"))
"""


def wage_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of the typed wage, year, lon and lat; one scan."""
    typed = typed_petitions(raw_petitions(spark, data_dir))
    stats = profiling.describe_numeric(typed, ["prevailing_wage", "year", "lon", "lat"])
    return stats.withColumns({c: round_significant(c) for c in ("mean", "stddev")})


_RS = round_significant_sql
WAGE_DESCRIBE_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]}
SELECT 'prevailing_wage' AS column_name, CAST(count(prevailing_wage) AS BIGINT) AS n, {_RS('avg(prevailing_wage)')} AS mean,
       {_RS('stddev_samp(prevailing_wage)')} AS stddev, CAST(min(prevailing_wage) AS DOUBLE) AS min_value,
       CAST(max(prevailing_wage) AS DOUBLE) AS max_value FROM typed
UNION ALL
SELECT 'year', CAST(count("year") AS BIGINT), {_RS('avg("year")')}, {_RS('stddev_samp("year")')}, CAST(min("year") AS DOUBLE),
       CAST(max("year") AS DOUBLE) FROM typed
UNION ALL
SELECT 'lon', CAST(count(lon) AS BIGINT), {_RS('avg(lon)')}, {_RS('stddev_samp(lon)')}, min(lon), max(lon) FROM typed
UNION ALL
SELECT 'lat', CAST(count(lat) AS BIGINT), {_RS('avg(lat)')}, {_RS('stddev_samp(lat)')}, min(lat), max(lat) FROM typed
"""


def petitions_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, duplicate rows, complete rows and per typed column: non-missing, mean, stddev, min, max."""
    return profiling.table_profile(typed_petitions(raw_petitions(spark, data_dir)))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed column: present raw values, 'NA' markers, other values that fail the cast, and typed values.

    All five columns are validated in one scan.
    """
    raw = raw_petitions(spark, data_dir)
    typed = typed_fields()
    aggs = []
    for i, (c, t) in enumerate(typed.items()):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"_p{i}"),
            F.count_if(x == "NA").alias(f"_na{i}"),
            F.count_if(x.isNotNull() & (x != "NA") & t.isNull()).alias(f"_f{i}"),
            F.count(t).alias(f"_t{i}"),
        ]
    row = raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_p{i}").alias("n_present"),
            F.col(f"_na{i}").alias("n_na"),
            F.col(f"_f{i}").alias("n_failed"),
            F.col(f"_t{i}").alias("n_typed"),
        )
        for i, c in enumerate(typed)
    ]
    return row.select(F.inline(F.array(*entries)))


CAST_FAILURES_SQL = """
WITH pairs AS (
  SELECT full_time_position AS r_ft, prevailing_wage AS r_w, "year" AS r_y, lon AS r_lon, lat AS r_lat,
         CASE WHEN upper(trim(full_time_position)) IN ('Y','YES','T','TRUE','1','N','NO','F','FALSE','0') THEN 1 END AS t_ft,
         TRY_CAST(trunc(TRY_CAST(prevailing_wage AS DECIMAL(38,18))) AS BIGINT) AS t_w,
         TRY_CAST(trunc(TRY_CAST("year" AS DECIMAL(38,18))) AS SMALLINT) AS t_y,
         CASE WHEN isfinite(TRY_CAST(lon AS DOUBLE)) THEN TRY_CAST(lon AS DOUBLE) END AS t_lon,
         CASE WHEN isfinite(TRY_CAST(lat AS DOUBLE)) THEN TRY_CAST(lat AS DOUBLE) END AS t_lat
  FROM visa_petitions)
SELECT 'full_time_position' AS column_name, CAST(count(r_ft) AS BIGINT) AS n_present,
       CAST(count(*) FILTER (WHERE r_ft = 'NA') AS BIGINT) AS n_na,
       CAST(count(*) FILTER (WHERE r_ft IS NOT NULL AND r_ft <> 'NA' AND t_ft IS NULL) AS BIGINT) AS n_failed,
       CAST(count(t_ft) AS BIGINT) AS n_typed FROM pairs
UNION ALL SELECT 'prevailing_wage', count(r_w), count(*) FILTER (WHERE r_w = 'NA'),
       count(*) FILTER (WHERE r_w IS NOT NULL AND r_w <> 'NA' AND t_w IS NULL), count(t_w) FROM pairs
UNION ALL SELECT 'year', count(r_y), count(*) FILTER (WHERE r_y = 'NA'),
       count(*) FILTER (WHERE r_y IS NOT NULL AND r_y <> 'NA' AND t_y IS NULL), count(t_y) FROM pairs
UNION ALL SELECT 'lon', count(r_lon), count(*) FILTER (WHERE r_lon = 'NA'),
       count(*) FILTER (WHERE r_lon IS NOT NULL AND r_lon <> 'NA' AND t_lon IS NULL), count(t_lon) FROM pairs
UNION ALL SELECT 'lat', count(r_lat), count(*) FILTER (WHERE r_lat = 'NA'),
       count(*) FILTER (WHERE r_lat IS NOT NULL AND r_lat <> 'NA' AND t_lat IS NULL), count(t_lat) FROM pairs
"""


# ---------------------------------------------------------------- sampling


def sample_tenth(spark: SparkSession, data_dir: str, seed: str = "1234", per_10000: int = 1000) -> DataFrame:
    """A repeatable 10% sample: rows whose MD5 bucket of the case number is below 1000 of 10000.

    Every copy of a case is in or out together, and the result does not depend on partitioning.
    """
    raw = raw_petitions(spark, data_dir)
    return raw.where(md5_bucket(seed, "case_id") < per_10000).select(
        "case_id", "case_status", "employer_name", "year", "prevailing_wage"
    )


SAMPLE_TENTH_SQL = """
SELECT case_id, case_status, employer_name, "year", prevailing_wage FROM visa_petitions
WHERE CAST(('0x' || substr(md5('1234:' || CAST(case_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 1000
"""


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_employers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct employers per filing year, plus an overall row (year NULL).

    ``rollup`` computes the per-year and overall sketches in one aggregation.
    """
    rows = raw_petitions(spark, data_dir).select(filing_year().alias("year"), "employer_name")
    return approx.distinct_by_group_with_total(rows, "year", "employer_name", rsd, "approx_employers")


def wage_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of certified wages per year (rank error 1/10000)."""
    rows = (
        raw_petitions(spark, data_dir)
        .where(F.col("case_status") == CERTIFIED)
        .select(filing_year().alias("year"), wage_bigint().alias("wage"))
        .where(F.col("year").isNotNull() & F.col("wage").isNotNull())
    )
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_wages"),
        F.percentile_approx("wage", 0.5, 10000).alias("wage_p50"),
        F.percentile_approx("wage", 0.9, 10000).alias("wage_p90"),
    )


def wage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median certified wage per worksite state and filing year (rank error 1/10000), to compare regions.

    Rows without a wage, year or state are left out. Wages count as stated, hourly amounts included.
    """
    rows = (
        raw_petitions(spark, data_dir)
        .where(F.col("case_status") == CERTIFIED)
        .select(last_part("worksite", ",").alias("state"), filing_year().alias("year"), wage_bigint().alias("wage"))
        .dropna()
    )
    return rows.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_wages"), F.percentile_approx("wage", 0.5, 10000).alias("wage_p50")
    )


# Exact lower medians; the sketch gives the same for groups of up to 10,000 rows.
WAGE_BY_STATE_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
s AS (SELECT CASE WHEN strpos(worksite, ',') > 0 THEN upper(trim(string_split(worksite, ',')[-1])) END AS state, "year", prevailing_wage AS wage
      FROM typed WHERE case_status = 'CERTIFIED')
SELECT state, "year", count(*) AS n_wages, quantile_disc(wage, 0.5) AS wage_p50
FROM s WHERE state IS NOT NULL AND "year" IS NOT NULL AND wage IS NOT NULL GROUP BY ALL
"""


def wage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petitions whose wage is far outside its occupation's usual range, such as hourly amounts and typing errors.

    The range reaches one and a half times the distance between the exact quartiles below the
    first and above the third. Repeated rows count once; missing occupation names are one group.
    """
    rows = raw_petitions(spark, data_dir).select("case_id", "soc_name", wage_bigint().alias("wage")).where("wage IS NOT NULL").distinct()
    ranges = rows.groupBy(F.col("soc_name").alias("occupation")).agg(*(
        F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY wage)").cast("bigint").alias(name)
        for name, share in (("q1", 0.25), ("q3", 0.75))))
    reach = (F.col("q3") - F.col("q1")) * 1.5
    side = F.when(F.col("wage") < F.col("q1") - reach, "low").when(F.col("wage") > F.col("q3") + reach, "high")
    joined = rows.join(ranges, F.col("soc_name").eqNullSafe(F.col("occupation")))
    return joined.select("case_id", "soc_name", "wage", "q1", "q3", side.alias("side")).where("side IS NOT NULL")


WAGE_OUTLIERS_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
w AS (SELECT DISTINCT case_id, soc_name, prevailing_wage AS wage FROM typed WHERE prevailing_wage IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY soc_name ORDER BY wage) AS place, count(*) OVER (PARTITION BY soc_name) AS n FROM w),
q AS (SELECT soc_name, max(wage) FILTER (WHERE place = ceil(0.25 * n)) AS q1, max(wage) FILTER (WHERE place = ceil(0.75 * n)) AS q3
      FROM r GROUP BY soc_name)
SELECT case_id, w.soc_name, wage, q1, q3, CASE WHEN wage < q1 THEN 'low' ELSE 'high' END AS side
FROM w JOIN q ON w.soc_name IS NOT DISTINCT FROM q.soc_name
WHERE wage < q1 - 1.5 * (q3 - q1) OR wage > q3 + 1.5 * (q3 - q1)
"""


def employer_filing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers grouped by their first filing year, and how many of them file in each later year."""
    filed = raw_petitions(spark, data_dir).select("employer_name", filing_year().alias("year")).dropna().distinct()
    first = filed.groupBy("employer_name").agg(F.min("year").alias("cohort_year"))
    active = filed.join(first, "employer_name").groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("n_employers"))
    sizes = first.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("n_cohort"))
    # one row per year on either side
    spans = sizes.join(filed.select("year").distinct(), F.col("year") >= F.col("cohort_year"))
    n = F.coalesce("n_employers", F.lit(0))
    return spans.join(active, ["cohort_year", "year"], "left").select(
        "cohort_year", "year", n.alias("n_employers"), (n / F.col("n_cohort")).alias("retained_share"))


EMPLOYER_FILING_COHORTS_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
f AS (SELECT DISTINCT employer_name, year FROM typed WHERE employer_name IS NOT NULL AND year IS NOT NULL),
c AS (SELECT employer_name, min(year) AS cohort_year FROM f GROUP BY employer_name),
y AS (SELECT DISTINCT year FROM f)
SELECT cohort_year, y.year, count(f.year) AS n_employers, count(f.year) / count(*) AS retained_share
FROM c JOIN y ON y.year >= cohort_year LEFT JOIN f ON f.employer_name = c.employer_name AND f.year = y.year
GROUP BY cohort_year, y.year
"""


def heavy_employers_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Employers filing at least ``share`` of all petitions, with estimated counts, from a frequent-items sketch."""
    rows = raw_petitions(spark, data_dir).where(F.col("employer_name").isNotNull()).select("employer_name")
    return approx.heavy_hitters(rows, "employer_name", share).withColumnRenamed("item", "employer_name")


# ---------------------------------------------------------------- writes


def typed_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read raw petitions with the declared schema, type them, write the typed table, and read it back.

    The write replaces whatever the output folder held, so a re-run does not append. With no
    ``output_dir`` a fresh folder under the shared folder is used.
    """
    out = output_dir or tables.fresh_output_dir(spark, "petitions_typed")
    typed_petitions(raw_petitions(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def export_by_year(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every petition from the executors, one folder per raw year text, and report the folders.

    The folder value is the year text behind a fixed prefix ('t2016', 't' for empty text,
    the default folder for NULL), so every distinct text, the empty one included, gets its
    own folder and no folder name is read back as a number; the files keep the exact year
    text. The file commit protocol writes each task's files under an attempt folder and
    publishes them only when the task commits, so a retried or speculative task never
    leaves partial or doubled files. The report reads the folders back: rows and distinct
    case numbers per year text.
    """
    out = output_dir or tables.fresh_output_dir(spark, "petitions_by_year")
    raw = raw_petitions(spark, data_dir)
    folders = raw.withColumn("year_folder", F.concat(F.lit("t"), F.col("year")))
    folders.write.mode("overwrite").partitionBy("year_folder").parquet(out)
    back = read_export(spark, out)
    return back.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("case_id").alias("n_case_ids")
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a by-year export, exactly as they were written (raw columns, in table order)."""
    return spark.read.schema(tables.PETITIONS_RAW_SCHEMA).parquet(path).select(*tables.PETITIONS_RAW_SCHEMA.fieldNames())


EXPORT_BY_YEAR_SQL = """
SELECT "year", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT case_id) AS BIGINT) AS n_case_ids
FROM visa_petitions GROUP BY "year"
"""


# ---------------------------------------------------------------- SQL text over a named view

# Spark SQL for the flagship report over a named view of the raw petitions.
TOP_EMPLOYERS_VIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY certified_count DESC, employer_name) AS INT) AS rank,
       employer_name, certified_count
FROM (SELECT employer_name, count(employer_name) AS certified_count
      FROM {view}
      WHERE case_status = 'CERTIFIED' AND employer_name IS NOT NULL
      GROUP BY employer_name
      ORDER BY certified_count DESC, employer_name
      LIMIT {k})
"""


def top_certified_employers_sql(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The flagship report written as SQL text over a global view of the raw petitions.

    Catalyst plans the text exactly as it plans the DataFrame form: the filter reaches the
    scan, the count aggregates partially and the ordered limit is a top-k.
    """
    from quarry.sources.files import register_view

    view = register_view(raw_petitions(spark, data_dir), "visa_petitions", global_view=True)
    return spark.sql(TOP_EMPLOYERS_VIEW_SQL.format(view=view, k=int(k)))


def read_petitions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Petitions exported as CSV (header, quoted text, microsecond ISO timestamps), read with the declared schema."""
    from quarry.sources.files import scan_csv

    return scan_csv(spark, path, tables.PETITIONS_RAW_SCHEMA, multi_line=True)


# ---------------------------------------------------------------- job-title questions


def _title_matches(term: str):
    """Job title contains ``term``, ignoring case (titles are mostly upper case already)."""
    return F.upper(F.col("job_title")).contains(term.upper())


def job_title_trend(spark: SparkSession, data_dir: str, term: str = "DATA SCIENTIST") -> DataFrame:
    """Is the number of petitions for a job title growing? Per filing year: all petitions, those whose
    title contains ``term`` (any case), their share, and the change from the previous year.

    One aggregate per year; the change is a ``lag`` over the per-year rows (one row per year).
    """
    rows = raw_petitions(spark, data_dir).select(filing_year().alias("year"), _title_matches(term).alias("hit"))
    per_year = rows.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_petitions"), F.count_if(F.col("hit")).alias("n_matching")
    )
    prev = F.lag("n_matching").over(Window.orderBy("year"))
    return per_year.select(
        "year", "n_petitions", "n_matching",
        (F.col("n_matching") / F.col("n_petitions")).alias("share"),
        (F.col("n_matching") - prev).alias("change_from_previous_year"),
    )


JOB_TITLE_TREND_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
y AS (SELECT "year", count(*) AS n, count(*) FILTER (WHERE strpos(upper(job_title), 'DATA SCIENTIST') > 0) AS m
      FROM typed WHERE "year" IS NOT NULL GROUP BY 1)
SELECT "year", CAST(n AS BIGINT) AS n_petitions, CAST(m AS BIGINT) AS n_matching, m / n AS share,
       CAST(m - lag(m) OVER (ORDER BY "year") AS BIGINT) AS change_from_previous_year
FROM y
"""


def job_title_top_states(spark: SparkSession, data_dir: str, term: str = "DATA SCIENTIST", k: int = 10) -> DataFrame:
    """Which part of the country has the most petitions for a job title? The ``k`` worksite states
    (text after the worksite's last comma) with the most petitions whose title contains ``term``."""
    rows = (
        raw_petitions(spark, data_dir)
        .where(_title_matches(term))
        .select(last_part("worksite", ",").alias("state"))
        .where(F.col("state").isNotNull())
    )
    return relational.top_counts(rows, "state", k, "n_petitions")


JOB_TITLE_TOP_STATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_petitions DESC, state) AS INTEGER) AS rank, state, n_petitions
FROM (SELECT upper(trim(string_split(worksite, ',')[-1])) AS state, CAST(count(*) AS BIGINT) AS n_petitions
      FROM visa_petitions WHERE strpos(upper(job_title), 'DATA SCIENTIST') > 0 AND strpos(worksite, ',') > 0 GROUP BY 1)
ORDER BY n_petitions DESC, state LIMIT 10
"""


def job_title_top_occupations(spark: SparkSession, data_dir: str, term: str = "DATA SCIENTIST", k: int = 10) -> DataFrame:
    """Which occupations employ a job title most? The ``k`` occupation names (soc_name, exact text,
    the text NA included) with the most petitions whose title contains ``term``."""
    rows = raw_petitions(spark, data_dir).where(_title_matches(term) & F.col("soc_name").isNotNull())
    return relational.top_counts(rows, "soc_name", k, "n_petitions")


JOB_TITLE_TOP_OCCUPATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_petitions DESC, soc_name) AS INTEGER) AS rank, soc_name, n_petitions
FROM (SELECT soc_name, CAST(count(*) AS BIGINT) AS n_petitions FROM visa_petitions
      WHERE strpos(upper(job_title), 'DATA SCIENTIST') > 0 AND soc_name IS NOT NULL GROUP BY 1)
ORDER BY n_petitions DESC, soc_name LIMIT 10
"""


def top_filing_employers_each_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Which employers file the most petitions each year, whatever the outcome? Top ``k`` per filing year."""
    rows = (
        raw_petitions(spark, data_dir)
        .where(F.col("employer_name").isNotNull())
        .select(filing_year().alias("year"), "employer_name")
        .where(F.col("year").isNotNull())
    )
    return relational.top_counts_per_group(rows, "year", "employer_name", k, "n_petitions")


TOP_FILING_EMPLOYERS_EACH_YEAR_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
counts AS (SELECT "year", employer_name, CAST(count(*) AS BIGINT) AS n_petitions
           FROM typed WHERE employer_name IS NOT NULL AND "year" IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT "year", CAST(row_number() OVER (PARTITION BY "year" ORDER BY n_petitions DESC, employer_name) AS INTEGER) AS rank,
                  employer_name, n_petitions FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do missing values cluster? Per filing year (NULL year its own group) and typed column:
    rows, rows where the column is present (not NULL, not NaN), and missing rows.

    One grouped aggregate with a presence counter per column, unpivoted inside Spark.
    """
    typed = typed_petitions(raw_petitions(spark, data_dir))
    cols = [c for c in typed.columns if c != "year"]
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(profiling.is_present(typed, c)).alias(f"_p{i}") for i, c in enumerate(cols)
    ]
    wide = typed.groupBy("year").agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("present")) for i, c in enumerate(cols)]
    return wide.select("year", "n_rows", F.inline(F.array(*entries))).select(
        "year", "column_name", "n_rows", "present", (F.col("n_rows") - F.col("present")).alias("missing")
    )


NULL_PROFILE_BY_YEAR_SQL = f"""
WITH {TYPED_PETITIONS_SQL[1:]},
p AS (
  SELECT "year", count(*) AS n_rows,
    count(case_id) AS case_id, count(case_status) AS case_status, count(employer_name) AS employer_name,
    count(soc_name) AS soc_name, count(job_title) AS job_title, count(full_time_position) AS full_time_position,
    count(prevailing_wage) AS prevailing_wage, count(worksite) AS worksite,
    count(lon) AS lon, count(lat) AS lat, count(submitted_at) AS submitted_at
  FROM typed GROUP BY "year")
SELECT "year", column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(present AS BIGINT) AS present,
       CAST(n_rows - present AS BIGINT) AS missing
FROM p UNPIVOT (present FOR column_name IN (case_id, case_status, employer_name, soc_name, job_title,
  full_time_position, prevailing_wage, worksite, lon, lat, submitted_at))
"""
