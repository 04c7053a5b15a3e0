"""Column functions against plain-Python versions on generated inputs (hypothesis).

Each example is a list of values checked in one Spark job, so a handful of examples covers
hundreds of generated strings and numbers.
"""

from __future__ import annotations

import hashlib
import string
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.casts import lenient_integral
from quarry.functions.hashing import md5_bucket
from quarry.functions.text import concat_with_fill, name_key, words

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
PUNCT = str.maketrans(string.punctuation, " " * len(string.punctuation))

# generated text mixes ASCII punctuation, spaces, newlines and non-ASCII letters and marks
TEXT = st.text(alphabet=st.sampled_from(list(string.printable) + list("éßøÆ“”—–’€ 　")), max_size=60)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_words_match_python(spark, texts):
    got = [list(r[0]) for r in one_column(spark, texts).select(words("v")).collect()]
    assert got == [[w for w in t.translate(PUNCT).split(" ") if len(w) >= 2] for t in texts]


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), TEXT), min_size=3, max_size=3), min_size=1, max_size=40))
def test_concat_with_fill_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(concat_with_fill(["a", "b", "c"])).collect()]
    assert got == [" ".join(" " if v is None else v for v in row) for row in rows]


@SETTINGS
@given(st.lists(st.decimals(min_value=-10**15, max_value=10**15, places=4, allow_nan=False, allow_infinity=False),
                min_size=1, max_size=60))
def test_lenient_integral_truncates_like_python(spark, numbers):
    texts = [f" {d} " if i % 3 == 0 else str(d) for i, d in enumerate(numbers)]
    got = [r[0] for r in one_column(spark, texts).select(lenient_integral("v", "bigint")).collect()]
    assert got == [int(Decimal(t.strip())) for t in texts]


@SETTINGS
@given(st.lists(st.text(alphabet=string.ascii_letters + " .\t", max_size=30), min_size=1, max_size=60))
def test_name_key_ignores_case_and_is_stable(spark, names):
    df = one_column(spark, names).select(
        name_key("v").alias("k"), name_key(name_key("v")).alias("kk"), name_key(lower_col("v")).alias("kl")
    )
    for r, n in zip(df.collect(), names):
        assert r.k == r.kl
        expected = " ".join(n.upper().split())
        assert r.k == (expected[:-1] if expected.endswith(".") else expected)


def lower_col(c):
    from pyspark.sql import functions as F

    return F.lower(F.col(c))


@SETTINGS
@given(st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=80))
def test_md5_bucket_matches_hashlib(spark, keys):
    got = [r[0] for r in one_column(spark, keys, "bigint").select(md5_bucket("1234", "v")).collect()]
    assert got == [int(hashlib.md5(f"1234:{k}".encode()).hexdigest()[:8], 16) % 10000 for k in keys]


@SETTINGS
@given(st.lists(st.one_of(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12),
                          st.floats(allow_nan=False, allow_infinity=False)), min_size=1, max_size=60))
def test_round_significant_matches_duckdb(spark, values):
    import duckdb

    from quarry.functions.numbers import round_places, round_places_sql, round_significant, round_significant_sql

    got = [r[0] for r in one_column(spark, values, "double").select(round_significant("v")).collect()]
    got_places = [r[0] for r in one_column(spark, values, "double").select(round_places("v", 10)).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, v DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    expected = [r[0] for r in con.execute(f"SELECT {round_significant_sql('v')} FROM t ORDER BY i").fetchall()]
    expected_places = [r[0] for r in con.execute(f"SELECT {round_places_sql('v', 10)} FROM t ORDER BY i").fetchall()]
    assert got == expected and got_places == expected_places
    for g, v in zip(got, values):
        assert abs(g - v) <= abs(v) * 1e-11 + 1e-300
