"""Comparing a Spark result with DuckDB's answer to an equivalent SQL statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb

TABLE_NAMES = re.compile(r"\b(visa_petitions|churn_train|churn_test|housing_lines|daily_headlines|index_quotes|svm_points|documents)\b")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in set(TABLE_NAMES.findall(sql)):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.7g}"))
    if isinstance(v, int):
        return (3, v)
    if isinstance(v, decimal.Decimal):
        return (3, int(v)) if v == v.to_integral_value() else (3, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(norm(x) for x in v))
    return (6, str(v))


def close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 3 and (isinstance(a[1], float) or isinstance(b[1], float)):
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-9)
    if a[0] == 5:
        return len(a[1]) == len(b[1]) and all(close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def place(row) -> tuple[str, str]:
    """Sort key: numbers by their first digits, so that both sides have one order; whole numbers then exactly."""
    return repr([(k, float(f"{v:.7g}")) if k == 3 else (k, v) for k, v in row]), repr(row)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    """Same columns, same row count and the same multiset of rows (whole numbers exactly, floats to 6 significant digits)."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    got.sort(key=place)
    exp.sort(key=place)
    for g, e in zip(got, exp):
        assert all(close(x, y) for x, y in zip(g, e)), (g, e)
