"""Profiling: presence counts, summary statistics, crosstabs, correlations and pruning.

Presence counts are one aggregate with a counter per column (one scan); the table profile
adds a second, narrow branch that counts distinct rows; summary statistics are one grouped aggregate over (column, value)
entries, which stays narrow and inside generated code however many columns there are;
pairwise correlations come from per-task Gram sums over Arrow batches, added up by a grouped
aggregate. Results are unpivoted into one row per column (or pair) inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numbers import decimal_text

_FRACTIONAL = (T.DoubleType, T.FloatType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_present(df: DataFrame, name: str) -> Column:
    """Not NULL, and not NaN for floating columns."""
    c = F.col(name)
    if isinstance(column_type(df, name), _FRACTIONAL):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def numeric_columns(df: DataFrame, types: Sequence[type] = NUMERIC_TYPES, exclude: Sequence[str] = ()) -> list[str]:
    """Columns whose type is one of ``types``, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, tuple(types)) and f.name not in exclude]


def _unpivot_row(agg_row: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn the single row of an aggregate into one row per struct in ``entries``."""
    return agg_row.select(F.inline(F.array(*entries)))


def presence_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column the rows where it is present (not NULL, not NaN), plus ``'*'`` for complete rows.

    Columns: column_name, n_rows, present, missing. One scan.
    """
    cols = list(columns or df.columns)
    present = {c: is_present(df, c) for c in cols}
    complete = F.lit(True)
    for p in present.values():
        complete = complete & p
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(p).alias(f"_p{i}") for i, p in enumerate(present.values())]
    aggs.append(F.count_if(complete).alias("_pall"))
    row = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col("n_rows"), F.col(f"_p{i}").alias("present"))
        for i, c in enumerate(cols)
    ]
    entries.append(F.struct(F.lit("*").alias("column_name"), F.col("n_rows"), F.col("_pall").alias("present")))
    out = _unpivot_row(row, entries)
    return out.withColumn("missing", F.col("n_rows") - F.col("present"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample stddev (NULL below two values), min and max as double, per column; one scan.

    NULLs are skipped. Columns: column_name, n, mean, stddev, min_value, max_value.
    Each row is unpivoted into one (column, value) entry per column and the statistics are a
    grouped aggregate over those entries: a narrow aggregate that stays in generated code
    however many columns are described, with a partial result of one row per column per task.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    long = df.select(F.inline(entries))
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )
    return stats


def _as_text(df: DataFrame, name: str, value: Column) -> Column:
    """Render a min/max value as text: numbers as decimal text, timestamps in ISO form (UTC)."""
    t = column_type(df, name)
    if isinstance(t, T.TimestampType):
        tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
        return F.date_format(F.to_utc_timestamp(value, tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(t, T.BooleanType):
        return F.lit(None).cast("string")
    return decimal_text(value) if isinstance(t, NUMERIC_TYPES) else value.cast("string")


def table_profile(df: DataFrame) -> DataFrame:
    """Size, duplicates, complete rows and per-column statistics of a typed table.

    The per-column figures are one aggregate that needs no shuffle (one partial row per
    task). The distinct-row count is a second branch that shuffles the rows alone; carrying
    the statistics' partial buffers through that shuffle would widen every shuffled row
    several times over. Columns: column_name, n_rows, n_distinct_rows,
    n_complete_rows, non_missing, mean, stddev, min_value, max_value, one row per column in
    table order.
    """
    cols = df.columns
    present = [is_present(df, c) for c in cols]
    complete = F.lit(True)
    for p in present:
        complete = complete & p
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete).alias("n_complete_rows"),
    ]
    for i, c in enumerate(cols):
        t = column_type(df, c)
        x = F.when(present[i], F.col(c))
        aggs.append(F.count_if(present[i]).alias(f"_n{i}"))
        if isinstance(t, NUMERIC_TYPES):
            xd = x.cast("double")
            aggs += [F.avg(xd).alias(f"_m{i}"), F.stddev_samp(xd).alias(f"_s{i}")]
        if not isinstance(t, T.BooleanType):
            aggs += [F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    stats = df.agg(*aggs)
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    # two one-row results side by side without a join: stack them and keep each column's value
    stacked = stats.unionByName(distinct, allowMissingColumns=True)
    row = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    entries = []
    for i, c in enumerate(cols):
        t = column_type(df, c)
        numeric = isinstance(t, NUMERIC_TYPES)
        has_range = not isinstance(t, T.BooleanType)
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n_rows"),
                F.col("n_distinct_rows"),
                F.col("n_complete_rows"),
                F.col(f"_n{i}").alias("non_missing"),
                (F.col(f"_m{i}") if numeric else F.lit(None).cast("double")).alias("mean"),
                (F.col(f"_s{i}") if numeric else F.lit(None).cast("double")).alias("stddev"),
                (_as_text(df, c, F.col(f"_lo{i}")) if has_range else F.lit(None).cast("string")).alias("min_value"),
                (_as_text(df, c, F.col(f"_hi{i}")) if has_range else F.lit(None).cast("string")).alias("max_value"),
            )
        )
    return _unpivot_row(row, entries)


def crosstab_long(df: DataFrame, row: str, col: str, count_name: str = "n") -> DataFrame:
    """Frequency table of ``row`` by ``col`` in long form, with 0 for every absent pair.

    One row per distinct ``row`` value and distinct ``col`` value, NULL included on both sides.
    Pairs are counted by one aggregate; the distinct values of both sides come from those counts,
    and their product is the size of the answer itself.
    """
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    pairs = counts.select(F.col(row).alias("_row")).distinct().crossJoin(counts.select(F.col(col).alias("_col")).distinct())
    joined = pairs.join(counts, F.col("_row").eqNullSafe(F.col(row)) & F.col("_col").eqNullSafe(F.col(col)), "left")
    return joined.select(F.col("_row").alias(row), F.col("_col").alias(col), F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name))


def _pair_moments(columns: list[str], centres: list[float]):
    """Per task: for every column pair, sums over the rows where both are present.

    Values are shifted by a per-column centre first, so the sums of squares do not lose
    precision to a large mean. Emits one row per pair with n, Σx, Σy, Σx², Σy², Σxy and the
    min/max of both columns over those rows (to recognise a constant column exactly).
    """
    import numpy as np
    import pandas as pd

    k = len(columns)
    ia, ib = np.triu_indices(k, 1)
    c = np.asarray(centres, dtype="float64")

    def run(batches):
        acc = None
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            xc = np.where(m, x - c, 0.0)
            mf = m.astype("float64")
            part = {
                "n": mf.T @ mf,
                "sx": xc.T @ mf,
                "sxx": (xc * xc).T @ mf,
                "sxy": xc.T @ xc,
            }
            lo = np.full((k, k), np.inf)
            hi = np.full((k, k), -np.inf)
            for j in range(k):
                rows = m[:, j]
                if rows.any():
                    sub = np.where(m[rows], x[rows], np.nan)
                    with np.errstate(all="ignore"):
                        lo[:, j] = np.fmin(lo[:, j], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                        hi[:, j] = np.fmax(hi[:, j], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
            part["lo"], part["hi"] = lo, hi
            if acc is None:
                acc = part
            else:
                for key in ("n", "sx", "sxx", "sxy"):
                    acc[key] += part[key]
                acc["lo"] = np.fmin(acc["lo"], part["lo"])
                acc["hi"] = np.fmax(acc["hi"], part["hi"])
        if acc is None:
            return
        # lo[i, j]: min of column i over rows where j is present (and i too).
        yield pd.DataFrame(
            {
                "pair": np.arange(len(ia), dtype="int32"),
                "n": acc["n"][ia, ib],
                "sx": acc["sx"][ia, ib],
                "sy": acc["sx"][ib, ia],
                "sxx": acc["sxx"][ia, ib],
                "syy": acc["sxx"][ib, ia],
                "sxy": acc["sxy"][ia, ib],
                "x_lo": acc["lo"][ia, ib],
                "x_hi": acc["hi"][ia, ib],
                "y_lo": acc["lo"][ib, ia],
                "y_hi": acc["hi"][ib, ia],
            }
        )

    return run


_MOMENTS_SCHEMA = (
    "pair int, n double, sx double, sy double, sxx double, syy double, sxy double, "
    "x_lo double, x_hi double, y_lo double, y_hi double"
)


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every pair (a before b), over the rows where both are non-NULL.

    Columns: col_a, col_b, n_pairs, r. r is NULL for fewer than two rows or when either
    column is constant on those rows. A first narrow aggregate finds each column's mean
    (the centre); then every task turns its Arrow batches into per-pair sums with a few
    matrix products (the cost per row is a small dense product, not one aggregate update
    per pair), and a grouped sum combines the tasks' rows. Only one row per pair per task
    is shuffled.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, n_pairs bigint, r double")
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    names = [f"c{i}" for i in range(len(cols))]
    centre_row = values.agg(*[F.avg(n).alias(n) for n in names]).first()
    centres = [float(centre_row[n]) if centre_row[n] is not None else 0.0 for n in names]
    moments = values.mapInPandas(_pair_moments(names, centres), _MOMENTS_SCHEMA)
    s = moments.groupBy("pair").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("sxx").alias("sxx"),
        F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"), F.min("x_lo").alias("x_lo"),
        F.max("x_hi").alias("x_hi"), F.min("y_lo").alias("y_lo"), F.max("y_hi").alias("y_hi"),
    )
    n = F.col("n")
    cov = F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n)
    vx = F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), n)
    vy = F.col("syy") - F.try_divide(F.col("sy") * F.col("sy"), n)
    varies = (F.col("x_hi") > F.col("x_lo")) & (F.col("y_hi") > F.col("y_lo")) & (vx > 0) & (vy > 0)
    r = F.when((n >= 2) & varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(cov, F.sqrt(vx * vy)))))
    names_df = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string"
    )
    # every pair gets a row, also when no row reached it; both sides hold one row per pair
    return names_df.join(s, "pair", "left").select(
        "col_a", "col_b", F.coalesce(n.cast("bigint"), F.lit(0)).alias("n_pairs"), r.alias("r")
    )


def prune_correlated(
    spark: SparkSession, correlations: DataFrame, columns: Sequence[str], threshold: float = 0.999
) -> DataFrame:
    """Walk ``columns`` in order and drop each one whose |r| with an earlier kept column reaches
    ``threshold``. Columns: column_name, kept, dropped_for.

    The correlation matrix is one value per pair of columns, so it is bounded by the schema,
    not by the data; the greedy walk runs over that matrix on the driver.
    """
    r = {(row.col_a, row.col_b): row.r for row in correlations.collect()}
    kept: list[str] = []
    out = []
    for c in columns:
        cause = None
        for k in kept:
            v = r.get((k, c), r.get((c, k)))
            if v is not None and abs(v) >= threshold:
                cause = k
                break
        if cause is None:
            kept.append(c)
        out.append((c, cause is None, cause))
    return spark.createDataFrame(out, "column_name string, kept boolean, dropped_for string")
