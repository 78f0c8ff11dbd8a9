"""Whole-table and grouped aggregates, quantiles, correlations and reshaping.

All measures of one question are computed in a single ``agg`` so the data is
read once; Spark combines partial aggregates on the map side, which keeps a
hot group from landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanlens.operators.selection import selected_percentiles


def aggregate(df: DataFrame, measures: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """One row of named measures over the (optionally filtered) table."""
    base = df.filter(F.coalesce(where, F.lit(False))) if where is not None else df
    return base.agg(*[m.alias(k) for k, m in measures.items()])


def group_aggregate(
    df: DataFrame,
    keys: Sequence[Column | str],
    measures: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Named measures per group, with an optional filter on the result."""
    out = df.groupBy(*keys).agg(*[m.alias(k) for k, m in measures.items()])
    return out.filter(F.coalesce(having, F.lit(False))) if having is not None else out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values or tuples of the listed columns, NULL included."""
    return df.select(*cols).distinct()


def count_distinct(df: DataFrame, col: str, by: Sequence[str] = (), include_null: bool = False) -> DataFrame:
    """Exact distinct count of ``col`` (NULL counted as one value when asked)."""
    n = F.count_distinct(F.col(col))
    if include_null:
        n = n + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))
    n = n.alias(f"distinct_{col}")
    return df.groupBy(*by).agg(n) if by else df.agg(n)


def conditional_rate(
    df: DataFrame, condition: Column, by: Sequence[str] = (), over: str | None = None
) -> DataFrame:
    """Matching rows and their share of all rows (or of rows where ``over`` is not NULL)."""
    hits = F.count_if(F.coalesce(condition, F.lit(False)))
    base = F.count(F.lit(1)) if over is None else F.count(F.col(over))
    exprs = [hits.alias("matches"), base.alias("rows"), F.try_divide(hits, base.cast("double")).alias("rate")]
    return df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)


def mean_of_totals(df: DataFrame, key: str, col: str) -> DataFrame:
    """Sum per key, then the mean of those sums and the number of keys."""
    totals = df.groupBy(key).agg(F.sum(col).alias("__total"))
    return totals.agg(F.count(F.lit(1)).alias("keys"), F.avg("__total").alias("mean_total"))


def mode_value(df: DataFrame, col: str) -> DataFrame:
    """Most frequent non-NULL value (smallest on ties) and its count.

    Counts per value are aggregated first, so a hot value costs one row.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return counts.agg(
        F.min_by(F.col(col), F.struct(-F.col("count"), F.col(col))).alias(col),
        F.max("count").alias("count"),
    )


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles, one row per column."""
    found = selected_percentiles(df, cols, probs)
    return found.select("column_name", *[F.get("percentiles", F.lit(j)).alias(f"q{j}") for j in range(len(probs))])


def approx_median(df: DataFrame, col: str, accuracy: int = 10000) -> DataFrame:
    """Sketch median: an observed value whose rank is within count / accuracy of the middle."""
    return df.agg(F.percentile_approx(F.col(col), 0.5, accuracy).alias(f"median_{col}"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over rows where both are present; NULL for a constant side or < 2 rows."""
    xs = F.col(x) if isinstance(x, str) else x
    ys = F.col(y) if isinstance(y, str) else y
    sxy = F.regr_sxy(ys, xs)
    denom = F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs))
    return F.when(denom > 0, sxy / denom)


def correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (x_column, y_column): r and the number of complete pairs."""
    exprs = []
    for i, (x, y) in enumerate(pairs):
        xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
        exprs += [pearson(xs, ys).alias(f"__r{i}"), F.regr_count(ys, xs).alias(f"__n{i}")]
    agg = df.agg(*exprs)
    structs = [
        F.struct(
            F.lit(x).alias("x_column"),
            F.lit(y).alias("y_column"),
            F.col(f"__r{i}").alias("r"),
            F.col(f"__n{i}").alias("pairs"),
        )
        for i, (x, y) in enumerate(pairs)
    ]
    return agg.select(F.inline(F.array(*structs)))


def pivot_table(
    df: DataFrame, row: str, col: str, domain: Sequence, measure: Column, prefix: str = ""
) -> DataFrame:
    """Long to wide with one column per value of a fixed domain; absent cells are NULL."""
    wide = df.groupBy(row).pivot(col, list(domain)).agg(measure)
    return wide.select(row, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in domain])


def compare_cohorts(
    df: DataFrame, cohorts: Mapping[str, Column], metrics: Mapping[str, Column]
) -> DataFrame:
    """One row per metric, one column per cohort: the metric's mean inside the cohort."""
    exprs = []
    for mi, m in enumerate(metrics.values()):
        for ci, cond in enumerate(cohorts.values()):
            exprs.append(F.avg(F.when(F.coalesce(cond, F.lit(False)), m)).alias(f"__{mi}_{ci}"))
    agg = df.agg(*exprs)
    structs = [
        F.struct(
            F.lit(name).alias("metric"),
            *[F.col(f"__{mi}_{ci}").alias(cname) for ci, cname in enumerate(cohorts)],
        )
        for mi, name in enumerate(metrics)
    ]
    return agg.select(F.inline(F.array(*structs)))
