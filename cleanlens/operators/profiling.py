"""Column profiles computed in one aggregate pass and unpivoted to one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.operators.selection import selected_percentiles


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _rows_of(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct (JVM-side unpivot)."""
    return agg_row.select(F.inline(F.array(*structs)))


def rank_by(df: DataFrame, value: str, tie: str, name: str = "rank") -> DataFrame:
    """Dense ordinal 1..n by ``value`` descending then ``tie`` ascending.

    Use only on small, already aggregated tables (one row per column or group
    of a bounded domain): the ranking window has no partition key.
    """
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc_nulls_last())
    return df.withColumn(name, F.row_number().over(w))


def table_overview(df: DataFrame) -> DataFrame:
    """column_name, data_type, non_null, row_count, column_count for every column."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_q(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col("__rows").alias("row_count"),
            F.lit(len(fields)).alias("column_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows_of(agg, structs)


def null_profile(df: DataFrame, with_rank: bool = True) -> DataFrame:
    """null_count and null_pct (100 * nulls / rows, unrounded) per column, ranked largest first."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_q(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").alias("null_count"),
            F.try_divide(F.col(f"__n{i}") * F.lit(100.0), F.col("__rows")).alias("null_pct"),
        )
        for i, c in enumerate(cols)
    ]
    out = _rows_of(agg, structs)
    return rank_by(out, "null_count", "column_name") if with_rank else out


def numeric_fields(df: DataFrame) -> list[str]:
    """Names of the numeric columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def negative_counts(df: DataFrame) -> DataFrame:
    """Negative count per numeric column; only columns with at least one negative value."""
    cols = numeric_fields(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, negative_count bigint")
    agg = df.agg(*[F.count_if(_q(c) < 0).alias(f"__n{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("negative_count"))
        for i, c in enumerate(cols)
    ]
    return _rows_of(agg, structs).filter(F.col("negative_count") > 0)


def _pct_name(p: float) -> str:
    return f"p{round(p * 100):02d}"


def describe_columns(
    df: DataFrame,
    cols: Sequence[str],
    percentiles: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """count, mean, std (sample), min, percentiles, max per column.

    The median (``p50``) is always among the percentiles. Percentiles are
    exact and interpolated by default, found by selection, so that no task holds
    all values of a column. ``accuracy`` uses Spark's quantile sketch instead (an
    observed value within rank n / accuracy), which reads the rows once. ``names`` overrides the percentile column names
    (default ``p25`` style).
    """
    percentiles = list(percentiles)
    names = list(names) if names is not None else [_pct_name(p) for p in percentiles]
    if 0.5 not in percentiles:  # the median is always reported
        percentiles.append(0.5)
        names.append("p50")
    entries = [F.struct(F.lit(i).alias("__i"), _q(c).cast("double").alias("__x")) for i, c in enumerate(cols)]
    values = df.select(F.inline(F.array(*entries)))
    x = F.col("__x")
    listed = df.sparkSession.createDataFrame(list(enumerate(cols)), "__i int, column_name string")
    measures = [F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")]
    if accuracy is None:
        # Both tables have one row per column.
        quantiles = selected_percentiles(df, cols, percentiles).select("column_name", F.col("percentiles").alias("__p"))
        summary = values.groupBy("__i").agg(*measures).join(F.broadcast(listed), "__i").drop("__i")
        summary = summary.join(F.broadcast(quantiles), "column_name", "left")
    else:
        probs = F.array(*[F.lit(float(p)) for p in percentiles])
        summary = values.groupBy("__i").agg(*measures, F.percentile_approx(x, probs, accuracy).alias("__p"))
        summary = summary.join(F.broadcast(listed), "__i").drop("__i")
    # An empty table still has a row per column.
    out = listed.join(summary, "column_name", "left").withColumn("count", F.coalesce("count", F.lit(0).cast("long")))
    return out.select(
        "column_name", "count", "mean", "std", "min", *[F.col("__p")[j].alias(n) for j, n in enumerate(names)], "max"
    )


def range_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """zero_count, negative_count, min_value, max_value per column."""
    exprs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        exprs += [
            F.count_if(x == 0).alias(f"__z{i}"),
            F.count_if(x < 0).alias(f"__n{i}"),
            F.min(x).alias(f"__lo{i}"),
            F.max(x).alias(f"__hi{i}"),
        ]
    agg = df.agg(*exprs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__z{i}").alias("zero_count"),
            F.col(f"__n{i}").alias("negative_count"),
            F.col(f"__lo{i}").alias("min_value"),
            F.col(f"__hi{i}").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    return _rows_of(agg, structs)


def value_counts(df: DataFrame, col: str, dropna: bool = True, count_name: str = "count") -> DataFrame:
    """Rows per value and its percentage of all counted rows (unrounded).

    The total is a scalar subquery, evaluated once and used as a literal.
    """
    base = df.filter(_q(col).isNotNull()) if dropna else df
    total = base.select(F.count(F.lit(1))).scalar()
    counts = base.groupBy(_q(col)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn("pct", F.try_divide(F.col(count_name) * F.lit(100.0), total))


def box_stats(df: DataFrame, col: str, by: str, whisker: float = 1.5) -> DataFrame:
    """Per group: rows, exact quartiles, whiskers within ``whisker`` * IQR, outlier count."""
    # One row per group and value, so that a group with most of the rows is no burden to one task.
    counted = df.groupBy(_q(by), _q(col).cast("double").alias("__x")).agg(F.count(F.lit(1)).alias("__n"))
    x, n = F.col("__x"), F.col("__n")
    quartiles = counted.groupBy(_q(by)).agg(
        F.sum(n).alias("trips"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), n).alias("__q"),
    ).select(
        by,
        "trips",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    )
    fences = quartiles.select(
        F.col(by).alias("__key"),
        (F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("__lo"),
        (F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("__hi"),
    )
    # NULL-safe: a NULL group is a group too.
    joined = (
        counted
        .join(fences, F.col(by).eqNullSafe(F.col("__key")), "inner")
        .drop("__key")
    )
    # A value below the lower whisker is exactly a value below the lower fence
    # (the whisker is the smallest value at or above it), so the outlier count
    # comes from the same pass.
    tails = joined.groupBy(by).agg(
        F.min(F.when(F.col("__x") >= F.col("__lo"), F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(F.col("__x") <= F.col("__hi"), F.col("__x"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((x < F.col("__lo")) | (x > F.col("__hi")), n)), F.lit(0)).alias("outliers"),
    )
    tails = tails.withColumnRenamed(by, "__key")
    return quartiles.join(tails, F.col(by).eqNullSafe(F.col("__key")), "left").drop("__key")
