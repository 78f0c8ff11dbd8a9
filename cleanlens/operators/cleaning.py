"""Deduplication, repairs and imputation.

Statistics (medians, modes) are computed with one aggregate, brought back as a
single row of scalars and applied as literals, so the fill itself is a narrow
projection. Group statistics are aggregated first and joined back; the join
side has one row per group, and Spark's adaptive execution broadcasts it only
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.functions.scalars import parse_number, yes_no_flag
from cleanlens.operators.selection import selected_percentiles

MAX_BROADCAST_GROUPS = 100_000


def broadcast_if_few(table: DataFrame) -> DataFrame:
    """A table of statistics, kept so that it is computed once, and broadcast if it has few rows.

    Joined by a shuffle, all rows of a common group would be read by one task.
    """
    table = table.persist()
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_GROUPS else table


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULLs compare equal)."""
    return df.dropDuplicates()


def normalise_yes_no(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """yes/no text as 1/0 in the listed columns (see ``yes_no_flag``)."""
    return df.withColumns({c: yes_no_flag(c) for c in cols})


def fix_negatives(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Absolute values of the listed columns that are present."""
    return df.withColumns({c: F.abs(F.col(c)) for c in cols if c in df.columns})


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs with a constant per column, for the columns present."""
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.fillna(present) if present else df


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def mode_expr(c: Column | str) -> Column:
    """Most frequent non-NULL value, the smallest on ties."""
    return F.mode(c, deterministic=True)


def scalars(df: DataFrame, exprs: Mapping[str, Column]) -> dict:
    """Evaluate several whole-table aggregates in one pass; returns name -> value."""
    if not exprs:
        return {}
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return row.asDict()


def impute_median(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill each listed (default: every numeric) column with its exact median."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    found = selected_percentiles(df, cols, [0.5]).where("percentiles is not null").collect() if cols else []
    return fill_with(df, {r["column_name"]: r["percentiles"][0] for r in found})


def fill_with(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """coalesce(column, literal) for each value that is not NULL."""
    out = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if v is not None}
    return df.withColumns(out) if out else df


def impute_positive_median(df: DataFrame, col: str) -> DataFrame:
    """NULL and non-positive values become the truncated median of the positive ones, rounded to int."""
    fill = scalars(df, {"m": F.floor(F.median(F.when(F.col(col) > 0, F.col(col))))})["m"]
    c = F.col(col)
    repaired = F.when(c.isNull() | (c <= 0), F.lit(fill)).otherwise(c)
    return df.withColumn(col, F.bround(repaired).cast("int"))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with each column's most frequent value (smallest on ties)."""
    stats = scalars(df, {c: mode_expr(c) for c in cols})
    return fill_with(df, stats)


def impute_group_median(
    df: DataFrame, col: str, by: str, drop_null_key_values: bool = False
) -> DataFrame:
    """NULLs take their group's median, then the median of the column after that fill.

    A NULL key forms its own group. With ``drop_null_key_values`` rows whose key
    is NULL lose their value first and so take the overall median, as a group
    transform that skips NULL keys would do. Up to MAX_BROADCAST_GROUPS medians are
    sent to the rows, which then stay where they are; beyond that both are shuffled.
    """
    tmp = "__group_median"
    base = df
    if drop_null_key_values:
        base = base.withColumn(col, F.when(F.col(by).isNotNull(), F.col(col)))
    medians = base.groupBy(F.col(by).alias("__key")).agg(F.median(col).alias(tmp)).persist()
    if medians.count() <= MAX_BROADCAST_GROUPS:
        medians = F.broadcast(medians)
    joined = base.join(medians, F.col(by).eqNullSafe(F.col("__key")), "left")
    filled = joined.withColumn(col, F.coalesce(F.col(col), F.col(tmp))).drop("__key", tmp)
    overall = scalars(filled, {"m": F.median(col)})["m"]
    return fill_with(filled, {col: overall})


def replace_invalid_code(df: DataFrame, col: str, invalid: int = 0) -> DataFrame:
    """Replace the invalid code with the mode of the positive codes."""
    m = scalars(df, {"m": mode_expr(F.when(F.col(col) > 0, F.col(col)))})["m"]
    if m is None:
        return df
    return df.withColumn(col, F.when(F.col(col) == invalid, F.lit(m)).otherwise(F.col(col)))


def coerce_int_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse as a number (junk becomes NULL), fill with the mode, round half-even, cast to int."""
    cols = [c for c in cols if c in df.columns]
    parsed = df.withColumns({c: parse_number(c) for c in cols})
    needs = [f.name for f in parsed.schema.fields if f.name in cols and f.nullable]
    modes = scalars(parsed, {c: mode_expr(c) for c in needs}) if needs else {}
    out = {}
    for c in cols:
        v = F.col(c)
        if modes.get(c) is not None:
            v = F.coalesce(v, F.lit(modes[c]))
        out[c] = F.bround(v).cast("int")
    return parsed.withColumns(out)
