"""Ranking, top-k, sorting and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int = 1, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (Spark plans a per-group limit)."""
    w = Window.partitionBy(*by).orderBy(*order)
    rn = rank_col or "__rn"
    out = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= k)
    return out if rank_col else out.drop(rn)


def share_of_total(df: DataFrame, col: str, name: str = "share_pct", scale: float = 100.0) -> DataFrame:
    """Each row's ``scale`` * value / grand total; NULL when the total is 0.

    The total is a scalar subquery over the same (aggregated) rows.
    """
    total = df.select(F.sum(F.col(col))).scalar()
    return df.withColumn(name, F.try_divide(F.col(col) * F.lit(scale), total))


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows in the given order."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """Best ``k`` rows in ``order`` with an optional 1..k rank.

    Spark runs this as a per-partition top-k and a merge of at most
    k * partitions rows (``TakeOrderedAndProject``); the rank is added after
    the limit, on at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    if not rank_col:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def arg_max(df: DataFrame, key: str, value: str) -> DataFrame:
    """Key with the largest value and that value; the smallest key on ties, no row if empty."""
    return df.filter(F.col(key).isNotNull()).orderBy(F.col(value).desc_nulls_last(), F.col(key).asc()).limit(1).select(key, value)


def domain_position(c: Column | str, domain: Sequence) -> Column:
    """1-based position of the value in a listed order (0 when absent)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(v) for v in domain]), x)


def sort_by_domain(df: DataFrame, col: str, domain: Sequence) -> DataFrame:
    """Rows ordered by a listed order of values, such as Monday to Sunday."""
    return df.orderBy(domain_position(col, domain))


def preview(df: DataFrame, n: int = 5, order: Sequence[Column] = ()) -> DataFrame:
    """The first n rows (in ``order`` when given)."""
    return (df.orderBy(*order) if order else df).limit(n)
