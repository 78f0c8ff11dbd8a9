"""Equi-joins to dimensions, key filters and densification over fixed domains.

Only tables with a proven size bound are broadcast by hint: a top-k key list
(at most k rows) and a literal domain (hours, months, days). Other dimension
joins are left to Spark, whose adaptive execution broadcasts a side only after
measuring it under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Left join on one or more keys; a mapping pairs differently named keys (fact -> dim)."""
    if isinstance(on, Mapping):
        cond = None
        for fk, dk in on.items():
            c = fact[fk] == dim[dk]
            cond = c if cond is None else cond & c
        return fact.join(dim, cond, how)
    return fact.join(dim, list(on), how)


def attach_metrics(
    dim: DataFrame, metrics: DataFrame, on: Mapping[str, str], defaults: Mapping[str, object]
) -> DataFrame:
    """Every dimension row with its metrics; unmatched metrics take ``defaults`` (others stay NULL).

    ``on`` maps dimension key -> metrics key. Aggregate the facts before calling,
    so the join sees one metrics row per key.
    """
    cond = None
    for dk, mk in on.items():
        c = dim[dk] == metrics[mk]
        cond = c if cond is None else cond & c
    joined = dim.join(metrics, cond, "left")
    joined = joined.select(dim["*"], *[metrics[c] for c in metrics.columns if c not in on.values()])
    return joined.fillna(dict(defaults)) if defaults else joined


def outer_join_counts(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Full outer join of two count tables on ``on``; an absent side counts 0."""
    joined = left.join(right, on, "full")
    counts = [c for c in joined.columns if c != on]
    return joined.fillna(0, subset=counts)


def keep_top_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rows whose ``key`` is among the k most frequent (ties by key ascending).

    The key list has at most k rows, so broadcasting it is safe at any scale.
    """
    top = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .orderBy(F.col("__n").desc(), F.col(key).asc())
        .limit(k)
        .select(key)
    )
    return df.join(F.broadcast(top), key, "left_semi")


def domain_frame(spark, name: str, values: Sequence, dtype: str = "int", order_col: str | None = None) -> DataFrame:
    """A literal domain (hours, months, day names) as a small DataFrame built in the JVM.

    With ``order_col`` each value also gets its 1-based position.
    """
    rows = []
    for i, v in enumerate(values):
        fields = [F.lit(v).cast(dtype).alias(name)]
        if order_col:
            fields.append(F.lit(i + 1).alias(order_col))
        rows.append(F.struct(*fields))
    return spark.range(1).select(F.inline(F.array(*rows)))


def densify(
    df: DataFrame,
    key: str,
    domain: DataFrame,
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """One row per domain value; values absent from ``df`` get ``fill`` (or stay NULL).

    ``df`` is an aggregate with one row per key, so the join is between two
    small tables; the domain is broadcast.
    """
    out = F.broadcast(domain).join(df, key, "left")
    return out.fillna(dict(fill)) if fill else out
