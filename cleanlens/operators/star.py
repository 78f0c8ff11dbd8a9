"""Star-schema building with surrogate keys derived from the natural key.

An id is a 64-bit hash of an unambiguous text encoding of the natural key
(a JSON array, so NULLs and separators cannot collide). The same key gets the
same id on every run and partitioning, the fact table computes its ids with
the same expression and needs no join to its dimensions, and new batches can
be merged without renumbering. Uniqueness within a dimension is checked
explicitly, since a 64-bit hash could in principle collide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def natural_key_id(cols: Sequence[str]) -> Column:
    """Deterministic bigint id of the natural key formed by ``cols``."""
    encoded = F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))
    return F.xxhash64(encoded)


def build_dimension(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Distinct natural keys with their id (id first)."""
    return df.select(*cols).distinct().select(natural_key_id(cols).alias(id_col), *cols)


def duplicate_ids(dim: DataFrame, id_col: str) -> DataFrame:
    """Ids shared by more than one dimension row (empty when ids are unique)."""
    return dim.groupBy(id_col).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def assert_unique_ids(dim: DataFrame, id_col: str, name: str = "dimension") -> None:
    """Raises when two dimension rows share an id."""
    clash = duplicate_ids(dim, id_col).limit(1).collect()
    if clash:
        raise ValueError(f"{name}: id {clash[0][id_col]} is shared by several natural keys")


def build_star(
    df: DataFrame,
    dims: Mapping[str, tuple[Sequence[str], str]],
    measures: Sequence[str],
) -> dict[str, DataFrame]:
    """Dimensions ``{name: (natural key columns, id column)}`` plus ``fact``.

    The fact table has one row per input row: its dimension ids and the measures.
    """
    out: dict[str, DataFrame] = {}
    fact_cols = []
    for name, (cols, id_col) in dims.items():
        out[name] = build_dimension(df, cols, id_col)
        fact_cols.append(natural_key_id(cols).alias(id_col))
    out["fact"] = df.select(*fact_cols, *[F.col(m) for m in measures])
    return out
