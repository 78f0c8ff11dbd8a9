"""Exact, repeatable sampling.

Rows are ranked by a seeded 64-bit hash of their content, so a draw does not
change with partitioning or reruns. Neither sampler sends a whole stratum, a
group of identical rows or the table to one task:

* every stratum is cut into hash buckets, the per-bucket counts (an
  aggregated table) decide which buckets are taken whole, and only the one
  boundary bucket per stratum is shuffled and ranked row by row;
* identical rows are collapsed into one row with a multiplicity before they are
  ranked (a map-side combined aggregate), so a hot group of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanlens.operators.cleaning import broadcast_if_few

_KEY = "__sample_key"
_COPIES = "__copies"
_BUCKET = "__bucket"


def _content_key(cols: Sequence[str], seed: int):
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols])


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys where NULL matches NULL (a NULL stratum is a stratum too)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float = 0.05,
    seed: int = 42,
    bucket_bits: int = 12,
) -> DataFrame:
    """Exactly round-half-even(n * fraction) rows from each stratum of n rows.

    ``strata`` are column names (derive expressions with ``withColumn`` first).
    Output rows keep the input columns; repeated input rows may each be drawn.
    Strata are split into 2**bucket_bits hash buckets, so no task ranks more
    than one bucket of a stratum.
    """
    cols = list(df.columns)
    strata = list(strata)
    keyed = df.withColumn(_KEY, _content_key(cols, seed)).withColumn(_BUCKET, F.shiftright(_KEY, 64 - bucket_bits))
    sizes = keyed.groupBy(*strata, _BUCKET).agg(F.count(F.lit(1)).alias("__rows"))
    running = Window.partitionBy(*strata).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("__rows").over(running) - F.col("__rows")
    quota = F.bround(F.sum("__rows").over(Window.partitionBy(*strata)) * F.lit(fraction)).cast("long")
    sizes = sizes.select(*strata, F.col(_BUCKET).alias("__last"), "__rows", (quota - before).alias("__need"))
    # One row per stratum: its boundary bucket and how many rows to take from it.
    plan = sizes.filter((F.col("__need") > 0) & (F.col("__need") <= F.col("__rows"))).drop("__rows")
    chosen = _join_null_safe(keyed, broadcast_if_few(plan), strata)
    whole = chosen.filter(F.col(_BUCKET) < F.col("__last")).select(*[F.col(f"`{c}`") for c in cols])
    boundary = chosen.filter(F.col(_BUCKET) == F.col("__last"))
    boundary = boundary.groupBy(*[F.col(f"`{c}`") for c in cols], _KEY, "__need").agg(F.count(F.lit(1)).alias(_COPIES))
    content_order = [F.col(f"`{c}`").asc_nulls_first() for c in cols]
    ranks = Window.partitionBy(*strata).orderBy(_KEY, *content_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("__need") - F.sum(_COPIES).over(ranks) + F.col(_COPIES)
    taken = boundary.withColumn("__take", F.least(F.col(_COPIES), left)).filter(F.col("__take") > 0)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("__take").cast("int"))).alias("__one")
    return whole.unionByName(taken.select(*[F.col(f"`{c}`") for c in cols], copies).drop("__one"))


def _unit(h):
    """A 64-bit hash as a uniform number in (0, 1) (53 bits)."""
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def sample_rows(df: DataFrame, n: int = 50_000, seed: int = 42) -> DataFrame:
    """min(n, rows) rows drawn uniformly without replacement, repeatable and partitioning-free.

    Every row copy gets a pseudo-random key from a seeded hash, and the n
    smallest keys win. Identical rows are collapsed first (map-side combined);
    a row held m times gets the keys of its first min(m, n) order statistics
    through the exponential-spacing representation, so each copy is drawn
    independently while a hot group of copies expands to at most n rows.
    Select only the columns you need before sampling: rows that agree on them
    are interchangeable, and fewer columns make the shuffle cheaper.
    """
    cols = list(df.columns)
    qcols = [F.col(f"`{c}`") for c in cols]
    counted = df.groupBy(*qcols).agg(F.count(F.lit(1)).alias(_COPIES))

    def exp_draw(j):
        return -F.log1p(-_unit(F.xxhash64(F.lit(seed), *qcols, j)))

    # Of N keys about N * (1 - exp(-t)) are below t. Twelve standard deviations above n there
    # are n of them for certain, so rows whose smallest key is above t are never expanded.
    rows = counted.agg(F.sum(_COPIES)).scalar()
    share = F.lit(n + 12 * n**0.5 + 100) / rows

    def low(key):
        return (share >= 1) | (key <= -F.log1p(-share))

    counted = counted.filter(low(exp_draw(F.lit(1)) / F.col(_COPIES)))
    expected = F.when(share < 1, F.col(_COPIES) * share).otherwise(F.col(_COPIES))
    most = F.least(F.col(_COPIES), F.lit(n), F.ceil(expected + 12 * F.sqrt(expected) + 12))
    singles = counted.filter(F.col(_COPIES) == 1).select(*qcols, exp_draw(F.lit(1)).alias(_KEY))
    spread = counted.filter(F.col(_COPIES) > 1).select(
        *qcols,
        F.col(_COPIES),
        F.explode(F.sequence(F.lit(1), most.cast("int"))).alias("__j"),
    )
    # S_j = sum_{i<=j} E_i / (m - i + 1) orders the copies' uniform keys.
    per_row = Window.partitionBy(*qcols).orderBy("__j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    term = exp_draw(F.col("__j")) / (F.col(_COPIES) - F.col("__j") + 1)
    copies = spread.select(*qcols, F.sum(term).over(per_row).alias(_KEY))
    keyed = singles.unionByName(copies)
    keyed = keyed.where(low(F.col(_KEY)))  # the last task gets little more than n rows from all others
    order = [F.col(_KEY), *[c.asc_nulls_first() for c in qcols]]
    return keyed.orderBy(*order).limit(n).select(*qcols)
