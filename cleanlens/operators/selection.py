"""Exact percentiles without sorting or holding all values in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # the sketch is off by at most one rank in this many
MARGIN = 3 / ACCURACY


def selected_percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated percentiles: one row per column with ``column_name``, ``n`` and the array ``percentiles``.

    NULL values don't count; a column without values has NULL percentiles. A mergeable
    sketch first gives a narrow range of values around each percentile. All rows outside
    the ranges are only counted, so the sort that finds the exact ranks sees a fraction
    of about 6 / ACCURACY of the rows for each percentile.
    """
    entries = [F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").cast("double").alias("value")) for i, c in enumerate(cols)]
    values = df.select(F.inline(F.array(*entries))).where("value is not null")
    edges = [min(max(p + side, 0.0), 1.0) for side in (-MARGIN, MARGIN) for p in probs]
    sketch = values.groupBy("i").agg(F.count("*").alias("n"), F.percentile_approx("value", F.array(*map(F.lit, edges)), ACCURACY).alias("edges"))
    # So few values that the margin is less than a few ranks are all kept.
    few, k = F.col("n") < 2 * ACCURACY, len(probs)
    low = [F.when(few, float("-inf")).otherwise(F.get("edges", F.lit(j))).alias(f"low{j}") for j in range(k)]
    high = [F.when(few, float("nan")).otherwise(F.get("edges", F.lit(k + j))).alias(f"high{j}") for j in range(k)]  # NaN is the largest value
    ranges = sketch.select("i", "n", *low, *high)

    # There is one row of ranges for each column.
    near = values.join(F.broadcast(ranges.drop("n")), "i")
    inside, next_low = F.lit(False), F.lit(None).cast("double")
    for j in range(k):
        inside = inside | ((F.col("value") >= F.col(f"low{j}")) & (F.col("value") <= F.col(f"high{j}")))
        next_low = F.least(next_low, F.when(F.col(f"low{j}") > F.col("value"), F.col(f"low{j}")))
    counted = near.select("i", inside.alias("inside"), F.when(inside, F.col("value")).otherwise(next_low).alias("value"))
    # Values outside are counted just below the next range; those above all ranges aren't needed.
    counted = counted.where("value is not null").groupBy("i", "value", "inside").agg(F.count("*").alias("count"))
    ranked = counted.withColumn("end", F.sum("count").over(Window.partitionBy("i").orderBy("value", "inside")))
    ranked = ranked.join(F.broadcast(ranges.select("i", "n")), "i")

    found = []
    for p in probs:
        place = (F.col("n") - 1) * F.lit(float(p))
        at = [F.max(F.when((F.col("end") > rank) & (F.col("end") - F.col("count") <= rank), F.col("value"))) for rank in (F.floor(place), F.ceil(place))]
        share = F.max(place - F.floor(place))
        found.append(F.when(share == 0, at[0]).otherwise((1 - share) * at[0] + share * at[1]))
    result = ranked.groupBy("i", "n").agg(F.array(*found).alias("percentiles"))
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "i int, column_name string")
    result = names.join(F.broadcast(result), "i", "left")
    return result.select("column_name", F.coalesce("n", F.lit(0)).alias("n"), "percentiles")
