"""How much the values of columns change from one delivery to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 32  # slices for each factor of e in the size of a value


def value_slice(value: Column) -> Column:
    """Number of the slice that a value lies in; larger values never lie in a lower slice."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * SLICES)


def successive_drift(rows: DataFrame, delivery: str, measures: Sequence[str]) -> DataFrame:
    """Compare each delivery with the one before it, in the order of their names.

    One row per further delivery and measure. ``missing_share`` is the share of NULL or
    NaN values and ``missing_change`` its difference from the delivery before. ``drift`` is
    the largest difference between the two shares of values up to any one number (the
    two-sample Kolmogorov-Smirnov distance), NULL if either delivery has no values.

    Equal values are counted before they are shuffled. Running counts are taken within
    slices of the number line and then over the slices, so no task sorts all values of a measure.
    """
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").cast("double").alias("value")) for m in measures]
    values = rows.select(delivery, F.inline(F.array(*pairs)))
    counts = values.withColumn("value", F.nanvl("value", F.lit(None))).groupBy(delivery, "measure", "value").agg(F.count("*").alias("n"))

    present = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    sizes = counts.groupBy(delivery, "measure").agg(F.sum(present).alias("present"), (1 - F.sum(present) / F.sum("n")).alias("missing_share"))
    turn = Window.partitionBy("measure").orderBy(delivery)
    sizes = sizes.withColumn("before", F.lag(F.struct(delivery, "present", "missing_share")).over(turn))
    sizes = sizes.withColumn("next", F.lead(delivery).over(turn))

    # Each count serves its own comparison and that of the next delivery.
    uses = F.array(
        F.struct(F.col(delivery).alias("compared"), F.col("n").alias("new"), F.lit(0).cast("long").alias("old")),
        F.struct(F.col("next").alias("compared"), F.lit(0).cast("long").alias("new"), F.col("n").alias("old")),
    )
    both = counts.where("value is not null").join(sizes.select(delivery, "measure", "next"), [delivery, "measure"])
    both = both.select("measure", "value", F.inline(uses)).where("compared is not null")
    both = both.groupBy("compared", "measure", value_slice(F.col("value")).alias("slice"), "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))

    within = Window.partitionBy("compared", "measure", "slice").orderBy("value")
    totals = sizes.where("before is not null").select(F.col(delivery).alias("compared"), "measure", "present", F.col("before.present").alias("earlier"))
    gap = F.try_divide("new", "present") - F.try_divide("old", "earlier")
    steps = both.withColumn("new", F.sum("new").over(within)).withColumn("old", F.sum("old").over(within))
    steps = steps.join(totals, ["compared", "measure"]).groupBy("compared", "measure", "slice", "present", "earlier")
    steps = steps.agg(F.max("new").alias("new"), F.max("old").alias("old"), F.max(gap).alias("high"), F.min(gap).alias("low"))
    lower = Window.partitionBy("compared", "measure").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    for side in ("new", "old"):
        steps = steps.withColumn(side, F.coalesce(F.sum(side).over(lower), F.lit(0)))
    drift = F.max(F.greatest(F.abs(gap + F.col("high")), F.abs(gap + F.col("low")))).alias("drift")
    drifts = steps.groupBy("compared", "measure").agg(drift).withColumnRenamed("compared", delivery)

    change = (F.col("missing_share") - F.col("before.missing_share")).alias("missing_change")
    known = F.when((F.col("present") > 0) & (F.col("before.present") > 0), F.col("drift")).alias("drift")
    compared = sizes.where("before is not null").join(drifts, [delivery, "measure"], "left")
    return compared.select(delivery, "measure", "missing_share", change, known)
