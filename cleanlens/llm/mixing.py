"""Mixing sources to target weights by weighted fair queueing, in built-in Spark expressions.

Each source sends its documents in shuffled order, again and again. A document
finishes at the virtual time at which its source has sent all words up to it,
divided by the source's target. Sorted by that time, every stretch of the queue
holds the sources in the wanted shares. As the weights are the targets
themselves, the queue has sent the whole budget at time 1, where it is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.llm.common import growing, read_table, staged, word_count

WEIGHTS = (1, 2, 3)  # of the sources by name, repeating
MOST_PASSES = 3  # a document is used so many times at most
SLICES = 4096  # parts of a source's queue that are summed up on their own


def source_targets(sizes: DataFrame, share: float = 1.0) -> DataFrame:
    """Words to take from each source; ``sizes`` has source and source_size.

    The budget is ``share`` of all words. A source gives at most MOST_PASSES
    times its size; what it cannot give is shared among the others by weight.
    Only the list of sources is sorted in one place, never their documents.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (number % len(WEIGHTS) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("most", MOST_PASSES * F.col("source_size"))
    # From the source that reaches its limit first to the one that reaches it last.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(Window.partitionBy())
    left = budget - F.coalesce(F.sum("most").over(before), F.lit(0))
    limited = limited.withColumn("level", left / F.sum("weight").over(after))
    full = F.col("most") <= F.col("level") * F.col("weight")
    level = F.min(F.when(~full, F.struct(F.col("most") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    target = F.when(full, F.col("most").cast("double")).otherwise(level * F.col("weight"))
    return limited.select("source", "source_size", target.alias("target"))


def mixing_plan(docs: DataFrame, share: float = 1.0, seed: int = 11) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text), in queue order.

    Returns doc_id, size, source_size, target, times, taken (size times times)
    and finish, the virtual time of the first use. The last document of a source
    is taken if at least half of it fits. NULL texts and texts without a word
    have size 0 and are never taken more than their place in the queue says. A
    NULL source is a source of its own. Reruns give the same plan.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # The shuffled place comes from the id, so it does not depend on partitions.
    sized = sized.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn("slice", F.shiftright("place", 52))
    sized = staged(sized.withColumn("source_key", F.xxhash64("source", F.col("source").isNull())), "sizes")
    slices = staged(sized.groupBy("source_key", "source", "slice").agg(F.sum("size").alias("words")), "slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), share)
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("sent", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    slices = slices.withColumnRenamed("source", "name").join(targets, F.col("name").eqNullSafe(F.col("source")))
    slices = staged(slices.select("source_key", "slice", "sent", "source_size", "target"), "queue")

    within = Window.partitionBy("source_key", "slice").orderBy("place", "doc_id", "size")
    upto = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    queue = sized.drop("source").withColumn("upto", upto).join(slices, ["source_key", "slice"])
    end = F.col("sent") + F.col("upto")
    passes = F.floor(F.try_divide(F.col("target") - end + F.col("size") / 2, F.col("source_size"))) + 1
    times = F.coalesce(F.greatest(F.lit(0), F.least(F.lit(MOST_PASSES), passes)), F.lit(0)).cast("int")
    queue = queue.withColumn("times", times).withColumn("taken", F.col("size") * F.col("times"))
    queue = queue.withColumn("finish", F.coalesce(F.try_divide(end.cast("double"), "target"), F.lit(0.0)))
    return queue.select("doc_id", "size", "source_size", "target", "times", "taken", "finish").orderBy("finish", "doc_id")


def mix_documents(docs: DataFrame, share: float = 1.0, seed: int = 11) -> DataFrame:
    """The rows of the mix in the columns of ``docs``; a document used twice stands there twice.

    Rows that share an id are used equally often.
    """
    plan = mixing_plan(docs, share, seed).where("times > 0").groupBy(F.col("doc_id").alias("__doc")).agg(F.max("times").alias("__times"))
    used = docs.join(growing(plan), F.col("doc_id").eqNullSafe(F.col("__doc")))
    return used.withColumn("__use", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.columns)


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    plan = mixing_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))
