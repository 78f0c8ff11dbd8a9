"""Distributed union-find: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanlens.llm.common import staged

FEW = 500_000  # links that one task settles in less time than shuffles between many tasks take


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every id that a link names: columns id and component, its smallest id.

    In each round every node hands its links to the lowest of its neighbours and
    itself, and links within one node disappear. Odd rounds order nodes by id, which
    settles stars around a smallest id at once; even rounds order them by a fresh
    hash, which halves chains, so the number of rounds stays logarithmic. Minima are summed up before each
    shuffle, so a node with very many links is no burden to one task. Once no more
    than FEW links are left, one task settles them without any shuffle. Links with
    a NULL end are ignored; an empty table gives an empty result.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    ends = staged(ends.distinct(), "links")  # what finds the links may be costly: it runs once
    few = ends.count() <= FEW
    ends = ends.coalesce(1) if few else ends
    nodes = ends.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("node"))
    left, turn = ends.where("a != b"), 0
    nodes = staged(nodes, "nodes")
    while count := left.count():
        turn += 1
        left = left.coalesce(1) if count <= FEW else left
        both = left.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        order = (lambda c: F.lit(0)) if turn % 2 else (lambda c: F.xxhash64(F.lit(turn), c))
        rank = lambda c: F.struct(order(c).alias("rank"), F.col(c).alias("to"))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("other")).select("a", F.least("other", rank("a"))["to"].alias("to"))
        lowest = staged(lowest, "parents")
        moved = left.join(lowest, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(lowest, "a")
        moved = moved.select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).where("a != b").distinct()
        left = staged(moved, "links")
        nodes = nodes.join(lowest.withColumnRenamed("a", "node"), "node", "left").select("id", F.coalesce("to", "node").alias("node"))
    nodes = staged(nodes, "nodes") if turn else nodes
    nodes = nodes.coalesce(1) if few else nodes
    smallest = nodes.groupBy("node").agg(F.min("id").alias("component"))
    return nodes.join(smallest, "node").select("id", "component")
