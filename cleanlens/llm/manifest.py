"""Merkle manifest of a table: one digest for all rows, and a short proof for each of them.

The leaves of each group are ranked, and the digits of their ranks are columns.
Grouping the digits away one after the other nests nodes into their parents,
up to one row per block of bounded size. A transform over the nested nodes then
writes the proof of every leaf of the block. The digests of blocks, and those of
groups, are the leaves of further trees of the same kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.llm.common import id_bucket, read_table, staged

FANOUT = 8
LEVELS = 4  # levels of the tree within one block
BLOCK = FANOUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the values of a row, each written as its length in bytes, a colon and the value, or ``-`` for NULL."""
    written = [
        F.when(f.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f))
        for f in (field.cast("string") for field in fields)
    ]
    return F.sha2(F.concat(*written), 256)


def joined(nodes: Column) -> Column:
    """The digests of some nodes in a row."""
    return F.array_join(F.transform(nodes, lambda node: node["hash"]), "")


def ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, from 0 within each ``tree``, and ``n``, the size of the tree.

    The rows are dealt into ranges; only the number of rows in each range is summed
    up along a tree, so a tree that holds most rows is ranked by all tasks.
    """
    dealt = staged(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ranges")
    parts, along = dealt.groupBy("tree", "part").agg(F.count("*").alias("rows")), Window.partitionBy("tree")
    before = F.sum("rows").over(along.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(along).alias("n"))
    number = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return dealt.withColumn("rank", number).join(parts, ["tree", "part"]).withColumn("rank", F.col("before") + F.col("rank"))


def rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes (tree, rank, n, hash, item): its digest and, in ``kids``, the nested nodes."""
    digits = [F.shiftright("rank", 3 * level).bitwiseAND(F.lit(FANOUT - 1)).alias(f"d{level}") for level in range(LEVELS)]
    block = F.shiftright("rank", 3 * LEVELS).alias("block")
    # All later groupings contain tree and block, so this is their only shuffle.
    rows = nodes.select("tree", "n", block, *digits, "hash", "item").repartition("tree", "block")
    inner = "item"
    for level in range(LEVELS):
        keys = ["tree", "n", "block", *[f"d{k}" for k in range(level + 1, LEVELS)]]
        node = F.struct(F.col(f"d{level}").alias("at"), "hash", inner)
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(node)).alias("kids"))
        # A tree that is down to one node is finished: that node stays as it is.
        parent = F.when(F.col("n") > FANOUT**level, F.sha2(joined(F.col("kids")), 256)).otherwise(F.col("kids")[0]["hash"])
        rows, inner = rows.withColumn("hash", parent), "kids"
    return rows


def leaves_with_paths(kids: Column, n: Column, level: int) -> Column:
    """All leaves below the nodes of one level, as structs of hash, item and the path up to these nodes' parent."""

    def below(node: Column, at: Column) -> Column:
        left, right = F.slice(kids, F.lit(1), at), F.slice(kids, at + 2, F.lit(FANOUT))
        step = F.array(F.struct(joined(left).alias("left"), joined(right).alias("right")))
        step = F.when(n > FANOUT**level, step).otherwise(F.array().cast(PATH))
        if level == 0:
            return F.array(F.struct(node["hash"].alias("hash"), node["item"].alias("item"), step.alias("path")))
        leaves = leaves_with_paths(node["kids"], n, level - 1)
        return F.transform(leaves, lambda leaf: leaf.withField("path", F.concat(leaf["path"], step)))

    return F.flatten(F.transform(kids, below))


def unrolled(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """The leaves of all blocks: tree, hash, item, root and path up to the root."""
    rows = blocks.drop("hash").join(tops.withColumnRenamed("path", "rest"), ["tree", "block"])
    rows = rows.select("tree", "root", "rest", F.explode(leaves_with_paths(F.col("kids"), F.col("n"), LEVELS - 1)).alias("leaf"))
    return rows.select("tree", "leaf.hash", "leaf.item", "root", F.concat("leaf.path", "rest").alias("path"))


def block_paths(blocks: DataFrame) -> DataFrame:
    """Root of the tree and path up to it for each block: tree, block, root, path."""
    if blocks.where("block > 0").isEmpty():
        return blocks.select("tree", "block", F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    size = F.ceil(F.col("n") / BLOCK).alias("n")
    upper = blocks.select("tree", F.col("block").alias("rank"), size, "hash", F.struct("block").alias("item"))
    upper = staged(rolled_up(upper), "blocks")
    return unrolled(upper, block_paths(upper)).select("tree", "item.block", "root", "path")


def manifest(rows: DataFrame, leaf: Column, group: str, order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Merkle proofs of all rows: one tree per group, and one over the groups' roots.

    Leaves stand in the order of the columns ``order`` within their group, groups in
    the order of their names by bytes, NULL first. Every FANOUT nodes in a row become
    one node until one is left. Returns the columns of ``order`` and ``carry``, then
    leaf, subroot, root and path, from which ``folded`` computes the root again.

    A NULL group is a group of its own, and NULLs in ``order`` come first. Rows that
    are equal in ``order`` are told apart by their digests, so repeated rows have equal
    leaves side by side. An empty table gives no rows. Other columns of ``rows`` play no part.
    """
    items = list(dict.fromkeys([*order, *carry]))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # never NULL, in the same order
    nodes = staged(rows.select(tree.alias("tree"), leaf.alias("hash"), F.struct(*items).alias("item")), "leaves")
    nodes = nodes.select("*", *[F.col(f"item.{name}").alias(f"o{k}") for k, name in enumerate(order)])
    blocks = staged(rolled_up(ranked(nodes, [*[f"o{k}" for k in range(len(order))], "hash"])), "blocks")
    tops = staged(block_paths(blocks), "paths")

    groups = tops.where("block = 0").select(F.lit("").alias("tree"), F.col("root").alias("hash"), F.struct("tree").alias("item"), F.col("tree").alias("name"))
    groups = staged(rolled_up(ranked(groups, ["name"])), "groups")
    groups = unrolled(groups, block_paths(groups))
    groups = groups.select(F.col("item.tree").alias("tree"), F.col("root").alias("top"), F.col("path").alias("last"))
    tops = tops.join(staged(groups, "roots"), "tree")
    tops = tops.select("tree", "block", F.struct(F.col("root").alias("subroot"), F.col("top").alias("root")).alias("root"), F.concat("path", "last").alias("path"))
    return unrolled(blocks, tops).select("item.*", F.col("hash").alias("leaf"), "root.subroot", "root.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; the table's root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document, tried on its row and, for every third id, on a row whose text lost its capitals."""
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(name) for name in FIELDS]
    changed = F.when(id_bucket(F.col("doc_id"), 3) == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    docs = docs.withColumn("tried", leaf_digest(*fields[:-1], changed))
    proofs = manifest(docs, leaf_digest(*fields), "lang", ["doc_id"], ["tried"])
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    proofs = proofs.withColumn("folded_root", folded(F.col("tried"), F.col("path")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
