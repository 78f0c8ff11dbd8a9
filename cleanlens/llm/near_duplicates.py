"""Near-duplicate documents by fast similarity sketching.

A sketch has one coordinate per bin. In each round every shingle is thrown into
one bin with a fresh hash, and a bin keeps the smallest hash of the first round
that reaches it. After as many rounds as there are bins, round k fills bin k with
all shingles, so every coordinate is filled, and the share of equal coordinates
concentrates around the Jaccard similarity of two sets. Bands of the sketch give
candidates, which are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.llm.common import growing, map_texts, read_table, staged
from cleanlens.llm.components import connected_components

WORDS = 5  # words per shingle
PERCENT = 80  # least Jaccard similarity of a link
BINS, BAND = 256, 5  # at a similarity of 0.8 all 51 bands differ for two pairs in a billion
FIRST_THROWS = 1_900  # shingles times rounds thrown at first; enough to fill all bins most of the time
MAX_REMEMBERED = 400_000
BLOCK = 200  # texts in one block when a group is compared in full

BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(56)
BIN_BITS = np.uint64((BINS - 1) << 56)
HASH_BITS = np.uint64((1 << 47) - 1)
EMPTY = np.uint64((1 << 64) - 1)
ROUND_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, words: int):
        self.words = words
        self.hashes: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """Shingles of the text with A to Z in lower case; a shorter text is one shingle, one without words has none."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        known = self.hashes
        if len(known) > MAX_REMEMBERED:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        code = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            code = code * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - size + 1 + k]
            code ^= code >> np.uint64(32)
        return np.unique(mix(code))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The coordinates of a set of at least one shingle hash: bin, round and hash in one number each."""
    filled = np.full(BINS, EMPTY)
    done = 0
    while done < BINS and filled.max() == EMPTY:
        rounds = np.arange(done, min(BINS, done + max(1, FIRST_THROWS // len(shingles))), dtype=np.uint64)
        thrown = mix(shingles + (rounds[:, None] + np.uint64(1)) * ROUND_STEP)
        # Eight bits for the bin, nine for the round, then the hash: sorted, each bin begins with its coordinate.
        thrown = np.sort((thrown & BIN_BITS | thrown & HASH_BITS | rounds[:, None] << np.uint64(47)).ravel())
        at = np.searchsorted(thrown, BIN_STARTS)
        found = thrown[np.minimum(at, len(thrown) - 1)]
        filled = np.minimum(filled, np.where(found & BIN_BITS == BIN_STARTS, found, EMPTY))
        done = int(rounds[-1]) + 1
    empty = np.flatnonzero(filled == EMPTY)
    if len(empty):
        last = mix(shingles + (np.uint64(BINS + 1) + empty[:, None].astype(np.uint64)) * ROUND_STEP)
        filled[empty] = BIN_STARTS[empty] | np.uint64(BINS << 47) | (last & HASH_BITS).min(1)
    return filled


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One key per band of neighbouring coordinates."""
    bands = coordinates[: len(coordinates) // BAND * BAND].reshape(-1, BAND)
    key = np.arange(len(bands), dtype=np.uint64)
    for k in range(BAND):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return key.view(np.int64)


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, number of shingles, a 128-bit digest of the set, and its band keys."""

    def make():
        shingler = Shingler(words)

        def work(texts):
            sets = [shingler(t) for t in texts]
            return {
                "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_keys(sketch(s)) if len(s) else None for s in sets],
            }

        return work

    fields = {"n_shingles": "long", "digest": "binary", "bands": "array<long>"}
    return map_texts(docs.select("doc_id", "text"), make, fields)


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough. ``texts`` has id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        shingles = lru_cache(maxsize=64)(shingler)  # one text stands in many pairs in a row
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                x, y = shingles(one), shingles(other)
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(other, "b").join(one, "a").mapInArrow(run, pairs.select("a", "b").schema)


def compare_block(rows: pd.DataFrame, shingler: Shingler, percent: int) -> pd.DataFrame:
    """Links that join different components among the texts of two blocks; a tree per joined group, not all pairs."""
    sets = [shingler(t) for t in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    shared, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    number = np.cumsum(count > 1) - 1  # only shingles of several texts can be common
    row, column = row[count[column] > 1], number[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        table = np.zeros((len(sets), 4096), np.float32)
        table[row[part], column[part] - start] = 1
        common += table @ table.T
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    ids, group = rows["id"].to_numpy(), rows["component"].to_numpy().copy()
    links = []
    for i, j in zip(*np.nonzero(np.triu(near, 1))):
        if group[i] != group[j]:
            links.append((ids[i], ids[j]))
            group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def links_across(members: DataFrame, texts: DataFrame, settled: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between nodes that share a bucket but are still in different components.

    Buckets that overlap form a group. Its nodes are dealt into blocks of bounded
    size, large components into blocks of their own, and all blocks are compared
    with each other, except those of one component. So the work grows with the
    nodes left over, not with the square of a large component.
    """
    nodes = members.join(settled, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = nodes.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    nodes = staged(nodes.join(mixed.select("band"), "band", "left_semi").select("id", "head", "component"), "open")
    groups = connected_components(nodes.select(F.col("head").alias("a"), F.col("id").alias("b")))
    nodes = nodes.select("id", "component").distinct().join(groups.select("id", F.col("component").alias("group")), "id")
    sizes = nodes.groupBy("group", "component").agg(F.count("*").alias("n"))
    small = F.sum(F.when(F.col("n") < BLOCK, F.col("n"))).over(Window.partitionBy("group"))
    sizes = sizes.withColumn("owner", F.when(F.col("n") >= BLOCK, F.col("component")))
    sizes = sizes.withColumn("blocks", F.ceil(F.coalesce(F.when(F.col("n") >= BLOCK, F.col("n")), small) / BLOCK))
    nodes = nodes.join(sizes.drop("n"), ["group", "component"])
    nodes = nodes.withColumn("block", F.xxhash64("owner", F.pmod(F.xxhash64("id"), F.col("blocks"))))
    nodes = staged(nodes.select("id", "component", "group", "block", "owner"), "blocks")
    blocks = nodes.select("group", "block", "owner").distinct()
    other = blocks.select("group", F.col("block").alias("with"), F.col("owner").alias("other"))
    pairs = blocks.join(other, "group").where("block <= with and not coalesce(owner = other, false)").drop("owner", "other")
    ends = pairs.select("group", "block", "with", F.explode(F.array_distinct(F.array("block", "with"))).alias("of"))
    rows = ends.join(nodes.select("group", F.col("block").alias("of"), "id", "component"), ["group", "of"]).join(texts, "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return compare_block(rows, Shingler(words), percent)

    return rows.groupBy("group", "block", "with").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Component of near duplicates of each row of ``docs`` (doc_id and text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether that is the row itself). Texts without a word, NULL
    texts and rows without an id are linked with nothing and kept. Repeated rows
    give repeated results. Other columns are not read.

    Equal shingle sets are one node. In each bucket of a band all nodes are first
    compared with one of them, which settles most groups, whatever their size.
    Where a bucket then still holds several components, these are compared in
    full, in blocks, so no link between components is missed.
    """
    sketches = staged(sketch_documents(docs, words), "sketches")
    filled = sketches.where("digest is not null and doc_id is not null")
    nodes = staged(filled.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "distinct")
    first = filled.join(nodes.select("digest", F.col("id").alias("doc_id")), ["digest", "doc_id"]).dropDuplicates(["doc_id", "digest"])
    # An id that repeats with different texts is one node per text: nodes are numbered by digest.
    first = first.select(F.xxhash64("digest").alias("id"), "doc_id", "n_shingles", "bands")
    banded = first.select(F.explode("bands").alias("band"), "id", F.col("n_shingles").alias("size"))
    heads = banded.groupBy("band").agg(F.min(F.struct("id", "size")).alias("head"), F.count("*").alias("members"))
    heads = heads.where("members > 1")
    members = staged(banded.join(growing(heads), "band"), "buckets")

    near = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * percent  # no link is possible between other sizes
    stars = members.where(F.col("id") != F.col("head.id")).where(near(F.col("size"), F.col("head.size")))
    stars = staged(stars.select(F.col("head.id").alias("a"), F.col("id").alias("b")).distinct(), "candidates")
    wanted = members.select("id").distinct()
    numbered = nodes.select(F.xxhash64("digest").alias("id"), F.col("id").alias("doc_id")).join(wanted, "id", "left_semi")
    texts = docs.select("doc_id", "text").join(growing(numbered), "doc_id")
    texts = staged(texts.select("id", "text"), "texts")
    links = staged(confirm(stars, texts, words, percent), "links")

    settled = connected_components(links)
    open_ = members.where("members > 2").select("band", "id", F.col("head.id").alias("head"))
    more = staged(links_across(open_, texts, settled, words, percent), "links")
    grouped = connected_components(links.unionByName(more))
    nodes = nodes.withColumn("node", F.xxhash64("digest")).join(grouped.withColumnRenamed("id", "node"), "node", "left")
    nodes = nodes.where("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    lowest = nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    found = staged(nodes.join(lowest, "component").select("digest", "component_id"), "groups")
    out = sketches.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)
