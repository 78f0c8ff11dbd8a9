"""Fuzzy line de-duplication in built-in Spark expressions.

Every line is a set of character shingles. Its signature holds the minima of the
shingle hashes under several orders, made by one exclusive-or each. Bands of the
signature give buckets of candidates, the Jaccard similarity of their full shingle
sets confirms them, and distributed union-find keeps one line per component.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanlens.llm.common import growing, read_table, staged, without_lines
from cleanlens.llm.components import connected_components

WIDTH = 10  # characters per shingle; shorter lines only repeat as exact copies
SIMILARITY = 0.8
RUN = 4  # shingles hashed side by side
HEADS, SETTLING = 2, 0.05  # heads that a bucket tries at most, for as long as they are similar to this share of its lines
BLOCK = 100  # lines in one block when what is left of a bucket is compared in full
ORDERS = [random.Random(k).getrandbits(64) - (1 << 63) for k in range(12)]
# Each band compares three minima. The bands overlap: two lines of similarity 0.8
# meet in at least one of them with a probability of 97 %.
BANDS = [(0, 1, 2), (3, 4, 5), (6, 7, 8), (9, 10, 11), (0, 3, 6), (1, 4, 9), (2, 7, 10), (5, 8, 11)]


def shingle_hashes(line: Column) -> Column:
    """Distinct hashes of all shingles of a line."""
    # Two bytes per character make every shingle a fixed slice.
    def slices(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(data) - 2 * WIDTH + 1, F.lit(2))
        return F.transform(starts, lambda at: F.xxhash64(F.substring(data, at, F.lit(2 * WIDTH))))

    # The outer transform encodes the line once, not once per shingle.
    return F.array_distinct(F.flatten(F.transform(F.array(F.encode(line, "UTF-16BE")), slices)))


def line_signatures(lines: DataFrame) -> DataFrame:
    """Minima m0, m1, ... of each distinct line; ``lines`` has id and line, of at least one shingle."""
    data = lines.select("id", F.encode("line", "UTF-16BE").alias("data"))
    data = data.select("id", "data", (F.octet_length("data") - 2 * WIDTH + 1).alias("last"))
    runs = data.select("id", F.explode(F.sequence(F.lit(1), "last", F.lit(2 * RUN))).alias("at"), "data", "last")
    # A run beyond the end of the line takes its last shingle again, which changes no minimum.
    starts = [F.least(F.col("at") + 2 * k, "last") for k in range(RUN)]
    hashed = runs.select("id", *[F.xxhash64(F.substring("data", at, F.lit(2 * WIDTH))).alias(f"h{k}") for k, at in enumerate(starts)])
    lowest = [F.least(*[F.col(f"h{k}").bitwiseXOR(F.lit(x)) for k in range(RUN)]) for x in ORDERS]
    return hashed.groupBy("id").agg(*[F.min(m).alias(f"m{k}") for k, m in enumerate(lowest)])


def similar_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between ids of distinct lines; they connect all lines that similar shingle sets connect.

    In each bucket of a band all lines are first compared with one of them, the
    head. Lines that this leaves in other components are compared with a new head from
    among them, for as long as that settles many lines, whatever the size of their
    group. Only what is still in different components then is compared line by line.
    """
    keys = F.array(*[F.xxhash64(F.lit(k), *[f"m{i}" for i in band]) for k, band in enumerate(BANDS)])
    banded, bucket = line_signatures(lines).select(F.explode(keys).alias("band"), "id"), Window.partitionBy("band")
    # Few lines share a bucket with another, so the others leave in the one shuffle that brings buckets together.
    shared = banded.select("band", "id", F.min("id").over(bucket).alias("low"), F.max("id").over(bucket).alias("high"))
    shared = staged(shared.where("low != high").select("band", "id"), "shared")
    members = staged(shared.join(growing(different_buckets(shared)), "band", "left_semi"), "buckets")
    texts = staged(lines.join(growing(members.select("id").distinct()), "id", "left_semi").distinct(), "lines")
    links, open_lines, rest = None, members, None
    for turn in range(HEADS):
        heads = open_lines.groupBy("band").agg(F.min_by("id", F.xxhash64(F.lit(turn), "id")).alias("head"))
        open_lines = staged(open_lines.join(growing(heads), "band").where("id != head"), "open")
        rest = open_lines if rest is None else rest  # the first head of a bucket is compared with all its lines
        pairs = staged(open_lines.select("head", "id").distinct(), "pairs")
        found = staged(similar_pairs(pairs, texts, similarity), "links")
        links = found if links is None else links.unionByName(found)
        settled = staged(connected_components(links), "settled")
        if found.count() < SETTLING * pairs.count():
            break
        own = open_lines.join(growing(settled), "id", "left").withColumn("own", F.coalesce("component", "id")).drop("component")
        other = settled.select(F.col("id").alias("head"), "component")
        open_lines = own.join(growing(other), "head", "left").where(F.col("own") != F.coalesce("component", "head")).select("band", "id")
    return links.unionByName(links_across(rest.select("band", "id"), texts, settled, similarity))


def different_buckets(banded: DataFrame) -> DataFrame:
    """Bands that several lines share, one for each set of lines: similar lines meet in many bands, often without any others."""
    lines = [F.count("*").alias("n"), F.bit_xor("id").alias("x"), F.bit_xor(F.xxhash64("id")).alias("y")]
    buckets = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), *lines).where("low != high")
    return buckets.groupBy("low", "high", "n", "x", "y").agg(F.min("band").alias("band")).select("band")


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) of the pairs (head, id) whose lines are similar enough."""
    both = pairs.join(growing(texts.withColumnRenamed("line", "other")), "id")
    both = both.join(growing(texts.select(F.col("id").alias("head"), "line")), "head")
    sets = F.array(F.struct(shingle_hashes(F.col("line")).alias("x"), shingle_hashes(F.col("other")).alias("y")))
    links = both.where(F.exists(sets, lambda s: close(s["x"], s["y"], similarity)))
    return links.select(F.col("head").alias("a"), F.col("id").alias("b"))


def close(x: Column, y: Column, similarity: float) -> Column:
    """Whether common / (all - common) >= similarity for two sets of hashes; sizes too far apart settle it early."""
    part, sizes = round(100 * similarity), F.size(x) + F.size(y)
    possible = F.least(F.size(x), F.size(y)) * 100 >= F.greatest(F.size(x), F.size(y)) * part
    return possible & (F.size(F.array_intersect(x, y)) * (100 + part) >= sizes * part)


def links_across(members: DataFrame, texts: DataFrame, settled: DataFrame, similarity: float) -> DataFrame:
    """Links between components whose lines share a bucket (band, id), one for each two components that meet.

    The lines of such a bucket are dealt into blocks of bounded size, large
    components into blocks of their own, and all blocks are compared with each
    other, except those of one component. So the work grows with the lines left
    over, not with the square of a large component.
    """
    nodes = members.join(growing(settled), "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    mixed = nodes.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    nodes = staged(nodes.join(growing(mixed.select("band")), "band", "left_semi"), "open")
    nodes = staged(nodes.join(growing(different_buckets(nodes)), "band", "left_semi"), "open")
    sizes = nodes.groupBy("band", "component").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("owner", F.when(F.col("n") >= BLOCK, F.col("component")).otherwise(0))  # 0: small components together
    counts = sizes.groupBy("band", "owner").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    bands = nodes.groupBy("id").agg(F.collect_set("band").alias("bands"))  # at most one of each of BANDS
    dealt = nodes.join(growing(sizes.drop("n")), ["band", "component"]).join(growing(counts), ["band", "owner"])
    dealt = dealt.withColumn("block", F.xxhash64("owner", F.pmod(F.xxhash64("id"), F.col("blocks"))))
    dealt = dealt.join(growing(texts.join(growing(bands), "id")), "id").groupBy("band", "owner", "block")
    blocks = staged(dealt.agg(F.collect_list(F.struct("component", "bands", "line")).alias("lines")), "blocks")

    ends = blocks.select("band", "owner", "block")
    other = ends.select("band", F.col("owner").alias("other"), F.col("block").alias("with"))
    pairs = ends.join(growing(other), "band").where("block <= with and (owner = 0 or owner != other)").select("band", "block", "with")
    pairs = pairs.join(growing(blocks.drop("owner")), ["band", "block"])
    pairs = pairs.join(growing(blocks.select("band", F.col("block").alias("with"), F.col("lines").alias("others"))), ["band", "with"])
    pairs = pairs.withColumn("others", F.when(F.col("block") != F.col("with"), F.col("others")))  # a block alone has its sets made once

    # Shingle sets take several times the room of their lines, so they are made here and never stored.
    def shingled(line: Column) -> Column:
        return F.struct(line["component"].alias("component"), line["bands"].alias("bands"), shingle_hashes(line["line"]).alias("set"))

    def links_of(x: Column, sides: Column) -> Column:
        # Within one block each two lines meet twice, so one of the two orders is enough.
        def apart(y: Column) -> Column:
            return (x["component"] < y["component"]) | (sides["others"].isNotNull() & (x["component"] != y["component"]))

        # Two lines often share several buckets; they are compared in the first one only.
        def first(y: Column) -> Column:
            return F.array_min(F.array_intersect(x["bands"], y["bands"])) == sides["band"]

        near = F.filter(F.coalesce(sides["others"], sides["lines"]), lambda y: apart(y) & first(y) & close(x["set"], y["set"], similarity))
        return F.transform(near, lambda y: F.struct(x["component"].alias("a"), y["component"].alias("b")))

    # An array of one element binds what it holds, so each set of a block is made once.
    def links_between(sides: Column) -> Column:
        return F.flatten(F.transform(sides["lines"], lambda x: links_of(x, sides)))

    sides = F.struct("band", F.transform("lines", shingled).alias("lines"), F.transform("others", shingled).alias("others"))
    return pairs.select(F.inline(F.array_distinct(F.flatten(F.transform(F.array(sides), links_between))))).distinct()


def sharing_a_third(lines: DataFrame) -> DataFrame:
    """Ids of the lines (id, data) that have a third in common with another: all that are equal once each loses a character.

    Left of both lost characters two such lines are equal from their start, right of
    both from their end, and between the two one line is a character behind. One of
    these parts holds a third of the line.
    """
    def thirds(half: Column) -> list[Column]:
        # Lines whose lengths differ by one have a half in common, rounded up or down.
        third = F.floor((2 * half - 1) / 3).cast("int")
        starts = [F.lit(0), F.floor(F.octet_length("data") / 2).cast("int") - third, third, third + 1]
        return [F.xxhash64(half, F.lit(min(k, 2)), F.substring("data", 2 * at + 1, 2 * third)) for k, at in enumerate(starts)]

    halves = [F.floor((F.octet_length("data") / 2 + more) / 2).cast("int") for more in (0, 1)]
    keyed = lines.select("id", F.explode(F.array(*[key for half in halves for key in thirds(half)])).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("key")
    return keyed.join(growing(shared), "key", "left_semi").select("id").distinct()


def one_character_apart(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between short lines that are equal once each loses at most one character.

    A character changed inside a line changes WIDTH shingles, one changed at its end
    only one. This treats both alike where the first is too much for the shingle sets
    and the second is not: at a similarity of 0.8 in lines of 18 to 98 characters.
    """
    part, data = round(100 * similarity), F.encode("line", "UTF-16BE")
    size = F.octet_length("data") / 2 - WIDTH + 1  # shingles; a line with one character more may be the other end
    # Most lines are too long by their number of characters already, which needs no encoding.
    least = F.length("line") - WIDTH + 1
    short = lines.where((least - 1 - WIDTH) * 100 < (least - 1 + WIDTH) * part).select("id", data.alias("data"))
    short = short.where((size - 1) * 100 >= (size + 1) * part).where((size - 1 - WIDTH) * 100 < (size - 1 + WIDTH) * part)
    short = staged(short.distinct(), "short")
    short = short.join(growing(sharing_a_third(short)), "id", "left_semi")
    # Without the character at 0, which there is none, a line stays whole.
    starts = F.sequence(F.lit(0), F.octet_length("data"), F.lit(2))
    places = short.select("id", "data", F.explode(starts).alias("at"))
    before = F.substring("data", F.lit(1), F.greatest(F.col("at") - 2, F.lit(0)))
    rest = F.concat(before, F.substring("data", F.col("at") + 1, F.octet_length("data")))
    keyed = staged(places.select(F.xxhash64(rest).alias("key"), "id"), "shortened")
    heads = keyed.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head != last")
    links = keyed.join(growing(heads.select("key", "head")), "key").where("id != head")
    return links.select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Positions of the lines to drop: doc_id and ``dropped``, the line numbers from 0.

    Of each group of equal or similar lines the first one stays, by doc_id and
    then line number. Rows that share an id count as one document. Blank lines,
    NULL texts and documents without an id are left alone.
    """
    split = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    split = split.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line"))
    # A character outside the basic plane counts twice, so only lines of few characters need encoding.
    long = (F.length("line") >= WIDTH) | (F.octet_length(F.encode("line", "UTF-16BE")) >= 2 * WIDTH)
    lines = split.select("id", "line").where(long)
    groups = connected_components(similar_lines(lines, similarity).unionByName(one_character_apart(lines, similarity)))
    places = staged(split.select("doc_id", "at", "id"), "places")
    firsts = places.groupBy("id").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    firsts = firsts.join(groups, "id", "left").where("n > 1 or component is not null")
    firsts = staged(firsts.select("id", F.coalesce("component", "id").alias("component"), "first"), "firsts")
    kept = firsts.groupBy("component").agg(F.min("first").alias("first"))
    kept = staged(firsts.drop("first").join(kept, "component").select("id", "first"), "kept")
    again = places.join(kept, "id").where(F.struct("doc_id", "at") != F.col("first"))
    return again.groupBy("doc_id").agg(F.collect_set("at").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with each group of similar lines reduced to its first line, in the same columns.

    Texts that lose nothing stay as they are; a text that loses every line is empty.
    """
    dropped = repeated_lines(docs, similarity).select(F.col("doc_id").alias("__doc"), F.col("dropped").alias("__dropped"))
    joined = docs.join(growing(dropped), F.col("doc_id") == F.col("__doc"), "left")
    return joined.withColumn("text", without_lines(F.col("text"), F.col("__dropped"))).select(*docs.columns)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with repeated lines of the whole table removed."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
