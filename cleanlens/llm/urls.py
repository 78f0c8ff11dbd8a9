"""URL filter: fixed rules first, then path templates learnt from the pages the rules decide.

The paths of each host form a tree. Segments that vary from page to page become
a wildcard, and branches whose labelled pages are blocked about as often as those
above them are merged with these. A template is rejected if its labelled
pages, smoothed towards the overall share, are mostly blocked.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm.common import read_table, staged

FEW_VALUES, VARIETY = 10, 0.2  # a segment varies above both: values, and values per page
SIMILAR = 2.0  # standard errors between branches that count as alike
SMOOTHING = 5.0  # labelled pages that the overall share counts for
REJECTED = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, for paths with a given beginning."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and raw path; both empty for NULL and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def apply_rules(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``rule`` and ``ruled``, text and verdict of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule: string, ruled: string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        value = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("ruled"))
        found = F.when(rule.fits(F.col("host"), F.col("path")), value).otherwise(found)
    return pages.withColumn("found", found).select("*", "found.*").drop("found")


def branch(node: Column, segment: Column) -> Column:
    """Id of the branch that a segment opens below a node of the tree."""
    return F.xxhash64(node, segment)


def path_templates(paths: DataFrame) -> DataFrame:
    """Place of each distinct path in its host's tree: ``nodes``, the branches from the host down to its template.

    ``paths`` has host, path and pages, the number of pages there. A level is decided
    below the branches of the level above, for as long as a branch holds enough
    different paths for a segment to vary; what is left of the others is taken as it is.
    Only one row per branch is joined back.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    rows = paths.withColumn("rest", segments).withColumn("node", F.xxhash64("host")).withColumn("nodes", F.array("node"))
    rows, done = staged(rows, "templates"), []
    while True:
        sizes = rows.groupBy("node").agg(F.count("*").alias("paths"))
        rows = rows.join(sizes, "node")
        below = F.aggregate("rest", F.col("nodes"), lambda nodes, segment: F.concat(nodes, F.array(branch(F.element_at(nodes, -1), segment))))
        done.append(rows.where(F.col("paths") <= FEW_VALUES).withColumn("nodes", below).drop("node", "rest", "paths"))
        rows = rows.where(F.col("paths") > FEW_VALUES).drop("paths")
        done.append(rows.where("size(rest) = 0").drop("node", "rest"))
        rows = staged(rows.where("size(rest) > 0").withColumn("segment", F.col("rest")[0]), "templates")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done)
        values = rows.groupBy("node", "segment").agg(F.sum("pages").alias("pages"))
        values = values.groupBy("node").agg(F.count("*").alias("values"), F.sum("pages").alias("pages"))
        varied = values.where((F.col("values") > FEW_VALUES) & (F.col("values") > VARIETY * F.col("pages")))
        rows = rows.join(varied.select("node", F.lit(True).alias("varied")), "node", "left")
        # No segment holds a slash, so none is taken for the wildcard.
        segment = F.when(F.col("varied"), F.lit("/*")).otherwise(F.col("segment"))
        rows = rows.withColumn("node", branch(F.col("node"), segment)).withColumn("nodes", F.concat("nodes", F.array("node")))
        rows = staged(rows.withColumn("rest", F.slice("rest", F.lit(2), F.size("rest"))).drop("varied", "segment"), "templates")


def template_verdicts(paths: DataFrame) -> DataFrame:
    """Purity of each template: leaf, its last node, and purity; ``paths`` has nodes, k blocked and n labelled pages.

    From the host down, a branch stays one with what lies above it unless its own
    share of blocked pages clearly differs from the share there.
    """
    leaves = paths.groupBy(F.element_at("nodes", -1).alias("leaf")).agg(F.first("nodes").alias("nodes"), F.sum("k").alias("k"), F.sum("n").alias("n"))
    leaves = staged(leaves, "purity")
    overall = leaves.agg(F.try_divide(F.sum("k"), F.sum("n"))).first()[0] or 0.0
    places = leaves.select("leaf", F.posexplode("nodes").alias("depth", "node"), "k", "n")
    counts = places.groupBy("node").agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
    places = places.drop("k", "n").join(counts, "node").groupBy("leaf")
    chains = places.agg(F.sort_array(F.collect_list(F.struct("depth", "k", "n"))).alias("chain"))

    def merged(above: Column, own: Column) -> Column:
        share = above["k"] / above["n"]
        error = F.sqrt(share * (1 - share) / own["n"])
        return F.when((own["n"] > 0) & (F.abs(own["k"] / own["n"] - share) > SIMILAR * error), own).otherwise(above)

    # Without any labelled page on its host a template has no purity and is not rejected.
    chains = chains.where(F.col("chain")[0]["n"] > 0).withColumn("last", F.aggregate("chain", F.col("chain")[0], merged))
    return chains.select("leaf", ((F.col("last.k") + SMOOTHING * overall) / (F.col("last.n") + SMOOTHING)).alias("purity"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge each row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule, verdict (allow or block) and purity, the
    smoothed share of blocked pages of its template. URLs that are NULL or have no
    ``://`` share one empty host. Repeated rows give repeated results, an empty table none.
    """
    host, path = host_and_path(F.col("url"))
    parsed = apply_rules(pages.select("page_id", host.alias("host"), path.alias("path")), rules)
    parsed = staged(parsed.withColumn("place", F.xxhash64("host", "path")), "pages")
    counts = [F.count("*").alias("pages"), F.count_if(F.col("ruled") == "block").alias("k"), F.count("ruled").alias("n")]
    paths = staged(path_templates(parsed.groupBy("place", "host", "path").agg(*counts)), "paths")
    purities = paths.withColumn("leaf", F.element_at("nodes", -1)).join(template_verdicts(paths), "leaf").select("place", "purity")
    judged = parsed.join(staged(purities, "verdicts"), "place", "left")
    learnt = F.when(F.col("purity") >= REJECTED, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "purity")


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
