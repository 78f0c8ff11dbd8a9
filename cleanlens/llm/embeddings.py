"""Near duplicates among embeddings, by range search in robust-pruned graphs.

Vectors are compared within their label. Each label is cut into overlapping
regions around centres fitted on a bounded sample, and each region into blocks of
bounded size. A task builds the graph of one region and returns, for every vector,
only how many links it has and which group it belongs to, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanlens.llm.common import bounded_sample, read_table, staged
from cleanlens.llm.components import connected_components
from cleanlens.llm.vector_graph import BLOCK, confirmed, neighbours_in_range

LEAST_COSINE = 0.98
REGION = 10_000  # vectors a region is meant to hold, and the most in one block
MAX_CENTRES = 4_096
SAMPLE_PER_CENTRE = 16


def fit_centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Centres of the regions: k-means rounds on a bounded sample of unit vectors."""
    rows = bounded_sample(vectors.select("vec_id", "embedding"), "vec_id", count * SAMPLE_PER_CENTRE).toPandas()
    sizes = rows["embedding"].map(len)
    x = np.stack(rows.loc[sizes == sizes.mode()[0], "embedding"].map(np.asarray)).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres = x[:count].copy()
    for _ in range(5):
        nearest = (x @ centres.T).argmax(1)
        for c in np.unique(nearest):
            centres[c] = x[nearest == c].mean(0)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
    return centres


def place_vectors(vectors: DataFrame, centres: np.ndarray, least: float) -> DataFrame:
    """Add ``regions``: that of the nearest centre, then all in which a similar vector can be at home.

    Unit vectors with a cosine of ``least`` are at most ``reach`` apart. So a vector
    joins each region whose border with its own is within that distance. Where the
    size of a vector is another than that of the centres there is one region.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * least))

    def nearest(batches):
        for batch in batches:
            found = []
            for vector in batch["embedding"]:
                if len(centres) < 2 or len(vector) != centres.shape[1]:
                    found.append([0])
                    continue
                x = np.asarray(vector, float)
                x = x / np.abs(x).max()
                scores = centres @ (x / np.linalg.norm(x))
                own = int(scores.argmax())
                border = reach * np.linalg.norm(centres - centres[own], axis=1) + 1e-9
                found.append([own, *(int(c) for c in np.flatnonzero(scores[own] - scores <= border) if c != own)])
            yield batch.assign(regions=found)

    return vectors.mapInPandas(nearest, f"{vectors._jdf.schema().toDDL()}, regions array<int>")


def search_block(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Link counts and groups within one block of a region.

    Rows are vectors to be found (``indexed``), to look for others (``asking``) or
    both. A pair is counted for the asking end, and for the other one too if that
    does not ask about this vector in a region of its own.
    """
    x = np.stack(rows["embedding"].map(np.asarray)).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = rows["vec_id"].to_numpy()
    asking, indexed = rows["asking"].to_numpy(), rows["indexed"].to_numpy()
    if (asking == indexed).all() or (indexed.all() and asking.any()):
        i, j = neighbours_in_range(x, least)
        keep = asking[i]
        i, j = i[keep], j[keep]
    else:  # two different blocks of one region: all vectors of one against all of the other
        a, b = np.flatnonzero(asking), np.flatnonzero(indexed)
        parts = []
        for start in range(0, len(a), BLOCK):
            row, other = np.nonzero(x[a[start : start + BLOCK]] @ x[b].T >= least - 1e-9)
            parts.append((a[start + row], b[other]))
        i, j = confirmed(x, *(np.concatenate(p) for p in zip(*parts)), least)
    counts = np.bincount(i, minlength=len(x))
    regions = rows["regions"].to_numpy()
    own = np.array([r[0] for r in regions])
    for a, b in zip(i[own[i] != own[j]], j[own[i] != own[j]]):
        if own[b] not in regions[a]:
            counts[b] += 1
    group = np.arange(len(x))
    while True:  # every vector takes the lowest group among its neighbours until none changes
        new = group.copy()
        np.minimum.at(new, i, group[j])
        np.minimum.at(new, j, group[i])
        new = new[new]
        if (new == group).all():
            break
        group = new
    linked = (counts > 0) | (group != np.arange(len(x)))
    return pd.DataFrame({"vec_id": ids[linked], "links": counts[linked], "head": ids[group[linked]]})


def similar_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links and components of each row of ``vectors`` (vec_id, embedding, label).

    Returns vec_id, n_links, component_id (the smallest vec_id reachable) and kept.
    Only vectors of one label and one length are compared. NULL labels, ids or
    vectors, zero vectors and vectors with a NULL, NaN or infinite component are
    linked with nothing. Of rows that repeat an id the links add up, as for one vector.
    """
    table = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = table.where("vec_id is not null and label is not null").where(finite & F.exists("embedding", lambda v: v != 0))
    usable = staged(usable.withColumn("length", F.size("embedding")), "vectors")
    largest = usable.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 0
    count = min(MAX_CENTRES, -(-largest // REGION))
    centres = fit_centres(usable, count) if count > 1 else np.zeros((0, 0))
    placed = place_vectors(usable, centres, least).withColumn("region", F.explode("regions"))
    placed = staged(placed, "regions")

    keys = ["label", "length", "region"]
    blocks = placed.groupBy(*keys).agg(F.ceil(F.count("*") / REGION).cast("int").alias("blocks"))
    split = placed.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # In its own region a vector asks every block, and it can be found by those asking in every block.
    asks = F.transform(every, lambda b: F.struct(b.alias("home"), F.col("block").alias("guest"), (b == F.col("block")).alias("indexed"), F.lit(True).alias("asking")))
    found = F.transform(every, lambda b: F.struct(F.col("block").alias("home"), b.alias("guest"), F.lit(True).alias("indexed"), F.lit(False).alias("asking")))
    own = F.col("region") == F.col("regions")[0]
    roles = F.when(own, F.concat(asks, F.filter(found, lambda r: r["guest"] != F.col("block")))).otherwise(found)
    split = split.select(*keys, "vec_id", "embedding", "regions", F.inline(roles))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return search_block(rows, least)

    id_type = table.schema["vec_id"].dataType.simpleString()
    results = split.groupBy(*keys, "home", "guest").applyInPandas(search, f"vec_id {id_type}, links long, head {id_type}")
    results = staged(results, "vector-links")
    links = results.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(results.where("vec_id != head"), "vec_id", "head").withColumnRenamed("id", "vec_id")
    out = table.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
