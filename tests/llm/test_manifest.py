"""Merkle manifests against a plain tree built row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cleanlens.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of a list of digests, and for each the siblings on its way up, as (left, right)."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, wider = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k in range(len(run)):
                for leaf in spans[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest("".join(run)))
            wider.append([leaf for span in spans[start : start + 8] for leaf in span])
        nodes, spans = above, wider
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # small blocks put several levels of blocks above the leaves
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    sizes = {None: 1, "": 9, "Z": 700, "a": 8, "é": 65, "b": 64}
    rows = [(7 * k, f"text {k % 50}" if k % 9 else None, name, k) for name, n in sizes.items() for k in range(n)]
    rows += [(None, "no id", "a", 1), (3, "twice", "a", 1), (3, "twice", "a", 1), (3, "same id", "a", 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, hash int").repartition(5)
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("text"))
    found = manifest.manifest(docs, leaf, "lang", ["doc_id"], ["text", "lang"]).withColumn("again", manifest.folded(F.col("leaf"), F.col("path")))

    want, subroots = [], []
    for name in sorted(sizes, key=lambda x: b"" if x is None else b"=" + x.encode()):
        leaves = sorted(((i is not None, i or 0, leaf_of(i, t)) for i, t, lang, _ in rows if lang == name))
        subroot, paths = climb([x[2] for x in leaves])
        subroots.append(subroot)
        want += [(name, x[2], subroot, path, len(subroots) - 1) for x, path in zip(leaves, paths)]
    root, last = climb(subroots)
    want = sorted(repr((name, leaf, subroot, root, path + last[k])) for name, leaf, subroot, path, k in want)
    rows = found.collect()
    assert want == sorted(repr((r["lang"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]])) for r in rows)
    assert all(r["again"] == root for r in rows)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(1, "One", "en"), (2, "two", "en"), (3, None, None)], "doc_id long, text string, lang string")
    changed = docs.withColumn("other", manifest.leaf_digest(F.col("doc_id"), F.lower("text")))
    proofs = manifest.manifest(changed, manifest.leaf_digest(F.col("doc_id"), F.col("text")), "lang", ["doc_id"], ["other"])
    same = proofs.select("doc_id", (manifest.folded(F.col("other"), F.col("path")) == F.col("root")).alias("same"))
    assert dict(same.collect()) == {1: False, 2: True, 3: True}


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert manifest.manifest(docs, manifest.leaf_digest(F.col("text")), "lang", ["doc_id"]).count() == 0
