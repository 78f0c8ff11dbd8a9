"""Whitened embeddings against a full eigendecomposition."""

import math

import numpy as np
from pyspark.sql import functions as F

from cleanlens.llm import whitening


def test_components_equal_those_of_the_full_covariance(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(700, 40)) * np.linspace(1.0, 0.3, 40)
    rows = [(k, [float(c) for c in v], k) for k, v in enumerate(vectors)]
    rows += [(-1, None, 0), (-2, [1.0, None] * 20, 0), (-3, [math.nan] * 40, 0), (-4, [math.inf] + [0.0] * 39, 0), (-5, [1.0] * 39, 0), (-6, [], 0)]
    rows += [rows[0]] * 3
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened long").repartition(5)
    found, model = whitening.whiten_embeddings(table)

    vectors = np.vstack([vectors, vectors[[0] * 3]])
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    want = (x - x.mean(axis=0)) @ directions / np.sqrt(values)
    got = {r["vec_id"]: (int(r["deviation"]), r["whitened"]) for r in found.collect()}
    assert found.count() == 703 and set(got) == set(range(700))
    signs = np.sign([a * b for a, b in zip(got[0][1], want[0])])
    assert np.abs(np.array([got[k][1] for k in range(700)]) * signs - want[:700]).max() < 1e-8
    assert [got[k][0] for k in range(700)] == [int(((703 * v - x.sum(axis=0)) ** 2).sum()) for v in x[:700]]
    assert np.allclose(model.variances, values, rtol=1e-12) and model.identity_error < 1e-9
    assert math.isclose(model.total_variance, x.var(axis=0).sum(), rel_tol=1e-12)


def test_vectors_on_a_line_have_one_component(spark):
    line = spark.range(20).select(F.col("id").alias("vec_id"), F.array(F.col("id"), 2 * F.col("id"), F.lit(1)).alias("embedding"))
    found, model = whitening.whiten_embeddings(line)
    assert len(model.variances) == 1 and {len(r["whitened"]) for r in found.collect()} == {1}
    found, model = whitening.whiten_embeddings(line.where("vec_id = 3"))
    assert [r["whitened"] for r in found.collect()] == [[]] and model.total_variance == 0
    found, model = whitening.whiten_embeddings(line.limit(0))
    assert found.count() == 0 and model is None


def test_deviations_are_exact_beyond_64_bits():
    model = whitening.Whitening(10**12, np.array([3, 5]), np.zeros((2, 0)), np.zeros(0), 1.0)
    assert whitening.deviations(model, np.array([[10**6, 7]])) == [(10**18 - 3) ** 2 + (7 * 10**12 - 5) ** 2]
