"""Whitening of embeddings: the leading principal components, each scaled to unit variance.

The components come from a subspace iteration. Each pass over the vectors adds up
the product of their covariance with a narrow matrix. A Chebyshev polynomial of
such products damps everything but the leading directions, then an orthonormal
basis and a small eigenproblem sort them out, until their residuals vanish.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanlens.llm.common import read_table, staged

STEPS, SHIFT = 1024, 100_000  # whole steps per unit of an entry, and the number of the step that starts at 0
COMPONENTS = 8
SPARE = 8  # further directions that are followed, so that the last component converges as well
DEGREE = 8  # products per polynomial
RESIDUAL = 1e-12  # allowed, as a share of the largest variance
ROUNDS = 200


@dataclass(frozen=True)
class Whitening:
    """Principal components of n vectors: their directions are columns of unit length, by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def stepped(vector: Column) -> Column:
    """Entries as whole numbers of steps, which add up exactly; NULL for a vector with a missing or non-finite entry."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * STEPS) + SHIFT))


def matrix_of(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part(rows)`` over all rows of the column ``x``; tasks and then Spark add up flat arrays of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix_of(batch, "x")).ravel() for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    parts = vectors.select("x").mapInArrow(run, f"at int, value {kind}")
    return np.array([row["total"] for row in parts.groupBy("at").agg(F.sum("value").alias("total")).orderBy("at").collect()])


def leading(product: Callable[[np.ndarray], np.ndarray], width: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their eigenvectors of a covariance that is known by its products only."""
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, most + SPARE))))[0]
    for _ in range(ROUNDS):
        image = product(basis)
        values, turn = np.linalg.eigh(basis.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = np.linalg.norm(image - basis * values, axis=0)[:most]
        if residuals.max() <= RESIDUAL * values[0]:
            return values[:most], basis[:, :most]
        # The polynomial stays small between 0 and the last value and grows fast above it; it is 1 at the largest.
        half = values[-1] / 2
        ratio = first = half / (values[0] - half)
        before, now = basis, (image - half * basis) * (first / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - ratio)
            before, now = now, (product(now) - half * now) * (2 * following / half) - ratio * following * before
            ratio = following
        basis = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise ArithmeticError("the leading components did not converge")


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Principal components of the column ``x``: arrays of whole numbers, all of one length and without NULLs.

    Components without variance are left out. None for an empty table.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n or not width:
        return None
    sums = summed(vectors, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    total = float(summed(vectors, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / n

    def product(basis: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ basis)

        return summed(vectors, part).reshape(basis.shape) / n

    if total == 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), total)
    values, directions = leading(product, width, min(width, most))
    real = values > RESIDUAL * width * values[0]
    model = Whitening(n, sums, directions[:, real], values[real], total)
    covariance = summed(vectors, lambda x: model.apply(x).T @ model.apply(x)).reshape(real.sum(), -1) / n
    return Whitening(*list(vars(model).values())[:-1], float(np.abs(covariance - np.eye(real.sum())).max()))


def deviations(model: Whitening, x: np.ndarray) -> list[Decimal]:
    """Sum over the dimensions of (n * x - sum)^2 for each row, exactly."""
    largest = int(np.abs(x).max(initial=0)) * model.n + int(np.abs(model.sums).max())
    exact = np.int64 if largest**2 * x.shape[1] < 2**63 else object
    return [Decimal(d) for d in ((model.n * x.astype(exact) - model.sums.astype(exact)) ** 2).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Replace the column ``x`` by ``deviation``, a squared distance from the mean in exact units, and ``whitened``, one entry per component."""
    passed = [f for f in vectors.schema.fields if f.name not in ("x", "deviation", "whitened")]
    added = [T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    schema = T.StructType(passed + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch, "x")
                found = [pa.array(deviations(model, x), pa.decimal128(38, 0)), pa.array(list(model.apply(x)), out.field("whitened").type)]
                yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in passed], *found], schema=out)

    return vectors.mapInArrow(run, schema)


def whiten_embeddings(rows: DataFrame, vector: str = "embedding", most: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Whitened vectors of a table in whole steps, and the model.

    Rows whose vector is NULL, holds a NULL or non-finite entry, or isn't as long as
    most vectors are left out; repeated rows count as often as they stand there. An
    empty table gives no rows and no model.
    """
    known = rows.drop("x", "deviation", "whitened") if vector not in ("x", "deviation", "whitened") else rows
    known = known.withColumn("x", stepped(F.col(vector))).drop(*({vector} - {"x"})).where("size(x) > 0")
    known = staged(known, "vectors")
    width = known.agg(F.mode(F.size("x"), True)).first()[0]
    known = known.where(F.size("x") == F.lit(width))
    model = fit_whitening(known, most)
    if model is None:
        none = [F.lit(None).cast("decimal(38,0)").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened")]
        return known.select(*[c for c in known.columns if c != "x"], *none), None
    return whiten(known, model), model


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened value on each component, with what the component explains."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found, model = whiten_embeddings(rows)
    n, explained, error = (model.n, model.variances / model.total_variance, model.identity_error) if model and model.total_variance else (0, [], 0.0)
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
