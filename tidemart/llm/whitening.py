"""Whitening of vectors: uncorrelated components of unit variance, largest variance first.

Spark sums the covariance over all vectors; only that matrix (dimension by dimension)
reaches the driver.  Its eigenvectors are first found in single precision and then
refined in double precision by matrix multiplications (Ogita and Aishima), which doubles
the number of right digits each time.  Eigenvalues too close to tell apart that way are
solved again among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import stored

COMPONENTS = 8
REFINEMENTS = 12


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, near: float) -> np.ndarray:
    """Turn the vectors of each run of eigenvalues less than ``near`` apart into eigenvectors within their span."""
    order = np.argsort(values)
    vectors, values = vectors[:, order], values[order]
    for run in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > near) + 1):
        if len(run) > 1:
            span = np.linalg.qr(vectors[:, run])[0]
            # The shift leaves only what tells the eigenvalues apart.
            inner = span.T @ (matrix @ span - values[run].mean() * span)
            vectors[:, run] = span @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return vectors


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    last = np.inf
    for _ in range(REFINEMENTS):
        lack = np.eye(len(scaled)) - vectors.T @ vectors
        inner = vectors.T @ scaled @ vectors
        values = np.diag(inner) / (1 - np.diag(lack))
        near = 2 * (np.linalg.norm(inner - np.diag(values), 2) + np.linalg.norm(lack, 2) * np.abs(values).max())
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > near
        step = np.where(apart, (inner + values[None, :] * lack) / np.where(apart, gap, 1.0), lack / 2)
        vectors = vectors + vectors @ step
        if not apart[~np.eye(len(scaled), dtype=bool)].all():
            vectors = _solve_clusters(scaled, vectors, values, near)
        change = np.abs(step).max()
        if change < 1e-15 or change >= last and change < 1e-12:
            break
        last = change
    # What rounding has left between vectors of near eigenvalues.
    vectors = vectors + vectors @ (np.eye(len(scaled)) - vectors.T @ vectors) / 2
    vectors = vectors / np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors) * size
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def covariance(points: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of the whole-numbered vectors ``x``, each centred before it is multiplied."""
    d = len(sums)
    upper = np.triu_indices(d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            centred = (n * _matrix(batch, d) - sums) / n
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["at", "v"])

    table = points.select("x").mapInArrow(run, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros((d, d))
    at = table["at"].to_numpy()
    out[upper[0][at], upper[1][at]] = table["v"].to_numpy() / n
    return out + np.triu(out, 1).T


def _whitened(points: DataFrame, n: int, sums: np.ndarray, components: int) -> DataFrame:
    """``row``, ``n``, ``deviation`` and ``found`` (component, whitened, explained) for vectors of one length."""
    values, vectors = refined_eigenvectors(covariance(points, n, sums))
    total, d = values.sum(), len(sums)
    components = min(components, d)
    # A variance within rounding of nothing has no unit to divide by.
    flat = values[:components] <= 1e-13 * max(values[0], 0.0)
    scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1.0, values[:components])))
    explained = [float(v / total) if total > 0 else None for v in values[:components]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = n * _matrix(batch, d) - sums
            # Squares that might not fit into 64 bits are summed as unbounded numbers.
            exact = off if np.abs(off).max(initial=0) < (2**62 / d) ** 0.5 else off.astype(object)
            done = (off / n) @ vectors[:, :components] / scale
            white = pa.array(done.ravel(), from_pandas=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array((exact * exact).sum(axis=1), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, done.size + 1, components, dtype=np.int32)), white)],
                ["row", "deviation", "white"])

    kind = points.schema["row"].dataType.simpleString()
    done = points.select("row", "x").mapInArrow(run, f"row {kind}, deviation long, white array<double>")
    return done.select("row", F.lit(n).cast("long").alias("n"), "deviation", "white",
                       F.lit(explained).cast("array<double>").alias("explained"))


def identity_error(white: DataFrame, components: int) -> float | None:
    """Largest absolute entry of the covariance of the ``white`` vectors minus the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = white.agg(*[F.covar_pop(F.get("white", F.lit(i)), F.get("white", F.lit(j))) for i, j in pairs]).first()
    errors = [abs(v - (i == j)) for v, (i, j) in zip(found, pairs) if v is not None]
    return max(errors, default=None)


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "x", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``component`` (from 1), ``whitened`` and what belongs to it.

    ``vector`` holds whole numbers, so that sums are exact however Spark splits them; put
    other vectors on a grid first (:func:`on_grid`).  ``whitened`` is the distance from the mean along the
    component, in standard deviations; ``explained`` is the component's share of all
    variance; ``n`` counts the vectors; ``deviation`` is the exact sum of (n * x - sum of all x)^2; ``identity_error``
    says by how much the covariance of the result misses the identity.  At most ``components``
    are returned, and no more than there are dimensions.

    Vectors that are null, empty or hold nulls are left out.  Vectors of each length are whitened on
    their own.  Along a component without variance ``whitened`` is null.  Rows that repeat an
    id count each.  A ``deviation`` beyond 64 bits is an error.  An empty table stays empty.
    """
    usable = F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda v: v.isNull())
    points = vectors.select(F.col(id).alias("row"), F.col(vector).cast("array<bigint>").alias("x")).where(usable)
    sums = (points.select(F.size("x").alias("d"), F.posexplode("x").alias("at", "v"))
            .groupBy("d", "at").agg(F.count("*").alias("n"), F.sum("v").alias("s")).collect())
    done = None
    for d in sorted({r.d for r in sums}):
        own = sorted((r.at, r.n, r.s) for r in sums if r.d == d)
        white = stored(_whitened(points.where(F.size("x") == d), own[0][1], np.array([s for _, _, s in own]), components))
        error = identity_error(white, min(components, d))
        part = white.select("row", "n", "deviation", F.posexplode(F.arrays_zip("white", "explained")).alias("at", "c"),
                            F.lit(error).cast("double").alias("identity_error"))
        done = part if done is None else done.unionByName(part)
    if done is None:
        kind = vectors.schema[id].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"{id} {kind}, component int, n long, deviation long, "
                                                        "whitened double, explained double, identity_error double")
    return done.select(F.col("row").alias(id), (F.col("at") + 1).alias("component"), "n", "deviation",
                       F.col("c.white").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error")


def on_grid(vectors: DataFrame, id: str, vector: str, steps: int = 1024, offset: int = 100_000) -> DataFrame:
    """``id`` and ``x``: each entry in whole ``steps`` to the unit, plus ``offset``; null where it is not finite."""
    whole = lambda c: F.when(F.abs(c.cast("double")) < float("inf"), F.floor(c.cast("double") * steps) + offset)
    return vectors.select(id, F.transform(vector, whole).alias("x"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return whiten(on_grid(embeddings, "vec_id", "embedding"))
