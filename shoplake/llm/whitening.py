"""Whiten vectors: project them on the principal components and scale each to variance one.

The components are eigenvectors of the covariance matrix, which is never formed. The
Jacobi-Davidson method asks only for its products with blocks of vectors, and each product is one
pass over the stored rows: centre a row, multiply, add up. The rows stay where they are; what
moves is a number per dimension and vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import stored

COMPONENTS = 32
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# More vectors than wanted keep the last ones from converging slowly.
SPARE_VECTORS = 8
INNER_STEPS = 8
MOST_ROUNDS = 200
Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of apply(x) = right for a symmetric operator, all columns at once."""
    def norm(a: np.ndarray) -> np.ndarray:
        return np.maximum(np.linalg.norm(a, axis=0), 1e-300)

    x = direction = older_direction = before = np.zeros_like(right)
    beta = left = norm(right)
    v = right / beta
    beta, cos, older_cos, sin, older_sin = 0 * beta, 1.0, 1.0, 0.0, 0.0
    for _ in range(steps):
        w = apply(v)
        alpha = (v * w).sum(axis=0)
        w = w - alpha * v - beta * before
        next_beta = norm(w)
        diagonal = cos * alpha - older_cos * sin * beta
        length = np.hypot(diagonal, next_beta)
        new = (v - (sin * alpha + older_cos * cos * beta) * direction - older_sin * beta * older_direction) / length
        older_direction, direction = direction, new
        older_cos, cos, older_sin, sin = cos, diagonal / length, sin, next_beta / length
        x = x + cos * left * direction
        left = -sin * left
        before, v, beta = v, w / next_beta, next_beta
    return x


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors for what the new columns add to an orthonormal basis; nothing new gives none."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):  # once more against rounding
        new = new - basis @ (basis.T @ new)
        u, size, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, size > 1e-10]
    return new


def largest_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    Jacobi-Davidson: Rayleigh-Ritz on a growing subspace gives approximate pairs; pairs whose
    residual is down to rounding error are locked; for the others a few steps of MINRES solve the
    correction equation, projected off the locked and current vectors, and extend the subspace.
    """
    count = min(count, size)
    locked, values = np.empty((size, 0)), np.empty(0)
    basis = orthonormal(np.random.default_rng(0).standard_normal((size, min(size, count + SPARE_VECTORS))), locked)
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        wanted = count - len(values)
        top, vectors = ritz[:wanted], basis[:, :wanted]
        rest = images[:, :wanted] - vectors * top
        rest -= locked @ (locked.T @ rest)
        close = np.linalg.norm(rest, axis=0) <= 4 * size * np.finfo(float).eps * max(ritz[0], *values[:1], 0)
        done = wanted if close.all() else int(close.argmin())
        locked, values = np.hstack([locked, vectors[:, :done]]), np.append(values, top[:done])
        if len(values) == count:
            return values, locked
        basis, images = basis[:, done:], images[:, done:]
        if basis.shape[1] > 3 * (count + SPARE_VECTORS):
            basis, images = basis[:, :count + SPARE_VECTORS], images[:, :count + SPARE_VECTORS]
        known, top, rest = np.hstack([locked, vectors[:, done:]]), top[done:], rest[:, done:]

        def off(a: np.ndarray) -> np.ndarray:
            return a - known @ (known.T @ a)

        new = orthonormal(off(minres(lambda v: off(product(off(v)) - top * off(v)), -off(rest), INNER_STEPS)),
                          np.hstack([locked, basis]))
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
        else:  # the subspace is whole, so what is left is rounding error of old products
            images = product(basis)
    raise ArithmeticError(f"only {len(values)} of {count} components converged")


def on_grid(vectors: DataFrame) -> DataFrame:
    """Store vec_id and each usable vector as whole numbers x = floor(64 * entry) + 1000000.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those
    whose length isn't the commonest one (of equally common lengths, the greatest).
    """
    entries = F.col("embedding")
    finite = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").filter((F.size(entries) > 0) & finite)
    lengths = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    usable = usable.filter(F.size(entries) == (lengths[0]["size"] if lengths else 0))
    return stored(usable.select("vec_id", F.transform(
        entries, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + OFFSET).alias("x")), "vectors")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(grid: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: type = float) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows; Spark adds up a number per cell of the result."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    rows = grid.select("x").mapInArrow(add, f"cell long, value {'long' if kind is int else 'double'}")
    result = np.zeros(int(np.prod(shape)), kind)
    for cell, value in rows.groupBy("cell").agg(F.sum("value")).collect():
        result[cell] = value
    return result.reshape(shape)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten all usable vectors (vec_id, embedding) on their up to ``components`` principal components.

    Returns a row per vector and component, numbered from 1 by falling variance:

    * n: number of vectors
    * deviation decimal(38,0): squared distance of n * x from the sum of all x, exact
    * whitened: the centred vector's place along the component, in standard deviations
    * explained: the component's share of all variance
    * identity_error: how far the covariance of all whitened columns is from the identity, at most

    Directions without variance have no component, so equal vectors, or a single one, give no
    rows. Repeated rows count each. ``on_grid`` says which vectors take part.
    """
    grid = on_grid(vectors)
    n, first = grid.count(), grid.head(1)
    size = len(first[0].x) if first else 0
    sums = summed(grid, lambda x: x.sum(axis=0), (size,), int)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # exact up to the division

    def covariance_times(v: np.ndarray) -> np.ndarray:
        return summed(grid, lambda x: (c := centred(x)).T @ (c @ v), v.shape) / n

    variance = float(summed(grid, lambda x: np.array([(centred(x) ** 2).sum()]), (1,))[0]) / max(n, 1)
    schema = "vec_id long, component int, high long, cross long, low long, whitened double, explained double"
    if not variance:
        values, axes = np.empty(0), np.empty((size, 0))
    else:
        values, axes = largest_eigenpairs(covariance_times, size, components)
        real = values > size * np.finfo(float).eps * values[0]
        values, axes = values[real], axes[:, real]
    scaled, k = axes / np.sqrt(values), len(values)
    spread = summed(grid, lambda x: (w := centred(x) @ scaled).T @ w, (k, k)) / n if k else np.empty((0, 0))
    error = float(np.abs(spread - np.eye(k)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows if k else 0
            if rows:
                x = matrix(batch.column(1))
                # Squares of large differences pass 64 bits, so they are summed in two halves.
                high, low = np.divmod(n * x - sums, 1 << 24)
                squares = [(a * b).sum(axis=1) for a, b in ((high, high), (high, low), (low, low))]
                columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), rows), *(np.repeat(s, k) for s in squares),
                           (centred(x) @ scaled).ravel(), np.tile(values / variance, rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))), *map(pa.array, columns)],
                    ["vec_id", "component", "high", "cross", "low", "whitened", "explained"])

    whole = "cast(high as decimal(20,0)) * 281474976710656 + cast(cross as decimal(20,0)) * 33554432 + low"
    return grid.mapInArrow(project, schema).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), F.expr(whole).cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings; a deviation too large for 64 bits is null."""
    rows = whiten(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
