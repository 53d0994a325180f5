"""Whitening of embeddings: uncorrelated components of equal variance along the directions that vary most.

The directions are the leading eigenvectors of the covariance, found by the block Jacobi-Davidson method. The covariance is
never built. Everything is done with products of the centred vectors and a narrow block, each one pass over the
distinct vectors in Spark; only such blocks, one row per dimension, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources import read_table

#: Entries are kept in steps of 1 / ``STEPS`` and shifted by ``SHIFT``, which makes all sums exact.
STEPS, SHIFT = 64, 1_000_000
LARGEST = 2.0 ** 30
COMPONENTS = 16
#: Steps of the inner solver per correction.
INNER_STEPS = 4

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of a symmetric, perhaps indefinite, system for every column of ``right`` at once."""
    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    beta = np.linalg.norm(right, axis=0)
    v, v_before, answer = over(right, beta), np.zeros_like(right), np.zeros_like(right)
    w, w_before = np.zeros_like(right), np.zeros_like(right)
    cos, cos_before, sin, sin_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    left, beta = beta, np.zeros_like(beta)
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(0)
        image -= alpha * v + beta * v_before
        beta_next = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        above, twice_above = sin * alpha + cos_before * cos * beta, sin_before * beta
        length = np.hypot(diagonal, beta_next)
        w, w_before = over(v - twice_above * w_before - above * w, length), w
        cos_before, sin_before = cos, sin
        cos, sin = over(diagonal, length), over(beta_next, length)
        answer += cos * left * w
        left = -sin * left
        v, v_before, beta = over(image, beta_next), v, beta_next
    return answer


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """A basis of what ``block`` adds to the orthonormal ``against``."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # once more removes what rounding left over
        block = block - against @ (against.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10]
    return block


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues (falling) and unit eigenvectors of a symmetric positive matrix.

    ``product`` multiplies the matrix with a block of columns. A pair is locked once its residual is down to rounding
    error; later directions are kept orthogonal to it.
    """
    wanted = min(wanted, dims)
    values, locked = np.zeros(0), np.zeros((dims, 0))
    basis = _orthonormal(np.random.default_rng(0).standard_normal((dims, wanted)), locked)
    image = product(basis)
    while True:
        projected = basis.T @ image
        ritz, turn = np.linalg.eigh((projected + projected.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = image - basis * ritz
        residual -= locked @ (locked.T @ residual)
        limit = 8 * np.finfo(float).eps * np.sqrt(dims) * max(np.max(values, initial=0), ritz[0])
        exhausted = locked.shape[1] + basis.shape[1] == dims  # the basis spans everything that is left
        exact = (np.linalg.norm(residual, axis=0) <= limit) | exhausted
        done = min(int(np.argmin(np.append(exact, False))), wanted - len(values))
        values, locked = np.append(values, ritz[:done]), np.hstack([locked, basis[:, :done]])
        basis, image, ritz, residual = basis[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        missing = wanted - len(values)
        if not missing:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        around = np.hstack([locked, basis[:, :missing]])

        def shifted(block: np.ndarray) -> np.ndarray:
            block = block - around @ (around.T @ block)
            moved = product(block) - block * ritz[:missing]
            return moved - around @ (around.T @ moved)

        correction = _minres(shifted, -residual[:, :missing], INNER_STEPS)
        if basis.shape[1] > 6 * wanted:  # start again from the best directions
            basis, image = basis[:, :2 * wanted], image[:, :2 * wanted]
        fresh = _orthonormal(correction, np.hstack([locked, basis]))
        if not fresh.shape[1]:  # the residuals hold nothing but rounding error; look elsewhere
            fresh = _orthonormal(np.random.default_rng(len(values)).standard_normal((dims, missing)), np.hstack([locked, basis]))
        basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])


def _sum_by_dimension(frames: DataFrame, width: int) -> np.ndarray:
    """Add up the partial blocks of all tasks, as rows of ``dim`` and ``width`` values."""
    total = frames.groupBy("dim").agg(*[F.sum(F.col("part")[i]).alias(f"_{i}") for i in range(width)]).orderBy("dim")
    return np.array([tuple(r)[1:] for r in total.collect()])


def _partial(function: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Apply ``function`` to each batch of vectors and add the blocks that it returns."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                part = function(np.stack(frame["x"].to_numpy()))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"dim": range(len(total)), "part": list(total)})
    return add


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every row of ``embeddings`` (``vec_id``, ``embedding``).

    Rows take no part whose vector is null, holds null, non-finite or absurdly large entries (2^30 and more), or has another
    length than most. Each entry c becomes the whole number x = floor(64 c) + 1000000. The covariance
    is that of the distinct vectors x, each counted once however many rows repeat it.

    Returns per remaining row and ``component`` (from 1, by falling variance): ``n``, the distinct vectors; ``deviation``, the
    row's exact squared distance from the mean times n squared (null if beyond a long); ``whitened``, its value; ``explained``, the component's
    share of all variance; ``identity_error``, how far the covariance of the whitened vectors is from the identity. Directions
    without variance have no component, so equal vectors give an empty result, as does an empty table.
    """
    spark = embeddings.sparkSession
    folder = run_folder(spark, "whitening")
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    embeddings.where(usable & (F.size("embedding") > 0)).select("vec_id", whole.alias("x")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    dims = lengths["dims"]
    rows = rows.where(F.size("x") == dims)
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    n = distinct.count()
    sums = _sum_by_dimension(distinct.mapInPandas(_partial(lambda x: x.sum(0)[:, None]), "dim int, part array<long>"), 1)[:, 0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n  # exact up to the division

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            return centred(x).T @ (centred(x) @ block)
        return _sum_by_dimension(distinct.mapInPandas(_partial(part), "dim int, part array<double>"), block.shape[1]) / n

    variance = _sum_by_dimension(distinct.mapInPandas(
        _partial(lambda x: (centred(x) ** 2).sum(0)[:, None]), "dim int, part array<double>"), 1).sum() / n
    if not variance:
        return spark.createDataFrame([], RESULT)
    values, vectors = leading_eigenpairs(product, dims, components)
    present = values > variance * dims * np.finfo(float).eps
    values, vectors = values[present], vectors[:, present]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"].to_numpy())
                apart = x * n - sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 62
                squares = pd.array((np.where(fits[:, None], apart, 0) ** 2).sum(1), dtype="Int64")
                squares[~fits] = pd.NA
                yield pd.DataFrame({"vec_id": frame["vec_id"], "deviation": squares, "values": list(centred(x) @ scaled)})

    shares = F.array(*[F.lit(float(share)) for share in values / variance])
    return rows.mapInPandas(project, "vec_id long, deviation long, values array<double>") \
        .select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every usable row of ``embeddings``."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
