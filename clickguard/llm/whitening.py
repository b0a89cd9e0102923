"""Whitening vectors along their strongest principal components.

The components are found by subspace iteration without ever forming the
covariance matrix: a pass over the vectors multiplies a small block of
directions by it.  A Chebyshev polynomial of the covariance, applied by its
recurrence with one pass per degree, damps the unwanted part of the spectrum.
Then QR makes the block orthonormal and a Rayleigh-Ritz step turns it towards
the eigenvectors, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.session import ship_package

#: Directions that are iterated besides the wanted ones; they speed up convergence.
SPARE_DIRECTIONS = 28

#: Highest degree of the filter between two Rayleigh-Ritz steps, and how far it may lift one direction
#: over the damped ones: beyond that, rounding errors in the lifted direction would hide the others.
FILTER_DEGREE, FILTER_LIFT = 12, 1e10

#: Residual, relative to the largest eigenvalue, up to which a component counts as certified.
TOLERANCE = 1e-13

#: Filters after which the search gives up.
MOST_FILTERS = 200

#: Vector components that one task multiplies in a pass, 32 MB; a pass takes so little time per vector that smaller
#: tasks would mostly wait to be started.
NUMBERS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class Components:
    """Count and sums of the fitted vectors, and their strongest components, strongest first."""

    n: int
    sums: list[int]
    directions: np.ndarray       # one column per component
    eigenvalues: np.ndarray
    trace: float
    filters: int


class Covariance:
    """Products with the covariance matrix of a table of distinct vectors ``x``."""

    def __init__(self, rows: DataFrame, n: int, sums: list[int]):
        self.n, self.size = n, len(sums)
        # The table may come in far more partitions than its size calls for, and every pass would go through them all.
        self.cores = rows.sparkSession.sparkContext.defaultParallelism
        self.rows = rows.coalesce(max(self.cores, -(-n * self.size // NUMBERS_PER_TASK)))
        # Whole part and rest of the mean, so that centring loses no digits.
        self.mean = np.array([s // n for s in sums], np.float64), np.array([s % n for s in sums], np.float64) / n

    def _pass(self, block: np.ndarray, gram: bool) -> np.ndarray:
        """Sum of c (c' block) over the centred vectors c, or of (c' block)' (c' block), in one pass."""
        handle = self.rows.sparkSession.sparkContext.broadcast((self.mean, block))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (whole, rest), q = handle.value
            total = 0
            for batch in batches:
                if batch.num_rows:
                    c = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1) - whole - rest
                    projected = c @ q
                    total = total + (projected if gram else c).T @ projected
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                                 names=["at", "value"])

        # As many numbers as the block has, however many tasks there are.
        parts = self.rows.mapInArrow(multiply, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
        found = parts.coalesce(self.cores).toArrow()
        out = np.zeros(len(found))
        out[found["at"].to_numpy()] = found["value"].to_numpy()
        handle.unpersist()
        return out.reshape(-1, block.shape[1]) / self.n

    def times(self, block: np.ndarray) -> np.ndarray:
        return self._pass(block, gram=False)

    def of_projection(self, block: np.ndarray) -> np.ndarray:
        """Covariance matrix of the vectors' projections on a block of directions."""
        return self._pass(block, gram=True)


def strongest(times, size: int, wanted: int, trace: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
    """Largest eigenvalues and eigenvectors of the symmetric matrix that ``times`` multiplies by.

    Eigenvalues must not be negative.  Returns (eigenvalues, eigenvectors, filters applied).
    """
    width = min(size, wanted + SPARE_DIRECTIONS)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    for filters in range(MOST_FILTERS):
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)
        certified = residual <= TOLERANCE * max(values[0], np.finfo(float).tiny)
        if width == size or certified[:wanted].all():
            return values[:wanted], block[:, :wanted], filters
        # Leading components that are certified stay; the filter lifts the others.
        k = int(certified.argmin())
        # It damps what lies between 0 and the weakest direction of the block.
        half = max(values[-1], 1e-12 * trace) / 2
        top = values[k] / half - 1
        degree = int(np.clip(np.arccosh(FILTER_LIFT) / np.arccosh(max(top, 1 + 1e-9)), 1, FILTER_DEGREE))
        first = scale = 1 / top
        done = block[:, :k]
        before, now = block[:, k:], (image[:, k:] - half * block[:, k:]) * (scale / half)
        for _ in range(degree - 1):
            now -= done @ (done.T @ now)  # rounding errors towards a stronger component would grow fastest
            following = 1 / (2 / first - scale)
            after = 2 * following / half * (times(now) - half * now) - scale * following * before
            before, now, scale = now, after, following
        now -= done @ (done.T @ now)
        block = np.linalg.qr(np.hstack([done, now / np.linalg.norm(now, axis=0)]))[0]
    raise ArithmeticError(f"components are not certified after {MOST_FILTERS} filters")


def fit_components(vectors: DataFrame, components: int) -> Components | None:
    """Components of the distinct vectors ``x`` (arrays of whole numbers of one length); None without vectors."""
    ship_package(vectors.sparkSession)
    distinct = vectors.select("x").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = sorted(distinct.select(F.posexplode("x").alias("k", "x")).groupBy("k").agg(
            F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).collect())
        if not sums:
            return None
        n, totals = sums[0].n, [int(r.s) for r in sums]
        covariance = Covariance(distinct, n, totals)
        whole, rest = covariance.mean
        centred = F.transform("x", lambda x, k: x - F.get(F.lit(whole.tolist()), k) - F.get(F.lit(rest.tolist()), k))
        trace = distinct.select(F.aggregate(centred, F.lit(0.0), lambda a, c: a + c * c).alias("t")).agg(
            F.sum("t")).first()[0] / n
        values, directions, filters = strongest(covariance.times, len(totals), min(components, len(totals)), trace)
        real = values > 1e-12 * max(trace, np.finfo(float).tiny)  # a direction without variance has no component
        return Components(n, totals, directions[:, real], values[real], trace, filters)
    finally:
        distinct.unpersist()


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Whitened components of every vector, one row for each.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers; rows with a
    null ``x`` are left out.  Equal vectors count once in the fit.  Returns
    (vec_id, component, n, deviation, whitened, explained, identity_error):
    the number of distinct vectors; the squared distance from their mean, times
    n squared, null where it exceeds 64 bits; the projection on the component
    in units of its standard deviation; the component's share of the variance;
    and how far the covariance of all projections is from the identity matrix.
    Directions in which the vectors don't differ have no rows, so that fewer
    components may come out, and none for a single vector or an empty table.
    """
    rows = vectors.select("vec_id", "x").where("x is not null")
    fit = fit_components(rows, components)
    if fit is None or not len(fit.eigenvalues):
        return rows.limit(0).selectExpr(
            "vec_id", "0 as component", "0L as n", "0L as deviation", "0D as whitened", "0D as explained",
            "0D as identity_error")
    scaled = fit.directions / np.sqrt(fit.eigenvalues)
    covariance = Covariance(rows.select("x").distinct(), fit.n, fit.sums)
    error = float(np.abs(covariance.of_projection(scaled) - np.eye(scaled.shape[1])).max())
    whole, rest = covariance.mean
    handle = rows.sparkSession.sparkContext.broadcast((whole, rest, scaled))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, rest, q = handle.value
        for batch in batches:
            if batch.num_rows:
                c = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1) - whole - rest
                flat = pa.array((c @ q).ravel())
                offsets = pa.array(np.arange(batch.num_rows + 1) * q.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, flat)],
                                                 names=["vec_id", "x", "projected"])

    projected = rows.mapInArrow(project, "vec_id bigint, x array<bigint>, projected array<double>")
    sums = F.array(*[F.lit(s).cast("decimal(38,0)") for s in fit.sums])
    apart = F.transform("x", lambda x, k: (x * F.lit(fit.n).cast("decimal(19,0)") - F.get(sums, k)).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(v / fit.trace)) for v in fit.eigenvalues])
    return projected.select("vec_id", deviation.try_cast("bigint").alias("deviation"),
                            F.posexplode("projected").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, "k").alias("explained"), F.lit(error).alias("identity_error"))
