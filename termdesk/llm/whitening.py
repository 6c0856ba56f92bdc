"""Whiten embeddings: project them on their leading components, each scaled to variance 1.

Entries are first put on a grid of whole numbers, ``floor(64 * entry) + 1000000``, so that sums are
exact and do not depend on the order of rows. Tasks add up their vectors' sums and centred products;
what reaches the driver is one row for each dimension. The covariance is brought to tridiagonal
form by Householder reflections, its leading eigenvalues are found by bisection on Sturm counts,
and their eigenvectors by inverse iteration, made orthogonal within clusters of close eigenvalues.

Vectors that are null, hold a null, NaN or infinite entry, or are shorter than the longest one are
left out, of the fit too. Repeated rows count repeatedly. Components along which the vectors do not
vary have no unit variance and are left out; so an empty table has none. A squared deviation that
does not fit 64 bits is an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from termdesk.llm import tables

COMPONENTS = 32
GRID, GRID_ZERO = 64, 1_000_000

PROJECTED = StructType().add("deviation", LongType()).add("whitened", ArrayType(DoubleType()))
EPSILON = float(np.finfo(np.float64).eps)


def usable(df: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has only finite entries and is as long as the longest."""
    vector = F.col(column)
    finite = df.where(vector.isNotNull() & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    longest = finite.agg(F.max(F.size(vector))).first()[0]
    return finite.where((F.size(vector) == F.lit(longest)) & (F.size(vector) > 0))


def on_grid(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    width = len(vectors[0]) if len(vectors) else 0
    entries = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), width)
    return np.floor(GRID * entries).astype(np.int64) + GRID_ZERO


def _total(df: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """The sum over all vectors of a matrix that ``part`` makes of some of them.

    Each task adds up its own vectors; tasks' matrices are then added row by row.
    """

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(on_grid(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["row", "sums"])

    def add_tasks(rows: pa.Table) -> pa.Table:
        sums = np.frombuffer(b"".join(rows["sums"].to_pylist()), dtype).reshape(len(rows), -1).sum(0)
        return pa.table({"row": rows["row"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    schema = "row int, sums binary"
    summed = df.select(column).mapInArrow(add_vectors, schema).groupBy("row").applyInArrow(add_tasks, schema)
    rows = sorted(summed.collect())  # one row for each row of the matrix
    return np.frombuffer(b"".join(bytes(r["sums"]) for r in rows), dtype).reshape(len(rows), -1)


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal matrix that turns them back into ``symmetric``."""
    a, turned = symmetric.copy(), np.eye(len(symmetric))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        turned[:, k + 1 :] -= 2 * np.outer(turned[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turned


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number, how many eigenvalues lie below it: the negative terms of its Sturm sequence."""
    least = np.finfo(np.float64).tiny
    term = diagonal[0] - at
    count = (term < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        term = d - at - b * b / np.where(np.abs(term) < least, -least, term)
        count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues, falling, each halved in until no double lies between its bounds."""
    reach = np.abs(np.concatenate([beside, [0]])) + np.abs(np.concatenate([[0], beside]))
    low = np.full(wanted, (diagonal - reach).min() - EPSILON)
    high = np.full(wanted, (diagonal + reach).max() + EPSILON)
    below = len(diagonal) - 1 - np.arange(wanted)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        over = count_below(diagonal, beside, middle) > below
        low, high = np.where(over, low, middle), np.where(over, middle, high)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for every shift and its column, by elimination with row exchanges."""
    n, least = len(diagonal), EPSILON * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), EPSILON)
    main, x = diagonal[:, None] - shifts, right.copy()
    up = np.concatenate([beside, [0]])[:, None] + np.zeros_like(main)
    upper = np.zeros_like(main)
    for i in range(n - 1):
        swap, none = np.abs(beside[i]) > np.abs(main[i]), np.zeros(len(shifts))
        this, after = (main[i], up[i], none, x[i]), (beside[i] + none, main[i + 1], up[i + 1], x[i + 1])
        pivot, second, third, value = (np.where(swap, b, a) for a, b in zip(this, after))
        rest = [np.where(swap, a, b) for a, b in zip(this, after)]
        pivot = np.where(np.abs(pivot) < least, least, pivot)
        factor = rest[0] / pivot
        main[i], up[i], upper[i], x[i] = pivot, second, third, value
        main[i + 1], up[i + 1], x[i + 1] = rest[1] - factor * second, rest[2] - factor * third, rest[3] - factor * value
    main[-1] = np.where(np.abs(main[-1]) < least, least, main[-1])
    x[-1] /= main[-1]
    for i in range(n - 2, -1, -1):
        x[i] = (x[i] - up[i] * x[i + 1] - upper[i] * (x[i + 2] if i + 2 < n else 0)) / main[i]
    return x


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Unit eigenvectors, as columns, of falling eigenvalues, orthogonal also where those are close or equal."""
    found = np.random.default_rng(1).standard_normal((len(diagonal), len(values)))
    apart = -np.diff(values) > 1e-3 * np.abs(values).max(initial=0)
    clusters = np.split(np.arange(len(values)), np.flatnonzero(apart) + 1)
    for _ in range(rounds):
        found = _solve(diagonal, beside, values, found / np.linalg.norm(found, axis=0))
        for cluster in clusters:
            found[:, cluster] = np.linalg.qr(found[:, cluster] / np.linalg.norm(found[:, cluster], axis=0))[0]
    return found


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling and above rounding errors, and their unit eigenvectors as columns."""
    diagonal, beside, turned = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(wanted, len(diagonal)))
    values = values[values > 100 * len(diagonal) * EPSILON * max(values[0], 0)]
    if not len(values):
        return values, np.zeros((len(diagonal), 0))
    return values, turned @ eigenvectors(diagonal, beside, values)


@dataclass
class Whitening:
    """What whitening needs: number and sums of the vectors, and the scaled components as columns."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """n * (x - mean), in whole numbers."""
        return self.n * grid - self.sums

    def project(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) / self.n @ self.scaled

    def apply(self, vector: Column) -> Column:
        """Each vector's squared deviation from the mean, times n squared, and its whitened values."""

        @F.arrow_udf(PROJECTED)
        def projected(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                grid = on_grid(vectors)
                centred = self.centred(grid)
                if (np.square(centred.astype(np.float64)).sum(1) > 2.0**62).any():
                    raise OverflowError("a squared deviation does not fit 64 bits")
                values = self.project(grid)
                bounds = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))
                yield pa.StructArray.from_arrays([pa.array(np.square(centred).sum(1)), lists], ["deviation", "whitened"])

        return projected(vector)


def fit(df: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``df``, which must be usable; nothing without rows."""
    n = df.count()
    if not n:
        return None
    model = Whitening(n, _total(df, column, lambda x: x.sum(0)[None], np.int64)[0], np.zeros((0, 0)), [])

    def products(grid: np.ndarray) -> np.ndarray:
        centred = model.centred(grid) / n
        return centred.T @ centred

    covariance = _total(df, column, products, np.float64) / n
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    model.scaled, model.explained = vectors / np.sqrt(values), (values / max(np.trace(covariance), EPSILON)).tolist()
    if len(values):  # whitened values have mean 0, as their vectors are centred
        whitened = _total(df, column, lambda grid: (p := model.project(grid)).T @ p, np.float64) / n
        model.identity_error = float(np.abs(whitened - np.eye(len(values))).max())
    return model


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each usable embedding and component, with the share of variance the component explains."""
    rows = usable(tables.read(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    model = fit(rows, "embedding")
    projected = model.apply(F.col("embedding")) if model else F.lit(None).cast(PROJECTED)
    explained = F.lit(model.explained if model and model.explained else [0.0])
    return (
        rows.select("vec_id", projected.alias("p"))
        .select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n if model else 0).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(model.identity_error if model else 0.0).alias("identity_error"),
        )
    )
