"""Whitened embedding vectors, from singular values and directions that a bidiagonal qd solver finds."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

STEPS_PER_UNIT = 256
FACTORS_PER_TASK = 16
CLOSE = 1e-6
EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections from both sides turn a square matrix into an upper bidiagonal one.

    Returns its diagonal, what stands above that, and the product of the reflections from the right.
    """
    a, right = matrix.astype(float), np.eye(len(matrix))

    def reflector(vector: np.ndarray) -> np.ndarray:
        unit = vector.copy()
        unit[0] += np.copysign(np.linalg.norm(vector), vector[0])
        size = np.linalg.norm(unit)
        return unit / size if size else unit

    for k in range(len(a) - 1):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        v = reflector(a[k, k + 1:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix by dqds, in falling order.

    Each round makes one step without a shift, whose intermediate values bound the smallest square from below, and
    then one that shifts by this bound.  All sums are of positive numbers, so small values stay accurate.
    """
    q, e = np.square(diagonal), np.square(above)
    q = np.maximum(q, (EPS * EPS) * max(q.max(), e.max(initial=0), np.finfo(float).tiny / EPS ** 3))
    found, blocks = [], [(q.tolist(), e.tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS * EPS * (q[k] + shifted)
                        or e[k] <= EPS * EPS * (q[k + 1] + shifted)), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            q, e, inner = _qd_step(q, e, 0.0)
            bound = (1 - 4 * EPS * len(q)) / sum(1 / d for d in inner)
            while (step := _qd_step(q, e, bound)) and min(step[2]) < 0:
                bound *= 0.9
            q, e = step[:2]
            shifted += bound
        found.append(q[0] + shifted)
    return np.sort(found)[::-1]


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    new_q, new_e, inner, d = [], [], [], q[0] - shift
    for own, following in zip(e, q[1:]):
        inner.append(d)
        new_q.append(d + own or np.finfo(float).tiny)
        ratio = following / new_q[-1]
        new_e.append(own * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*inner, d]


def twisted_direction(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of an upper bidiagonal matrix for one squared singular value.

    Factorises from the top and from the bottom, and joins both where the remainder is smallest.
    """
    size, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    pivot = np.where(diagonal == 0, tiny, diagonal ** 2)
    step = above * diagonal[:-1] / pivot[:-1]
    down, up, top, bottom = np.zeros(size - 1), np.zeros(size - 1), np.full(size, -value), np.zeros(size)
    for k in range(size - 1):
        down[k] = pivot[k] * step[k] / (top[k] + pivot[k] or tiny)
        top[k + 1] = down[k] * step[k] * top[k] - value
    bottom[-1] = pivot[-1] - value
    for k in range(size - 2, -1, -1):
        ratio = pivot[k] / (pivot[k] * step[k] ** 2 + bottom[k + 1] or tiny)
        up[k] = step[k] * ratio
        bottom[k] = bottom[k + 1] * ratio - value
    twist = int(np.abs(top + bottom + value).argmin())
    vector = np.zeros(size)
    vector[twist] = 1
    for k in range(twist - 1, -1, -1):
        vector[k] = -down[k] * vector[k + 1]
    for k in range(twist, size - 1):
        vector[k + 1] = -up[k] * vector[k]
    return vector / np.linalg.norm(vector)


def _shared_directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Directions of values too close for one vector each: their common subspace, turned to the axes inside it."""
    full = np.diag(diagonal) + np.diag(above, 1)
    shifted = full.T @ full - values.mean() * (1 + CLOSE / 9) * np.eye(len(full))
    basis = np.random.default_rng(3).normal(size=(len(full), len(values)))
    for _ in range(40):
        basis = np.linalg.qr(np.linalg.solve(shifted, basis))[0]
    return basis @ np.linalg.svd(full @ basis)[2].T


def principal_directions(factor: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix and their right singular vectors, as columns.

    Values that are zero next to the largest one have no direction of their own and are left out.
    """
    diagonal, above, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, above)
    rank = int((values > (len(values) * EPS) ** 2 * values[0]).sum()) if np.any(factor) else 0
    starts = [0, *(np.flatnonzero(values[:-1] - values[1:] > CLOSE * values[:-1]) + 1).tolist(), len(values)]
    directions = []
    for start, end in zip(starts, starts[1:]):
        if start >= min(rank, wanted):
            break
        own = values[start:end]
        directions.append(twisted_direction(diagonal, above, own[0])[:, None] if len(own) == 1 else
                          _shared_directions(diagonal, above, own))
    found = min(rank, wanted)
    return values[:found], right @ np.hstack([*directions, np.zeros((len(right), 0))])[:, :found]


class Whitening:
    """The fitted transformation: sums of all distinct vectors per dimension, variances and directions."""

    def __init__(self, n: int, sums: list[int], factor: np.ndarray, components: int):
        self.n, self.sums = n, sums
        self.whole = np.array([s // n for s in sums], object)
        self.part = np.array([s % n / n for s in sums])
        values, self.directions = principal_directions(factor, components)
        self.variances = values / n
        self.explained = values / np.square(factor).sum() if len(values) else values
        self.identity_error = None

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their exact mean; whole numbers are subtracted first, so that large ones keep their digits."""
        return (vectors - self.whole.astype(vectors.dtype)).astype(float) - self.part

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The exact sum over dimensions of (n * x - sum)**2 for each vector."""
        largest = max(map(abs, [*self.sums, int(np.abs(vectors).max(initial=0))]))
        kind = np.int64 if largest * int(np.abs(vectors).max(initial=0)) * len(self.sums) < 1 << 62 else object
        own, sums = vectors.astype(kind), np.array(self.sums, kind)
        squares, products = (own * own).sum(axis=1).tolist(), (own * sums).sum(axis=1).tolist()
        fixed = sum(s * s for s in self.sums)
        return [self.n * (self.n * a - 2 * b) + fixed for a, b in zip(squares, products)]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            own = _vectors(batch.column(0))
            exact = own if int(np.abs(own).max()) * len(own) < 1 << 62 else own.astype(object)
            yield pa.RecordBatch.from_pydict({"place": np.arange(own.shape[1], dtype=np.int32),
                                              "total": pa.array(map(Decimal, exact.sum(axis=0).tolist()), pa.decimal128(38, 0)),
                                              "n": np.full(own.shape[1], len(own))})


def _factor_batches(centred: Callable[[np.ndarray], np.ndarray]):
    """One triangular factor per partition: each batch is reduced together with the factor of those before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = None
        for batch in batches:
            if batch.num_rows:
                own = centred(_vectors(batch.column(0)))
                factor = np.linalg.qr(own if factor is None else np.vstack([factor, own]), mode="r")
        if factor is not None:
            yield pa.RecordBatch.from_pydict({"factor": pa.array([factor.ravel()], pa.list_(pa.float64()))})
    return run


def _join_factors(width: int):
    def run(table: pa.Table) -> pa.Table:
        stacked = np.array(table.column("factor").to_pylist(), object)
        joined = np.linalg.qr(np.concatenate([np.array(f, float).reshape(-1, width) for f in stacked]), mode="r")
        return pa.table({"factor": pa.array([joined.ravel()], pa.list_(pa.float64()))})
    return run


def triangular_factor(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The square triangular factor of all centred rows, whose Gram matrix is theirs.

    Partitions reduce their rows to one factor each, and few factors at a time are joined until one is left.
    """
    factors = materialize(vectors.mapInArrow(_factor_batches(centred), "factor array<double>"), "row-factors")
    while (count := factors.count()) > 1:
        numbered = factors.withColumn("part", F.pmod(F.xxhash64("factor"), F.lit(-(-count // FACTORS_PER_TASK))))
        factors = materialize(numbered.groupBy("part").applyInArrow(_join_factors(width), "factor array<double>"), "joined-factors")
    last = np.array(factors.first().factor).reshape(-1, width)
    return np.vstack([last, np.zeros((width - len(last), width))])


def _moment_batches(whiten: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.hstack([whiten(_vectors(batch.column(0))), np.ones((batch.num_rows, 1))])
            yield pa.RecordBatch.from_pydict({"place": np.arange(own.shape[1] ** 2), "total": (own.T @ own).ravel()})
    return run


def _identity_error(vectors: DataFrame, whiten: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    size = len(whiten.variances)
    sums = vectors.mapInArrow(_moment_batches(whiten), "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total"))
    moments = np.array([r.total for r in sorted(sums.collect())]).reshape(size + 1, size + 1) / whiten.n
    covariance = moments[:size, :size] - np.outer(moments[size, :size], moments[size, :size])
    return float(np.abs(covariance - np.eye(size)).max())


def _whiten_batches(whiten: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(whiten.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, rows = _vectors(batch.column(1)), pa.array(np.repeat(np.arange(batch.num_rows), size))
            exact = [Decimal(d) if d < 10 ** 38 else None for d in whiten.deviations(vectors)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(exact, pa.decimal128(38, 0)).take(rows), pa.array(whiten(vectors).ravel())],
                ["id", "component", "deviation", "whitened"])
    return run


def in_steps(vector: Column | str, steps: int = STEPS_PER_UNIT) -> Column:
    """Vectors as whole numbers of steps, rounded down; NULL where the vector is NULL, empty or holds NULL or
    non-finite components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def whitened_vectors(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on the directions of largest variance, scaled so that each has variance 1.

    Vectors are taken as whole 256ths, and repeated ones count once in the fit.  Returns per row and component: the id,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (exact sum over dimensions of
    (n * x - sum)**2; NULL beyond 38 digits), ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are NULL, empty or hold NULL or non-finite components have no rows, nor have those of another length
    than the most frequent one.  There are no more components than directions with any variance, so a table of equal
    vectors, like an empty one, gives no rows.  Repeated rows and NULL ids keep their rows.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, component int, deviation decimal(38,0), whitened double"
    rows = vectors.select(F.col(id_col).alias("id"), in_steps(vector_col).alias("x")).where("x IS NOT NULL")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths.width if widths else 0
    rows = rows.where(F.size("x") == width)
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    totals = distinct.mapInArrow(_sum_batches, "place int, total decimal(38,0), n bigint").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    whiten = None
    if totals:
        n, sums = totals[0].n, [int(r.total) for r in totals]
        mean = Whitening(n, sums, np.zeros((width, width)), 0)
        whiten = Whitening(n, sums, triangular_factor(distinct, mean.centred, width), components)
    if not whiten or not len(whiten.variances):
        found, whiten = vectors.sparkSession.createDataFrame([], schema), None
    else:
        found = rows.mapInArrow(_whiten_batches(whiten), schema)
    shares = whiten.explained.tolist() if whiten else [0.0]
    return found.select(
        F.col("id").alias(id_col), "component", F.lit(whiten.n if whiten else 0).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)), F.col("component") - 1).alias("explained"),
        F.lit(_identity_error(distinct, whiten) if whiten else 0.0).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of all embeddings."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
