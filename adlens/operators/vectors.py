"""Dense vectors from sparse term weights: truncated SVD (latent semantic vectors) and
element-wise interactions between two vectors of a row.

Term weights stay in long form ``(doc, term index, weight)``.  The SVD finds the right singular vectors by
filtered subspace iteration.  They stay in a table with one row per term all the time; only matrices as wide as
the number of vectors come to Spark's driver, whatever the size of the vocabulary.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from adlens.sources.sinks import materialize

log = logging.getLogger(__name__)

# Term weights of a block, which one task multiplies.  More than BLOCKS blocks are made only to keep each below
# LARGE_BLOCK, since a term is sent to every block that holds it.
BLOCK_ENTRIES = 20_000
BLOCKS = 24
LARGE_BLOCK = 1_000_000
# Term weights multiplied at a time, few enough for their vectors to stay in a processor's cache.
SLICE_ENTRIES = 10_000
# Rows of a basis that one task sums at a time.
PART_TERMS = 4_000
# Vectors carried along beyond those asked for; they speed up convergence.
SPARE_VECTORS = 10
# Largest growth of the leading direction within a filter, so that the others keep enough digits.
FILTER_GROWTH = 1e6
FILTER_DEGREE = 8


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(matrix.ravel()))


def _block_product(docs: pa.Table, terms: pa.Table) -> pa.Table:
    """A'A x for the documents of one block, from the rows of x that belong to their terms."""
    if not docs.num_rows:
        return pa.table({"idx": pa.array([], pa.int64()), "z": pa.array([], pa.list_(pa.float64()))})
    entries = docs["entries"].combine_chunks()
    sizes = entries.value_lengths().to_numpy(zero_copy_only=False)
    flat = entries.flatten()
    weight = flat.field("weight").to_numpy(zero_copy_only=False)[:, None]
    ids, x = terms["idx"].to_numpy(), _matrix(terms["x"])
    order = np.argsort(ids)
    at = order[np.searchsorted(ids, flat.field("idx").to_numpy(zero_copy_only=False), sorter=order)]
    ends = np.cumsum(sizes)
    image = np.zeros_like(x)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, len(at), SLICE_ENTRIES), side="right"))
    for low, high in zip(cuts, [*cuts[1:], len(sizes)]):
        first = ends[low] - sizes[low]
        own, w = at[first:ends[high - 1]], weight[first:ends[high - 1]]
        projected = np.add.reduceat(x[own] * w, ends[low:high] - sizes[low:high] - first, axis=0)
        by_term = np.argsort(own, kind="stable")
        back = np.repeat(np.arange(high - low), sizes[low:high])[by_term]
        used, starts = np.unique(own[by_term], return_index=True)
        image[used] += np.add.reduceat(projected[back] * w[by_term], starts, axis=0)
    return pa.table({"idx": pa.array(ids, pa.int64()), "z": _lists(image)})


def _with_image(state: pa.Table, parts: pa.Table) -> pa.Table:
    """The rows of ``state`` with the sum of their ``z`` rows as ``image``."""
    ids, z = parts["idx"].to_numpy(), _matrix(parts["z"])
    order = np.argsort(ids, kind="stable")
    found, first = np.unique(ids[order], return_index=True)
    sums = np.add.reduceat(z[order], first, axis=0)
    return state.append_column("image", _lists(sums[np.searchsorted(found, state["idx"].to_numpy())]))


class TermMatrix:
    """A documents x terms matrix, stored by documents in blocks that one task can multiply.

    A product sends every block one row per term that it holds, and sums one row per term and block.  So a term that
    most documents share costs no more than one row a block.
    """

    def __init__(self, long: DataFrame, doc: str, index: str, value: str):
        entry = F.struct(F.col(index).cast("bigint").alias("idx"), F.col(value).cast("double").alias("weight"))
        docs = long.groupBy(doc).agg(F.collect_list(entry).alias("entries"))
        docs = materialize(docs.select(F.xxhash64(doc).alias("spread"), "entries"), "term-matrix")
        entries = docs.agg(F.sum(F.size("entries"))).first()[0] or 0
        blocks = min(1 + entries // BLOCK_ENTRIES, max(BLOCKS, 1 + entries // LARGE_BLOCK))
        self.docs = docs.select(F.pmod("spread", F.lit(blocks)).alias("block"), "entries")
        self.needs = materialize(self.docs.select("block", F.explode("entries.idx").alias("idx")).distinct(), "block-terms")
        self.part = F.pmod("idx", F.lit(1 + self.needs.count() // PART_TERMS))

    def times(self, state: DataFrame) -> DataFrame:
        """The rows of ``state`` with A'A times ``x`` as ``image``."""
        sent = self.needs.join(state.select("idx", "x"), "idx")
        parts = self.docs.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(_block_product, "idx bigint, z array<double>")
        schema = StructType([*state.schema.fields, StructField("image", ArrayType(DoubleType()))])
        return state.groupBy(self.part).cogroup(parts.groupBy(self.part)).applyInArrow(_with_image, schema)


def _summed(table: DataFrame, width: int, products: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``products(x, image)``, a matrix ``width`` columns wide."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(products(_matrix(b["x"]), _matrix(b["image"])) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"at": pa.array(np.arange(total.size)), "s": pa.array(total.ravel())})

    parts = table.select("x", "image").mapInArrow(partial, "at bigint, s double")
    rows = parts.groupBy("at").agg(F.sum("s").alias("s")).toPandas().sort_values("at")
    return rows["s"].to_numpy().reshape(-1, width)


def _rotated(table: DataFrame, turn: np.ndarray) -> DataFrame:
    """``x`` and ``image`` of every row times a small matrix."""
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.record_batch({"idx": b["idx"], "x": _lists(_matrix(b["x"]) @ turn), "image": _lists(_matrix(b["image"]) @ turn)})

    return table.select("idx", "x", "image").mapInArrow(rotate, "idx bigint, x array<double>, image array<double>")


def _best_turn(gram: np.ndarray, cross: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matrix that makes x orthonormal and A'A diagonal on it, and that diagonal, largest first."""
    scale = 1 / np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), np.inf))
    size, axes = np.linalg.eigh(gram * scale[:, None] * scale)
    whole = size > 1e-13 * len(size) * max(size[-1], 1e-300)
    white = scale[:, None] * axes[:, whole] / np.sqrt(size[whole])
    inner = white.T @ cross @ white
    squares, axes = np.linalg.eigh((inner + inner.T) / 2)
    return white @ axes[:, ::-1], squares[::-1]


def truncated_svd(long: DataFrame, doc: str, index: str, value: str, k: int, tolerance: float = 3e-5,
                  max_rounds: int = 20) -> tuple[list[float], DataFrame]:
    """The top-``k`` singular values and right singular vectors of the (uncentred) document x term matrix.

    ``long`` has one row per document and term.  Returns ``(values, basis)`` with ``basis`` as ``index, v`` rows, one
    array of ``k`` values per term; signs are arbitrary.  A matrix of lower rank has zeros for the missing values and
    vectors, an empty one has no basis rows.  Each round applies a Chebyshev filter that damps all but the leading
    directions; rounds end when every residual is below ``tolerance`` times the largest eigenvalue of A'A.
    """
    matrix, width = TermMatrix(long, doc, index, value), k + SPARE_VECTORS
    draws = F.array(*[F.xxhash64("idx", F.lit(j)) / F.lit(2.0 ** 63) for j in range(width)])
    start = matrix.needs.select("idx").distinct().select("idx", draws.alias("x"))
    state = materialize(matrix.times(start).select("idx", F.col("image").alias("x")), "subspace")
    state = materialize(matrix.times(state), "subspace")
    squares = np.zeros(0)
    for done in range(1, max_rounds + 1):
        sums = _summed(state, width, lambda x, image: np.vstack([x.T @ x, x.T @ image]))
        if not sums.any():
            return [0.0] * k, state.select(F.col("idx").alias(index), F.array(*[F.lit(0.0)] * k).alias("v"))
        turn, squares = _best_turn(sums[:width], sums[width:])
        width = len(squares)
        state = materialize(_rotated(state, turn), "subspace")
        errors = _summed(state, width, lambda x, image, s=squares: ((image - x * s) ** 2).sum(axis=0, keepdims=True))[0]
        error = math.sqrt(max(errors[:k].max(), 0.0)) / squares[0]
        log.info("round %d: %d vectors, largest residual %.1e", done, width, error)
        if error < tolerance or width <= k:
            break
        if done == max_rounds:
            log.warning("singular vectors have a residual of %.1e after %d rounds", error, done)
            break
        state = _filtered(matrix, state, squares, error)
    found = min(k, int((squares > 1e-12 * squares[0]).sum()))
    values = [math.sqrt(s) for s in squares[:found]] + [0.0] * (k - found)
    vector = F.concat(F.slice("x", 1, found), F.array_repeat(F.lit(0.0), k - found))
    return values, state.select(F.col("idx").alias(index), vector.alias("v"))


def _advanced(state: DataFrame, half: float) -> DataFrame:
    """The next Chebyshev polynomial of A'A as ``x``, from the last one, its ``image`` and, if there is one, that before it."""
    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                moved = _matrix(b["image"]) / half - _matrix(b["x"])
                if "before" in b.schema.names:
                    moved = 2 * moved - _matrix(b["before"])
                yield pa.record_batch({"idx": b["idx"], "before": b["x"], "x": _lists(moved)})

    return state.mapInArrow(advance, "idx bigint, before array<double>, x array<double>")


def _filtered(matrix: TermMatrix, state: DataFrame, squares: np.ndarray, error: float) -> DataFrame:
    """The state after a Chebyshev polynomial of A'A that is small on all eigenvalues below the last one carried."""
    half = max(squares[-1], 1e-12 * squares[0]) / 2
    growth = math.acosh(max(squares[0] / half - 1, 1 + 1e-9))
    degree = min(FILTER_DEGREE, max(2, int(math.log(2 * FILTER_GROWTH / min(max(error, 1e-6), 1.0)) / growth)))
    for _ in range(degree):
        state = materialize(matrix.times(_advanced(state, half)), "subspace")
    return state.select("idx", "x", "image")


def project(long: DataFrame, doc: str, index: str, value: str, basis: DataFrame, k: int, out: str = "vec") -> DataFrame:
    """``doc, out``: each document's weights times the basis (sum over its terms of weight x v)."""
    joined = long.join(basis, index)
    sums = [F.sum(F.col(value) * F.col("v")[j]).alias(f"_d{j}") for j in range(k)]
    return joined.groupBy(doc).agg(*sums).select(doc, F.array(*[F.col(f"_d{j}") for j in range(k)]).alias(out))


def interactions(a, b) -> Column:
    """Dot product, cosine (0 when either vector is zero), and the mean and sum of the element-wise
    absolute differences and products of two equal-length vectors."""
    va = F.col(a) if isinstance(a, str) else a
    vb = F.col(b) if isinstance(b, str) else b
    prod = F.zip_with(va, vb, lambda x, y: x * y)
    diff = F.zip_with(va, vb, lambda x, y: F.abs(x - y))
    dot = F.aggregate(prod, F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(va, F.lit(0.0), lambda acc, x: acc + x * x))
    nb = F.sqrt(F.aggregate(vb, F.lit(0.0), lambda acc, x: acc + x * x))
    diff_sum = F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)
    return F.struct(dot.alias("dot"), F.when((na > 0) & (nb > 0), dot / (na * nb)).otherwise(F.lit(0.0)).alias("cosine"),
                    (diff_sum / F.size(diff)).alias("abs_diff_mean"), diff_sum.alias("abs_diff_sum"),
                    (dot / F.size(prod)).alias("product_mean"), dot.alias("product_sum"))
