"""Hard negatives for contrastive training, found with packed R-trees over whole-number vectors."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.sinks import materialize

CHUNK_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 256
CHILDREN = 16

FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, other_id bigint, score bigint"


class PackedTree:
    """An R-tree over points, packed by sort-tile-recursive: label first, then the widest coordinates.

    Every box keeps the least and greatest value per coordinate, the labels it spans and its smallest id.  For a query,
    each coordinate then bounds its part of the inner product, and the sum bounds the scores inside the box.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        # Floating-point products are exact below 2**53, and much faster than those of integers.
        exact = int(np.abs(points).max()) ** 2 * points.shape[1] < 1 << 53
        points = points.astype(np.float64 if exact else np.int64)
        order = self._tiles(ids, labels, points)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        box = (self.points, self.points, self.ids, self.labels, self.labels)
        self.levels, size = [], LEAF_ROWS
        while not self.levels or len(self.levels[-1][0]) > 1:
            starts = np.arange(0, len(box[0]), size)
            box = tuple(reduce.reduceat(values, starts, axis=0) for reduce, values in
                        zip((np.minimum, np.maximum, np.minimum, np.minimum, np.maximum), box))
            self.levels.append(box)
            size = CHILDREN

    @staticmethod
    def _tiles(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> np.ndarray:
        """The order in which neighbours share a leaf: every coordinate in turn halves the tiles made before."""
        tile = np.unique(labels, return_inverse=True)[1]
        rounds = max(0, int(np.ceil(np.log2(np.bincount(tile).max() / LEAF_ROWS))))
        spread = np.argsort(-points.astype(float).var(axis=0), kind="stable")
        for place in spread[:rounds]:
            order = np.lexsort((ids, points[:, place], tile))
            sizes = np.bincount(tile)
            rank = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            tile[order] = np.unique(2 * tile[order] + (2 * rank >= np.repeat(sizes, sizes)), return_inverse=True)[1]
        return np.lexsort((ids, tile))

    def best(self, query: np.ndarray, own_id: int, label: int, same: bool, low: float, high: float, k: int) -> list[tuple[int, int]]:
        """The first ``k`` points by falling score, then id, as ``(-score, id)``.

        Only scores from ``low`` to ``high`` count, and only points of the same label, or only of others; never the
        query itself.  The box with the highest bound is opened first, until no box can hold a better point.
        """
        query = query.astype(self.points.dtype)
        plus, minus = np.maximum(query, 0), np.minimum(query, 0)
        queue, found = [(-np.inf, 0, len(self.levels), 0)], []
        while queue and (len(found) < k or queue[0][:2] < found[-1]):
            _, _, level, at = heapq.heappop(queue)
            size = LEAF_ROWS if level == 0 else CHILDREN
            inside = slice(at * size, (at + 1) * size) if level < len(self.levels) else slice(None)
            if level:
                least, most, first, label_from, label_to = (values[inside] for values in self.levels[level - 1])
                upper = np.minimum(most @ plus + least @ minus, high)
                fits = (upper >= low) & (least @ plus + most @ minus <= high)
                fits &= (label_from <= label) & (label <= label_to) if same else (label_from != label) | (label_to != label)
                for n in np.flatnonzero(fits).tolist():
                    heapq.heappush(queue, (-upper[n], first[n], level - 1, inside.start + n if inside.start else n))
                continue
            scores, ids = self.points[inside] @ query, self.ids[inside]
            fits = (scores >= low) & (scores <= high) & ((self.labels[inside] == label) == same) & (ids != own_id)
            if len(found) == k:
                fits &= scores >= -found[-1][0]
            found = heapq.nsmallest(k, found + list(zip((-scores[fits]).tolist(), ids[fits].tolist())))
        return found


def _points(table: pa.Table, name: str = "x") -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search(same: bool, k: int):
    """The best points of one chunk for one block of queries."""
    def run(queries: pa.Table, chunk: pa.Table) -> pa.Table:
        rows = []
        if len(queries) and len(chunk):
            tree = PackedTree(chunk.column("id").to_numpy(), chunk.column("label").to_numpy(), _points(chunk))
            limits = (queries.column(c).to_pylist() for c in ("anchor_id", "label", "positive_id", "positive_score", "low", "high"))
            for query, anchor, label, positive, score, low, high in zip(_points(queries), *limits):
                found = tree.best(query, anchor, label, same, -np.inf if low is None else low, np.inf if high is None else high, k)
                rows += [(anchor, positive, score, other, -int(minus)) for minus, other in found]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "other_id", "score"])
    return run


def _best_of(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of each query, with their ``rank`` from 1."""
    place = "row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, other_id) AS rank"
    return found.selectExpr("*", place).where(F.col("rank") <= k)


def _search_all(queries: DataFrame, points: DataFrame, chunks: int, same: bool, k: int) -> DataFrame:
    """The first ``k`` points of each query over all chunks.

    Each query starts in the chunk that holds its own vector.  Its k-th score there is a lower limit for all other
    chunks, so these return little.  Queries then meet every chunk in blocks of bounded size.
    """
    near = materialize(queries.groupBy("chunk").cogroup(points.groupBy("chunk")).applyInArrow(_search(same, k), FOUND), "nearest-points")
    last = _best_of(near, k).where(F.col("rank") == k).select("anchor_id", "positive_id", F.col("score").alias("floor"))
    limited = materialize(queries.join(last, (queries["anchor_id"] == last["anchor_id"]) & queries["positive_id"].eqNullSafe(last["positive_id"]), "left")
                          .select(queries["*"], "floor").withColumn("low", F.greatest("low", "floor")).drop("floor"), "limited-queries")
    blocks = -(-limited.count() // BLOCK_QUERIES)
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(chunks - 1)), lambda c: c != F.col("home")))
    spread = limited.withColumnRenamed("chunk", "home").withColumn("chunk", others).withColumn(
        "block", F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(max(1, blocks))))
    copies = points.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(1, blocks) - 1).cast("bigint"))))
    far = spread.groupBy("chunk", "block").cogroup(copies.groupBy("chunk", "block")).applyInArrow(_search(same, k), FOUND)
    return _best_of(near.unionByName(far), k)


def mine_hard_negatives(points: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10,
                        share: tuple[int, int] = (30, 90), id_col: str = "vec_id", vector_col: str = "x",
                        label_col: str = "label") -> DataFrame:
    """For anchors and their nearest neighbours of the same label, the most similar vectors of other labels.

    Vectors are arrays of whole numbers, and the score of two is their inner product.  Anchors are the rows whose id is
    divisible by ``every``.  An anchor's positives are the first ``positives`` other rows of its label by falling score,
    then id.  For each, the negatives are the first ``negatives`` rows of other labels in the same order whose score is
    between ``share`` per cent of the positive's score; those above would likely be positives with a wrong label.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.  Anchors without
    positives and positives without negatives have no rows.  Rows without an id, label or vector take no part, nor do
    vectors of another length than the most frequent one.  Rows that repeat an id count once, the smallest label and vector.

    The search is exact.  Rows are stored in chunks of bounded size, cut by range over the first coordinates and the
    id, so that many equal vectors are spread too.
    """
    rows = points.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                         F.col(vector_col).cast("array<bigint>").alias("x")).where("id IS NOT NULL AND label IS NOT NULL AND size(x) > 0")
    once = materialize(rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*"), "points")
    widths = once.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    once = once.where(F.size("x") == (widths.width if widths else 0))
    parts = -(-(widths["count"] if widths else 1) // CHUNK_ROWS)
    ranged = once.repartitionByRange(parts, *[F.get("x", k) for k in range(4)], "id")
    chunked = materialize(ranged.withColumn("chunk", F.spark_partition_id()), "point-chunks")
    chunks = (chunked.agg(F.max("chunk")).first()[0] or 0) + 1
    nothing = F.lit(None).cast("bigint")
    anchors = materialize(chunked.where(F.col("id") % every == 0).select(
        F.col("id").alias("anchor_id"), "label", "x", "chunk", nothing.alias("positive_id"), nothing.alias("positive_score"),
        nothing.alias("low"), nothing.alias("high")), "anchors")
    nearest = materialize(_search_all(anchors, chunked, chunks, True, positives).select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    windows = materialize(nearest.join(anchors.select("anchor_id", "label", "x", "chunk"), "anchor_id").select(
        "*", F.ceil(score * share[0] / 100).alias("low"), F.floor(score * share[1] / 100).alias("high")).where("low <= high"), "negative-windows")
    return _search_all(windows, chunked, chunks, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
