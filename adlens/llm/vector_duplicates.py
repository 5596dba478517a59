"""Near-duplicate embedding vectors found with dense cells and a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.groups import connected_components, pairwise_tiles
from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

TREES = 8
LEAF_ROWS = 300
SPILL = 0.015
MISSED = 0.001
DENSE_ROWS = 16
FIT_ROWS = 8192
NODE_ROWS = 64
TILE_ROWS = 1000
PAIR_BLOCK = 20_000


class DenseCells:
    """Cells around the dense places of the fitting vectors, in which all near pairs of their cores meet.

    The core of a cell are the vectors within the threshold of its centre.  Whatever lies within the threshold of
    a core vector lies within twice that angle of the centre, and every such vector belongs to the cell.
    """

    def __init__(self, sample: np.ndarray, threshold: float):
        self.threshold = threshold
        self.reach = np.cos(min(np.pi, 2 * np.arccos(threshold))) - 1e-9
        near = np.concatenate([sample[k:k + 1024] @ sample.T >= threshold for k in range(0, len(sample), 1024)])
        free, counts, centres = np.ones(len(sample), bool), near.sum(axis=1), []
        while counts.max() >= DENSE_ROWS:
            around = near[counts.argmax()] & free
            centre = _unit(sample[around].sum(axis=0, keepdims=True))
            taken = free & (around | (sample @ centre[0] >= threshold))
            centres.append(centre)
            free &= ~taken
            counts -= near[:, taken].sum(axis=1)
        self.centres = np.concatenate([np.empty((0, sample.shape[1])), *centres])

    def members(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers and cell codes of all vectors in cells, and which vectors belong to a core."""
        cosines = vectors @ self.centres.T
        return *np.nonzero(cosines >= self.reach), (cosines >= self.threshold).any(axis=1)


class ProjectionTree:
    """A tree of random splits over unit vectors.

    Every level projects on one random direction, and every node splits at the median of the fitting vectors
    that reach it.  Nodes with fewer than ``NODE_ROWS`` of them split at the level's overall median, so the size
    of the tree does not depend on its depth.  A vector closer than ``SPILL`` to a split goes to both sides.
    """

    def __init__(self, sample: np.ndarray, depth: int, random: np.random.Generator):
        self.directions = random.normal(size=(depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.medians = np.median(self.directions @ sample.T, axis=1)
        self.splits: list[np.ndarray] = []
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            if len(sample) < NODE_ROWS << level:
                break
            place = sample @ self.directions[level]
            split = np.array([np.median(place[node == n]) if (node == n).sum() >= NODE_ROWS else self.medians[level]
                              for n in range(1 << level)])
            self.splits.append(split)
            node = 2 * node + (place >= split[node])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers of all vectors."""
        at, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for level, direction in enumerate(self.directions):
            place = (vectors @ direction)[at]
            split = self.splits[level][node] if level < len(self.splits) else self.medians[level]
            left, right = place < split + SPILL, place >= split - SPILL
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return at, node


class VectorLeaves:
    """Deals unit vectors to leaves in which near vectors meet: dense cells, and a forest for all outside their cores.

    Splits would cut through a dense group again and again, so the cells keep such groups whole.  Deeper trees part
    more pairs.  So trees are added until at most ``MISSED`` of the fitting vectors share no leaf with a made-up
    neighbour just at the threshold.
    """

    def __init__(self, sample: np.ndarray, depth: int, threshold: float, seed: int = 11):
        random = np.random.default_rng(seed)
        self.cells = DenseCells(sample, threshold)
        core = self.cells.members(sample)[2]
        sample = sample if core.all() else sample[~core]
        aside = random.normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        neighbours = _unit(threshold * sample + np.sqrt(1 - threshold ** 2) * aside)
        self.trees: list[ProjectionTree] = []
        apart = np.ones(len(sample), bool)
        while len(self.trees) < TREES or apart.mean() > MISSED:
            tree = ProjectionTree(sample, depth, random)
            own, other = ((rows << depth) | nodes for rows, nodes in (tree.leaves(sample), tree.leaves(neighbours)))
            apart[np.intersect1d(own, other) >> depth] = False
            self.trees.append(tree)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf codes of all vectors; codes of different cells and trees differ."""
        at, cells, core = self.cells.members(vectors)
        outside = np.flatnonzero(~core)
        rows, codes = [at], [cells]
        for number, tree in enumerate(self.trees, 1):
            at, nodes = tree.leaves(vectors[outside])
            rows.append(outside[at])
            codes.append((np.int64(number) << 40) | nodes)
        return np.concatenate(rows), np.concatenate(codes)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    return flat.reshape(len(column), -1)


def _deal_to_leaves(dealer: VectorLeaves):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, codes = dealer.leaves(_unit(_matrix(batch.column("vector"))))
            order = np.lexsort((codes, rows))
            rows, codes = rows[order], codes[order]
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(codes))],
                                             [*batch.schema.names, "leaves"])
    return run


def _compare(threshold: float):
    """Links inside one tile of a leaf, each pair counted only in the first leaf that its vectors share."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        leaf, low, high = (table.column(c)[0].as_py() for c in ("leaf", "low", "high"))
        vectors = _unit(_matrix(table.column("vector").chunk(0)))
        before = [[code for code in own if code < leaf] for own in table.column("leaves").to_pylist()]
        codes = np.full((len(ids), max(map(len, before))), -1, np.int64)
        for at, own in enumerate(before):
            codes[at, :len(own)] = own
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        step = max(1, PAIR_BLOCK * 50 // len(ids))
        pairs = []
        for start in range(0, len(ids), step):
            near = vectors[start:start + step] @ vectors.T >= threshold
            first, second = np.nonzero(near)
            first += start
            keep = (first < second) & ((block[first] != block[second]) if low != high else True)
            pairs.append(np.stack([first[keep], second[keep]]))
        pairs = np.concatenate(pairs, axis=1)
        for start in range(0, pairs.shape[1], PAIR_BLOCK):
            first, second = pairs[:, start:start + PAIR_BLOCK]
            shared = (codes[first][:, :, None] == codes[second][:, None, :]) & (codes[first] >= 0)[:, :, None]
            earlier = shared.any(axis=(1, 2))
            np.add.at(links, first[~earlier], copies[second[~earlier]])
            np.add.at(links, second[~earlier], copies[first[~earlier]])
        while True:  # every vector takes the smallest place among its neighbours until nothing changes
            lowest = root.copy()
            np.minimum.at(lowest, pairs[0], root[pairs[1]])
            np.minimum.at(lowest, pairs[1], root[pairs[0]])
            lowest = lowest[lowest]
            if (lowest == root).all():
                break
            root = lowest
        linked = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           group_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """Link vectors of one group whose cosine is at least ``threshold``.

    Returns one row per id: ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (the id is that smallest one).  Vectors that are NULL, empty, zero or hold NULL or non-finite components,
    and those without a group, link with nothing.  Vectors of different lengths never link.  Rows that repeat an id
    give one row; rows without an id are left out.

    Equal vectors are reduced to one with a count.  Dense cells and a forest fitted on at most ``FIT_ROWS`` vectors
    deal every vector to leaves; each leaf is compared pair by pair in tiles of bounded size, by exact cosines.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col(group_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(group_col).alias("label"),
        F.when(usable, F.col(vector_col)).alias("vector"))
    rows = rows.withColumn("digest", F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws(
        ",", F.col("label").cast("string"), F.col("vector").cast("array<string>")), 256)))
    known = materialize(rows.where("digest IS NOT NULL").dropDuplicates(["id"]), "vectors")
    classes = materialize(known.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "vector-classes")
    firsts = materialize(known.join(classes, (known["digest"] == classes["digest"]) & (known["id"] == classes["first_id"]))
                         .select("id", "label", F.size("vector").alias("width"), "vector", "copies"), "distinct-vectors")
    dealt = [_link_width(firsts.where(F.col("width") == width), n, threshold)
             for width, n in _largest_groups(firsts)]
    found = materialize(_union(dealt, firsts), "vector-links")
    members = known.select("id", "digest").join(classes, "digest").select("id", "first_id", "copies")
    components = connected_components(
        found.select(F.col("id").alias("a"), F.col("root").alias("b"))
        .unionByName(members.select(F.col("id").alias("a"), F.col("first_id").alias("b"))))
    links = materialize(found.groupBy("id").agg(F.sum("links").alias("links")), "link-counts")
    counted = members.join(links.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "id")
    return (rows.select("id").distinct().join(counted, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def _largest_groups(firsts: DataFrame) -> list[tuple[int, int]]:
    """Each vector length with the size of its largest group; embeddings of one model have one length."""
    sizes = firsts.groupBy("width", "label").count().groupBy("width").agg(F.max("count").alias("n"))
    return [(r["width"], r["n"]) for r in sizes.collect()]


def _link_width(firsts: DataFrame, largest: int, threshold: float) -> DataFrame:
    sample = firsts.orderBy(F.xxhash64("id")).select("vector").limit(FIT_ROWS).toArrow()
    depth = max(0, int(np.ceil(np.log2(largest / LEAF_ROWS))))
    dealer = VectorLeaves(_unit(_matrix(sample.column("vector").combine_chunks())), depth, threshold)
    kind = firsts.schema["vector"].dataType.simpleString()
    leaves = firsts.select("id", "label", "copies", "vector").mapInArrow(
        _deal_to_leaves(dealer), f"id bigint, label {firsts.schema['label'].dataType.simpleString()}, copies bigint, "
                                 f"vector {kind}, leaves array<bigint>")
    rows = leaves.withColumn("leaf", F.explode("leaves")).withColumn("weight", F.lit(1))
    tiles = pairwise_tiles(rows, ["label", "leaf"], "id", "weight", TILE_ROWS)
    return tiles.groupBy("label", "leaf", "low", "high").applyInArrow(_compare(threshold), "id bigint, links bigint, root bigint")


def _union(parts: list[DataFrame], firsts: DataFrame) -> DataFrame:
    result = firsts.where("false").select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("root"))
    for part in parts:
        result = result.unionByName(part)
    return result


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the embeddings of each label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
