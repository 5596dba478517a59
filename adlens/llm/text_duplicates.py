"""Near-duplicate texts found with HyperMinHash sketches and confirmed on their full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.groups import connected_components, pairwise_tiles
from adlens.llm.words import WordHasher, mixed, returning_memory, shingle_set, utf8_values
from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_ROWS = 5
BANDS = BUCKETS // BAND_ROWS
# Chance that the registers of two disjoint sets agree, for buckets that hold many values.
COLLISION = 0.17 / (1 << MANTISSA_BITS)
TILE_SHINGLES = 500_000
TILE_SKETCHES = 4_000
# Bits of the filter that thins out texts before they are shuffled: 4 MB in all, whatever the input.
FILTER_BITS = 1 << 25

_BORROW = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)
_BAND_FACTORS = np.random.default_rng(8).integers(0, 1 << 63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket: leading zeros and leading mantissa bits of its smallest hash.

    The top bits of a hash choose the bucket.  An empty bucket borrows the register of the first full
    one in an order fixed per bucket, so that sketches of small sets still agree as often as the sets.
    """
    starts = np.searchsorted(shingles >> np.uint64(64 - BUCKET_BITS), np.arange(BUCKETS + 1))
    full = starts[:-1] < starts[1:]
    lowest = (shingles[np.minimum(starts[:-1], len(shingles) - 1)] << np.uint64(BUCKET_BITS)) >> np.uint64(11)
    fraction, exponent = np.frexp(lowest.astype(np.float64))
    mantissa = np.maximum((fraction * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.int64)
    sketch = (((53 - exponent) << MANTISSA_BITS) | mantissa).astype(np.uint16)
    if not full.all():
        empty = np.flatnonzero(~full)
        order = _BORROW[empty]
        sketch[empty] = sketch[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of consecutive registers."""
    bands = sketch[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return mixed((bands * _BAND_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))


def estimated_jaccard(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Share of equal registers, corrected for registers that agree by chance."""
    return ((sketches == sketch).mean(axis=1) - COLLISION) / (1 - COLLISION)


def _sketch_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHasher()
        for batch in batches:
            sizes, digests, sketches, keys = [], [], [], []
            for text in utf8_values(batch.column(1)):
                shingles = shingle_set(hashes(text), shingle_words)
                sizes.append(len(shingles))
                # Sum and exclusive-or of mixed hashes name the set in 128 bits.
                again = mixed(shingles + np.uint64(1))
                digests.append(np.array([again.sum(dtype=np.uint64), np.bitwise_xor.reduce(again)], np.uint64).tobytes())
                sketch = registers(shingles) if len(shingles) else None
                sketches.append(None if sketch is None else sketch.tobytes())
                keys.append(np.empty(0, np.int64) if sketch is None else band_keys(sketch).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys) if keys else [], pa.int64()))],
                ["id", "n_shingles", "set_digest", "sketch", "bands"])
    return returning_memory(run)


def _set_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHasher()
        for batch in batches:
            for at, text in enumerate(utf8_values(batch.column(2))):
                shingles = shingle_set(hashes(text), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, 1), batch.column(1).slice(at, 1), pa.array([len(shingles)], pa.int64()),
                     pa.array([shingles.tobytes()], pa.binary())], ["candidates", "id", "n_shingles", "shingles"])
    return returning_memory(run)


def resembling(sketches: np.ndarray, sizes: np.ndarray, at: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``others`` that may overlap enough with the set ``at``, by size and estimated similarity.

    Drops only what lies three deviations below the limit.
    """
    fits = others[100 * np.minimum(sizes[others], sizes[at]) >= percent * np.maximum(sizes[others], sizes[at])]
    slack = 3 * np.sqrt(0.25 / min(sizes[at], BUCKETS))
    return fits[estimated_jaccard(sketches[fits], sketches[at]) >= percent / 100 - slack]


def walked(size: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` nodes the one that links it to its component (itself for a component's first).

    ``neighbours(at, unseen)`` returns those of the nodes not reached yet that link with ``at``.
    """
    parent, unseen = np.arange(size), np.arange(size)
    while len(unseen):
        queue, unseen = [unseen[0]], unseen[1:]
        while queue and len(unseen):
            at = queue.pop()
            joined = neighbours(at, unseen)
            if len(joined):
                parent[joined] = at
                queue.extend(joined)
                unseen = np.setdiff1d(unseen, joined, assume_unique=True)
    return parent


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of a set that links it to its component: first estimated, then compared exactly."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])

    def confirmed(at: int, unseen: np.ndarray) -> np.ndarray:
        others = resembling(sketches, sizes, at, unseen, percent)
        if not len(others):
            return others
        values = np.concatenate([sets[o] for o in others])
        hit = sets[at][np.minimum(np.searchsorted(sets[at], values), sizes[at] - 1)] == values
        common = np.add.reduceat(hit.astype(np.int64), np.cumsum([0, *sizes[others[:-1]]]))
        return others[100 * common >= percent * (sizes[others] + sizes[at] - common)]

    return walked(len(sets), confirmed)


def _links(ids: np.ndarray, parent: np.ndarray) -> pa.Table:
    other = parent != np.arange(len(parent))
    return pa.table({"a": pa.array(ids[other], pa.int64()), "b": pa.array(ids[parent[other]], pa.int64())})


def _resemble(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sketches = np.stack([np.frombuffer(s.as_buffer(), np.uint16) for s in table.column("sketch")])
        sizes = table.column("n_shingles").to_numpy()
        return _links(table.column("id").to_numpy(), walked(
            len(sizes), lambda at, unseen: resembling(sketches, sizes, at, unseen, percent)))
    return run


def _verify(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
        return _links(table.column("id").to_numpy(), linked(sets, percent))
    return run


def possibly_among(rows: DataFrame, ids: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The rows whose ``id`` occurs in ``ids``, and few others, without a shuffle of the rows.

    The ids set bits of a bitmap of fixed size, which every task gets.  The more ids, the more rows pass.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(bits))
    marked = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(marked["bitmap"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marked), F.bitmap_bucket_number(bit) == marked["bucket"])
            .where(F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1).select(rows["*"]))


def sketched(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Size, digest, sketch and band keys of the shingle set of every row ``id, text``."""
    return rows.mapInArrow(_sketch_batches(shingle_words), "id bigint, n_shingles bigint, set_digest binary, sketch binary, bands array<bigint>")


def candidate_groups(in_bands: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Groups ``component`` of the sets ``id`` that may link, from rows ``id, band`` and ``id, n_shingles, sketch``.

    Each band sends its sets to the smallest id in it, once per id however many bands they share, so all sets that
    share a band meet.  There only pairs whose sketches are similar enough link.  Texts from one template share
    bands by chance, but stay apart.
    """
    shared = materialize(in_bands.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n"),
                         "shared-bands")
    met = materialize(in_bands.join(shared, "band").select("id", "hub").distinct(), "meetings")
    rows = possibly_among(sketches.select("id", "n_shingles", "sketch"), met).join(met.hint("merge"), "id")
    tiles = pairwise_tiles(rows.withColumn("one", F.lit(1)), ["hub"], "id", "one", TILE_SKETCHES)
    links = tiles.groupBy("hub", "low", "high").applyInArrow(_resemble(percent), "a bigint, b bigint")
    return connected_components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Components of texts whose sets of word shingles overlap by at least ``percent`` per cent (Jaccard).

    Returns one row per id: the id, ``n_shingles``, ``component_id`` (smallest id reachable over links) and
    ``kept`` (the id is that smallest one).  Words are runs of non-space characters, A-Z in lower case; a text of
    fewer words than a shingle is one shingle.  NULL, empty and blank texts have no shingles and link with
    nothing.  Rows that repeat an id are one document (the largest set counts); rows without an id are left out.

    Equal sets are first reduced to their smallest id.  Sets that share a band of registers and have similar
    sketches are candidates; everything reachable over them meets in tiles of bounded size, where links are confirmed
    on full sets.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"),
                                                        F.col(text_col).alias("text"))
    sketches = materialize(sketched(rows, shingle_words), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = materialize(filled.groupBy("set_digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")),
                          "set-classes")
    first_of_class = (filled["set_digest"] == classes["set_digest"]) & (filled["id"] == classes["first_id"])
    in_bands = filled.join(classes, first_of_class).select("id", F.explode("bands").alias("band"))
    candidates = candidate_groups(in_bands, filled, percent)
    # The same join at every size: texts that pass the filter are few, and a broadcast of the ids would grow.
    texts = possibly_among(rows, candidates).join(candidates.hint("merge"), "id")
    sets = materialize(texts.select("component", "id", "text").mapInArrow(
        _set_batches(shingle_words), "candidates bigint, id bigint, n_shingles bigint, shingles binary"), "shingle-sets")
    tiles = pairwise_tiles(sets, ["candidates"], "id", "n_shingles", TILE_SHINGLES)
    links = tiles.groupBy("candidates", "low", "high").applyInArrow(_verify(percent), "a bigint, b bigint")
    copies = filled.join(classes.where("n > 1"), "set_digest").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(links.unionByName(copies))
    sizes = sketches.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    component = F.coalesce("component", "id")
    return sizes.join(components, "id", "left").select(F.col("id").alias(id_col), "n_shingles",
                                                       component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents over shingles of two words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
