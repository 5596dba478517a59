"""Quality of texts: random Fourier features over document statistics, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.labels import held_out, id_remainder
from adlens.llm.words import SPACES, WordHasher, shingle_set, utf8_values
from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

FEATURES = 256
BANDWIDTH = 4.0
RIDGE = 1.0
SCORE_BINS = 512

_UPPER, _LOWER, _DIGIT = (np.isin(np.arange(256), np.frombuffer(s, np.uint8)) for s in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"))
_STOP, _PAUSE, _BRACKET = (np.isin(np.arange(256), np.frombuffer(s, np.uint8)) for s in (b".!?", b",;:'\"-", b"()[]{}<>"))
_LINE, _HIGH = np.arange(256) == 10, np.arange(256) > 127
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _STOP | _PAUSE | _BRACKET | SPACES | _HIGH)
_CLASSES = np.stack([_UPPER, _LOWER, _DIGIT, _STOP, _PAUSE, _BRACKET, SPACES, _LINE, _HIGH, _SYMBOL]).astype(np.float64)
STATISTICS = len(_CLASSES) + 7


def statistics(text: np.ndarray, words: WordHasher, lines: WordHasher) -> np.ndarray:
    """Shares of character classes, sizes, and how much of a text's words, word triples and lines is new."""
    size, own, rows = max(len(text), 1), words(text), lines(text)
    shares = _CLASSES @ np.bincount(text, minlength=256) / size
    n, triples = max(len(own), 1), max(len(own) - 2, 1)
    return np.array([*np.sqrt(shares), np.log1p(len(text)), np.log1p(len(text) / max(len(rows), 1)), len(text) / n / 10,
                     shares[0] / max(shares[0] + shares[1], 1 / size), len(np.unique(own)) / n,
                     len(shingle_set(own, 3)) / triples if len(own) > 2 else 1.0, len(np.unique(rows)) / max(len(rows), 1)])


def _statistic_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, lines = WordHasher(), WordHasher(_LINE)
    for batch in batches:
        rows = [statistics(text, words, lines) for text in utf8_values(batch.column(1))]
        values = np.concatenate([*rows, np.empty(0)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * STATISTICS), pa.array(values))],
            ["id", "statistics"])


@dataclass(frozen=True)
class KernelMap:
    """Random Fourier features whose products approximate a Gaussian kernel of the standardised statistics."""

    mean: np.ndarray
    spread: np.ndarray

    def __call__(self, values: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(5)
        directions = random.normal(scale=1 / BANDWIDTH, size=(STATISTICS, FEATURES))
        shifts = random.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((values - self.mean) / self.spread, -8, 8)
        return np.hstack([np.cos(standard @ directions + shifts) * np.sqrt(2 / FEATURES), np.ones((len(values), 1))])


@dataclass(frozen=True)
class QualityModel:
    features: KernelMap
    weights: np.ndarray
    calibrated: np.ndarray

    def raw(self, values: np.ndarray) -> np.ndarray:
        return np.clip(self.features(values) @ self.weights, 0, 1)

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(values), (np.arange(SCORE_BINS) + 0.5) / SCORE_BINS, self.calibrated)


def _values(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _equations(features: KernelMap):
    """Each partition's sums of feature products and of features times label, one row per feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = features(_values(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])
    return run


def _add(table: pa.Table) -> pa.Table:
    sums = table.column("sums").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(axis=0)
    return pa.table({"row": table.column("row")[:1], "sums": pa.array([sums], pa.list_(pa.float64()))})


def _apply(function, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(function(_values(batch.column(1))), pa.float64())], ["id", name])
    return run


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing rates nearest to the rates of consecutive bins, weighted by their counts."""
    blocks: list[list[float]] = []
    for hit, n in zip(positives.tolist(), counts.tolist()):
        blocks.append([hit, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            hit, n, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + hit, blocks[-1][1] + n, blocks[-1][2] + size]
    return np.concatenate([np.full(int(size), hit / n) for hit, n, size in blocks])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One array of statistics per whole text, as rows of ``id, statistics``; NULL counts as empty."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _statistic_batches, f"id {kind}, statistics array<double>")


def fit_quality(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Fit on the labelled rows of ``measured`` (see ``text_statistics``) outside the held-out quarter.

    Two quarters of the ids fit the ridge regression, a third one calibrates its scores.  Partitions sum their own
    normal equations, so what reaches the driver has a fixed size.  Without labels every score is 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull() & ~held_out(id_col)).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("double").alias("label"), (id_remainder(id_col) == 3).alias("calibrates"))
    rows = materialize(measured.join(known, "id"), "quality-fit")
    each = [F.col("statistics")[k] for k in range(STATISTICS)]
    moments = rows.agg(*[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    if moments[0] is None:
        return QualityModel(KernelMap(np.zeros(STATISTICS), np.ones(STATISTICS)), np.zeros(FEATURES + 1), np.full(SCORE_BINS, 0.5))
    features = KernelMap(np.array(moments[:STATISTICS]), np.maximum(np.array(moments[STATISTICS:]), 1e-3))
    sums = rows.where("NOT calibrates").select("statistics", "label").mapInArrow(
        _equations(features), "row bigint, sums array<double>").groupBy("row").applyInArrow(_add, "row bigint, sums array<double>")
    equations = np.array([r["sums"] for r in sorted(sums.collect(), key=lambda r: r["row"])]).reshape(-1, FEATURES + 2)
    equations = equations if len(equations) else np.zeros((FEATURES + 1, FEATURES + 2))
    penalty = np.diag([*[RIDGE / 10] * FEATURES, 1e-6])
    weights = np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])
    draft = QualityModel(features, weights, np.zeros(SCORE_BINS))
    raw = rows.where("calibrates").select("label", "statistics").mapInArrow(_apply(draft.raw, "raw"), "id double, raw double")
    bins = raw.groupBy(F.least(F.floor(F.col("raw") * SCORE_BINS), F.lit(SCORE_BINS - 1)).alias("bin")).agg(
        F.sum("id").alias("hits"), F.count("*").alias("n")).toPandas()
    # Every bin starts with a thousandth of a row at its own score, which orders bins that have no rows.
    counts, hits = np.full(SCORE_BINS, 1e-3), 1e-3 * (np.arange(SCORE_BINS) + 0.5) / SCORE_BINS
    counts[bins["bin"].to_numpy(int)] += bins["n"].to_numpy(float)
    hits[bins["bin"].to_numpy(int)] += bins["hits"].to_numpy(float)
    return QualityModel(features, weights, isotonic(hits, counts))


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Probability of good quality per row of ``text_statistics``, as ``id, score``; an empty text has one too."""
    kind = measured.schema["id"].dataType.simpleString()
    return measured.select("id", "statistics").mapInArrow(_apply(model.score, "score"), f"id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; ``predicted`` marks those from a probability of 0.7."""
    measured = materialize(text_statistics(read_table(spark, data_dir, "documents")), "text-statistics")
    model = fit_quality(measured, read_table(spark, data_dir, "labels"))
    return score_quality(measured, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
