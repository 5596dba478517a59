"""Toxic passages: maximal-scoring runs of tokens under log-odds learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.labels import held_out
from adlens.llm.words import NON_LETTERS, WordHasher, returning_memory, utf8_values
from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

FIT_ROWS = 40_000
# The Dirichlet prior weighs as much as this share of the labelled documents.
PRIOR_SHARE = 1 / 30
# A token counts with its log-odds less two standard errors, if that exceeds the least weight.
ERRORS = 2.0
LEAST_WEIGHT = 1.0
# Shares of documents whose best passages fix the extreme-value laws of clean and of toxic text.
CLEAN_TAIL = 0.01
TOXIC_RANKS = (0.05, 0.5)
# Inflected forms share their beginning, so a word also counts as its first bytes.
STEM_BYTES = (0, 4, 6)
# Every token without toxic log-odds costs this much, so a passage ends where such tokens prevail.
GAP = -0.05


def passages(positions: np.ndarray, scores: np.ndarray, gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of a token sequence as (first token, end, score), in linear time.

    ``positions`` and ``scores`` are the tokens with a positive score; all others score ``gap``.  The candidates
    found so far are kept with the running total before and after them, and with the place of the nearest earlier one that
    starts from a lower total.  A new token joins backwards with the nearest candidate that starts from a lower total than
    its own, as long as that raises the candidate's end; the kept places lead there without passing those in between.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for position, score in zip(positions.tolist(), scores.tolist()):
        total += gap * (position - last - 1)
        start, before, total, last = position, total, total + score, position
        at = len(found) - 1
        while at >= 0:
            if found[at][2] >= before:
                at = found[at][4]
            elif found[at][3] < total:
                start, _, before, _, lower = found[at]
                del found[at:]
                at = lower
            else:
                break
        found.append((start, position + 1, before, total, at))
    return [(start, end, after - before) for start, end, before, after, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic tokens by hash (sorted) with their log-odds, and the calibration of passage scores.

    Best passages follow extreme-value laws.  That of ``n`` clean tokens exceeds a score ``s`` with chance
    ``1 - exp(-rate * n * exp(-s))``; that of a toxic document stays below it with chance
    ``exp(-exp((middle - s) / spread))``.
    """

    tokens: np.ndarray
    weights: np.ndarray
    toxic_share: float
    rate: float = 1.0
    middle: float = 0.0
    spread: float = 1.0

    def found(self, forms: np.ndarray) -> list[tuple[int, int, float]]:
        """Passages of a text given as one row of hashes per form of its words (see ``word_forms``)."""
        if not len(self.tokens) or not forms.size:
            return []
        place = np.minimum(np.searchsorted(self.tokens, forms), len(self.tokens) - 1)
        odds = np.where(self.tokens[place] == forms, self.weights[place], 0.0).max(axis=0)
        positions = np.flatnonzero(odds)
        return passages(positions, odds[positions])

    def probability(self, score: float, n_tokens: int) -> float:
        """Chance that a text of this length is toxic, given its best passage."""
        if score <= 0:
            return 0.0
        exceeded = -np.expm1(-self.rate * n_tokens * np.exp(-score))
        reached = np.exp(-np.exp(min((self.middle - score) / self.spread, 50.0)))
        toxic = self.toxic_share * reached
        return float(toxic / (toxic + (1 - self.toxic_share) * exceeded + 1e-300))

    def score(self, forms: np.ndarray) -> float:
        """Chance that a text is toxic, by its best passage."""
        return self.probability(max((score for *_, score in self.found(forms)), default=0.0), forms.shape[1])


def word_forms(hashes: WordHasher, text: np.ndarray) -> np.ndarray:
    return np.stack([hashes(text, stem) for stem in STEM_BYTES])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per token, toxic and clean, summed over each batch."""
    hashes = WordHasher(NON_LETTERS)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        own = [np.unique(word_forms(hashes, text)) for text in utf8_values(batch.column(0))]
        tokens, inverse = np.unique(np.concatenate([*own, np.empty(0, np.uint64)]), return_inverse=True)
        weights = np.repeat(toxic, [len(t) for t in own])
        counts = np.bincount(inverse, minlength=len(tokens))
        bad = np.bincount(inverse, weights, minlength=len(tokens)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(bad), pa.array(counts - bad)],
                                         ["token", "toxic", "clean"])


def _score_batches(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHasher(NON_LETTERS)
        for batch in batches:
            rows = []
            for text in utf8_values(batch.column(1)):
                forms = word_forms(hashes, text)
                found, n_tokens = model.found(forms), forms.shape[1]
                best = max((score for *_, score in found), default=0.0)
                toxic = [{"first_token": s, "end_token": e, "score": v} for s, e, v in found
                         if model.probability(v, n_tokens) >= 0.5]
                rows.append((model.probability(best, n_tokens), best, n_tokens, toxic))
            score, best, size, toxic = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array(best, pa.float64()), pa.array(size, pa.int64()),
                 pa.array(toxic, pa.list_(pa.struct([("first_token", pa.int64()), ("end_token", pa.int64()),
                                                     ("score", pa.float64())])))],
                ["id", "score", "best", "n_tokens", "passages"])
    return returning_memory(run)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn toxic tokens and the calibration from labelled documents outside the held-out quarter.

    At most ``FIT_ROWS`` labelled documents are used, those with the smallest hashed ids; equal texts count once.  A token's
    log-odds compare the share of toxic and of clean documents that hold it, both smoothed by a Dirichlet prior that
    follows its share of all.  Without toxic documents among the labels the model finds nothing.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    known = known.select(id_col, (F.col(label_col) > 0).alias("is_toxic")).orderBy(F.xxhash64(id_col), id_col).limit(FIT_ROWS)
    fit = materialize(docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(known), id_col).select("text", "is_toxic")
                      .dropDuplicates(["text"]), "toxicity-fit")
    n_toxic, n_clean = fit.agg(F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))).first()
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    counts = fit.mapInArrow(returning_memory(_count_batches), "token bigint, toxic bigint, clean bigint").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    bad, good = (F.col(c) + (F.col("toxic") + F.col("clean")) * PRIOR_SHARE for c in ("toxic", "clean"))
    prior = (n_toxic + n_clean) * PRIOR_SHARE
    odds = F.log(bad / (n_toxic + prior)) - F.log(good / (n_clean + prior))
    listed = counts.select("token", (odds - ERRORS * F.sqrt(1 / bad + 1 / good)).alias("weight")).where(
        F.col("weight") > LEAST_WEIGHT).toPandas()
    tokens = listed["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    draft = ToxicityModel(tokens[order], listed["weight"].to_numpy(float)[order], share)
    best = materialize(fit.select("is_toxic", "text").mapInArrow(_score_batches(draft), _SCORES.format("boolean")), "toxicity-scores")
    extreme = best.where("NOT id AND n_tokens > 0").agg(
        F.percentile_approx(F.col("best") - F.log("n_tokens"), 1 - CLEAN_TAIL, 1000)).first()[0]
    low, median = best.where("id").agg(F.percentile_approx("best", list(TOXIC_RANKS), 1000)).first()[0] or (0.0, 1.0)
    low_place, median_place = (-np.log(-np.log(rank)) for rank in TOXIC_RANKS)
    spread = max((median - low) / (median_place - low_place), 0.5)
    return replace(draft, rate=float(-np.log1p(-CLEAN_TAIL) * np.exp(extreme or 0.0)), spread=float(spread),
                   middle=float(median - median_place * spread))


_SCORES = ("id {}, score double, best double, n_tokens bigint, "
           "passages array<struct<first_token: bigint, end_token: bigint, score: double>>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each text is toxic, and its toxic passages.

    Returns one row per row: the id, ``score`` (0 to 1), ``best`` (score of the best passage), ``n_tokens`` and ``passages``
    (token ranges).  Texts without toxic tokens, NULL and empty ones score 0.  Tokens are runs of letters.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _score_batches(model), _SCORES.format(kind)).withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows whose texts are less likely toxic than ``limit``, with all their columns and without a shuffle."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHasher(NON_LETTERS)
        for batch in batches:
            yield batch.filter(pa.array([model.score(word_forms(hashes, text)) < limit for text in utf8_values(batch.column(place))], pa.bool_()))

    return docs.mapInArrow(returning_memory(run), docs.schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; ``predicted`` marks those from a probability of 0.3."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"), "best", "n_tokens")
