"""Prepares the documents of a data folder for training: filters, deduplicates, redacts and packs them.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the stages before it kept.  All but
the last return the columns of the documents; the last returns pieces of token sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.credentials import redact_credentials
from adlens.llm.exact_duplicates import exact_duplicates
from adlens.llm.packing import pack, token_pieces
from adlens.llm.text_duplicates import near_duplicates
from adlens.llm.toxicity import drop_toxic, fit_toxicity
from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table


def _one_of_each(docs: DataFrame, groups: Callable[[DataFrame], DataFrame], stays: Callable[[Column], Column]) -> DataFrame:
    """One row of each group of duplicates; documents without an id stay.

    Ids may repeat, with the same text or another, so rows are numbered and judged by their number.  ``groups`` takes
    rows ``row, doc`` and returns ``row, group``; ``stays`` picks from each group by id, then by number.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered-documents")
    named = rows.where("doc.doc_id IS NOT NULL")
    members = named.select("row", F.col("doc.doc_id").alias("doc_id")).join(groups(named), "row")
    kept = members.groupBy("group").agg(stays(F.struct("doc_id", "row")).alias("kept")).select("kept.row")
    dropped = materialize(named.select("row").join(kept, "row", "left_anti"), "dropped-documents")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _one_of_each(docs, lambda rows: exact_duplicates(rows, "row", "doc.text").select("row", F.col("keep_id").alias("group")), F.max)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _one_of_each(docs, lambda rows: near_duplicates(rows, "row", "doc.text").select("row", F.col("component_id").alias("group")), F.min)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    clean = redact_credentials(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
