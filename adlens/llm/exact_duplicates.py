"""Exact duplicate texts found by progressive refinement: length, then a prefix, then the whole text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

PREFIX_CHARS = 128


def normalized(text: Column) -> Column:
    """The text with A-Z in lower case; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys occur more than once; the counts are stored so that a hot key can be split."""
    counts = materialize(rows.groupBy(*keys).agg(F.count("*").alias("n")), "refinement")
    return rows.join(counts.where("n > 1").drop("n"), keys)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts, ignoring the case of A-Z; the largest id of a group stays.

    Returns one row per row with an id: the id, ``keep_id`` (the id that stays), ``group_size`` and ``kept``.  NULL and
    empty texts are equal.  A repeated row counts in ``group_size`` each time and is marked like its copies; rows
    without an id are left out.

    Only rows that share their length go on to a prefix hash, and only those that share it too have their
    whole text hashed.  The first scan keeps three numbers per row.  Groups are counted before the shuffle.
    """
    text = normalized(F.col(text_col))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), text.alias("text"))
    sized = materialize(rows.select("id", F.octet_length("text").alias("bytes"),
                                    F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix")), "text-sizes")
    open_rows = materialize(_shared(_shared(sized, ["bytes"]), ["bytes", "prefix"]).select("id").distinct(), "open-texts")
    hashed = materialize(rows.join(open_rows, "id", "left_semi").select("id", F.sha2("text", 256).alias("digest")), "text-hashes")
    groups = materialize(hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                         .where("group_size > 1"), "text-groups")
    copies = hashed.join(groups, "digest").select("id", "keep_id", "group_size").distinct()
    keep_id = F.coalesce("keep_id", "id")
    return sized.select("id").join(copies, "id", "left").select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (keep_id == F.col("id")).alias("kept"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts among all documents, with the SHA-256 of every normalised text."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select("doc_id", F.sha2(normalized(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")
