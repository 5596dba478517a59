"""Token-bag and term operators: term counts, document-frequency filters, tf-idf, chi-square,
token pruning by global, positive-class and per-group counts.

Vocabularies are DataFrames (fitted state stays distributed) and are applied
with joins on the exploded tokens, then bags are rebuilt in their original
order with an ordered collect over one row's own tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import one_row
from adlens.operators.encoding import dense_rank_codes


def term_counts(docs: DataFrame, doc: str, terms: Column) -> DataFrame:
    """``doc, term, n``: occurrences of each term in each document."""
    return (docs.select(doc, F.explode(terms).alias("term")).groupBy(doc, "term")
            .agg(F.count(F.lit(1)).alias("n")))


def document_frequency(counts: DataFrame, term: str = "term") -> DataFrame:
    return counts.groupBy(term).agg(F.count(F.lit(1)).alias("df"))


def filter_by_document_frequency(counts: DataFrame, term: str, min_df: int = 1) -> DataFrame:
    """Keeps terms found in at least ``min_df`` documents."""
    return counts.join(document_frequency(counts, term).filter(F.col("df") >= min_df).select(term), term)


def tfidf(counts: DataFrame, docs: DataFrame, doc: str, term: str, n: str, min_df: int = 1, max_df: float | None = None) -> DataFrame:
    """``tf * (ln((1 + N) / (1 + df)) + 1)`` normalised to unit L2 length per document.

    ``docs`` has one row per document; those without terms count in N too.
    """
    n_docs = one_row(docs.agg(F.count(F.lit(1)).alias("docs")))["docs"]
    df = document_frequency(counts, term)
    cond = F.col("df") >= min_df
    if max_df is not None:
        cond = cond & (F.col("df") <= F.lit(max_df) * n_docs)
    idf = df.filter(cond).select(term, (F.log((1 + n_docs) / (1 + F.col("df"))) + 1).alias("_idf"))
    w = counts.join(idf, term).withColumn("_w", F.col(n) * F.col("_idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(doc)))
    return w.select(doc, term, (F.col("_w") / norm).alias("weight"))


def chi2_select(rows: DataFrame, vocab: DataFrame, doc: str, label: str, percentile: float) -> DataFrame:
    """Chi-square of each term's per-class count sums; ``kept`` marks the top ``percentile`` percent.

    Rows are first counted per (document, class) so a document shown a
    million times joins its terms once per class.
    """
    per_doc = rows.groupBy(doc, label).agg(F.count(F.lit(1)).alias("_rows"))
    classes = per_doc.groupBy(label).agg(F.sum("_rows").alias("_class_rows"))
    # One entry per class: the class and its share of all rows.
    shares = one_row(classes.agg(F.collect_list(F.struct(label, "_class_rows")).alias("c"),
                                 F.sum("_class_rows").alias("all")))
    obs = (per_doc.join(vocab, doc).groupBy("term", label)
           .agg(F.sum(F.col("n") * F.col("_rows")).alias("_o")))
    term_total = obs.groupBy("term").agg(F.sum("_o").alias("_t"))
    grid = (term_total.select("term", "_t", F.inline(shares["c"]))
            .withColumn("_share", F.col("_class_rows") / shares["all"]))
    cells = grid.join(obs, ["term", label], "left").withColumn("_e", F.col("_share") * F.col("_t"))
    chi = cells.groupBy("term").agg(
        F.sum((F.coalesce("_o", F.lit(0)) - F.col("_e")) ** 2 / F.col("_e")).alias("chi2"))
    ranked = dense_rank_codes(chi.withColumn("_g", F.lit(0)).withColumn("_key", F.struct(-F.col("chi2"), "term")),
                              "_g", "_key", "_rank", extra=["term", "chi2"])
    n_terms = one_row(chi.agg(F.count(F.lit(1)).alias("n")))["n"]
    return ranked.select("term", "chi2", (F.col("_rank") < F.ceil(n_terms * percentile / 100.0)).alias("kept"))
