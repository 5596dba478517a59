"""The corpus pipeline over a small folder of made-up documents, odd rows and clashing columns included."""

import os

import numpy as np
import tokenizers
from pyspark.sql import functions as F

from corpus_pipeline import drop_exact_duplicates, drop_near_duplicates, run

# Made up for the test.
SECRET = "0123456789abcdef" * 2


def test_stages_drop_redact_and_pack(spark, documents, judged_texts, tokenizer_dir, tmp_path):
    texts, toxic = judged_texts
    clean = [k for k, bad in enumerate(toxic) if not bad]
    more = {1000: None, 1001: "", 1002: texts[clean[0]].upper(), 1003: texts[clean[1]] + " ending",
            1004: f"the token = '{SECRET}' was here", None: "a document without an id"}
    docs = documents([*texts, *more.values()], [*range(len(texts)), *more])
    for name in ("id", "kept", "component", "digest", "length"):
        docs = docs.withColumn(name, F.lit("x"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(enumerate(toxic)), "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {*clean[1:], 1001, 1002, 1004, None}
    library = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    text = {r.doc_id: library.decode(np.frombuffer(r.tokens, "<u4")[:-1].tolist()) for r in pieces}
    assert SECRET not in text[1004] and text[1004].startswith("the ") and text[1004].endswith("' was here")
    assert text[clean[2]] == texts[clean[2]] and text[None] == more[None] and text[1001] == ""


def test_repeated_rows_and_reused_ids_keep_one_row_of_each_text(spark, documents):
    long = " ".join(f"word{k}" for k in range(60))
    docs = documents(["same row", "same row", "same row", long, "another text", long + " end", "SAME other", "same OTHER"],
                     [1, 1, 1, 2, 3, 3, 4, 3])
    exact = drop_exact_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in exact.collect()) == [
        (1, "same row"), (2, long), (3, "another text"), (3, long + " end"), (4, "SAME other")]
    near = drop_near_duplicates(spark, exact, "")
    assert sorted((r.doc_id, r.text) for r in near.collect()) == [(1, "same row"), (2, long), (3, "another text"), (4, "SAME other")]
