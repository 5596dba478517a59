"""Byte-level encoding by certain cuts against the tokenizers library, odd texts included."""

import hashlib
import os

import numpy as np
import pytest
import tokenizers

from adlens.llm.byte_pairs import FragmentEncoder, decode_bytes, encode_bytes, encoded_documents

# Made up for the test, with text that depends on what stands around a cut.
TEXTS = [None, "", " ", "  two  spaces ", "Ünïcode 日本語 🎉 text", "wide　　space   x", "line\n\n\nbreak\t tab \n  x",
         "~''s we'll 's x!!'s", "ends with <|endoftext|> inside<|endoftext|>", "\x00\x1c control\x85", "é" * 3000,
         "long words of one text " * 30_000, "a  b   c"]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_ids_equal_the_library(spark, documents, path):
    library = tokenizers.Tokenizer.from_file(path)
    docs = documents(TEXTS).withColumnRenamed("lang", "ids")
    encoded = encode_bytes(docs, path)
    found = {r.doc_id: r.ids for r in encoded.collect()}
    assert found == {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in decode_bytes(encoded, path).collect()} == {k: t or "" for k, t in enumerate(TEXTS)}
    assert encode_bytes(docs.where("false"), path).count() == 0


def test_random_texts_and_ids(path):
    library, encoder, random = tokenizers.Tokenizer.from_file(path), FragmentEncoder(path), np.random.default_rng(5)
    parts = [*" \n\t　  \x85'~!#sdtmlé日ß٣Ⅷ²a1", "'s", "'ll", "<|endoftext|>", "  ", "the"]
    for size in random.integers(1, 12, 3000):
        text = "".join(random.choice(parts, size))
        assert encoder.encode(np.frombuffer(text.encode(), np.uint8)).tolist() == library.encode(text, add_special_tokens=False).ids
    for ids in random.integers(0, 50257, (500, 5)).tolist():
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_a_full_store_of_fragments_is_emptied(path):
    encoder = FragmentEncoder(path)
    encoder.room = 1000
    text = np.frombuffer(b"some different words that do not fit", np.uint8)
    assert encoder.encode(text).tolist() == FragmentEncoder(path).encode(text).tolist() and len(encoder.known) < 7


def test_job_digests(spark, documents, path, tmp_path):
    documents(TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    library = tokenizers.Tokenizer.from_file(path)
    for row in encoded_documents(spark, str(tmp_path)).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
