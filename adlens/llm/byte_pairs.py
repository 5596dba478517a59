"""Byte-level BPE encoding of texts cut where no token can span, and decoding."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.packing import BYTE_LEVEL_WORDS
from adlens.llm.words import utf8_values
from adlens.sources.tables import read_table

CACHED_BYTES = 64 << 20
CACHED_FRAGMENT = 64
ENTRY_BYTES = 170
BATCH_TOKENS = 1 << 20

# Last bytes of all white space characters of two or three bytes.
WIDE_SPACE_ENDS = [*range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]


def visible_bytes() -> dict[str, int]:
    """The character that stands for each byte in the files of byte-level tokenizers: itself where it is printable
    and no space, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


def certain_cuts(tokens: Iterable[bytes]) -> np.ndarray:
    """For each pair of bytes whether a text may be cut between them, as a table of 256 x 256.

    Merges only build tokens, so no merge reaches over a pair that occurs inside no token.  Three kinds of such pairs are
    still left whole, because the split into words looks at what lies around them: the bytes of one character, white
    space and what follows it, and anything before an apostrophe.
    """
    cuts = np.ones((256, 256), bool)
    for token in tokens:
        own = np.frombuffer(token, np.uint8)
        cuts[own[:-1], own[1:]] = False
    cuts[:, 0x80:0xC0] = False
    cuts[[*range(9, 14), *range(28, 33), *WIDE_SPACE_ENDS], :] = False
    cuts[:, ord("'")] = False
    return cuts


class FragmentEncoder:
    """Encodes texts fragment by fragment, and keeps the ids of short fragments for their next occurrence.

    Reads files of byte-level BPE tokenizers whose ids follow the order of their merges, as those of the usual ones do.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        words, model, byte_of = parts["pre_tokenizer"] or {}, parts["model"], visible_bytes()
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        plain = words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space") \
            and not parts["normalizer"] and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])
        if not plain or [model["vocab"].get(t) for t in merged] != [*range(256, 256 + len(merged))]:
            raise ValueError(f"{path} is no plain byte-level tokenizer with ids in the order of its merges")
        ranks = {bytes(map(byte_of.__getitem__, t)): model["vocab"][t] for t in [*byte_of, *merged]}
        self.tokenizer = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=added)
        self.spelled = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in added.items()}
        self.added = [t.encode() for t in added]
        self.cuts = certain_cuts(self.spelled.values()).ravel()
        self.known: dict[bytes, bytes] = {}
        self.room = CACHED_BYTES

    def _ids(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        ids = array("i", self.tokenizer.encode(text, allowed_special="all") if any(t in fragment for t in self.added) else
                    self.tokenizer.encode_ordinary(text)).tobytes()
        if len(fragment) <= CACHED_FRAGMENT:
            self.room -= ENTRY_BYTES + len(fragment) + len(ids)
            if self.room < 0:
                self.known.clear()
                self.room = CACHED_BYTES
            self.known[fragment] = ids
        return ids

    def fragments(self, text: np.ndarray) -> list[bytes]:
        """The parts of a text between its certain cuts."""
        if not len(text):
            return []
        pairs = text[:-1].astype(np.uint16) << np.uint16(8) | text[1:]
        edges = [0, *(np.flatnonzero(self.cuts[pairs]) + 1).tolist(), len(text)]
        raw = text.tobytes()
        return [raw[a:b] for a, b in zip(edges, edges[1:])]

    def encode(self, text: np.ndarray) -> np.ndarray:
        """The ids of a text given as UTF-8 bytes."""
        known = self.known.get
        return np.frombuffer(b"".join([known(part) or self._ids(part) for part in self.fragments(text)]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that ids spell; ids without a token spell nothing, and broken characters become U+FFFD."""
        return b"".join([self.spelled.get(i, b"") for i in ids]).decode("utf-8", "replace")


def _encode_batches(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(path)
        for batch in batches:
            first, size, ids = 0, 0, []
            for at, text in enumerate(utf8_values(batch.column(1)), 1):
                ids.append(encoder.encode(text))
                size += len(ids[-1])
                if size > BATCH_TOKENS or at == batch.num_rows:
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, at - first),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], ["id", "ids"])
                    first, size, ids = at, 0, []
    return run


def _decode_batches(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(path)
        for batch in batches:
            texts = [encoder.decode(ids.values.to_pylist()) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *batch.columns[2:]],
                                             ["id", "text", *batch.schema.names[2:]])
    return run


def encode_bytes(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of whole texts by a byte-level BPE tokenizer file, without tokens added around a text.

    Returns one row per row, repeated ones too: the id (NULL stays NULL) and ``ids``.  NULL and empty texts have no ids.
    Strings of special tokens inside a text give those tokens.  The file is read by every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _encode_batches(tokenizer_path), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_bytes(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The text of each list of token ids, special tokens included, as rows of the id, ``text`` and the columns in
    ``keep``; NULL gives NULL."""
    kinds = {c: encoded.schema[c].dataType.simpleString() for c in (id_col, *keep)}
    schema = ", ".join([f"id {kinds[id_col]}", "text string", *(f"`{c}` {kinds[c]}" for c in keep)])
    return encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"), *keep).mapInArrow(
        _decode_batches(tokenizer_path), schema).withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_bytes(read_table(spark, data_dir, "documents"), path)
    digests = encoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                             F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"))
    return decode_bytes(digests, path, keep=("n_tokens", "ids_sha256")).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
