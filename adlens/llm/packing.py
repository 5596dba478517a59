"""Token sequences of a fixed length, packed by minimum bin slack."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.words import returning_memory, utf8_values
from adlens.sources.sinks import materialize
from adlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
CACHED_WORDS = 150_000

# How byte-level tokenizers cut text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class JoinedSpaces(Exception):
    """A space with more white space behind it, whose tokens depend on the text before."""


class EncodedWords(dict):
    """Ids of words that follow a space, encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise JoinedSpaces
        if len(self) > CACHED_WORDS:
            self.clear()
        ids = self[word] = array("I", self.encode(" " + word)).tobytes()
        return ids


class ByteTokenizer:
    """Ids of a byte-level BPE tokenizer file, with an encoded word kept for its next occurrence.

    Such a tokenizer splits texts at spaces that follow a word, so words can be encoded alone.  Texts with
    runs of white space or special tokens are encoded whole.
    """

    def __init__(self, path: str):
        import tokenizers
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.special = [t["content"] for t in parts["added_tokens"]]
        step = parts["pre_tokenizer"] or {}
        self.by_word = step.get("type") == "ByteLevel" and step.get("use_regex", True) and \
            not step.get("add_prefix_space") and not parts["normalizer"] and not any(" " in s for s in self.special)
        ranked = self._by_rank(parts["model"]) if self.by_word else None
        self.words = EncodedWords(ranked.encode_ordinary if ranked else
                                  lambda word: self.tokenizer.encode(word, add_special_tokens=False).ids)

    @staticmethod
    def _by_rank(model: dict):
        """The same encoding by token ranks, several times faster on single words; None if ids don't follow the merges."""
        import tiktoken
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ids = {token: i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if [ids.get(token) for token in merged] != [*range(256, 256 + len(merged))]:
            return None
        known = {*merged, *byte_of}
        return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, special_tokens={},
                                 mergeable_ranks={bytes(map(byte_of.get, t)): i for t, i in ids.items() if t in known})

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not self.by_word or any(s in text for s in self.special):
            return self._whole(text)
        first, *rest = text.split(" ")
        try:
            return self._whole(first) + b"".join(map(self.words.__getitem__, rest))
        except JoinedSpaces:
            return self._whole(text)


def _piece_batches(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = ByteTokenizer(path), np.array([end_id], "<u4").tobytes()
        bucket, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows, pieces, starts, tokens, size = [], [], [], [], 0
            for at, text in enumerate(utf8_values(batch.column(1)), 1):
                ids = tokenizer.encode(text.tobytes().decode()) + end
                cut = len(ids) // 4 % capacity or capacity
                edges = [0, *range(cut, len(ids) // 4 + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    rows.append(at - 1)
                    pieces.append(piece)
                    starts.append(start)
                    tokens.append(ids[4 * start:4 * stop])
                size += len(ids)
                if size > 1 << 22 or at == batch.num_rows:
                    lengths, before = [len(t) // 4 for t in tokens], []
                    for length in lengths:
                        before.append(seen[length])
                        seen[length] += 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                         pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary()), pa.array([bucket] * len(rows), pa.int32()),
                         pa.array(before, pa.int64())], ["id", "piece", "start", "length", "tokens", "bucket", "place"])
                    rows, pieces, starts, tokens, size = [], [], [], [], 0
    return returning_memory(run)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of whole texts, each ended by ``end_id``, in pieces of at most ``capacity`` ids.

    Returns per piece: the id, ``piece`` (from 0), ``start`` (ids of the text before it), ``length`` and ``tokens``
    (little-endian unsigned 32-bit ids); ``bucket`` and ``place`` number the pieces of each length.  Only texts of more than ``capacity`` ids are cut, and only their first piece
    may be shorter.  A NULL or empty text is one piece that holds the end id.  The file is read by every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _piece_batches(tokenizer_path, capacity, end_id),
        f"id {kind}, piece int, start bigint, length bigint, tokens binary, bucket int, place bigint").withColumnRenamed("id", id_col)


def fullest(lengths: list[int], counts: list[int], room: int) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best, as copies per length.

    ``lengths`` ascend.  Bit ``s`` of a set says that the lengths so far can sum to ``s``.  Going back from the longest
    length, each is used as often as the rest of the sum allows, which leaves short ones for later bins.
    """
    limit = (1 << room + 1) - 1
    sums = [1]
    for length, count in zip(lengths, counts):
        reached, left, step = sums[-1], min(count, room // length), 1
        while left:
            step = min(step, left)
            reached |= reached << step * length & limit
            left, step = left - step, step * 2
        sums.append(reached)
    rest, used = sums[-1].bit_length() - 1, {}
    for at in range(len(lengths) - 1, -1, -1):
        copies = min(counts[at], rest // lengths[at])
        while copies and not sums[at] >> rest - copies * lengths[at] & 1:
            copies -= 1
        if copies:
            used[lengths[at]] = copies
            rest -= copies * lengths[at]
    return used


def minimum_slack(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Bins as (copies per length, number of such bins), from the number of pieces of each length.

    Each bin takes the longest piece left and the combination that fills the rest best; the same bin is
    repeated while its pieces last.  The work depends on the capacity, not on the number of pieces.
    """
    left, bins = dict(sorted(histogram.items())), []
    while left:
        longest = max(left)
        left[longest] -= 1
        lengths = [n for n in left if left[n] and n <= capacity - longest]
        used = fullest(lengths, [left[n] for n in lengths], capacity - longest) if lengths else {}
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
        bins.append((used, times))
    return bins


def runs_of_places(bins: list[tuple[dict[int, int], int]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length its runs ``begins, copies, first, offset``, in order.

    From piece number ``begins`` on, ``copies`` pieces at a time go into sequences ``first``, ``first + 1`` and so on, side
    by side from ``offset``.
    """
    taken: dict[int, int] = {}
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    first = 0
    for used, times in bins:
        offset = 0
        for length in sorted(used, reverse=True):
            runs.setdefault(length, []).append((taken.get(length, 0), used[length], first, offset))
            taken[length] = taken.get(length, 0) + times * used[length]
            offset += used[length] * length
        first += times
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces into as few sequences of at most ``capacity`` tokens as minimum bin slack finds.

    Takes rows of ``token_pieces``, with or without their tokens, and gives them ``sequence_id`` and ``offset`` in place of
    ``bucket`` and ``place``; the pieces of a sequence follow each other without gaps.  An empty table gives an empty one.

    The bins are chosen on the driver from the number of pieces per length, at most ``capacity`` numbers whatever
    the input.  Pieces were numbered where they were made, so only counts are shuffled, and no length is too frequent.
    """
    stored = materialize(pieces, "pieces")
    counts = materialize(stored.groupBy("length", "bucket").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = stored.sparkSession.createDataFrame(
        list(runs_of_places(minimum_slack(histogram, capacity)).items()),
        "length bigint, runs array<struct<begins: bigint, copies: bigint, first: bigint, offset: bigint>>")
    numbered = counts.selectExpr("*", "sum(n) OVER (PARTITION BY length ORDER BY bucket) - n AS pieces_before")
    # Of the runs of a length, each bucket keeps the one in which its first piece lies and those that begin later in it.
    own = """filter(runs, (r, i) -> r.begins < pieces_before + n AND coalesce(get(runs, i + 1).begins > pieces_before, true))"""
    before = materialize(numbered.join(runs, "length").selectExpr("length", "bucket", "pieces_before", f"{own} AS runs"), "piece-offsets")
    number = F.col("place") + F.col("pieces_before")
    run = F.element_at(F.filter("runs", lambda r: r["begins"] <= number), -1)
    inside = number - run["begins"]
    sequence = run["first"] + F.floor(inside / run["copies"])
    offset = run["offset"] + inside % run["copies"] * F.col("length")
    return stored.join(before, ["length", "bucket"]).withColumns({"sequence_id": sequence, "offset": offset}).drop(
        "bucket", "place", "pieces_before", "runs")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), path)
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
