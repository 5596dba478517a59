"""SentencePiece encoding that keeps the source bytes of every piece, and decoding."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.words import utf8_values
from adlens.sources.tables import read_table

SPACE = "▁".encode()
SEGMENT_CHARS = 1 << 16


def message_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(varint(), 8)
        if kind == 0:
            yield field, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, message[at:at + size]
            at += size


class CharacterMap:
    """The compiled normalisation rules of a model: a double-array trie and the replacements.

    Each 32-bit unit of the trie holds a label, the offset of its children and whether a rule ends
    there; the value of a rule is the place of its replacement in the text that follows the trie.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that starts at a byte of the text."""
        if not self.units:
            return None
        found, node = None, self._children(0, self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[end]:
                break
            unit = self.units[node]
            node = self._children(node, unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10) << (8 if unit & 0x200 else 0)


class PieceModel:
    """A SentencePiece model with the byte width of every piece and its normalisation rules."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        model = dict(message_fields(self.processor.serialized_model_proto()))
        rules = dict(message_fields(model.get(3, b"")))
        self.rules = CharacterMap(rules.get(2, b""))
        self.dummy_prefix, self.trims = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        if not rules.get(5, 1):
            raise ValueError("models that keep plain spaces are not supported")
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        self.widths = np.array([1 if self.processor.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.has_bytes = any(map(self.processor.is_byte, range(size)))
        # A space that follows another character always starts a piece, so long texts can be cut there.
        self.can_cut = self.dummy_prefix and not self.trims and not self.rules.units and \
            not any("▁" in p.lstrip("▁") for p in pieces)

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte it comes from."""
        out, source, at = bytearray(), [], 0
        while at < len(text):
            size, new = self.rules.longest(text, at) or (self._width(text[at]), None)
            new = text[at:at + size] if new is None else new
            for k in range(len(new)):
                if new[k] == 32:
                    if not (self.trims and (not out or out.endswith(SPACE))):
                        out += SPACE
                        source += [at] * len(SPACE)
                else:
                    out.append(new[k])
                    source.append(at)
            at += size
        end = len(text)
        while self.trims and out.endswith(SPACE):
            end = source[-1]
            del out[-len(SPACE):], source[-len(SPACE):]
        if self.dummy_prefix and out:
            out[:0] = SPACE
            source[:0] = source[:1] * len(SPACE)
        return bytes(out), np.array([*source, end], np.int64)

    def _plain_source(self, text: np.ndarray) -> np.ndarray:
        """The alignment of ``normalize`` for a model that only rewrites spaces, for all bytes at once."""
        copies = np.where(text == 32, len(SPACE), 1)
        source = np.repeat(np.arange(len(text)), copies)
        return np.concatenate([np.zeros(len(SPACE) * self.dummy_prefix, np.int64), source, [len(text)]])

    @staticmethod
    def _width(first: int) -> int:
        return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4

    def segments(self, text: str) -> Iterator[tuple[str, int]]:
        """Parts of a long text whose encodings join to that of the whole, with the spaces cut between them."""
        start = 0
        while self.can_cut and len(text) - start > SEGMENT_CHARS:
            cut = text.find(" ", start + SEGMENT_CHARS)
            while cut > 0 and text[cut - 1] == " ":
                cut = text.find(" ", cut + 1)
            if cut < 0 or cut + 1 >= len(text):
                break
            yield text[start:cut], 1
            start = cut + 1
        yield text[start:], 0

    def encode(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and the source byte at which each piece starts, ended by the length of the text."""
        ids, starts, at = [], [], 0
        for part, gap in self.segments(text.tobytes().decode()):
            own = np.array(self.processor.encode(part), np.int32)
            size = len(part) if part.isascii() else len(part.encode())
            if self.trims or self.rules.units:
                normal, source = self.normalize(text[at:at + size].tobytes())
                edges = self._edges(own, normal)
            else:
                source, edges = self._plain_source(text[at:at + size]), self._edges(own, b"")
            own_starts = source[edges[:-1]] + at
            if at and len(own_starts):
                own_starts[0] = at - 1  # the space between two parts belongs to the second
            ids.append(own)
            starts.append(own_starts)
            at += size + gap
        return np.concatenate(ids), np.concatenate([*starts, [len(text)]])

    def _edges(self, ids: np.ndarray, normal: bytes) -> np.ndarray:
        if self.has_bytes:
            return np.cumsum([0, *self.widths[ids]]) if len(ids) < 64 else np.concatenate([[0], np.cumsum(self.widths[ids])])
        edges = [0]  # an unknown piece spans everything up to the next known one
        known = [self.processor.id_to_piece(int(i)).encode() if i != self.processor.unk_id() else None for i in ids]
        for at, piece in enumerate(known):
            following = next((p for p in known[at + 1:at + 2] if p), None)
            edges.append(edges[-1] + len(piece) if piece else
                         normal.index(following, edges[-1] + 1) if following else len(normal))
        return np.array(edges)


def _encode_batches(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(path)
        for batch in batches:
            first, size, ids, starts = 0, 0, [], []
            for at, text in enumerate(utf8_values(batch.column(1)), 1):
                own, begin = model.encode(text)
                ids.append(own)
                starts.append(begin)
                size += len(own)
                if size > 1 << 20 or at == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, at - first), _lists(ids), _lists(starts)], ["id", "ids", "starts"])
                    first, size, ids, starts = at, 0, [], []
    return run


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).astype(np.int32)))


def _decode_batches(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = PieceModel(path).processor
        for batch in batches:
            texts = [processor.decode(ids.values.to_pylist()) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *batch.columns[2:]],
                                             ["id", "text", *batch.schema.names[2:]])
    return run


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SentencePiece ids of whole texts with the source bytes of every piece.

    Returns one row per row: the id (NULL stays NULL), ``ids`` and ``starts``.  Piece ``k`` covers the UTF-8 bytes
    ``starts[k]`` up to ``starts[k + 1]`` of the text; ``starts`` has one entry more than ``ids``, the length of the
    text.  The pieces that spell one character in bytes have a byte each.  NULL and empty texts have no ids.
    The model file is read by every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _encode_batches(model_path), f"id {kind}, ids array<int>, starts array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """The text of each list of piece ids, as rows of the id, ``text`` and the columns in ``keep``; NULL gives NULL."""
    kinds = {c: encoded.schema[c].dataType.simpleString() for c in (id_col, *keep)}
    schema = ", ".join([f"id {kinds[id_col]}", "text string", *(f"`{c}` {kinds[c]}" for c in keep)])
    return encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"), *keep).mapInArrow(
        _decode_batches(model_path), schema).withColumnRenamed("id", id_col)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of all documents, with digests of their ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), model)
    digests = encoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                             F.element_at("starts", -1).alias("n_bytes"))
    return decode_ids(digests.withColumn("ids_sha256", F.sha2(F.array_join("ids", ","), 256)), model,
                      keep=("n_tokens", "ids_sha256", "n_bytes")).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"), "n_bytes")
