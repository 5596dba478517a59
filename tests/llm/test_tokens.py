"""Piece encoding and packing against the tokenizer libraries, odd texts included."""

import os

import numpy as np
import pytest
import sentencepiece
import tokenizers

from adlens.llm.packing import fullest, minimum_slack, pack, token_pieces
from adlens.llm.pieces import CharacterMap, decode_ids, encode_texts

TEXTS = [None, "", " ", "  two  spaces ", "Ünïcode 日本語 🎉 text", "line\nbreak\t tab \n  x\n y", "a ▁b", "x" * 5000,
         "word " * 40_000, "ends with <|endoftext|> inside", "\x00 control", "a  b   c"]


def test_pieces_equal_the_library_and_cover_the_source(spark, documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_texts(documents(TEXTS), path)
    decoded = {r.doc_id: r.text for r in decode_ids(encoded, path).collect()}
    for row in encoded.collect():
        text = TEXTS[row.doc_id] or ""
        raw = text.encode()
        assert row.ids == library.encode(text)
        assert decoded[row.doc_id] == library.decode(row.ids)
        assert row.starts[-1] == len(raw) and row.starts == sorted(row.starts) and len(row.starts) == len(row.ids) + 1
        if not any(library.is_byte(i) for i in row.ids):
            spans = [raw[a:b].decode().replace(" ", "▁") for a, b in zip(row.starts, row.starts[1:])]
            pieces = [library.id_to_piece(i) for i in row.ids]
            assert spans[1:] == pieces[1:] and pieces[:1] in (spans[:1], ["▁" + s for s in spans[:1]])


def compiled(rules: dict[bytes, bytes]) -> bytes:
    """A character map for rules of single bytes: each has a node below the root and a leaf below that."""
    units, text = [0] * 1024, b""
    units[0] = 256 << 10  # children of the root start at 256
    for place, (source, new) in enumerate(rules.items()):
        node, leaf = 256 ^ source[0], 512 + place
        units[node] = source[0] | 1 << 8 | (node ^ leaf) << 10
        units[leaf] = 1 << 31 | len(text)
        text += new + b"\0"
    trie = np.array(units, "<u4").tobytes()
    return len(trie).to_bytes(4, "little") + trie + text


def test_character_map_finds_rules():
    rules = CharacterMap(compiled({b"A": b"a", b"&": b"and"}))
    assert rules.longest(b"xA&", 1) == (1, b"a") and rules.longest(b"xA&", 2) == (1, b"and") and rules.longest(b"xA&", 0) is None
    assert CharacterMap(b"").longest(b"A", 0) is None


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packing_is_gapless_and_whole(spark, documents, tokenizer_dir, capacity):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = pack(token_pieces(documents(TEXTS), path, capacity), capacity).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in own]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == capacity for r in own[1:]) and [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity and len(ends) <= -(-sum(r.length for r in rows) // capacity) + 1
    assert pack(token_pieces(documents(TEXTS).where("false"), path, capacity), capacity).count() == 0


def test_fullest_combination():
    assert fullest([3, 5, 7], [2, 1, 1], 11) == {3: 2, 5: 1}
    assert fullest([4], [9], 3) == {}
    bins = minimum_slack({6: 2, 4: 2, 5: 4}, 10)
    assert sum(times for _, times in bins) == 4 and all(sum(n * k for n, k in used.items()) == 10 for used, _ in bins)
