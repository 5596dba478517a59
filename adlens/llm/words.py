"""Vectorised reading of texts inside Arrow batches: raw UTF-8 bytes and 64-bit hashes of all words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Bytes over 127 belong to letters of other scripts; every other byte that is no ASCII letter separates.
NON_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

BLOCK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def utf8_values(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each value as a view into the batch; NULL gives no bytes."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield raw[start:end]


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """The same work on batches, with which the worker gives back what Arrow has freed.  Workers live on between
    tasks and stages, and would hold that memory while others need it."""
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()
    return wrapped


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class WordHasher:
    """Hashes of the words of a text, ignoring the case of A-Z.

    A word is a longest run of bytes that are not separators.  Its hash is the sum of a random value
    per byte times a power of an odd number, so prefix sums give all words of a text at once.
    """

    def __init__(self, separators: np.ndarray = SPACES):
        self.separators = separators
        self.values = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.values[65:91] = self.values[97:123]
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        powers = np.full(size, _STEP)
        inverse = np.full(size, _STEP_INVERSE)
        powers[0] = inverse[0] = 1
        self.powers, self.inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)

    def _blocks(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Parts of about a megabyte that end at a separator; a longer word stays whole."""
        while len(text) > BLOCK_BYTES:
            cut = BLOCK_BYTES
            while cut < len(text) and not self.separators[text[cut]]:
                cut += 1
            yield text[:cut]
            text = text[cut:]
        yield text

    def _block_hashes(self, text: np.ndarray, stem: int) -> np.ndarray:
        if len(text) > len(self.powers):
            self._grow(1 << int(len(text)).bit_length())
        inside = np.zeros(len(text) + 2, np.int8)
        inside[1:-1] = ~self.separators[text]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.values[text] * self.powers[:len(text)], out=sums[1:])
        if stem:
            ends = np.minimum(ends, starts + stem)
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts] + np.uint64(stem)) if len(starts) else sums[:0]

    def __call__(self, text: np.ndarray, stem: int = 0) -> np.ndarray:
        """Hashes of the words in order, or with ``stem`` of their first so many bytes."""
        parts = [self._block_hashes(part, stem) for part in self._blocks(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, no words none."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, np.uint64)
    for at in range(size):
        total = total * _STEP + words[at:at + runs]
    return np.unique(mixed(total))
