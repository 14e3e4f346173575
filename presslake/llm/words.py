"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without a Python loop per word.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. A-Z count as a-z, all other characters as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; one longer text is still hashed whole, on its own. A task needs many times
# as much memory, and a Python worker keeps much of it for the stages that follow.
BLOCK_BYTES = 1 << 18
# Words whose features are computed at once.
NEW_WORDS = 1 << 15

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_CODES[_WHITE] = 0
# Letters, digits and other signs of ASCII; 0 for the apostrophe and all bytes of other characters.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 2
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[48:58] = 3
_KINDS[39] = 0
_BASE = 0x9E3779B97F4A7C15 | 5
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _block(data: np.ndarray, bounds: np.ndarray, by_kind: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    inside = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    if by_kind:
        left, right = _KINDS[data[:-1]], _KINDS[data[1:]]
        edge[1:-1] |= ((left != right) | (left == 3)) & (left > 0) & (right > 0)
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    stop = inside.copy()
    stop[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(start), np.flatnonzero(stop)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_table("up", _BASE, len(data))[: len(data)], out=total[1:])
    words = (total[last + 1] - total[first]) * _power_table("down", pow(_BASE, -1, 1 << 64), len(data))[first]
    return mix(words), np.searchsorted(first, bounds), first, last + 1


def word_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row of the first text, word hashes, word offsets per text) for runs of texts.

    Text i of a run holds ``hashes[offsets[i]:offsets[i + 1]]``. A null text has no words.
    """
    for row, hashes, offsets, _, _, _ in word_spans(texts):
        yield row, hashes, offsets


def word_spans(texts: pa.Array, by_kind: bool = False) -> Iterator[tuple]:
    """As ``word_blocks``, with each word's first and last byte and the bytes they refer to.

    ``by_kind`` also parts words where ASCII letters, digits and other signs meet, and between digits.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        piece = data[ends[row] : ends[stop]]
        bounds = ends[row : stop + 1] - ends[row]
        hashes, offsets, first, last = _block(piece, bounds, by_kind)
        yield row, hashes, offsets, first, last, piece
        row = stop


class Grams:
    """Hashes of runs of bytes within the words of a block."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _power_table("up", _BASE, len(data))[: len(data)], out=self.sums[1:])
        self.down = _power_table("down", pow(_BASE, -1, 1 << 64), len(data))

    def words(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash for each whole word."""
        return mix((self.sums[last] - self.sums[first]) * self.down[first])

    def runs(self, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ``length`` bytes: hash, word, and 1 added for one that begins its word, 2 for one that ends it."""
        counts = np.maximum(last - first - length + 1, 0)
        word = np.repeat(np.arange(len(first)), counts)
        place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = first[word] + place
        grams = (self.sums[at + length] - self.sums[at]) * self.down[at]
        return mix(grams + np.uint64(length)), word, (place == 0) + 2 * (place == counts[word] - 1)


class WordCache:
    """A fixed number of recent words with their feature rows, so that a task computes few of them twice."""

    def __init__(self, width: int, make, slots: int = 1 << 19):
        self.make = make  # (bytes, first, last) of distinct words -> their rows
        self.words = np.zeros(slots, np.uint64)
        self.values = np.zeros((slots, width), np.float32)

    def rows(self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray, data: np.ndarray) -> np.ndarray:
        slots = (hashes % np.uint64(len(self.words))).astype(np.int64)
        new = np.flatnonzero(self.words[slots] != hashes)
        out = self.values[slots]
        if len(new):
            words, at, word_of = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[at]
            # A part of the words at a time, because the runs of characters in a word outweigh it many times.
            parts = [at[i : i + NEW_WORDS] for i in range(0, len(at), NEW_WORDS)]
            made = np.concatenate([self.make(data, first[p], last[p]) for p in parts])
            out[new] = made[word_of]
            self.words[slots[at]], self.values[slots[at]] = words, made
        return out
