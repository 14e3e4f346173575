"""Periodic runs of words: stretches that repeat one sequence of words four times or more.

All suffixes of a text are sorted by repeated doubling. Neighbours in that order are then united by
decreasing length of their common prefix, each class keeping its positions in order. Two positions
that become neighbours inside a class at distance d, with a common prefix of at least d words, start
a stretch of period d, and no smaller period fits, because a closer position would have joined first.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from presslake.llm.word_numbers import WordBlock, word_blocks

MIN_WORDS = 6
MIN_REPEATS = 4
# The shortest common prefix that can start a run: five words at distance one.
MIN_PREFIX = MIN_WORDS - 1
OUTPUT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _double(rank: np.ndarray, second: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Refine the ranks of ``active`` positions by ``second``; the positions that still share theirs.

    A rank is the place of a class's first member in the order of all suffixes, so that a position
    that is alone in its class keeps its rank for good.
    """
    keys = rank[active] * (len(rank) + 1) + second
    order = np.argsort(keys, kind="stable")
    keys, members = keys[order], active[order]
    places = np.arange(len(keys))
    opens = np.ones(len(keys), bool)
    opens[1:] = keys[1:] != keys[:-1]
    old = keys // (len(rank) + 1)
    opens_old = np.ones(len(keys), bool)
    opens_old[1:] = old[1:] != old[:-1]
    first, first_old = np.maximum.accumulate(opens * places), np.maximum.accumulate(opens_old * places)
    rank[members] = old + first - first_old
    closes = np.ones(len(keys), bool)
    closes[:-1] = opens[1:]
    return members[~(opens & closes)]


def _neighbours(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order and the common prefix of each with the next, where four words repeat.

    ``words`` differ between texts, so positions of two texts never share a word; ``ends`` holds the
    end of each position's text.
    """
    n = len(words)
    rank = np.zeros(n, np.int64)
    active = _double(rank, words, np.arange(n))
    levels, length, repeated = [rank.astype(np.int32)], 1, active[:0]
    while len(active):
        after = active + length
        inside = after < ends[active]
        active = _double(rank, np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0), active)
        length *= 2
        levels.append(rank.astype(np.int32))
        if length == 4:
            repeated = active
    positions = repeated[np.argsort(rank[repeated])]
    a, b = positions[:-1], positions[1:]
    common = np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        x, y = a + common, b + common
        same = (x < ends[a]) & (y < ends[b])
        same &= levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)]
        common += same * (1 << level)
    return positions, common


def _unite(positions: list[int], common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Kruskal over one class: (position, next position, common prefix) wherever two become neighbours."""
    parent = list(range(len(positions)))
    members = [[p] for p in positions]

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for edge in sorted(range(len(common)), key=common.__getitem__, reverse=True):
        large, small = root(edge), root(edge + 1)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        kept, added, prefix = members[large], members[small], common[edge]
        for i, x in enumerate(added):
            at = bisect_left(kept, x)
            if at and (i == 0 or added[i - 1] < kept[at - 1]):
                yield kept[at - 1], x, prefix
            if at < len(kept) and (i == len(added) - 1 or added[i + 1] > kept[at]):
                yield x, kept[at], prefix
        if len(added) == 1:
            kept.insert(bisect_left(kept, added[0]), added[0])
        else:
            kept += added
            kept.sort()
        parent[small], members[small] = large, []


def _close_classes(positions: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the classes with a common prefix of ``MIN_PREFIX`` words in which a run may start.

    The others have no two positions close enough for their longest common prefix.
    """
    linked = np.concatenate([[False], common >= MIN_PREFIX, [False]])
    opens, closes = np.flatnonzero(~linked[:-1] & linked[1:]), np.flatnonzero(linked[:-1] & ~linked[1:])
    if not len(opens):
        return
    sizes = closes - opens + 1
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(opens)), sizes)
    members = positions[opens[owner] + np.arange(len(owner)) - first[owner]]
    members = members[np.lexsort((members, owner))]
    gaps = np.diff(members, append=0)
    gaps[first + sizes - 1] = len(common) + int(positions.max()) + 1
    nearest = np.minimum.reduceat(gaps, first)
    longest = np.maximum.reduceat(np.append(common, 0), np.stack([opens, closes], axis=1).ravel())[::2]
    close = (MIN_REPEATS - 1) * nearest <= longest
    yield from zip(opens[close].tolist(), closes[close].tolist(), strict=True)


def block_runs(block: WordBlock) -> np.ndarray:
    """All runs of a block's texts as rows (text, start, length, period), by text, start and period."""
    text = block.text_of_word()
    if not len(text):
        return np.zeros((0, 4), np.int64)
    words = np.unique(text * (int(block.numbers.max()) + 1) + block.numbers, return_inverse=True)[1]
    positions, common = _neighbours(words, block.offsets[text + 1])
    seeds = []
    for a, b in _close_classes(positions, common):
        united = _unite(positions[a : b + 1].tolist(), common[a:b].tolist())
        seeds += [s for s in united if (MIN_REPEATS - 1) * (s[1] - s[0]) <= s[2]]
    if not seeds:
        return np.zeros((0, 4), np.int64)
    start, follower, prefix = np.array(seeds, np.int64).T
    period = follower - start
    begins = block.offsets[text[start]]
    # A run starts where the words before both positions differ, else it began earlier.
    whole = (start == begins) | (words[start - 1] != words[follower - 1])
    whole &= prefix + period >= MIN_WORDS
    found = np.stack([text[start], start - begins, prefix + period, period], axis=1)[whole]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def find_runs(documents: DataFrame) -> DataFrame:
    """Every periodic run in each whole text, and the text with each run cut to its first period.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns per row doc_id,
    ``n_words``, ``runs`` (start as a word number from 0, length and period in words, by start, then
    period) and ``collapsed``, the words that stand in no run after its first period, joined by spaces.
    A run has at least six words and four periods, and no word beside it continues it. Null, empty
    and white texts have no run and an empty ``collapsed``. Every row gives a row, also repeated ones. Nothing is
    shuffled; a task holds one block of texts, or one long text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for block in word_blocks(batch.column(1).cast(pa.large_binary()).to_pylist()):
                found = block_runs(block)
                bounds = np.searchsorted(found[:, 0], np.arange(len(block.words) + 1))
                texts = []
                for words, a, b in zip(block.words, bounds[:-1], bounds[1:], strict=True):
                    if a < b:
                        dropped = np.zeros(len(words) + 1, np.int64)
                        _, start, length, period = found[a:b].T
                        np.add.at(dropped, start + period, 1)
                        np.add.at(dropped, start + length, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
                    texts.append(b" ".join(words).decode())
                runs = pa.StructArray.from_arrays([pa.array(c) for c in found[:, 1:].T], fields=list(kind.value_type))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[block.rows.start : block.rows.stop],
                        pa.array(np.diff(block.offsets)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs, type=kind),
                        pa.array(texts),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, OUTPUT)
