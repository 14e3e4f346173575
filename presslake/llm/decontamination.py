"""Find benchmark items in documents, also when reworded.

Documents are read as overlapping passages, at least twice as long as the items searched in them, so that an
item of any length lies whole in some passage. An item counts as found when enough of its words, and of its
last part, which holds the answer, stand in one passage in the same order. Such a passage must hold some of
the item's rarest words, however the others were replaced: that bound picks the passages to check and loses none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.llm.words import word_blocks

STEP = 64  # words between passages for items of up to so many words; doubled until an item fits
SPARE = 4  # rare words of an item that a passage must hold to be checked, if the item has so many


def _passages(offsets: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and text of all passages of ``2 * step`` words."""
    words = np.diff(offsets)
    counts = np.where(words > 0, 1 + -(-np.maximum(words - 2 * step, 0) // step), 0)
    text = np.repeat(np.arange(len(words)), counts)
    first = offsets[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    return first, np.minimum(first + 2 * step, offsets[text + 1]), text


def _held(first: np.ndarray, end: np.ndarray, at: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each passage with each of the words in it, once; ``size`` is the number of words there are."""
    pairs = []
    for side in (0, 1):  # a word lies in one or two passages, of even and of odd number
        if len(first) > side:
            own = np.searchsorted(first[side::2], at, "right") - 1
            inside = (own >= 0) & (at < end[side::2][own])
            pairs.append((2 * own[inside] + side) * size + word[inside])
    return np.divmod(np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]).astype(np.int64)), size)


class Vocabulary:
    """The benchmark's words, found in a text by their hash."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.hashes >> np.uint64(42)).astype(np.int64)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words and their numbers."""
        at = np.flatnonzero(self.maybe[(words >> np.uint64(42)).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        right = self.hashes[number] == words[at]
        return at[right], number[right]


def word_places(words: np.ndarray) -> dict[int, int]:
    """The places of each word, one bit for each."""
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and the ``size`` words with these places."""
    full = (1 << size) - 1
    state = full
    for word in words:
        if hit := state & places.get(word, 0):
            state = (state + hit | state - hit) & full
    return size - state.bit_count()


class _Items:
    """Items that are searched in passages of one length."""

    def __init__(self, step: int, ids: list[int], words: list[np.ndarray], held: np.ndarray, min_common: float):
        self.step, self.ids, self.words = step, ids, words
        self.places = [word_places(w) for w in words]
        self.last = [max(len(w) // 3, 1) for w in words]
        self.last_places = [word_places(w[-n:]) for w, n in zip(words, self.last)]
        self.needed = np.zeros(len(words), np.int64)
        item, word, times = [], [], []
        for i, own in enumerate(words):
            missing = len(own) - math.ceil(min_common * len(own) - 1e-9)  # so many words may be replaced
            rare = own[np.argsort(held[own], kind="stable")[: missing + SPARE]]
            self.needed[i] = max(len(rare) - missing, 0)
            unique, counts = np.unique(rare, return_counts=True)
            item.append(np.full(len(unique), i))
            word.append(unique)
            times.append(counts)
        word = np.concatenate(word)
        order = np.argsort(word, kind="stable")
        self.item, self.times = np.concatenate(item)[order], np.concatenate(times)[order]
        self.starts = np.searchsorted(word[order], np.arange(len(held) + 1))

    def candidates(self, first: np.ndarray, end: np.ndarray, at: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All passages and items that can have enough words in common."""
        rare = np.diff(self.starts)[word] > 0
        passage, word = _held(first, end, at[rare], word[rare], len(self.starts))
        counts = self.starts[word + 1] - self.starts[word]
        entry = np.arange(counts.sum()) + np.repeat(self.starts[word] - np.cumsum(counts) + counts, counts)
        pairs, number = np.unique(np.repeat(passage, counts) * len(self.ids) + self.item[entry], return_inverse=True)
        total = np.bincount(number, self.times[entry], len(pairs))
        return np.divmod(pairs[total >= self.needed[pairs % len(self.ids)]], len(self.ids))


def _cosine(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> float:
    """TF-IDF cosine of two lists of words."""
    rows = []
    for words in (a, b):
        unique, counts = np.unique(words, return_counts=True)
        value = (1 + np.log(counts)) * weight[unique]
        rows.append((unique, value / np.linalg.norm(value)))
    _, left, right = np.intersect1d(rows[0][0], rows[1][0], assume_unique=True, return_indices=True)
    return float(rows[0][1][left] @ rows[1][1][right])


def find_benchmark(documents: DataFrame, benchmark: DataFrame, min_common: float = 0.6, block: int = 4096) -> DataFrame:
    """Items found in documents: ``doc_id``, ``item_id``, ``cosine``, ``common`` and ``answer``.

    ``common`` is the share of an item's words that stand in the same order in one passage, ``answer`` that
    share of its last third; both must reach ``min_common``, which is above 0. ``cosine`` compares the benchmark's
    words in the passage with the item by TF-IDF. There is one row for each document and item, with
    the best passage's figures. Items are taken ``block`` at a time against all documents. Null texts and items without words
    are found nowhere, nor are items without an id. Repeated rows count once.
    """
    benchmark = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    size = benchmark.agg(F.count("*").alias("n")).first()["n"]
    blocks = max(-(-size // block), 1)
    number = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_find_block(documents, benchmark.where(number == i).toPandas(), min_common) for i in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _find_block(documents: DataFrame, items: pd.DataFrame, min_common: float) -> DataFrame:
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, cosine double, common double, answer double"
    item_words = [h for _, hashes, offsets in word_blocks(pa.array(items["text"], pa.string())) for h in np.split(hashes, offsets[1:-1])]
    if not any(map(len, item_words)):
        return documents.sparkSession.createDataFrame([], schema)
    vocabulary = Vocabulary(np.concatenate(item_words))
    size = len(vocabulary.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(size, np.int64), 0
        for batch in batches:
            for _, hashes, offsets in word_blocks(batch.column(0)):
                first, end, _ = _passages(offsets, STEP)
                total += len(first)
                held += np.bincount(_held(first, end, *vocabulary.find(hashes), size)[1], minlength=size)
        yield pa.RecordBatch.from_pydict({"word": np.r_[-1, np.arange(size)], "n": np.r_[total, held]})

    counts = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.set_index("word")["n"].reindex(np.arange(-1, size), fill_value=0).to_numpy()
    held = counts[1:]
    weight = np.log(1 + max(int(counts[0]), 1) / np.maximum(held, 1))
    by_step: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for item_id, hashes in zip(items["item_id"].tolist(), item_words):
        if len(hashes):
            ids, words = by_step.setdefault(max(STEP, 1 << (len(hashes) - 1).bit_length()), ([], []))
            ids.append(int(item_id))
            words.append(np.searchsorted(vocabulary.hashes, hashes))
    groups = [_Items(step, ids, words, held, min_common) for step, (ids, words) in by_step.items()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            hits = []
            for row, hashes, offsets in word_blocks(batch.column(1)):
                at, word = vocabulary.find(hashes)
                for group in groups:
                    first, end, text = _passages(offsets, group.step)
                    low, high = np.searchsorted(at, first), np.searchsorted(at, end)
                    previous, words = -1, []
                    for i, j in zip(*(x.tolist() for x in group.candidates(first, end, at, word))):
                        if i != previous:
                            previous, words = i, word[low[i] : high[i]].tolist()
                        length, last = len(group.words[j]), group.last[j]
                        common = common_subsequence(group.places[j], length, words) / length
                        if common >= min_common and (answer := common_subsequence(group.last_places[j], last, words) / last) >= min_common:
                            cosine = _cosine(word[low[i] : high[i]], group.words[j], weight)
                            hits.append((int(doc_ids[row + text[i]]), group.ids[j], cosine, common, answer))
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(hits, columns=["doc_id", "item_id", "cosine", "common", "answer"]).astype({"doc_id": "int64", "item_id": "int64", "cosine": float, "common": float, "answer": float}),
                preserve_index=False,
            )

    hits = texts.mapInArrow(search, schema)
    best = hits.groupBy("doc_id", "item_id").agg(F.max(F.struct("common", "answer", "cosine")).alias("best"))
    return best.select("doc_id", "item_id", "best.cosine", "best.common", "best.answer")
