"""The documents that match a set of queries best, by a whole-number form of BM25.

Documents are indexed once as their distinct terms with counts. Each task turns its part of the
index into posting lists, in shards of bounded size. For a query, the short lists of a shard are summed
term at a time into one list of partial scores. That list then takes part, as one more list with a
known bound, in a document-at-a-time pass over the long lists: spans of documents, and documents within
them, are skipped when the bounds of the lists that may hold them cannot reach the query's current k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presslake.llm.words import word_blocks
from presslake.session import materialize

SHARD_DOCS = 1 << 16
SPAN = 1 << 12  # documents of a shard that are skipped or scored together
SHORT = 16  # a list is short when it holds less than one document in so many
BLOCK_TERMS = 1 << 18  # query terms that one pass over the index serves

_TERM_BYTES = np.full(256, 32, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)


def _only_terms(texts: pa.Array) -> pa.Array:
    """The texts with every ASCII character but letters and digits turned into a space."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = texts.buffers()
    plain = _TERM_BYTES[np.frombuffer(data, np.uint8)] if data is not None and data.size else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(texts.type, len(texts), [None, ends, pa.py_buffer(plain)], offset=texts.offset)


def index_texts(rows: DataFrame, id_column: str) -> DataFrame:
    """Each text's terms, written to the shared folder: id, n_terms, terms (64-bit hashes) and their counts.

    A term is a longest run of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
    Null and empty texts have none. Rows without an id are left out; repeated ones all stay.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, offsets in word_blocks(_only_terms(batch.column(1))):
                sizes = np.diff(offsets)
                text = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                opens = np.ones(len(hashes), bool)
                opens[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(opens)
                bounds = pa.array(np.searchsorted(text[first], np.arange(len(sizes) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row : row + len(sizes)],
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(bounds, pa.array(hashes[first].view(np.int64))),
                        pa.ListArray.from_arrays(bounds, pa.array(np.diff(first, append=len(hashes)), pa.int32())),
                    ],
                    ["id", "n_terms", "terms", "counts"],
                )

    texts = rows.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), "text")
    return materialize(texts.mapInArrow(terms, "id long, n_terms long, terms array<long>, counts array<int>"), "term_index")


@dataclass
class Queries:
    """A block of queries: query i has terms ``numbers[bounds[i]:bounds[i + 1]]`` of ``vocabulary``, ``times`` each."""

    ids: np.ndarray
    bounds: np.ndarray
    numbers: np.ndarray
    times: np.ndarray
    vocabulary: np.ndarray  # sorted hashes


def _flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and sizes of a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def query_block(rows: DataFrame) -> Queries:
    table = rows.toArrow()
    terms, sizes = _flat(table["terms"])
    vocabulary, numbers = np.unique(terms, return_inverse=True)
    return Queries(table["id"].to_numpy(), np.cumsum([0, *sizes]), numbers, _flat(table["counts"])[0].astype(np.int64), vocabulary)


def _known(terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms the vocabulary holds, and the numbers of those."""
    places = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    held = vocabulary[places] == terms
    return held, places[held]


class Shard:
    """Posting lists of a few documents for the terms of a block of queries, with the score of each posting."""

    def __init__(self, ids, n_terms, document, number, count, weights, mean):
        documents, terms = mean
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        length = 75 + 25 * n_terms * documents // terms
        score = weights[number] * (1_000_000_000 * count // (1000 * count + 12 * length[document]))
        document = place[document]
        order = np.lexsort((document, number))
        self.documents, self.scores = document[order], score[order]
        self.starts = np.searchsorted(number[order], np.arange(len(weights) + 1))
        # The highest score of each list in each span of documents, and where the span begins in the list.
        self.spans = -(-len(ids) // SPAN)
        keys = number[order] * self.spans + self.documents // SPAN
        opens = np.flatnonzero(np.diff(keys, prepend=-1))
        self.span_keys, self.span_starts = keys[opens], np.append(opens, len(keys))
        self.span_best = np.maximum.reduceat(self.scores, opens) if len(opens) else self.scores

    def span(self, number: int, span: int) -> tuple[int, int, int]:
        """First and last posting of one list in one span, and their highest score."""
        key = number * self.spans + span
        at = int(np.searchsorted(self.span_keys, key))
        if at == len(self.span_keys) or self.span_keys[at] != key:
            return 0, 0, 0
        return int(self.span_starts[at]), int(self.span_starts[at + 1]), int(self.span_best[at])

    def search(self, numbers: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Offer all documents to ``best`` that can still enter it."""
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        short = sizes * SHORT < len(self.ids)
        summed = np.zeros(len(self.ids), np.int64)
        for number, n in zip(numbers[short].tolist(), times[short].tolist(), strict=True):
            a, b = self.starts[number], self.starts[number + 1]
            summed[self.documents[a:b]] += n * self.scores[a:b]
        long = list(zip(numbers[~short].tolist(), times[~short].tolist(), strict=True))
        for span in range(self.spans):
            scores = summed[span * SPAN : (span + 1) * SPAN].copy()
            lists = [(n * bound, n, a, b) for number, n in long for a, b, bound in [self.span(number, span)] if b > a]
            lists.sort(reverse=True)
            rest = sum(x[0] for x in lists)
            if int(scores.max()) + rest < best.least:
                continue
            # While documents outside all lists seen so far could enter, every posting counts.
            while lists and rest >= best.least:
                bound, n, a, b = lists.pop(0)
                scores[self.documents[a:b] - span * SPAN] += n * self.scores[a:b]
                rest -= bound
            found = np.flatnonzero(scores + rest >= best.least)
            for bound, n, a, b in lists:  # only the documents still in question are looked up
                places = a + np.searchsorted(self.documents[a:b], found + span * SPAN)
                held = (places < b) & (self.documents[np.minimum(places, b - 1)] == found + span * SPAN)
                scores[found[held]] += n * self.scores[places[held]]
                rest -= bound
                found = found[scores[found] + rest >= best.least]
            best.offer(self.ids[found + span * SPAN], scores[found])


class Best:
    """The k highest scores of one query so far; equal scores go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1  # the score a document needs
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = max(1, int(self.scores[-1]))


def _document_counts(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            found += np.bincount(_known(_flat(batch.column(0))[0], vocabulary)[1], minlength=len(vocabulary))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["number", "documents"])

    counts = index.select("terms").mapInArrow(held, "number long, documents long").groupBy("number").agg(F.sum("documents").alias("n"))
    table = counts.toArrow()  # at most one row a term of the block
    total = np.zeros(len(vocabulary), np.int64)
    total[table["number"].to_numpy()] = table["n"].to_numpy()
    return total


def _search_block(index: DataFrame, queries: Queries, k: int, mean: tuple[int, int], shard_docs: int) -> DataFrame:
    held = _document_counts(index, queries.vocabulary)
    weights = np.array([floor(1000 * log((2 * mean[0] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        parts, size = [], 0
        for batch in batches:
            terms, sizes = _flat(batch.column(2))
            known, numbers = _known(terms, queries.vocabulary)
            document = np.repeat(np.arange(len(sizes)), sizes)[known] + size
            counts = _flat(batch.column(3))[0][known].astype(np.int64)
            parts.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), document, numbers, counts))
            size += len(sizes)
            if size >= shard_docs:
                yield Shard(*map(np.concatenate, zip(*parts, strict=True)), weights, mean)
                parts, size = [], 0
        if parts:
            yield Shard(*map(np.concatenate, zip(*parts, strict=True)), weights, mean)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.ids]
        for shard in shards(batches):
            for i, top in enumerate(best):
                mine = slice(queries.bounds[i], queries.bounds[i + 1])
                shard.search(queries.numbers[mine], queries.times[mine], top)
        for query_id, top in zip(queries.ids.tolist(), best, strict=True):
            if len(top.ids):
                columns = [np.full(len(top.ids), query_id), top.ids, top.scores]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "doc_id", "score"])

    return index.where("n_terms > 0").mapInArrow(search, "query_id long, doc_id long, score long")


def ranked_search(
    documents: DataFrame, queries: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS, shard_docs: int = SHARD_DOCS
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query_id, rank, doc_id, score.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and ``text``. A query's terms count
    as often as they stand in it. Equal scores go to the smaller doc_id. Null and empty texts match nothing;
    rows without an id are left out; each row that repeats an id is ranked by itself. Queries are dealt into
    blocks of about ``block_terms`` terms, and the index is read twice a block.
    """
    index, asked = index_texts(documents, "doc_id"), index_texts(queries, "query_id")
    stats = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    size = asked.agg(F.sum(F.size("terms"))).first()[0]
    found = documents.sparkSession.createDataFrame([], "query_id long, doc_id long, score long")
    blocks = -(-(size or 0) // block_terms) if stats[0] else 0
    for block in range(blocks):
        part = asked.where((F.size("terms") > 0) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
        part = query_block(part.select("id", "terms", "counts"))
        if len(part.ids):
            found = found.unionByName(_search_block(index, part, k, (stats[0], stats[1]), shard_docs))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
