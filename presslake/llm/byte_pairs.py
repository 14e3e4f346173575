"""Byte-level byte-pair encoding and decoding.

Spark splits each text by the tokenizer's pattern. The distinct pieces of up to a thousand texts are encoded
once each: a piece starts as one token per byte, and the neighbours of lowest rank are merged until none are
left that a rank knows. Their tokens are then laid out in the order of the pieces.

Token ids travel as bytes, little-endian unsigned 32-bit integers one after another, as token files hold them.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The white space that \s stands for in the tokenizer's pattern, which Java's \s takes for ASCII only.
_SPACE = "\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
PIECES = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
ROWS = 1000  # texts encoded at a time, to keep a task's memory small
Batches = Iterator[pa.RecordBatch]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece; the time grows with its length, not with the square of it."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    ends, starts = list(range(1, size + 1)), list(range(-1, size))  # of the token that starts or ends at a place
    pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue  # one of the two has been merged with another neighbour
        ends[start], ends[middle], starts[end] = end, 0, start
        for a, b in ((starts[start], end), (start, ends[end] if end < size else 0)):
            if 0 <= a < b and piece[a:b] in ranks:
                heappush(pairs, (ranks[piece[a:b]], a, b))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


def _short(batches: Batches) -> Batches:
    return (batch.slice(row, ROWS) for batch in batches for row in range(0, len(batch), ROWS))


def _joined(parts: pa.Array, cuts: np.ndarray) -> pa.Array:
    """Parts from each cut to the next joined into one value. ``parts`` are large binaries just taken from others."""
    ends = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1) if len(parts) else np.zeros(1, np.int64)
    data = parts.buffers()[2] if len(parts) else None
    joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(ends[cuts]), data or pa.py_buffer(b"")])
    return joined.cast(pa.binary())


def _encoder(ranks: dict[bytes, int], kept: list[str]) -> Callable[[Batches], Batches]:
    def encode(batches: Batches) -> Batches:
        for batch in _short(batches):
            lists = batch.column("_pieces")
            coded = lists.flatten().dictionary_encode()
            distinct = coded.dictionary.cast(pa.binary()).to_pylist()
            ids = pa.array((array("I", merge_piece(p, ranks)).tobytes() for p in distinct), pa.large_binary())
            cuts = lists.offsets.to_numpy()
            joined = _joined(ids.take(coded.indices), cuts - cuts[0])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), joined], [*kept, "ids"])
        pa.default_memory_pool().release_unused()  # the worker lives on and serves other stages

    return encode


def _decoder(ranks: dict[bytes, int], kept: list[str]) -> Callable[[Batches], Batches]:
    def decode(batches: Batches) -> Batches:
        contents = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            contents[rank] = token
        contents = pa.array(contents, pa.large_binary())
        for batch in _short(batches):
            texts = batch.column("ids").to_pylist()
            cuts = np.cumsum([0, *(len(t) // 4 for t in texts)])
            parts = contents.take(pa.array(np.frombuffer(b"".join(texts), "<u4")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), _joined(parts, cuts)], [*kept, "decoded"])

    return decode


def _split(documents: DataFrame) -> tuple[DataFrame, list[str]]:
    """``documents`` with the pieces of each text in its place, and the names of the other columns."""
    kept = [c for c in documents.columns if c not in ("text", "ids")]
    pieces = F.coalesce(F.regexp_extract_all("text", F.lit(PIECES), F.lit(0)), F.array().cast("array<string>"))
    return documents.select(*kept, pieces.alias("_pieces")), kept


def _schema(rows: DataFrame, kept: list[str], *added: str) -> T.StructType:
    return T.StructType([rows.schema[c] for c in kept] + [T.StructField(name, T.BinaryType()) for name in added])


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``documents`` with ``ids``, the token ids of each whole ``text``, in its place; none for a null text."""
    pieces, kept = _split(documents)
    return pieces.mapInArrow(_encoder(ranks, kept), _schema(pieces, kept, "ids"))


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that their ``ids`` stand for."""
    kept = [c for c in tokens.columns if c != "decoded"]
    return tokens.mapInArrow(_decoder(ranks, kept), _schema(tokens, kept, "decoded"))


def encode_and_decode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """What :func:`decode_ids` gives for :func:`encode_texts`, in one pass and so with half the Python workers."""
    pieces, kept = _split(documents.drop("decoded"))
    encode, decode = _encoder(ranks, kept), _decoder(ranks, [*kept, "ids"])
    return pieces.mapInArrow(lambda batches: decode(encode(batches)), _schema(pieces, kept, "ids", "decoded"))


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The ids are hashed as little-endian unsigned 32-bit integers. A null text counts as an empty one. Repeated rows
    give repeated results.
    """
    ranks = read_ranks(ranks_path)
    tokens = encode_and_decode(documents.select("doc_id", "text"), ranks)
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
