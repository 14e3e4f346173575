"""Token ids of a corpus as seekable zstandard files.

Each file holds documents in ascending order of their id. Its data are independent zstandard
frames of little-endian unsigned 32-bit token ids; a skippable frame with the document index
follows, then a seek table in the format of zstandard's seekable files: a skippable frame with, for
every frame, its compressed size, its decompressed size and the low 32 bits of the XXH64 of its
content. A reader finds a document in the index, then reads and checks only the frame that holds it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from presslake.llm.words import word_spans
from presslake.session import materialize, run_dir

FRAME_IDS = 1 << 18  # ids after which a frame ends with the current document
SEEK_MAGIC, INDEX_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
INDEX = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("n_tokens", "<i8"), ("frame", "<i4"), ("offset", "<i8")])
WORD_SLOTS = 1 << 21  # words whose ids a task keeps


class WordTokens:
    """Ids of whole texts, word by word.

    The tokenizer must lower-case, drop white space and never join ASCII letters, digits and other signs.
    A table of recent words, addressed by their hash, saves encoding a word again. Its size is fixed;
    a word that lost its place is encoded once more when it returns.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.words = np.zeros(WORD_SLOTS, np.uint64)
        self.starts, self.counts = np.zeros(WORD_SLOTS, np.int64), np.zeros(WORD_SLOTS, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _store(self, encoded: list[list[int]], counts: np.ndarray) -> np.ndarray:
        """Keep the words' ids one after another; where each begins."""
        size = int(counts.sum())
        if self.used + size > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * size, np.uint32)])
        self.ids[self.used : self.used + size] = np.fromiter(chain.from_iterable(encoded), np.uint32, size)
        self.used += size
        return self.used - size + np.cumsum(counts) - counts

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text with ``end_id`` after them; a null text has only that one."""
        for _, hashes, offsets, first, last, data in word_spans(texts, by_kind=True):
            if self.used > 8 * WORD_SLOTS:
                self.words[:], self.used = 0, 0
            slots = (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
            new = np.flatnonzero(self.words[slots] != hashes)
            words, at, word_of = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[at]
            raw = data.tobytes()
            encoded = [raw[a:b].decode() for a, b in zip(first[at].tolist(), last[at].tolist(), strict=True)]
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast(encoded, add_special_tokens=False)]
            counts_new = np.fromiter(map(len, encoded), np.int64, len(encoded))
            starts_new = self._store(encoded, counts_new)
            starts, counts = self.starts[slots], self.counts[slots]
            starts[new], counts[new] = starts_new[word_of], counts_new[word_of]
            places = slots[at]
            self.words[places], self.starts[places], self.counts[places] = words, starts_new, counts_new
            ends = np.cumsum(counts)
            picked = self.ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
            cuts = np.concatenate([[0], ends])[offsets]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield np.append(picked[a:b], np.uint32(end_id)).astype("<u4", copy=False)


@cache
def _word_tokens(tokenizer_json: str) -> WordTokens:
    """One table of words for all tasks of a Python worker."""
    return WordTokens(tokenizer_json)


def write_file(uri: str, documents: Iterable[tuple[int, np.ndarray]], frame_ids: int = FRAME_IDS) -> dict | None:
    """Write (doc_id, ids) pairs, given in order, to ``uri``; its manifest row, or None for no documents."""
    store, path = fs.FileSystem.from_uri(uri)
    seek, index, waiting, held, start = [], [], [], 0, 0
    packer = zstandard.ZstdCompressor(level=1)
    out = None

    def end_frame() -> None:
        content = b"".join(x.tobytes() for x in waiting)
        packed = packer.compress(content)
        out.write(packed)
        seek.append(struct.pack("<III", len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        waiting.clear()

    for doc_id, ids in documents:
        if out is None:
            store.create_dir(path.rpartition("/")[0], recursive=True)
            out = store.open_output_stream(path, compression=None)
        index.append((doc_id, start, len(ids), len(seek), held))
        waiting.append(ids)
        held += len(ids)
        start += len(ids)
        if held >= frame_ids:
            end_frame()
            held = 0
    if out is None:
        return None
    if waiting:
        end_frame()
    packed = packer.compress(np.array(index, INDEX).tobytes())
    out.write(struct.pack("<II", INDEX_MAGIC, len(packed)) + packed)
    seek.append(struct.pack("<III", len(packed) + 8, 0, 0))
    table = b"".join(seek) + struct.pack("<IBI", len(seek), 0x80, FOOTER_MAGIC)
    out.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)
    out.close()
    return {"uri": uri, "first_doc": index[0][0], "n_docs": len(index), "n_ids": start}


class TokenFile:
    """Random access to one written file."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or not flags & 0x80:
            raise ValueError(f"{uri} has no seek table")
        table = self.file.read_at(12 * frames, size - 9 - 12 * frames)
        self.frames = np.frombuffer(table, "<u4").reshape(frames, 3)
        ends = np.cumsum(self.frames[:, 0], dtype=np.int64)
        self.starts = ends - self.frames[:, 0]
        packed = self.file.read_at(int(self.frames[-1, 0]) - 8, int(self.starts[-1]) + 8)
        self.index = np.frombuffer(zstandard.decompress(packed), INDEX)

    def frame(self, number: int) -> np.ndarray:
        """The ids in one frame, after a check of its checksum."""
        size, length, checksum = (int(x) for x in self.frames[number])
        content = zstandard.ZstdDecompressor().decompress(self.file.read_at(size, int(self.starts[number])), length)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return np.frombuffer(content, "<u4")

    def document(self, doc_id: int) -> np.ndarray:
        """The ids of one document; only its own frame is read."""
        at = int(np.searchsorted(self.index["doc_id"], doc_id))
        if at == len(self.index) or self.index["doc_id"][at] != doc_id:
            raise KeyError(doc_id)
        row = self.index[at]
        return self.frame(int(row["frame"]))[row["offset"] : row["offset"] + row["n_tokens"]]


def write_token_files(documents: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every whole text and write the ids in ascending doc_id order; returns the manifest.

    The manifest has one row a file: ``uri``, ``first_doc``, ``n_docs``, ``n_ids`` and ``base``, the
    number of ids in all files before it. Files go to ``folder`` (any URI that ``pyarrow.fs`` opens),
    by default a new one in the shared folder. A task that runs again writes a new file, and only
    files in the manifest count, so a lost executor leaves nothing half written in the result. A null text
    has only the end id. Rows without a doc_id are left out; rows that repeat one stay, side by side.
    """
    folder = folder or run_dir(documents.sparkSession, "token_files")
    folder = folder if "://" in folder else folder.replace("file:", "file://", 1) if folder.startswith("file:") else f"file://{folder}"
    ordered = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer_json)

        def encoded() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                yield from zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1), end_id), strict=True)

        row = write_file(f"{folder}/{uuid.uuid4().hex}.zst", encoded())
        if row:
            yield pa.RecordBatch.from_pylist([row])

    manifest = materialize(ordered.mapInArrow(write, "uri string, first_doc long, n_docs long, n_ids long"), "token_manifest")
    before = Window.orderBy("first_doc", "uri").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_digests(manifest: DataFrame) -> DataFrame:
    """Per document of the written files: doc_id, start, n_tokens and the crc32 of its ids' bytes."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for uri, base in zip(files["uri"], files["base"], strict=True):
                file = TokenFile(uri)
                for number in range(len(file.frames) - 1):
                    ids, rows = file.frame(number), file.index[file.index["frame"] == number]
                    sums = [zlib.crc32(ids[r["offset"] : r["offset"] + r["n_tokens"]]) for r in rows]
                    yield pd.DataFrame(
                        {"doc_id": rows["doc_id"], "start": rows["start"] + base, "n_tokens": rows["n_tokens"], "ids_crc32": sums}
                    )

    files = manifest.select("uri", "base").repartition("uri")
    return files.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
