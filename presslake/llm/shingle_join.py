"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Shingles are 64-bit hashes in one global order. The join never compares all pairs:

1. Documents with equal sets are one class, represented by their smallest id.
2. Shingles of the order's first part are counted over all classes. A class with more shingles of its
   own there than it may lack in a partner has none. This is the single-token index of rare
   shingles: their lists hold one class, so only the number of such shingles matters.
3. The other classes consist mostly of frequent shingles. Their prefix is extended until it holds more
   combinations of neighbouring shingles than two linked sets can differ in, so linked sets share at
   least one combination.
4. Classes that share combinations form clusters. Inside them exact intersections find the links; a cluster
   beyond the size of a block is verified block against block, and only a spanning set of links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.llm.components import connected_components
from presslake.llm.words import mix, word_blocks
from presslake.session import materialize

_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and sorted distinct shingle hashes of the texts (id, text), a few at a time, as whole batches take much memory.

    A text with fewer words is one shingle.
    """
    for batch, (row, hashes, offsets) in ((b, block) for b in batches for block in word_blocks(b.column(1))):
        sets = []
        joined = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for i in range(words):
            joined += hashes[i : i + len(joined)] * _WEIGHTS[i]
        joined = mix(joined)
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            if stop - start >= words:
                sets.append(np.unique(joined[start : stop - words + 1]))
            else:
                own = hashes[start:stop]
                whole = (own * _WEIGHTS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
                sets.append(mix(np.array([whole] if len(own) else [], np.uint64)))
        yield batch.column(0).slice(row, len(sets)), sets


@dataclass
class Similarity:
    """Sets link when their intersection is at least ``share`` percent of their union."""

    share: int
    words: int

    @cached_property
    def tops(self) -> np.ndarray:
        """Largest set size of each level; linked sets are on the same or on neighbouring levels."""
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, tops[-1] * 100 // self.share))
        return np.array(tops)

    def combinations(self, shingles: np.ndarray) -> np.ndarray:
        """Hashes of the combinations of one set, for its own level and the next."""
        found = []
        own = int(np.searchsorted(self.tops, len(shingles)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
        for level in (own, own + 1):
            differ = int((100 - self.share) * 2 * self.tops[level] // (100 + self.share))
            spare = 1 + differ // 16
            count = differ + 1 + spare
            place = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            cuts = np.searchsorted(place, np.arange(count + 1, dtype=np.uint64))
            filled = cuts[1:] > cuts[:-1]
            if count - filled.sum() > spare:  # then so has every partner that shares only empty places
                filled[:] = True
            names = mix(np.arange(count, dtype=np.uint64) + np.uint64(level << 32))
            found.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + names)[filled])
        return np.unique(np.concatenate(found))


def _linked(sets: list[np.ndarray], share: int) -> np.ndarray:
    """For each set, the first set of its component."""
    sizes = np.array([len(s) for s in sets])
    root = np.full(len(sets), -1)
    codes = np.concatenate(sets)
    codes.sort()
    codes = codes[np.append(True, codes[1:] != codes[:-1])]
    tokens = np.concatenate([np.searchsorted(codes, s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    left = np.arange(len(sets))
    flat, bounds = tokens, starts
    mark = np.zeros(len(codes), bool)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        while queue:
            at = queue.pop()
            open_ = root[left] < 0
            if not open_.any():
                break
            if open_.sum() < 0.7 * len(left):  # drop what is settled from the sets still to compare
                left = left[open_]
                flat = np.concatenate([tokens[starts[i] : starts[i] + sizes[i]] for i in left])
                bounds = np.cumsum(sizes[left]) - sizes[left]
            mark[tokens[starts[at] : starts[at] + sizes[at]]] = True
            common = np.add.reduceat(mark[flat], bounds, dtype=np.int64)
            mark[tokens[starts[at] : starts[at] + sizes[at]]] = False
            hit = left[(root[left] < 0) & (100 * common >= share * (sizes[left] + sizes[at] - common))]
            root[hit] = first
            queue += hit.tolist()
    return root


def similar_documents(documents: DataFrame, share: int = 90, words: int = 3, block: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text without
    words is linked with nothing. Rows without a doc_id are left out; rows that repeat a doc_id each give a result.
    """
    rule = Similarity(share, words)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    counted_part = np.uint64(min(2 * (100 - share), 100) * ((1 << 64) // 100) - 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in shingle_sets(batches, words):
            sizes, ones, twos, parts = [], [], [], []
            for shingles in sets:
                mixed = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
                sizes.append(len(shingles))
                ones.append(mixed.sum(dtype=np.uint64))
                twos.append((mixed >> np.uint64(7) ^ shingles).sum(dtype=np.uint64))
                parts.append(shingles[: np.searchsorted(shingles, counted_part)].view(np.int64))
            flat = pa.array(np.concatenate(parts))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            columns = [ids, pa.array(sizes, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (ones, twos))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.ListArray.from_arrays(pa.array(ends), flat)], names=["doc_id", "n_shingles", "one", "two", "part"]
            )

    schema = "doc_id long, n_shingles long, one long, two long, part array<long>"
    described = materialize(texts.mapInArrow(describe, schema), "shingle_sets")
    classes = described.where("n_shingles > 0").groupBy("one", "two", "n_shingles").agg(F.min("doc_id").alias("id"))
    tokens = described.select("one", F.explode("part").alias("token"))
    own = tokens.groupBy("token").agg(F.min("one").alias("one"), F.max("one").alias("other")).where("one = other")
    own = own.groupBy("one").agg(F.count("*").alias("own"))
    lacking = F.expr(f"n_shingles * {100 - share} div 100")
    open_ = classes.join(own, "one", "left").where(F.coalesce("own", F.lit(0)) <= lacking).select("id")

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in shingle_sets(batches, words):
            keys = [rule.combinations(s).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "shingles", "keys"],
            )

    once = texts.join(open_.withColumnRenamed("id", "doc_id"), "doc_id").dropDuplicates(["doc_id"])
    sets = materialize(once.mapInArrow(combine, "id long, shingles binary, keys array<long>"), "open_sets")
    # Spark takes exploded keys and links for as small as the files they come from, and would send them to every
    # executor by way of the driver; the hints have them shuffled instead.
    keys = sets.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    near = keys.join(shared.hint("merge"), "key").select(F.col("id").alias("a"), F.col("low").alias("b"))
    clusters = materialize(connected_components(near), "clusters")

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = clusters.join(sizes.hint("merge"), "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    members = members.withColumn("other", F.explode(others))
    members = members.select("id", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def verify(cluster: pd.DataFrame) -> pd.DataFrame:
        cluster = cluster.sort_values("id")
        root = _linked([np.frombuffer(s, np.uint64) for s in cluster["shingles"]], share)
        ids = cluster["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root]})

    pairs = members.join(sets.select("id", "shingles"), "id").groupBy("component", "x", "y").applyInPandas(verify, "a long, b long")
    linked = connected_components(pairs).withColumnRenamed("component", "lowest")

    found = classes.join(linked.hint("merge"), "id", "left").select("one", "two", F.coalesce("lowest", "id").alias("component_id"))
    rows = described.select("doc_id", "n_shingles", "one", "two").join(found, ["one", "two"], "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
