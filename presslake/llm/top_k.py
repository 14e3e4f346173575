"""Exact top-k inner-product search with one ball tree per shard.

Vectors are dealt to shards of bounded size. In each shard a ball tree is built, and each query
visits its nodes in the order of their upper bound ``q.c + |q| r`` until no bound reaches the
current k-th score. Queries first search one shard; the k-th score found there travels with them to
all others, so most of those trees are cut near the root.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presslake.session import materialize

LEAF_ROWS = 64


def integer_components(vector: Column) -> Column:
    """Each component x, as a double, turned into floor(256 * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))


class BallTree:
    """Balls over the rows of ``points``: centre, radius and row range of each node."""

    def __init__(self, points: np.ndarray):
        self.rows = np.arange(len(points))
        self.children: list[tuple[int, int] | None] = []
        self.ranges: list[tuple[int, int]] = []
        centres, radii = [], []
        waiting = [(0, len(points), -1, 0)]
        while waiting:
            start, stop, parent, side = waiting.pop()
            own = points[self.rows[start:stop]]
            centre = own.mean(axis=0)
            away = np.sqrt(((own - centre) ** 2).sum(axis=1))
            node = len(centres)
            centres.append(centre)
            radii.append(away.max())
            self.ranges.append((start, stop))
            self.children.append(None)
            if parent >= 0:
                left, right = self.children[parent] or (0, 0)
                self.children[parent] = (node, right) if side == 0 else (left, node)
            if stop - start > LEAF_ROWS:
                pole = own[away.argmax()]
                other = own[((own - pole) ** 2).sum(axis=1).argmax()]
                middle = (stop - start) // 2
                order = np.argpartition(own @ (other - pole), middle)  # halves also when all points are equal
                self.rows[start:stop] = self.rows[start:stop][order]
                waiting += [(start, start + middle, node, 0), (start + middle, stop, node, 1)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.points = points[self.rows]

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, k: int, floor: float) -> list[tuple[float, int]]:
        """The k best (score, id) with a score of at least ``floor``; ``ids`` follow ``self.points``."""
        bounds = self.centres @ query + math.sqrt(query @ query) * self.radii
        bounds += 1e-9 * (1 + np.abs(bounds))  # rounding must not cut a node that reaches the floor
        bounds = bounds.tolist()
        best: list[tuple[float, int]] = []  # the worst first; of equal scores the larger id is worse
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            start, stop = self.ranges[node]
            scores = self.points[start:stop] @ query
            for i in np.flatnonzero(scores >= floor):
                if ids[start + i] != own:
                    heapq.heappush(best, (scores[i], -int(ids[start + i])))
                    if len(best) > k:
                        heapq.heappop(best)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return [(score, -negative) for score, negative in best]


def _search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best of each shard for the queries sent to it, at or above each query's floor."""

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(shard) and len(asked):
            tree = BallTree(np.stack(shard["vector"].to_numpy()).astype(float))
            ids = shard["vec_id"].to_numpy()[tree.rows]
            for query_id, vector, floor in zip(asked["query_id"], asked["vector"], asked["floor"], strict=True):
                best = tree.search(np.asarray(vector, float), ids, query_id, k, floor)
                found += [(query_id, vec_id, int(score)) for score, vec_id in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["width", "shard", "block"]
    vectors = vectors.select(*keys, "vec_id", "vector")
    queries = queries.select(*keys, "query_id", "vector", "floor")
    queries = queries.toDF(*queries.columns)  # columns of their own: both sides come from one table
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )


def top_k_search(
    vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8192, block_queries: int = 4096
) -> DataFrame:
    """Each query's k highest inner products with all other rows: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers as doubles, so scores are exact); rows
    that meet ``is_query`` are the queries. Equal scores go by the smaller vec_id; fewer than k other
    rows give fewer results. Null or empty vectors and those with null or non-finite components take
    no part, vectors of different lengths never meet, and rows that repeat a vec_id count once, with
    the smallest of their vectors.

    A task holds one shard and one block of queries, whatever the size of the table.
    """
    valid = F.size("vector") > 0
    valid &= ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    rows = vectors.where(F.coalesce(valid, F.lit(False))).where(F.col("vec_id").isNotNull())
    rows = rows.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    rows = materialize(rows, "top_k_vectors")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    shards, blocks = -(-sizes["n"] // shard_rows) or 1, -(-sizes["q"] // block_queries) or 1

    rows = rows.withColumn("width", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    queries = rows.where("is_query").withColumnRenamed("vec_id", "query_id")
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit("block")), F.lit(blocks)))
    candidates = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    near = materialize(_search_shards(candidates, queries.withColumn("floor", F.lit(-math.inf)), k), "top_k_near")
    kth = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    others = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), F.array("shard"))
    sent = queries.join(kth, "query_id", "left").fillna(-math.inf, ["floor"]).withColumn("shard", F.explode(others))

    best = near.union(_search_shards(candidates, sent, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
