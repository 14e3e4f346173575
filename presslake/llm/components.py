"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from presslake.session import materialize, observed


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Distinct ``edges``, written, and their number and the sum of their hashes, taken while writing."""
    seen = Observation()
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    stored = materialize(edges.distinct().observe(seen, F.count("*").alias("links"), digest.alias("digest")), "links")
    links = observed(seen, "links")
    return stored, (links, observed(seen, "digest") if links else 0)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in the links ``a``, ``b``.

    Each round hangs neighbours on the smallest id in sight, first those above a node, then those
    below, until nothing moves. Rounds are written to the shared folder, so lineage stays short. A round shuffles
    the links three times and joins nothing: the driver plans every round anew, and large plans fill its memory.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, state = _stored(edges)
    before = None
    lowest = F.min("b").over(Window.partitionBy("a"))
    while state != before:
        before = state
        both = edges.union(edges.select("b", "a")).withColumn("low", F.least("a", lowest))
        large = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = large.withColumn("low", lowest)
        small = small.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges, state = _stored(small)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
