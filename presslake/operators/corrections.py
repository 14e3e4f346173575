"""Correcting stored articles and dimensions afterwards: batches taken back, double entries merged, addresses unified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslake.functions.text import non_empty, normalize_unicode, normalize_whitespace
from presslake.operators.quality import GATE_SCORE
from presslake.operators.silver import first_per_key
from presslake.sources.versions import VersionedTable


def failed_batches(quality_log: DataFrame, threshold: float = GATE_SCORE) -> DataFrame:
    """Batches whose latest quality summary scores under the gate's threshold."""
    latest = quality_log.groupBy("run_id").agg(F.max_by("score", F.struct("checked_at", "log_id")).alias("score"))
    return latest.where(F.col("score") < threshold).select(F.col("run_id").alias("batch_id"))


def withdraw(versions: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver without the withdrawn batches, what changed) from all valid versions of the articles.

    ``versions`` holds silver rows with their batch_id, repeated articles included. A change is an article
    whose kept version lay in a withdrawn batch: its article_id, that batch_id, old_seq and the new_seq that takes
    its place, null when no valid version is left. Articles without an id are one article.
    """
    marked = versions.join(F.broadcast(batches).withColumn("withdrawn", F.lit(True)), "batch_id", "left")
    kept = first_per_key(marked.where(F.col("withdrawn").isNull()), "article_id").drop("withdrawn")
    # Two smallest numbers an article: no version is moved, and a hot article is reduced before the shuffle.
    good = F.when(F.col("withdrawn").isNull(), F.col("seq"))
    articles = marked.groupBy("article_id").agg(
        F.min(F.struct("seq", "batch_id", "withdrawn")).alias("old"), F.min(good).alias("new_seq")
    )
    changed = articles.where("old.withdrawn").select(
        "article_id", F.col("old.batch_id").alias("batch_id"), F.col("old.seq").alias("old_seq"), "new_seq"
    )
    return kept, changed


def spelling(name: Column) -> Column:
    """What two names must share to be one: their NFC form without outer or repeated white space, in lower case."""
    return F.lower(normalize_whitespace(normalize_unicode(name)))


def merge_members(dimension: VersionedTable, facts: VersionedTable, prefix: str) -> DataFrame:
    """Merge the entries of a dimension that differ only in spelling; the smallest id of each stays.

    Facts of the others move to it before the others go, so a stop in between leaves facts that point at
    entries that exist. Returns every entry as it was: ``member_id``, ``name``, ``kept_id`` and its number
    of ``facts``. A dimension without double entries is not written again.
    """
    member, name = f"{prefix}_id", f"{prefix}_name"
    entries = dimension.read()
    same = Window.partitionBy("_spelling")
    merged = entries.withColumn("_spelling", spelling(F.col(name))).withColumn("kept_id", F.min(member).over(same))
    stored = facts.read()
    counts = stored.groupBy(member).agg(F.count("*").alias("facts"))
    report = merged.join(counts, member, "left").select(
        F.lit(prefix).alias("dimension"),
        F.col(member).alias("member_id"),
        F.col(name).alias("name"),
        "kept_id",
        F.coalesce("facts", F.lit(0)).alias("facts"),
    )
    moved = merged.where(F.col(member) != F.col("kept_id")).select(member, "kept_id")
    if not moved.isEmpty():
        columns = [F.coalesce("kept_id", member).alias(member) if c == member else F.col(c) for c in stored.columns]
        facts.replace(stored.join(moved, member, "left").select(*columns))
        dimension.replace(entries.join(moved, member, "left_anti").select(*entries.columns))
    return report


def address(url: str = "url") -> Column:
    """A URL without its http(s) scheme and without query parameters whose name begins with utm_."""
    bare = F.regexp_replace(url, "^https?://", "")
    path = F.substring_index(bare, "?", 1)
    query = F.substring(bare, F.length(path) + 2, F.length(bare))
    own = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.startswith("utm_")), "&")
    return F.when(own == "", path).otherwise(F.concat(path, F.lit("?"), own))


def article_aliases(silver: DataFrame) -> DataFrame:
    """Every article's address and its ``main_id``: the id that was first seen under this address."""
    rows = silver.where(F.col("article_id").isNotNull() & non_empty("url")).select("article_id", "seq", address().alias("address"))
    main = rows.groupBy("address").agg(F.min_by("article_id", "seq").alias("main_id"))
    return rows.join(main, "address").select("article_id", "address", "main_id")
