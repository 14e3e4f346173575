"""Filling the gaps that earlier warehouse loads left, from the articles in the lake.

Stored values never change; only nulls are filled. A run that finds nothing to fill writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.warehouse import LANGUAGES, UNKNOWN_SOURCE
from presslake.session import materialize
from presslake.sources.versions import VersionedTable

UNKNOWN_LANGUAGE_ID = next(i for i, code, _ in LANGUAGES if code == "unknown")


def language_id(code: str = "language"):
    """The dimension id of a detected language code."""
    known = F.create_map(*[F.lit(x) for i, c, _ in LANGUAGES for x in (c, i)])
    return F.coalesce(F.try_element_at(known, F.col(code)), F.lit(UNKNOWN_LANGUAGE_ID)).cast("long")


def fill_facts(facts: VersionedTable, silver: DataFrame) -> DataFrame:
    """Fill null lengths and languages of facts from the silver article with their id; all facts with ``filled``.

    Only facts with a gap are joined; the others pass through in place.
    """
    stored = facts.read()
    gap = F.col("content_length").isNull() | F.col("language_id").isNull()
    found = silver.where(F.col("article_id").isNotNull()).select(
        "article_id", F.col("content_length").alias("_length"), language_id().alias("_language")
    )
    joined = stored.where(gap).join(found, "article_id", "left")
    gains = (F.col("content_length").isNull() & F.col("_length").isNotNull()) | (
        F.col("language_id").isNull() & F.col("_language").isNotNull()
    )
    joined = joined.withColumn("filled", gains).withColumns(
        {"content_length": F.coalesce("content_length", "_length"), "language_id": F.coalesce("language_id", "_language")}
    )
    done = materialize(joined.select(*stored.columns, "filled"), "filled_facts")
    rows = stored.where(~gap).withColumn("filled", F.lit(False)).unionByName(done)
    if not done.where("filled").isEmpty():
        facts.replace(rows.drop("filled"))
    return rows


def fill_sources(sources: VersionedTable, silver: DataFrame) -> None:
    """Fill null country and language of sources from the first silver article that bears their name."""
    stored = sources.read()
    name = F.coalesce("source", F.lit(UNKNOWN_SOURCE)).alias("source_name")
    first = silver.groupBy(name).agg(F.min_by(F.struct("country", "language"), "seq").alias("_first"))
    joined = stored.join(first, "source_name", "left")
    filled = {c: F.coalesce(c, f"_first.{c}") for c in ("country", "language")}
    changed = [F.col(c).isNull() & F.col(f"_first.{c}").isNotNull() for c in filled]
    if not joined.where(changed[0] | changed[1]).isEmpty():
        sources.replace(joined.withColumns(filled).select(*stored.columns))
