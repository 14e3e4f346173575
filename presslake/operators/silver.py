"""Silver stage: clean, validate, language-tag, date-normalise and deduplicate raw articles.

Validation runs before deduplication, so an invalid early copy never hides a later valid one.
Deduplication keeps the smallest ``seq`` per ``article_id``; the ranking filter becomes a
``WindowGroupLimit`` that also runs before the shuffle, so a hot id (one live page re-scraped
every run) is cut down to one row per input partition before it reaches a single task.

That ranking sorts whole texts, so rows are dealt to tasks of bounded size before they are cleaned: a
stored file with few row groups would else be cleaned and sorted by as few tasks, however many rows it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslake.functions.dates import normalize_date
from presslake.functions.text import char_count, clean_columns, detect_language
from presslake.schemas import SILVER_COLUMNS
from presslake.session import materialize

DEFAULT_CATEGORY = "Non classé"
MIN_TITLE_CHARS = 5
MIN_CONTENT_CHARS = 100


def as_of_col(as_of) -> Column:
    """A run clock value (datetime or ISO text) as a timestamp literal in the session zone."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(as_of).replace("T", " ")))


def with_clean_fields(raw: DataFrame) -> DataFrame:
    """Add the cleaned title, author, content and category next to the raw fields."""
    return clean_columns(
        raw, {"_title": "title", "_author": "author", "_content": "content", "_category": "category"}
    )


def _valid_title(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) >= MIN_TITLE_CHARS)


def _valid_content(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) >= MIN_CONTENT_CHARS)


def reject_reason(title: Column, content: Column) -> Column:
    """'title' or 'content' for a row failing validation, null for a valid row."""
    return F.when(~_valid_title(title), F.lit("title")).when(~_valid_content(content), F.lit("content"))


def silver_filter(raw: DataFrame) -> DataFrame:
    """Raw rows whose cleaned title has at least 5 and cleaned content at least 100 code points."""
    c = with_clean_fields(raw)
    return c.filter(_valid_title(F.col("_title")) & _valid_content(F.col("_content"))).drop(
        "_title", "_author", "_content", "_category"
    )


def silver_transform(raw: DataFrame, as_of, keep: list[str] | None = None) -> DataFrame:
    """Valid raw rows in the silver shape; duplicates are kept. ``keep`` carries extra input columns."""
    keep = keep or []
    c = with_clean_fields(raw.hint("rebalance", "seq")).filter(_valid_title(F.col("_title")) & _valid_content(F.col("_content")))
    c = detect_language(c, "_content", "language", out="_language")
    out = c.select(
        "seq",
        "article_id",
        F.col("_title").alias("title"),
        F.col("_author").alias("author"),
        normalize_date("published_at").alias("published_at"),
        F.coalesce(F.col("_category"), F.lit(DEFAULT_CATEGORY)).alias("category"),
        F.col("_content").alias("content"),
        char_count("_content").alias("content_length"),
        "source",
        "url",
        F.col("_language").alias("language"),
        "country",
        "scraped_at",
        as_of_col(as_of).alias("processed_at"),
        F.lit("silver").alias("layer"),
        *keep,
    )
    return out.select(*SILVER_COLUMNS, *keep)


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column] | None = None) -> DataFrame:
    """The first row per key in ``order`` (default ``seq``); null keys form one group."""
    keys = [key] if isinstance(key, str) else key
    order = order or [F.col("seq")]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def silver_dedup(silver: DataFrame) -> DataFrame:
    """One silver row per article_id: the one with the smallest seq."""
    return first_per_key(silver, "article_id")


def silver_articles(raw: DataFrame, as_of) -> DataFrame:
    """Raw articles to deduplicated silver articles."""
    return silver_dedup(silver_transform(raw, as_of))


def reject_flags(raw: DataFrame) -> DataFrame:
    """Each raw row with ``reason`` = 'title', 'content' or null (valid), plus ``seq``, ``source``, ``article_id``."""
    c = clean_columns(raw, {"_title": "title", "_content": "content"})
    return c.select(
        "seq", "article_id", "source", "batch_id", reject_reason(F.col("_title"), F.col("_content")).alias("reason")
    )


def silver_reject_counts(raw: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows per reason ('title', 'content', 'duplicate', 'kept'); each raw row counts once.

    Grouped further by the ``by`` columns when given (null is its own group); the reason itself
    is always decided over the whole input. One aggregate per (group, reason, id) is stored and feeds
    all three counts, so the input is read and cleaned once, and a hot id is collapsed before any
    shuffle. ``duplicate`` is valid rows minus kept rows; no row-level join is needed.
    """
    group = list(by or [])
    flags = reject_flags(raw)
    if not group:
        flags = flags.withColumn("_g", F.lit(0))
        group = ["_g"]
    per_id = flags.groupBy(*group, "reason", "article_id").agg(
        F.count("*").alias("n"), F.min("seq").alias("first_seq")
    )
    per_id = materialize(per_id, "reject_counts")
    invalid = (
        per_id.filter(F.col("reason").isNotNull())
        .groupBy(*group, "reason")
        .agg(F.sum("n").alias("rows"))
    )
    valid = per_id.filter(F.col("reason").isNull())
    survivors = valid.groupBy("article_id").agg(F.min_by(F.struct(*group), "first_seq").alias("g")).select("g.*")
    stats = (
        valid.groupBy(*group)
        .agg(F.sum("n").alias("valid"), F.lit(0).cast("long").alias("kept"))
        .unionByName(survivors.groupBy(*group).agg(F.lit(0).cast("long").alias("valid"), F.count("*").alias("kept")))
        .groupBy(*group)
        .agg(F.sum("valid").alias("valid"), F.sum("kept").alias("kept"))
    )
    kept_rows = stats.select(*group, F.lit("kept").alias("reason"), F.col("kept").alias("rows"))
    dup_rows = stats.select(*group, F.lit("duplicate").alias("reason"), (F.col("valid") - F.col("kept")).alias("rows"))
    out = invalid.unionByName(kept_rows).unionByName(dup_rows).filter(F.col("rows") > 0)
    return out.drop("_g") if not by else out
