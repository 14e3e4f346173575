"""Dashboard data: the top-k panels and headline figures, served from the latest gold snapshot.

Every panel is an ``orderBy().limit()`` over a small gold table, which Spark plans as a
per-partition top-k and a final merge; nothing is sorted in full or collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presslake.operators.warehouse import latest_snapshot

PANELS = ["sources", "timeline", "categories", "keywords"]


def _table(history: DataFrame, table: str, key: str, count: str = "article_count") -> DataFrame:
    return latest_snapshot(history, table).select(F.col("key").alias(key), F.col("article_count").alias(count))


def top_sources(history: DataFrame, n: int = 20) -> DataFrame:
    t = _table(history, "articles_per_source", "source")
    top = t.orderBy(F.col("article_count").desc(), F.col("source")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("article_count").desc(), F.col("source")))
    return top.withColumn("rank", rank)


def timeline(history: DataFrame, n: int = 30) -> DataFrame:
    t = _table(history, "articles_per_day", "date")
    return t.orderBy(F.col("date").desc()).limit(n).orderBy("date")


def top_categories(history: DataFrame, n: int = 8) -> DataFrame:
    t = _table(history, "articles_per_category", "category")
    return t.orderBy(F.col("article_count").desc(), F.col("category")).limit(n)


def top_keywords(history: DataFrame, n: int = 20) -> DataFrame:
    t = _table(history, "top_keywords", "keyword", "frequency")
    return t.orderBy(F.col("frequency").desc(), F.col("keyword")).limit(n)


def kpis(history: DataFrame) -> DataFrame:
    """Headline figures: articles and sources over the top-20 source rows, categories before any cut."""
    src = top_sources(history)
    categories = _table(history, "articles_per_category", "category")
    return src.agg(
        F.coalesce(F.sum("article_count"), F.lit(0)).cast("long").alias("total_articles"),
        F.count("*").alias("total_sources"),
    ).withColumn("total_categories", categories.select(F.count("*")).scalar())


def refresh(spark: SparkSession, history: DataFrame) -> DataFrame:
    """Row counts of every dashboard panel, all from the latest snapshot (zero on an empty warehouse)."""
    panels = {
        "sources": top_sources(history),
        "timeline": timeline(history),
        "categories": top_categories(history),
        "keywords": top_keywords(history),
    }
    parts = [df.select(F.lit(name).alias("panel")) for name, df in panels.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("panel").agg(F.count("*").alias("rows"))
    names = spark.createDataFrame([(p,) for p in PANELS], "panel string")
    return names.join(counts, "panel", "left").select("panel", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
