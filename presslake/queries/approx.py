"""Approximate aggregates for very large article tables: sketches instead of exact shuffles.

Sketches are built per partition and merged (map-side), so a day, source or category holding a
third of all rows costs one sketch per task, never a gathered group.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from presslake.queries.articles import enriched, raw

# Sketch sizes: 2^14 registers keep the distinct-count error near 0.8%; the quantile sketch keeps
# rank error far below 1% of a group.
HLL_LG_K = 14
KLL_K = 400


def _value(c: str):
    """The value as the sketch sees it: prefixed, so an empty string still counts as a value."""
    return F.concat(F.lit("v"), F.col(c))


def approx_daily_distinct_articles(spark, tables_dir):
    r = raw(spark, tables_dir).filter(F.col("scraped_at").isNotNull())
    return r.groupBy(F.substring("scraped_at", 1, 10).alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_value("article_id"), HLL_LG_K)).alias("approx_articles"),
    )


def approx_sources_per_category(spark, tables_dir):
    """Distinct sources per category from a mergeable sketch; small counts are exact.

    The sketch keeps every distinct value while a group is small, so categories with at most a
    hundred sources get their exact count; larger ones get the estimate.
    """
    e = enriched(spark, tables_dir)
    return e.groupBy("category").agg(
        F.count("*").alias("article_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_value("source"), HLL_LG_K)).alias("approx_sources"),
    )


def approx_word_count_quantiles(spark, tables_dir):
    """Median and 90th percentile of word counts per source from a mergeable quantile sketch."""
    e = enriched(spark, tables_dir)
    sketch = F.kll_sketch_agg_bigint(F.col("word_count").cast("long"), KLL_K)
    g = e.groupBy("source").agg(F.count("*").alias("article_count"), sketch.alias("_s"))
    return g.select(
        "source",
        "article_count",
        F.kll_sketch_get_quantile_bigint("_s", F.lit(0.5)).cast("int").alias("p50"),
        F.kll_sketch_get_quantile_bigint("_s", F.lit(0.9)).cast("int").alias("p90"),
    )
