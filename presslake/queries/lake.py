"""Lake jobs: landing, bronze, sinks and scans over the stored article tables.

Each job writes under a fresh folder of the shared working area and reads its output back, so the
returned rows prove what was stored.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from presslake.operators import gold as gd
from presslake.schemas import SILVER
from presslake.sources import lake
from presslake.queries.articles import DEFAULT_AS_OF, enriched, raw, silver
from presslake.session import run_dir
from presslake.sources.compaction import DAY, Landing


def ingest_batch_hourly(spark, tables_dir):
    r = raw(spark, tables_dir)
    root = run_dir(spark, "landing")
    lake.land_hourly(r, root, lake.batch_time(F.col("batch_id"), DEFAULT_AS_OF))
    return lake.folder_counts(spark, root, ["year", "month", "day", "hour"])


def compact_landing(spark, tables_dir):
    """Land the raw batches by hour, merge each day's files, and return the merged days with their file counts."""
    r = raw(spark, tables_dir)
    root = run_dir(spark, "landing")
    lake.land_hourly(r, root, lake.batch_time(F.col("batch_id"), DEFAULT_AS_OF))
    landing = Landing(spark, root, run_dir(spark, "merged"))
    landing.compact()
    return landing.commits().select(*DAY, "rows", "files_before", "files_after").distinct()


def bronze_by_source(spark, tables_dir):
    r = raw(spark, tables_dir)
    root = run_dir(spark, "bronze")
    lake.store_bronze(r, root, DEFAULT_AS_OF)
    counts = lake.folder_counts(spark, root, ["source_key", "year", "month", "day"])
    return counts.groupBy("source_key").agg(F.sum("rows").alias("rows"))


def scan_bronze(spark, tables_dir):
    root = run_dir(spark, "bronze_json")
    lake.write_json(raw(spark, tables_dir), root)
    articles, _ = lake.scan_bronze(spark, root)
    return articles.select("seq", "article_id", "title", "content", "source", "url", "published_at")


def lake_inventory(spark, tables_dir):
    return lake.inventory(spark, tables_dir)


def scan_articles(spark, tables_dir):
    """Enriched articles written as Parquet and as JSON, each read by its path and queried as ``articles``.

    Returns the rows on which both agree, which is all of them as long as neither format loses anything.
    """
    e = enriched(spark, tables_dir, stored=True)
    base = run_dir(spark, "articles")
    lake.write_enriched(e, f"{base}/enriched.parquet")
    lake.write_json(e, f"{base}/enriched")
    found = []
    for path in (f"{base}/enriched.parquet", f"{base}/enriched"):
        lake.read_articles(spark, path, schema=e.schema)
        found.append(spark.sql("SELECT seq, article_id, source, word_count FROM articles"))
    return found[0].intersectAll(found[1])


def sink_json(spark, tables_dir):
    s = silver(spark, tables_dir)
    path = run_dir(spark, "silver_json")
    lake.write_json(s, path)
    lake.write_json(s, path)
    back = spark.read.schema(SILVER).json(path)
    return back.select("seq", "article_id", "title", "content")


def sink_enriched_parquet(spark, tables_dir):
    path = run_dir(spark, "enriched")
    lake.write_enriched(enriched(spark, tables_dir), path)
    back = spark.read.parquet(path)
    return back.groupBy("pub_year", "pub_month", "source").agg(F.count("*").alias("rows"))


def sink_gold_tables(spark, tables_dir):
    gold = gd.gold_tables(silver(spark, tables_dir, stored=True), DEFAULT_AS_OF)
    root = run_dir(spark, "gold")
    lake.write_tables(gold, root)
    back = lake.read_tables(spark, root, list(gold))
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in back.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count("*").alias("rows"))
