"""End-to-end jobs over the stored tables, each writing its layers under a fresh run folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from presslake.operators import enrich as en
from presslake.operators import extract as ex
from presslake.operators import gold as gd
from presslake.operators import governance as gv
from presslake.operators import silver as sv
from presslake.operators import warehouse as wh
from presslake.plans import pipeline as pl
from presslake.queries.articles import DEFAULT_AS_OF, raw, silver
from presslake.schemas import SILVER
from presslake.session import read_table, run_dir
from presslake.sources import lake
from presslake.streaming import events as ev

RUN_ID = "manual__2026-07-01T00:00:00+00:00"


def _seeded_run(spark, tables_dir, job: str, **kw) -> pl.Run:
    run = pl.Run(spark, run_dir(spark, job), kw.pop("run_id", RUN_ID), DEFAULT_AS_OF, **kw)
    run.warehouse.seed(
        read_table(spark, tables_dir, "wh_sources"),
        read_table(spark, tables_dir, "wh_categories"),
        read_table(spark, tables_dir, "wh_facts"),
    )
    return run


def silver_job(spark, tables_dir):
    """Bronze JSON read back with the fixed schema, cleaned, validated, deduplicated, written as silver."""
    base = run_dir(spark, "silver_job")
    lake.write_json(raw(spark, tables_dir), f"{base}/bronze")
    bronze, _ = lake.scan_bronze(spark, f"{base}/bronze")
    lake.write_json(sv.silver_articles(bronze, DEFAULT_AS_OF), f"{base}/silver")
    sv.silver_reject_counts(bronze).write.mode("overwrite").json(f"{base}/rejects")
    out = spark.read.schema(SILVER).json(f"{base}/silver")
    return out.select("seq", "article_id", "title", "language", "published_at", "content_length")


def spark_transform_job(spark, tables_dir):
    """Silver JSON in, enrichment columns added, Parquet partitioned by year, month and source out."""
    base = run_dir(spark, "transform_job")
    lake.write_json(silver(spark, tables_dir), f"{base}/silver")
    s = spark.read.schema(SILVER).json(f"{base}/silver")
    lake.write_enriched(en.enrich_articles(s, DEFAULT_AS_OF), f"{base}/enriched")
    out = lake.read_enriched(spark, f"{base}/enriched")
    return out.select("seq", "word_count", "reading_time_min", "published_at_ts", "pub_year", "pub_month", "is_long_form")


def spark_aggregations_job(spark, tables_dir):
    """The four SQL aggregates over the enriched dataset, each written as its own JSON dataset."""
    base = run_dir(spark, "aggregations_job")
    e = en.enrich_articles(silver(spark, tables_dir), DEFAULT_AS_OF)
    lake.write_enriched(e, f"{base}/enriched.parquet")
    lake.read_enriched(spark, f"{base}/enriched.parquet").createOrReplaceTempView("articles")
    stored = spark.table("articles")
    tables = {
        "source_word_stats": gd.source_word_stats(stored),
        "articles_per_published_day": gd.articles_per_published_day(stored),
        "category_source_counts": gd.category_source_counts(stored),
        "articles_per_language": gd.articles_per_language(stored),
    }
    lake.write_tables(tables, f"{base}/aggregates")
    back = lake.read_tables(spark, f"{base}/aggregates", list(tables))
    parts = [df.select(F.lit(n).alias("name")) for n, df in back.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("name").agg(F.count("*").alias("rows"))


def gold_all(spark, tables_dir):
    """All seven gold tables from one silver input, each written as its own dataset."""
    base = run_dir(spark, "gold_all")
    tables = gd.gold_tables(silver(spark, tables_dir, stored=True), DEFAULT_AS_OF)
    lake.write_tables(tables, base)
    back = lake.read_tables(spark, base, list(tables))
    parts = [df.select(F.lit(n).alias("table_name")) for n, df in back.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count("*").alias("row_count"))


def quality_check_job(spark, tables_dir):
    """All checks on the raw batch: anomalies written, a quality-log row appended, a warning under 70."""
    run = pl.Run(spark, run_dir(spark, "quality_job"), RUN_ID, DEFAULT_AS_OF)
    row = pl.quality_layer(run, raw(spark, tables_dir))
    return spark.createDataFrame(
        [
            (
                row["total"], row["passed"], row["failed"], row["duplicates"], row["score"],
                row["completeness"], row["validity"], row["coherence"], row["warn"],
            )
        ],
        "total long, passed long, failed long, duplicates long, score double, "
        "completeness double, validity double, coherence double, warn boolean",
    )


def medallion_run(spark, tables_dir):
    run = _seeded_run(spark, tables_dir, "medallion_run")
    out = pl.medallion(run, raw(spark, tables_dir))
    return spark.createDataFrame(
        [(out["raw"], out["silver"], out["enriched"], out["quality_score"], out["status"])],
        "raw long, silver long, enriched long, quality_score double, status string",
    )


def rerun_after_failure(spark, tables_dir, stop_after: str = "gold"):
    """A run stopped after ``stop_after``, then rerun with the same id and clock."""
    run = _seeded_run(spark, tables_dir, "rerun", stop_after=stop_after)
    try:
        pl.medallion(run, raw(spark, tables_dir))
    except pl.StageFailure:
        pass
    again = pl.Run(spark, run.root, run.run_id, run.as_of)
    pl.medallion(again, raw(spark, tables_dir))
    facts = again.warehouse.read(wh.FACT)
    dups = facts.groupBy("article_id").count().filter(F.col("count") > 1)
    status = gv.run_journal(again.journal.events()).filter(F.col("run_id") == run.run_id).select("status")
    return facts.agg(F.count("*").alias("facts")).select(
        "facts", dups.select(F.count("*")).scalar().alias("duplicates"), status.scalar().alias("status")
    )


def hourly_scheduled_run(spark, tables_dir):
    """The hourly batch: stored pages extracted, landed and published, then the medallion layers."""
    pages, profiles = read_table(spark, tables_dir, "web_pages"), read_table(spark, tables_dir, "site_profiles")
    run = _seeded_run(spark, tables_dir, "hourly_run")
    extracted = ex.extract_articles(pages, profiles)
    batch = ex.raw_batch(extracted, pages)
    lake.write_json(batch, run.path("scraped"))
    scraped = spark.read.schema(
        "page_id long, article_id string, title string, author string, published_at string, category string, "
        "content string, source string, url string, language string, scraped_at string, country string"
    ).json(run.path("scraped"))
    rows = scraped.withColumn("seq", F.col("page_id")).withColumn("batch_id", F.lit(run.run_id)).drop("page_id")
    extracted_n = rows.count()
    published = ev.publish(ev.envelope(rows, run.as_of), path=run.path("topic"))
    facts_before = run.warehouse.count(wh.FACT)
    out = pl.medallion(run, rows)
    loaded = run.warehouse.count(wh.FACT) - facts_before
    return spark.createDataFrame(
        [(extracted_n, published, out["silver"], loaded, out["quality_score"], out["warn"])],
        "extracted long, published long, silver long, loaded long, quality_score double, warn boolean",
    )
