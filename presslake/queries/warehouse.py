"""Warehouse and dashboard jobs: dimensions, facts, snapshots, views and served panels.

The stored ``wh_sources``, ``wh_categories`` and ``wh_facts`` tables are the star schema as
already loaded; a batch is the enriched form of ``raw_articles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.operators import backfill as bf
from presslake.operators import corrections as co
from presslake.operators import gold as gd
from presslake.operators import serving as sv
from presslake.operators import warehouse as wh
from presslake.operators.enrich import enrich_articles
from presslake.operators.silver import first_per_key, silver_transform
from presslake.queries.articles import DEFAULT_AS_OF, enriched, silver, trend_input
from presslake.session import materialize, read_table, run_dir
from presslake.sources.versions import VersionedTable


def stored_warehouse(spark: SparkSession, tables_dir: str, job: str) -> wh.Warehouse:
    """A fresh warehouse folder seeded with the already loaded star schema."""
    w = wh.Warehouse(spark, run_dir(spark, job))
    w.seed(
        read_table(spark, tables_dir, "wh_sources"),
        read_table(spark, tables_dir, "wh_categories"),
        read_table(spark, tables_dir, "wh_facts"),
    )
    return w


def dim_source(spark, tables_dir):
    existing = read_table(spark, tables_dir, "wh_sources")
    return wh.with_dimension(existing, wh.source_names(enriched(spark, tables_dir)), "source_id", "source_name")


def dim_category(spark, tables_dir):
    existing = read_table(spark, tables_dir, "wh_categories")
    return wh.with_dimension(existing, wh.category_names(enriched(spark, tables_dir)), "category_id", "category_name")


def dim_date(spark, tables_dir):
    facts = read_table(spark, tables_dir, "wh_facts")
    from presslake.functions.dates import leading_date

    days = wh.dates_of_keys(facts).unionByName(
        enriched(spark, tables_dir).select(leading_date("published_at").alias("full_date"))
    )
    return wh.dim_date_rows(days)


def fact_articles(spark, tables_dir):
    e = enriched(spark, tables_dir, stored=True)
    sources = wh.with_dimension(read_table(spark, tables_dir, "wh_sources"), wh.source_names(e), "source_id", "source_name")
    categories = wh.with_dimension(
        read_table(spark, tables_dir, "wh_categories"), wh.category_names(e), "category_id", "category_name"
    )
    facts = wh.fact_rows(e, sources, categories, wh.language_dim(spark), DEFAULT_AS_OF)
    return facts.select(
        "article_id",
        "title",
        "url",
        "content_length",
        "word_count",
        "reading_time",
        "is_long_form",
        "date_id",
        "source_id",
        "category_id",
        "language_code",
    )


def fact_incremental_load(spark, tables_dir):
    w = stored_warehouse(spark, tables_dir, "fact_incremental_load")
    wh.load_batch(w, enriched(spark, tables_dir, stored=True), DEFAULT_AS_OF)
    before = read_table(spark, tables_dir, "wh_facts").select("article_id", F.lit(False).alias("_old"))
    facts = w.read(wh.FACT)
    return facts.join(before, "article_id", "left").select(
        "article_id", "source_id", "word_count", F.col("_old").isNull().alias("is_new")
    )


def gold_snapshots(spark, tables_dir):
    w = wh.Warehouse(spark, run_dir(spark, "gold_snapshots"))
    gold = gd.gold_tables(silver(spark, tables_dir, stored=True), DEFAULT_AS_OF)
    added = wh.append_snapshots(w, gold)
    return added.select("table_name", "key", "article_count")


def trends_json(spark, tables_dir):
    t = gd.news_trends(trend_input(spark, tables_dir), DEFAULT_AS_OF)
    return t.select(
        "category", F.to_json("sample_titles").alias("sample_titles_json"), F.to_json("sources").alias("sources_json")
    )


def v_articles_daily_by_source(spark, tables_dir):
    facts = read_table(spark, tables_dir, "wh_facts")
    dates = wh.dim_date_rows(wh.dates_of_keys(facts))
    return wh.daily_by_source(facts, dates, read_table(spark, tables_dir, "wh_sources"))


def v_language_distribution(spark, tables_dir):
    return wh.language_share(read_table(spark, tables_dir, "wh_facts"), wh.language_dim(spark))


def warehouse_load(spark, tables_dir):
    w = stored_warehouse(spark, tables_dir, "warehouse_load")
    articles = silver(spark, tables_dir, stored=True)
    gold = gd.gold_tables(articles, DEFAULT_AS_OF)
    return wh.load_batch(w, enrich_articles(articles, DEFAULT_AS_OF), DEFAULT_AS_OF, gold=gold)


def warehouse_replay_batches(spark, tables_dir):
    """New facts after loading every batch in run order.

    One pass over each batch's own first versions, ordered by (batch rank, seq), equals loading batch by batch.
    """
    w = stored_warehouse(spark, tables_dir, "warehouse_replay_batches")
    raw = read_table(spark, tables_dir, "raw_articles")
    versions = first_per_key(silver_transform(raw, DEFAULT_AS_OF, keep=["batch_id"]), ["batch_id", "article_id"])
    e = materialize(enrich_articles(versions.drop("batch_id"), DEFAULT_AS_OF), "enriched_versions")
    order = wh.batch_order(raw.select("seq", "batch_id"))
    wh.load_batch(w, e.join(order, "seq"), DEFAULT_AS_OF, order="load_order")
    before = read_table(spark, tables_dir, "wh_facts").select("article_id")
    return w.read(wh.FACT).join(before, "article_id", "left_anti").select("article_id", "source_id", "seq")


def warehouse_sql(spark, tables_dir, text: str | None = None):
    """Ad-hoc SQL over the warehouse tables registered under their own names."""
    w = stored_warehouse(spark, tables_dir, "warehouse_sql")
    text = text or (
        "SELECT s.source_name, COUNT(*) AS article_count, AVG(f.word_count) AS avg_words "
        "FROM fact_articles f JOIN dim_source s ON f.source_id = s.source_id "
        "GROUP BY s.source_name"
    )
    return w.sql(text)


# --- dashboard -----------------------------------------------------------------------------


def snapshot_history(spark: SparkSession, tables_dir: str, stored: bool = False) -> DataFrame:
    """Gold rows of one run as snapshot history. A panel filters one table out of the union, and the
    optimiser drops the other tables' branches, so only that table is computed."""
    return wh.snapshot_rows(gd.gold_tables(silver(spark, tables_dir, stored=stored), DEFAULT_AS_OF))


def serve_top_sources(spark, tables_dir):
    return sv.top_sources(snapshot_history(spark, tables_dir))


def serve_timeline(spark, tables_dir):
    return sv.timeline(snapshot_history(spark, tables_dir))


def serve_top_categories(spark, tables_dir):
    return sv.top_categories(snapshot_history(spark, tables_dir))


def serve_top_keywords(spark, tables_dir):
    return sv.top_keywords(snapshot_history(spark, tables_dir))


def serve_kpis(spark, tables_dir):
    return sv.kpis(snapshot_history(spark, tables_dir, stored=True))


def dashboard_refresh(spark, tables_dir):
    """Write the gold snapshots, then serve every panel from the latest stored snapshot."""
    w = wh.Warehouse(spark, run_dir(spark, "dashboard_refresh"))
    wh.append_snapshots(w, gd.gold_tables(silver(spark, tables_dir, stored=True), DEFAULT_AS_OF))
    return sv.refresh(spark, w.read("gold_snapshots", wh.SNAPSHOT_SCHEMA))


def dim_language(spark, tables_dir):
    """The six languages under the ids that facts use, and whether any stored fact has them."""
    used = read_table(spark, tables_dir, "wh_facts").select("language_id").distinct().withColumn("in_use", F.lit(True))
    languages = wh.language_dim(spark).join(used, "language_id", "left")
    return languages.select("language_id", "language_code", "language_name", F.coalesce("in_use", F.lit(False)).alias("in_use"))


def warehouse_backfill(spark, tables_dir):
    """Fill what earlier loads left empty in facts and sources; every fact, and whether it gained a value."""
    base, folder = run_dir(spark, "warehouse_backfill"), tables_dir.rstrip("/")
    columns = ["seq", "article_id", "content_length", "language", "source", "country"]
    articles = materialize(silver(spark, tables_dir).select(*columns), "article_attributes")
    bf.fill_sources(VersionedTable(spark, f"{base}/{wh.DIM_SOURCE}", f"{folder}/wh_sources.parquet"), articles)
    facts = bf.fill_facts(VersionedTable(spark, f"{base}/{wh.FACT}", f"{folder}/wh_facts.parquet"), articles)
    return facts.select("article_id", "content_length", "language_id", "filled")


def dim_source_attributes(spark, tables_dir):
    """Country and language of each new source, taken from its first article."""
    names = wh.source_names(enriched(spark, tables_dir))
    return wh.new_members(read_table(spark, tables_dir, "wh_sources"), names, "source_id", "source_name")


def merge_dimension_members(spark, tables_dir):
    """Load the batch, then merge sources and categories that are stored under several spellings."""
    w = stored_warehouse(spark, tables_dir, "merge_members")
    wh.load_batch(w, enriched(spark, tables_dir, stored=True), DEFAULT_AS_OF)
    facts = VersionedTable(spark, w.path("merged_facts"), w.path(wh.FACT))
    parts = []
    for table, prefix in ((wh.DIM_SOURCE, "source"), (wh.DIM_CATEGORY, "category")):
        parts.append(co.merge_members(VersionedTable(spark, w.path(f"merged_{table}"), w.path(table)), facts, prefix))
    return parts[0].unionByName(parts[1])
