"""Governance jobs over the stored run journal, lineage log and quality log."""

from __future__ import annotations

from pyspark.sql import functions as F

from presslake.operators import governance as gv
from presslake.operators import gold as gd
from presslake.queries.articles import DEFAULT_AS_OF, raw, silver
from presslake.session import read_table


def run_journal(spark, tables_dir):
    return gv.run_journal(read_table(spark, tables_dir, "run_events"))


def run_durations(spark, tables_dir):
    return gv.run_durations(read_table(spark, tables_dir, "run_events"))


def run_failure_report(spark, tables_dir):
    return gv.failure_report(read_table(spark, tables_dir, "run_events"))


def lineage_events(spark, tables_dir):
    return gv.lineage_trail(read_table(spark, tables_dir, "lineage_log")).select(
        "run_id", "event_id", "step", "layer", "operation", "input_ref", "output_ref", "record_count"
    )


def incomplete_runs(spark, tables_dir):
    return gv.incomplete_runs(read_table(spark, tables_dir, "lineage_log"))


def lineage_count_drift(spark, tables_dir):
    return gv.lineage_count_drift(read_table(spark, tables_dir, "lineage_log"), read_table(spark, tables_dir, "run_events"))


def lineage_impact(spark, tables_dir):
    """For every dataset of the lineage log, all datasets derived from it and the fewest steps to each."""
    return gv.derived_datasets(read_table(spark, tables_dir, "lineage_log"))


def quality_history(spark, tables_dir):
    return gv.quality_history(read_table(spark, tables_dir, "quality_log"))


def quality_trend_daily(spark, tables_dir):
    return gv.quality_trend_daily(read_table(spark, tables_dir, "quality_log"))


def catalog_counts(spark, tables_dir):
    """Catalog entries after a run over the raw batch: counts of bronze, silver and gold outputs."""
    return counted_catalog(spark, tables_dir).select("dataset_id", "record_count", "updated_at")


def data_catalog(spark, tables_dir):
    """Every registered dataset with its texts, schema and row count, by layer and name."""
    catalog = counted_catalog(spark, tables_dir)
    again = gv.register(catalog, gv.catalog_seed(spark, DEFAULT_AS_OF))  # adds nothing that is registered
    columns = ["dataset_id", "layer", "name", "description", "schema_json", "owner", "tags", "record_count", "created_at", "updated_at"]
    return gv.list_datasets(again).select(columns)


def counted_catalog(spark, tables_dir):
    r = raw(spark, tables_dir)
    s = silver(spark, tables_dir, stored=True)
    gold = gd.gold_tables(s, DEFAULT_AS_OF)
    parts = [
        r.select(F.lit("bronze_articles").alias("dataset_id")),
        s.select(F.lit("silver_articles").alias("dataset_id")),
        gold["articles_per_source"].select(F.lit("gold_articles_per_source").alias("dataset_id")),
        gold["top_keywords"].select(F.lit("gold_top_keywords").alias("dataset_id")),
        gold["news_trends"].select(F.lit("gold_news_trends").alias("dataset_id")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("dataset_id").agg(F.count("*").alias("record_count"))
    catalog = gv.catalog_seed(spark, DEFAULT_AS_OF)
    return gv.refresh_counts(catalog, counts, DEFAULT_AS_OF)
