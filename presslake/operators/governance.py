"""Governance tables: run journal, lineage trail, data catalog and quality log.

All four are append-only event tables. The current state of a run is the latest of its events
(``max_by`` over a partial aggregate, so a run with many retries costs nothing extra), and each
run's trail is ranked inside the run only, a group bounded by the number of stages.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from presslake.operators.silver import as_of_col
from presslake.session import read_stored, run_dir

FINISHED = ["success", "failed"]
ERROR_CHARS = 500
STAGES = ["raw", "bronze", "silver", "enriched", "gold", "warehouse", "quality"]

RUN_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("articles_in", T.LongType()),
        T.StructField("articles_out", T.LongType()),
        T.StructField("notes", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LINEAGE_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("input_ref", T.StringType()),
        T.StructField("output_ref", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# The registered datasets: id, name, layer, what they hold and tags.
CATALOG = [
    ("bronze_articles", "Landed articles", "bronze", "Every scraped article row as it arrived, repeats included", "articles,landing"),
    ("silver_articles", "Clean articles", "silver", "One valid row an article, with clean text, date and language", "articles,clean"),
    ("gold_articles_per_source", "Outlet volumes", "gold", "Number of articles of each outlet", "counts,outlets"),
    ("gold_top_keywords", "Leading keywords", "gold", "Words that lead the keyword lists of most articles", "counts,words"),
    ("gold_news_trends", "Leading categories", "gold", "Largest categories with sample titles and outlets", "counts,categories"),
]
CATALOG_OWNER = "press-data"

CATALOG_ENTRY = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def run_journal(events: DataFrame) -> DataFrame:
    """Current state of each run: the latest (event_time, event_id) event decides its status."""
    latest = F.max_by(F.struct(*[c for c in events.columns]), F.struct("event_time", "event_id"))
    runs = events.groupBy("run_id").agg(latest.alias("last"), F.min("event_time").alias("start_time"))
    done = F.col("last.status").isin(FINISHED)
    ok = F.col("last.status") == "success"
    return runs.select(
        "run_id",
        F.col("last.dag_id").alias("dag_id"),
        F.col("last.status").alias("status"),
        "start_time",
        F.when(done, F.col("last.event_time")).alias("end_time"),
        F.when(ok, F.col("last.articles_in")).cast("long").alias("articles_in"),
        F.when(ok, F.col("last.articles_out")).cast("long").alias("articles_out"),
        F.when(ok, F.col("last.notes")).alias("notes"),
        F.when(F.col("last.status") == "failed", F.substring("last.error", 1, ERROR_CHARS)).alias("error"),
    )


def run_durations(events: DataFrame) -> DataFrame:
    """Whole-second duration and attempt count of every finished run."""
    journal = run_journal(events).filter(F.col("status").isin(FINISHED))
    attempts = (
        events.filter(F.col("status") == "running")
        .groupBy("run_id")
        .agg(F.count_distinct("event_time").alias("attempts"))
    )
    secs = F.col("end_time").cast("long") - F.col("start_time").cast("long")
    return journal.join(attempts, "run_id", "left").select(
        "run_id", secs.alias("duration_seconds"), F.coalesce("attempts", F.lit(0)).alias("attempts")
    )


def first_line(c: Column) -> Column:
    return F.trim(F.substring_index(c, "\n", 1))


def failure_report(events: DataFrame) -> DataFrame:
    """Failed events per DAG and day with the most frequent first error line (ties: smaller text)."""
    failed = events.filter(F.col("status") == "failed").select(
        "dag_id", F.to_date("event_time").alias("day"), "run_id", first_line(F.col("error")).alias("line")
    )
    totals = failed.groupBy("dag_id", "day").agg(
        F.count("*").alias("failures"), F.count_distinct("run_id").alias("runs")
    )
    lines = failed.filter(F.col("line").isNotNull()).groupBy("dag_id", "day", "line").agg(F.count("*").alias("n"))
    top = lines.groupBy("dag_id", "day").agg(
        F.min_by("line", F.struct((-F.col("n")).alias("neg"), F.col("line"))).alias("top_error")
    )
    return totals.join(top, ["dag_id", "day"], "left")


def lineage_trail(log: DataFrame) -> DataFrame:
    """Each run's events in time order, repeated identical rows counted once.

    One sort per run serves both the removal of repeats (adjacent in the order) and the step number.
    """
    order = Window.partitionBy("run_id").orderBy("timestamp", "event_id")
    marked = log.withColumn("_prev", F.lag("event_id").over(order))
    kept = marked.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("event_id"))).drop("_prev")
    return kept.withColumn("step", F.row_number().over(order))


def incomplete_runs(log: DataFrame, last_stage: str = "quality") -> DataFrame:
    """Runs whose trail lacks the last stage: the layer of their latest event and stages logged."""
    trail = lineage_trail(log)
    return (
        trail.groupBy("run_id")
        .agg(
            F.max_by("layer", "step").alias("last_layer"),
            F.count_distinct("layer").alias("stages"),
            F.count_if(F.col("layer") == last_stage).alias("_last"),
        )
        .filter(F.col("_last") == 0)
        .drop("_last")
    )


def lineage_count_drift(log: DataFrame, events: DataFrame) -> DataFrame:
    """Successful runs whose raw/silver lineage counts disagree with the journal's rows in and out."""
    trail = lineage_trail(log)

    def layer_count(layer: str, name: str) -> DataFrame:
        rows = trail.filter(F.col("layer") == layer)
        return rows.groupBy("run_id").agg(F.max_by("record_count", "step").alias(name))

    journal = run_journal(events).filter(F.col("status") == "success")
    j = journal.join(layer_count("raw", "in_lineage"), "run_id", "left").join(
        layer_count("silver", "out_lineage"), "run_id", "left"
    )
    differs = ~F.col("articles_in").eqNullSafe(F.col("in_lineage")) | ~F.col("articles_out").eqNullSafe(F.col("out_lineage"))
    missing = F.col("in_lineage").isNull() | F.col("out_lineage").isNull()
    return j.filter(differs | missing).select("run_id", "articles_in", "in_lineage", "articles_out", "out_lineage")


def derived_datasets(log: DataFrame) -> DataFrame:
    """Every dataset that another one leads to, over any number of links: dataset, derived and the fewest ``steps``.

    The search goes outwards link by link. Each turn joins only the pairs found by the last one with
    the links and keeps those not met before, so loops end by themselves. What a turn finds is
    stored, and the next one reads it, which keeps the plans short however long the chains are.
    """
    spark = log.sparkSession
    base = run_dir(spark, "derived_datasets")
    links = log.select(F.col("input_ref").alias("dataset"), F.col("output_ref").alias("derived")).distinct()
    links.where("dataset != derived").write.parquet(f"{base}/pairs/steps=1")
    pair = "dataset string, derived string"
    links = spark.read.schema(pair).parquet(f"{base}/pairs/steps=1")
    onwards = links.select(F.col("dataset").alias("derived"), F.col("derived").alias("next"))
    newest, steps = links, 1
    while not newest.isEmpty():
        reached = newest.join(onwards, "derived").select("dataset", F.col("next").alias("derived"))
        known = spark.read.schema(pair).parquet(f"{base}/pairs")
        new = reached.where("dataset != derived").distinct().join(known, ["dataset", "derived"], "left_anti")
        steps += 1
        new.write.parquet(f"{base}/pairs/steps={steps}")  # ``known`` was listed before this folder existed
        newest = spark.read.schema(pair).parquet(f"{base}/pairs/steps={steps}")
    return spark.read.schema(f"{pair}, steps int").parquet(f"{base}/pairs")


def quality_history(log: DataFrame, n: int = 10) -> DataFrame:
    return log.orderBy(F.col("checked_at").desc(), F.col("log_id").desc()).limit(n).select(
        "log_id", "run_id", "checked_at", "total", "passed", "score"
    )


def quality_trend_daily(log: DataFrame) -> DataFrame:
    return log.groupBy(F.to_date("checked_at").alias("day")).agg(
        F.count("*").alias("runs"),
        F.sum("total").alias("articles"),
        F.sum("passed").alias("passed"),
        F.avg("score").alias("mean_score"),
    )


def _schema_of(dataset_id: str) -> str:
    from presslake.schemas import BRONZE_ROW, SILVER

    gold = {
        "gold_articles_per_source": "source string, article_count bigint, computed_at timestamp",
        "gold_top_keywords": "keyword string, frequency bigint, computed_at timestamp",
        "gold_news_trends": (
            "category string, article_count bigint, sample_titles array<string>, "
            "sources array<string>, computed_at timestamp"
        ),
    }
    if dataset_id == "bronze_articles":
        schema = BRONZE_ROW
    elif dataset_id == "silver_articles":
        schema = SILVER
    else:
        schema = T.StructType.fromDDL(gold[dataset_id])
    return json.dumps({field.name: field.dataType.simpleString() for field in schema})


def catalog_seed(spark: SparkSession, as_of, owner: str = CATALOG_OWNER) -> DataFrame:
    """The registered datasets with their schemas and no count yet, stamped at ``as_of``."""
    rows = [(i, name, layer, text, owner, tags, _schema_of(i), None) for i, name, layer, text, tags in CATALOG]
    names = ["dataset_id", "name", "layer", "description", "owner", "tags", "schema_json"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", record_count long")
    return df.withColumns({"created_at": as_of_col(as_of), "updated_at": as_of_col(as_of)})


def register(catalog: DataFrame, entries: DataFrame) -> DataFrame:
    """Add entries whose dataset_id is not registered yet; registered entries are left as they are."""
    return catalog.unionByName(entries.join(catalog.select("dataset_id"), "dataset_id", "left_anti"))


def list_datasets(catalog: DataFrame) -> DataFrame:
    return catalog.orderBy("layer", "name")


def get_dataset(catalog: DataFrame, dataset_id: str) -> DataFrame:
    return catalog.filter(F.col("dataset_id") == dataset_id)


def refresh_counts(catalog: DataFrame, counts: DataFrame, as_of) -> DataFrame:
    """Catalog entries with new (dataset_id, record_count) values and update time; others unchanged."""
    c = counts.select("dataset_id", F.col("record_count").alias("_new"), F.lit(True).alias("_hit"))
    j = catalog.join(c, "dataset_id", "left")
    return j.select(
        *[
            (
                F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("record_count")).alias("record_count")
                if col == "record_count"
                else F.when(F.col("_hit"), as_of_col(as_of)).otherwise(F.col("updated_at")).alias("updated_at")
                if col == "updated_at"
                else F.col(col)
            )
            for col in catalog.columns
        ]
    )


class Journal:
    """Append-only run journal and lineage log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _append(self, table: str, rows: list[tuple], schema: T.StructType) -> None:
        self.spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{self.root}/{table}")

    def _next_event(self) -> int:
        stored = read_stored(self.spark, f"{self.root}/run_events")
        return 1 if stored is None else (stored.select(F.max("event_id")).first()[0] or 0) + 1

    def event(self, run_id: str, dag_id: str, status: str, when, articles_in=None, articles_out=None, notes=None, error=None):
        row = (self._next_event(), run_id, dag_id, when, status, articles_in, articles_out, notes, error)
        self._append("run_events", [row], RUN_EVENT)

    def lineage(self, event_id: str, run_id: str, layer: str, operation: str, input_ref: str, output_ref: str, when, count, metadata=None):
        row = (event_id, run_id, layer, operation, input_ref, output_ref, when, count, json.dumps(metadata) if metadata else None)
        self._append("lineage_log", [row], LINEAGE_EVENT)

    def events(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/run_events")

    def lineage_log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/lineage_log")
