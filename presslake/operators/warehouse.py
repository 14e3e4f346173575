"""Star schema: get-or-create dimensions, incremental facts, gold snapshots and the two views.

Tables are Parquet folders under a warehouse root. Loads are append-only and idempotent: new
members are found with anti-joins against what is stored, so a rerun appends nothing. Dimensions
are appended before facts, so a fact never points at a missing member. New ids are assigned by an
unpartitioned window only over the new names of a batch (a small aggregate), never over rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from presslake.functions.dates import ISO_ZONE_SUFFIX, date_key, leading_date, weekday_name
from presslake.operators.gold import share
from presslake.operators.silver import DEFAULT_CATEGORY, as_of_col, first_per_key
from presslake.session import read_stored

# The language dimension: id, code and display name.
LANGUAGES = [
    (1, "fr", "Français"),
    (2, "en", "English"),
    (3, "ar", "العربية"),
    (4, "es", "Español"),
    (5, "de", "Deutsch"),
    (6, "unknown", "Unknown"),
]
UNKNOWN_SOURCE = "unknown"

DIM_SOURCE = "dim_source"
DIM_CATEGORY = "dim_category"
DIM_DATE = "dim_date"
DIM_LANGUAGE = "dim_language"
FACT = "fact_articles"

FACT_COLUMNS = [
    "article_id",
    "title",
    "author",
    "url",
    "content_length",
    "word_count",
    "reading_time",
    "is_long_form",
    "published_at",
    "scraped_at",
    "date_id",
    "source_id",
    "category_id",
    "language_id",
    "loaded_at",
    "seq",
]

# Snapshot history tables: gold table, its key column and its count column.
SNAPSHOT_KEYS = {
    "articles_per_source": ("source", "article_count"),
    "articles_per_day": ("date", "article_count"),
    "articles_per_category": ("category", "article_count"),
    "articles_per_country": ("country", "article_count"),
    "language_distribution": ("language", "article_count"),
    "top_keywords": ("keyword", "frequency"),
    "news_trends": ("category", "article_count"),
}


def language_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        LANGUAGES, "language_id long, language_code string, language_name string"
    )


def dim_date_rows(dates: DataFrame, col: str = "full_date") -> DataFrame:
    """Date-dimension rows for the distinct non-null dates in ``col``."""
    d = dates.select(F.col(col).alias("full_date")).filter(F.col("full_date").isNotNull()).distinct()
    return d.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        weekday_name("full_date").alias("weekday"),
        F.quarter("full_date").alias("quarter"),
    )


def dates_of_keys(facts: DataFrame) -> DataFrame:
    """Dates of the yyyyMMdd keys that facts carry."""
    return facts.select(
        F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("full_date")
    ).filter(F.col("full_date").isNotNull())


def new_members(existing: DataFrame, names: DataFrame, id_col: str, name_col: str, order: str = "seq") -> DataFrame:
    """Batch names missing from a dimension, with ids after the largest existing id.

    ``names`` holds (name, seq, attributes...); the new ids follow the smallest ``order`` value
    (default seq) of first appearance, and the attributes come from that first row.
    """
    extra = [c for c in names.columns if c not in ("name", "seq", order)]
    aggs = [F.min(order).alias("first_seq")]
    if extra:
        aggs.append(F.min_by(F.struct(*extra), order).alias("_first"))
    first_seen = names.groupBy("name").agg(*aggs)
    missing = first_seen.join(existing.select(F.col(name_col).alias("name")), "name", "left_anti")
    max_id = existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    rank = F.row_number().over(Window.orderBy("first_seq", "name"))
    return missing.select(
        (max_id + rank).cast("long").alias(id_col),
        F.col("name").alias(name_col),
        *[F.col(f"_first.{c}").alias(c) for c in extra],
    )


def with_dimension(existing: DataFrame, names: DataFrame, id_col: str, name_col: str, order: str = "seq") -> DataFrame:
    """The dimension after a get-or-create load, with ``is_new`` per entry."""
    added = new_members(existing, names, id_col, name_col, order)
    return existing.select(id_col, name_col, F.lit(False).alias("is_new")).unionByName(
        added.select(id_col, name_col, F.lit(True).alias("is_new"))
    )


def source_names(enriched: DataFrame, order: str = "seq") -> DataFrame:
    """Source names of a batch (null as 'unknown'), with country and language of each row."""
    cols = ["seq"] if order == "seq" else ["seq", order]
    return enriched.select(F.coalesce("source", F.lit(UNKNOWN_SOURCE)).alias("name"), *cols, "country", "language")


def category_names(enriched: DataFrame, order: str = "seq") -> DataFrame:
    cols = ["seq"] if order == "seq" else ["seq", order]
    return enriched.select(F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("name"), *cols)


def fact_rows(
    enriched: DataFrame, sources: DataFrame, categories: DataFrame, languages: DataFrame, as_of, order: str = "seq"
) -> DataFrame:
    """Enriched articles in the fact shape, dimension keys resolved.

    Dimensions are small next to the facts (their size is checked by adaptive execution at run
    time, which broadcasts them when under its threshold and shuffles otherwise).
    """
    e = enriched.select(
        *(["seq"] if order == "seq" else ["seq", order]),
        "article_id",
        "title",
        "author",
        "url",
        F.when(F.coalesce("content_length", F.lit(0)) == 0, F.col("char_count"))
        .otherwise(F.col("content_length"))
        .cast("int")
        .alias("content_length"),
        "word_count",
        F.col("reading_time_min").alias("reading_time"),
        F.coalesce("is_long_form", F.lit(False)).alias("is_long_form"),
        "published_at",
        "scraped_at",
        date_key(leading_date("published_at")).alias("date_id"),
        F.coalesce("source", F.lit(UNKNOWN_SOURCE)).alias("_source"),
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("_category"),
        F.when(F.col("language").isin([c for _, c, _ in LANGUAGES]), F.col("language"))
        .otherwise(F.lit("unknown"))
        .alias("language_code"),
    )
    s = sources.select(F.col("source_name").alias("_source"), "source_id")
    c = categories.select(F.col("category_name").alias("_category"), "category_id")
    lang = languages.select("language_code", "language_id")
    return (
        e.join(s, "_source", "left")
        .join(c, "_category", "left")
        .join(F.broadcast(lang), "language_code", "left")
        .withColumn("loaded_at", as_of_col(as_of))
        .drop("_source", "_category")
    )


def unseen_facts(facts: DataFrame, existing: DataFrame, order: str = "seq") -> DataFrame:
    """Facts to insert: non-null id and title, first version per id, id not yet stored."""
    batch = facts.filter(F.col("article_id").isNotNull() & F.col("title").isNotNull())
    batch = first_per_key(batch, "article_id", [F.col(order)])
    return batch.join(existing.select("article_id"), "article_id", "left_anti")


def daily_by_source(facts: DataFrame, dates: DataFrame, sources: DataFrame) -> DataFrame:
    """Facts per publication day and source through the date and source dimensions (inner joins)."""
    return (
        facts.join(dates.select("date_id", "full_date"), "date_id")
        .join(sources.select("source_id", "source_name"), "source_id")
        .groupBy("full_date", "source_name")
        .agg(F.count("*").alias("article_count"), F.avg("word_count").alias("avg_words"))
    )


def language_share(facts: DataFrame, languages: DataFrame) -> DataFrame:
    """Facts per language through the language dimension, with the share of the joined total."""
    counts = (
        facts.join(F.broadcast(languages), "language_id")
        .groupBy("language_name", "language_code")
        .agg(F.count("*").alias("article_count"))
    )
    total = F.sum("article_count").over(Window.partitionBy())
    return counts.withColumn("percentage", share(F.col("article_count"), total, 2))


def snapshot_rows(gold: dict[str, DataFrame]) -> DataFrame:
    """The gold tables as (table_name, key, article_count, computed_at, payload) history rows."""
    parts = []
    for table, (key, count) in SNAPSHOT_KEYS.items():
        g = gold[table]
        payload = F.to_json(F.struct(*[c for c in g.columns if c not in (key, count, "computed_at")])) if len(
            [c for c in g.columns if c not in (key, count, "computed_at")]
        ) else F.lit(None).cast("string")
        parts.append(
            g.select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key"),
                F.col(count).cast("long").alias("article_count"),
                F.col("computed_at").cast("timestamp").alias("computed_at"),
                payload.alias("payload"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("article_count", T.LongType()),
        T.StructField("computed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


@dataclass
class Warehouse:
    """A star schema stored as Parquet folders under ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        """Whether the table has been written (a readable Parquet folder)."""
        return read_stored(self.spark, self.path(table)) is not None

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        if not self.exists(table):
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path(table))

    def append(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(table))

    def overwrite(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path(table))

    def count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def counts(self, tables: list[str]) -> dict[str, int]:
        """Row counts of several tables in one job (absent tables count 0)."""
        present = [t for t in tables if self.exists(t)]
        out = {t: 0 for t in tables}
        if present:
            parts = [self.read(t).select(F.lit(t).alias("t")) for t in present]
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            out.update({r["t"]: r["n"] for r in union.groupBy("t").agg(F.count("*").alias("n")).collect()})
        return out

    def seed(self, sources: DataFrame, categories: DataFrame, facts: DataFrame) -> None:
        """Store an already loaded star schema: its dimensions, facts and the dates they carry."""
        self.overwrite(DIM_SOURCE, sources)
        self.overwrite(DIM_CATEGORY, categories)
        if "seq" not in facts.columns:
            facts = facts.withColumn("seq", F.lit(None).cast("long"))
        self.overwrite(FACT, facts.select(*FACT_COLUMNS))
        self.overwrite(DIM_DATE, dim_date_rows(dates_of_keys(facts)))

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in [DIM_SOURCE, DIM_CATEGORY, DIM_DATE, DIM_LANGUAGE, FACT] if self.exists(t)}

    def register_views(self) -> None:
        """Expose every stored table to SQL under its own name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def sql(self, text: str) -> DataFrame:
        self.register_views()
        return self.spark.sql(text)


def _dim_schema(id_col: str, name_col: str) -> T.StructType:
    return T.StructType([T.StructField(id_col, T.LongType()), T.StructField(name_col, T.StringType())])


LANGUAGE_SCHEMA = T.StructType(
    [
        T.StructField("language_id", T.LongType()),
        T.StructField("language_code", T.StringType()),
        T.StructField("language_name", T.StringType()),
    ]
)


def conform(rows: DataFrame, like: DataFrame, stamp: Column) -> DataFrame:
    """``rows`` with exactly the columns of a stored table; missing ones are null, created_at is the run clock."""
    have = set(rows.columns)
    cols = []
    for f in like.schema.fields:
        if f.name in have:
            value = F.col(f.name)
            if isinstance(f.dataType, T.TimestampType) and isinstance(rows.schema[f.name].dataType, T.StringType):
                # The clock time as written, as date_id takes it: an offset is dropped, not applied.
                value = F.when(value.contains(":"), F.regexp_replace(value, ISO_ZONE_SUFFIX, "")).otherwise(value)
            cols.append(value.try_cast(f.dataType).alias(f.name))
        elif f.name == "created_at":
            cols.append(stamp.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def load_batch(
    wh: Warehouse, enriched: DataFrame, as_of, gold: dict[str, DataFrame] | None = None, order: str = "seq"
) -> DataFrame:
    """Load one enriched batch: languages, sources, categories, dates, unseen facts, then snapshots.

    Returns (table_name, rows_after, rows_added) per table. Each step reads what is stored, finds
    what is missing with an anti-join and appends it, so loading the same batch twice adds nothing.
    """
    spark = wh.spark
    stamp = as_of_col(as_of)
    batch = enriched.persist()
    tables = [DIM_SOURCE, DIM_CATEGORY, DIM_DATE, DIM_LANGUAGE, FACT]
    before = wh.counts(tables)

    langs = wh.read(DIM_LANGUAGE, LANGUAGE_SCHEMA)
    wh.append(DIM_LANGUAGE, language_dim(spark).join(langs.select("language_code"), "language_code", "left_anti"))

    for table, id_col, name_col, names in [
        (DIM_SOURCE, "source_id", "source_name", source_names(batch, order)),
        (DIM_CATEGORY, "category_id", "category_name", category_names(batch, order)),
    ]:
        stored = wh.read(table, _dim_schema(id_col, name_col))
        added = new_members(stored, names, id_col, name_col, order).withColumn("created_at", stamp)
        wh.append(table, conform(added, stored, stamp) if wh.exists(table) else added)

    days = dim_date_rows(batch.select(leading_date("published_at").alias("full_date")))
    if wh.exists(DIM_DATE):
        days = days.join(wh.read(DIM_DATE).select("date_id"), "date_id", "left_anti")
    wh.append(DIM_DATE, days)

    facts = fact_rows(batch, wh.read(DIM_SOURCE), wh.read(DIM_CATEGORY), wh.read(DIM_LANGUAGE), as_of, order)
    if wh.exists(FACT):
        stored = wh.read(FACT)
        wh.append(FACT, conform(unseen_facts(facts, stored, order), stored, stamp))
    else:
        none = spark.createDataFrame([], "article_id string")
        wh.append(FACT, unseen_facts(facts, none, order).select(*FACT_COLUMNS))

    if gold is not None:
        append_snapshots(wh, gold)

    after = wh.counts(tables)
    batch.unpersist()
    rows = [(t, after[t], after[t] - before[t]) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_after long, rows_added long")


def append_snapshots(wh: Warehouse, gold: dict[str, DataFrame], table: str = "gold_snapshots") -> DataFrame:
    """Append gold rows whose (table, key, computed_at) is not stored yet; return what was appended."""
    rows = snapshot_rows(gold)
    if wh.exists(table):
        stored = wh.read(table).select("table_name", "key", "computed_at")
        rows = rows.join(stored, ["table_name", "key", "computed_at"], "left_anti")
    rows = rows.persist()
    wh.append(table, rows)
    return rows


def latest_snapshot(history: DataFrame, table_name: str) -> DataFrame:
    """The rows of one gold table in its most recent snapshot."""
    t = history.filter(F.col("table_name") == table_name)
    latest = t.select(F.max("computed_at")).scalar()
    return t.filter(F.col("computed_at") == latest)


def batch_order(enriched: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Add ``load_order`` = (rank of the row's batch, seq): batches run by smallest seq, null batch last.

    Ranking runs over one row per batch (an aggregate), never over articles.
    """
    batches = enriched.groupBy(batch_col).agg(F.min("seq").alias("_first"))
    rank = F.row_number().over(Window.orderBy(F.col(batch_col).isNull(), "_first"))
    ranked = batches.select(batch_col, rank.alias("batch_rank"))
    joined = enriched.join(ranked, enriched[batch_col].eqNullSafe(ranked[batch_col]), "left")
    return joined.drop(ranked[batch_col]).withColumn("load_order", F.struct("batch_rank", "seq"))


def replay_batches(wh: Warehouse, enriched: DataFrame, as_of, ledger: str = "loaded_batches") -> list[str]:
    """Load every batch of ``enriched`` on its own, in batch order, skipping batches already loaded.

    The ledger table records each finished batch, so a stopped replay resumes from the first batch
    not loaded. Returns the batch ids loaded by this call.
    """
    spark = wh.spark
    ordered = batch_order(enriched)
    plan = ordered.groupBy("batch_id", "batch_rank").agg(F.count("*").alias("rows")).orderBy("batch_rank")
    done = set()
    if wh.exists(ledger):
        done = {r["batch_key"] for r in wh.read(ledger).select("batch_key").collect()}
    loaded = []
    for row in plan.select("batch_id", "batch_rank").toLocalIterator():
        key = row["batch_id"] if row["batch_id"] is not None else ""
        if key in done:
            continue
        part = ordered.filter(F.col("batch_rank") == row["batch_rank"])
        load_batch(wh, part, as_of, order="load_order")
        wh.append(ledger, spark.createDataFrame([(key, row["batch_rank"])], "batch_key string, batch_rank long"))
        loaded.append(key)
    return loaded
