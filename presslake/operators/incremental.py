"""Gold counts kept current batch by batch.

An update cleans and counts only batches it has not seen. It stores the ids of articles it counted first
and what it adds to each count; counts are sums, so the present state is the sum of all updates. Both count from the
moment the update's commit, one small file with the batches it took in, is added. A stopped or
repeated update therefore changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presslake.operators.gold import KEYWORDS_PER_ARTICLE, UNKNOWN, article_top_keywords, day_bucket, with_keywords
from presslake.operators.silver import first_per_key, silver_transform
from presslake.session import materialize, read_stored

COUNTS = "table_name string, key string, article_count long, raised struct<no_batch: boolean, first_seq: long, batch_id: string>"


class IncrementalGold:
    """Counts per source, day, category, country, language and keyword, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of):
        self.spark, self.root, self.as_of = spark, root.rstrip("/"), as_of

    def _commits(self) -> DataFrame:
        """One row per batch taken in, with the update that did it."""
        found = read_stored(self.spark, f"{self.root}/commits")
        return self.spark.createDataFrame([], "update string, batch_id string") if found is None else found

    def _committed(self, table: str, schema: str) -> DataFrame:
        """What finished updates stored in ``table``; folders of stopped ones are skipped."""
        updates = [r[0] for r in self._commits().select("update").distinct().collect()]  # one row an update
        if not updates:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(T.StructType.fromDDL(schema)).parquet(*[f"{self.root}/{table}/{u}" for u in updates])

    def update(self, rows: DataFrame) -> int:
        """Take in all batches of ``rows`` that are new; returns how many.

        ``rows`` are raw articles of whole batches. Batches count in the order of their smallest seq, those
        without an id last, also over several updates, which must follow that order. An article counts once,
        with its first valid version.
        """
        batches = rows.groupBy("batch_id").agg(F.min("seq").alias("first_seq"))
        done = self._commits().select(F.col("batch_id").alias("_done"))
        new = materialize(batches.join(done, F.col("batch_id").eqNullSafe(F.col("_done")), "left_anti"), "new_batches")
        if new.isEmpty():
            return 0
        raised = F.struct(F.col("_batch").isNull().alias("no_batch"), "first_seq", F.col("_batch").alias("batch_id"))
        fresh = new.select(F.col("batch_id").alias("_batch"), "first_seq")
        rows = rows.join(F.broadcast(fresh), F.col("batch_id").eqNullSafe(F.col("_batch"))).withColumn("raised", raised)
        rows = self._uncounted(rows)

        silver = with_keywords(silver_transform(rows, self.as_of, keep=["raised"]))
        # The keywords stand for the texts, so that no text is sorted, shuffled or stored.
        columns = ["seq", "article_id", "keywords", "source", "category", "country", "language", "published_at", "scraped_at"]
        first = first_per_key(silver.select(*columns, "raised"), "article_id", [F.col("raised"), F.col("seq")])
        first = materialize(first, "first_versions")

        update = uuid.uuid4().hex
        first.select("article_id").write.parquet(f"{self.root}/articles/{update}")
        self._counts(first).write.parquet(f"{self.root}/counts/{update}")
        commit = new.select(F.lit(update).alias("update"), "batch_id")
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return new.count()

    def _uncounted(self, rows: DataFrame) -> DataFrame:
        """Rows of articles not counted yet, found before any text is cleaned.

        The ids of the new rows go to the counted ones, of which only the known few come back.
        """
        counted = self._committed("articles", "article_id string").select(F.col("article_id").alias("_id"))
        ids = rows.select("article_id").distinct()
        known = counted.join(ids, F.col("_id").eqNullSafe(F.col("article_id")), "left_semi").distinct()
        return rows.join(known, F.col("article_id").eqNullSafe(F.col("_id")), "left_anti")

    def _counts(self, articles: DataFrame) -> DataFrame:
        """What these articles add to each count, and the last batch that adds to it."""
        keys = {
            "articles_per_source": F.coalesce("source", F.lit(UNKNOWN)),
            "articles_per_day": day_bucket(),
            "articles_per_category": F.col("category"),
            "articles_per_country": F.coalesce("country", F.lit(UNKNOWN)),
            "language_distribution": F.col("language"),
        }
        pairs = F.array(*[F.struct(F.lit(t).alias("table_name"), k.alias("key")) for t, k in keys.items()])
        rows = articles.select("raised", F.inline(pairs)).where("key is not null")
        words = article_top_keywords(articles, KEYWORDS_PER_ARTICLE, keep=["raised"])
        rows = rows.unionByName(words.select("raised", F.lit("top_keywords").alias("table_name"), F.col("keyword").alias("key")))
        return rows.groupBy("table_name", "key").agg(F.count("*").alias("article_count"), F.max("raised").alias("raised"))

    def counts(self) -> DataFrame:
        """The present counts: table_name, key, article_count and ``last_batch``, the last one that raised it."""
        stored = self._committed("counts", COUNTS)
        total = stored.groupBy("table_name", "key").agg(F.sum("article_count").alias("article_count"), F.max("raised").alias("r"))
        return total.select("table_name", "key", "article_count", F.col("r.batch_id").alias("last_batch"))
