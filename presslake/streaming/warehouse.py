"""The star schema kept current from the article topic.

The warehouse as stored stays where it is and is only read. What the stream adds lies beside it, one
folder per table and micro-batch. A batch looks only at the stored tables and at earlier batches, so a
batch that runs again after a stop writes the same rows over its own folders, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presslake.operators.enrich import enrich_articles
from presslake.operators.silver import as_of_col, first_per_key, silver_transform
from presslake.operators.warehouse import (
    DIM_CATEGORY,
    DIM_SOURCE,
    FACT,
    category_names,
    conform,
    fact_rows,
    language_dim,
    new_members,
    source_names,
)
from presslake.session import read_stored
from presslake.streaming.events import as_raw, decode, quarantine_reason
from presslake.streaming.jobs import ARRIVAL, drain

QUARANTINE = "quarantine"


class WarehouseSink:
    """foreachBatch sink loading each new article once: set bad records aside, then dimensions, then facts.

    ``stored`` names the Parquet path of each table as already loaded. Micro-batches must come in the order
    of arrival, as a topic gives them: the first valid version of an article becomes its fact.
    """

    def __init__(self, stored: dict[str, str], root: str, as_of):
        self.stored, self.root, self.as_of = stored, root.rstrip("/"), as_of

    def table(self, spark: SparkSession, name: str, before: int | None = None) -> DataFrame:
        """A table as stored plus what batches added, or only those before batch ``before``."""
        stored = spark.read.parquet(self.stored[name])
        added = read_stored(spark, f"{self.root}/{name}")
        if added is None:
            return stored
        if before is not None:
            added = added.filter(F.col("batch_id") < before)
        return stored.unionByName(added.drop("batch_id"), allowMissingColumns=True)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def _unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Records of articles without a fact. They are found before any text is cleaned.

        The batch's ids go to the facts, not the other way round: few ids can be broadcast, and the
        known ones among them are fewer still, so the fact table is scanned but never shuffled.
        """
        ids = records.select("article_id").distinct()
        facts = self.table(records.sparkSession, FACT, before=batch_id).select("article_id")
        known = facts.join(ids, "article_id", "left_semi").distinct()
        return records.join(known, "article_id", "left_anti")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        reason = quarantine_reason(batch)
        bad = batch.select("partition", "offset", "key", "value", reason.alias("reason")).filter("reason = 'unparseable'")
        self._write(bad, QUARANTINE, batch_id)

        usable = as_raw(batch.filter("ok and article_id is not null")).withColumn("seq", F.lit(None).cast("long"))
        silver = silver_transform(self._unseen(usable, batch_id), self.as_of, keep=ARRIVAL)
        first = first_per_key(silver, "article_id", [F.col(c) for c in ARRIVAL])
        articles = enrich_articles(first, self.as_of).withColumn("arrival", F.struct(*ARRIVAL)).persist()

        stamp = as_of_col(self.as_of)
        for name, prefix, names in [
            (DIM_SOURCE, "source", source_names(articles, "arrival")),
            (DIM_CATEGORY, "category", category_names(articles, "arrival")),
        ]:
            existing = self.table(spark, name, before=batch_id)
            added = new_members(existing, names, f"{prefix}_id", f"{prefix}_name", "arrival")
            self._write(conform(added, existing, stamp), name, batch_id)

        sources = self.table(spark, DIM_SOURCE, before=batch_id + 1)
        categories = self.table(spark, DIM_CATEGORY, before=batch_id + 1)
        facts = fact_rows(articles, sources, categories, language_dim(spark), self.as_of, "arrival")
        self._write(conform(facts, spark.read.parquet(self.stored[FACT]), stamp), FACT, batch_id)
        articles.unpersist()
        batch.unpersist()


def load_stream(records: DataFrame, sink: WarehouseSink, checkpoint: str) -> StreamingQuery:
    """Load every available topic record, then stop; the next call goes on from there."""
    return drain(decode(records), checkpoint, batch_fn=sink)
