"""Matching articles with what happened around them: the other side of a dual delivery, their run, their neighbours in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslake.functions.text import non_empty
from presslake.operators.governance import run_journal

SCRAPE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
HOUR = 3600 * 1_000_000


def reconcile_deliveries(lake: DataFrame, topic: DataFrame) -> DataFrame:
    """Per URL its rows in the lake and its usable records of the topic, and which side lacks it.

    Both sides are counted before they meet, so an address with many versions is one row in the join.
    """
    lake = lake.where(non_empty("url")).groupBy("url").agg(F.count("*").alias("lake_rows"))
    topic = topic.where(non_empty("url")).groupBy("url").agg(F.count("*").alias("topic_records"))
    both = lake.join(topic, "url", "full")
    status = F.when(F.col("topic_records").isNull(), "lake_only").when(F.col("lake_rows").isNull(), "topic_only").otherwise("both")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("lake_rows", "topic_records")]
    return both.select("url", *counts, status.alias("status"))


def scrape_time(c: str = "scraped_at") -> Column:
    """ISO scrape text with up to six decimals as a timestamp; null for any other text."""
    return F.when(F.col(c).rlike(SCRAPE_TIME), F.col(c).try_cast("timestamp"))


def match_runs(articles: DataFrame, events: DataFrame) -> DataFrame:
    """Add to every article the last run that began no later than its scrape: run_id, status, start_time.

    Each run holds from its start to that of the next one. That interval is laid out over the hours it
    touches, and an article looks only at the intervals of its own hour. Articles are neither
    sorted nor gathered by run: an hour with very many of them is an ordinary skewed join key, which
    adaptive execution splits. Articles without a valid scrape time, or older than every run, get nulls.
    """
    started = run_journal(events).where(F.col("start_time").isNotNull())
    # Of runs that began together, the one with the greatest id counts.
    runs = started.groupBy("start_time").agg(F.max(F.struct("run_id", "status")).alias("run"))
    runs = runs.withColumn("hour", F.floor(F.unix_micros("start_time") / HOUR))
    # The next start lies in the same hour or opens the next hour with runs, of which there is one row each.
    hours = runs.groupBy("hour").agg(F.min("start_time").alias("first"))
    hours = hours.select("hour", F.lead("first").over(Window.orderBy("hour")).alias("later"))
    following = F.lead("start_time").over(Window.partitionBy("hour").orderBy("start_time"))
    runs = runs.withColumn("next", following).join(hours, "hour").withColumn("next", F.coalesce("next", "later"))

    articles = articles.withColumn("_at", scrape_time()).withColumn("_hour", F.floor(F.unix_micros("_at") / HOUR))
    last = F.greatest(articles.select(F.max("_hour")).scalar(), F.col("hour"))
    until = F.when(F.col("next").isNull(), last).otherwise(F.floor(F.unix_micros("next") / HOUR))
    held = runs.select(
        F.explode(F.sequence("hour", F.greatest(F.col("hour"), until))).alias("_hour"), "start_time", "next", "run.run_id", "run.status"
    )
    within = (F.col("start_time") <= F.col("_at")) & (F.col("next").isNull() | (F.col("_at") < F.col("next")))
    a, h = articles.alias("a"), held.alias("h")
    return a.join(h, (F.col("a._hour") == F.col("h._hour")) & within, "left").select(
        *[F.col(f"a.{c}") for c in articles.columns if c != "_hour"], "h.run_id", "h.status", "h.start_time"
    )


def publishing_spells(articles: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Spells in which each source published without a pause longer than the gap, and the silence before each.

    ``articles`` has source and published_at_ts. Articles less than a gap apart always share a spell, so
    rows are first reduced to one per source and stretch of that length; only those are put in order.
    """
    gap = gap_hours * HOUR
    rows = articles.where(F.col("published_at_ts").isNotNull())
    at = F.unix_micros("published_at_ts")
    stretches = rows.groupBy(F.coalesce("source", F.lit("Unknown")).alias("source"), F.floor(at / gap).alias("stretch")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("articles")
    )
    order = Window.partitionBy("source").orderBy("stretch")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    numbered = stretches.withColumn("opens", opens).withColumn("spell", F.sum(F.col("opens").cast("int")).over(order).cast("int"))
    spells = numbered.groupBy("source", "spell").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("articles").alias("articles")
    )
    before = F.lag("last").over(Window.partitionBy("source").orderBy("spell"))
    return spells.select(
        "source",
        "spell",
        F.timestamp_micros("first").alias("first_at"),
        F.timestamp_micros("last").alias("last_at"),
        "articles",
        F.floor((F.col("first") - before) / 1_000_000).alias("silence_seconds"),
    )
