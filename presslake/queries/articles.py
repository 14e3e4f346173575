"""Article jobs over the stored ``raw_articles`` table: cleaning, silver, enrichment and gold.

Each function takes a session and the folder holding the stored tables and returns the result
as a DataFrame, so it can be written, joined or shown by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from presslake.functions import dates as dts
from presslake.functions import text as tx
from presslake.operators import categories as cat
from presslake.operators import corrections as co
from presslake.operators import enrich as en
from presslake.operators import gold as gd
from presslake.operators import incremental as inc
from presslake.operators import matching as mt
from presslake.operators import related as rel
from presslake.operators import silver as sv
from presslake.session import materialize, read_table, run_dir
from presslake.sources import lake
from presslake.sources.versions import VersionedTable

# The run clock used when a caller gives none: the end of the article period.
DEFAULT_AS_OF = "2026-07-01T00:00:00"


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_articles")


def silver(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, stored: bool = False) -> DataFrame:
    """Deduplicated silver articles of the raw table; ``stored`` writes them once for several readers."""
    s = sv.silver_articles(raw(spark, tables_dir), as_of)
    return materialize(s, "silver_articles") if stored else s


def enriched(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, stored: bool = False) -> DataFrame:
    """Enriched articles; ``stored`` writes them once for several readers."""
    e = en.enrich_articles(silver(spark, tables_dir, as_of), as_of)
    return materialize(e, "enriched_articles") if stored else e


def keyword_lists(spark: SparkSession, tables_dir: str, n: int = gd.KEYWORDS_PER_ARTICLE, text=None) -> DataFrame:
    """Silver articles with their top ``n`` keywords instead of their texts, which are then never sorted."""
    versions = gd.with_keywords(sv.silver_transform(raw(spark, tables_dir), DEFAULT_AS_OF), n, text)
    return sv.silver_dedup(versions.select("seq", "article_id", "language", "keywords"))


# --- text cleaning -------------------------------------------------------------------------


def strip_html(spark, tables_dir):
    return raw(spark, tables_dir).select("seq", tx.strip_html("content").alias("stripped"))


def normalize_unicode(spark, tables_dir):
    return raw(spark, tables_dir).select("seq", tx.normalize_unicode("content").alias("nfc"))


def normalize_whitespace(spark, tables_dir):
    return raw(spark, tables_dir).select("seq", tx.normalize_whitespace("title").alias("title_ws"))


def clean_text(spark, tables_dir):
    fields = ["title", "author", "content", "category"]
    cleaned = tx.clean_columns(raw(spark, tables_dir), {f"_{c}": c for c in fields})
    return cleaned.select("seq", *[F.col(f"_{c}").alias(c) for c in fields])


def detect_language(spark, tables_dir):
    cleaned = tx.clean_columns(raw(spark, tables_dir), {"_content": "content"})
    return tx.detect_language(cleaned, "_content", "language", out="_language").select(
        "seq", F.col("_language").alias("language")
    )


def normalize_dates(spark, tables_dir):
    return raw(spark, tables_dir).select("seq", dts.normalize_date("published_at").alias("published_at_norm"))


def article_id(spark, tables_dir):
    r = raw(spark, tables_dir)
    url_id = F.md5(F.col("url"))
    return r.select("seq", url_id.alias("url_id"), F.coalesce(url_id == F.col("article_id"), F.lit(False)).alias("matches"))


# --- silver --------------------------------------------------------------------------------


def silver_filter(spark, tables_dir):
    return sv.silver_filter(raw(spark, tables_dir)).select("seq")


def silver_transform(spark, tables_dir):
    return sv.silver_transform(raw(spark, tables_dir), DEFAULT_AS_OF)


def silver_dedup(spark, tables_dir):
    return silver(spark, tables_dir).select(
        "seq", "article_id", "title", "published_at", "category", "content_length", "source", "language"
    )


def silver_reject_counts(spark, tables_dir):
    return sv.silver_reject_counts(raw(spark, tables_dir))


# --- enrichment ----------------------------------------------------------------------------


def text_stats(spark, tables_dir):
    return en.text_stats(silver(spark, tables_dir)).select("seq", "word_count", "char_count", "title_word_count")


def reading_time(spark, tables_dir):
    s = silver(spark, tables_dir)
    return s.select("seq", en.reading_time(tx.word_count("content")).alias("reading_time_min"))


def calendar_parts(spark, tables_dir):
    return en.calendar_parts(silver(spark, tables_dir)).select(
        "seq", "published_at_ts", "pub_year", "pub_month", "pub_day", "pub_hour", "pub_weekday"
    )


def long_form_flag(spark, tables_dir):
    s = silver(spark, tables_dir)
    return s.select("seq", en.long_form(tx.word_count("content")).alias("is_long_form"))


def enrich_articles(spark, tables_dir):
    """Enriched articles, written as Parquet partitioned by publication year, month and source."""
    rows = enriched(spark, tables_dir, stored=True)
    lake.write_enriched(rows, run_dir(spark, "enriched_articles"))
    return rows.select(
        "seq",
        "article_id",
        "source",
        "language",
        "word_count",
        "char_count",
        "title_word_count",
        "reading_time_min",
        "published_at_ts",
        "pub_year",
        "pub_month",
        "pub_day",
        "pub_weekday",
        "pub_hour",
        "is_long_form",
        "transformed_at",
    )


def keyword_tokens(spark, tables_dir):
    return gd.keyword_occurrences(silver(spark, tables_dir)).select("seq", "pos", "token")


def article_keywords(spark, tables_dir):
    tops = gd.article_top_keywords(keyword_lists(spark, tables_dir, 10, F.col("content")), 10)
    return tops.select("seq", "rank", "keyword", "occurrences")


# --- gold ----------------------------------------------------------------------------------


def articles_per_source(spark, tables_dir):
    return gd.articles_per_source(silver(spark, tables_dir), DEFAULT_AS_OF)


def articles_per_day(spark, tables_dir):
    return gd.articles_per_day(silver(spark, tables_dir), DEFAULT_AS_OF)


def articles_per_category(spark, tables_dir):
    return gd.articles_per_category(silver(spark, tables_dir), DEFAULT_AS_OF)


def articles_per_country(spark, tables_dir):
    return gd.articles_per_country(silver(spark, tables_dir), DEFAULT_AS_OF)


def language_distribution(spark, tables_dir):
    return gd.language_distribution(silver(spark, tables_dir), DEFAULT_AS_OF)


def top_keywords(spark, tables_dir):
    return gd.top_keywords(keyword_lists(spark, tables_dir), DEFAULT_AS_OF)


def trend_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the category trends read of each article, stored once."""
    return materialize(silver(spark, tables_dir).select("seq", "title", "source", "category"), "trend_input")


def news_trends(spark, tables_dir):
    return gd.news_trends(trend_input(spark, tables_dir), DEFAULT_AS_OF)


def source_word_stats(spark, tables_dir):
    return gd.source_word_stats(enriched(spark, tables_dir))


def articles_per_published_day(spark, tables_dir):
    return gd.articles_per_published_day(enriched(spark, tables_dir))


def category_source_counts(spark, tables_dir):
    return gd.category_source_counts(enriched(spark, tables_dir))


def articles_per_language(spark, tables_dir):
    return gd.articles_per_language(enriched(spark, tables_dir))


def top_keywords_per_language(spark, tables_dir):
    return gd.top_keywords_per_language(keyword_lists(spark, tables_dir)).select("language", "keyword", "frequency", "rank")


def category_daily_trend(spark, tables_dir):
    return gd.category_daily_trend(enriched(spark, tables_dir))


def source_daily_volume(spark, tables_dir):
    return gd.source_daily_volume(enriched(spark, tables_dir))



def model_language_detect(spark, tables_dir):
    """Languages predicted by a classifier trained on rows whose declared and rule labels agree."""
    from presslake.operators import langmodel as lm

    r = raw(spark, tables_dir).withColumn("declared", F.col("language"))
    s = materialize(sv.silver_dedup(sv.silver_transform(r, DEFAULT_AS_OF, keep=["declared"])), "language_model_input")
    train_rows, _ = lm.split(lm.labelled(s))
    model = lm.train(train_rows)
    return lm.predict(model, s).select("seq", "predicted")


def article_language_mix(spark, tables_dir):
    """Per outlet: articles, those whose declared language disagrees with the detected one, and their share.

    An outlet with a high share mislabels its feed; the declared code is compared lower-cased and
    trimmed, and articles without a declared code are not counted as disagreeing.
    """
    r = raw(spark, tables_dir).withColumn("declared", F.col("language"))
    s = sv.silver_dedup(sv.silver_transform(r, DEFAULT_AS_OF, keep=["declared"]))
    declared = F.lower(tx.ws_trim(F.col("declared")))
    differs = tx.non_empty(declared) & (declared != F.col("language"))
    counts = s.groupBy("source").agg(F.count("*").alias("articles"), F.count_if(differs).alias("mismatched"))
    return counts.withColumn("mismatch_share", gd.share(F.col("mismatched"), F.col("articles"), 2))


def keyword_trends_daily(spark, tables_dir):
    """Per publication day, the five keywords whose article count rose most over the previous week."""
    return gd.keyword_trends_daily(enriched(spark, tables_dir, stored=True)).select(
        "day", "keyword", "articles", "baseline", "rise", "rank"
    )


def article_revisions(spark, tables_dir):
    """Every version of each article's title and text across re-scrapes, and what changed."""
    rows = silver_transform(spark, tables_dir).where("article_id is not null")
    # Digests stand for the bodies, so that no text is sorted or shuffled.
    rows = rows.select("article_id", "seq", "scraped_at", F.xxhash64("title").alias("t"), F.sha2("content", 256).alias("c"))
    order = Window.partitionBy("article_id").orderBy("seq")
    first = F.row_number().over(order) == 1
    rows = rows.withColumns({
        "title_changed": ~first & (F.lag("t").over(order) != F.col("t")),
        "content_changed": ~first & (F.lag("c").over(order) != F.col("c")),
        "opens": first,
    })
    opens = (F.col("opens") | F.col("title_changed") | F.col("content_changed")).cast("int")
    rows = rows.withColumn("version", F.sum(opens).over(order).cast("int"))
    return rows.groupBy("article_id", "version").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("deliveries"),
        F.max("title_changed").alias("title_changed"),
        F.max("content_changed").alias("content_changed"),
        F.min_by("scraped_at", "seq").alias("first_scraped_at"),
    )


def related_articles(spark, tables_dir):
    """For each article, the five of other outlets within three days that share most of its ten keywords."""
    return rel.related_articles(rel.keyword_sets(enriched(spark, tables_dir)))


def article_run_match(spark, tables_dir):
    """The run that collected each article: the last one begun before it was scraped."""
    rows = raw(spark, tables_dir).select("seq", "batch_id", "scraped_at")
    matched = mt.match_runs(rows, read_table(spark, tables_dir, "run_events"))
    return matched.select(
        "seq",
        "run_id",
        "status",
        F.timestamp_diff("SECOND", F.col("start_time"), F.col("_at")).alias("delay_seconds"),
        (F.col("run_id") == F.col("batch_id")).alias("same_batch"),
    )


def source_bursts(spark, tables_dir):
    """Spells in which each outlet published, parted by more than a day of silence."""
    return mt.publishing_spells(enriched(spark, tables_dir))


# The raw batches reach the incremental counts in so many groups.
UPDATES = 4


def gold_incremental(spark, tables_dir):
    """The gold counts after the raw batches came in groups, each counted once and added to the stored counts."""
    rows = raw(spark, tables_dir)
    gold = inc.IncrementalGold(spark, run_dir(spark, "gold_incremental"), DEFAULT_AS_OF)
    batches = rows.groupBy("batch_id").agg(F.min("seq").alias("first"))
    group = F.ntile(UPDATES).over(Window.orderBy(F.col("batch_id").isNull(), "first"))  # one row a batch
    groups = materialize(batches.select(F.col("batch_id").alias("_batch"), group.alias("group")), "batch_groups")
    for number in range(1, UPDATES + 1):
        part = groups.where(F.col("group") == number)
        gold.update(rows.join(F.broadcast(part), F.col("batch_id").eqNullSafe(F.col("_batch")), "left_semi"))
    return gold.counts()


def article_aliases(spark, tables_dir):
    """Every article's address and the main id of that page; silver is stored with the main articles only."""
    articles = silver(spark, tables_dir, stored=True)
    aliases = materialize(co.article_aliases(articles), "article_aliases")
    others = aliases.where("article_id != main_id").select("article_id")
    VersionedTable(spark, run_dir(spark, "main_articles")).replace(articles.join(others, "article_id", "left_anti"))
    return aliases


def category_fill(spark, tables_dir):
    """A category for every article, learned from the classified ones; silver is stored with the gaps filled."""
    filled = materialize(cat.fill_categories(silver(spark, tables_dir, stored=True)), "predicted_categories")
    category = F.when(F.col("category") == sv.DEFAULT_CATEGORY, F.col("predicted")).otherwise(F.col("category"))
    VersionedTable(spark, run_dir(spark, "classified")).replace(filled.withColumn("category", category).drop("predicted", "held_out"))
    return filled.select("seq", "predicted", "held_out")


def withdraw_batches(spark, tables_dir):
    """Take back the batches that failed the quality gate; silver and gold are stored without them."""
    versions = sv.silver_transform(raw(spark, tables_dir), DEFAULT_AS_OF, keep=["batch_id"])
    failed = co.failed_batches(read_table(spark, tables_dir, "quality_log"))
    kept, changed = co.withdraw(materialize(versions, "article_versions"), failed)
    base = run_dir(spark, "withdraw_batches")
    stored = VersionedTable(spark, f"{base}/silver")
    stored.replace(kept.drop("batch_id"))
    lake.write_tables(gd.gold_tables(stored.read(), DEFAULT_AS_OF), f"{base}/gold")
    return changed
