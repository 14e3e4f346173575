"""Explicit schemas for every layer. Nothing in the package infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields a scraper produces for one article, in their stored order.
RAW_FIELDS = [
    "article_id",
    "title",
    "author",
    "published_at",
    "category",
    "content",
    "source",
    "url",
    "language",
    "scraped_at",
    "country",
]

RAW_ARTICLE = T.StructType([T.StructField(name, T.StringType()) for name in RAW_FIELDS])

# A landed batch row: scrape order and hourly run id in front of the raw fields.
BRONZE_ROW = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("batch_id", T.StringType())]
    + list(RAW_ARTICLE.fields)
)

# The event written to the article topic: raw fields plus ingestion stamp and mode.
EVENT_VALUE = T.StructType(
    list(RAW_ARTICLE.fields)
    + [T.StructField("ingested_at", T.StringType()), T.StructField("ingestion_mode", T.StringType())]
)

SILVER_COLUMNS = [
    "seq",
    "article_id",
    "title",
    "author",
    "published_at",
    "category",
    "content",
    "content_length",
    "source",
    "url",
    "language",
    "country",
    "scraped_at",
    "processed_at",
    "layer",
]

SILVER = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("content_length", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("scraped_at", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("layer", T.StringType()),
    ]
)

ENRICH_EXTRA_COLUMNS = [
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
]

TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
