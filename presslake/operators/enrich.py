"""Enrichment: text statistics, reading time, calendar parts and the long-form flag.

Every column is a built-in expression over one row, so enrichment fuses into the same stage as
cleaning and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.functions.dates import iso_timestamp, weekday_name
from presslake.functions.text import char_count, word_count
from presslake.operators.silver import as_of_col

WORDS_PER_MINUTE = 200
LONG_FORM_WORDS = 800


def reading_time(words) -> Column:
    """Minutes at 200 words per minute, rounded to one decimal, halves away from zero (exact decimal)."""
    w = F.col(words) if isinstance(words, str) else words
    return F.round(w.cast("decimal(12,0)") / F.lit(WORDS_PER_MINUTE), 1).cast("double")


def long_form(words) -> Column:
    w = F.col(words) if isinstance(words, str) else words
    return F.coalesce(w > LONG_FORM_WORDS, F.lit(False))


def text_stats(silver: DataFrame) -> DataFrame:
    return silver.withColumns(
        {
            "word_count": word_count("content"),
            "char_count": char_count("content"),
            "title_word_count": word_count("title"),
        }
    )


def calendar_parts(df: DataFrame, date_col: str = "published_at") -> DataFrame:
    ts = iso_timestamp(date_col)
    df = df.withColumn("published_at_ts", ts)
    t = F.col("published_at_ts")
    return df.withColumns(
        {
            "pub_year": F.year(t),
            "pub_month": F.month(t),
            "pub_day": F.dayofmonth(t),
            "pub_weekday": weekday_name(t),
            "pub_hour": F.hour(t),
        }
    )


def enrich_articles(silver: DataFrame, as_of) -> DataFrame:
    """Silver rows plus word/char/title-word counts, reading time, calendar parts and long-form flag."""
    df = text_stats(silver)
    df = df.withColumns(
        {
            "reading_time_min": reading_time("word_count"),
        }
    )
    df = calendar_parts(df)
    return df.withColumns(
        {
            "is_long_form": long_form("word_count"),
            "transformed_at": as_of_col(as_of),
        }
    )
