"""Categories for articles that came without one, learned from those that have one.

The model is a list of telling words: for each word of an address, title or text, the category that most
labelled articles with this word have, and how reliably. An article gets the category of its most reliable word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.operators.langmodel import WORDS, split
from presslake.operators.silver import DEFAULT_CATEGORY

# A word seen in few articles counts as if it had also stood in this many articles of all categories alike.
DOUBT = 5
MIN_RELIABILITY = 0.5


def telling_words(url: str = "url", title: str = "title", content: str = "content") -> Column:
    """The distinct words of an article, those of its address marked as such."""
    words = lambda c: F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(WORDS), 0)
    return F.array_distinct(F.concat(F.transform(words(url), lambda w: F.concat(F.lit("url:"), w)), words(title), words(content)))


def learn(articles: DataFrame) -> DataFrame:
    """Reliable words of labelled articles: word, category and reliability."""
    rows = articles.select(F.lower("category").alias("c"), F.explode(telling_words()).alias("word"))
    counts = rows.groupBy("word", "c").agg(F.count("*").alias("n"))
    best = counts.groupBy("word").agg(F.max(F.struct("n", "c")).alias("top"), F.sum("n").alias("total"))
    reliability = F.col("top.n") / (F.col("total") + DOUBT)
    return best.select("word", F.col("top.c").alias("c"), reliability.alias("reliability")).where(F.col("reliability") >= MIN_RELIABILITY)


def fill_categories(silver: DataFrame) -> DataFrame:
    """``silver`` with ``predicted`` for every article, and ``held_out`` for labelled ones that taught nothing.

    One in five article ids is held out. Spellings that differ only by case are one category, written as most
    articles write it. Without a telling word the most frequent category is predicted, without any
    labelled article 'Non classé'. An article's own category never enters its prediction.
    """
    labelled = silver.where(F.col("category") != DEFAULT_CATEGORY)
    taught, held = split(labelled)
    spellings = taught.groupBy(F.lower("category").alias("c"), "category").agg(F.count("*").alias("n"))
    names = spellings.groupBy("c").agg(F.max_by("category", F.struct("n", "category")).alias("name"), F.sum("n").alias("n"))
    usual = names.select(F.max_by("name", F.struct("n", "name"))).scalar()
    words = silver.select("seq", F.explode(telling_words()).alias("word"))
    found = words.join(learn(taught), "word").groupBy("seq").agg(F.max_by("c", F.struct("reliability", "word")).alias("c"))
    predicted = found.join(names, "c").select("seq", "name")
    held = held.select("seq", F.lit(True).alias("_held"))
    return silver.join(predicted, "seq", "left").join(held, "seq", "left").select(
        *silver.columns,
        F.coalesce("name", usual, F.lit(DEFAULT_CATEGORY)).alias("predicted"),
        F.coalesce("_held", F.lit(False)).alias("held_out"),
    )
