"""Gold aggregates over silver and enriched articles.

All counts are hash aggregates with map-side partial aggregation, so a source or category that
holds a third of the rows is combined on each executor before the shuffle. Shares of a total use
an unpartitioned window only over already aggregated rows (a few languages). Top-k outputs are
``orderBy().limit()``, which Spark plans as a per-partition top-k plus a final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslake.functions.keywords import keyword_tokens
from presslake.operators.silver import DEFAULT_CATEGORY, as_of_col

UNKNOWN = "Unknown"
KEYWORDS_PER_ARTICLE = 20
GOLD_TABLES = [
    "articles_per_source",
    "articles_per_day",
    "articles_per_category",
    "articles_per_country",
    "language_distribution",
    "top_keywords",
    "news_trends",
]


def share(count: Column, total: Column, digits: int) -> Column:
    """count / total × 100 rounded half away from zero, computed in exact decimals."""
    pct = count.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.round(pct, digits).cast("double")


def day_bucket(published: str = "published_at", scraped: str = "scraped_at") -> Column:
    """First 10 characters of the publication date, else of the scrape date (no validation)."""
    return F.coalesce(
        F.nullif(F.substring(F.col(published), 1, 10), F.lit("")),
        F.nullif(F.substring(F.col(scraped), 1, 10), F.lit("")),
    )


def _count_by(df: DataFrame, key: Column, name: str, as_of) -> DataFrame:
    out = df.groupBy(key.alias(name)).agg(F.count("*").alias("article_count"))
    if as_of is not None:
        out = out.withColumn("computed_at", as_of_col(as_of))
    return out


def articles_per_source(silver: DataFrame, as_of) -> DataFrame:
    return _count_by(silver, F.coalesce(F.col("source"), F.lit(UNKNOWN)), "source", as_of)


def articles_per_day(silver: DataFrame, as_of) -> DataFrame:
    return _count_by(silver.filter(day_bucket().isNotNull()), day_bucket(), "date", as_of)


def articles_per_category(silver: DataFrame, as_of) -> DataFrame:
    return _count_by(silver, F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)), "category", as_of)


def articles_per_country(silver: DataFrame, as_of) -> DataFrame:
    return _count_by(silver, F.coalesce(F.col("country"), F.lit(UNKNOWN)), "country", as_of)


def language_distribution(silver: DataFrame, as_of=None) -> DataFrame:
    counts = silver.groupBy("language").agg(F.count("*").alias("article_count"))
    total = F.sum("article_count").over(Window.partitionBy())
    out = counts.withColumn("percentage", share(F.col("article_count"), total, 2))
    if as_of is not None:
        out = out.withColumn("computed_at", as_of_col(as_of))
    return out


def articles_per_language(enriched: DataFrame) -> DataFrame:
    """The SQL form of the language table: the same rows without computed_at."""
    return language_distribution(enriched)


def keyword_occurrences(silver: DataFrame, text: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per kept keyword token: seq, pos (0-based among kept tokens), token; ``keep`` carries more columns."""
    text = text if text is not None else F.concat_ws(" ", F.col("title"), F.col("content"))
    own = ["seq", "article_id", "language", *(keep or [])]
    toks = silver.select(*own, keyword_tokens(text, F.col("language")).alias("_t"))
    return toks.select(*own, F.posexplode("_t").alias("pos", "token"))


def with_keywords(silver: DataFrame, n: int = KEYWORDS_PER_ARTICLE, text: Column | None = None) -> DataFrame:
    """``silver`` with ``keywords``, each row's top ``n`` tokens by count, ties to the earliest first occurrence.

    Tokens are counted inside their row, so a task never holds the tokens of more than one article. The lists are
    far shorter than the texts: versions of articles that carry them can be sorted and shuffled without the texts.
    """
    text = text if text is not None else F.concat_ws(" ", F.col("title"), F.col("content"))
    rows = silver.withColumn("_t", keyword_tokens(text, F.col("language")))
    # Sorted with their positions, equal tokens stand together: a run of them is one keyword, its length the count.
    placed = F.transform("_t", lambda token, pos: F.struct(token.alias("token"), pos.alias("pos")))
    rows = rows.withColumn("_t", F.sort_array(placed))
    opens = lambda t, i: (i == 0) | (F.get("_t", i - 1)["token"] != t["token"])
    rows = rows.withColumn("_s", F.array_compact(F.transform("_t", lambda t, i: F.when(opens(t, i), i))))

    def counted(start: Column, i: Column) -> Column:
        first, end = F.get("_t", start), F.coalesce(F.get("_s", i + 1), F.size("_t"))
        return F.struct((start - end).alias("order"), first["pos"].alias("pos"), first["token"].alias("token"))

    return rows.withColumn("keywords", F.slice(F.sort_array(F.transform("_s", counted)), 1, n)).drop("_t", "_s")


def article_top_keywords(silver: DataFrame, n: int, text: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per article and keyword of its top ``n``, with its rank and count.

    ``keep`` carries further article columns along, which saves joining them back. Lists that the articles
    already have from :func:`with_keywords` are used as they are.
    """
    own = ["seq", "article_id", "language", *(keep or [])]
    rows = silver if "keywords" in silver.columns else with_keywords(silver, n, text)
    tops = rows.select(*own, F.posexplode(F.slice("keywords", 1, n)).alias("_place", "_top"))
    occurrences = (-F.col("_top.order")).cast("long").alias("occurrences")
    return tops.select(*own, (F.col("_place") + 1).alias("rank"), F.col("_top.token").alias("keyword"), occurrences)


def top_keywords(silver: DataFrame, as_of=None, n: int = 30, per_article: int = KEYWORDS_PER_ARTICLE) -> DataFrame:
    """The ``n`` words found in the most articles' own top-``per_article`` lists."""
    tops = article_top_keywords(silver, per_article)
    freq = tops.groupBy("keyword").agg(F.count("*").alias("frequency"))
    out = freq.orderBy(F.col("frequency").desc(), F.col("keyword")).limit(n)
    if as_of is not None:
        out = out.withColumn("computed_at", as_of_col(as_of))
    return out


def top_keywords_per_language(silver: DataFrame, n: int = 10, per_article: int = KEYWORDS_PER_ARTICLE) -> DataFrame:
    tops = article_top_keywords(silver, per_article)
    freq = tops.groupBy("language", "keyword").agg(F.count("*").alias("frequency"))
    w = Window.partitionBy("language").orderBy(F.col("frequency").desc(), F.col("keyword"))
    return freq.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def news_trends(silver: DataFrame, as_of, n: int = 10, samples: int = 3) -> DataFrame:
    """Top ``n`` categories with up to three sample titles (smallest seq first) and their sources.

    Counting is a partial aggregate; the top ``n`` (a bounded set) is found before any list is
    built, so only ``samples`` titles and the distinct sources of those categories are gathered.
    """
    cat = F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY))
    rows = silver.select(cat.alias("category"), "seq", "title", "source")
    counts = rows.groupBy("category").agg(F.count("*").alias("article_count"))
    top = counts.orderBy(F.col("article_count").desc(), F.col("category")).limit(n)
    w = Window.partitionBy("category").orderBy("seq")
    first = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= samples)
    titles = first.groupBy("category").agg(
        F.array_sort(F.collect_list(F.struct("seq", "title"))).alias("_s")
    )
    titles = titles.select(
        "category",
        F.filter(F.transform("_s", lambda s: s["title"]), lambda t: t.isNotNull() & (t != "")).alias(
            "sample_titles"
        ),
    )
    srcs = (
        rows.filter(F.col("source").isNotNull() & (F.col("source") != ""))
        .join(F.broadcast(top.select("category")), "category", "left_semi")
        .groupBy("category", "source")
        .agg(F.count("*").alias("_n"))
        .groupBy("category")
        .agg(F.array_sort(F.collect_list("source")).alias("sources"))
    )
    out = (
        top.join(titles, "category", "left")
        .join(srcs, "category", "left")
        .select(
            "category",
            "article_count",
            F.coalesce("sample_titles", F.array().cast("array<string>")).alias("sample_titles"),
            F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
            as_of_col(as_of).alias("computed_at"),
        )
    )
    return out


def source_word_stats(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("source").agg(
        F.count("*").alias("article_count"), F.avg("word_count").alias("avg_word_count")
    )


def articles_per_published_day(enriched: DataFrame) -> DataFrame:
    return (
        enriched.filter(F.col("published_at_ts").isNotNull())
        .groupBy(F.to_date("published_at_ts").alias("day"))
        .agg(F.count("*").alias("article_count"))
    )


def category_source_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("category").agg(
        F.count("*").alias("article_count"), F.count_distinct("source").alias("source_count")
    )


def source_daily_volume(enriched: DataFrame) -> DataFrame:
    return (
        enriched.filter(F.col("published_at_ts").isNotNull())
        .groupBy(
            F.to_date("published_at_ts").alias("day"),
            F.coalesce(F.col("source"), F.lit(UNKNOWN)).alias("source"),
        )
        .agg(F.count("*").alias("article_count"), F.avg("word_count").alias("avg_words"))
    )


def category_daily_trend(enriched: DataFrame) -> DataFrame:
    """Daily count per category and the change from the category's previous day with rows.

    The window runs over (category, day) aggregates, one row per observed day, never over articles.
    """
    daily = (
        enriched.filter(F.col("published_at_ts").isNotNull())
        .groupBy("category", F.to_date("published_at_ts").alias("day"))
        .agg(F.count("*").alias("article_count"))
    )
    w = Window.partitionBy("category").orderBy("day")
    return daily.withColumn("change", F.col("article_count") - F.lag("article_count").over(w))


def gold_tables(silver: DataFrame, as_of) -> dict[str, DataFrame]:
    """All seven gold tables from one silver input with one shared computed_at.

    The five counting tables come from one grouping-sets pass over the small key columns, so the
    silver input is scanned once for all of them instead of five times.
    """
    keys = silver.select(
        F.coalesce(F.col("source"), F.lit(UNKNOWN)).alias("source"),
        day_bucket().alias("date"),
        F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)).alias("category"),
        F.coalesce(F.col("country"), F.lit(UNKNOWN)).alias("country"),
        F.col("language"),
    )
    names = ["source", "date", "category", "country", "language"]
    sets = [[F.col(c)] for c in names]
    agg = keys.groupingSets(sets, *names).agg(
        F.count("*").alias("article_count"), F.grouping_id().alias("_gid")
    )
    full = (1 << len(names)) - 1
    parts = {}
    for i, name in enumerate(names):
        gid = full ^ (1 << (len(names) - 1 - i))
        parts[name] = agg.filter(F.col("_gid") == gid).select(name, "article_count")
    stamp = as_of_col(as_of)
    lang = parts["language"]
    total = F.sum("article_count").over(Window.partitionBy())
    return {
        "articles_per_source": parts["source"].withColumn("computed_at", stamp),
        "articles_per_day": parts["date"].filter(F.col("date").isNotNull()).withColumn("computed_at", stamp),
        "articles_per_category": parts["category"].withColumn("computed_at", stamp),
        "articles_per_country": parts["country"].withColumn("computed_at", stamp),
        "language_distribution": lang.withColumn("percentage", share(F.col("article_count"), total, 2)).withColumn(
            "computed_at", stamp
        ),
        "top_keywords": top_keywords(silver, as_of),
        "news_trends": news_trends(silver, as_of),
    }


def keyword_trends_daily(enriched: DataFrame, top: int = 5, per_article: int = 20, days: int = 7) -> DataFrame:
    """Per publication day, the keywords whose article count rose most over the previous week.

    A keyword's count on a day is the number of that day's articles holding it in their own top
    list; its baseline is the mean daily count over the ``days`` calendar days before (missing
    days count zero). Windows run over (keyword, day) aggregates, one row per day a keyword was
    seen, never over articles, and the per-day ranking is limited before its shuffle.
    """
    dated = enriched.filter(F.col("published_at_ts").isNotNull()).withColumn("day", F.to_date("published_at_ts"))
    tops = article_top_keywords(dated, per_article).join(dated.select("seq", "day"), "seq")
    daily = tops.groupBy("day", "keyword").agg(F.count("*").alias("articles"))
    ordinal = F.datediff(F.col("day"), F.lit("1970-01-01"))
    week = Window.partitionBy("keyword").orderBy(ordinal).rangeBetween(-days, -1)
    trend = daily.withColumn("baseline", F.coalesce(F.sum("articles").over(week), F.lit(0)) / F.lit(days))
    trend = trend.withColumn("rise", F.col("articles") - F.col("baseline"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("rise").desc(), F.col("keyword")))
    return trend.withColumn("rank", rank).filter(F.col("rank") <= top)
