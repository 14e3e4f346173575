"""Data-quality rules as Columns: each yields its failure message, or null when the row passes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from presslake.functions.text import _col, non_empty, word_count, ws_trim

# The outlets the pipeline knows by name.
KNOWN_SOURCES = ["Hespress", "Akhbarona", "Lakom", "Barlamane", "Al Jazeera", "BBC News", "Reuters", "CNN"]
# A URL must be http(s), with a host that does not start with a separator and no white space.
URL_PATTERN = r"^https?://[^\s/$.?#].[^\s]*$"
# A date with or without dashes, alone or with a clock time.
DATE_FORM = r"^(\d{4}-\d{2}-\d{2}|\d{8})([T ]\d{2}:\d{2}(:\d{2})?)?$"
MIN_TITLE_CHARS = 3
MIN_CONTENT_CHARS = 100
MIN_CONTENT_WORDS = 30


def title_check(title="title") -> Column:
    t = _col(title)
    return F.when(t.isNull() | (F.length(ws_trim(t)) < MIN_TITLE_CHARS), F.lit("MISSING_TITLE"))


def content_check(content="content") -> Column:
    c = _col(content)
    return F.when(~non_empty(c) | (F.length(c) < MIN_CONTENT_CHARS), F.lit("CONTENT_TOO_SHORT (< 100 chars)")).when(
        word_count(c) < MIN_CONTENT_WORDS, F.lit("CONTENT_TOO_SHORT (< 30 words)")
    )


def date_check(published="published_at", scraped="scraped_at") -> Column:
    return F.when(~non_empty(_col(published)) & ~non_empty(_col(scraped)), F.lit("MISSING_DATE"))


def url_check(url="url") -> Column:
    u = _col(url)
    return F.when(~non_empty(u), F.lit("MISSING_URL")).when(
        ~u.rlike(URL_PATTERN), F.concat(F.lit("INVALID_URL: "), F.substring(u, 1, 80))
    )


def source_check(source="source") -> Column:
    return F.when(~non_empty(_col(source)), F.lit("MISSING_SOURCE"))


def language_check(language="language") -> Column:
    lang = _col(language)
    return F.when(~non_empty(lang) | (lang == "unknown"), F.lit("MISSING_LANGUAGE"))


def stated_time(published="published_at") -> Column:
    """The time that the first 19 characters of a date text state, or null if they are no valid date.

    The date is yyyy-MM-dd or yyyyMMdd, alone (midnight) or followed by T or one space and HH:mm or HH:mm:ss.
    """
    head = F.substring(_col(published), 1, 19)
    dashed = F.regexp_replace(head, r"^(\d{4})(\d{2})(\d{2})", "$1-$2-$3")
    return F.when(head.rlike(DATE_FORM), dashed.try_cast("timestamp"))


def date_not_future_check(as_of: Column, published="published_at") -> Column:
    p = _col(published)
    ts = stated_time(p)
    return F.when(
        non_empty(p),
        F.when(ts.isNull(), F.concat(F.lit("INVALID_DATE_FORMAT: "), p)).when(
            ts > as_of, F.concat(F.lit("FUTURE_DATE: "), p)
        ),
    )


def known_source_check(source="source") -> Column:
    s = _col(source)
    return F.when(
        ~F.coalesce(s.isin(KNOWN_SOURCES), F.lit(False)),
        F.concat(F.lit("UNKNOWN_SOURCE: "), F.coalesce(s, F.lit(""))),
    )


COMPLETENESS = "completeness"
VALIDITY = "validity"
COHERENCE = "coherence"
# Checks per dimension, in reporting order; the dimension score divides by the number of checks.
DIMENSION_CHECKS = {COMPLETENESS: 6, VALIDITY: 2, COHERENCE: 1}


def row_checks(as_of: Column) -> list[tuple[str, str, Column]]:
    """(dimension, check, message column) for every per-row rule, in reporting order."""
    return [
        (COMPLETENESS, "title", title_check()),
        (COMPLETENESS, "content", content_check()),
        (COMPLETENESS, "date", date_check()),
        (COMPLETENESS, "url", url_check()),
        (COMPLETENESS, "source", source_check()),
        (COMPLETENESS, "language", language_check()),
        (VALIDITY, "date_not_future", date_not_future_check(as_of)),
        (VALIDITY, "known_source", known_source_check()),
    ]


def identity(article_id="article_id", url="url") -> Column:
    """The identity used for duplicate detection: article_id, or url when the id is null or empty."""
    a = _col(article_id)
    return F.coalesce(F.when(non_empty(a), a), _col(url), F.lit(""))
