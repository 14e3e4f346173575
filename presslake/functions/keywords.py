"""Keyword tokens: lower-cased words of four or more letters without the article language's stopwords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from presslake.functions.text import _col

# A keyword is a whole word of Latin a-z, Latin-1 letters or Arabic letters, at least 4 long,
# touching no other letter, digit or underscore.
KEYWORD_PATTERN = r"(?<![\p{L}\p{N}_])[a-z\x{00C0}-\x{00FF}\x{0621}-\x{064A}]{4,}(?![\p{L}\p{N}_])"

# Stopwords per language (only words of four or more letters can ever match a keyword).
STOPWORDS = {
    "fr": "aussi avec bien comme dans donc elle elles leur leurs mais même nous plus pour tout très vous".split(),
    "en": (
        "been being could does from have might shall should that these they this those were what "
        "when where which will with would"
    ).split(),
    "ar": "التي الذي".split(),
}
ALL_STOPWORDS = sorted({w for words in STOPWORDS.values() for w in words})


def stopwords_for(language) -> Column:
    """The stopword list of a language code; any other code or null uses the union of all lists."""
    lang = _col(language)
    out = F.array(*[F.lit(w) for w in ALL_STOPWORDS])
    for code, words in reversed(list(STOPWORDS.items())):
        out = F.when(lang == code, F.array(*[F.lit(w) for w in words])).otherwise(out)
    return out


def keyword_tokens(text, language) -> Column:
    """Array of keyword tokens of ``text`` in order, stopwords of ``language`` removed."""
    tokens = F.regexp_extract_all(F.lower(_col(text)), F.lit(KEYWORD_PATTERN), 0)
    stop = stopwords_for(language)
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))
