"""Column builders for article text: HTML stripping, Unicode forms, white space, counts, language.

All of them are built-in Spark expressions, so they run inside the JVM and whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: tab..CR, the four information separators,
# NEL and every Unicode space, line and paragraph separator. Java's \s misses most of these.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
# White space to rewrite: every run but a lone space, which most words are parted by.
WS_TO_COLLAPSE = r"[\t-\r\x1c-\x1f\x85\p{Z}]{2,}+|[\t-\r\x1c-\x1f\x85\p{Z}&&[^ ]]"
NON_WS_RUN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"
# The same white space as a plain character set, for trimming without a regular expression.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Entities decoded after tags are removed, in the order they are replaced.
HTML_ENTITIES = [
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&apos;", "'"),
]

# Marker words counted by the language rule.
FRENCH_MARKERS = ["le", "la", "les", "de", "du", "en", "est", "une", "que", "pour", "dans"]
ENGLISH_MARKERS = ["the", "a", "an", "is", "was", "are", "for", "in", "of", "and", "to"]

# Word tokens for the language rule: maximal runs of letters, digits or underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"
# The text up to the end of its 100th word token (possessive, so it never backtracks).
FIRST_100_WORDS = r"^(?:[^\p{L}\p{N}_]*+[\p{L}\p{N}_]++){1,100}+"
# Everything outside the Arabic block used by the script-ratio test.
NON_ARABIC_RUN = r"[^\x{0600}-\x{06FF}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def strip_html(c) -> Column:
    """Replace each tag by a space, decode the common entities in order, trim; null gives ''."""
    out = F.regexp_replace(_col(c), r"<[^>]+>", " ")
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.coalesce(ws_trim(out), F.lit(""))


def normalize_unicode(c) -> Column:
    """Unicode NFC (canonical composition) through the ICU normaliser bundled with Spark."""
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)),
    )


def normalize_whitespace(c) -> Column:
    """Collapse each run of Unicode white space to one space and trim."""
    return ws_trim(F.regexp_replace(_col(c), WS_TO_COLLAPSE, " "))


def clean_text(c) -> Column:
    """strip_html, then NFC, then white-space collapse; null, empty input or an empty result is null."""
    c = _col(c)
    cleaned = normalize_whitespace(normalize_unicode(strip_html(c)))
    return F.when(c.isNotNull() & (c != ""), F.nullif(cleaned, F.lit("")))


def clean_columns(df, columns: dict[str, str]):
    """Add cleaned copies of text columns ({new name: source column}) in two projections.

    The first does all the work on a value. It holds the non-deterministic normaliser call, and so the optimiser
    never copies it into the filters and columns that use the result, where it would run once per reference.
    """
    df = df.withColumns({f"{new}__ws": normalize_whitespace(normalize_unicode(strip_html(src))) for new, src in columns.items()})
    df = df.withColumns(
        {
            new: F.when(non_empty(src), F.nullif(F.col(f"{new}__ws"), F.lit("")))
            for new, src in columns.items()
        }
    )
    return df.drop(*[f"{n}__ws" for n in columns])


def word_count(c) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(NON_WS_RUN)), F.lit(0)).cast("int")


def char_count(c) -> Column:
    """Code points; 0 for null."""
    return F.coalesce(F.length(_col(c)), F.lit(0)).cast("int")


def non_empty(c) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != "")


def language_features(df, text: str, prefix: str = "_lang"):
    """Add the inputs of the language rule for column ``text``: length, Arabic count, first words."""
    t = F.col(text)
    df = df.withColumns(
        {
            f"{prefix}_len": F.length(t),
            f"{prefix}_arabic": F.length(F.regexp_replace(t, NON_ARABIC_RUN, "")),
            f"{prefix}_words": F.regexp_extract_all(
                F.regexp_extract(F.lower(t), FIRST_100_WORDS, 0), F.lit(WORD_RUN), 0
            ),
        }
    )
    return df


def language_rule(declared, prefix: str = "_lang") -> Column:
    """The language label from the features added by :func:`language_features`.

    Short or null text and text without markers fall back to the declared code, else 'unknown'.
    More than 20% Arabic-block characters gives 'ar'; otherwise the larger count of distinct French
    or English markers among the first 100 words decides, ties going to English.
    """
    d = _col(declared)
    fallback = F.when(non_empty(d), d).otherwise(F.lit("unknown"))
    n = F.col(f"{prefix}_len")
    words = F.col(f"{prefix}_words")
    fr = F.size(F.array_intersect(words, F.array(*[F.lit(w) for w in FRENCH_MARKERS])))
    en = F.size(F.array_intersect(words, F.array(*[F.lit(w) for w in ENGLISH_MARKERS])))
    return (
        F.when(n.isNull() | (n < 30), fallback)
        .when(F.col(f"{prefix}_arabic") * 5 > n, F.lit("ar"))
        .when(fr > en, F.lit("fr"))
        .when(en > 0, F.lit("en"))
        .otherwise(fallback)
    )


def detect_language(df, text: str, declared: str, out: str = "language", prefix: str = "_lang"):
    """Add column ``out``: the language of cleaned ``text`` by script ratio and marker words."""
    df = language_features(df, text, prefix)
    df = df.withColumn(out, language_rule(declared, prefix))
    return df.drop(f"{prefix}_len", f"{prefix}_arabic", f"{prefix}_words")
