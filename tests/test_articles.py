"""Cleaning, silver, enrichment and gold jobs against the row-by-row statement of the rules."""

import re
import pytest
from helpers import as_dicts, tables

from presslake.functions import text as tx

SETS = ["sf0.01", "odd"]


def by_seq(df, col):
    return {r["seq"]: r[col] for r in as_dicts(df)}


# Made-up texts with the result worked out by hand.
CLEANED = [
    (None, None),
    ("", None),
    ("<p></p>", None),
    ("<p>Un  <b>titre</b></p>", "Un titre"),
    ("Tom &amp; Jerry&#39;s", "Tom & Jerry's"),
    ("a\u00a0\u2003b\n", "a b"),
    ("e\u0301te\u0301", "\u00e9t\u00e9"),
    ("1 < 2", "1 < 2"),
]


def test_cleaning_examples(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANED)], "i int, t string")
    got = {r["i"]: r["c"] for r in tx.clean_columns(df, {"c": "t"}).select("i", "c").collect()}
    assert [got[i] for i in range(len(CLEANED))] == [want for _, want in CLEANED]


@pytest.mark.parametrize(
    ("text", "declared", "want"),
    [
        ("le chat de la maison est dans une rue", "en", "fr"),
        ("the cat is in the house of a friend and sleeps", "fr", "en"),
        ("\u0643\u062a\u0627\u0628 " * 10, "fr", "ar"),
        ("ein kurzer Satz ohne bekannte Marken hier", "de", "de"),
        ("ein kurzer Satz ohne bekannte Marken hier", None, "unknown"),
        ("the cat", "es", "es"),
    ],
)
def test_language_examples(spark, text, declared, want):
    df = spark.createDataFrame([(text, declared)], "c string, d string")
    assert tx.detect_language(df, "c", "d", out="lang").first()["lang"] == want


def test_normalize_dates_examples(spark):
    from pyspark.sql import functions as F

    from presslake.functions.dates import normalize_date

    cases = {
        "2026-05-06T10:00:00+01:00": "2026-05-06T10:00:00",
        "6/5/2026": "2026-05-06T00:00:00",
        "31/02/2026": "31/02/2026",
        "2026-03-31T12:02:00.432Z": "2026-03-31T12:02:00.432Z",
        "  2026-03-15T19:47:00  ": "2026-03-15T19:47:00",
        "May 2, 2026": "2026-05-02T00:00:00",
        "20260506": "20260506",
        "hier": "hier",
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["n"] for r in df.select("d", normalize_date("d").alias("n")).collect()}
    assert got == cases
    assert df.select(normalize_date(F.lit(None).cast("string"))).first()[0] is None
