"""Related articles against a comparison of all pairs."""

import random

import pytest
from helpers import as_dicts, tables
from presslake.queries import articles as A

COLUMNS = "seq long, source string, day int, keywords array<string>"


def by_all_pairs(rows, k=5, days=3):
    """Compare every article with every other one."""
    out = []
    for seq, source, day, words in rows:
        found = []
        for other, its_source, its_day, its_words in rows:
            shared = len(set(words) & set(its_words))
            if source != its_source and abs(day - its_day) <= days and shared:
                found.append((-shared, other))
        out += [(seq, i + 1, other, -shared) for i, (shared, other) in enumerate(sorted(found)[:k])]
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_articles(spark, scale):
    words = {}
    for r in as_dicts(A.article_keywords(spark, tables(scale))):
        words.setdefault(r["seq"], []).append(r["keyword"])
    sources = {r["seq"]: r["source"] for r in as_dicts(A.silver_dedup(spark, tables(scale)))}
    days = {r["seq"]: r["published_at_ts"] for r in as_dicts(A.calendar_parts(spark, tables(scale)))}
    rows = [(s, sources[s], days[s].date().toordinal(), w) for s, w in words.items() if days[s]]
    assert sorted(tuple(r) for r in A.related_articles(spark, tables(scale)).collect()) == by_all_pairs(rows)
