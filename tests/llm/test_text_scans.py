"""Periodic runs, line quality and ranked search against plain restatements on small made-up texts."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from presslake.llm.line_quality import clean_by_lines
from presslake.llm.periodic_runs import find_runs
from presslake.llm.ranked_search import ranked_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Made-up texts: nothing, white space, other spaces, odd signs, and one word without end.
ODD = [None, "", " \t\n", "a", "a b a b", "a\x1cb", "aaa " * 6, "go " * 30000, "x y z " * 4 + "x", "漢字 🙂 " * 9]
# Columns whose names clash with those of the results.
EXTRA = "n_words long, score string, id string, terms string, rank int"


def frame(spark, texts, first=0):
    rows = [(first + i, t, 7, "s", "x", "t", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}")


def runs_by_trial(words):
    """Try every period at every word."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            smaller = any(words[i : i + size - d] == words[i + d : i + size] for d in range(1, q))
            if j > i and size >= max(6, 4 * q) and not smaller:
                found.append((i, size, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_trial_of_every_period(spark):
    rng = random.Random(3)
    texts = ODD[:7] + ODD[8:]
    for _ in range(400):
        words = [rng.choice("abcdef"[: rng.randint(1, 6)]) for _ in range(rng.randint(0, 50))]
        period = rng.randint(1, 7)
        texts.append(" ".join(words[: rng.randint(0, 20)] + words[:period] * rng.randint(0, 9) + words[: rng.randint(0, 9)]))
    found = {r["doc_id"]: r for r in find_runs(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = runs_by_trial(words)
        dropped = {k for start, size, period in runs for k in range(start + period, start + size)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["n_words"] == len(words)
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_runs_of_long_and_repeated_rows_and_no_rows(spark):
    long_cycle = " ".join(f"w{i % 9000}" for i in range(45000))
    rows = frame(spark, [ODD[7], long_cycle]).unionAll(frame(spark, [ODD[7]]))
    found = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], len(r["collapsed"].split())) for r in find_runs(rows).collect())
    assert found == [(0, [(0, 30000, 1)], 1)] * 2 + [(1, [(0, 45000, 9000)], 9000)]
    assert find_runs(rows.limit(0)).count() == 0


def test_line_quality_counts_and_verdicts(spark):
    prose = "It rained all day in the old town. Nobody went out, and the shops closed early."
    menu = "Home | News | Sport | About"
    texts = [
        prose,
        f"{menu}\n{prose}\nWe use cookies to improve this site.\nThe end.\nThe end.",
        f"{menu}\n{menu} | More | Even more\nIt rained all day.",
        "BUY!! NOW!! BEST!! PRICE!! EVER!! SEEN!! HERE!! TODAY!! ONLY!! HURRY!!",
        "a title without an end\n" + prose,
        "same five words come back " * 4,
        "Nine words are too few for any good text.",
        *ODD,
    ]
    found = {r["doc_id"]: r for r in clean_by_lines(frame(spark, texts)).collect()}
    assert [found[i]["kept"] for i in range(7)] == [True, True, False, False, True, False, False]
    assert found[1]["clean_text"] == prose + "\nThe end."
    assert found[1]["failed_lines"] == {"navigation": 1, "boilerplate": 1, "repeated": 1}
    assert found[4]["failed_lines"] == {"unfinished": 1}
    assert not any(found[7 + i]["kept"] for i in range(len(ODD)))
    for i, text in enumerate(texts):
        words, text = WORD.findall(text or ""), text or ""
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = found[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert clean_by_lines(frame(spark, []).limit(0)).count() == 0


def scored_one_by_one(texts, queries, k):
    """Score every text for every query."""
    terms = [Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for t in texts]
    n_docs, total = sum(1 for t in terms if t), sum(sum(t.values()) for t in terms)
    held = Counter(x for t in terms for x in t)
    out = []
    for q, query in enumerate(queries):
        asked = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), query or ""))
        scores = []
        for i, t in enumerate(terms):
            m = 75 + (25 * sum(t.values()) * n_docs) // total if total else 0
            weight = lambda x: floor(1000 * log((2 * n_docs + 2) / (2 * held[x] + 1)))
            score = sum(weight(x) * (10**9 * t[x] // (1000 * t[x] + 12 * m)) for x in asked if t[x])
            if score > 0:
                scores.append((-score, i))
        out += [(100 + q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize(("block_terms", "shard_docs"), [(1 << 18, 1 << 16), (40, 300)])
def test_ranked_search_equals_scoring_every_text(spark, block_terms, shard_docs):
    rng = random.Random(4)
    common, rare = [f"c{i}" for i in range(12)], [f"R{i}é" for i in range(500)]
    texts = [t for t in ODD if t is None or len(t) < 1000]
    for _ in range(9000):  # more than one span of documents; many equal scores
        texts.append(" ".join(rng.choices(common, k=rng.randint(1, 9)) + rng.choices(rare, k=rng.randint(0, 3))))
    queries = [None, "", "?!", "unheard", "A", "c1", "c1 C1 c2", "r7É", "c3 r7É R8é", "字 漢字"]
    queries += [" ".join(rng.choices(common, k=4) + rng.choices(rare, k=4)) for _ in range(10)]
    asked = frame(spark, queries, first=100).withColumnRenamed("doc_id", "query_id")
    found = ranked_search(frame(spark, texts), asked, 5, block_terms, shard_docs)
    assert sorted(tuple(r) for r in found.collect()) == scored_one_by_one(texts, queries, 5)


def test_ranked_search_without_rows_or_with_repeated_and_missing_ids(spark):
    texts, asked = frame(spark, ["a b", "a c"]), frame(spark, ["a"]).withColumnRenamed("doc_id", "query_id")
    assert ranked_search(texts.limit(0), asked).count() == 0
    assert ranked_search(texts, asked.limit(0)).count() == 0
    unknown = texts.selectExpr("cast(null as long) doc_id", "text")
    twice = texts.select("doc_id", "text").unionAll(texts.select("doc_id", "text")).unionAll(unknown)
    assert [r["doc_id"] for r in ranked_search(twice, asked).orderBy("rank").collect()] == [0, 0, 1, 1]
