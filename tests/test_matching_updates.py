"""Run matching, spells, reconciliation, backfill and incremental counts against plain restatements."""

import bisect
import datetime as dt
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from helpers import as_dicts, raw_rows, table_rows, tables
from presslake.operators.gold import article_top_keywords
from presslake.operators.incremental import IncrementalGold
from presslake.operators.matching import match_runs, publishing_spells, reconcile_deliveries
from presslake.operators.silver import silver_transform
from presslake.queries import articles as A
from presslake.queries import governance as G
from presslake.queries import stream as S
from presslake.session import read_table

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])
RUN = "event_id long, run_id string, dag_id string, event_time timestamp, status string, articles_in long, articles_out long, notes string, error string"


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def at(text):
    return dt.datetime.fromisoformat(text)


def test_runs_hold_until_the_next_one_begins(spark):
    starts = {"a": "2026-05-01T10:00:00", "b": "2026-05-01T10:30:00", "c": "2026-05-01T10:30:00", "d": "2026-05-04T00:00:00.5"}
    events = [(i, r, "x", at(t), "running", None, None, None, None) for i, (r, t) in enumerate(starts.items())]
    scraped = {
        "2026-05-01T09:59:59.999999": None,
        "2026-05-01T10:00:00": "a",
        "2026-05-01T10:29:59.999999": "a",
        "2026-05-01T10:30:00": "c",  # two runs began at once
        "2026-05-03T23:59:59": "c",
        "2026-05-04T00:00:00.499999": "c",
        "2026-05-04T00:00:00.5": "d",
        "2027-01-01T00:00:00": "d",
        "2026-05-02": None,
        "2026-05-02T10:00:00Z": None,
        "2026-02-30T10:00:00": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame(list(enumerate(scraped)), "seq long, scraped_at string")
    found = {r["scraped_at"]: r["run_id"] for r in match_runs(rows, spark.createDataFrame(events, RUN)).collect()}
    assert found == scraped
    nothing = match_runs(rows, spark.createDataFrame([], RUN)).collect()
    assert len(nothing) == len(rows.collect()) and all(r["run_id"] is None for r in nothing)
    assert match_runs(rows.limit(0), spark.createDataFrame(events, RUN)).count() == 0


@SCALES
def test_article_runs_equal_a_sorted_search(spark, scale):
    runs = sorted((r["start_time"], r["run_id"], r["status"]) for r in as_dicts(G.run_journal(spark, tables(scale))))
    starts = [r[0] for r in runs]
    want = {}
    for r in raw_rows(scale):
        text = r["scraped_at"] or ""
        i = bisect.bisect_right(starts, at(text)) - 1 if re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d{1,6})?", text) else -1
        if i < 0:
            want[r["seq"]] = (None,) * 4
        else:
            same = None if r["batch_id"] is None else runs[i][1] == r["batch_id"]
            want[r["seq"]] = (runs[i][1], runs[i][2], (at(text) - starts[i]) // dt.timedelta(seconds=1), same)
    got = {r[0]: tuple(r)[1:] for r in A.article_run_match(spark, tables(scale)).collect()}
    assert got == want and any(v[0] for v in want.values())


def spells_in_order(rows, gap=dt.timedelta(hours=24)):
    """Go through each source's articles in time order."""
    times = defaultdict(list)
    for source, time in rows:
        times["Unknown" if source is None else source].append(time)
    out = []
    for source, moments in times.items():
        spells = []
        for t in sorted(moments):
            if not spells or t - spells[-1][-1] > gap:
                spells.append([])
            spells[-1].append(t)
        for i, s in enumerate(spells):
            silence = None if i == 0 else (s[0] - spells[i - 1][-1]) // dt.timedelta(seconds=1)
            out.append((source, i + 1, s[0], s[-1], len(s), silence))
    return sorted(out, key=repr)


def test_exactly_a_day_of_silence_does_not_end_a_spell(spark):
    times = ["2026-05-01T23:59:59", "2026-05-02T23:59:59", "2026-05-04T00:00:00", "2026-05-04T00:00:00", "2026-05-31T12:00:00"]
    rows = [(s, at(t)) for s in ("a", "a ", None) for t in times] + [("late", at(times[0]))]
    frame = spark.createDataFrame([*rows, ("a", None)], "source string, published_at_ts timestamp")
    assert sorted(map(tuple, publishing_spells(frame).collect()), key=repr) == spells_in_order(rows)
    assert publishing_spells(frame.limit(0)).count() == 0


@SCALES
def test_stored_spells_cover_every_dated_article(spark, scale):
    sources = {r["seq"]: r["source"] for r in as_dicts(A.silver_dedup(spark, tables(scale)))}
    dated = [(sources[r["seq"]], r["published_at_ts"]) for r in as_dicts(A.calendar_parts(spark, tables(scale))) if r["published_at_ts"]]
    assert sorted(map(tuple, A.source_bursts(spark, tables(scale)).collect()), key=repr) == spells_in_order(dated)


def test_deliveries_are_counted_on_both_sides(spark):
    lake, topic = ["u", "u", "U", "", "only"], ["u", "new", "new", None, ""]
    sides = [spark.createDataFrame([(x,) for x in side], "url string") for side in (lake, topic)]
    assert sorted(map(tuple, reconcile_deliveries(*sides).collect())) == [
        ("U", 1, 0, "lake_only"), ("new", 0, 2, "topic_only"), ("only", 1, 0, "lake_only"), ("u", 2, 1, "both")
    ]


@SCALES
def test_stored_deliveries_add_up(spark, scale):
    got = as_dicts(S.ingest_reconciliation(spark, tables(scale)))
    assert {r["url"]: r["lake_rows"] for r in got if r["lake_rows"]} == Counter(r["url"] for r in raw_rows(scale) if r["url"])
    bad = S.stream_quarantine(spark, tables(scale)).count()
    assert sum(r["topic_records"] for r in got) == len(table_rows(scale, "article_stream")) - bad


def recount(spark, folder):
    """Counts of all batches from the first valid version of each article, in batch order."""
    rows = read_table(spark, folder, "raw_articles")
    opened = {}
    for r in sorted(rows.select("batch_id", "seq").collect(), key=lambda r: r["seq"]):
        opened.setdefault(r["batch_id"], r["seq"])
    silver = silver_transform(rows, A.DEFAULT_AS_OF, keep=["batch_id"])
    words = defaultdict(list)
    for r in article_top_keywords(silver, 20).collect():
        words[r["seq"]].append(r["keyword"])
    order = lambda r: (r["batch_id"] is None, opened[r["batch_id"]], r["seq"])
    seen, counts = set(), {}
    for r in sorted(silver.collect(), key=order):
        if r["article_id"] in seen:
            continue
        seen.add(r["article_id"])
        day = (r["published_at"] or "")[:10] or (r["scraped_at"] or "")[:10] or None
        keys = [("articles_per_source", "Unknown" if r["source"] is None else r["source"]), ("articles_per_category", r["category"])]
        keys += [("articles_per_country", "Unknown" if r["country"] is None else r["country"]), ("language_distribution", r["language"])]
        keys += [("articles_per_day", day)] if day else []
        for key in keys + [("top_keywords", w) for w in words[r["seq"]]]:
            counts[key] = (counts.get(key, (0,))[0] + 1, r["batch_id"])
    return counts


def present(gold):
    return {(r["table_name"], r["key"]): (r["article_count"], r["last_batch"]) for r in gold.counts().collect()}


@SCALES
def test_incremental_counts_equal_a_recount(spark, scale):
    got = {(r[0], r[1]): (r[2], r[3]) for r in A.gold_incremental(spark, tables(scale)).collect()}
    assert got == recount(spark, tables(scale))


def test_repeated_and_stopped_updates_change_no_count(spark, monkeypatch):
    want = recount(spark, tables("sf0.001"))
    rows = read_table(spark, tables("sf0.001"), "raw_articles").persist()
    gold = IncrementalGold(spark, fresh(), A.DEFAULT_AS_OF)
    assert present(gold) == {}
    batches = [r[0] for r in rows.where("batch_id is not null").groupBy("batch_id").agg({"seq": "min"}).orderBy("min(seq)").collect()]
    early = rows.where(rows.batch_id.isin(batches[: len(batches) // 2]))
    with monkeypatch.context() as patched:
        patched.setattr(IncrementalGold, "_counts", lambda *_: 1 / 0)  # a stop after the ids are stored
        with pytest.raises(ZeroDivisionError):
            gold.update(early)
    assert present(gold) == {}
    assert gold.update(early) == len(batches) // 2
    state = present(gold)
    assert gold.update(early) == 0 and present(gold) == state
    gold.update(rows)  # the early batches come once more, with all others
    assert present(gold) == want
    rows.unpersist()
