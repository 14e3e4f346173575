"""Round trips through the lake, restartable streams, and idempotent warehouse loads."""

import os
import tempfile
from helpers import as_dicts, raw_rows, tables

from presslake.operators import enrich as en
from presslake.operators import silver as sv
from presslake.operators import warehouse as wh
from presslake.queries import articles as A
from presslake.queries import lake as L
from presslake.queries import stream as S
from presslake.queries import warehouse as W
from presslake.session import read_table
from presslake.sources import lake
from presslake.streaming import events as ev


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_bronze_round_trip(spark):
    rows = {r["seq"]: r for r in raw_rows("odd")}
    got = as_dicts(L.scan_bronze(spark, tables("odd")))
    assert len(got) == len(rows)
    for g in got:
        for c in ["article_id", "title", "content", "source", "url", "published_at"]:
            assert g[c] == rows[g["seq"]][c]


def test_bronze_reads_arrays_and_sets_corrupt_aside(spark):
    base = fresh()
    # Made-up bronze files for the test: one JSON array file and one line that is cut short.
    with open(os.path.join(base, "a.json"), "w", encoding="utf-8") as f:
        f.write('[{"seq": 1, "title": "Été"}, {"seq": 2, "title": null}]')
    arrays, bad = lake.scan_bronze(spark, base, multiline=True)
    assert sorted((r["seq"], r["title"]) for r in arrays.collect()) == [(1, "Été"), (2, None)]
    lines = fresh()
    with open(os.path.join(lines, "b.json"), "w", encoding="utf-8") as f:
        f.write('{"seq": 3, "title": "ok"}\n{"seq": 4, "title": "cut\n')
    good, bad = lake.scan_bronze(spark, lines)
    assert [r["seq"] for r in good.collect()] == [3]
    assert len(bad.collect()) == 1


def test_gold_tables_written_by_name(spark):
    got = {r["table_name"]: r["rows"] for r in as_dicts(L.sink_gold_tables(spark, tables("sf0.01")))}
    assert set(got) == set(wh.SNAPSHOT_KEYS)
    assert got["top_keywords"] == 30 and got["news_trends"] == 10


def test_event_envelope_round_trip(spark):
    from pyspark.sql import functions as F

    from presslake.schemas import RAW_FIELDS

    env = S.event_envelope(spark, tables("odd"))
    decoded = ev.decode(env.withColumnRenamed("seq", "s"))
    rows = {r["seq"]: r for r in raw_rows("odd")}
    for r in decoded.select("s", "ok", *RAW_FIELDS, "ingestion_mode").collect():
        assert r["ok"] and r["ingestion_mode"] == "streaming"
        for c in RAW_FIELDS:
            assert r[c] == rows[r["s"]][c]
    assert env.filter(F.col("key") == "unknown").count() == sum(1 for r in rows.values() if not r["article_id"])


def test_warehouse_load_twice_adds_nothing(spark):
    w = W.stored_warehouse(spark, tables("sf0.01"), "test_load")
    batch = A.enriched(spark, tables("sf0.01"), stored=True)
    first = {r["table_name"]: (r["rows_after"], r["rows_added"]) for r in wh.load_batch(w, batch, A.DEFAULT_AS_OF).collect()}
    second = {r["table_name"]: (r["rows_after"], r["rows_added"]) for r in wh.load_batch(w, batch, A.DEFAULT_AS_OF).collect()}
    assert all(v[1] == 0 for v in second.values())
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()}
    facts = w.read(wh.FACT)
    assert facts.groupBy("article_id").count().filter("count > 1").count() == 0
    sources = w.read(wh.DIM_SOURCE)
    assert sources.select("source_name").distinct().count() == sources.count()


def test_replay_batches_equals_ordered_load(spark):
    raw = read_table(spark, tables("sf0.001"), "raw_articles")
    e = en.enrich_articles(sv.silver_articles(raw, A.DEFAULT_AS_OF), A.DEFAULT_AS_OF)
    e = e.join(raw.select("seq", "batch_id"), "seq")
    first_batches = [r["batch_id"] for r in wh.batch_order(e).select("batch_id", "batch_rank").distinct().orderBy("batch_rank").limit(4).collect()]
    part = e.filter(e.batch_id.isin(first_batches))
    step = W.stored_warehouse(spark, tables("sf0.001"), "test_replay")
    loaded = wh.replay_batches(step, part, A.DEFAULT_AS_OF)
    assert len(loaded) == len(first_batches)
    assert wh.replay_batches(step, part, A.DEFAULT_AS_OF) == []
    one = W.stored_warehouse(spark, tables("sf0.001"), "test_replay_once")
    wh.load_batch(one, wh.batch_order(part), A.DEFAULT_AS_OF, order="load_order")
    a = sorted(map(tuple, step.read(wh.FACT).select("article_id", "source_id", "seq").collect()))
    b = sorted(map(tuple, one.read(wh.FACT).select("article_id", "source_id", "seq").collect()))
    assert a == b


def test_replay_keeps_the_first_batch_of_each_article(spark):
    folder = tables("sf0.01")
    raw = read_table(spark, folder, "raw_articles")
    first = {r["batch_id"]: r["first"] for r in raw.groupBy("batch_id").agg({"seq": "min"}).toDF("batch_id", "first").collect()}
    rows = sv.silver_transform(raw, A.DEFAULT_AS_OF, keep=["batch_id"]).select("batch_id", "seq", "article_id", "source").collect()
    rows.sort(key=lambda r: (r["batch_id"] is None, first[r["batch_id"]], r["seq"]))
    ids = {r["source_name"]: r["source_id"] for r in read_table(spark, folder, "wh_sources").collect()}
    stored = {r["article_id"] for r in read_table(spark, folder, "wh_facts").select("article_id").collect()}
    seen, want = set(), {}
    for r in rows:
        if (r["batch_id"], r["article_id"]) in seen:
            continue
        seen.add((r["batch_id"], r["article_id"]))
        source = ids.setdefault(wh.UNKNOWN_SOURCE if r["source"] is None else r["source"], max(ids.values(), default=0) + 1)
        if r["article_id"] is not None and r["article_id"] not in stored:
            want.setdefault(r["article_id"], (source, r["seq"]))
    got = {r["article_id"]: (r["source_id"], r["seq"]) for r in W.warehouse_replay_batches(spark, folder).collect()}
    assert got == want
