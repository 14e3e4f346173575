"""Streams that keep stored tables current: any cut, stop or replay of the topic gives the same rows."""

import datetime as dt
import json
import tempfile

import pytest
from helpers import as_dicts, table_rows, tables

from presslake.operators import warehouse as wh
from presslake.queries import articles as A
from presslake.queries import stream as S
from presslake.schemas import TOPIC_RECORD
from presslake.session import read_table
from presslake.streaming import events as ev
from presslake.streaming import warehouse as sw

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
BODY = "Made-up body of an article that is long enough to be valid, because it has over one hundred characters. "


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def record(number, article_id, source="S", category="c", title="A good title", content=BODY, hours=0, value=None):
    """A made-up topic record that arrives ``number`` minutes after the start."""
    arrived = START + dt.timedelta(minutes=number)
    fields = {"article_id": article_id, "title": title, "content": content, "source": source, "category": category}
    fields |= {"url": f"http://a.example/{article_id}", "published_at": "2026-05-01", "scraped_at": arrived.isoformat()}
    fields["ingested_at"] = (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S")
    return (article_id, value or json.dumps(fields), "t", number % 2, number, arrived)


RECORDS = [
    record(0, "old"),  # stored already
    record(1, "a", title="no"),  # too short a title: the next version is the first valid one
    record(2, "a", source="New", category=None),
    record(3, None, source="Never"),
    record(4, "b", source="New", category="<b>Sport</b>"),
    record(5, "x", value="{cut"),
    record(6, "a", source="Later"),
    record(7, "c", source=None, content=BODY * 2),
    record(8, "d", source="new"),  # names differ by case, so they are two
    record(9, "b", source="Later"),
]
WANTED = {
    "old": ("S", "c", False),
    "a": ("New", "Non classé", True),
    "b": ("New", "Sport", True),
    "c": ("unknown", "c", True),
    "d": ("new", "c", True),
}


@pytest.fixture
def stored(spark):
    base = fresh()
    stamp = START.replace(tzinfo=None)
    spark.createDataFrame([(5, "S", stamp)], "source_id long, source_name string, created_at timestamp").write.parquet(f"{base}/s")
    spark.createDataFrame([(2, "c", stamp)], "category_id long, category_name string, created_at timestamp").write.parquet(f"{base}/c")
    facts = read_table(spark, tables("sf0.001"), "wh_facts").limit(1).selectExpr("* except (article_id, source_id, category_id)")
    facts.selectExpr("'old' article_id", "5L source_id", "2L category_id", "*").write.parquet(f"{base}/f")
    return {wh.DIM_SOURCE: f"{base}/s", wh.DIM_CATEGORY: f"{base}/c", wh.FACT: f"{base}/f"}


def loaded(spark, sink):
    """The facts with their names, after a check that every name has one id."""
    names = {}
    for table, prefix in ((wh.DIM_SOURCE, "source"), (wh.DIM_CATEGORY, "category")):
        rows = [(r[f"{prefix}_id"], r[f"{prefix}_name"]) for r in sink.table(spark, table).collect()]
        assert len({i for i, _ in rows}) == len({n for _, n in rows}) == len(rows)
        names[prefix] = dict(rows)
    facts = sink.table(spark, wh.FACT).collect()
    assert len({f["article_id"] for f in facts}) == len(facts)
    return {f["article_id"]: (names["source"][f["source_id"]], names["category"][f["category_id"]], f["article_id"] != "old") for f in facts}


@pytest.mark.parametrize("parts", [1, 4])
def test_any_division_of_the_topic_loads_the_same_facts(spark, stored, parts):
    base = fresh()
    sink = sw.WarehouseSink(stored, f"{base}/added", A.DEFAULT_AS_OF)
    for _ in ev.arrivals(spark.createDataFrame(RECORDS, TOPIC_RECORD), f"{base}/topic", parts):
        sw.load_stream(ev.read_topic(spark, path=f"{base}/topic"), sink, f"{base}/checkpoint")
    assert loaded(spark, sink) == WANTED
    assert [r["value"] for r in spark.read.parquet(f"{base}/added/{sw.QUARANTINE}").collect()] == ["{cut"]
    assert sink.table(spark, wh.DIM_SOURCE).where("source_name = 'Never'").isEmpty()


@pytest.mark.parametrize("table", [sw.QUARANTINE, wh.DIM_SOURCE, wh.DIM_CATEGORY, wh.FACT])
def test_a_stop_before_any_write_and_a_replay_lose_and_repeat_nothing(spark, stored, table):
    class Stopping(sw.WarehouseSink):
        stop = True

        def _write(self, rows, name, batch_id):
            if self.stop and name == table and batch_id == 1:
                raise RuntimeError("stopped by the test")
            super()._write(rows, name, batch_id)

    base = fresh()
    sink = Stopping(stored, f"{base}/added", A.DEFAULT_AS_OF)
    records = spark.createDataFrame(RECORDS, TOPIC_RECORD)
    for part in ev.arrivals(records, f"{base}/topic", 3):
        topic = ev.read_topic(spark, path=f"{base}/topic")
        if part == 1:
            with pytest.raises(Exception, match="stopped by the test"):
                sw.load_stream(topic, sink, f"{base}/checkpoint")
            sink.stop = False
        sw.load_stream(ev.read_topic(spark, path=f"{base}/topic"), sink, f"{base}/checkpoint")
    assert loaded(spark, sink) == WANTED
    sink(ev.decode(records.where("offset <= 3")), 0)  # the first batch comes once more, after all others
    assert loaded(spark, sink) == WANTED


def test_stored_topic_loads_every_new_article_once(spark):
    got = as_dicts(S.stream_warehouse_load(spark, tables("sf0.01")))
    stored = {r["article_id"] for r in table_rows("sf0.01", "wh_facts")}
    valid = {r["article_id"] for r in as_dicts(S.stream_silver(spark, tables("sf0.01")))} - {None}
    assert {r["article_id"] for r in got if not r["is_new"]} == stored
    assert sorted(r["article_id"] for r in got if r["is_new"]) == sorted(valid - stored)
    assert all(r["source_name"] is not None and r["category_name"] is not None for r in got if r["is_new"])


@pytest.mark.parametrize(
    ("value", "ok"),
    [
        ('{"url": "u"}', True),
        (' {\n "url": "u", "more": {"x": [1]} }\n', True),
        ("{}", True),
        ('{"url": "u"} trailing', False),
        ('{"url": "u"} {"url": "v"}', False),
        ('{"url": "u"}, {"url": "v"}', False),
        ('{"url": "u"}, "more": 1', False),
        ('{"url": "u"}], [{"url": "v"}', False),
        ('{"url": "u"}}', False),
        ("{'url': 'u'}", False),
        ('[{"url": "u"}]', False),
        ("null", False),
        ("", False),
        (None, False),
    ],
)
def test_only_a_single_json_object_is_decoded(spark, value, ok):
    row = ev.decode(spark.createDataFrame([(value,)], "value string")).first()
    assert row["ok"] == ok
    assert row["url"] == ("u" if ok and "url" in value else None)


def test_live_volume_of_the_stored_topic_stays_within_its_bounds(spark):
    live = {(r[0], r[1]): r[2] for r in S.stream_hourly_volume_live(spark, tables("sf0.01")).collect()}
    strict = {(r[0], r[1]): r[2] for r in S.stream_hourly_volume(spark, tables("sf0.01")).collect()}
    every = {}
    for r in table_rows("sf0.01", "article_stream"):
        try:
            value = json.loads(r["value"])
            hour = dt.datetime.fromisoformat(value["ingested_at"]).replace(minute=0, second=0, microsecond=0)
        except (ValueError, TypeError, KeyError):
            continue
        every[hour, value.get("source")] = every.get((hour, value.get("source")), 0) + 1
    assert set(strict) <= set(live) <= set(every)
    assert all(strict.get(k, 0) <= n <= every[k] for k, n in live.items())
