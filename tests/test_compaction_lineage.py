"""Merged landing days and the reach of datasets, against plain restatements."""

import json
import os
import random
import tempfile
from collections import Counter, deque

import pytest
from helpers import as_dicts, raw_rows, table_rows, tables

from presslake.operators.governance import derived_datasets
from presslake.queries import governance as G
from presslake.queries import lake as L
from presslake.sources.compaction import Landing

LINK = "input_ref string, output_ref string"


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(folder, hour, rows, name="part-0.json", day="01"):
    """A made-up hourly landing file."""
    path = os.path.join(folder, "year=2026", "month=05", f"day={day}", f"hour={hour}")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.writelines(json.dumps(r, ensure_ascii=False) + "\n" for r in rows)


ROWS = [
    {"seq": 1, "title": None, "content": ""},
    {"seq": 2, "title": "  Été\u2028\r\n ", "content": "\u0085 x"},
    {"seq": 2, "title": "  Été\u2028\r\n ", "content": "\u0085 x"},
    {"seq": 3, "title": "سلام 🙂", "content": '"quoted" \\ slash'},
]


def held(landing):
    return Counter((r["seq"], r["title"], r["content"]) for r in landing.rows().collect())


def wanted(rows):
    return Counter((r["seq"], r["title"], r["content"]) for r in rows)


def test_merged_days_keep_every_row_and_late_files_join_them(spark):
    hourly = fresh()
    land(hourly, "00", ROWS[:2])
    land(hourly, "07", ROWS[2:])
    land(hourly, "07", ROWS, name="part-1.json")
    land(hourly, "01", ROWS, day="02")
    landing = Landing(spark, hourly, fresh())
    assert held(landing) == wanted(ROWS * 3)
    assert sorted(landing.compact()) == [("2026", "05", "01"), ("2026", "05", "02")]
    assert held(landing) == wanted(ROWS * 3)
    assert landing.compact() == []
    days = landing.commits().select("day", "rows", "files_before", "files_after").distinct().collect()
    assert sorted(map(tuple, days)) == [("01", 8, 3, 1), ("02", 4, 1, 1)]
    land(hourly, "23", ROWS[:1])  # lands after its day was merged
    assert held(landing) == wanted(ROWS * 3 + ROWS[:1])
    assert landing.compact() == [("2026", "05", "01")]
    assert held(landing) == wanted(ROWS * 3 + ROWS[:1])


@pytest.mark.parametrize("step", ["before the rows", "before the check", "before the commit"])
def test_a_stopped_merge_loses_and_repeats_nothing(spark, step):
    class Stopping(Landing):
        def _merged_lines(self, days=None):
            if step == "before the rows" and days is not None:
                raise RuntimeError("stopped by the test")
            return super()._merged_lines(days)

        def _commit(self, lines, waiting, earlier, version, target):
            if step == "before the check":
                raise RuntimeError("stopped by the test")
            lost = lines.limit(1) if step == "before the commit" else lines  # the check fails: too few lines
            super()._commit(lines.unionByName(lost), waiting, earlier, version, target)

    hourly, merged = fresh(), fresh()
    land(hourly, "00", ROWS)
    land(hourly, "01", ROWS)
    with pytest.raises(RuntimeError):
        Stopping(spark, hourly, merged).compact()
    landing = Landing(spark, hourly, merged)
    assert held(landing) == wanted(ROWS * 2)
    assert landing.compact() == [("2026", "05", "01")]
    assert held(landing) == wanted(ROWS * 2)


def test_a_large_day_keeps_several_files_but_no_more_than_before(spark):
    hourly = fresh()
    for hour in ("00", "01", "02"):
        land(hourly, hour, [{"seq": i, "title": "t", "content": hour} for i in range(500)])
    landing = Landing(spark, hourly, fresh())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else Spark joins such small parts
    landing.compact(file_bytes=1000)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    day = landing.commits().first()
    assert (day["rows"], day["files_before"]) == (1500, 3) and 1 < day["files_after"] <= 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_batches_are_all_in_the_merged_days(spark, scale):
    got = as_dicts(L.compact_landing(spark, tables(scale)))
    assert sum(r["rows"] for r in got) == len(raw_rows(scale))
    hours = Counter()
    for r in as_dicts(L.ingest_batch_hourly(spark, tables(scale))):
        hours[r["year"], r["month"], r["day"]] += r["rows"]
    assert {(r["year"], r["month"], r["day"]): r["rows"] for r in got} == hours
    assert all(1 <= r["files_after"] <= r["files_before"] for r in got)


def by_search(links):
    """Breadth-first from every dataset."""
    onwards = {}
    for a, b in links:
        onwards.setdefault(a, set()).add(b)
    found = set()
    for start in onwards:
        steps, queue = {start: 0}, deque([start])
        while queue:
            at = queue.popleft()
            for following in onwards.get(at, ()):
                if following not in steps:
                    steps[following] = steps[at] + 1
                    queue.append(following)
        found |= {(start, name, n) for name, n in steps.items() if n}
    return sorted(found)


def reached(spark, links):
    rows = derived_datasets(spark.createDataFrame(links, LINK)).select("dataset", "derived", "steps").collect()
    return sorted(map(tuple, rows))


def test_reach_over_chains_loops_and_repeated_links(spark):
    chain = [(f"d{i:02}", f"d{i + 1:02}") for i in range(12)]
    loops = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("a", "b"), ("a", "d"), ("A", "a ")]
    assert reached(spark, chain + loops) == by_search(chain + loops)
    assert reached(spark, []) == []


def test_reach_over_any_graph_and_the_stored_log(spark):
    rng = random.Random(8)
    links = [(f"n{rng.randint(0, 40)}", f"n{rng.randint(0, 40)}") for _ in range(60)]
    assert reached(spark, links) == by_search(links)
    log = [(r["input_ref"], r["output_ref"]) for r in table_rows("sf0.01", "lineage_log")]
    got = G.lineage_impact(spark, tables("sf0.01")).select("dataset", "derived", "steps").collect()
    assert sorted(map(tuple, got)) == by_search(log)
