"""Run journal, lineage and quality-log jobs against plain-Python readings of the stored events."""

from collections import Counter, defaultdict

import pytest
from helpers import as_dicts, table_rows, tables

from presslake.queries import governance as G


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def name(request):
    return request.param


def journal(events):
    runs = defaultdict(list)
    for e in events:
        runs[e["run_id"]].append(e)
    out = {}
    for run, evs in runs.items():
        last = max(evs, key=lambda e: (e["event_time"], e["event_id"]))
        ok = last["status"] == "success"
        out[run] = {
            "status": last["status"],
            "dag_id": last["dag_id"],
            "start_time": min(e["event_time"] for e in evs),
            "end_time": last["event_time"] if last["status"] in ("success", "failed") else None,
            "articles_in": last["articles_in"] if ok else None,
            "articles_out": last["articles_out"] if ok else None,
            "notes": last["notes"] if ok else None,
            "error": last["error"][:500] if last["status"] == "failed" and last["error"] is not None else None,
        }
    return out


def test_run_journal(spark, name):
    events = table_rows(name, "run_events")
    want = journal(events)
    got = {r["run_id"]: r for r in as_dicts(G.run_journal(spark, tables(name)))}
    assert set(got) == set(want)
    for run, w in want.items():
        g = got[run]
        for k, v in w.items():
            have = g[k]
            if hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime().replace(tzinfo=None)
            if k in ("articles_in", "articles_out") and v is not None:
                v = int(v)
            assert have == v, (run, k)


def test_lineage_events_and_incomplete_runs(spark, name):
    log = table_rows(name, "lineage_log")
    unique = {}
    for e in log:
        unique[(e["run_id"], e["event_id"])] = e
    per_run = defaultdict(list)
    for e in unique.values():
        per_run[e["run_id"]].append(e)
    want = {}
    for run, evs in per_run.items():
        for i, e in enumerate(sorted(evs, key=lambda e: (e["timestamp"], e["event_id"])), 1):
            want[(run, e["event_id"])] = i
    got = {(r["run_id"], r["event_id"]): r["step"] for r in as_dicts(G.lineage_events(spark, tables(name)))}
    assert got == want
    inc = {r["run_id"]: (r["last_layer"], r["stages"]) for r in as_dicts(G.incomplete_runs(spark, tables(name)))}
    exp = {}
    for run, evs in per_run.items():
        if not any(e["layer"] == "quality" for e in evs):
            last = max(evs, key=lambda e: (e["timestamp"], e["event_id"]))
            exp[run] = (last["layer"], len({e["layer"] for e in evs}))
    assert inc == exp


def test_run_durations_and_failures(spark, name):
    events = table_rows(name, "run_events")
    j = journal(events)
    got = {r["run_id"]: (r["duration_seconds"], r["attempts"]) for r in as_dicts(G.run_durations(spark, tables(name)))}
    want = {}
    for run, s in j.items():
        if s["status"] in ("success", "failed"):
            secs = int(s["end_time"].timestamp()) - int(s["start_time"].timestamp())
            attempts = len({e["event_time"] for e in events if e["run_id"] == run and e["status"] == "running"})
            want[run] = (secs, attempts)
    assert got == want
    failed = [e for e in events if e["status"] == "failed"]
    rep = {(r["dag_id"], r["day"]): r for r in as_dicts(G.run_failure_report(spark, tables(name)))}
    groups = defaultdict(list)
    for e in failed:
        groups[(e["dag_id"], e["event_time"].date())].append(e)
    assert set(rep) == set(groups)
    for k, evs in groups.items():
        lines = Counter(e["error"].split("\n", 1)[0].strip() for e in evs if e["error"] is not None)
        top = sorted(lines.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] if lines else None
        assert rep[k]["failures"] == len(evs)
        assert rep[k]["runs"] == len({e["run_id"] for e in evs})
        assert rep[k]["top_error"] == top


def test_quality_log_views(spark, name):
    log = table_rows(name, "quality_log")
    top = sorted(log, key=lambda r: (r["checked_at"], r["log_id"]), reverse=True)[:10]
    got = [r["log_id"] for r in as_dicts(G.quality_history(spark, tables(name)))]
    assert sorted(got) == sorted(r["log_id"] for r in top)
    days = defaultdict(list)
    for r in log:
        days[r["checked_at"].date()].append(r)
    trend = {r["day"]: r for r in as_dicts(G.quality_trend_daily(spark, tables(name)))}
    assert set(trend) == set(days)
    for d, rs in days.items():
        assert trend[d]["runs"] == len(rs)
        assert trend[d]["articles"] == sum(r["total"] for r in rs)
        assert abs(trend[d]["mean_score"] - sum(r["score"] for r in rs) / len(rs)) < 1e-9
