"""Topic-record rules (decoding, quarantine, lateness, watermark) against a plain-Python reading."""

import datetime as dt
import json
from collections import Counter

import pytest
from helpers import as_dicts, table_rows, tables

from presslake.queries import stream as S


def decoded(rec):
    try:
        v = json.loads(rec["value"])
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def ingested(v):
    text = v.get("ingested_at")
    if not text:
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)
    except ValueError:
        return None


def utc(ts):
    return ts.to_pydatetime().astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def name(request):
    return request.param


def test_quarantine(spark, name):
    recs = table_rows(name, "article_stream")
    want = {}
    for r in recs:
        v = decoded(r)
        reason = "unparseable" if v is None else "no_url" if not v.get("url") else "no_content" if v.get("content") is None else None
        if reason:
            want[(r["partition"], r["offset"])] = reason
    got = {(r["partition"], r["offset"]): r["reason"] for r in as_dicts(S.stream_quarantine(spark, tables(name)))}
    assert got == want


def test_late_records(spark, name):
    want = {}
    for r in table_rows(name, "article_stream"):
        v = decoded(r)
        it = ingested(v) if v else None
        if it is None:
            continue
        late = utc(r["timestamp"]) - it
        if late > dt.timedelta(hours=1):
            want[(r["partition"], r["offset"])] = int(late.total_seconds())
    got = {(r["partition"], r["offset"]): r["lateness_seconds"] for r in as_dicts(S.stream_late_records(spark, tables(name)))}
    assert got == want


def test_hourly_volume_watermark(spark, name):
    recs = sorted(table_rows(name, "article_stream"), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    mark, counts = None, Counter()
    for r in recs:
        v = decoded(r)
        it = ingested(v) if v else None
        if it is not None and not (mark is not None and it < mark - dt.timedelta(hours=24)):
            counts[(it.replace(minute=0, second=0, microsecond=0), v.get("source"))] += 1
        if it is not None:
            mark = it if mark is None else max(mark, it)
    got = {(r["window_start"], r["source"]): r["records"] for r in as_dicts(S.stream_hourly_volume(spark, tables(name)))}
    assert got == dict(counts)
