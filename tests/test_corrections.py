"""Withdrawn batches, merged entries, addresses, filled categories and site reports against plain restatements."""

import tempfile
import unicodedata
from collections import defaultdict

import pytest
from helpers import as_dicts, table_rows, tables
from presslake.operators import corrections as co
from presslake.operators.silver import silver_transform
from presslake.queries import articles as A
from presslake.queries import warehouse as W
from presslake.session import read_table

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
def test_withdrawn_batches_give_way_to_the_next_good_version(spark, scale):
    versions = silver_transform(read_table(spark, tables(scale), "raw_articles"), A.DEFAULT_AS_OF, keep=["batch_id"]).persist()
    rows = sorted(versions.select("seq", "article_id", "batch_id").collect(), key=lambda r: r["seq"])
    latest = {}
    for r in sorted(table_rows(scale, "quality_log"), key=lambda r: (r["checked_at"], r["log_id"])):
        latest[r["run_id"]] = r["score"]
    for threshold in (70, 90):  # few batches fail the gate, so a stricter one is tried as well
        failed = {b for b, s in latest.items() if s < threshold}
        before, after = {}, {}
        for r in rows:
            before.setdefault(r["article_id"], r)
            if r["batch_id"] not in failed:
                after.setdefault(r["article_id"], r["seq"])
        want = {(k, r["batch_id"], r["seq"], after.get(k)) for k, r in before.items() if r["batch_id"] in failed}
        kept, changed = co.withdraw(versions, co.failed_batches(read_table(spark, tables(scale), "quality_log"), threshold))
        assert {tuple(r) for r in changed.collect()} == want
        assert {r["article_id"]: r["seq"] for r in kept.collect()} == after
        if threshold == 70:
            assert {tuple(r) for r in A.withdraw_batches(spark, tables(scale)).collect()} == want
    versions.unpersist()


def test_stored_dimensions_are_merged_by_spelling(spark):
    got = as_dicts(W.merge_dimension_members(spark, tables("sf0.01")))
    groups = defaultdict(list)
    for r in got:
        groups[r["dimension"], " ".join(unicodedata.normalize("NFC", r["name"]).split()).lower()].append(r["member_id"])
    assert any(len(g) > 1 for g in groups.values())
    want = {(d, i): min(g) for (d, _), g in groups.items() for i in g}
    assert {(r["dimension"], r["member_id"]): r["kept_id"] for r in got} == want


@pytest.mark.parametrize(
    ("url", "address"),
    [
        ("https://a.example/x?id=5&utm_source=feed", "a.example/x?id=5"),
        ("http://a.example/x?utm_a=1&id=5&utm_b", "a.example/x?id=5"),
        ("a.example/x?utm_source=feed", "a.example/x"),
        ("https://a.example/x?", "a.example/x"),
        ("https://A.example/X?b=1&a=2#utm_x", "A.example/X?b=1&a=2#utm_x"),
        ("HTTP://a.example/?my_utm_=1&UTM_b=2", "HTTP://a.example/?my_utm_=1&UTM_b=2"),
        ("https://a.example/x?q=1?utm_a=2", "a.example/x?q=1?utm_a=2"),
    ],
)
def test_addresses(spark, url, address):
    assert spark.createDataFrame([(url,)], "url string").select(co.address()).first()[0] == address


@SCALES
def test_every_page_has_one_main_article(spark, scale):
    got = as_dicts(A.article_aliases(spark, tables(scale)))
    seqs = {r["article_id"]: r["seq"] for r in as_dicts(A.silver_dedup(spark, tables(scale)))}
    pages = defaultdict(list)
    for r in got:
        pages[r["address"]].append(r["article_id"])
    assert all(r["main_id"] == min(pages[r["address"]], key=seqs.get) for r in got)
    assert len({r["article_id"] for r in got}) == len(got)


def test_categories_of_held_out_articles_are_found(spark):
    silver = {r["seq"]: r["category"] for r in as_dicts(A.silver_dedup(spark, tables("sf0.1")))}
    got = as_dicts(A.category_fill(spark, tables("sf0.1")))
    assert sorted(r["seq"] for r in got) == sorted(silver)
    labelled = {s for s, c in silver.items() if c != "Non classé"}
    held = [r for r in got if r["held_out"]]
    assert 0.15 <= len(held) / len(labelled) <= 0.25 and {r["seq"] for r in held} <= labelled
    right = sum(r["predicted"].lower() == silver[r["seq"]].lower() for r in held)
    assert right >= 0.9 * len(held)
    assert {r["predicted"] for r in got} <= {silver[s] for s in labelled}


@SCALES
def test_new_sources_are_described_by_their_first_article(spark, scale):
    first = {}
    for r in sorted(A.silver(spark, tables(scale)).select("seq", "source", "country", "language").collect()):
        first.setdefault("unknown" if r["source"] is None else r["source"], (r["country"], r["language"]))
    new = {r["source_id"]: r["source_name"] for r in as_dicts(W.dim_source(spark, tables(scale))) if r["is_new"]}
    got = {r[0]: tuple(r)[1:] for r in W.dim_source_attributes(spark, tables(scale)).collect()}
    assert got == {i: (name, *first[name]) for i, name in new.items()}


def article_pages(scale):
    profiles = {r["profile_id"]: r for r in table_rows(scale, "site_profiles")}
    for r in table_rows(scale, "web_pages"):
        if r["page_kind"] == "article" and r["http_status"] == 200 and r["html"] is not None:
            yield r, profiles.get(5 if r["profile_id"] is None else int(r["profile_id"]))
