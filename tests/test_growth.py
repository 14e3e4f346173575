"""Plans that decide whether a job still fits its tasks and its driver on large tables."""

import json
import os
import re

from pyspark.sql import functions as F

from presslake.llm import components
from presslake.llm.shingle_join import similar_documents
from presslake.operators import gold as gd
from presslake.operators import incremental as inc
from presslake.operators import silver as sv
from presslake.queries import articles as Q
from presslake.schemas import BRONZE_ROW

ARTICLE = "seq long, article_id string, language string, title string, content string"


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def articles(spark):
    rows = [(1, "a", "en", "alpha", "river river alpha stone alpha river"), (2, "b", "en", "stone", "with"), (3, None, None, None, None)]
    return spark.createDataFrame(rows, ARTICLE)


def one_file(spark, rows=64):
    """Raw articles as one task reads them; the texts are made up for the test."""
    row = [F.lit(None).cast(f.dataType).alias(f.name) for f in BRONZE_ROW if f.name not in ("seq", "article_id", "title", "content")]
    texts = [F.lit("A river title").alias("title"), F.repeat(F.lit("stone bridge "), F.lit(20)).alias("content")]
    return spark.range(0, rows, 1, 1).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("article_id"), *texts, *row)


def test_one_file_is_cleaned_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cleaned = sv.silver_transform(one_file(spark), "2026-07-01")
        assert cleaned.select(F.spark_partition_id()).distinct().count() > 1
        assert cleaned.count() == 64
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def deals_before_ranking(text: str) -> bool:
    """Whether a plan deals rows to even tasks before it ranks the versions of each article."""
    return "REBALANCE" in text.rpartition("WindowGroupLimit")[2]


def ranked_columns(df, capsys) -> str:
    """The columns that are sorted and shuffled to find the first version of each article."""
    capsys.readouterr()
    df.explain("formatted")
    return re.search(r"\) WindowGroupLimit\s*\nInput \[\d+\]: (.*)", capsys.readouterr().out)[1]


def test_top_keywords_rank_versions_without_their_texts(spark, capsys, tmp_path):
    one_file(spark).write.parquet(f"{tmp_path}/raw_articles.parquet")
    top = Q.top_keywords(spark, str(tmp_path))
    assert not re.search("title|content", ranked_columns(top, capsys))
    assert [tuple(r)[:2] for r in top.collect()] == [("bridge", 64), ("river", 64), ("stone", 64), ("title", 64)]


def test_top_keywords_per_language_rank_versions_without_their_texts(spark, capsys, tmp_path):
    one_file(spark).write.parquet(f"{tmp_path}/raw_articles.parquet")
    top = Q.top_keywords_per_language(spark, str(tmp_path))
    assert not re.search("title|content", ranked_columns(top, capsys))
    assert {(r["keyword"], r["frequency"], r["rank"]) for r in top.collect()} == {(w, 64, i + 1) for i, w in enumerate(("bridge", "river", "stone", "title"))}


def test_filters_use_texts_that_are_cleaned_already(spark, capsys):
    capsys.readouterr()
    sv.silver_transform(one_file(spark), "2026-07-01").explain("formatted")
    conditions = re.findall("Condition : .*", capsys.readouterr().out)
    assert conditions and not any("regexp_replace" in c for c in conditions)


def test_gold_updates_rank_versions_without_their_texts(spark, capsys, tmp_path, monkeypatch):
    seen, store = {}, inc.materialize
    monkeypatch.setattr(inc, "materialize", lambda df, name: store(seen.setdefault(name, df), name))
    gold = inc.IncrementalGold(spark, str(tmp_path), "2026-07-01")
    assert gold.update(one_file(spark)) == 1
    assert not re.search("title|content", ranked_columns(seen["first_versions"], capsys))
    assert gold.counts().where("table_name = 'top_keywords' and article_count = 64").count() == 4


def test_components_join_nothing(spark, capsys, monkeypatch):
    plans, store = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: plans.append(plan(df, capsys)) or store(df, name))
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(31, 30), (40, 40)], "a long, b long")
    found = {tuple(r) for r in components.connected_components(chain).collect()}
    assert found == {(i, 0) for i in range(21)} | {(30, 30), (31, 30)}
    assert len(plans) > 1 and not any("Join" in p for p in plans)
    assert components.connected_components(chain.where("a = b")).count() == 0


def test_top_keywords_rank_versions_in_even_tasks(spark, capsys):
    top = gd.top_keywords(sv.silver_articles(one_file(spark), "2026-07-01"))
    assert deals_before_ranking(plan(top, capsys))
    assert [tuple(r) for r in top.collect()] == [("bridge", 64), ("river", 64), ("stone", 64), ("title", 64)]


def test_top_keywords_per_language_rank_versions_in_even_tasks(spark, capsys):
    top = gd.top_keywords_per_language(sv.silver_articles(one_file(spark), "2026-07-01"), n=2)
    assert deals_before_ranking(plan(top, capsys))
    assert {(r["keyword"], r["frequency"], r["rank"]) for r in top.collect()} == {("bridge", 64, 1), ("river", 64, 2)}


def test_gold_updates_clean_their_batches_in_even_tasks(spark, capsys, tmp_path, monkeypatch):
    seen, store = {}, inc.materialize
    monkeypatch.setattr(inc, "materialize", lambda df, name: store(seen.setdefault(name, df), name))
    gold = inc.IncrementalGold(spark, str(tmp_path), "2026-07-01")
    assert gold.update(one_file(spark)) == 1
    assert deals_before_ranking(plan(seen["first_versions"], capsys))
    assert gold.counts().where("table_name = 'articles_per_source'").first()["article_count"] == 64


def test_near_copies_shuffle_their_links(spark, capsys):
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(40 + i % 2))) for i in range(6)], "doc_id long, text string")
    groups = similar_documents(docs, share=80, words=5)
    assert "BroadcastHashJoin [id" not in plan(groups, capsys)
    assert groups.agg(F.count_distinct("component_id"), F.min("component_id")).first() == (1, 0)


def test_article_keywords_are_counted_inside_their_row(spark, capsys):
    tops = gd.article_top_keywords(articles(spark), 2)
    assert not re.search("Aggregate|Exchange|Window|Sort ", plan(tops, capsys))
    got = [tuple(r) for r in tops.select("seq", "rank", "keyword", "occurrences").orderBy("seq", "rank").collect()]
    assert got == [(1, 1, "alpha", 3), (1, 2, "river", 3), (2, 1, "stone", 1)]


def test_top_keywords_group_by_word_only(spark, capsys):
    top = gd.top_keywords(articles(spark), n=2)
    assert "keys=[article_id" not in plan(top, capsys)
    assert [tuple(r) for r in top.collect()] == [("stone", 2), ("alpha", 1)]


def test_top_keywords_per_language_group_by_language_and_word_only(spark, capsys):
    top = gd.top_keywords_per_language(articles(spark), n=1)
    assert "keys=[article_id" not in plan(top, capsys)
    assert [(r["language"], r["keyword"], r["frequency"]) for r in top.collect()] == [("en", "stone", 2)]
