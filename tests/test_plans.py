"""Physical plans: the shapes that keep the jobs cheap on large inputs."""

from helpers import tables

from presslake.queries import articles as A
from presslake.queries import quality as Q
from presslake.queries import warehouse as W


def plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_limited_before_its_shuffle(spark):
    p = plan(A.silver_dedup(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = A.raw(spark, tables("sf0.001")).filter("seq > 10").select("seq", "url")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(seq), GreaterThan(seq,10)]" in text
    assert "ReadSchema: struct<seq:bigint,url:string>" in text


def test_no_python_in_cleaning_and_quality(spark):
    for df in [A.silver_dedup(spark, tables("sf0.001")), Q.dq_anomalies(spark, tables("sf0.001"))]:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_language_dimension_is_broadcast(spark):
    p = plan(W.v_language_distribution(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in p


def test_gold_counts_share_one_scan(spark):
    from presslake.operators import gold

    t = gold.gold_tables(A.silver(spark, tables("sf0.001")), A.DEFAULT_AS_OF)
    assert "Expand" in plan(t["articles_per_source"])
