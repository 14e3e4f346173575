"""Properties: results do not depend on partitioning; cleaning keeps its promises on odd text."""

import datetime as dt

from helpers import tables
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from presslake.functions import text as tx
from presslake.functions.dates import normalize_date
from presslake.queries import articles as A
from presslake.queries import quality as Q

# Made-up fragments for the test: tags, entities, odd white space, combining marks, Arabic.
PIECES = st.sampled_from(
    ["<p>", "</p>", "<b class='x'>", "&amp;", "&lt;b&gt;", "&nbsp;", "&#39;", "&copy;", " ", " ", "\t",
     " ", "\n", "é", "é", "le ", "the ", "de ", "و", "كتاب", "abc", "Été", "x" * 40, "&amp;lt;"]
)
TEXTS = st.lists(PIECES, max_size=30).map("".join)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_cleaning_leaves_single_spaces_and_is_stable(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    c = tx.clean_columns(df, {"c": "t"})
    got = tx.detect_language(c, "c", "t", out="lang").select("i", "c", "lang").collect()
    for row in got:
        assert row["c"] is None or (row["c"] and row["c"] == " ".join(row["c"].split()))
        assert row["lang"] in {"ar", "en", "fr", "unknown", texts[row["i"]]}


ISO = "%Y-%m-%dT%H:%M:%S"
# How a date may be written, and what of it is left then.
FORMS = [
    ("%d/%m/%Y", "%Y-%m-%dT00:00:00"),
    ("%d/%m/%Y %H:%M", "%Y-%m-%dT%H:%M:00"),
    ("%B %d, %Y", "%Y-%m-%dT00:00:00"),
    ("%Y-%m-%d %H:%M:%S", ISO),
    (ISO, ISO),
    (ISO + "Z", ISO),
    (ISO + "+01:00", ISO),
    (ISO + "-0530", ISO),
    ("  %d/%m/%Y ", "%Y-%m-%dT00:00:00"),
    ("%Y%m%d", "%Y%m%d"),  # not a form that is rewritten
]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.datetimes(dt.datetime(1000, 1, 1)), st.sampled_from(FORMS)), min_size=1, max_size=20))
def test_every_written_form_of_a_date_gives_its_iso_text(spark, dates):
    texts = [(when.strftime(form), when.strftime(left)) for when, (form, left) in dates]
    for row in spark.createDataFrame(texts, "v string, want string").select("*", normalize_date("v").alias("n")).collect():
        assert row["n"] == row["want"], row["v"]


def test_results_do_not_depend_on_partitioning(spark):
    outs = []
    for n in ["3", "17"]:
        spark.conf.set("spark.sql.shuffle.partitions", n)
        outs.append(
            (
                sorted(map(tuple, A.silver_dedup(spark, tables("odd")).collect())),
                sorted(map(tuple, A.top_keywords(spark, tables("odd")).collect())),
                sorted(map(tuple, Q.dq_summary(spark, tables("odd")).collect())),
            )
        )
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outs[0] == outs[1]
