"""Whole jobs, sketches and the language classifier: counts that must agree, errors that must hold."""

from collections import Counter
from helpers import as_dicts, tables

from presslake.operators import langmodel as lm
from presslake.operators import silver as sv
from presslake.queries import articles as A
from presslake.queries import jobs as J
from presslake.queries import quality as Q


def test_rerun_after_failure_has_no_duplicate_facts(spark):
    out = as_dicts(J.rerun_after_failure(spark, tables("sf0.001"), stop_after="silver"))[0]
    assert out["duplicates"] == 0 and out["status"] == "success"


def test_quality_job_matches_summary(spark):
    job = as_dicts(J.quality_check_job(spark, tables("sf0.01")))[0]
    summary = as_dicts(Q.dq_summary(spark, tables("sf0.01")))[0]
    dims = as_dicts(Q.dq_dimension_scores(spark, tables("sf0.01")))[0]
    for k in ["total", "passed", "failed", "duplicates", "score"]:
        assert job[k] == summary[k]
    for k in ["completeness", "validity", "coherence"]:
        assert job[k] == dims[k]
    assert job["warn"] == (job["score"] < 70)


def test_language_model_held_out_accuracy(spark):
    r = A.raw(spark, tables("sf0.1")).withColumnRenamed("language", "language")
    from pyspark.sql import functions as F

    r = r.withColumn("declared", F.col("language"))
    s = sv.silver_dedup(sv.silver_transform(r, A.DEFAULT_AS_OF, keep=["declared"])).persist()
    train, held = lm.split(lm.labelled(s))
    model = lm.train(train)
    scored = lm.predict(model, held).select("label_code", "predicted").collect()
    assert scored
    right = sum(1 for x in scored if x["label_code"] == x["predicted"])
    assert right / len(scored) >= 0.95
    per = Counter(x["label_code"] for x in scored)
    for lang, n in per.items():
        if n >= 50:
            ok = sum(1 for x in scored if x["label_code"] == lang and x["predicted"] == lang)
            assert ok / n >= 0.90, lang


def test_hourly_run_counts(spark):
    out = as_dicts(J.hourly_scheduled_run(spark, tables("sf0.001")))[0]
    assert out["extracted"] == out["published"] > 0
    assert 0 <= out["loaded"] <= out["silver"] <= out["extracted"]
    assert out["warn"] == (out["quality_score"] < 70)
