"""Quality jobs over the stored ``raw_articles`` table, checked at the run clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.functions import checks as ck
from presslake.operators import quality as qa
from presslake.operators import silver as sv
from presslake.operators.silver import as_of_col
from presslake.queries.articles import DEFAULT_AS_OF, raw


def _per_row(spark: SparkSession, tables_dir: str, message) -> DataFrame:
    return raw(spark, tables_dir).select("seq", message.alias("message"))


def dq_title(spark, tables_dir):
    return _per_row(spark, tables_dir, ck.title_check())


def dq_content(spark, tables_dir):
    return _per_row(spark, tables_dir, ck.content_check())


def dq_date(spark, tables_dir):
    return _per_row(spark, tables_dir, ck.date_check())


def dq_url(spark, tables_dir):
    return _per_row(spark, tables_dir, ck.url_check())


def dq_source(spark, tables_dir):
    return _per_row(spark, tables_dir, ck.source_check())


def dq_language(spark, tables_dir):
    return _per_row(spark, tables_dir, ck.language_check())


def dq_date_not_future(spark, tables_dir):
    return _per_row(spark, tables_dir, ck.date_not_future_check(as_of_col(DEFAULT_AS_OF)))


def dq_known_source(spark, tables_dir):
    return _per_row(spark, tables_dir, ck.known_source_check())


def dq_duplicates(spark, tables_dir):
    flagged = qa.with_duplicate_flag(raw(spark, tables_dir))
    return flagged.filter("is_duplicate").select("seq", "identity", F.lit(qa.DUPLICATE_MESSAGE).alias("message"))


def dq_anomalies(spark, tables_dir):
    return qa.anomalies(raw(spark, tables_dir), DEFAULT_AS_OF)


def dq_summary(spark, tables_dir):
    return qa.dq_summary(raw(spark, tables_dir), DEFAULT_AS_OF)


def dq_failure_counts(spark, tables_dir):
    return qa.failure_counts(qa.anomalies(raw(spark, tables_dir), DEFAULT_AS_OF))


def dq_dimension_scores(spark, tables_dir):
    return qa.dq_dimension_scores(raw(spark, tables_dir), DEFAULT_AS_OF)


def dq_report(spark, tables_dir):
    return qa.report(qa.anomalies(raw(spark, tables_dir), DEFAULT_AS_OF))


def dq_gate(spark, tables_dir):
    return qa.dq_gate(raw(spark, tables_dir), DEFAULT_AS_OF)


def dq_by_source(spark, tables_dir):
    return qa.dq_by_source(raw(spark, tables_dir), DEFAULT_AS_OF)


def source_health(spark, tables_dir):
    """Per source as stored: rows received, kept, rejected by reason, and quality score."""
    r = raw(spark, tables_dir)
    reasons = sv.silver_reject_counts(r, by=["source"])
    counts = reasons.groupBy("source").pivot("reason", ["kept", "title", "content", "duplicate"]).agg(F.sum("rows"))
    dq = qa.dq_by_source(r, DEFAULT_AS_OF)
    out = dq.join(counts, dq["source"].eqNullSafe(counts["source"]), "left").select(
        dq["source"],
        dq["total"].alias("received"),
        *[
            F.coalesce(counts[c], F.lit(0)).cast("long").alias(n)
            for c, n in [("kept", "kept"), ("title", "title_rejects"), ("content", "content_rejects"), ("duplicate", "duplicates")]
        ],
        dq["score"].alias("quality_score"),
    )
    return out
