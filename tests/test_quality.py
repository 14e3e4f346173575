"""Quality checks against the row-by-row statement of the rules."""
import pytest
from helpers import  tables
from pyspark.sql import functions as F

from presslake.functions.checks import date_not_future_check
from presslake.queries.articles import DEFAULT_AS_OF


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (None, None),
        ("", None),
        ("2026-05-06", None),
        ("20260506", None),
        ("2026-05-06T10:00", None),
        ("2026-05-06 10:00:00", None),
        ("20260506 10:00", None),
        ("2026-05-06T10:00:00+01:00", None),
        ("2026-05-06T10:00:00.123456Z", None),
        ("2026-07-01", None),
        ("2026-07-01T00:00:01", "FUTURE_DATE: "),
        ("20260702", "FUTURE_DATE: "),
        ("2026-06-31", "INVALID_DATE_FORMAT: "),
        ("20261301", "INVALID_DATE_FORMAT: "),
        ("2026-05-06  10:00", "INVALID_DATE_FORMAT: "),
        ("2026-05-06T25:00", "INVALID_DATE_FORMAT: "),
        ("2026-05-06T10", "INVALID_DATE_FORMAT: "),
        ("2026-05-06Z", "INVALID_DATE_FORMAT: "),
        (" 2026-05-06", "INVALID_DATE_FORMAT: "),
        ("06/05/2026", "INVALID_DATE_FORMAT: "),
        ("hier", "INVALID_DATE_FORMAT: "),
    ],
)
def test_every_valid_date_form_passes(spark, text, message):
    rows = spark.createDataFrame([(text,)], "published_at string")
    found = rows.select(date_not_future_check(F.lit("2026-07-01").cast("timestamp"))).first()[0]
    assert found == (message and message + text)
