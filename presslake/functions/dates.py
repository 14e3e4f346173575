"""Column builders for publication dates: text normalisation and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from presslake.functions.text import _col, non_empty, ws_trim

# Output form of a normalised date.
ISO_OUT = "yyyy-MM-dd'T'HH:mm:ss"
# Accepted input forms, tried in order after a trailing Z or UTC offset is removed from ISO text.
ISO_IN = "yyyy-M-d'T'H:m:s"
OTHER_FORMATS = ["yyyy-M-d H:m:s", "d/M/yyyy H:m", "d/M/yyyy", "MMMM d, yyyy"]
ISO_ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})$"


def normalize_date(c) -> Column:
    """Rewrite a published date to yyyy-MM-ddTHH:mm:ss.

    The first 25 characters are trimmed and tried against the accepted forms; a trailing Z or
    offset is dropped, not applied. Text matching no form is returned unchanged; null or empty
    input gives null.
    """
    raw = _col(c)
    s = ws_trim(F.substring(raw, 1, 25))
    iso = F.try_to_timestamp(F.regexp_replace(s, ISO_ZONE_SUFFIX, ""), F.lit(ISO_IN))
    iso = F.when(s.rlike(r"^\d{1,4}-\d{1,2}-\d{1,2}T"), iso)
    parsed = F.coalesce(iso, *[F.try_to_timestamp(s, F.lit(f)) for f in OTHER_FORMATS])
    return F.when(non_empty(raw), F.coalesce(F.date_format(parsed, ISO_OUT), raw))


def iso_timestamp(c) -> Column:
    """Timestamp of the first 19 characters when they are yyyy-MM-ddTHH:mm:ss or a bare yyyy-MM-dd."""
    p = F.substring(_col(c), 1, 19)
    full = F.when(p.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), F.try_to_timestamp(p, F.lit(ISO_OUT)))
    bare = F.when(p.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(p, F.lit("yyyy-MM-dd")))
    return F.coalesce(full, bare)


def leading_date(c) -> Column:
    """Date of text that starts with a valid yyyy-MM-dd, else null."""
    p = F.substring(_col(c), 1, 10)
    return F.when(p.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(F.try_to_timestamp(p, F.lit("yyyy-MM-dd"))))


def weekday_name(ts) -> Column:
    """English full weekday name, e.g. 'Wednesday'."""
    return F.date_format(_col(ts), "EEEE")


def date_key(d) -> Column:
    """yyyyMMdd integer key of a date."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")
