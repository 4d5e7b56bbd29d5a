"""Column expressions for months, file names and the run calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file name ends in its period, _YYYYMM.zip or _YYYY.zip; the shard is the folder before it.
_URL_SHARD = r"/(s[0-9]+)/[^/]*$"
_URL_PREFIX = r"^(.*/)[^/]*$"

SAO_PAULO = "America/Sao_Paulo"


def url_period(url: Column | str, written: str) -> Column:
    """First day of the period that a file url names as ``written`` (``yyyyMM`` or ``yyyy``)."""
    digits = rf"_([0-9]{{{len(written)}}})\.zip$"
    return F.to_date(F.regexp_extract(F.col(url) if isinstance(url, str) else url, digits, 1), written)


def url_month(url: Column | str) -> Column:
    """First day of the YYYYMM month named by a monthly file url."""
    return url_period(url, "yyyyMM")


def url_shard(url: Column | str) -> Column:
    """Publishing shard (``sNNN``) of a file url; empty when the url has none."""
    return F.regexp_extract(F.col(url) if isinstance(url, str) else url, _URL_SHARD, 1)


def url_prefix(url: Column | str) -> Column:
    """Url folder up to and including the last slash."""
    return F.regexp_extract(F.col(url) if isinstance(url, str) else url, _URL_PREFIX, 1)


def monthly_url(prefix: Column, month: Column) -> Column:
    """Url of a month's file inside a shard folder."""
    return F.concat(prefix, F.lit("inf_diario_fi_"), F.date_format(month, "yyyyMM"), F.lit(".zip"))


def expected_member(period: Column, written: str = "yyyyMM") -> Column:
    """The single member name that the zip of a month (or year, as ``yyyy``) must hold."""
    return F.concat(F.lit("inf_diario_fi_"), F.date_format(period, written), F.lit(".csv"))


def month_start(day: Column) -> Column:
    """First day of the month of a date, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(day, "month")


def local_date(instant: Column, zone: str = SAO_PAULO) -> Column:
    """Calendar date of a UTC instant in a time zone."""
    return F.to_date(F.from_utc_timestamp(instant, zone))


def strict_month(text: Column) -> Column:
    """``YYYY-MM`` text to the month's first day; null unless exactly four digits, a dash and 01-12."""
    ok = text.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z")
    return F.when(ok, F.to_date(F.concat(text, F.lit("-01")), "yyyy-MM-dd"))
