"""Intake reports over the download log and the file lines: one function per question.

Each function takes a session and a folder of raw tables and returns a lazy
DataFrame in its declared columns. They are thin selections over the operators in
:mod:`fundlake.operators`, so the same plan serves the gate of the bronze load and
the report a person reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.contracts import FIRST_MONTHLY_FILE, FUND_DAILY
from fundlake.functions.months import strict_month
from fundlake.operators import checks
from fundlake.operators.fingerprint import member_fingerprints
from fundlake.operators.parse import align, split_lines
from fundlake.plans.panel import FundData, bronze_13
from fundlake.sources import downloads as dl


def source_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each monthly file's ETag, modification time and size as last seen."""
    return dl.source_listing(FundData(spark, root).report_files)


# Month named by a monthly file's url, in DuckDB SQL.
URL_MONTH_SQL = "CAST(strptime(regexp_extract(url, '_([0-9]{6})\\.zip$', 1), '%Y%m') AS DATE)"

# Last-seen listing per url in plain SQL, for tests.
LAST_SEEN_LISTING_SQL = f"""
SELECT url, {URL_MONTH_SQL} AS reference_month, etag, last_modified, size_bytes
FROM report_files
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def source_read(spark: SparkSession, root: str) -> DataFrame:
    """Every download, flagged when it received other than the announced byte count."""
    return dl.source_read(FundData(spark, root).report_files)


# Short reads in plain SQL over the download log, for tests.
SHORT_READS_SQL = """
SELECT DISTINCT fetch_id, url, sha256, size_bytes, bytes_received,
       bytes_received <> size_bytes AS short_read
FROM report_files
"""


def zip_extract(spark: SparkSession, root: str) -> DataFrame:
    """Member check of every complete download."""
    return dl.zip_extract(FundData(spark, root).report_files)


# Member check of complete downloads in plain SQL, for tests.
MEMBER_CHECK_SQL = f"""
WITH d AS (
  SELECT DISTINCT fetch_id, url, members,
         'inf_diario_fi_' || strftime({URL_MONTH_SQL}, '%Y%m') || '.csv' AS expected
  FROM report_files
  WHERE bytes_received = size_bytes
), e AS (
  SELECT fetch_id, url, members,
         CASE WHEN members IS NULL THEN 'not a zip'
              WHEN len(members) <> 1 OR members[1] <> expected THEN 'expected exactly ' || expected
         END AS error
  FROM d
)
SELECT fetch_id, url, CASE WHEN error IS NULL THEN members[1] END AS member, error
FROM e
"""


def content_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 of each content's member text (header and lines, CRLF-terminated)."""
    d = FundData(spark, root)
    heads = d.report_files.where(F.col("header").isNotNull()).groupBy("sha256").agg(F.max("header").alias("header"))
    return member_fingerprints(heads, d.report_lines)


def csv_text_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a content with a header, split into its text fields."""
    d = FundData(spark, root)
    return checks.csv_text_scan(d.report_files, d.report_lines).select(
        "sha256", "line_no", "fields", F.col("n_fields").cast("int"), "header_fields"
    )


def encoding_check(spark: SparkSession, root: str) -> DataFrame:
    """Contents with a character above U+007F in a data line."""
    return checks.encoding_check(FundData(spark, root).report_lines)


# Contents with non-ASCII data lines in plain SQL, for tests.
NON_ASCII_CONTENTS_SQL = """
SELECT sha256, count(*) AS bad_lines, min(line_no) AS first_line_no
FROM report_lines
WHERE regexp_matches(line, '[^\\x00-\\x7F]')
GROUP BY sha256
"""


def layout_detect(spark: SparkSession, root: str) -> DataFrame:
    """Layout version of every content with a header; null when the header is unknown."""
    return checks.layout_detect(FundData(spark, root).report_files)


# Layout version per content in plain SQL, for tests; the headers are the two published ones.
LAYOUT_VERSIONS_SQL = f"""
SELECT sha256,
       CAST(CASE WHEN header = '{FUND_DAILY.header_text(1)}' THEN 1
                 WHEN header = '{FUND_DAILY.header_text(2)}' THEN 2 END AS TINYINT) AS layout_version
FROM (SELECT DISTINCT sha256, header FROM report_files WHERE header IS NOT NULL)
"""


def nonempty_check(spark: SparkSession, root: str) -> DataFrame:
    """Contents with a header and no data line."""
    d = FundData(spark, root)
    return checks.nonempty_check(d.report_files, d.report_lines)


# Header-only contents in plain SQL, for tests.
HEADER_ONLY_CONTENTS_SQL = f"""
SELECT DISTINCT f.url, f.sha256, {URL_MONTH_SQL} AS reference_month
FROM report_files f
WHERE f.header IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM report_lines l WHERE l.sha256 = f.sha256)
"""


def required_check(spark: SparkSession, root: str) -> DataFrame:
    """Empty values per content and required column."""
    d = FundData(spark, root)
    return checks.required_check(d.report_files, d.report_lines)


def format_check(spark: SparkSession, root: str) -> DataFrame:
    """Values that break their column's text format, per content and column."""
    d = FundData(spark, root)
    return checks.format_check(d.report_files, d.report_lines)


def layout_align(spark: SparkSession, root: str) -> DataFrame:
    """Lines of both layouts as text under the second layout's names."""
    d = FundData(spark, root)
    split = split_lines(d.report_lines, dl.contents(d.report_files), FUND_DAILY)
    return align(split, FUND_DAILY).select(
        "sha256", "line_no", *[c.lower() for c in FUND_DAILY.canonical_columns],
        F.col("layout_version").cast("tinyint"),
    )


def typed_cast(spark: SparkSession, root: str) -> DataFrame:
    """Aligned lines converted exactly, with ``cast_failed``."""
    d = FundData(spark, root)
    return checks.typed_lines(d.report_files, d.report_lines).drop("layout_version")


def lineage_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Per (url, content) of a known layout: month, layout and line count every row carries."""
    d = FundData(spark, root)
    c = dl.contents(d.report_files).where(F.col("layout_version").isNotNull()).select("sha256", "layout_version")
    counts = d.report_lines.groupBy("sha256").agg(F.count(F.lit(1)).alias("lines"))
    versions = dl.downloads(d.report_files).select("url", "sha256", "reference_month").distinct()
    return (
        versions.join(c, "sha256")
        .join(counts, "sha256", "left")
        .select("url", "sha256", "reference_month", F.col("layout_version").cast("tinyint"),
                F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    )


def period_check(spark: SparkSession, root: str) -> DataFrame:
    """Lines dated outside the month of the file that carries them."""
    d = FundData(spark, root)
    return checks.period_check(d.report_files, d.report_lines)


def schema_project(spark: SparkSession, root: str) -> DataFrame:
    """Every valid (url, content), earlier versions included, in the bronze columns."""
    d = FundData(spark, root)
    b = d.bronze_inputs
    valid = (
        b.judged.where("valid")
        .select("url", "reference_month", "shard", "sha256", "layout_version")
        .distinct()
    )
    return bronze_13(b.rows_of(valid))


def violation_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each rule violation of a content with its count and first three offending texts."""
    d = FundData(spark, root)
    return checks.violation_samples(d.report_files, d.report_lines)


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows in repeated raw keys per content of a known layout (a pair counts 2)."""
    d = FundData(spark, root)
    return checks.duplicate_key_count(d.report_files, d.report_lines)


# Rows in repeated raw keys per content of a known layout, in plain SQL.
DUPLICATE_KEY_ROWS_SQL = f"""
WITH v AS (
  SELECT DISTINCT sha256,
         CASE WHEN header = '{FUND_DAILY.header_text(1)}' THEN 0
              WHEN header = '{FUND_DAILY.header_text(2)}' THEN 1 END AS o
  FROM report_files WHERE header IS NOT NULL
), l AS (
  SELECT v.sha256, v.o, string_split(x.line, ';') AS f
  FROM v JOIN (SELECT DISTINCT sha256, line_no, line FROM report_lines) x USING (sha256)
  WHERE v.o IS NOT NULL AND len(string_split(x.line, ';')) = 9 + v.o
), k AS (
  SELECT sha256, f[2] AS cnpj, CASE WHEN o = 1 THEN f[3] ELSE '' END AS sub, f[3 + o] AS dt, count(*) AS n
  FROM l GROUP BY ALL
)
SELECT v.sha256, CAST(coalesce(sum(k.n) FILTER (WHERE k.n > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM v LEFT JOIN k USING (sha256)
WHERE v.o IS NOT NULL
GROUP BY v.sha256
"""


# ---- month selection ---------------------------------------------------------------


def month_window(today: dt.date, full_window: bool = False, floor: str = FIRST_MONTHLY_FILE) -> tuple[dt.date, dt.date]:
    """First and last month a scheduled run checks: two months, or thirteen on Sundays."""
    cur = today.replace(day=1)
    n = 13 if (full_window or today.weekday() == 6) else 2
    y, m = divmod(cur.year * 12 + cur.month - 1 - (n - 1), 12)
    first = max(dt.date(y, m + 1, 1), dt.date.fromisoformat(floor))
    return first, cur


def select_window(report_files: DataFrame, today: dt.date, full_window: bool = False) -> DataFrame:
    """Urls whose month falls in the lookback window ending with today's month."""
    first, last = month_window(today, full_window)
    urls = dl.downloads(report_files).select("url", "reference_month").distinct()
    return urls.where(F.col("reference_month").between(F.lit(first), F.lit(last)))


def lookback_select(spark: SparkSession, root: str, today: dt.date = dt.date(2025, 12, 14),
                    full_window: bool = False) -> DataFrame:
    """Urls a scheduled run checks: current and previous month, or 13 on Sundays or on request."""
    return select_window(FundData(spark, root).report_files, today, full_window)


def validate_months(spark: SparkSession, months: list[str], today: dt.date,
                    floor: str = FIRST_MONTHLY_FILE) -> DataFrame:
    """The requested months, distinct, as dates; raises unless every value is a strict
    ``YYYY-MM`` between the floor and today's month.

    The list is an argument (a handful of values), validated with the same strict
    month expression the tables use.
    """
    df = spark.createDataFrame([(m,) for m in months], "value string")
    checked = df.select("value", strict_month(F.col("value")).alias("month"))
    bad = checked.where(
        F.col("month").isNull()
        | (F.col("month") < F.lit(dt.date.fromisoformat(floor)))
        | (F.col("month") > F.lit(today.replace(day=1)))
    )
    rejected = [r["value"] for r in bad.collect()]
    if rejected:
        raise ValueError(f"invalid months: {rejected}")
    return checked.select(F.col("month").alias("reference_month")).distinct()


def select_months(report_files: DataFrame, months: DataFrame) -> DataFrame:
    """Urls whose month is one of ``months``."""
    urls = dl.downloads(report_files).select("url", "reference_month").distinct()
    return urls.join(F.broadcast(months), "reference_month", "left_semi").select("url", "reference_month")


def backfill_select(spark: SparkSession, root: str, months: tuple[str, ...] = ("2024-05", "2023-12", "2024-05"),
                    today: dt.date = dt.date(2026, 1, 7)) -> DataFrame:
    """Urls of an explicit, validated list of months; nothing when the list is invalid."""
    d = FundData(spark, root)
    try:
        wanted = validate_months(spark, list(months), today)
    except ValueError:
        return select_months(d.report_files, spark.createDataFrame([], "reference_month date"))
    return select_months(d.report_files, wanted)
