"""The download log: one row per fetch of a monthly file, and the file versions it names.

The log only carries metadata (url, ETag, sizes, content hash, zip member list and
header), so everything here is small next to the file lines; the line-level work is
in :mod:`fundlake.operators.parse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.contracts import FUND_DAILY, FileContract
from fundlake.functions.months import expected_member, url_period, url_prefix, url_shard

# Download order inside a url: by fetch instant, then fetch id.
ORDER = ("fetched_at", "fetch_id")


def order_key() -> F.Column:
    return F.struct(*[F.col(c) for c in ORDER])


def downloads(report_files: DataFrame, contract: FileContract = FUND_DAILY) -> DataFrame:
    """One row per fetch_id (a download logged twice counts once), with its month and shard.

    The month of a yearly file is January.
    """
    return (
        report_files.dropDuplicates(["fetch_id"])
        .withColumn("reference_month", url_period("url", contract.period_format))
        .withColumn("shard", url_shard("url"))
        .withColumn("short_read", F.col("bytes_received") != F.col("size_bytes"))
    )


def layout_of(header: F.Column, contract: FileContract = FUND_DAILY) -> F.Column:
    """Layout version whose header equals ``header`` exactly (case and order included), else null."""
    expr = None
    for version in sorted(contract.layouts):
        cond = header == F.lit(contract.header_text(version))
        expr = F.when(cond, F.lit(version)) if expr is None else expr.when(cond, F.lit(version))
    return expr.cast("tinyint")


def contents(report_files: DataFrame, contract: FileContract = FUND_DAILY) -> DataFrame:
    """One row per file content (sha256) that has a header, with its layout and field count."""
    return (
        report_files.where(F.col("header").isNotNull())
        .groupBy("sha256")
        .agg(F.max("header").alias("header"))
        .withColumn("layout_version", layout_of(F.col("header"), contract))
        .withColumn("header_fields", F.size(F.split("header", contract.separator, -1)))
    )


def member_error(members: F.Column, month: F.Column, contract: FileContract = FUND_DAILY) -> F.Column:
    """Why a zip's member list is unacceptable, or null when it holds exactly the period's file."""
    expected = expected_member(month, contract.period_format)
    return (
        F.when(members.isNull(), F.lit("not a zip"))
        .when(
            (F.size(members) != 1) | (F.get(members, 0) != expected),
            F.concat(F.lit("expected exactly "), expected),
        )
    )


def zip_extract(report_files: DataFrame) -> DataFrame:
    """Member check of every complete download: the single member name, or the error."""
    d = downloads(report_files).where(~F.col("short_read"))
    err = member_error(F.col("members"), F.col("reference_month"))
    return d.select(
        "fetch_id",
        "url",
        F.when(err.isNull(), F.get(F.col("members"), 0)).alias("member"),
        err.alias("error"),
    )


def source_read(report_files: DataFrame) -> DataFrame:
    """Flags downloads that received fewer or more bytes than the server announced."""
    return downloads(report_files).select(
        "fetch_id", "url", "sha256", "size_bytes", "bytes_received", "short_read"
    )


def source_listing(report_files: DataFrame) -> DataFrame:
    """Each url's ETag, modification time and size as last seen, without touching content."""
    latest = F.max_by(F.struct("etag", "last_modified", "size_bytes"), order_key())
    return (
        downloads(report_files)
        .groupBy("url", "reference_month")
        .agg(latest.alias("v"))
        .select("url", "reference_month", "v.etag", "v.last_modified", "v.size_bytes")
    )


def shards(report_files: DataFrame) -> DataFrame:
    """Every publishing shard folder seen in the log."""
    return downloads(report_files).select(url_prefix("url").alias("prefix"), "shard").distinct()
