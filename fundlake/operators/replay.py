"""Change detection by replaying each url's downloads in order.

A loader keeps a manifest with one row per distinct content of a url; the *current*
version is the row seen most recently. Each download, in fetch order, is then:

* ``unchanged``   - its ETag equals the current version's: bytes are never read;
* ``republished`` - same content hash as the current version: refresh ETag and times;
* ``ingested``    - a valid new (or older, non-current) content: load it;
* ``failed``      - anything else; the manifest is untouched.

The replay needs no per-row loop. Both touching outcomes happen only to valid
downloads, and after any valid download the current ETag equals that download's
ETag (it either set it or already matched it). So the current ETag before a
download is the ETag of the latest earlier valid download, and the current content
is the content of the latest earlier touching download: two running ``last`` windows
per url over the download log, which is metadata-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.contracts import LANDING_PREFIX
from fundlake.sources.downloads import ORDER

UNCHANGED = "unchanged"
REPUBLISHED = "republished"
INGESTED = "ingested"
FAILED = "failed"


def _before(partition: str = "url") -> Window:
    return Window.partitionBy(partition).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)


def replay(judged: DataFrame, force: bool = False) -> DataFrame:
    """Adds ``current_etag``, ``current_sha256`` (before the download) and ``outcome``.

    ``judged`` is one row per download with ``valid`` (see ``judged_downloads``). With
    ``force`` a download is never skipped for an equal ETag or content hash.
    """
    w = _before()
    cur_etag = F.last(F.when(F.col("valid"), F.col("etag")), ignorenulls=True).over(w)
    out = judged.withColumn("current_etag", cur_etag)
    same_etag = F.lit(False) if force else F.coalesce(F.col("etag") == F.col("current_etag"), F.lit(False))
    out = out.withColumn("touching", F.col("valid") & ~same_etag)
    cur_sha = F.last(F.when(F.col("touching"), F.col("sha256")), ignorenulls=True).over(w)
    out = out.withColumn("current_sha256", cur_sha)
    same_sha = F.lit(False) if force else F.coalesce(F.col("sha256") == F.col("current_sha256"), F.lit(False))
    outcome = (
        F.when(same_etag, F.lit(UNCHANGED))
        .when(~F.col("short_read") & same_sha, F.lit(REPUBLISHED))
        .when(F.col("valid"), F.lit(INGESTED))
        .otherwise(F.lit(FAILED))
    )
    return out.withColumn("outcome", outcome)


def landing_uri(month: F.Column, sha: F.Column) -> F.Column:
    """Relative address of a landed content: month folder and content hash."""
    return F.concat(
        F.lit(f"{LANDING_PREFIX}/reference_month="), F.date_format(month, "yyyy-MM"), F.lit("/"), sha, F.lit(".zip")
    )


def manifest(replayed: DataFrame, content_info: DataFrame) -> DataFrame:
    """Final manifest: one row per (url, sha256) that a touching download wrote.

    Metadata columns come from the latest touching download of that content;
    ``first_ingested_at`` from the first download that inserted it. ``content_info``
    gives per content ``row_count``, ``duplicate_key_rows`` and ``layout_version``.
    """
    order = F.struct(*[F.col(c) for c in ORDER])
    last = F.max_by(F.struct("etag", "last_modified", "size_bytes", "fetched_at"), order)
    rows = (
        replayed.where("touching")
        .groupBy("url", "sha256", "reference_month")
        .agg(
            last.alias("v"),
            F.min(F.when(F.col("outcome") == INGESTED, F.col("fetched_at"))).alias("first_ingested_at"),
        )
    )
    return rows.join(content_info, "sha256", "left").select(
        "url",
        "sha256",
        "reference_month",
        "v.etag",
        "v.last_modified",
        "v.size_bytes",
        F.col("row_count").cast("bigint"),
        F.col("duplicate_key_rows").cast("bigint"),
        F.col("layout_version").cast("tinyint"),
        landing_uri(F.col("reference_month"), F.col("sha256")).alias("landing_uri"),
        "first_ingested_at",
        F.col("v.fetched_at").alias("last_seen_at"),
    )


def current_versions(manifest_rows: DataFrame) -> DataFrame:
    """Per url, the manifest row seen most recently; ties go to the larger content hash."""
    pick = F.max_by(F.struct("sha256", "etag", "last_seen_at", "reference_month"),
                    F.struct("last_seen_at", "sha256"))
    return (
        manifest_rows.groupBy("url")
        .agg(pick.alias("v"))
        .select("url", "v.reference_month", "v.sha256", "v.etag", "v.last_seen_at")
    )


def landings(replayed: DataFrame) -> DataFrame:
    """Contents a loader lands: every complete download it had to read, first write wins.

    Keyed by (reference_month, sha256): the first download by fetch order supplies
    the id and instant. Invalid contents land too, so a failure can be replayed.
    """
    read = replayed.where(~F.col("short_read") & (F.col("outcome") != UNCHANGED))
    first = F.min_by(F.struct("fetch_id", "fetched_at"), F.struct(*[F.col(c) for c in ORDER]))
    return (
        read.groupBy("reference_month", "sha256")
        .agg(first.alias("f"))
        .select(
            "reference_month",
            "sha256",
            landing_uri(F.col("reference_month"), F.col("sha256")).alias("landing_uri"),
            F.col("f.fetch_id").alias("first_fetch_id"),
            F.col("f.fetched_at").alias("first_fetched_at"),
        )
    )


def latest_valid(judged: DataFrame) -> DataFrame:
    """Per url, its latest valid download (by fetch order): the version bronze holds."""
    pick = F.max_by(F.struct("sha256", "fetch_id", "layout_version", "shard"), F.struct(*[F.col(c) for c in ORDER]))
    return (
        judged.where("valid")
        .groupBy("url", "reference_month")
        .agg(pick.alias("v"))
        .select("url", "reference_month", "v.sha256", "v.fetch_id", "v.layout_version", "v.shard")
    )
