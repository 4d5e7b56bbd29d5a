"""The write jobs and the table operations they rest on.

Each function runs real writes into a fresh lake root under the cluster's shared
checkpoint folder (see :func:`fundlake.session.new_lake`) and returns the table it
wrote, read back, so what it returns is what a later reader would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.contracts import (
    BRONZE_TABLE,
    DISCARD_TABLE,
    MANIFEST_TABLE,
    SILVER_SCHEMA,
    SILVER_TABLE,
    TableSpec,
    _schema,
)
from fundlake.functions.months import url_shard
from fundlake.operators import replay as rp
from fundlake.operators import tables
from fundlake.operators.compaction import compact
from fundlake.operators.merge import update_existing, upsert
from fundlake.plans.bronze import BronzeInputs, landed_text, read_bronze, run_bronze_ingest, write_bronze
from fundlake.plans.panel import FundData, bronze_13
from fundlake.plans.silver import read_discards, read_silver, run_silver_build
from fundlake.plans.versions import run_changes
from fundlake.session import new_lake
from fundlake.sources.downloads import ORDER, downloads


def load_bronze(d: FundData, lake: str, months: list[str] | None = None) -> DataFrame:
    """Run the bronze load into ``lake``; returns the stored bronze rows."""
    run_bronze_ingest(d.bronze_inputs, lake, months)
    return read_bronze(d.spark, lake)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load every url's latest valid download into bronze, with landing, manifest and changes."""
    d = FundData(spark, root)
    return bronze_13(load_bronze(d, new_lake(spark, "bronze")))


def partition_read(spark: SparkSession, root: str,
                   months: tuple[dt.date, ...] = (dt.date(2024, 2, 1), dt.date(2025, 6, 1))) -> DataFrame:
    """Bronze rows of the selected months only; the month filter prunes the partitions."""
    d = FundData(spark, root)
    lake = new_lake(spark, "bronze")
    load_bronze(d, lake)
    return bronze_13(read_bronze(spark, lake, list(months)))


def partition_list(spark: SparkSession, root: str) -> DataFrame:
    """Month partitions present in bronze, ascending."""
    d = FundData(spark, root)
    lake = new_lake(spark, "bronze")
    load_bronze(d, lake)
    return tables.partition_values(spark, lake, BRONZE_TABLE, "reference_month")


def overwrite_month(d: FundData, lake: str, month: dt.date, versions: DataFrame) -> None:
    """Replace every shard partition of ``month`` with the rows of ``versions`` (maybe none)."""
    held = tables.read_table(d.spark, lake, BRONZE_TABLE).where(F.col("reference_month") == F.lit(month))
    targets = held.select("reference_month", "shard").union(versions.select("reference_month", "shard")).distinct()
    rows = d.bronze_inputs.rows_of(versions.where(F.col("reference_month") == F.lit(month)))
    tables.overwrite_partitions(rows, lake, BRONZE_TABLE, targets)


def earliest_valid(judged: DataFrame) -> DataFrame:
    """Per url, its first valid download by fetch order."""
    pick = F.min_by(F.struct("sha256", "fetch_id", "layout_version", "shard"), F.struct(*[F.col(c) for c in ORDER]))
    return (
        judged.where("valid").groupBy("url", "reference_month").agg(pick.alias("v"))
        .select("url", "reference_month", "v.sha256", "v.fetch_id", "v.layout_version", "v.shard")
    )


def partition_overwrite(spark: SparkSession, root: str, month: dt.date = dt.date(2024, 1, 1),
                        cleared: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """Bronze after replacing one month with its earliest versions and clearing another.

    Each overwrite runs twice: the second leaves the table as the first did.
    """
    d = FundData(spark, root)
    lake = new_lake(spark, "bronze")
    load_bronze(d, lake)
    first = earliest_valid(d.bronze_inputs.judged).where(F.col("reference_month") == F.lit(month))
    first = tables.materialize(first, lake, "earliest")
    none = first.limit(0)
    for _ in range(2):
        overwrite_month(d, lake, month, first)
        overwrite_month(d, lake, cleared, none)
    return bronze_13(read_bronze(spark, lake))


def landed_inputs(spark: SparkSession, lake: str) -> BronzeInputs:
    """Parsing inputs made from the landed member text alone (header is line 1)."""
    landed = landed_text(spark, lake)
    heads = landed.where(F.col("line_no") == 1).select("sha256", F.col("line").alias("header"))
    body = landed.where(F.col("line_no") > 1).select("sha256", "line_no", "line")
    return BronzeInputs(tables.materialize(heads, lake, "landed-headers"), body)


def rebuild_from_landing(spark: SparkSession, lake: str, run_id: str = "rebuild") -> DataFrame:
    """Rewrite the bronze partitions whose content differs from each url's current version.

    Reads only the lake: the manifest names the current version of every url, and the
    landing holds its member text. Returns the versions rewritten.
    """
    current = rp.current_versions(tables.read_table(spark, lake, MANIFEST_TABLE))
    layouts = tables.read_table(spark, lake, MANIFEST_TABLE).select("url", "sha256", "layout_version")
    target = current.join(layouts, ["url", "sha256"]).withColumn("shard", url_shard("url"))
    return write_bronze(landed_inputs(spark, lake), lake, target, run_id)


def bronze_rebuild_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Bronze recovered from landing after a stop that lost one month and left another stale."""
    d = FundData(spark, root)
    lake = new_lake(spark, "bronze")
    load_bronze(d, lake)
    # Damage the table as a stopped job would: one month lost, one holding an older version.
    months = [r["reference_month"] for r in
              tables.partition_values(spark, lake, BRONZE_TABLE, "reference_month").limit(2).collect()]
    if months:
        overwrite_month(d, lake, months[0], earliest_valid(d.bronze_inputs.judged).limit(0))
    if len(months) > 1:
        older = earliest_valid(d.bronze_inputs.judged).where(F.col("reference_month") == F.lit(months[1]))
        overwrite_month(d, lake, months[1], tables.materialize(older, lake, "older"))
    rebuild_from_landing(spark, lake)
    return bronze_13(read_bronze(spark, lake))


# ---- silver -----------------------------------------------------------------------


def load_silver(d: FundData, lake: str) -> DataFrame:
    """Bronze then silver into ``lake``; returns the stored silver rows."""
    run = run_bronze_ingest(d.bronze_inputs, lake)
    run_silver_build(read_bronze(d.spark, lake), lake, run.run_id)
    return read_silver(d.spark, lake)


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, then the deduplicated, reconciled silver panel, written per file."""
    d = FundData(spark, root)
    return load_silver(d, new_lake(spark, "silver")).select(*SILVER_SCHEMA.fieldNames())


def written_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Per month in silver or its discard log: rows held in each."""
    k = read_silver(spark, lake).groupBy("reference_month").agg(F.count(F.lit(1)).alias("kept_rows"))
    x = read_discards(spark, lake).groupBy("reference_month").agg(F.count(F.lit(1)).alias("discarded_rows"))
    return k.join(x, "reference_month", "full").select(
        "reference_month",
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
        F.coalesce("discarded_rows", F.lit(0)).cast("bigint").alias("discarded_rows"),
    )


def paired_write(spark: SparkSession, root: str) -> DataFrame:
    """Silver and discard log written twice, discard log first; counts equal a single run."""
    d = FundData(spark, root)
    lake = new_lake(spark, "silver")
    bronze = load_bronze(d, lake)
    run_silver_build(bronze, lake, run_id="first")
    run_silver_build(bronze, lake, run_id="second")
    return written_counts(spark, lake)


def compact_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Silver after its month partitions are compacted into fewer files."""
    d = FundData(spark, root)
    lake = new_lake(spark, "silver")
    load_silver(d, lake)
    for spec in (SILVER_TABLE, DISCARD_TABLE):
        compact(spark, lake, spec)
    return read_silver(spark, lake).select(*SILVER_SCHEMA.fieldNames())


def rebuild_scope(spark: SparkSession, root: str, months: list[dt.date] | None = None,
                  since: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Months silver must rebuild: the explicit list, else months announced since a date,
    else every bronze month."""
    schema = _schema(("reference_month", T.DateType()))
    if months is not None:
        return spark.createDataFrame([(m,) for m in months], schema).distinct().orderBy("reference_month")
    d = FundData(spark, root)
    feed = run_changes(d.bronze_inputs.replayed).where(F.col("run_date") >= F.lit(since))
    announced = feed.select(F.explode("months").alias("reference_month")).distinct()
    if announced.isEmpty():
        announced = d.bronze.select("reference_month").distinct()
    return announced.orderBy("reference_month")


# ---- keyed merge ------------------------------------------------------------------

SOURCE_FILES = TableSpec(
    "control/cvm/source_files",
    _schema(
        ("url", T.StringType()),
        ("etag", T.StringType()),
        ("last_modified", T.TimestampType()),
        ("size_bytes", T.LongType()),
        ("last_fetched_at", T.TimestampType()),
    ),
)
MERGE_UPDATES = ["etag", "last_modified", "size_bytes", "last_fetched_at"]


def latest_listing(report_files: DataFrame) -> DataFrame:
    """Per url, its latest download's listing values."""
    pick = F.max_by(F.struct("etag", "last_modified", "size_bytes", "fetched_at"), F.struct(*[F.col(c) for c in ORDER]))
    return report_files.groupBy("url").agg(pick.alias("v")).select(
        "url", "v.etag", "v.last_modified", "v.size_bytes", F.col("v.fetched_at").alias("last_fetched_at")
    )


def _split_listing(d: FundData, cut: str) -> tuple[DataFrame, DataFrame]:
    log = downloads(d.report_files)
    instant = F.lit(cut).cast("timestamp")
    before = latest_listing(log.where(F.col("fetched_at") < instant))
    after = latest_listing(log.where(F.col("fetched_at") >= instant))
    return before, after


def merge_upsert(spark: SparkSession, root: str, cut: str = "2025-01-01 00:00:00") -> DataFrame:
    """Listing table built before ``cut`` (UTC), upserted twice with the listing seen after it."""
    d = FundData(spark, root)
    lake = new_lake(spark, "merge")
    target, source = _split_listing(d, cut)
    upsert(spark, lake, SOURCE_FILES, target, ["url"], MERGE_UPDATES)
    upsert(spark, lake, SOURCE_FILES, source, ["url"], MERGE_UPDATES)
    return upsert(spark, lake, SOURCE_FILES, source, ["url"], MERGE_UPDATES)


def merge_update_only(spark: SparkSession, root: str, cut: str = "2025-01-01 00:00:00") -> DataFrame:
    """Listing table built before ``cut``, refreshed (never extended) by the later listing."""
    d = FundData(spark, root)
    lake = new_lake(spark, "merge")
    target, source = _split_listing(d, cut)
    upsert(spark, lake, SOURCE_FILES, target, ["url"], MERGE_UPDATES)
    return update_existing(spark, lake, SOURCE_FILES, source, ["url"], MERGE_UPDATES)
