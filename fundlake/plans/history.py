"""The whole history: yearly files beside monthly ones, what was known when, and track records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.contracts import FUND_DEDUP, SILVER_SCHEMA
from fundlake.operators import tables
from fundlake.plans.bronze import BronzeInputs, read_bronze, run_bronze_ingest
from fundlake.plans.panel import FundData, bronze_13
from fundlake.plans.silver import UNIT, SilverInputs, read_silver, run_silver_build
from fundlake.session import new_lake
from fundlake.sources.downloads import ORDER

TRADING_DAYS = 252


def load_backfill(d: FundData, lake: str) -> str:
    """Load the monthly files, then the yearly ones, into one bronze table; returns the run's name.

    A yearly file is judged as a whole. Its rows go to the months of their dates, where they
    have the same columns and partitions as those of monthly files.
    """
    monthly = run_bronze_ingest(d.bronze_inputs, lake)
    yearly = run_bronze_ingest(d.history_inputs, lake)
    return f"{monthly.run_id}+{yearly.run_id}"


def yearly_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Bronze with every valid line of the yearly files from 2000 on beside the monthly files."""
    lake = new_lake(spark, "backfill")
    load_backfill(FundData(spark, root), lake)
    return bronze_13(read_bronze(spark, lake))


def full_history_panel(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily panel from 2000 on.

    A month of a yearly file passes or fails by itself. Its discarded rows, its state and
    its open conflicts are stored as for monthly files.
    """
    lake = new_lake(spark, "full-history")
    run_id = load_backfill(FundData(spark, root), lake)
    run_silver_build(read_bronze(spark, lake), lake, run_id)
    return read_silver(spark, lake).select(*SILVER_SCHEMA.fieldNames())


# ---- what was known when -----------------------------------------------------------


def version_periods(judged: DataFrame) -> DataFrame:
    """From when to when each valid content was its file's latest; null while it still is.

    A content that comes back after another has two periods. A valid download that another
    follows at the same instant was never the latest.
    """
    by_url = Window.partitionBy("url").orderBy(*ORDER)
    valid = judged.where("valid").withColumn("known_to", F.lead("fetched_at").over(by_url))
    stood = F.col("known_to").isNull() | (F.col("known_to") > F.col("fetched_at"))
    return valid.where(stood).select("url", "sha256", "reference_month", "shard", "layout_version",
                                     F.col("fetched_at").alias("known_from"), "known_to")


def unbroken(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Joins periods of a key that follow each other without a gap and hold equal values."""
    by_key = Window.partitionBy(*key).orderBy("known_from")
    now = F.struct(*values)
    goes_on = F.lag("known_to").over(by_key).eqNullSafe(F.col("known_from")) & F.lag(now).over(by_key).eqNullSafe(now)
    numbered = rows.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_part", F.sum("_new").over(by_key))
    last = F.max_by("known_to", "known_from").alias("known_to")
    return numbered.groupBy(*key, "_part", *values).agg(F.min("known_from").alias("known_from"), last).select(
        *key, "known_from", "known_to", *values)


def panel_versions(inputs: BronzeInputs, lake: str) -> DataFrame:
    """Every published figure with the period in which the panel held it.

    Each content is resolved once, by itself, as the panel would have been while it was its
    file's latest. A content that fails leaves a gap in its file's keys.
    """
    periods = tables.materialize(version_periods(inputs.judged), lake, "periods")
    contents = periods.select("url", "sha256", "shard", "layout_version").distinct()
    bronze = tables.materialize(inputs.rows_of(contents), lake, "versions")
    policy = replace(FUND_DEDUP, key=("source_sha256", "shard", *FUND_DEDUP.key))
    kept = SilverInputs(bronze, lake, policy, (*UNIT, "source_sha256")).kept
    stood = periods.select(F.col("sha256").alias("source_sha256"), "shard", "known_from", "known_to")
    values = [FUND_DEDUP.type_column, *FUND_DEDUP.figures]
    return unbroken(kept.join(stood, ["source_sha256", "shard"]), list(FUND_DEDUP.key), values)


def panel_history(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the daily panel, with the instants from and until which it stood."""
    return panel_versions(FundData(spark, root).bronze_inputs, new_lake(spark, "panel-history"))


# ---- track records -----------------------------------------------------------------


def track_records(panel: DataFrame) -> DataFrame:
    """Total return, yearly volatility and deepest fall of every series with positive quotas.

    A return spans the days between two reports, however many. A fall is measured from the
    highest quota up to its date.
    """
    series = ["fund_class_cnpj", "subclass_id"]
    by_date = Window.partitionBy(*series).orderBy("report_date")
    quota = F.col("quota_value").cast("double")
    rows = panel.where("quota_value > 0").select(*series, "report_date", quota.alias("quota"))
    rows = rows.withColumns({
        "step": F.col("quota") / F.lag("quota").over(by_date) - 1,
        "drawdown": F.col("quota") / F.max("quota").over(by_date) - 1,
    })
    lowest = F.min(F.struct("drawdown", "report_date"))
    return rows.groupBy(*series).agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("reports"),
        (F.max_by("quota", "report_date") / F.min_by("quota", "report_date") - 1).alias("total_return"),
        (F.stddev_samp("step") * F.sqrt(F.lit(TRADING_DAYS))).alias("volatility"),
        lowest["drawdown"].alias("max_drawdown"),
        lowest["report_date"].alias("low_date"),
    )


def track_record(spark: SparkSession, root: str) -> DataFrame:
    """Track record of every fund and class since 2000."""
    return track_records(FundData(spark, root).full_silver.kept)
