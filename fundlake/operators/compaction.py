"""Fewer and more even files for partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.contracts import TableSpec
from fundlake.operators import tables

TARGET_BYTES = 256 << 20


def partition_files(spark: SparkSession, lake: str, spec: TableSpec) -> DataFrame:
    """Size of every data file with its partition values; only file listings are read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    listed = files.load(tables.table_path(lake, spec)).select("path", "length")
    value = lambda c: F.regexp_extract("path", f"/{c}=([^/]*)/", 1).try_cast(spec.schema[c].dataType).alias(c)
    return listed.select(*[value(c) for c in spec.partition_by], "length")


def compaction_plan(spark: SparkSession, lake: str, spec: TableSpec, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """The partitions worth rewriting, with the number of files that each should get.

    Those are partitions with several files of less than half the target size, or with one
    of more than twice that size. Partitions without a value are left alone.
    """
    per = partition_files(spark, lake, spec).groupBy(*spec.partition_by).agg(
        F.sum("length").alias("bytes"), F.max("length").alias("largest"),
        F.count_if(F.col("length") < target_bytes / 2).alias("small"))
    due = per.dropna(subset=list(spec.partition_by)).where((F.col("small") > 1) | (F.col("largest") > 2 * target_bytes))
    pieces = F.greatest(F.lit(1), F.round(F.col("bytes") / target_bytes)).cast("int")
    return due.select(*spec.partition_by, pieces.alias("pieces"))


def compact(spark: SparkSession, lake: str, spec: TableSpec, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the partitions of the plan, one task and file for each piece; returns the plan.

    Compact partitions are neither read nor written, so a second run has nothing to do.
    Content and partition values do not change.
    """
    parts = list(spec.partition_by)
    if not tables.path_exists(spark, tables.table_path(lake, spec)):
        return spark.createDataFrame([], spec.schema).select(*parts, F.lit(0).alias("pieces"))
    # One row per partition, so the running sum may pass through one task.
    first = F.sum("pieces").over(Window.orderBy(*parts)) - F.col("pieces")
    plan = compaction_plan(spark, lake, spec, target_bytes).withColumn("first", first)
    plan = tables.materialize(plan, lake, "compaction")
    writers = plan.agg(F.sum("pieces")).first()[0]
    if writers:
        rows = tables.read_table(spark, lake, spec)
        piece = F.pmod(F.xxhash64(*rows.columns), F.col("pieces"))
        placed = rows.join(plan, parts).repartitionById(writers, (F.col("first") + piece).cast("int"))
        placed.select(*rows.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *parts).parquet(tables.table_path(lake, spec))
    return plan.drop("first")
