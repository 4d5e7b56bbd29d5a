"""Plain partitioned Parquet tables inside a lake root.

Every read passes the declared schema, so a table that does not exist yet reads as
an empty typed frame and column types never depend on what a file held. Writes are
idempotent: partitions are replaced through Spark's dynamic partition overwrite,
append-only tables append only rows whose key is new, and an intermediate result is
written to the lake and read back when its lineage should be cut.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.contracts import TableSpec, _schema


def table_path(lake: str, spec: TableSpec) -> str:
    return f"{lake.rstrip('/')}/{spec.path}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast to ``schema``, in its order; a missing column becomes a typed null."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, lake: str, spec: TableSpec) -> DataFrame:
    """The table's rows with its declared schema; empty when it was never written."""
    path = table_path(lake, spec)
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(path)


def _writer(df: DataFrame, spec: TableSpec, mode: str):
    w = df.write.mode(mode)
    return w.partitionBy(*spec.partition_by) if spec.partition_by else w


def overwrite_partitions(rows: DataFrame, lake: str, spec: TableSpec, targets: DataFrame,
                         filled: DataFrame | None = None) -> None:
    """Replace exactly the partitions listed in ``targets`` with ``rows``.

    ``targets`` holds one row per partition value tuple to replace; partition values
    are months, shards or contents, so both lists are small and are taken to the
    driver before anything is written (a target frame may read the very table being
    replaced). Rows must fall inside the targets. Partitions with rows are replaced by
    a dynamic overwrite, which leaves every other partition alone; listed partitions
    that hold rows but get none are replaced by an empty static overwrite of their own
    folder, so an empty write clears them. The rebalance hint shuffles rows by partition value and
    lets adaptive execution split an oversized partition across several writer tasks
    and merge small ones, so file sizes stay even when one month carries a hot class.
    ``filled`` lists the partitions that ``rows`` fall in, where the caller knows them. Otherwise
    all rows are computed once more to find these.
    """
    spark = rows.sparkSession
    rows = conform_to(rows, spec.schema)
    cols = list(spec.partition_by)
    wanted = {tuple(r) for r in targets.select(*cols).distinct().collect()}
    present = {tuple(r) for r in (rows if filled is None else filled).select(*cols).distinct().collect()}
    stray = present - wanted
    if stray:
        raise ValueError(f"rows outside the partitions being written: {sorted(stray)[:5]}")
    path = table_path(lake, spec)
    if present:
        (
            _writer(rows.hint("rebalance", *cols), spec, "overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(path)
        )
    cleared = wanted - present
    if cleared:
        cleared &= {tuple(r) for r in read_table(spark, lake, spec).select(*cols).distinct().collect()}
    data_cols = T.StructType([f for f in spec.schema.fields if f.name not in cols])
    for values in sorted(cleared, key=lambda t: tuple(map(str, t))):
        sub = "/".join(f"{c}={_partition_text(v)}" for c, v in zip(cols, values))
        spark.createDataFrame([], data_cols).write.mode("overwrite").parquet(f"{path}/{sub}")


def _partition_text(value) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


def append_new(spark: SparkSession, lake: str, spec: TableSpec, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Append the rows whose key the table does not hold yet; the first write wins.

    Returns the rows that were new (read back from what was staged), so a caller can
    report what each run wrote. Re-running with the same rows appends nothing.
    """
    rows = conform_to(rows, spec.schema)
    held = read_table(spark, lake, spec).select(*keys)
    new = materialize(rows.join(held, keys, "left_anti"), lake, f"append-{spec.path.replace('/', '_')}")
    if not new.isEmpty():
        _writer(new, spec, "append").parquet(table_path(lake, spec))
    return new


def append_sorted(rows: DataFrame, lake: str, spec: TableSpec, order: list[str]) -> None:
    """Append ``rows`` in one write, sorted in each file by ``order``; large partitions get several files."""
    rows = conform_to(rows, spec.schema).hint("rebalance", *spec.partition_by)
    _writer(rows.sortWithinPartitions(*spec.partition_by, *order), spec, "append").parquet(table_path(lake, spec))


def materialize(df: DataFrame, lake: str, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the lake and read it back, cutting its lineage.

    Used where a result must not be recomputed between a check and a write, or where
    a table is rewritten from a frame that reads it.
    """
    path = f"{lake.rstrip('/')}/work/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_values(spark: SparkSession, lake: str, spec: TableSpec, column: str) -> DataFrame:
    """Distinct values of a partition column, ascending; empty when the table is absent."""
    return read_table(spark, lake, spec).select(column).distinct().orderBy(column)


CHANGE_SCHEMA = _schema(("layer", T.StringType()), ("run_id", T.StringType()), ("months", T.ArrayType(T.DateType())))


def announced(spark: SparkSession, lake: str, spec: TableSpec, layer: str, run_id: str) -> DataFrame:
    """The distinct months that a run announced for ``layer``."""
    own = (F.col("layer") == layer) & (F.col("run_id") == run_id)
    return read_table(spark, lake, spec).where(own).select(F.explode("months").alias("reference_month")).distinct()


def record_changes(spark: SparkSession, lake: str, spec: TableSpec, layer: str, run_id: str,
                   months: DataFrame) -> None:
    """Announce the months a run is about to write to ``layer``, as one sorted list.

    Jobs call this before they write, so that a stop in between never hides a written
    month: the rerun finds the months still to be written. Months that ``run_id``
    announced already are left out, so a rerun adds no record.
    """
    months = months.select("reference_month").join(announced(spark, lake, spec, layer, run_id), "reference_month",
                                                   "left_anti")
    record = months.agg(F.sort_array(F.collect_set("reference_month")).alias("months")).where(F.size("months") > 0)
    record = record.select(F.lit(layer).alias("layer"), F.lit(run_id).alias("run_id"), "months")
    if not record.isEmpty():
        _writer(conform_to(record, spec.schema), spec, "append").parquet(table_path(lake, spec))
