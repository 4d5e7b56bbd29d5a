"""Keyed merge into a Parquet table: upsert and update-only.

Parquet tables have no MERGE, so a merge is a join of the target with the source on
the key, one ``when`` per column, and a rewrite. Presence flags, not ``coalesce``,
decide which side a column comes from, so an update may set a value to null. Keys
match null-safely and the source must be unique on them. A partitioned target only
rewrites the partitions the source touches; the merged rows are first staged in the
lake, so the table is never rewritten from a plan that still reads it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.contracts import TableSpec
from fundlake.operators.tables import (
    _writer,
    conform_to,
    materialize,
    overwrite_partitions,
    path_exists,
    read_table,
    table_path,
)


def check_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise when two source rows share a key (null counts as a value)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    if not dup.isEmpty():
        raise ValueError(f"source keys are not unique: {dup.limit(5).collect()}")


def _merged(target: DataFrame, source: DataFrame, keys: list[str], updates: list[str], insert: bool,
            match_nulls: bool) -> DataFrame:
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns]).withColumn("t_present", F.lit(True))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns]).withColumn("s_present", F.lit(True))
    pairs = [(F.col(f"t_{k}"), F.col(f"s_{k}")) for k in keys]
    on = reduce(lambda a, b: a & b, [x.eqNullSafe(y) if match_nulls else x == y for x, y in pairs])
    j = t.join(s, on, "full" if insert else "left")
    in_t, in_s = F.col("t_present").isNotNull(), F.col("s_present").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            value = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        elif c in updates:
            value = F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            value = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}") if c in source.columns else F.lit(None))
        cols.append(value.alias(c))
    touched = in_s
    return j.select(*cols, touched.alias("_touched"))


def upsert(spark: SparkSession, lake: str, spec: TableSpec, source: DataFrame,
           keys: list[str], updates: list[str], match_nulls: bool = False) -> DataFrame:
    """Update ``updates`` of matching rows, insert the others; create a missing table.

    A null key matches nothing, unless ``match_nulls`` makes null a value like others.
    Returns the table read back.
    """
    return _merge(spark, lake, spec, source, keys, updates, insert=True, match_nulls=match_nulls)


def update_existing(spark: SparkSession, lake: str, spec: TableSpec, source: DataFrame,
                    keys: list[str], updates: list[str]) -> DataFrame:
    """Update ``updates`` of matching rows; never insert. The table must exist."""
    if not path_exists(spark, table_path(lake, spec)):
        raise FileNotFoundError(table_path(lake, spec))
    return _merge(spark, lake, spec, source, keys, updates, insert=False, match_nulls=False)


def _merge(spark: SparkSession, lake: str, spec: TableSpec, source: DataFrame,
           keys: list[str], updates: list[str], insert: bool, match_nulls: bool) -> DataFrame:
    source = source.select(*[c for c in source.columns if c in spec.schema.fieldNames()])
    check_unique(source if match_nulls else source.dropna(subset=keys), keys)
    target = read_table(spark, lake, spec)
    parts = list(spec.partition_by)
    if parts:
        # Only partitions the source touches are read and rewritten.
        scope = source.select(*parts).distinct()
        target = target.join(scope, parts, "left_semi")
    merged = _merged(target, source, keys, updates, insert, match_nulls)
    if parts:
        staged = materialize(merged, lake, f"merge-{spec.path.replace('/', '_')}")
        touched_parts = staged.where("_touched").select(*parts).distinct()
        rows = staged.join(touched_parts, parts, "left_semi").drop("_touched")
        overwrite_partitions(rows, lake, spec, touched_parts)
    else:
        staged = materialize(conform_to(merged.drop("_touched"), spec.schema), lake,
                             f"merge-{spec.path.replace('/', '_')}")
        _writer(staged, spec, "overwrite").parquet(table_path(lake, spec))
    return read_table(spark, lake, spec)
