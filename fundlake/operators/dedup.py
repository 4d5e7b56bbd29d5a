"""Rule-based resolution of repeated report keys, as window functions over the key.

Every row gets one label in a single shuffle on the key:

* ``kept``      - the key's first row by (tier, type label, figures);
* ``exact_duplicate`` - all figures of the key agree, or the row repeats a variant
  (type label and figures) seen earlier in that order;
* ``superseded_by_class_report`` - the key has exactly one class-tier variant and only
  legacy rows otherwise, and this row is a later, different legacy variant;
* ``conflict``  - figures differ and no rule picks a winner; the key fails its file.

A *variant* is a distinct (type label, figures). Two null subclasses are the same key.
Most keys occur once; their rows need no window (see :func:`labelled_single`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.contracts import DISCARD_EXACT, DISCARD_SUPERSEDED, FUND_DEDUP, DedupPolicy

KEPT = "kept"
CONFLICT = "conflict"


def tier(policy: DedupPolicy = FUND_DEDUP) -> Column:
    """Priority tier of a type label, compared exactly as written."""
    label = F.col(policy.type_column)
    expr = None
    for i, labels in enumerate(policy.tiers):
        cond = label.isin(*labels)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(policy.other_tier)).cast("int")


def labelled(rows: DataFrame, policy: DedupPolicy = FUND_DEDUP) -> DataFrame:
    """``rows`` plus ``tier``, ``key_rows``, ``figures_differ``, ``variants``, ``class_variants`` and ``outcome``."""
    w = Window.partitionBy(*policy.key)
    order = [F.col("tier"), F.col(policy.type_column), *[F.col(c) for c in policy.figures]]
    wo = w.orderBy(*order)
    figs = F.struct(*[F.col(c) for c in policy.figures])
    out = rows.withColumn("tier", tier(policy))
    # Positions come first: their order also serves the windows over whole keys, so rows are sorted once.
    out = out.select("*", F.row_number().over(wo).alias("pos"), F.rank().over(wo).alias("variant_pos"))
    out = out.withColumn("is_first", F.col("pos") == F.col("variant_pos"))
    out = out.select(
        "*",
        F.count(F.lit(1)).over(w).alias("key_rows"),
        (F.min(figs).over(w) != F.max(figs).over(w)).alias("figures_differ"),
        F.max("tier").over(w).alias("worst_tier"),
        F.count_if(F.col("is_first")).over(w).alias("variants"),
        F.count_if(F.col("is_first") & (F.col("tier") == 0)).over(w).alias("class_variants"),
    )
    conflict = F.col("figures_differ") & ((F.col("class_variants") != 1) | (F.col("worst_tier") == policy.other_tier))
    outcome = (
        F.when(conflict, F.lit(CONFLICT))
        .when(F.col("pos") == 1, F.lit(KEPT))
        .when(~F.col("figures_differ") | ~F.col("is_first"), F.lit(DISCARD_EXACT))
        .otherwise(F.lit(DISCARD_SUPERSEDED))
    )
    return out.withColumn("outcome", outcome)


def key_hash(policy: DedupPolicy = FUND_DEDUP) -> Column:
    """A hash of the report key. Equal keys share it, and a few different ones may too."""
    return F.xxhash64(*policy.key)


def repeated_hashes(rows: DataFrame, policy: DedupPolicy = FUND_DEDUP) -> DataFrame:
    """Key hashes of more than one row, so those of every repeated key."""
    return rows.groupBy(key_hash(policy).alias("key_hash")).count().where("count > 1").select("key_hash")


def labelled_single(rows: DataFrame, policy: DedupPolicy = FUND_DEDUP) -> DataFrame:
    """The columns of :func:`labelled` for rows whose keys occur only once: all are kept."""
    return rows.withColumn("tier", tier(policy)).select(
        "*",
        *[F.lit(1).alias(c) for c in ("pos", "variant_pos")],
        F.lit(True).alias("is_first"),
        F.lit(1).cast("bigint").alias("key_rows"),
        F.lit(False).alias("figures_differ"),
        F.col("tier").alias("worst_tier"),
        F.lit(1).cast("bigint").alias("variants"),
        (F.col("tier") == 0).cast("bigint").alias("class_variants"),
        F.lit(KEPT).alias("outcome"),
    )


def conflicts(lab: DataFrame, policy: DedupPolicy = FUND_DEDUP) -> DataFrame:
    """One row per conflicting key: variant count and the sorted type label of each variant."""
    return (
        lab.where((F.col("outcome") == CONFLICT) & F.col("is_first"))
        .groupBy(*policy.key)
        .agg(
            F.min("reference_month").alias("reference_month"),
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_list(policy.type_column)).alias("fund_types"),
        )
    )
