"""Silver: the deduplicated daily panel, with its discard log and reconciliation.

``SilverInputs`` derives, lazily from bronze rows, the labelled panel, the failed
files, kept rows, discards and the per-file reconciliation. A file (one month of one
shard, i.e. one url) is the unit of failure: a bad CNPJ or an unresolvable key fails
only its file. ``run_silver_build`` gates and writes per file: discard log first,
then silver, replacing only the (month, shard) partitions rebuilt.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.contracts import (
    CHANGES_TABLE,
    CONFLICTS_TABLE,
    DISCARD_EXACT,
    DISCARD_SCHEMA,
    DISCARD_SUPERSEDED,
    DISCARD_TABLE,
    FUND_DEDUP,
    SILVER_REPORT_TABLE,
    SILVER_SCHEMA,
    SILVER_TABLE,
    DedupPolicy,
)
from fundlake.operators import dedup, tables
from fundlake.operators.conform import conform

UNIT = ("reference_month", "shard")
CNPJ_DIGITS = 14

BAD_CNPJ = "bad_cnpj"
CONFLICT = "conflict"
WRITTEN = "written"
UNRECONCILED = "unreconciled"

# Up to so many key hashes (32 MB) are sent to every task, which spares the rows of all other keys a shuffle.
SENT_KEYS = 4_000_000


@dataclass
class SilverInputs:
    """Frames of a silver build over bronze rows (13 columns plus ``shard``).

    ``bronze`` is a stored table, as it is read several times. ``unit`` names the columns
    that tell files apart. The resolved rows of repeated keys and the lists of failed files
    are written to ``lake`` once. The lists then have a known size, and Spark broadcasts
    them only while they are small.
    """

    bronze: DataFrame
    lake: str
    policy: DedupPolicy = FUND_DEDUP
    unit: tuple[str, ...] = UNIT

    @cached_property
    def conformed(self) -> DataFrame:
        return conform(self.bronze)

    @cached_property
    def bad_cnpj_units(self) -> DataFrame:
        bad = self.conformed.where(F.length("fund_class_cnpj") != CNPJ_DIGITS).select(*self.unit).distinct()
        return tables.materialize(bad, self.lake, "bad-cnpj")

    @cached_property
    def checked(self) -> DataFrame:
        """Conformed rows of files whose CNPJs are all 14 digits."""
        return self.conformed.join(self.bad_cnpj_units, list(self.unit), "left_anti")

    @cached_property
    def labelled(self) -> DataFrame:
        """Every checked row with its outcome. Only rows of repeated keys are sorted and stored.

        Where too many keys repeat to tell their rows apart without a shuffle, all rows are.
        """
        hashes = tables.materialize(dedup.repeated_hashes(self.checked, self.policy), self.lake, "repeated-keys")
        if hashes.count() > SENT_KEYS:
            return tables.materialize(dedup.labelled(self.checked, self.policy), self.lake, "labelled")
        rows = self.checked.withColumn("key_hash", dedup.key_hash(self.policy))
        repeated, single = [rows.join(F.broadcast(hashes), "key_hash", how).drop("key_hash")
                            for how in ("left_semi", "left_anti")]
        repeated = tables.materialize(dedup.labelled(repeated, self.policy), self.lake, "labelled")
        return repeated.unionByName(dedup.labelled_single(single, self.policy))

    @cached_property
    def conflicts(self) -> DataFrame:
        return dedup.conflicts(self.labelled, self.policy)

    @cached_property
    def conflict_units(self) -> DataFrame:
        failed = self.labelled.where(F.col("outcome") == dedup.CONFLICT).select(*self.unit).distinct()
        return tables.materialize(failed, self.lake, "conflict-files")

    @cached_property
    def failed_units(self) -> DataFrame:
        """Every failed file with its status: a bad CNPJ first, else a conflict."""
        bad = self.bad_cnpj_units.withColumn("status", F.lit(BAD_CNPJ))
        con = self.conflict_units.join(bad, list(self.unit), "left_anti").withColumn("status", F.lit(CONFLICT))
        return bad.unionByName(con)

    def _passing(self, df: DataFrame) -> DataFrame:
        return df.join(self.conflict_units, list(self.unit), "left_anti")

    @cached_property
    def kept(self) -> DataFrame:
        """Kept rows of files that did not fail, with the ``shard`` column."""
        rows = self._passing(self.labelled.where(F.col("outcome") == dedup.KEPT))
        return rows.select(*SILVER_SCHEMA.fieldNames(), "shard")

    @cached_property
    def kept_all(self) -> DataFrame:
        """Kept rows of every file, before any file is failed; conflicting keys give none."""
        lab = dedup.labelled(self.conformed, self.policy)
        return lab.where(F.col("outcome") == dedup.KEPT).select(*SILVER_SCHEMA.fieldNames())

    @cached_property
    def discarded(self) -> DataFrame:
        """Every dropped row of files that did not fail, in full, with its reason."""
        rows = self.labelled.where(F.col("outcome").isin(DISCARD_EXACT, DISCARD_SUPERSEDED))
        rows = self._passing(rows).withColumnRenamed("outcome", "discard_reason")
        return rows.select(*DISCARD_SCHEMA.fieldNames(), "shard")

    def reconcile(self) -> DataFrame:
        """Per file: bronze, kept and discarded counts, status and whether the gate passed.

        Bronze rows are counted from bronze itself, not from the labelled frame, so a
        row lost or duplicated by the resolution shows as a mismatch.
        """
        key = list(self.policy.key)
        bronze = self.bronze.groupBy(*UNIT, "source_sha256").agg(F.count(F.lit(1)).alias("bronze_rows"))
        kept = self.kept.groupBy(*UNIT).agg(
            F.count(F.lit(1)).alias("kept_rows"),
            F.count_distinct(F.struct(*key)).alias("kept_keys"),
            F.count_if(F.col("fund_class_cnpj").isNull() | F.col("report_date").isNull()).alias("null_keys"),
            F.count_if(~F.col("reference_month").eqNullSafe(F.trunc("report_date", "month"))).alias("wrong_month"),
        )
        disc = self.discarded.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("discarded_rows"))
        j = (
            bronze.join(self.failed_units, list(UNIT), "left")
            .join(kept, list(UNIT), "left")
            .join(disc, list(UNIT), "left")
        )
        written = F.col("status").isNull()
        k = F.coalesce("kept_rows", F.lit(0))
        d = F.coalesce("discarded_rows", F.lit(0))
        passed = (
            (k + d == F.col("bronze_rows"))
            & (F.coalesce("kept_keys", F.lit(0)) == k)
            & (F.coalesce("null_keys", F.lit(0)) == 0)
            & (F.coalesce("wrong_month", F.lit(0)) == 0)
        )
        return j.select(
            *UNIT,
            "source_sha256",
            "bronze_rows",
            F.coalesce("status", F.lit(WRITTEN)).alias("status"),
            F.when(written, k).cast("bigint").alias("kept_rows"),
            F.when(written, d).cast("bigint").alias("discarded_rows"),
            F.when(written, passed).alias("passed"),
        )


@dataclass
class SilverRun:
    lake: str
    report: DataFrame
    conflicts: DataFrame


def run_silver_build(bronze: DataFrame, lake: str, run_id: str,
                     policy: DedupPolicy = FUND_DEDUP) -> SilverRun:
    """Rebuild silver for the months in ``bronze``, which holds them whole.

    ``bronze`` must not change meanwhile, so that the gate and both writes see the same data.
    A file that fails (a bad CNPJ, a conflict, or counts that do not reconcile) fails
    alone: the report names it, and silver holds none of its rows, not those of an
    earlier version either. Months are announced first, then discards are replaced
    before silver. A rerun under the same ``run_id`` leaves the same tables.
    """
    spark = bronze.sparkSession
    s = SilverInputs(bronze, lake, policy)
    status = F.when(F.col("passed") == F.lit(False), F.lit(UNRECONCILED)).otherwise(F.col("status"))
    report = tables.materialize(s.reconcile().withColumn("status", status), lake, "silver-report")
    units = report.select(*UNIT)
    months = units.select("reference_month").distinct()
    written = report.where(F.col("status") == WRITTEN)
    good = written.select(*UNIT)
    tables.record_changes(spark, lake, CHANGES_TABLE, "silver", run_id, good)
    tables.overwrite_partitions(report, lake, SILVER_REPORT_TABLE, months)
    tables.overwrite_partitions(s.conflicts, lake, CONFLICTS_TABLE, months)
    tables.overwrite_partitions(s.discarded.join(good, list(UNIT), "left_semi"), lake, DISCARD_TABLE, units,
                                written.where("discarded_rows > 0"))
    tables.overwrite_partitions(s.kept.join(good, list(UNIT), "left_semi"), lake, SILVER_TABLE, units,
                                written.where("kept_rows > 0"))
    return SilverRun(lake, tables.read_table(spark, lake, SILVER_REPORT_TABLE).join(months, "reference_month", "left_semi"),
                     tables.read_table(spark, lake, CONFLICTS_TABLE).join(months, "reference_month", "left_semi"))


def read_silver(spark, lake: str) -> DataFrame:
    return tables.read_table(spark, lake, SILVER_TABLE)


def read_discards(spark, lake: str) -> DataFrame:
    return tables.read_table(spark, lake, DISCARD_TABLE)
