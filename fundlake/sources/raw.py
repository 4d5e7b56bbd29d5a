"""The raw input tables: download log, file lines, registry snapshots and rates.

``RawTables`` opens the Parquet tables of one folder. Each accessor returns a lazy
DataFrame, so filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RawTables:
    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def report_files(self) -> DataFrame:
        return self.table("report_files")

    def report_lines(self) -> DataFrame:
        return self.table("report_lines").select("sha256", "line_no", "line")

    def history_files(self) -> DataFrame:
        return self.table("history_files")

    def history_lines(self) -> DataFrame:
        return self.table("history_lines").select("sha256", "line_no", "line")

    def registry_funds(self) -> DataFrame:
        return self.table("registry_funds")

    def registry_classes(self) -> DataFrame:
        return self.table("registry_classes")

    def registry_subclasses(self) -> DataFrame:
        return self.table("registry_subclasses")

    def rate_series(self) -> DataFrame:
        return self.table("rate_series")


def open_raw(spark: SparkSession, root: str) -> RawTables:
    from fundlake.session import apply_session_conf

    apply_session_conf(spark)
    return RawTables(spark, root)
