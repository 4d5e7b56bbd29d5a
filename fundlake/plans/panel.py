"""One folder of raw tables and the lazy frames every job derives from it.

``FundData`` opens the raw tables of a folder and exposes, as cached lazy
DataFrames, the judged downloads, the bronze rows each url's latest valid download
gives, and the silver resolution over them. Nothing runs until an action, so each
query only pays for the part of the plan it uses, and Catalyst prunes the rest. The
exceptions are the frames that jobs read several times; these are written once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.contracts import BRONZE_SCHEMA, FUND_YEARLY, SILVER_SCHEMA
from fundlake.operators import tables
from fundlake.operators.conform import conform
from fundlake.plans.bronze import BronzeInputs
from fundlake.plans.silver import SilverInputs
from fundlake.session import new_lake
from fundlake.sources.raw import RawTables, open_raw


class FundData:
    def __init__(self, spark: SparkSession, root: str, force: bool = False):
        self.spark = spark
        self.root = root
        self.raw: RawTables = open_raw(spark, root)
        self.force = force

    @cached_property
    def report_files(self) -> DataFrame:
        return self.raw.report_files()

    @cached_property
    def report_lines(self) -> DataFrame:
        return self.raw.report_lines()

    @cached_property
    def bronze_inputs(self) -> BronzeInputs:
        return BronzeInputs(self.report_files, self.report_lines, force=self.force)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze rows with the ``shard`` column, as the bronze load writes them."""
        return bronze_rows(self.bronze_inputs)

    @cached_property
    def history_inputs(self) -> BronzeInputs:
        """The yearly files of 2000 to 2020."""
        return BronzeInputs(self.raw.history_files(), self.raw.history_lines(), FUND_YEARLY, self.force)

    @cached_property
    def conformed(self) -> DataFrame:
        """Every bronze row in the panel's names, before deduplication."""
        return conform(self.bronze)

    @cached_property
    def silver(self) -> SilverInputs:
        """The silver resolution over bronze rows that are staged once.

        Its checks, windows and counts each refer to the bronze rows. Staging them keeps
        the raw lines from being split and converted again for every reference.
        """
        return staged_silver(self.bronze)

    @cached_property
    def full_silver(self) -> SilverInputs:
        """The silver resolution over the monthly and the yearly files together."""
        return staged_silver(self.bronze.unionByName(bronze_rows(self.history_inputs)))

    @cached_property
    def panel(self) -> DataFrame:
        """Silver's kept rows, in the 13 declared columns."""
        return self.silver.kept.select(*SILVER_SCHEMA.fieldNames())

    @cached_property
    def kept(self) -> DataFrame:
        """The panel. Its resolved rows are stored, so marts may read it several times."""
        return self.panel

    def url_of_unit(self) -> DataFrame:
        """(reference_month, shard) -> url of every downloaded monthly file."""
        from fundlake.sources.downloads import downloads

        return downloads(self.report_files).select("reference_month", "shard", "url").distinct()


def bronze_rows(inputs: BronzeInputs) -> DataFrame:
    """Rows of the latest valid versions, which are listed first, so that no line is shuffled to them."""
    versions = tables.materialize(inputs.latest_valid, new_lake(inputs.report_files.sparkSession, "stage"), "versions")
    return inputs.rows_of(versions)


def staged_silver(bronze: DataFrame) -> SilverInputs:
    lake = new_lake(bronze.sparkSession, "stage")
    return SilverInputs(tables.materialize(bronze, lake, "bronze"), lake)


def bronze_13(df: DataFrame) -> DataFrame:
    return df.select(*BRONZE_SCHEMA.fieldNames())


def month_of(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")
