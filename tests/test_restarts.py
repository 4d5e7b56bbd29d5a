"""Loads that stop part-way, run again or get their downloads in other batches."""

import pytest
from pyspark.sql import functions as F

from fundlake.contracts import (
    CHANGES_TABLE,
    CONFLICTS_TABLE,
    FAILURES_TABLE,
    MANIFEST_TABLE,
)
from fundlake.operators import tables
from fundlake.plans import loads, silver
from fundlake.plans.panel import FundData
from fundlake.session import new_lake
from fundlake.streaming.ingest import download_stream


def rows(df, schema):
    return sorted(map(str, df.select(*schema.fieldNames()).collect()))


def control(spark, lake):
    return [sorted(map(str, tables.read_table(spark, lake, t).collect()))
            for t in (CHANGES_TABLE, MANIFEST_TABLE, FAILURES_TABLE, CONFLICTS_TABLE)]


@pytest.fixture(scope="module")
def data(spark, tables_dir):
    return FundData(spark, tables_dir)


@pytest.fixture(scope="module")
def loaded(spark, data):
    """A lake after one undisturbed load."""
    lake = new_lake(spark, "whole")
    loads.load_silver(data, lake)
    return lake


def test_failed_downloads_and_conflicts_can_be_read(spark, data, loaded):
    failures = tables.read_table(spark, loaded, FAILURES_TABLE)
    assert failures.count() == data.bronze_inputs.failures().count() > 0
    assert failures.where("failure is null").count() == 0
    assert tables.read_table(spark, loaded, CONFLICTS_TABLE).count() == data.silver.conflicts.count()


class Stop(Exception):
    """Raised by a test in place of a lost process."""


def test_a_backlog_of_small_files_is_one_batch(spark, tmp_path):
    spark.range(60).repartition(6).write.parquet(f"{tmp_path}/report_files.parquet")
    sizes = []
    query = download_stream(spark, str(tmp_path)).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    query.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [60]
