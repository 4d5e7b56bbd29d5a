"""Yearly files beside monthly ones, what was known when, and track records, on invented reports."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlake.contracts import BRONZE_TABLE, DISCARD_TABLE, FAILURES_TABLE, SILVER_REPORT_TABLE, SILVER_TABLE
from fundlake.operators import tables
from fundlake.plans import history
from fundlake.plans.panel import FundData
from tests.reports import day, line

D = dt.date


def _stored(spark, lake):
    specs = (BRONZE_TABLE, SILVER_TABLE, DISCARD_TABLE, SILVER_REPORT_TABLE, FAILURES_TABLE)
    return [sorted(map(str, tables.read_table(spark, lake, s).collect())) for s in specs]


def test_full_panel_holds_the_monthly_one(spark, tables_dir):
    data = FundData(spark, tables_dir)
    full, monthly = data.full_silver.kept, data.silver.kept
    since = full.where(F.col("report_date") >= "2021-01-01")
    assert since.exceptAll(monthly).count() == monthly.exceptAll(since).count() == 0
    assert full.agg(F.min("report_date")).first()[0].year == 2000


VERSIONS = [
    ("202401", "a", 2, [line("2024-01-02"), line("2024-01-03")]),
    ("202401", "b", 3, [line("2024-01-02"), line("2024-01-03", quota="2"), line("2024-01-04")]),
    ("202401", "broken", 4, ["no report"]),
    ("202401", "conflict", 5, [line("2024-01-02"), line("2024-01-02", quota="7")]),
    ("202401", "a", 6, [line("2024-01-02"), line("2024-01-03")]),
    ("202401", "b", 7, [line("2024-01-02"), line("2024-01-03", quota="2"), line("2024-01-04")]),
    ("202401", "c", 7, [line("2024-01-02"), line("2024-01-03")]),
    ("202402", "d", 6, [line("2024-02-01")]),
]


def test_track_records(spark):
    quotas = {("1", None): ["0", "4", "2", "8", "4", "6"], ("1", "S"): ["5"], ("2", None): ["1", "2", "-1"]}
    rows = [(c, s, D(2020, 1, 1) + dt.timedelta(days=40 * i), Decimal(q)) for (c, s), qs in quotas.items() for i, q in enumerate(qs)]
    panel = spark.createDataFrame(rows, "fund_class_cnpj string, subclass_id string, report_date date, quota_value decimal(38,12)")
    got = {(r[0], r[1]): tuple(r)[2:] for r in history.track_records(panel).collect()}
    steps = [-0.5, 3.0, -0.5, 0.5]
    mean = sum(steps) / 4
    volatility = math.sqrt(sum((s - mean) ** 2 for s in steps) / 3 * 252)
    day_of = lambda i: D(2020, 1, 1) + dt.timedelta(days=40 * i)
    # The first fall by half is the earliest of the deepest.
    assert got["1", None] == (day_of(1), day_of(5), 5, 0.5, pytest.approx(volatility), -0.5, day_of(2))
    assert got["1", "S"] == (day_of(0), day_of(0), 1, 0.0, None, 0.0, day_of(0))
    assert got["2", None] == (day_of(0), day_of(1), 2, 1.0, None, 0.0, day_of(0))
