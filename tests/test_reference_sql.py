"""Each query with reference SQL gives the same rows in Spark as the SQL gives in DuckDB.

Both run over the same raw tables: the smallest sample and the small table copy with
nulls, repeated rows and repeated keys.
"""

import datetime as dt
import os

import duckdb
import pytest

from fundlake.plans import dedup_reports, intake, marts, rates, registry
from fundlake.reference_sql import ORACLE_SQL

QUERIES = {
    "source_listing": intake.source_listing,
    "source_read": intake.source_read,
    "zip_extract": intake.zip_extract,
    "encoding_check": intake.encoding_check,
    "layout_detect": intake.layout_detect,
    "nonempty_check": intake.nonempty_check,
    "rate_series_load": rates.rate_series_load,
    "cdi_monthly_factor": rates.cdi_monthly_factor,
    "scd2_history": registry.scd2_history,
    "registry_changes": registry.registry_changes,
    "registry_latest": registry.registry_latest,
    "conform_rename": dedup_reports.conform_rename,
    "kept_rows": dedup_reports.kept_rows,
    "monthly_net_flow": dedup_reports.monthly_net_flow,
    "negative_value_flags": dedup_reports.negative_value_flags,
    "fact_daily_return": marts.fact_daily_return,
    "monthly_class_return": marts.monthly_class_return,
    "twelve_month_return": marts.twelve_month_return,
    "series_lifecycle": marts.series_lifecycle,
    "discard_summary": dedup_reports.discard_summary,
    "report_gaps": dedup_reports.report_gaps,
    "dim_date": marts.dim_date,
    "duplicate_key_count": intake.duplicate_key_count,
}
TABLES = ("report_files", "report_lines", "rate_series", "registry_funds", "registry_classes",
          "registry_subclasses")


def _plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 10)
    if isinstance(value, list):
        return tuple(value)
    return value


def _rows(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=repr)


def _duckdb(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_every_reference_sql_has_a_query():
    assert set(ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, folder, name):
    df = QUERIES[name](spark, folder)
    columns, expected = _duckdb(folder, ORACLE_SQL[name])
    assert df.columns == columns
    got = _rows(df.collect())
    assert got == _rows(expected)
