import datetime as dt
from decimal import Decimal

from fundlake.operators import tables
from fundlake.operators.merge import upsert
from fundlake.plans import marts
from fundlake.session import new_lake

KEPT = "fund_class_cnpj string, subclass_id string, report_date date, quota_value decimal(38,12), reference_month date"


def _rows(spark, reports):
    """Kept rows from (class, subclass, month, day, quota)."""
    return spark.createDataFrame(
        [(c, s, dt.date(2024, m, d), Decimal(q), dt.date(2024, m, 1)) for c, s, m, d, q in reports], KEPT)


def _stored(spark, lake):
    rows = tables.read_table(spark, lake, marts.GOLD_RETURNS).collect()
    return {(r.fund_class_cnpj, r.subclass_id, r.report_date.month, r.report_date.day):
            None if r.daily_return is None else round(r.daily_return, 9) for r in rows}


def test_refresh_covers_series_without_subclass_and_their_next_reports(spark):
    lake = new_lake(spark, "gold-test")
    first = [("1", None, 1, 31, "10"), ("1", None, 2, 1, "11"), ("1", "S", 1, 31, "5"), ("1", "S", 2, 1, "10"),
             ("2", None, 1, 30, "4"), ("2", None, 2, 1, "8"), ("2", None, 2, 2, "8")]
    kept = _rows(spark, first)
    marts.refresh_returns(kept, lake, kept.select("reference_month"))
    assert _stored(spark, lake) == {
        ("1", None, 1, 31): None, ("1", None, 2, 1): 0.1, ("1", "S", 1, 31): None, ("1", "S", 2, 1): 1.0,
        ("2", None, 1, 30): None, ("2", None, 2, 1): 1.0, ("2", None, 2, 2): 0.0}

    # January is rebuilt: one quota is revised and class 2 vanishes from the month.
    revised = _rows(spark, [("1", None, 1, 31, "20"), *first[1:4], *first[5:]])
    january = revised.where("reference_month = '2024-01-01'").select("reference_month")
    marts.refresh_returns(revised, lake, january)
    assert _stored(spark, lake) == {
        ("1", None, 1, 31): None, ("1", None, 2, 1): -0.45, ("1", "S", 1, 31): None, ("1", "S", 2, 1): 1.0,
        ("2", None, 2, 1): None, ("2", None, 2, 2): 0.0}


def test_full_refresh_equals_the_fact(spark, tables_dir):
    refreshed = marts.gold_refresh(spark, tables_dir)
    fact = marts.fact_daily_return(spark, tables_dir).select(*refreshed.columns)
    assert refreshed.exceptAll(fact).count() == 0
    assert fact.exceptAll(refreshed).count() == 0


def test_classes_without_subclass_meet_their_benchmark(spark, tables_dir):
    rows = marts.benchmark_comparison(spark, tables_dir).collect()
    assert {r.benchmark for r in rows} == {"CDI", "IPCA"}
    assert len({(r.fund_class_cnpj, r.reference_month) for r in rows}) == len(rows)
    for r in rows:
        if r.return_1m is not None and r.benchmark_1m is not None:
            assert r.beat_1m == (r.return_1m > r.benchmark_1m)
        else:
            assert r.beat_1m is None


def test_null_key_matches_only_on_request(spark):
    source = _rows(spark, [("1", None, 1, 2, "3")]).withColumn("daily_return", marts.F.lit(0.5))
    for match_nulls, count in ((False, 2), (True, 1)):
        lake = new_lake(spark, "null-keys")
        for _ in range(2):
            upsert(spark, lake, marts.GOLD_RETURNS, source, marts.KEY, ["daily_return"], match_nulls=match_nulls)
        assert tables.read_table(spark, lake, marts.GOLD_RETURNS).count() == count
