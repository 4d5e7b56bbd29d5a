"""Month-end marts, registry dimensions and the report of refused downloads."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fundlake.operators import tables
from fundlake.plans import marts, registry
from fundlake.session import new_lake

D = dt.date
ENDS = ("fund_class_cnpj string, subclass_id string, reference_month date, report_date date, net_assets decimal(38,2), "
        "net_flow decimal(38,2), classificacao string, classe_cotas string")


def _ends(spark, rows):
    """Month-end rows from (class, subclass, month, net assets, net flow, classification, quota type)."""
    return spark.createDataFrame(
        [(c, s, D(2024, m, 1), D(2024, m, 28), Decimal(a), Decimal(f), k, q) for c, s, m, a, f, k, q in rows], ENDS)


def test_growth_counts_series_that_reported_in_both_months(spark):
    ends = _ends(spark, [("1", None, 1, 100, 0, "A", None), ("1", None, 2, 130, 10, "B", None), ("1", None, 4, 9, 0, "B", None),
                         ("1", "S", 1, 0, 0, "A", "N"), ("1", "S", 2, 5, 5, None, "N"),
                         ("2", None, 1, 7, 0, "A", "S"), ("2", None, 2, 8, 0, "A", "S"),
                         ("3", None, 1, 50, 0, "B", "S"), ("3", None, 2, 60, 10, "B", "N"), ("4", None, 2, 70, 0, "B", "N")])
    got = {(r.reference_month.month, r.classificacao): tuple(r)[2:] for r in marts.split_growth(ends).collect()}
    # The third series was a fund of funds only in the month before, and the fourth is new.
    assert got == {(2, "B"): (2, 150, 20, 20, 190, 20 / 150), (2, None): (1, 0, 5, 0, 5, None)}


def test_series_start_pause_resume_and_close(spark):
    ends = _ends(spark, [("1", None, 1, 1, 0, "A", None), ("1", None, 4, 2, 0, "B", None), ("1", None, 5, 2, 0, "B", None),
                         ("1", "S", 2, 4, 0, "A", "N"), ("1", "S", 3, 8, 0, None, "N"), ("2", None, 2, 16, 0, "A", "N"),
                         ("3", None, 2, 32, 0, "A", "S")]).withColumn("shareholders", F.lit(3))
    got = {(r.reference_month.month, r.event, r.classificacao): tuple(r)[3:] for r in marts.series_events(ends).collect()}
    assert got == {(2, "paused", "A"): (1, 1, 3), (2, "launched", "A"): (2, 20, 6), (3, "closed", "A"): (1, 16, 3),
                   (4, "closed", None): (1, 8, 3), (4, "resumed", "B"): (1, 2, 3)}


def test_growth_and_new_series_make_up_the_industry(spark, tables_dir):
    ends = tables.materialize(marts.month_end_attributes(spark, tables_dir), new_lake(spark, "ends"), "ends")
    grown = marts.split_growth(ends).select("reference_month", F.col("closing").alias("money"))
    new = marts.series_events(ends).where("event in ('launched', 'resumed')").select("reference_month", F.col("net_assets").alias("money"))
    sums = lambda df: {r[0]: r[1] for r in df.groupBy("reference_month").agg(F.sum("money")).collect()}
    whole = sums(ends.where("classe_cotas is distinct from 'S'").select("reference_month", F.col("net_assets").alias("money")))
    whole.pop(min(whole))
    assert sums(grown.unionByName(new)) == whole


def test_flags_are_those_valid_at_the_month_end(spark):
    ends = _ends(spark, [("1", None, 1, 50, 1, "A", None), ("2", None, 1, 10, 1, "A", None), ("1", "S", 1, 20, 2, "A", None),
                         ("1", "T", 1, 20, 3, "A", None), ("3", "S", 1, 99, 9, "A", "S")])
    subclasses = spark.createDataFrame(
        [("S", D(2023, 12, 1), D(2024, 1, 28), "N", "N"), ("S", D(2024, 1, 28), None, "S", "N"), ("T", D(2024, 2, 1), None, "S", "S")],
        "id_subclasse string, valid_from date, valid_to date, previdencia string, exclusivo string")
    got = {(r.previdencia, r.exclusivo): (r.series, r.net_assets, r.net_flow, r.share)
           for r in marts.by_subclass_flags(ends, subclasses).collect()}
    assert got == {(None, None): (3, 80, 5, 0.8), ("S", "N"): (1, 20, 2, 0.2)}


def test_dimension_closes_at_gaps_changes_and_conflicts(spark):
    days = [D(2024, m, 1) for m in range(1, 6)]
    rows = [("a", days[0], " x "), ("a", days[1], "X"), ("a", days[2], "y"), ("a", days[2], "z"), ("a", days[3], "x"),
            ("b", days[4], None), ("b", days[4], None)]
    snapshots = spark.createDataFrame(rows, "id_subclasse string, snapshot_date date, situacao string")
    lake = new_lake(spark, "registry")
    got = sorted(tuple(r) for r in registry.dimension(snapshots, "registry_subclasses", ["situacao"], lake).collect())
    assert got == [("a", days[0], days[2], False, "X"), ("a", days[3], days[4], False, "X"), ("b", days[4], None, True, None)]
    assert [tuple(r) for r in tables.read_table(spark, lake, registry.DROPPED_IDS).collect()] == [("a", days[2], "registry_subclasses")]
