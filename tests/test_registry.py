"""Registry snapshots as tables, and reports joined to the class valid on their date."""

import datetime as dt

from pyspark.sql import functions as F

from fundlake.operators import tables
from fundlake.plans import registry
from fundlake.session import new_lake

D = dt.date


def test_reports_get_the_smallest_class_valid_on_their_date(spark):
    dim = spark.createDataFrame(
        [("A", 7, D(2024, 1, 1), None, "seven"), ("A", 3, D(2024, 2, 1), D(2024, 3, 1), "three"),
         ("A", 9, D(2023, 12, 1), D(2024, 2, 10), "nine"), ("B", 1, D(2024, 1, 1), D(2024, 1, 5), "one"),
         (None, 2, D(2024, 1, 1), None, "two")],
        "cnpj_classe string, id_registro_classe long, valid_from date, valid_to date, classificacao string",
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in registry.PIT_ATTRS[2:]])
    dates = [D(2023, 11, 30), D(2023, 12, 1), D(2024, 1, 1), D(2024, 2, 1), D(2024, 2, 29), D(2024, 3, 1)]
    reports = [("A", None, d) for d in dates] + [("B", "S", D(2024, 1, 5)), ("B", "S", D(2024, 1, 4)), ("C", None, dates[0])]
    kept = spark.createDataFrame(reports, "fund_class_cnpj string, subclass_id string, report_date date")
    joined = registry.point_in_time(kept, dim)
    got = {(r["fund_class_cnpj"], r["report_date"]): r["classificacao"] for r in joined.collect()}
    assert joined.count() == len(reports)
    assert [got["A", d] for d in dates] == [None, "nine", "seven", "three", "three", "seven"]
    assert (got["B", D(2024, 1, 5)], got["B", D(2024, 1, 4)], got["C", dates[0]]) == (None, "one", None)


def test_snapshots_are_stored_without_conflicting_ids(spark):
    lake, day = new_lake(spark, "registry"), D(2024, 1, 1)
    good, other = "1" * 14, "2" * 14
    funds = spark.createDataFrame(
        [(1, good, " Fundo  Um ", day), (1, good, "Fundo Um", day), (2, good, "x", day), (2, other, "x", day),
         (3, "123", "short", day), (2, good, "x", D(2024, 1, 2))],
        "id_registro_fundo long, cnpj_fundo string, denominacao_social string, snapshot_date date")
    for _ in range(2):
        stored = registry.load_registry(funds, "registry_funds", lake)
        got = sorted((r["id_registro_fundo"], r["denominacao_social"], r["snapshot_date"]) for r in stored.collect())
        assert got == [(1, "Fundo Um", day), (2, "x", D(2024, 1, 2))]
        dropped = tables.read_table(spark, lake, registry.DROPPED_IDS).collect()
        assert [tuple(r) for r in dropped] == [("2", day, "registry_funds")]
