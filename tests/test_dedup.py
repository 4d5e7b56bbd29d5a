import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.contracts import DISCARD_EXACT, DISCARD_SUPERSEDED
from fundlake.operators import dedup, tables
from fundlake.plans import silver
from fundlake.session import new_lake

SCHEMA = T.StructType(
    [
        T.StructField("fund_class_cnpj", T.StringType()),
        T.StructField("subclass_id", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("fund_type", T.StringType()),
        T.StructField("total_assets", T.DecimalType(38, 2)),
        T.StructField("quota_value", T.DecimalType(38, 12)),
        T.StructField("net_assets", T.DecimalType(38, 2)),
        T.StructField("subscriptions", T.DecimalType(38, 2)),
        T.StructField("redemptions", T.DecimalType(38, 2)),
        T.StructField("shareholders", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)
DAY = dt.date(2024, 3, 4)


def row(cnpj, sub, label, assets, tag, day=DAY):
    return (cnpj, sub, day, label, Decimal(assets), Decimal("1.5"), Decimal(assets),
            Decimal("0"), Decimal("0"), 10, tag)


def outcomes(spark, rows):
    lab = dedup.labelled(spark.createDataFrame(rows, SCHEMA))
    return {r["tag"]: r["outcome"] for r in lab.select("tag", "outcome").collect()}


def test_single_row_is_kept(spark):
    assert outcomes(spark, [row("1", None, "FI", "10.00", "a")]) == {"a": "kept"}


def test_same_figures_keep_one_whatever_the_labels(spark):
    got = outcomes(spark, [row("1", None, "FI", "10.00", "a"), row("1", None, "CLASSES - FIF", "10.00", "b"),
                           row("1", None, "FI", "10.00", "c")])
    assert sorted(got.values()) == sorted(["kept", DISCARD_EXACT, DISCARD_EXACT])
    assert got["b"] == "kept"


def test_class_report_supersedes_legacy_reports(spark):
    got = outcomes(spark, [row("1", None, "FI", "10.00", "a"), row("1", None, "CLASSES - FIF", "11.00", "b"),
                           row("1", None, "FAPI", "12.00", "c")])
    assert got == {"b": "kept", "a": DISCARD_SUPERSEDED, "c": DISCARD_SUPERSEDED}


def test_repeated_legacy_variant_is_an_exact_duplicate(spark):
    got = outcomes(spark, [row("1", None, "FI", "10.00", "a"), row("1", None, "FI", "10.00", "a2"),
                           row("1", None, "CLASSES - FIF", "11.00", "b")])
    assert got["b"] == "kept"
    assert sorted([got["a"], got["a2"]]) == sorted([DISCARD_EXACT, DISCARD_SUPERSEDED])


def test_two_class_variants_conflict(spark):
    got = outcomes(spark, [row("1", None, "CLASSES - FIF", "10.00", "a"),
                           row("1", None, "CLASSE FIF/FAPI", "11.00", "b")])
    assert set(got.values()) == {"conflict"}


def test_unknown_label_with_different_figures_conflicts(spark):
    got = outcomes(spark, [row("1", None, "CLASSES - FIF", "10.00", "a"), row("1", None, "XYZ", "11.00", "b")])
    assert set(got.values()) == {"conflict"}


def test_null_subclasses_share_a_key_but_subclasses_split_it(spark):
    got = outcomes(spark, [row("1", None, "FI", "10.00", "a"), row("1", None, "FI", "10.00", "b"),
                           row("1", "S1", "FI", "10.00", "c"), row("2", None, "FI", "10.00", "d")])
    assert got["c"] == "kept" and got["d"] == "kept"
    assert sorted([got["a"], got["b"]]) == ["exact_duplicate", "kept"]


def test_every_key_keeps_exactly_one_row_unless_it_conflicts(spark):
    # Brute force over all small combinations of labels and figures for one key.
    labels = ["CLASSES - FIF", "FI", "FAPI", "OTHER"]
    rows = []
    n = 0
    for i, a in enumerate(labels):
        for j, b in enumerate(labels):
            for fa, fb in (("1.00", "1.00"), ("1.00", "2.00")):
                cnpj = f"{i}{j}{fa}{fb}"
                rows += [row(cnpj, None, a, fa, f"{n}a"), row(cnpj, None, b, fb, f"{n}b")]
                n += 1
    lab = dedup.labelled(spark.createDataFrame(rows, SCHEMA)).collect()
    by_key = {}
    for r in lab:
        by_key.setdefault(r["fund_class_cnpj"], []).append(r)
    for key, rs in by_key.items():
        figures_same = len({r["total_assets"] for r in rs}) == 1
        outs = sorted(r["outcome"] for r in rs)
        classes = {(r["fund_type"], r["total_assets"]) for r in rs if r["fund_type"] in labels[:1]}
        others = [r for r in rs if r["fund_type"] not in ("CLASSES - FIF", "FI", "FAPI")]
        if figures_same:
            assert outs == ["exact_duplicate", "kept"], key
        elif len(classes) == 1 and not others:
            assert outs == ["kept", "superseded_by_class_report"], key
        else:
            assert outs == ["conflict", "conflict"], key


def test_rows_are_sorted_once_for_their_labels(spark, capsys):
    dedup.labelled(spark.createDataFrame([row("1", None, "FI", "5", "a")], SCHEMA)).explain()
    assert capsys.readouterr().out.count(" Sort [") == 1


def test_only_rows_of_repeated_keys_are_sorted_and_stored(spark, monkeypatch):
    cnpj = "{:014d}".format
    reports = [row(cnpj(i), None, "FI", "10.00", "") for i in range(20)]
    reports += [row(cnpj(3), None, "CLASSES - FIF", "11.00", ""), row(cnpj(4), None, "FI", "10.00", ""), row(cnpj(5), None, "FI", "12.00", "")]
    panel = spark.createDataFrame(reports, SCHEMA).drop("tag").withColumns(
        {"net_flow": F.lit(0), "reference_month": F.lit(DAY.replace(day=1)), "source_sha256": F.lit("x"), "shard": F.lit("s001")})
    stored = {}

    def materialize(df, lake, label):
        kept = tables.materialize(df, lake, label)
        stored[label] = kept.count()
        return kept

    def resolved():
        inputs = silver.SilverInputs(panel, new_lake(spark, "silver"))
        inputs.conformed = panel
        columns = sorted(set(inputs.labelled.columns))
        return sorted(map(str, inputs.labelled.select(*columns).collect()))

    monkeypatch.setattr(silver, "tables", SimpleNamespace(materialize=materialize))
    few = resolved()
    assert (len(few), stored["repeated-keys"], stored["labelled"]) == (23, 3, 6)
    monkeypatch.setattr(silver, "SENT_KEYS", 0)
    assert resolved() == few
    assert stored["labelled"] == 23
