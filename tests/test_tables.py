import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.contracts import TableSpec, _schema
from fundlake.operators import merge, tables
from fundlake.session import new_lake
from tests.reports import counted

SPEC = TableSpec("t/rows", _schema(("k", T.StringType()), ("v", T.LongType()), ("note", T.StringType()),
                                   ("month", T.DateType())), ("month",))
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, SPEC.schema)


def months(spark, rows):
    return spark.createDataFrame([(m,) for m in rows], "month date")


def test_missing_table_reads_empty_with_its_schema(spark):
    df = tables.read_table(spark, new_lake(spark, "t"), SPEC)
    assert df.count() == 0 and df.schema == SPEC.schema


def test_overwrite_replaces_only_the_target_partition(spark):
    lake = new_lake(spark, "t")
    tables.overwrite_partitions(frame(spark, [("a", 1, None, JAN), ("b", 2, None, FEB)]), lake, SPEC,
                                months(spark, [JAN, FEB]))
    tables.overwrite_partitions(frame(spark, [("c", 3, None, JAN)]), lake, SPEC, months(spark, [JAN]))
    got = sorted((r["k"], r["month"]) for r in tables.read_table(spark, lake, SPEC).collect())
    assert got == [("b", FEB), ("c", JAN)]


def test_empty_write_clears_the_partition(spark):
    lake = new_lake(spark, "t")
    tables.overwrite_partitions(frame(spark, [("a", 1, None, JAN), ("b", 2, None, FEB)]), lake, SPEC,
                                months(spark, [JAN, FEB]))
    tables.overwrite_partitions(frame(spark, []), lake, SPEC, months(spark, [JAN]))
    got = [r["k"] for r in tables.read_table(spark, lake, SPEC).collect()]
    assert got == ["b"]


def test_rows_of_known_partitions_are_computed_once(spark):
    lake = new_lake(spark, "t")
    tables.overwrite_partitions(frame(spark, [("a", 1, None, JAN), ("b", 2, None, FEB)]), lake, SPEC, months(spark, [JAN, FEB]))
    rows, seen = counted(frame(spark, [("c", 3, None, JAN), ("d", 4, None, JAN)]), "k")
    tables.overwrite_partitions(rows, lake, SPEC, months(spark, [JAN, FEB]), months(spark, [JAN]))
    assert seen.value == 2
    assert sorted(r["k"] for r in tables.read_table(spark, lake, SPEC).collect()) == ["c", "d"]


def test_rows_outside_the_targets_are_rejected(spark):
    lake = new_lake(spark, "t")
    with pytest.raises(ValueError):
        tables.overwrite_partitions(frame(spark, [("a", 1, None, FEB)]), lake, SPEC, months(spark, [JAN]))


def test_upsert_updates_listed_columns_and_inserts_new_keys(spark):
    lake = new_lake(spark, "t")
    merge.upsert(spark, lake, SPEC, frame(spark, [("a", 1, "first", JAN), ("b", 2, "first", FEB)]), ["k"], ["v"])
    out = merge.upsert(spark, lake, SPEC, frame(spark, [("a", None, "second", JAN), ("c", 3, "second", JAN)]),
                       ["k"], ["v"])
    got = {r["k"]: (r["v"], r["note"]) for r in out.collect()}
    # An update may set a value to null; columns not listed keep their old value.
    assert got == {"a": (None, "first"), "b": (2, "first"), "c": (3, "second")}


def test_update_only_never_inserts_and_needs_the_table(spark):
    lake = new_lake(spark, "t")
    with pytest.raises(FileNotFoundError):
        merge.update_existing(spark, lake, SPEC, frame(spark, [("a", 1, None, JAN)]), ["k"], ["v"])
    merge.upsert(spark, lake, SPEC, frame(spark, [("a", 1, "x", JAN)]), ["k"], ["v"])
    out = merge.update_existing(spark, lake, SPEC, frame(spark, [("a", 5, "y", JAN), ("z", 9, "y", JAN)]),
                                ["k"], ["v"])
    assert [(r["k"], r["v"], r["note"]) for r in out.collect()] == [("a", 5, "x")]


def test_duplicate_source_keys_are_refused(spark):
    lake = new_lake(spark, "t")
    with pytest.raises(ValueError):
        merge.upsert(spark, lake, SPEC, frame(spark, [("a", 1, None, JAN), ("a", 2, None, JAN)]), ["k"], ["v"])
