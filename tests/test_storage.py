"""How files are hashed, landed and compacted. All lines and reports are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fundlake.contracts import (
    DROPPED_RATES_TABLE,
    FUND_DAILY,
    FUND_DAILY_TYPES,
    RATES_TABLE,
    TableSpec,
)
from fundlake.operators import checks, tables
from fundlake.operators.compaction import compact, partition_files
from fundlake.operators.fingerprint import member_fingerprints
from fundlake.operators.parse import is_sound, split_lines
from fundlake.plans import rates
from fundlake.session import new_lake
from fundlake.sources.downloads import contents
from tests.reports import line, published


def test_fingerprints_hash_header_and_lines_in_order(spark):
    texts = {"a": [f"line {i} é" for i in range(25)], "b": [], "c": ["only"], "d": ["", "x", ""]}
    heads = spark.createDataFrame([(k, f"head {k}") for k in texts], "sha256 string, header string")
    rows = [(k, n, t) for k, text in texts.items() for n, t in enumerate(text, 2)] + [("headless", 2, "x")]
    lines = spark.createDataFrame(rows[::-1], "sha256 string, line_no long, line string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        found = {r.sha256: (r.member_sha256, r.lines) for r in member_fingerprints(heads, lines).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {k: (sha256("".join(f"{t}\r\n" for t in [f"head {k}", *text]).encode()).hexdigest(), len(text))
                     for k, text in texts.items()}


def test_only_partitions_with_small_or_large_files_are_rewritten(spark):
    lake = new_lake(spark, "compaction")
    rows = spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                      F.when(F.col("id") < 30_000, "2024-01-01").when(F.col("id") < 30_100, "2024-02-01")
                                      .otherwise("2024-03-01").cast("date").alias("month"))
    spec = TableSpec("t/files", rows.schema, ("month",))
    path = tables.table_path(lake, spec)
    rows.where("month < '2024-03-01'").repartition(1).write.partitionBy("month").parquet(path)
    rows.where("month = '2024-02-01'").repartition(3).write.mode("append").partitionBy("month").parquet(path)
    rows.where("month = '2024-03-01'").repartition(1).write.mode("append").partitionBy("month").parquet(path)
    sizes = lambda: {str(r["month"]): r["n"] for r in partition_files(spark, lake, spec).groupBy("month").agg(
        F.count("*").alias("n")).collect()}
    content = lambda: tables.read_table(spark, lake, spec).agg(F.count("*"), F.sum(F.xxhash64("*") % 1000)).first()
    before, held = sizes(), content()
    assert before == {"2024-01-01": 1, "2024-02-01": 4, "2024-03-01": 1}
    plan = compact(spark, lake, spec, target_bytes=600_000)
    assert sorted(str(r["month"]) for r in plan.collect()) == ["2024-01-01", "2024-02-01"]
    after = sizes()
    assert after["2024-01-01"] >= 3 and after["2024-02-01"] == after["2024-03-01"] == 1
    assert content() == held
    assert compact(spark, lake, spec, target_bytes=600_000).count() == 0 and sizes() == after


def test_dropped_rates_are_stored_with_their_reason(spark):
    raw = spark.createDataFrame([(12, "02/01/2024", "0.04"), (12, "02/01/2024", "0.04"), (12, "03/01/2024", "0.04"),
                                 (12, "03/01/2024", "0.05"), (12, "2024-01-04", "1"), (12, "05/01/2024", "n/a")],
                                "series_code int, data string, valor string")
    lake = new_lake(spark, "rates")
    for _ in range(2):
        assert rates.load_rates(raw, lake).count() == 1
    dropped = tables.read_table(spark, lake, DROPPED_RATES_TABLE)
    assert sorted((r["data"], r.reason) for r in dropped.collect()) == [
        ("03/01/2024", "conflicting repeat"), ("03/01/2024", "conflicting repeat"),
        ("05/01/2024", "unparsable"), ("2024-01-04", "unparsable")]
    assert tables.read_table(spark, lake, RATES_TABLE).first()["value"] is not None


def test_lines_are_judged_without_sorting_them(spark, capsys):
    """Only the groups of equal faults may be sorted; the first fault of a content is still found."""
    good = line("2024-01-02")
    faulty = [good, line("2024-01-03", quota="x"), line("", quota="y"), line("2024-01-04", assets="")]
    files, lines = published(spark, ("202401", "whole", 1, [good] * 3), ("202402", "broken", 2, faulty))
    stats = checks.content_stats(checks.checked_lines(files, lines))
    stats.explain()
    aggregates = [text for text in capsys.readouterr().out.splitlines() if "Aggregate(" in text and "fault#" in text]
    assert "HashAggregate" in aggregates[-1]
    found = {r.sha256: r for r in stats.collect()}
    assert (found["whole"].lines, found["whole"].fault) == (3, None)
    fault = found["broken"].fault
    assert (found["broken"].lines, found["broken"].empty_lines, found["broken"].format_lines) == (4, 2, 2)
    assert (fault.line_no, fault.rule, fault.canonical, fault.text) == (4, "empty_value", "dt_comptc", None)


def test_lines_are_read_once_to_judge_them(spark, tmp_path, capsys):
    texts = [line("2024-01-02")] * 3 + [line("2024-01-03", quota="x")] * 2 + [line("2024-01-04") + ";"]
    files, lines = published(spark, ("202401", "broken", 1, texts))
    lines.write.parquet(f"{tmp_path}/lines")
    stats = checks.content_stats(split_lines(spark.read.parquet(f"{tmp_path}/lines"), contents(files)))
    stats.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    found = stats.first()
    assert (found.lines, found.format_lines, found.ragged_lines, found.fault.line_no) == (6, 2, 1, 5)


def test_only_lines_without_a_fault_match_the_sound_pattern(spark):
    """Rare but right values may miss the pattern; they are then looked at one by one and pass."""
    right = [line("2024-01-31"), line("2024-02-29"), line("2024-04-30"), line("2024-01-02", quota="1." + "0" * 12)]
    wrong = [line("2024-02-30"), line("2023-02-29"), line("2024-04-31"), line("2024-13-01"), line("2024-01-02", quota="1." + "0" * 13),
             line("2024-01-02", assets="9" * 37), line("2024-01-02", quota=""), line("2024-01-02") + ";", line("2024-01-02\n")]
    files, lines = published(spark, *[("202401", f"{i}", i + 1, [text]) for i, text in enumerate(right + wrong)])
    split = split_lines(lines, contents(files))
    sound = {r.sha256 for r in split.where(is_sound(FUND_DAILY, FUND_DAILY_TYPES)).collect()}
    assert sound == {"0", "2", "3"}
    faults = {r.sha256: r.ragged_lines + r.empty_lines + r.format_lines + r.cast_lines for r in checks.content_stats(split).collect()}
    assert [faults[str(i)] > 0 for i in range(len(right + wrong))] == [False] * len(right) + [True] * len(wrong)
