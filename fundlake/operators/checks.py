"""Validation of file contents and downloads.

One aggregate over the line table computes every rule for every content; the result
is one row per file version, so all later decisions (which download is valid, which
is current) run on metadata-sized frames. Each check also has a violations view that
returns one row per offending content, column or line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.contracts import FUND_DAILY, FUND_DAILY_TYPES, FileContract
from fundlake.functions.months import month_start
from fundlake.functions.text import digits_only
from fundlake.operators.parse import (
    NON_ASCII,
    align,
    field_text,
    format_ok,
    is_sound,
    line_flags,
    required_columns,
    split_lines,
    typed_value,
    with_fields,
    with_text,
)
from fundlake.sources.downloads import contents, downloads, member_error


def checked_lines(report_files: DataFrame, report_lines: DataFrame,
                  contract: FileContract = FUND_DAILY) -> DataFrame:
    """Every line of a content with a header, with its text columns and rule flags."""
    split = split_lines(report_lines, contents(report_files, contract), contract)
    return line_flags(with_text(split, contract), contract, FUND_DAILY_TYPES)


def content_stats(split: DataFrame, contract: FileContract = FUND_DAILY) -> DataFrame:
    """Per content: line count and the number of lines breaking each rule; reads the columns of ``split_lines``.

    Nearly all lines are sound. Those of a content and month are one group, and every other line
    is a group of its own. So Spark reads the lines once, counts them as they pass and shuffles
    few groups, in which the long search for faults then runs. Groups are added up by content and
    fault first, where all lines without a fault are one group; only the few that this leaves are sorted.
    """
    split = split.select("sha256", "line_no", "line", "layout_version", "header_fields", "fields")
    split = split.withColumn("sound", is_sound(contract, FUND_DAILY_TYPES))
    month = F.trunc(field_text(contract, contract.date_column).try_cast("date"), "month")
    other = F.struct("line_no", "line", "layout_version", "header_fields")
    groups = split.groupBy("sha256", F.when(F.col("sound"), month).alias("sound_month"),
                           F.when(~F.col("sound"), other).alias("other")).agg(F.count(F.lit(1)).alias("n"))
    others = with_fields(groups.select("sha256", "sound_month", "n", F.col("other").isNotNull().alias("looked_at"), "other.*"), contract)
    checked = line_flags(with_text(others, contract), contract, FUND_DAILY_TYPES)
    ok = F.col("shape_ok")
    faulty = ok & (F.col("empty_required") | F.col("bad_format") | F.col("cast_failed"))
    checked = checked.withColumn("fault", F.when(faulty, first_fault(contract)))
    checked = checked.withColumn("line_month", F.when(ok, F.col("line_month")).otherwise(F.col("sound_month")))
    rules = {
        "non_ascii_": F.col("line").rlike(NON_ASCII),
        "ragged_": F.col("looked_at") & ~ok,
        "empty_": ok & F.col("empty_required"),
        "format_": ok & F.col("bad_format"),
        "cast_": ok & F.col("cast_failed"),
    }
    groups = checked.groupBy("sha256", "fault").agg(
        F.sum("n").alias("lines"),
        *[F.sum(F.when(broken, F.col("n"))).alias(f"{rule}lines") for rule, broken in rules.items()],
        F.min("line_month").alias("min_month"), F.max("line_month").alias("max_month"))
    return groups.groupBy("sha256").agg(
        *[F.coalesce(F.sum(f"{c}lines"), F.lit(0)).alias(f"{c}lines") for c in ("", *rules)],
        F.min("min_month").alias("min_month"), F.max("max_month").alias("max_month"), F.min("fault").alias("fault"))


def first_fault(contract: FileContract = FUND_DAILY) -> F.Column:
    """The line's first empty or badly written value in header order, null if it has none.

    Faults compare by column, an empty value before a bad one, and then by line.
    """
    found = []
    for i, c in enumerate(contract.canonical_columns):
        text = F.col(c.lower())
        bad = text.isNotNull() & (~format_ok(contract, c) | typed_value(contract, c, FUND_DAILY_TYPES).isNull())
        empty = F.lit(False) if c in contract.optional else text.isNull()
        for order, rule, wrong in ((2 * i, "empty_value", empty), (2 * i + 1, "bad_value", bad)):
            found.append(F.when(wrong, F.struct(F.lit(order).alias("order"), "line_no", F.lit(rule).alias("rule"),
                                                F.lit(c.lower()).alias("canonical"), text.alias("text"))))
    return F.coalesce(*found)


def content_faults(report_files: DataFrame, report_lines: DataFrame,
                   contract: FileContract = FUND_DAILY) -> DataFrame:
    """What decides whether a content is valid: :func:`content_stats` of every content with a header."""
    stats = content_stats(split_lines(report_lines, contents(report_files, contract), contract), contract)
    found = contents(report_files, contract).select("sha256").join(stats, "sha256", "left")
    return found.withColumn("lines", F.coalesce("lines", F.lit(0)))


def content_checks(report_files: DataFrame, report_lines: DataFrame,
                   contract: FileContract = FUND_DAILY) -> DataFrame:
    """All that lines alone decide about a content: one row per content with a header.

    It holds the figures of :func:`content_faults` and the rows in repeated keys.
    """
    aligned = align(split_lines(report_lines, contents(report_files, contract), contract), contract)
    found = content_faults(report_files, report_lines, contract).join(raw_duplicate_rows(aligned), "sha256", "left")
    return found.withColumn("duplicate_key_rows", F.coalesce("duplicate_key_rows", F.lit(0)))


def judged_downloads(report_files: DataFrame, checked_contents: DataFrame,
                     contract: FileContract = FUND_DAILY) -> DataFrame:
    """One row per download with ``valid`` and, when invalid, the first rule it breaks.

    ``checked_contents`` has the columns of :func:`content_faults`, so no line is read here.
    Rules run in the order a loader meets them: complete read, zip members, header,
    encoding, non-empty, field count, empty values, formats and exact conversion,
    and finally the month (or year) of every date.
    """
    d = downloads(report_files, contract)
    c = contents(report_files, contract).select("sha256", "layout_version", "header_fields")
    j = d.join(c, "sha256", "left").join(checked_contents, "sha256", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0))
    month = F.col("reference_month")
    outside = [F.trunc(c, contract.period) != month for c in ("min_month", "max_month")]
    members = member_error(F.col("members"), month, contract)
    failure = (
        F.when(F.col("short_read"), F.lit("short read: bytes received differ from the announced size"))
        .when(members.isNotNull(), members)
        .when(F.col("layout_version").isNull(), F.lit("unknown header"))
        .when(F.col("non_ascii_lines") > 0, F.lit("not plain ASCII/UTF-8 text"))
        .when(lines == 0, F.lit("no rows"))
        .when(F.col("ragged_lines") > 0, F.lit("line with a field count other than the header's"))
        .when(F.col("empty_lines") > 0, F.lit("empty values in a required column"))
        .when(F.col("format_lines") > 0, F.lit("value with a bad format"))
        .when(F.col("cast_lines") > 0, F.lit("value that does not convert exactly"))
        .when(outside[0] | outside[1], F.lit(f"date outside the {contract.period}"))
    )
    return j.withColumn("failure", failure).withColumn("valid", F.col("failure").isNull())


# ---- violation views -------------------------------------------------------------


def layout_detect(report_files: DataFrame, contract: FileContract = FUND_DAILY) -> DataFrame:
    """Layout version of every content with a header; null for an unknown header."""
    return contents(report_files, contract).select("sha256", "layout_version")


def csv_text_scan(report_files: DataFrame, report_lines: DataFrame,
                  contract: FileContract = FUND_DAILY) -> DataFrame:
    """Every line of a content with a header, split into text fields, empty as null."""
    split = split_lines(report_lines, contents(report_files, contract), contract)
    fields = F.transform("fields", lambda x: F.nullif(x, F.lit(""))).alias("fields")
    return split.select("sha256", "line_no", fields, "n_fields", F.col("header_fields").cast("int"))


def encoding_check(report_lines: DataFrame) -> DataFrame:
    """Contents with lines holding a character above U+007F: count and first line."""
    bad = report_lines.where(F.col("line").rlike(NON_ASCII))
    return bad.groupBy("sha256").agg(
        F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_line_no")
    )


def nonempty_check(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Downloaded contents with a header but no data line."""
    with_lines = report_lines.select("sha256").distinct()
    d = downloads(report_files).where(F.col("header").isNotNull())
    versions = d.select("url", "sha256", "reference_month").distinct()
    return versions.join(with_lines, "sha256", "left_anti").select("url", "sha256", "reference_month")


def _unpivot_counts(wide: DataFrame, names: list[str], value: str) -> DataFrame:
    long = wide.unpivot(["sha256", "layout_version"], names, "canonical", value)
    return long.where(F.col(value) > 0)


def header_name(contract: FileContract) -> F.Column:
    """Header name of a canonical column in the content's own layout."""
    expr = None
    for version in sorted(contract.layouts):
        mapping = {contract.canonical(n).lower(): n for n in contract.layouts[version]}
        m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        cond = F.col("layout_version") == version
        value = F.element_at(m, F.col("canonical"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def required_check(report_files: DataFrame, report_lines: DataFrame,
                   contract: FileContract = FUND_DAILY) -> DataFrame:
    """Per content and required column, lines whose field there is empty."""
    aligned = align(split_lines(report_lines, contents(report_files, contract), contract), contract)
    cols = [c.lower() for c in required_columns(contract)]
    wide = aligned.groupBy("sha256", "layout_version").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    long = _unpivot_counts(wide, cols, "empty_values")
    return long.select("sha256", header_name(contract).alias("column"), "empty_values")


def format_check(report_files: DataFrame, report_lines: DataFrame,
                 contract: FileContract = FUND_DAILY) -> DataFrame:
    """Per content and column, non-empty values that break the column's text format."""
    aligned = align(split_lines(report_lines, contents(report_files, contract), contract), contract)
    cols = list(contract.formats)
    wide = aligned.groupBy("sha256", "layout_version").agg(
        *[F.count_if(~format_ok(contract, c)).alias(c.lower()) for c in cols]
    )
    long = _unpivot_counts(wide, [c.lower() for c in cols], "bad_values")
    return long.select("sha256", header_name(contract).alias("column"), "bad_values")


def typed_lines(report_files: DataFrame, report_lines: DataFrame,
                contract: FileContract = FUND_DAILY) -> DataFrame:
    """Aligned lines converted exactly, with ``cast_failed``."""
    from fundlake.operators.parse import typed

    aligned = align(split_lines(report_lines, contents(report_files, contract), contract), contract)
    return typed(aligned, contract, FUND_DAILY_TYPES)


def period_check(report_files: DataFrame, report_lines: DataFrame,
                 contract: FileContract = FUND_DAILY) -> DataFrame:
    """Lines dated in another month than the file (url) that carries them."""
    date_col = contract.date_column.lower()
    t = typed_lines(report_files, report_lines, contract).where(F.col(date_col).isNotNull())
    versions = downloads(report_files).select("url", "sha256", "reference_month").distinct()
    return (
        t.join(versions, "sha256")
        .where(month_start(F.col(date_col)) != F.col("reference_month"))
        .select("url", "sha256", "line_no", date_col, "reference_month")
    )


def id_length_check(bronze: DataFrame, key_column: str = "cnpj_fundo_classe", digits: int = 14) -> DataFrame:
    """Normalized ids that are not exactly ``digits`` long, per content."""
    norm = digits_only(key_column)
    return (
        bronze.where(F.length(norm) != digits)
        .groupBy("source_sha256", norm.alias("fund_class_cnpj"), "reference_month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def violation_samples(report_files: DataFrame, report_lines: DataFrame,
                      contract: FileContract = FUND_DAILY, samples: int = 3) -> DataFrame:
    """Each rule violation of a content: its count and the first offending texts by line."""
    aligned = align(split_lines(report_lines, contents(report_files, contract), contract), contract)
    items = []
    for c in contract.formats:
        bad = ~format_ok(contract, c)
        items.append(F.when(bad, F.struct(F.lit("format").alias("rule"), F.lit(c.lower()).alias("canonical"),
                                          F.col(c.lower()).alias("text"))))
    fmt = (
        aligned.select("sha256", "line_no", "layout_version", F.explode(F.array(*items)).alias("v"))
        .where(F.col("v").isNotNull())
        .select("sha256", "line_no", "layout_version", "v.rule", "v.canonical", "v.text")
    )
    fmt = fmt.withColumn("column", header_name(contract)).drop("canonical", "layout_version")
    date_col = contract.date_column.lower()
    per = period_check(report_files, report_lines, contract)
    texts = aligned.select("sha256", "line_no", F.col(date_col).alias("text"))
    period = (
        per.select("sha256", "line_no").distinct().join(texts, ["sha256", "line_no"])
        .select("sha256", "line_no", F.lit("period").alias("rule"), "text",
                F.lit(contract.date_column).alias("column"))
    )
    allv = fmt.unionByName(period)
    w = Window.partitionBy("sha256", "rule", "column").orderBy("line_no")
    ranked = allv.withColumn("n", F.row_number().over(w))
    counts = allv.groupBy("sha256", "rule", "column").agg(F.count(F.lit(1)).alias("violations"))
    firsts = (
        ranked.where(F.col("n") <= samples)
        .groupBy("sha256", "rule", "column")
        .agg(F.array_sort(F.collect_list(F.struct("n", "text"))).alias("s"))
        .select("sha256", "rule", "column", F.transform("s", lambda x: x["text"]).alias("samples"))
    )
    return counts.join(firsts, ["sha256", "rule", "column"])


def duplicate_key_count(report_files: DataFrame, report_lines: DataFrame,
                        contract: FileContract = FUND_DAILY) -> DataFrame:
    """Per content of a known layout: lines whose raw key repeats (a pair counts 2)."""
    aligned = align(split_lines(report_lines, contents(report_files, contract), contract), contract)
    per_content = raw_duplicate_rows(aligned)
    known = contents(report_files, contract).where(F.col("layout_version").isNotNull()).select("sha256")
    return known.join(per_content, "sha256", "left").select(
        "sha256", F.coalesce(F.col("duplicate_key_rows"), F.lit(0)).cast("bigint").alias("duplicate_key_rows")
    )


RAW_KEY = ("cnpj_fundo_classe", "id_subclasse", "dt_comptc")


def raw_duplicate_rows(aligned: DataFrame, key: tuple[str, ...] = RAW_KEY) -> DataFrame:
    """Per content, rows in keys that occur more than once; partial aggregation first."""
    per_key = aligned.groupBy("sha256", *key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("sha256").agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("bigint").alias("duplicate_key_rows")
    )
