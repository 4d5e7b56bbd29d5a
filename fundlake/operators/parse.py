"""Line-level parsing: split, align both layouts, check text formats and convert exactly.

Every expression is generated from a :class:`FileContract`, so a new layout is a new
entry in the contract, not new code. All of it is JVM-side: ``split``, ``rlike``,
and ``try_cast`` inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.contracts import FUND_DAILY, FUND_DAILY_TYPES, FileContract

NON_ASCII = r"[^\x00-\x7F]"


def split_lines(lines: DataFrame, contents: DataFrame, contract: FileContract = FUND_DAILY) -> DataFrame:
    """Lines of contents with a header, split at every separator.

    ``contents`` is one row per file version (small); Spark broadcasts it when its
    measured size allows and shuffles otherwise, so the line table is never skewed
    by one large file.
    """
    return with_fields(lines.join(contents.select("sha256", "layout_version", "header_fields"), "sha256"), contract)


def with_fields(lines: DataFrame, contract: FileContract = FUND_DAILY) -> DataFrame:
    """Adds the text between the separators of each line, and how many such fields it has."""
    return lines.withColumn("fields", F.split(F.col("line"), contract.separator, -1)).withColumn("n_fields", F.size("fields"))


def _position(contract: FileContract, version: int, canonical: str) -> int | None:
    names = [contract.canonical(n) for n in contract.layouts[version]]
    return names.index(canonical) if canonical in names else None


def field_text(contract: FileContract, canonical: str) -> Column:
    """Text of one canonical column, picked by the line's layout; null if empty or if the layout lacks it."""
    expr = None
    for version in sorted(contract.layouts):
        pos = _position(contract, version, canonical)
        value = F.nullif(F.get(F.col("fields"), pos), F.lit("")) if pos is not None else F.lit(None).cast("string")
        cond = F.col("layout_version") == version
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def with_text(split: DataFrame, contract: FileContract = FUND_DAILY) -> DataFrame:
    """Split lines plus one text column per canonical column and ``shape_ok``.

    ``shape_ok`` holds when the layout is known and the line has exactly the header's
    field count; text columns of other lines are meaningless and are masked by it.
    """
    cols = [field_text(contract, c).alias(c.lower()) for c in contract.canonical_columns]
    shape_ok = F.col("layout_version").isNotNull() & (F.col("n_fields") == F.col("header_fields"))
    return split.select("*", *cols, shape_ok.alias("shape_ok"))


def align(split: DataFrame, contract: FileContract = FUND_DAILY) -> DataFrame:
    """Lines of a known layout with exactly the header's field count, as canonical text columns."""
    cols = [c.lower() for c in contract.canonical_columns]
    return with_text(split, contract).where("shape_ok").select("sha256", "line_no", *cols, "layout_version")


def format_ok(contract: FileContract, canonical: str) -> Column:
    """True when the column's text is empty or matches its whole-value format."""
    text = F.col(canonical.lower())
    pattern = contract.formats.get(canonical)
    return F.lit(True) if pattern is None else (text.isNull() | text.rlike(pattern))


def typed_value(contract: FileContract, canonical: str, types: dict[str, T.DataType]) -> Column:
    """Exact conversion of a canonical text column; null unless the text has the right format."""
    text = F.col(canonical.lower())
    target = types[canonical]
    pattern = contract.formats.get(canonical)
    if isinstance(target, T.StringType):
        return text
    value = text.try_cast(target)
    return F.when(text.rlike(pattern), value) if pattern else value


# Days that exist in every year, so all but February 29.
COMMON_DAY = (r"[0-9]{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
              r"|(?:0[13578]|1[02])-31)")


def sound_pattern(contract: FileContract, version: int, types: dict[str, T.DataType]) -> str:
    """What only lines without a fault match: their values are ASCII, filled in, well formed and sure to convert.

    One look at such a line spares one at each value. Lines with a rare value, as February 29
    or a very long number, may be sound without a match.
    """
    sep = re.escape(contract.separator)
    fields = []
    for name in contract.layouts[version]:
        c = contract.canonical(name)
        target, pattern = types[c], contract.formats.get(c, "").removeprefix(r"\A").removesuffix(r"\z")
        if isinstance(target, T.StringType):
            fields.append(pattern or rf"[\x00-\x7F&&[^{sep}]]" + ("*+" if c in contract.optional else "++"))
        elif isinstance(target, T.DateType):
            fields.append(COMMON_DAY)
        else:
            longest = target.precision - target.scale if isinstance(target, T.DecimalType) else 18
            fields.append(rf"(?=[^{sep}]{{1,{longest}}}(?:{sep}|\z)){pattern}")
    return r"\A" + sep.join(fields) + r"\z"


def is_sound(contract: FileContract, types: dict[str, T.DataType]) -> Column:
    """True for lines that match the :func:`sound_pattern` of their layout, so break no rule.

    It reads only ``line`` and ``layout_version``, so Spark can apply it before a line is taken apart.
    """
    expr = F.lit(False)
    for version in sorted(contract.layouts):
        found = F.col("line").rlike(sound_pattern(contract, version, types))
        expr = F.when(F.col("layout_version") == version, found).otherwise(expr)
    return F.coalesce(expr, F.lit(False))


def converted(aligned: DataFrame, contract: FileContract = FUND_DAILY,
              types: dict[str, T.DataType] = FUND_DAILY_TYPES) -> DataFrame:
    """Aligned lines of valid contents, whose formats were checked before, in their exact types."""
    cols = [F.col(c.lower()).try_cast(types[c]).alias(c.lower()) for c in contract.canonical_columns]
    return aligned.select("sha256", *cols)


def cast_failed(contract: FileContract, types: dict[str, T.DataType]) -> Column:
    """True when any non-empty field did not convert."""
    failed = [
        F.col(c.lower()).isNotNull() & typed_value(contract, c, types).isNull()
        for c in contract.canonical_columns
        if not isinstance(types[c], T.StringType)
    ]
    out = failed[0]
    for f in failed[1:]:
        out = out | f
    return out


def typed(aligned: DataFrame, contract: FileContract = FUND_DAILY,
          types: dict[str, T.DataType] = FUND_DAILY_TYPES) -> DataFrame:
    """Aligned lines converted to dates, exact decimals and 64-bit integers, with ``cast_failed``."""
    cols = [typed_value(contract, c, types).alias(c.lower()) for c in contract.canonical_columns]
    return aligned.select("sha256", "line_no", *cols, "layout_version",
                          cast_failed(contract, types).alias("cast_failed"))


def required_empty(contract: FileContract, canonical: str) -> Column:
    """True when a column that may not be empty is empty."""
    return F.col(canonical.lower()).isNull()


def required_columns(contract: FileContract) -> list[str]:
    return [c for c in contract.canonical_columns if c not in contract.optional]


def line_flags(aligned: DataFrame, contract: FileContract = FUND_DAILY,
               types: dict[str, T.DataType] = FUND_DAILY_TYPES) -> DataFrame:
    """Aligned lines with one boolean per rule: empty required value, bad format, failed cast."""
    any_empty = None
    for c in required_columns(contract):
        e = required_empty(contract, c)
        any_empty = e if any_empty is None else any_empty | e
    any_format = None
    for c in contract.formats:
        bad = ~format_ok(contract, c)
        any_format = bad if any_format is None else any_format | bad
    date_col = contract.date_column.lower()
    return aligned.select(
        "*",
        any_empty.alias("empty_required"),
        any_format.alias("bad_format"),
        cast_failed(contract, types).alias("cast_failed"),
        F.trunc(typed_value(contract, contract.date_column, types), "month").alias("line_month"),
        typed_value(contract, contract.date_column, types).alias(f"{date_col}_date"),
    )
