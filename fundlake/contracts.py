"""Declared contracts: file layouts, text formats, table schemas and the dedup policy.

Every stage ends by projecting onto one of the schemas below, so column order and
types never depend on what a file happened to contain.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class FileContract:
    """How one kind of delimited monthly file must look.

    ``layouts`` maps a layout version to its exact header columns. ``renames`` maps
    old header names to the canonical (newest layout) names. ``formats`` maps a
    canonical column to the whole-value regex its non-empty text must match, and
    ``optional`` lists the only columns that may be empty. A file covers one ``period``,
    a month or a year, which its name gives as ``period_format``.
    """

    layouts: dict[int, tuple[str, ...]]
    renames: dict[str, str]
    formats: dict[str, str]
    optional: tuple[str, ...]
    separator: str
    member_pattern: str
    date_column: str
    period: str = "month"
    period_format: str = "yyyyMM"

    def canonical(self, name: str) -> str:
        return self.renames.get(name, name)

    @property
    def canonical_columns(self) -> tuple[str, ...]:
        newest = max(self.layouts)
        return self.layouts[newest]

    def header_text(self, version: int) -> str:
        return self.separator.join(self.layouts[version])


# Header columns of the two published layouts of the daily fund report, in file order.
# Layout 1 is used up to the 2023-11 file, layout 2 from the 2023-12 file on.
LAYOUT_V1 = ("TP_FUNDO", "CNPJ_FUNDO", "DT_COMPTC", "VL_TOTAL", "VL_QUOTA", "VL_PATRIM_LIQ",
             "CAPTC_DIA", "RESG_DIA", "NR_COTST")
LAYOUT_V2 = ("TP_FUNDO_CLASSE", "CNPJ_FUNDO_CLASSE", "ID_SUBCLASSE", "DT_COMPTC", "VL_TOTAL",
             "VL_QUOTA", "VL_PATRIM_LIQ", "CAPTC_DIA", "RESG_DIA", "NR_COTST")

# Whole-value text formats, ASCII digits only: ISO date, money with up to two places,
# quota with up to twelve places, unsigned count.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
QUOTA_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,12})?\z"
COUNT_PATTERN = r"\A[0-9]+\z"

FUND_DAILY = FileContract(
    layouts={1: LAYOUT_V1, 2: LAYOUT_V2},
    renames={"TP_FUNDO": "TP_FUNDO_CLASSE", "CNPJ_FUNDO": "CNPJ_FUNDO_CLASSE"},
    formats={
        "DT_COMPTC": DATE_PATTERN,
        "VL_TOTAL": MONEY_PATTERN,
        "VL_QUOTA": QUOTA_PATTERN,
        "VL_PATRIM_LIQ": MONEY_PATTERN,
        "CAPTC_DIA": MONEY_PATTERN,
        "RESG_DIA": MONEY_PATTERN,
        "NR_COTST": COUNT_PATTERN,
    },
    optional=("ID_SUBCLASSE",),
    separator=";",
    member_pattern="inf_diario_fi_{yyyymm}.csv",
    date_column="DT_COMPTC",
)

# The same reports of 2000 to 2020, in one file a year.
FUND_YEARLY = replace(FUND_DAILY, member_pattern="inf_diario_fi_{yyyy}.csv", period="year", period_format="yyyy")

MONEY = T.DecimalType(38, 2)
QUOTA = T.DecimalType(38, 12)

# Target type of each canonical text column after conversion.
FUND_DAILY_TYPES: dict[str, T.DataType] = {
    "TP_FUNDO_CLASSE": T.StringType(),
    "CNPJ_FUNDO_CLASSE": T.StringType(),
    "ID_SUBCLASSE": T.StringType(),
    "DT_COMPTC": T.DateType(),
    "VL_TOTAL": MONEY,
    "VL_QUOTA": QUOTA,
    "VL_PATRIM_LIQ": MONEY,
    "CAPTC_DIA": MONEY,
    "RESG_DIA": MONEY,
    "NR_COTST": T.LongType(),
}


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE_SCHEMA = _schema(
    *[(c.lower(), FUND_DAILY_TYPES[c]) for c in LAYOUT_V2],
    ("layout_version", T.ByteType()),
    ("reference_month", T.DateType()),
    ("source_sha256", T.StringType()),
)

# Bronze column -> silver column.
SILVER_RENAMES = {
    "tp_fundo_classe": "fund_type",
    "cnpj_fundo_classe": "fund_class_cnpj",
    "id_subclasse": "subclass_id",
    "dt_comptc": "report_date",
    "vl_total": "total_assets",
    "vl_quota": "quota_value",
    "vl_patrim_liq": "net_assets",
    "captc_dia": "subscriptions",
    "resg_dia": "redemptions",
    "nr_cotst": "shareholders",
}

SILVER_SCHEMA = _schema(
    ("fund_class_cnpj", T.StringType()),
    ("subclass_id", T.StringType()),
    ("report_date", T.DateType()),
    ("fund_type", T.StringType()),
    ("total_assets", MONEY),
    ("quota_value", QUOTA),
    ("net_assets", MONEY),
    ("subscriptions", MONEY),
    ("redemptions", MONEY),
    ("net_flow", MONEY),
    ("shareholders", T.LongType()),
    ("reference_month", T.DateType()),
    ("source_sha256", T.StringType()),
)

DISCARD_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField("discard_reason", T.StringType(), True)])

MANIFEST_SCHEMA = _schema(
    ("url", T.StringType()),
    ("sha256", T.StringType()),
    ("reference_month", T.DateType()),
    ("etag", T.StringType()),
    ("last_modified", T.TimestampType()),
    ("size_bytes", T.LongType()),
    ("row_count", T.LongType()),
    ("duplicate_key_rows", T.LongType()),
    ("layout_version", T.ByteType()),
    ("landing_uri", T.StringType()),
    ("first_ingested_at", T.TimestampType()),
    ("last_seen_at", T.TimestampType()),
)


@dataclass(frozen=True)
class DedupPolicy:
    """Rules that pick one report per key.

    ``tiers`` lists label sets in priority order; any other label falls in the last
    tier. ``figures`` are the measures whose equality makes rows exact repeats.
    """

    key: tuple[str, ...]
    figures: tuple[str, ...]
    type_column: str
    tiers: tuple[tuple[str, ...], ...]
    unit: str = "source_sha256"

    @property
    def other_tier(self) -> int:
        return len(self.tiers)


# Report type labels: tier 0 are class-level labels, tier 1 the legacy fund-level labels.
CLASS_LABELS = ("CLASSES - FIF", "CLASSE FIF/FAPI")
LEGACY_LABELS = ("FI", "FAPI")

FUND_DEDUP = DedupPolicy(
    key=("fund_class_cnpj", "subclass_id", "report_date"),
    figures=("total_assets", "quota_value", "net_assets", "subscriptions", "redemptions", "shareholders"),
    type_column="fund_type",
    tiers=(CLASS_LABELS, LEGACY_LABELS),
)

DISCARD_EXACT = "exact_duplicate"
DISCARD_SUPERSEDED = "superseded_by_class_report"

# First month the monthly files exist; earlier history ships as yearly files.
FIRST_MONTHLY_FILE = "2021-01-01"

# Where landed raw contents live inside a lake.
LANDING_PREFIX = "landing/cvm/fund_daily"


@dataclass(frozen=True)
class TableSpec:
    """A table inside a lake root: relative path, schema and partition columns."""

    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = field(default_factory=tuple)


BRONZE_STORED = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("shard", T.StringType(), True)])
SILVER_STORED = T.StructType(SILVER_SCHEMA.fields + [T.StructField("shard", T.StringType(), True)])
DISCARD_STORED = T.StructType(DISCARD_SCHEMA.fields + [T.StructField("shard", T.StringType(), True)])

BRONZE_TABLE = TableSpec("bronze/cvm/fund_daily", BRONZE_STORED, ("reference_month", "shard"))
SILVER_TABLE = TableSpec("silver/cvm/fund_daily", SILVER_STORED, ("reference_month", "shard"))
DISCARD_TABLE = TableSpec("silver/cvm/fund_daily_discarded", DISCARD_STORED, ("reference_month", "shard"))
MANIFEST_TABLE = TableSpec("control/cvm/fund_daily_manifest", MANIFEST_SCHEMA, ("reference_month",))
LANDING_TABLE = TableSpec(
    "landing/cvm/fund_daily_contents",
    _schema(
        ("reference_month", T.DateType()),
        ("sha256", T.StringType()),
        ("landing_uri", T.StringType()),
        ("first_fetch_id", T.LongType()),
        ("first_fetched_at", T.TimestampType()),
        ("batch", T.StringType()),
    ),
    ("reference_month",),
)
# Per download: did it land its content, or was that held already?
LANDING_WRITES_TABLE = TableSpec(
    "landing/cvm/fund_daily_writes",
    _schema(("fetch_id", T.LongType()), ("url", T.StringType()), ("wrote", T.BooleanType())),
)
CHANGES_TABLE = TableSpec(
    "control/cvm/fund_daily_changes",
    _schema(("layer", T.StringType()), ("run_id", T.StringType()), ("months", T.ArrayType(T.DateType()))),
    ("layer",),
)

# Downloads the load refused, each with the first rule it broke.
FAILURES_TABLE = TableSpec(
    "control/cvm/fund_daily_failures",
    _schema(
        ("url", T.StringType()),
        ("fetch_id", T.LongType()),
        ("reference_month", T.DateType()),
        ("sha256", T.StringType()),
        ("failure", T.StringType()),
    ),
)

# What the lines of each content alone decide, so that no later load reads them again to judge it.
CHECKED_TABLE = TableSpec(
    "control/cvm/fund_daily_checked_contents",
    _schema(
        ("sha256", T.StringType()),
        *[(f"{c}lines", T.LongType()) for c in ("", "non_ascii_", "ragged_", "empty_", "format_", "cast_")],
        ("min_month", T.DateType()),
        ("max_month", T.DateType()),
        ("fault", _schema(("order", T.IntegerType()), ("line_no", T.LongType()), ("rule", T.StringType()),
                          ("canonical", T.StringType()), ("text", T.StringType()))),
        ("duplicate_key_rows", T.LongType()),
    ),
)

# Per file of silver: what became of its rows, and the keys that no rule resolved.
SILVER_REPORT_TABLE = TableSpec(
    "control/cvm/fund_daily_silver_report",
    _schema(
        ("source_sha256", T.StringType()),
        ("bronze_rows", T.LongType()),
        ("status", T.StringType()),
        ("kept_rows", T.LongType()),
        ("discarded_rows", T.LongType()),
        ("passed", T.BooleanType()),
        ("reference_month", T.DateType()),
        ("shard", T.StringType()),
    ),
    ("reference_month",),
)
CONFLICTS_TABLE = TableSpec(
    "control/cvm/fund_daily_conflicts",
    _schema(
        ("fund_class_cnpj", T.StringType()),
        ("subclass_id", T.StringType()),
        ("report_date", T.DateType()),
        ("variants", T.LongType()),
        ("fund_types", T.ArrayType(T.StringType())),
        ("reference_month", T.DateType()),
    ),
    ("reference_month",),
)

# Landed member text, one row per line (the header is line 1). Only lines of the batch that
# the landing table names for their content count; a stopped run may have left others.
LANDING_LINES_TABLE = TableSpec(
    "landing/cvm/fund_daily_lines",
    _schema(
        ("line_no", T.LongType()),
        ("line", T.StringType()),
        ("sha256", T.StringType()),
        ("batch", T.StringType()),
        ("reference_month", T.DateType()),
    ),
    ("reference_month",),
)

# Central-bank rates, and the raw rows that gave no value.
RATES_TABLE = TableSpec(
    "silver/bcb/rates",
    _schema(("series_code", T.IntegerType()), ("ref_date", T.DateType()), ("value", T.DecimalType(20, 8))),
)
DROPPED_RATES_TABLE = TableSpec(
    "control/bcb/dropped_rates",
    _schema(("series_code", T.IntegerType()), ("data", T.StringType()), ("valor", T.StringType()), ("reason", T.StringType())),
)
