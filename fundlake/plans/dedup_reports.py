"""Reports on the conformed panel and its deduplication.

Each function reads the lazy frames of :class:`fundlake.plans.panel.FundData`: the
conformed bronze rows, the labelled rows (one window pass over the report key) and
the kept rows. Month-level counts are plain aggregations, so Spark combines them
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.contracts import DISCARD_EXACT, DISCARD_SCHEMA, DISCARD_SUPERSEDED, FUND_DAILY, SILVER_SCHEMA
from fundlake.operators import conform as cf
from fundlake.operators import dedup
from fundlake.plans.panel import FundData

KEY = ["fund_class_cnpj", "subclass_id", "report_date"]


def conform_rename(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze row under the panel's English names, CNPJ digits only, with net flow."""
    return FundData(spark, root).conformed.select(*SILVER_SCHEMA.fieldNames())


def id_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each raw CNPJ spelling in bronze with its digits-only form and length."""
    return cf.id_table(FundData(spark, root).bronze)


def id_length_check(spark: SparkSession, root: str) -> DataFrame:
    """Normalized CNPJs that are not 14 digits, per content."""
    return cf.id_length_check(FundData(spark, root).bronze)


def net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sums of subscriptions, redemptions and net flow, duplicates included."""
    c = FundData(spark, root).conformed
    return c.groupBy("reference_month").agg(
        F.sum("subscriptions").cast("decimal(38,2)").alias("subscriptions"),
        F.sum("redemptions").cast("decimal(38,2)").alias("redemptions"),
        F.sum("net_flow").cast("decimal(38,2)").alias("net_flow"),
    )


def type_priority(spark: SparkSession, root: str) -> DataFrame:
    """Every type label with its priority tier and row count."""
    c = FundData(spark, root).conformed
    return c.groupBy("fund_type").agg(F.count(F.lit(1)).alias("rows")).select(
        "fund_type", dedup.tier().alias("tier"), "rows"
    )


def _first(lab: DataFrame) -> DataFrame:
    return lab.where(F.col("pos") == 1)


def duplicate_flag(spark: SparkSession, root: str) -> DataFrame:
    """Keys that occur more than once, with their row count."""
    lab = FundData(spark, root).silver.labelled
    return _first(lab).where(F.col("key_rows") > 1).select(
        *KEY, "reference_month", F.col("key_rows").cast("bigint").alias("rows")
    )


def dedup_same_figures(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys whose rows all report the same figures: the kept label and repeats."""
    lab = FundData(spark, root).silver.labelled
    return _first(lab).where((F.col("key_rows") > 1) & ~F.col("figures_differ")).select(
        *KEY, F.col("fund_type").alias("kept_fund_type"),
        (F.col("key_rows") - 1).cast("bigint").alias("exact_duplicates"),
    )


def dedup_supersede(spark: SparkSession, root: str) -> DataFrame:
    """Keys with differing figures that one class report resolves, with both discard counts."""
    lab = FundData(spark, root).silver.labelled
    resolved = lab.where(F.col("figures_differ") & (F.col("outcome") != dedup.CONFLICT))
    per = resolved.groupBy(*KEY).agg(
        F.max(F.when(F.col("pos") == 1, F.col("fund_type"))).alias("kept_fund_type"),
        F.count_if(F.col("outcome") == DISCARD_SUPERSEDED).alias("superseded"),
        F.count_if(F.col("outcome") == DISCARD_EXACT).alias("exact_duplicates"),
    )
    return per


def dedup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys no rule resolves: variant count and the sorted label of each variant."""
    return FundData(spark, root).silver.conflicts.select(*KEY, "reference_month", "variants", "fund_types")


def discard_log(spark: SparkSession, root: str) -> DataFrame:
    """Every row dropped by deduplication in files that were written, with its reason."""
    return FundData(spark, root).silver.discarded.select(*DISCARD_SCHEMA.fieldNames())


def discard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per written month: bronze rows, repeated keys and rows dropped by reason."""
    s = FundData(spark, root).silver
    written = s.bronze.select("reference_month", "shard").distinct().join(
        s.failed_units.select("reference_month", "shard"), ["reference_month", "shard"], "left_anti"
    )
    lab = s.labelled.join(written, ["reference_month", "shard"], "left_semi")
    per = lab.groupBy("reference_month").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if((F.col("pos") == 1) & (F.col("key_rows") > 1)).alias("repeated_keys"),
        F.count_if(F.col("outcome") == DISCARD_EXACT).alias("exact_duplicate"),
        F.count_if(F.col("outcome") == DISCARD_SUPERSEDED).alias("superseded"),
    )
    return per.select("reference_month", *[F.col(c).cast("bigint") for c in
                                           ("bronze_rows", "repeated_keys", "exact_duplicate", "superseded")])


def kept_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each non-conflicting key's kept row, over every file, before any file is failed."""
    return FundData(spark, root).silver.kept_all


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The gate of every file in bronze: counts, status and whether it passed."""
    d = FundData(spark, root)
    rep = d.silver.reconcile()
    return rep.join(d.url_of_unit(), ["reference_month", "shard"]).select(
        "url", "reference_month", "source_sha256", F.col("bronze_rows").cast("bigint"), "status",
        "kept_rows", "discarded_rows", "passed",
    )


def monthly_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per month: deduplicated reports and their exact total net flow."""
    k = FundData(spark, root).panel
    return k.groupBy("reference_month").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("net_flow").cast("decimal(38,2)").alias("net_flow")
    )


def negative_value_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per month: kept reports and how many carry negative net assets or quotas."""
    k = FundData(spark, root).panel
    return k.groupBy("reference_month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("net_assets") < 0).alias("negative_net_assets"),
        F.count_if(F.col("quota_value") < 0).alias("negative_quota"),
    )


def report_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Silent weekdays of each series between its first and last report of a month.

    Weekdays between consecutive reports are counted from the pair itself (a
    closed-form count over the gap), so no calendar is exploded per series.
    """
    k = FundData(spark, root).panel.select("fund_class_cnpj", "subclass_id", "reference_month", "report_date")
    w = Window.partitionBy("fund_class_cnpj", "subclass_id", "reference_month").orderBy("report_date")
    prev = F.lag("report_date").over(w)
    g = k.withColumn("prev", prev).where(F.col("prev").isNotNull())
    missing = weekdays_between(F.col("prev"), F.col("report_date"))
    per = g.groupBy("fund_class_cnpj", "subclass_id", "reference_month").agg(F.sum(missing).alias("missing_days"))
    return per.where(F.col("missing_days") > 0).select(
        "fund_class_cnpj", "subclass_id", "reference_month", F.col("missing_days").cast("bigint")
    )


def weekdays_between(a: F.Column, b: F.Column) -> F.Column:
    """Monday-to-Friday dates strictly between dates ``a`` < ``b``."""
    return weekdays_upto(F.date_sub(b, 1)) - weekdays_upto(a)


def weekdays_upto(d: F.Column) -> F.Column:
    """Weekdays from a fixed Monday (1970-01-05) through ``d`` inclusive, as a running count."""
    n = F.datediff(d, F.lit("1970-01-05").cast("date"))
    weeks = F.floor(n / 7)
    rest = n - weeks * 7
    return weeks * 5 + F.least(rest + 1, F.lit(5))


# ---- reference SQL ---------------------------------------------------------------
# Plain DuckDB SQL over the raw tables, stating the panel's rows step by step for
# tests: bronze lines of each url's latest valid download, the conformed rows, the
# kept rows of the duplicate resolution and the monthly figure.

_MONTH_OF_URL = "CAST(strptime(regexp_extract(url, '_([0-9]{6})\\.zip$', 1), '%Y%m') AS DATE)"
_MONEY = "'-?[0-9]+(\\.[0-9]{1,2})?'"
_QUOTA = "'-?[0-9]+(\\.[0-9]{1,12})?'"
# Field of each canonical column in a split line; ``o`` is 1 for the second layout,
# whose third field is the subclass, and 0 for the first.
_FIELD = {
    "tp": "f[1]", "cnpj": "f[2]", "sub": "CASE WHEN o = 1 THEN f[3] END", "dt": "f[3 + o]",
    "total": "f[4 + o]", "quota": "f[5 + o]", "pl": "f[6 + o]", "captc": "f[7 + o]", "resg": "f[8 + o]",
    "cotst": "f[9 + o]",
}
_LINE_OK = f"""(
  regexp_full_match(line, '[\\x00-\\x7F]*')
  AND len(f) = 9 + o
  AND {" AND ".join(f"{_FIELD[c]} <> ''" for c in _FIELD if c != "sub")}
  AND regexp_full_match({_FIELD["dt"]}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND date_trunc('month', try_strptime({_FIELD["dt"]}, '%Y-%m-%d')) = reference_month
  AND {" AND ".join(f"regexp_full_match({_FIELD[c]}, {_MONEY})" for c in ("total", "pl", "captc", "resg"))}
  AND regexp_full_match({_FIELD["quota"]}, {_QUOTA})
  AND regexp_full_match({_FIELD["cotst"]}, '[0-9]+')
)"""

BRONZE_ROWS_SQL = f"""
WITH dl AS (
  SELECT DISTINCT fetch_id, url, fetched_at, bytes_received, size_bytes, members, header, sha256,
         {_MONTH_OF_URL} AS reference_month
  FROM report_files
), versioned AS (
  SELECT *, CASE WHEN header = '{FUND_DAILY.header_text(1)}' THEN 1
                 WHEN header = '{FUND_DAILY.header_text(2)}' THEN 2 END AS layout_version
  FROM dl
), lines AS (
  SELECT DISTINCT sha256, line_no, line FROM report_lines
), content_ok AS (
  SELECT v.sha256, v.layout_version, v.reference_month, bool_and({_LINE_OK}) AS ok
  FROM (SELECT DISTINCT sha256, layout_version, reference_month FROM versioned
        WHERE layout_version IS NOT NULL) v
  JOIN (SELECT sha256, line, string_split(line, ';') AS f FROM lines) l USING (sha256),
  LATERAL (SELECT v.layout_version - 1 AS o)
  GROUP BY ALL
), latest AS (
  SELECT d.url, d.sha256, d.layout_version, d.reference_month
  FROM versioned d
  JOIN content_ok c USING (sha256, layout_version, reference_month)
  WHERE c.ok AND d.bytes_received = d.size_bytes
    AND d.members = ['inf_diario_fi_' || strftime(d.reference_month, '%Y%m') || '.csv']
  QUALIFY row_number() OVER (PARTITION BY d.url ORDER BY d.fetched_at DESC, d.fetch_id DESC) = 1
), fields AS (
  SELECT t.*, l.line_no, string_split(l.line, ';') AS f, t.layout_version - 1 AS o
  FROM latest t JOIN lines l USING (sha256)
)
SELECT {_FIELD["tp"]} AS tp_fundo_classe, {_FIELD["cnpj"]} AS cnpj_fundo_classe,
       nullif({_FIELD["sub"]}, '') AS id_subclasse, CAST({_FIELD["dt"]} AS DATE) AS dt_comptc,
       CAST({_FIELD["total"]} AS DECIMAL(38,2)) AS vl_total, CAST({_FIELD["quota"]} AS DECIMAL(38,12)) AS vl_quota,
       CAST({_FIELD["pl"]} AS DECIMAL(38,2)) AS vl_patrim_liq, CAST({_FIELD["captc"]} AS DECIMAL(38,2)) AS captc_dia,
       CAST({_FIELD["resg"]} AS DECIMAL(38,2)) AS resg_dia, CAST({_FIELD["cotst"]} AS BIGINT) AS nr_cotst,
       CAST(layout_version AS TINYINT) AS layout_version, reference_month, sha256 AS source_sha256
FROM fields
"""

CONFORMED_ROWS_SQL = f"""
SELECT regexp_replace(cnpj_fundo_classe, '[^0-9]', '', 'g') AS fund_class_cnpj, id_subclasse AS subclass_id,
       dt_comptc AS report_date, tp_fundo_classe AS fund_type, vl_total AS total_assets, vl_quota AS quota_value,
       vl_patrim_liq AS net_assets, captc_dia AS subscriptions, resg_dia AS redemptions,
       CAST(captc_dia - resg_dia AS DECIMAL(38,2)) AS net_flow, nr_cotst AS shareholders, reference_month,
       source_sha256
FROM ({BRONZE_ROWS_SQL})
"""

_FIGURES = "total_assets, quota_value, net_assets, subscriptions, redemptions, shareholders"

# Kept rows before any file is failed: conflicting keys (differing figures without
# exactly one class-level variant and no unknown label) give none; otherwise the
# first row by tier, type label and figures.
KEPT_ROWS_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN fund_type IN ('CLASSES - FIF', 'CLASSE FIF/FAPI') THEN 0
                 WHEN fund_type IN ('FI', 'FAPI') THEN 1 ELSE 2 END AS tier
  FROM ({CONFORMED_ROWS_SQL})
), keys AS (
  SELECT fund_class_cnpj, subclass_id, report_date,
         count(DISTINCT ROW({_FIGURES})) > 1 AS differ,
         count(DISTINCT ROW(fund_type, {_FIGURES})) FILTER (WHERE tier = 0) AS class_variants,
         max(tier) AS worst_tier
  FROM c GROUP BY ALL
)
SELECT c.fund_class_cnpj, c.subclass_id, c.report_date, fund_type, total_assets, quota_value, net_assets,
       subscriptions, redemptions, net_flow, shareholders, reference_month, source_sha256
FROM c JOIN keys k ON c.fund_class_cnpj IS NOT DISTINCT FROM k.fund_class_cnpj
  AND c.subclass_id IS NOT DISTINCT FROM k.subclass_id AND c.report_date IS NOT DISTINCT FROM k.report_date
WHERE NOT (k.differ AND (k.class_variants <> 1 OR k.worst_tier = 2))
QUALIFY row_number() OVER (PARTITION BY c.fund_class_cnpj, c.subclass_id, c.report_date
                           ORDER BY tier, fund_type, {_FIGURES}) = 1
"""

# Silver's kept rows in plain SQL: the kept rows of files that did not fail, where a
# file fails when one of its CNPJs is not 14 digits or one of its keys conflicts.
_PASSING_CTE_SQL = f"""
c AS (
  SELECT *, CASE WHEN fund_type IN ('CLASSES - FIF', 'CLASSE FIF/FAPI') THEN 0
                 WHEN fund_type IN ('FI', 'FAPI') THEN 1 ELSE 2 END AS tier
  FROM ({CONFORMED_ROWS_SQL})
), bad_files AS (
  SELECT DISTINCT source_sha256 FROM c WHERE NOT regexp_full_match(fund_class_cnpj, '[0-9]{{14}}')
), ok AS (
  SELECT * FROM c WHERE source_sha256 NOT IN (SELECT source_sha256 FROM bad_files)
), keys AS (
  SELECT fund_class_cnpj, subclass_id, report_date,
         count(DISTINCT ROW({_FIGURES})) > 1 AS differ,
         count(DISTINCT ROW({_FIGURES})) > 1
           AND (count(DISTINCT ROW(fund_type, {_FIGURES})) FILTER (WHERE tier = 0) <> 1 OR max(tier) = 2) AS conflict,
         list(DISTINCT source_sha256) AS files
  FROM ok GROUP BY ALL
), failed AS (
  SELECT DISTINCT unnest(files) AS source_sha256 FROM keys WHERE conflict
), ranked AS (
  SELECT ok.*, k.differ,
         row_number() OVER w AS pos, rank() OVER w AS variant_pos, count(*) OVER (PARTITION BY
           ok.fund_class_cnpj, ok.subclass_id, ok.report_date) AS key_rows
  FROM ok JOIN keys k ON ok.fund_class_cnpj IS NOT DISTINCT FROM k.fund_class_cnpj
    AND ok.subclass_id IS NOT DISTINCT FROM k.subclass_id AND ok.report_date IS NOT DISTINCT FROM k.report_date
  WHERE ok.source_sha256 NOT IN (SELECT source_sha256 FROM failed)
  WINDOW w AS (PARTITION BY ok.fund_class_cnpj, ok.subclass_id, ok.report_date
               ORDER BY tier, fund_type, {_FIGURES})
)
"""

SILVER_KEPT_SQL = f"""
WITH {_PASSING_CTE_SQL}
SELECT fund_class_cnpj, subclass_id, report_date, fund_type, total_assets, quota_value, net_assets,
       subscriptions, redemptions, net_flow, shareholders, reference_month, source_sha256
FROM ranked WHERE pos = 1
"""

# Per written month: bronze rows, repeated keys and dropped rows by reason; a later
# row repeating an earlier variant, or of a key whose figures all agree, is an exact
# duplicate, any other dropped row is superseded.
DISCARD_SUMMARY_SQL = f"""
WITH {_PASSING_CTE_SQL}
SELECT reference_month, count(*) AS bronze_rows,
       count(*) FILTER (WHERE pos = 1 AND key_rows > 1) AS repeated_keys,
       count(*) FILTER (WHERE pos > 1 AND (NOT differ OR pos <> variant_pos)) AS exact_duplicate,
       count(*) FILTER (WHERE pos > 1 AND differ AND pos = variant_pos) AS superseded
FROM ranked GROUP BY reference_month
"""

# Silent weekdays strictly between a series' first and last report of each month.
REPORT_GAPS_SQL = f"""
WITH k AS ({SILVER_KEPT_SQL}),
b AS (
  SELECT fund_class_cnpj, subclass_id, reference_month, min(report_date) AS lo, max(report_date) AS hi
  FROM k GROUP BY ALL
), days AS (
  SELECT b.fund_class_cnpj, b.subclass_id, b.reference_month, CAST(t.d AS DATE) AS day
  FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)
SELECT fund_class_cnpj, subclass_id, reference_month, count(*) AS missing_days
FROM days d
WHERE isodow(day) <= 5
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.fund_class_cnpj = d.fund_class_cnpj
                  AND k.subclass_id IS NOT DISTINCT FROM d.subclass_id AND k.report_date = d.day)
GROUP BY ALL
"""

# Monthly kept reports and their exact net flow.
MONTHLY_NET_FLOW_SQL = f"""
SELECT reference_month, count(*) AS reports, CAST(sum(net_flow) AS DECIMAL(38,2)) AS net_flow
FROM ({SILVER_KEPT_SQL}) GROUP BY reference_month
"""

# Monthly kept reports and how many carry negative net assets or quotas.
NEGATIVE_VALUES_SQL = f"""
SELECT reference_month, count(*) AS reports, count(*) FILTER (WHERE net_assets < 0) AS negative_net_assets,
       count(*) FILTER (WHERE quota_value < 0) AS negative_quota
FROM ({SILVER_KEPT_SQL}) GROUP BY reference_month
"""
