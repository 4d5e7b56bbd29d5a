"""Gold facts and marts over the kept daily panel.

A *series* is one (class CNPJ, subclass) pair. Its *month-end row* is its kept row
with the latest report date of a month, taken with ``max_by`` in a grouped
aggregation (partial aggregation runs map-side). Comparisons with the previous
calendar month, or twelve months back, are equi-joins on a shifted month rather than
``lag``, so a missing month never pairs non-adjacent months. Ratios are computed in
double with ``try_divide``; sums of money stay exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.contracts import FUND_DAILY_TYPES, TableSpec, _schema
from fundlake.operators import tables
from fundlake.operators.merge import upsert
from fundlake.plans.dedup_reports import SILVER_KEPT_SQL
from fundlake.plans.panel import FundData
from fundlake.plans.rates import benchmark_factors, rates
from fundlake.plans.registry import Registry, dim_subclass, point_in_time
from fundlake.session import new_lake

SERIES = ["fund_class_cnpj", "subclass_id"]
KEY = SERIES + ["report_date"]


def ratio(a: F.Column, b: F.Column) -> F.Column:
    """a / b - 1 in double; null when b is zero or either side is null."""
    return F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double"))) - 1


def with_daily_return(kept: DataFrame) -> DataFrame:
    """Kept rows plus the previous report of the same series (any month) and the return."""
    w = Window.partitionBy(*SERIES).orderBy("report_date")
    out = kept.withColumn("previous_report_date", F.lag("report_date").over(w))
    out = out.withColumn("previous_quota", F.lag("quota_value").over(w))
    return out.withColumn("daily_return", ratio(F.col("quota_value"), F.col("previous_quota")))


def fact_daily_return(spark: SparkSession, root: str) -> DataFrame:
    """Daily return of every series since its previous report."""
    r = with_daily_return(FundData(spark, root).panel)
    return r.select(*KEY, "quota_value", "previous_report_date", "previous_quota", "daily_return")


def return_outliers(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    """Daily returns beyond ``threshold`` in absolute value."""
    r = fact_daily_return(spark, root)
    return r.where(F.col("daily_return").isNotNull() & (F.abs("daily_return") > threshold)).select(
        *KEY, "quota_value", "previous_quota", "daily_return"
    )


def fact_rows(spark: SparkSession, root: str) -> DataFrame:
    reg = Registry(spark, root)
    return point_in_time(with_daily_return(reg.data.panel), reg.class_dimension)


def fact_fund_daily(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily fact: figures, daily return and the class attributes valid that day."""
    return fact_rows(spark, root).select(
        *KEY, "fund_type", "quota_value", "net_assets", "subscriptions", "redemptions", "net_flow", "shareholders",
        "daily_return", "id_registro_classe", "classificacao", "classe_cotas", "publico_alvo", "cpf_cnpj_gestor",
    )


# ---- incremental gold ------------------------------------------------------------

GOLD_RETURNS = TableSpec(
    "gold/cvm/fact_daily_return",
    _schema(
        ("fund_class_cnpj", FUND_DAILY_TYPES["CNPJ_FUNDO_CLASSE"]), ("subclass_id", FUND_DAILY_TYPES["ID_SUBCLASSE"]),
        ("report_date", FUND_DAILY_TYPES["DT_COMPTC"]), ("quota_value", FUND_DAILY_TYPES["VL_QUOTA"]),
        ("daily_return", T.DoubleType()),
        ("reference_month", FUND_DAILY_TYPES["DT_COMPTC"]),
    ),
    ("reference_month",),
)


def refresh_returns(kept: DataFrame, lake: str, months: DataFrame) -> None:
    """Refresh the stored return fact for rebuilt ``months`` and the reports they feed.

    Rebuilt months are replaced whole. A series' first report after a rebuilt month
    (possibly months later) measures against another quota than before, so where its
    return changes it is merged into its own month; other months are not rewritten. Only series that report in a
    rebuilt month, or did so in the stored fact, are read in full, and only their key,
    date and quota columns. Most series have no subclass, so null subclasses match.
    """
    m = months.select("reference_month").distinct()
    stored = tables.read_table(kept.sparkSession, lake, GOLD_RETURNS)
    now, before = (rows.join(m, "reference_month", "left_semi").select(*SERIES) for rows in (kept, stored))
    touched = tables.materialize(now.unionByName(before).distinct(), lake, "touched-series")
    narrow = kept.select(*KEY, "quota_value", "reference_month")
    narrow = narrow.join(touched, [narrow[c].eqNullSafe(touched[c]) for c in SERIES], "left_semi")
    w = Window.partitionBy(*SERIES).orderBy("report_date")
    r = narrow.withColumn("daily_return", ratio(F.col("quota_value"), F.lag("quota_value").over(w)))
    spark = kept.sparkSession
    tables.overwrite_partitions(r.join(m, "reference_month", "left_semi"), lake, GOLD_RETURNS, m)
    later = r.join(m, "reference_month", "left_anti")
    held = tables.read_table(spark, lake, GOLD_RETURNS).join(m, "reference_month", "left_anti")
    same = [later[c].eqNullSafe(held[c]) for c in KEY] + [~later["daily_return"].eqNullSafe(held["daily_return"])]
    stale = later.join(held, same, "left_semi")
    if not stale.isEmpty():
        upsert(spark, lake, GOLD_RETURNS, stale, KEY, ["quota_value", "daily_return"], match_nulls=True)


def gold_refresh(spark: SparkSession, root: str, months: list | None = None) -> DataFrame:
    """Return fact after refreshing the rebuilt months (default: every month)."""
    kept = FundData(spark, root).kept
    lake = new_lake(spark, "gold")
    scope = kept.select("reference_month").distinct()
    if months is not None:
        scope = scope.where(F.col("reference_month").isin(months))
    refresh_returns(kept, lake, scope)
    return tables.read_table(spark, lake, GOLD_RETURNS).select(*KEY, "quota_value", "daily_return")


# ---- month-end marts ---------------------------------------------------------------


def month_end(rows: DataFrame) -> DataFrame:
    """Each series' latest row of every month (columns of ``rows``)."""
    others = [c for c in rows.columns if c not in SERIES + ["reference_month"]]
    last = rows.groupBy(*SERIES, "reference_month").agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col("report_date")).alias("_r")
    )
    return last.select(*SERIES, "reference_month", *[F.col(f"_r.{c}").alias(c) for c in others])


def is_fof() -> F.Column:
    """A fund of funds by its class's quota type; unknown counts as not."""
    return F.coalesce(F.col("classe_cotas") == "S", F.lit(False))


def _pit(spark: SparkSession, root: str) -> DataFrame:
    reg = Registry(spark, root)
    return point_in_time(reg.data.kept, reg.class_dimension)


def month_end_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each series' month-end balance with its flow over the month and its class's attributes.

    Months are aggregated before the join, so the registry meets one row per series and
    month instead of every daily report.
    """
    reg = Registry(spark, root)
    return point_in_time(series_months(reg.data.panel), reg.class_dimension)


def series_months(kept: DataFrame) -> DataFrame:
    """Per series and month: its last report's date, net assets and shareholders, and all its net flow."""
    last = F.max_by(F.struct("report_date", "net_assets", "shareholders"), F.col("report_date"))
    months = kept.groupBy(*SERIES, "reference_month").agg(last.alias("_r"), F.sum("net_flow").cast("decimal(38,2)").alias("net_flow"))
    return months.select(*SERIES, "reference_month", "_r.report_date", "_r.net_assets", "_r.shareholders", "net_flow")


def industry_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly industry totals without funds of funds."""
    p = _pit(spark, root)
    direct = p.where(~is_fof())
    flows = direct.groupBy("reference_month").agg(
        F.count_distinct(F.struct(*SERIES)).alias("series"),
        F.sum("subscriptions").cast("decimal(38,2)").alias("subscriptions"),
        F.sum("redemptions").cast("decimal(38,2)").alias("redemptions"),
        F.sum("net_flow").cast("decimal(38,2)").alias("net_flow"),
    )
    ends = month_end(p.select(*KEY, "reference_month", "net_assets", "shareholders", "classe_cotas"))
    bal = ends.where(~is_fof()).groupBy("reference_month").agg(
        F.sum("net_assets").cast("decimal(38,2)").alias("net_assets"),
        F.sum("shareholders").cast("bigint").alias("shareholders"),
    )
    return flows.join(bal, "reference_month", "left").select(
        "reference_month", "series", "subscriptions", "redemptions", "net_flow", "net_assets", "shareholders"
    )


def fic_double_count_gap(spark: SparkSession, root: str) -> DataFrame:
    """How much counting funds of funds overstates month-end net assets."""
    per = month_end_attributes(spark, root).groupBy("reference_month").agg(
        F.sum("net_assets").cast("decimal(38,2)").alias("net_assets_all"),
        F.sum(F.when(~is_fof(), F.col("net_assets")).otherwise(F.lit(0))).cast("decimal(38,2)").alias("net_assets_direct"),
    )
    return per.withColumn("gap", (F.col("net_assets_all") - F.col("net_assets_direct")).cast("decimal(38,2)"))


def net_flow_mart(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flows by classification and by manager, without funds of funds.

    Each row is expanded into its two (dimension, value) groups, so both groupings
    come out of one aggregation and one shuffle.
    """
    p = _pit(spark, root).where(~is_fof())
    dims = F.explode(F.array(
        F.struct(F.lit("classificacao").alias("dimension"), F.col("classificacao").alias("value")),
        F.struct(F.lit("gestor").alias("dimension"), F.col("cpf_cnpj_gestor").alias("value")),
    ))
    e = p.select("reference_month", "subscriptions", "redemptions", "net_flow", dims.alias("d"))
    return e.groupBy("reference_month", F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        F.sum("subscriptions").cast("decimal(38,2)").alias("subscriptions"),
        F.sum("redemptions").cast("decimal(38,2)").alias("redemptions"),
        F.sum("net_flow").cast("decimal(38,2)").alias("net_flow"),
    )


def previous_month(df: DataFrame, keys: list[str], value: str, months: int = 1, alias: str = "prev") -> DataFrame:
    """``df`` with ``alias``: ``value`` of the same keys ``months`` calendar months earlier.

    Null key values match each other, so a null group is its own group.
    """
    prev = df.select(*[F.col(k).alias(f"_p_{k}") for k in keys],
                     F.add_months("reference_month", months).alias("_p_month"), F.col(value).alias(alias))
    on = [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in keys] + [F.col("reference_month") == F.col("_p_month")]
    return df.join(prev, on, "left").select(*df.columns, alias)


def manager_shares(spark: SparkSession, root: str) -> DataFrame:
    ends = month_end_attributes(spark, root).where(~is_fof() & F.col("cpf_cnpj_gestor").isNotNull())
    per = ends.groupBy("reference_month", "cpf_cnpj_gestor").agg(
        F.sum("net_assets").cast("decimal(38,2)").alias("net_assets")
    )
    total = per.groupBy("reference_month").agg(F.sum("net_assets").alias("_total"))
    shares = per.join(total, "reference_month").withColumn(
        "share", F.try_divide(F.col("net_assets").cast("double"), F.col("_total").cast("double"))
    ).drop("_total")
    out = previous_month(shares, ["cpf_cnpj_gestor"], "share")
    return out.withColumn("share_change", F.col("share") - F.col("prev")).drop("prev")


def manager_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Each manager's share of month-end net assets and its month-to-month change."""
    return manager_shares(spark, root).select("reference_month", "cpf_cnpj_gestor", "net_assets", "share",
                                              "share_change")


def manager_top_ranking(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` largest managers of every month by month-end net assets."""
    s = manager_shares(spark, root)
    w = Window.partitionBy("reference_month").orderBy(F.col("net_assets").desc(), F.col("cpf_cnpj_gestor"))
    r = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return r.select("reference_month", F.col("rank").cast("int"), "cpf_cnpj_gestor", "net_assets", "share")


def split_growth(ends: DataFrame) -> DataFrame:
    """Monthly change of net assets by classification, split into new money and market result.

    ``ends`` has the columns of :func:`month_end_attributes`. A series counts if it also
    reported in the previous calendar month and is no fund of funds now;
    :func:`series_events` tells what the others bring and take away.
    """
    both = previous_month(ends, SERIES, "net_assets", alias="opening").where(~is_fof() & F.col("opening").isNotNull())
    total = lambda name: F.sum(name).cast("decimal(38,2)")
    per = both.groupBy("reference_month", "classificacao").agg(
        F.count(F.lit(1)).alias("series"), total("opening").alias("opening"), total("net_flow").alias("net_flow"),
        total("net_assets").alias("closing"))
    result = (F.col("closing") - F.col("opening") - F.col("net_flow")).cast("decimal(38,2)")
    rate = F.try_divide(F.col("market_result").cast("double"), F.col("opening").cast("double"))
    return per.withColumn("market_result", result).select(
        "reference_month", "classificacao", "series", "opening", "net_flow", "market_result", "closing", rate.alias("market_rate"))


def _staged_ends(spark: SparkSession, root: str) -> DataFrame:
    return tables.materialize(month_end_attributes(spark, root), new_lake(spark, "stage"), "month-ends")


def asset_growth(spark: SparkSession, root: str) -> DataFrame:
    """Why the industry grows: new money or market result, by classification."""
    # The months are read twice, as this month's and as the previous one's.
    return split_growth(_staged_ends(spark, root))


def series_events(ends: DataFrame) -> DataFrame:
    """Money of the series that start or stop reporting, by month, event and classification.

    A series is ``launched`` in its first month and ``resumed`` after a month without a
    report. In the month after its last report it is ``closed``, or ``paused`` if it reports
    again later. The first month of the data has no events, as nothing is known before it.
    """
    by_month = Window.partitionBy(*SERIES).orderBy("reference_month")
    month, last = F.col("reference_month"), ends.agg(F.min("reference_month"), F.max("reference_month")).first()
    before, after = F.lag(month).over(by_month), F.lead(month).over(by_month)
    event = lambda name, when: F.struct(F.lit(name).alias("event"), when.alias("month"))
    following = F.add_months(month, 1)
    starts = F.when(before.isNull(), event("launched", month)).when(before < F.add_months(month, -1), event("resumed", month))
    stops = F.when(after.isNull(), event("closed", following)).when(after > following, event("paused", following))
    found = ends.withColumn("events", F.array_compact(F.array(starts, stops))).where(~is_fof())
    found = found.select("classificacao", "net_assets", "shareholders", F.inline("events"))
    return found.where((F.col("month") > F.lit(last[0])) & (F.col("month") <= F.lit(last[1]))).groupBy(
        F.col("month").alias("reference_month"), "event", "classificacao").agg(
        F.count(F.lit(1)).alias("series"), F.sum("net_assets").cast("decimal(38,2)").alias("net_assets"),
        F.sum("shareholders").alias("shareholders"))


def launches_and_closures(spark: SparkSession, root: str) -> DataFrame:
    """How much of the industry's growth comes from new funds and how much is lost with closed ones."""
    return series_events(_staged_ends(spark, root))


def by_subclass_flags(ends: DataFrame, subclasses: DataFrame) -> DataFrame:
    """Month-end money and flows by the pension and exclusive flags of the subclass.

    Series without a subclass, or with one that the registry does not know on that date,
    have null flags. Rows are summed per subclass and date before the join, so the many
    series without a subclass do not meet in one task.
    """
    sums = ends.where(~is_fof()).groupBy("reference_month", "subclass_id", "report_date").agg(
        F.count(F.lit(1)).alias("series"), F.sum("net_assets").alias("net_assets"), F.sum("net_flow").alias("net_flow"))
    s = subclasses.select("id_subclasse", "valid_from", "valid_to", "previdencia", "exclusivo")
    valid = (F.col("valid_from") <= F.col("report_date")) & (F.col("valid_to").isNull() | (F.col("report_date") < F.col("valid_to")))
    per = sums.join(s, (F.col("subclass_id") == F.col("id_subclasse")) & valid, "left").groupBy(
        "reference_month", "previdencia", "exclusivo").agg(
        F.sum("series").alias("series"),
        F.sum("net_assets").cast("decimal(38,2)").alias("net_assets"),
        F.sum("net_flow").cast("decimal(38,2)").alias("net_flow"))
    total = F.sum("net_assets").over(Window.partitionBy("reference_month"))
    return per.withColumn("share", F.try_divide(F.col("net_assets").cast("double"), total.cast("double")))


def pension_money(spark: SparkSession, root: str) -> DataFrame:
    """How much of the industry is pension money or money of exclusive investors."""
    return by_subclass_flags(month_end_attributes(spark, root), dim_subclass(spark, root))


def retail_participation(spark: SparkSession, root: str) -> DataFrame:
    """Month-end shareholders by classification and audience, with the monthly change."""
    reg = Registry(spark, root)
    ends = month_end(reg.data.kept.select(*KEY, "reference_month", "shareholders", "quota_value", "net_assets",
                                          "net_flow"))
    p = point_in_time(ends, reg.class_dimension)
    per = p.groupBy("reference_month", "classificacao", "publico_alvo").agg(
        F.sum("shareholders").cast("bigint").alias("shareholders")
    )
    out = previous_month(per, ["classificacao", "publico_alvo"], "shareholders")
    return out.select("reference_month", "classificacao", "publico_alvo", "shareholders",
                      (F.col("shareholders") - F.col("prev")).cast("bigint").alias("change"))


def month_quotas(kept: DataFrame) -> DataFrame:
    """Each series' month-end quota."""
    return month_end(kept.select(*KEY, "reference_month", "quota_value")).select(
        *SERIES, "reference_month", F.col("quota_value").alias("quota")
    )


def period_returns(kept: DataFrame, months: int, name: str) -> DataFrame:
    q = month_quotas(kept)
    j = previous_month(q, SERIES, "quota", months)
    return j.where(F.col("prev").isNotNull()).select(*SERIES, "reference_month",
                                                     ratio(F.col("quota"), F.col("prev")).alias(name))


def monthly_class_return(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month return from one month-end quota to the next."""
    return period_returns(FundData(spark, root).kept, 1, "return_1m")


def twelve_month_return(spark: SparkSession, root: str) -> DataFrame:
    """Trailing twelve-month return at every month end."""
    return period_returns(FundData(spark, root).kept, 12, "return_12m")


BENCHMARK_NAMES = {"DI DE UM DIA": "CDI", "IPCA": "IPCA"}


def benchmark_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Classes against their declared benchmark over one and twelve months."""
    reg = Registry(spark, root)
    kept = reg.data.kept.where(F.col("subclass_id").isNull())
    r1 = period_returns(kept, 1, "return_1m")
    r12 = period_returns(kept, 12, "return_12m")
    ends = month_end(kept.select(*KEY, "reference_month", "quota_value", "net_assets", "net_flow"))
    p = point_in_time(ends, reg.class_dimension)
    names = F.create_map(*[F.lit(x) for kv in BENCHMARK_NAMES.items() for x in kv])
    bench = p.select("fund_class_cnpj", "reference_month", F.element_at(names, F.col("indicador_desempenho")).alias("benchmark"))
    bench = bench.where(F.col("benchmark").isNotNull())
    f = benchmark_factors(rates(reg.raw.rate_series()))
    idx = F.year("reference_month") * 12 + F.month("reference_month")
    w = Window.partitionBy("benchmark").orderBy(idx).rangeBetween(-11, 0)
    f = f.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_p", F.product(1 + F.col("factor")).over(w))
    f = f.select("benchmark", "reference_month", F.col("factor").alias("benchmark_1m"),
                 F.when(F.col("_n") == 12, F.col("_p") - 1).alias("benchmark_12m"))
    # Every row is a class without a subclass here, so its CNPJ and the month identify it.
    by_class = ["fund_class_cnpj", "reference_month"]
    j = r1.drop("subclass_id").join(bench, by_class).join(f, ["benchmark", "reference_month"], "left")
    j = j.join(r12.drop("subclass_id"), by_class, "left")
    return j.select(
        "fund_class_cnpj", "reference_month", "benchmark", "return_1m", "benchmark_1m",
        (F.col("return_1m") > F.col("benchmark_1m")).alias("beat_1m"), "return_12m", "benchmark_12m",
        (F.col("return_12m") > F.col("benchmark_12m")).alias("beat_12m"),
    )


def series_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per month: active series, and series whose first or last report falls in it."""
    k = FundData(spark, root).kept.select(*SERIES, "reference_month", "report_date")
    per_series = k.groupBy(*SERIES).agg(F.trunc(F.min("report_date"), "month").alias("first_m"),
                                        F.trunc(F.max("report_date"), "month").alias("last_m"))
    active = k.select(*SERIES, "reference_month").distinct().groupBy("reference_month").agg(
        F.count(F.lit(1)).alias("active"))
    started = per_series.groupBy(F.col("first_m").alias("reference_month")).agg(F.count(F.lit(1)).alias("started"))
    stopped = per_series.groupBy(F.col("last_m").alias("reference_month")).agg(F.count(F.lit(1)).alias("stopped"))
    return active.join(started, "reference_month", "left").join(stopped, "reference_month", "left").select(
        "reference_month", "active", F.coalesce("started", F.lit(0)).cast("bigint").alias("started"),
        F.coalesce("stopped", F.lit(0)).cast("bigint").alias("stopped"),
    )


def series_continuity(spark: SparkSession, root: str, before: str = "2023-11-01",
                      after: str = "2023-12-01") -> DataFrame:
    """Which CNPJs continue across the switch to class-level reporting."""
    k = FundData(spark, root).kept
    b = k.where(F.col("reference_month") == F.lit(before).cast("date")).select("fund_class_cnpj").distinct()
    a = k.where(F.col("reference_month") == F.lit(after).cast("date")).select("fund_class_cnpj").distinct()
    j = b.withColumn("in_before", F.lit(True)).join(a.withColumn("in_after", F.lit(True)), "fund_class_cnpj", "full")
    ib = F.coalesce("in_before", F.lit(False))
    ia = F.coalesce("in_after", F.lit(False))
    status = F.when(ib & ia, F.lit("continued")).when(ib, F.lit("ended")).otherwise(F.lit("new"))
    return j.select("fund_class_cnpj", ib.alias("in_before"), ia.alias("in_after"), status.alias("status"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of every day from the first to the last kept report date."""
    k = FundData(spark, root).panel
    span = k.agg(F.min("report_date").alias("a"), F.max("report_date").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("date"))
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"), F.weekday("date").alias("weekday"),
        (F.weekday("date") < 5).alias("is_weekday"), F.trunc("date", "month").alias("month_start"),
    )


# ---- reference SQL ---------------------------------------------------------------
# Plain DuckDB SQL over the raw tables for the marts read straight off the kept panel.

DAILY_RETURN_SQL = f"""
SELECT fund_class_cnpj, subclass_id, report_date, quota_value,
       lag(report_date) OVER w AS previous_report_date, lag(quota_value) OVER w AS previous_quota,
       CASE WHEN lag(quota_value) OVER w <> 0
            THEN CAST(quota_value AS DOUBLE) / CAST(lag(quota_value) OVER w AS DOUBLE) - 1 END AS daily_return
FROM ({SILVER_KEPT_SQL})
WINDOW w AS (PARTITION BY fund_class_cnpj, subclass_id ORDER BY report_date)
"""

# Each series' quota at its latest report of every month.
_MONTH_QUOTAS_SQL = f"""
SELECT fund_class_cnpj, subclass_id, reference_month, arg_max(quota_value, report_date) AS quota
FROM ({SILVER_KEPT_SQL}) GROUP BY ALL
"""


def _period_return_sql(months: int, name: str) -> str:
    return f"""
WITH q AS ({_MONTH_QUOTAS_SQL})
SELECT a.fund_class_cnpj, a.subclass_id, a.reference_month,
       CASE WHEN b.quota <> 0 THEN CAST(a.quota AS DOUBLE) / CAST(b.quota AS DOUBLE) - 1 END AS {name}
FROM q a JOIN q b
  ON a.fund_class_cnpj IS NOT DISTINCT FROM b.fund_class_cnpj AND a.subclass_id IS NOT DISTINCT FROM b.subclass_id
 AND b.reference_month = CAST(a.reference_month - INTERVAL {months} MONTH AS DATE)
"""


MONTHLY_RETURN_SQL = _period_return_sql(1, "return_1m")
TWELVE_MONTH_RETURN_SQL = _period_return_sql(12, "return_12m")

# Series active, started and stopped per month.
SERIES_LIFECYCLE_SQL = f"""
WITH k AS ({SILVER_KEPT_SQL}),
s AS (
  SELECT fund_class_cnpj, subclass_id, date_trunc('month', min(report_date)) AS first_m,
         date_trunc('month', max(report_date)) AS last_m
  FROM k GROUP BY ALL
), months AS (
  SELECT reference_month, count(DISTINCT ROW(fund_class_cnpj, subclass_id)) AS active FROM k GROUP BY ALL
)
SELECT m.reference_month, m.active,
       (SELECT count(*) FROM s WHERE s.first_m = m.reference_month) AS started,
       (SELECT count(*) FROM s WHERE s.last_m = m.reference_month) AS stopped
FROM months m
"""

# Every calendar day from the first to the last kept report date.
CALENDAR_SQL = f"""
WITH r AS (SELECT min(report_date) AS lo, max(report_date) AS hi FROM ({SILVER_KEPT_SQL}))
SELECT CAST(t.d AS DATE) AS date, year(t.d) AS year, month(t.d) AS month, day(t.d) AS day,
       quarter(t.d) AS quarter, isodow(t.d) - 1 AS weekday, isodow(t.d) <= 5 AS is_weekday,
       CAST(date_trunc('month', t.d) AS DATE) AS month_start
FROM r, generate_series(CAST(r.lo AS TIMESTAMP), CAST(r.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
"""
