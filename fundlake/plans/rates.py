"""Central-bank rate series: typed daily and monthly values and the monthly CDI factor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.contracts import DROPPED_RATES_TABLE, RATES_TABLE
from fundlake.operators import tables
from fundlake.session import new_lake
from fundlake.sources.raw import open_raw

CDI = 12
SELIC = 11
IPCA = 433

RATE_TEXT = r"\A-?[0-9]+(\.[0-9]{1,8})?\z"


def parsed_rates(raw_rates: DataFrame) -> DataFrame:
    """Raw rows with ``ref_date`` and ``value`` parsed exactly; null when the text does not parse."""
    value = F.when(F.trim("valor").rlike(RATE_TEXT), F.trim("valor").try_cast("decimal(20,8)"))
    return raw_rates.select(
        F.col("series_code").cast("int").alias("series_code"),
        F.try_to_date(F.col("data"), "dd/MM/yyyy").alias("ref_date"),
        value.alias("value"),
        "data",
        "valor",
    )


def rates(raw_rates: DataFrame) -> DataFrame:
    """One value per (series, date): equal repeats count once, differing pairs are dropped."""
    p = parsed_rates(raw_rates).where(F.col("ref_date").isNotNull() & F.col("value").isNotNull())
    d = p.select("series_code", "ref_date", "value").distinct()
    w = Window.partitionBy("series_code", "ref_date")
    return d.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).drop("_n")


def dropped_rates(raw_rates: DataFrame) -> DataFrame:
    """Raw rows left out of the typed series, with the reason."""
    p = parsed_rates(raw_rates)
    bad = p.where(F.col("ref_date").isNull() | F.col("value").isNull()).select(
        "series_code", "data", "valor", F.lit("unparsable").alias("reason")
    )
    d = p.where(F.col("ref_date").isNotNull() & F.col("value").isNotNull())
    conflicts = d.select("series_code", "ref_date", "value").distinct().groupBy("series_code", "ref_date").count()
    clash = d.join(conflicts.where(F.col("count") > 1), ["series_code", "ref_date"], "left_semi").select(
        "series_code", "data", "valor", F.lit("conflicting repeat").alias("reason")
    )
    return bad.unionByName(clash)


def load_rates(raw_rates: DataFrame, lake: str) -> DataFrame:
    """Write the typed values and the rows left out, each replacing what the lake held; returns the values."""
    spark = raw_rates.sparkSession
    for spec, rows in ((DROPPED_RATES_TABLE, dropped_rates(raw_rates)), (RATES_TABLE, rates(raw_rates))):
        tables.conform_to(rows, spec.schema).write.mode("overwrite").parquet(tables.table_path(lake, spec))
    return tables.read_table(spark, lake, RATES_TABLE)


def rate_series_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated rate values; the rows left out are a table of the same lake."""
    return load_rates(open_raw(spark, root).rate_series(), new_lake(spark, "rates"))


# Typed, deduplicated rates in plain SQL, for tests.
TYPED_RATES_SQL = """
WITH parsed AS (
  SELECT DISTINCT CAST(series_code AS INTEGER) AS series_code,
         CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS ref_date,
         CASE WHEN regexp_full_match(trim(valor), '-?[0-9]+(\\.[0-9]{1,8})?')
              THEN CAST(trim(valor) AS DECIMAL(20,8)) END AS value
  FROM rate_series
)
SELECT series_code, ref_date, value
FROM parsed
WHERE ref_date IS NOT NULL AND value IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY series_code, ref_date) = 1
"""


def cdi_factor(rate_rows: DataFrame) -> DataFrame:
    """Per calendar month with CDI dates: the number of dates and the compounded return."""
    cdi = rate_rows.where(F.col("series_code") == CDI)
    return cdi.groupBy(F.trunc("ref_date", "month").alias("reference_month")).agg(
        F.count(F.lit(1)).alias("days"),
        (F.product(1 + F.col("value").cast("double") / 100) - 1).alias("cdi_return"),
    )


def cdi_monthly_factor(spark: SparkSession, root: str) -> DataFrame:
    """The daily CDI compounded into a return per calendar month."""
    return cdi_factor(rates(open_raw(spark, root).rate_series()))


# Monthly CDI return in plain SQL over the typed rates, for tests.
CDI_MONTHLY_RETURN_SQL = f"""
WITH typed AS ({TYPED_RATES_SQL})
SELECT CAST(date_trunc('month', ref_date) AS DATE) AS reference_month,
       count(*) AS days,
       product(1 + CAST(value AS DOUBLE) / 100) - 1 AS cdi_return
FROM typed
WHERE series_code = {CDI}
GROUP BY 1
"""


def benchmark_factors(rate_rows: DataFrame) -> DataFrame:
    """(benchmark, month, factor) for CDI (compounded daily) and IPCA (monthly percent / 100)."""
    cdi = cdi_factor(rate_rows).select(F.lit("CDI").alias("benchmark"), "reference_month",
                                       F.col("cdi_return").alias("factor"))
    ipca = rate_rows.where(F.col("series_code") == IPCA).select(
        F.lit("IPCA").alias("benchmark"), F.trunc("ref_date", "month").alias("reference_month"),
        (F.col("value").cast("double") / 100).alias("factor"),
    )
    return cdi.unionByName(ipca)
