"""Bronze to the silver panel shape: English names, normalized CNPJ and net flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.contracts import SILVER_RENAMES, SILVER_SCHEMA
from fundlake.functions.text import digits_only


def id_normalize(c: str = "cnpj_fundo_classe") -> F.Column:
    """Every spelling of a CNPJ reduced to its ASCII digits."""
    return digits_only(c)


def conform(bronze: DataFrame, keep: tuple[str, ...] = ("shard",)) -> DataFrame:
    """One silver-shaped row per bronze row, duplicates kept; ``keep`` columns ride along."""
    renamed = bronze.withColumnsRenamed(SILVER_RENAMES)
    renamed = renamed.withColumn("fund_class_cnpj", id_normalize("fund_class_cnpj"))
    renamed = renamed.withColumn("net_flow", (F.col("subscriptions") - F.col("redemptions")).cast("decimal(38,2)"))
    cols = [F.col(f.name).cast(f.dataType) for f in SILVER_SCHEMA.fields]
    return renamed.select(*cols, *[c for c in keep if c in bronze.columns])


def id_table(bronze: DataFrame) -> DataFrame:
    """Each distinct raw CNPJ text with its digits and their count."""
    return (
        bronze.select(F.col("cnpj_fundo_classe").alias("cnpj_raw"))
        .distinct()
        .select("cnpj_raw", id_normalize("cnpj_raw").alias("fund_class_cnpj"))
        .withColumn("digits", F.length("fund_class_cnpj").cast("int"))
    )


def id_length_check(bronze: DataFrame, digits: int = 14) -> DataFrame:
    """Per content and normalized CNPJ that is not ``digits`` long: its month and row count."""
    norm = id_normalize("cnpj_fundo_classe")
    return (
        bronze.where(F.length(norm) != digits)
        .groupBy("source_sha256", norm.alias("fund_class_cnpj"))
        .agg(F.min("reference_month").alias("reference_month"), F.count(F.lit(1)).alias("rows"))
    )
