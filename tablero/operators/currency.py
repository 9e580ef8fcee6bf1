"""Currency conversion of USD sales to local currency by the rate of the sale year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rate for years without a row in the rate table, and for undated sales.
FALLBACK_RATE = "17.0"
RATE_TYPE = "decimal(9,4)"


def convert_currency(sales: DataFrame, rates: DataFrame, fallback: str = FALLBACK_RATE) -> DataFrame:
    """Add ``tipo_cambio`` and ``valor_mn_calc = valor_usd x tipo_cambio``.

    The rate of ``year(fecha)`` comes from a left join on the yearly rate table,
    which Spark broadcasts by its size; unmatched and undated rows take ``fallback``.
    The product is exact: ``decimal(18,4) x decimal(9,4) -> decimal(28,8)``.
    """
    by_year = rates.select(F.col("anio").alias("_rate_anio"), F.col("tipo_cambio").alias("_rate"))
    joined = sales.join(by_year, F.year("fecha") == F.col("_rate_anio"), "left")
    rate = F.coalesce(F.col("_rate"), F.lit(fallback).cast(RATE_TYPE)).cast(RATE_TYPE)
    return (
        joined.withColumn("tipo_cambio", rate)
        .withColumn("valor_mn_calc", F.col("valor_usd") * F.col("tipo_cambio"))
        .drop("_rate_anio", "_rate")
    )
