"""Salesperson scorecard: sales next to the receivables each salesperson carries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUM = "decimal(28,4)"


def agent_scorecard(sales: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """One row per name seen as a salesperson in sales or in the ledger (exact text).

    Both sides are aggregated per name first (partial aggregation absorbs a
    dominant salesperson), so the full outer join matches one row per name
    on each side.
    """
    zero = F.lit(0).cast(SUM)
    sold = (sales.filter(F.col("agente").isNotNull()).groupBy(F.col("agente").alias("nombre"))
            .agg(F.coalesce(F.sum("valor_usd"), zero).cast(SUM).alias("ventas_usd"),
                 F.count(F.lit(1)).alias("operaciones")))
    owed = (ledger_df.filter(F.col("vendedor").isNotNull()).groupBy(F.col("vendedor").alias("nombre"))
            .agg(F.sum("saldo_adeudado").cast(SUM).alias("saldo_adeudado"),
                 F.coalesce(F.sum(F.when(F.col("dias_vencido") > 0, F.col("saldo_adeudado"))), zero)
                 .cast(SUM).alias("saldo_vencido")))
    joined = sold.join(owed, "nombre", "full_outer")
    return joined.select(
        "nombre",
        F.coalesce("ventas_usd", zero).alias("ventas_usd"),
        F.coalesce("operaciones", F.lit(0).cast("bigint")).alias("operaciones"),
        F.coalesce("saldo_adeudado", zero).alias("saldo_adeudado"),
        F.coalesce("saldo_vencido", zero).alias("saldo_vencido"),
    )
