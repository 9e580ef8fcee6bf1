"""Jobs that join the sales and receivables reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablero.operators import receivables as rx
from tablero.operators.scorecard import agent_scorecard as _scorecard
from tablero.plans.receivables import AS_OF
from tablero.plans.sales import current
from tablero.plans.sql import CURRENT_SALES, clean_saldo, due_date
from tablero.sources import tables


def agent_scorecard(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per salesperson: USD sales, receivables balance carried and its part past due."""
    ledger = rx.balances(tables.cxc_documentos(spark, tables_dir), as_of)
    return _scorecard(current(spark, tables_dir), ledger)


AGENT_SCORECARD_SQL = "WITH " + CURRENT_SALES + f""",
s AS (SELECT agente AS nombre, CAST(coalesce(sum(valor_usd), 0) AS DECIMAL(28,4)) AS ventas_usd,
             count(*) AS operaciones
      FROM cur WHERE agente IS NOT NULL GROUP BY agente),
l AS (SELECT vendedor, {clean_saldo('saldo')} AS saldo_adeudado,
             CAST(DATE '2025-06-30' - {due_date('vencimiento')} AS INTEGER) AS dias
      FROM cxc_documentos WHERE vendedor IS NOT NULL),
o AS (SELECT vendedor AS nombre, CAST(sum(saldo_adeudado) AS DECIMAL(28,4)) AS saldo_adeudado,
             CAST(coalesce(sum(CASE WHEN dias > 0 THEN saldo_adeudado END), 0) AS DECIMAL(28,4)) AS saldo_vencido
      FROM l GROUP BY vendedor)
SELECT coalesce(s.nombre, o.nombre) AS nombre, coalesce(s.ventas_usd, 0) AS ventas_usd,
       coalesce(s.operaciones, 0) AS operaciones, coalesce(o.saldo_adeudado, 0) AS saldo_adeudado,
       coalesce(o.saldo_vencido, 0) AS saldo_vencido
FROM s FULL OUTER JOIN o ON s.nombre = o.nombre"""
