"""Streaming and incremental jobs over the landed ``ventas`` table.

Each job streams the table's files (oldest first), runs until everything
available is processed, and returns the resulting table. In production the
same queries run continuously over the landing folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators.current import current_sales
from tablero.session import run_dir
from tablero.sources import tables
from tablero.streaming import current as cs
from tablero.streaming.ingest import start_ingest
from tablero.streaming.sources import read_parquet_stream

VENTAS_COLUMNS = ["venta_id", "archivo", "hoja", "fecha", "anio", "mes", "agente", "linea_producto",
                  "valor_usd", "valor_mn", "cargado_en", "nota"]


def _drain(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _ventas_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> DataFrame:
    source = tables.table_path(tables_dir, "ventas")
    return read_parquet_stream(spark, source, spark.read.parquet(source).schema, files_per_batch)


def incremental_sales_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Stream the landed sales rows into an append-only table, dropping exact repeats.

    A micro-batch takes all files that wait, or up to ``files_per_batch``.
    """
    out_dir = out_dir or run_dir(spark, "incremental_sales_ingest")
    sink = os.path.join(out_dir, "ventas")
    _drain(start_ingest(_ventas_stream(spark, tables_dir, files_per_batch), sink,
                        os.path.join(out_dir, "_checkpoints", "ingest")))
    return spark.read.parquet(sink).select(*VENTAS_COLUMNS)


def streaming_agent_year_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Per-salesperson, per-year totals over current sales, maintained from the sales stream."""
    out_dir = out_dir or run_dir(spark, "streaming_agent_year_totals")
    sales = os.path.join(out_dir, "actuales")
    _drain(cs.start_totals(_ventas_stream(spark, tables_dir, files_per_batch), sales,
                           os.path.join(out_dir, "_checkpoints"), cs.agent_year_changes))
    return cs.read_totals(spark, sales, "total_ventas").select(
        "agente", "anio", F.col("total_ventas").cast("decimal(28,4)").alias("total_ventas"), "operaciones")


STREAMING_AGENT_YEAR_TOTALS_SQL = """
WITH cur AS (
  SELECT * FROM ventas QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY cargado_en DESC) = 1
)
SELECT agente, CAST(year(fecha) AS INTEGER) AS anio, CAST(sum(valor_usd) AS DECIMAL(28,4)) AS total_ventas,
       count(*) AS operaciones
FROM cur WHERE fecha IS NOT NULL AND valor_usd IS NOT NULL GROUP BY agente, year(fecha)"""


def streaming_monthly_line_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Monthly local-currency sales per product line over current sales, from the sales stream."""
    out_dir = out_dir or run_dir(spark, "streaming_monthly_line_cells")
    sales = os.path.join(out_dir, "actuales")
    _drain(cs.start_totals(_ventas_stream(spark, tables_dir, files_per_batch), sales,
                           os.path.join(out_dir, "_checkpoints"), cs.monthly_line_changes))
    return cs.read_totals(spark, sales, "importe").select(
        "anio", "mes", "linea", F.col("importe").cast("decimal(28,4)").alias("importe"), "operaciones")


STREAMING_MONTHLY_LINE_CELLS_SQL = """
WITH cur AS (
  SELECT * FROM ventas QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY cargado_en DESC) = 1
)
SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, linea_producto AS linea,
       CAST(sum(coalesce(valor_mn, 0)) AS DECIMAL(28,4)) AS importe, count(*) AS operaciones
FROM cur WHERE fecha IS NOT NULL GROUP BY 1, 2, 3"""


INCREMENTAL_SALES_INGEST_SQL = """
SELECT DISTINCT venta_id, archivo, hoja, fecha, anio, mes, agente, linea_producto, valor_usd, valor_mn,
       cargado_en, nota
FROM ventas"""


def sales_revision_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the landed sales rows to a table of all versions, and return the latest version of each sale.

    The table under ``out_dir`` is only appended to, so a run that stops or
    happens twice changes no result, and batches may come in any order.
    """
    path = out_dir or run_dir(spark, "sales_revision_upsert")
    tables.ventas(spark, tables_dir).write.mode("append").parquet(path)
    return current_sales(spark.read.parquet(path)).select(*VENTAS_COLUMNS)


SALES_REVISION_UPSERT_SQL = """
SELECT venta_id, archivo, hoja, fecha, anio, mes, agente, linea_producto, valor_usd, valor_mn, cargado_en, nota
FROM ventas QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY cargado_en DESC) = 1"""

