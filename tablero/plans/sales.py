"""Sales KPI jobs over the landed ``ventas`` and ``tipos_cambio`` tables.

Every job first reduces ``ventas`` to current sales (latest version of every
sale), then applies the operators of :mod:`tablero.operators.kpi`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tablero.operators import kpi
from tablero.operators.currency import convert_currency as _convert
from tablero.operators.current import current_sales as _current
from tablero.plans.sql import CONVERTED_SALES, CURRENT_SALES
from tablero.session import has_table, run_dir
from tablero.sinks.reports import read_part, write_parts
from tablero.sources import tables

# Salesperson and product line the filtered views use by default.
DEFAULT_AGENT = "Rosalba Quintanar Olguín"
DEFAULT_LINE = "Tintas Base Agua"


def current(spark: SparkSession, tables_dir: str, maintained: str | None = None) -> DataFrame:
    """Current sales of ``ventas``, or of the table of versions that ``maintained`` names."""
    if maintained is None:
        return _current(tables.ventas(spark, tables_dir))
    if not has_table(spark, maintained):
        raise ValueError(f"no current sales table at {maintained}")
    return _current(spark.read.parquet(maintained))


def converted(spark: SparkSession, tables_dir: str, maintained: str | None = None) -> DataFrame:
    return _convert(current(spark, tables_dir, maintained), tables.tipos_cambio(spark, tables_dir))


def convert_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current sale with the rate of its sale year and the local-currency amount."""
    return converted(spark, tables_dir).select(
        "venta_id", "fecha", "agente", "linea_producto", "valor_usd", "tipo_cambio", "valor_mn_calc")


CONVERT_CURRENCY_SQL = "WITH " + CONVERTED_SALES + """
SELECT venta_id, fecha, agente, linea_producto, valor_usd, tipo_cambio,
       CAST(valor_mn_calc AS DECIMAL(28,8)) AS valor_mn_calc
FROM conv"""


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals of all current sales."""
    return kpi.sales_totals(converted(spark, tables_dir))


SALES_TOTALS_SQL = "WITH " + CONVERTED_SALES + """
SELECT CAST(coalesce(sum(valor_usd), 0) AS DECIMAL(28,4)) AS total_usd,
       CAST(coalesce(sum(valor_mn_calc), 0) AS DECIMAL(38,8)) AS total_mn,
       count(*) AS operaciones
FROM conv"""


def filtered_totals(spark: SparkSession, tables_dir: str, agent: str | None = DEFAULT_AGENT,
                    line: str | None = DEFAULT_LINE) -> DataFrame:
    """Headline totals of one salesperson and product line."""
    return kpi.filtered_totals(converted(spark, tables_dir), agent, line)


FILTERED_TOTALS_SQL = "WITH " + CONVERTED_SALES + """
SELECT CAST(coalesce(sum(valor_usd), 0) AS DECIMAL(28,4)) AS total_usd,
       CAST(coalesce(sum(valor_mn_calc), 0) AS DECIMAL(38,8)) AS total_mn,
       count(*) AS operaciones
FROM conv
WHERE agente = 'Rosalba Quintanar Olguín' AND linea_producto = 'Tintas Base Agua'"""


def filter_sales(spark: SparkSession, tables_dir: str, agent: str | None = DEFAULT_AGENT,
                 line: str | None = DEFAULT_LINE) -> DataFrame:
    """Current sales of one salesperson and product line."""
    return kpi.filter_sales(current(spark, tables_dir), agent, line).select(
        "venta_id", "fecha", "agente", "linea_producto", "valor_usd", "valor_mn")


FILTER_SALES_SQL = "WITH " + CURRENT_SALES + """
SELECT venta_id, fecha, agente, linea_producto, valor_usd, valor_mn
FROM cur
WHERE agente = 'Rosalba Quintanar Olguín' AND linea_producto = 'Tintas Base Agua'"""


def agent_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salespeople ranked by USD revenue, with local-currency revenue and sale counts."""
    return kpi.agent_ranking(converted(spark, tables_dir))


AGENT_RANKING_SQL = "WITH " + CONVERTED_SALES + """,
per_agent AS (
  SELECT agente, coalesce(sum(valor_usd), 0) AS usd, coalesce(sum(valor_mn_calc), 0) AS mn,
         count(valor_usd) AS operaciones
  FROM conv GROUP BY agente
)
SELECT CAST(row_number() OVER (ORDER BY usd DESC, agente ASC NULLS LAST) AS INTEGER) AS ranking,
       agente,
       CAST(round_even(usd, 0) AS DECIMAL(28,0)) AS total_usd,
       CAST(round_even(mn, 0) AS DECIMAL(38,0)) AS total_mn,
       operaciones
FROM per_agent"""


def complete_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salesperson, sale year and amount of current sales having both."""
    return kpi.complete_sales(current(spark, tables_dir))


COMPLETE_SALES_SQL = "WITH " + CURRENT_SALES + """
SELECT venta_id, agente, CAST(year(fecha) AS INTEGER) AS anio, valor_usd
FROM cur WHERE fecha IS NOT NULL AND valor_usd IS NOT NULL"""


def agent_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and operations per salesperson and sale year."""
    return kpi.agent_year_sales(current(spark, tables_dir))


AGENT_YEAR_SALES_SQL = "WITH " + CURRENT_SALES + """
SELECT agente, CAST(year(fecha) AS INTEGER) AS anio,
       CAST(sum(valor_usd) AS DECIMAL(28,4)) AS total_ventas, count(*) AS operaciones
FROM cur WHERE fecha IS NOT NULL AND valor_usd IS NOT NULL
GROUP BY agente, year(fecha)"""


def agent_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-salesperson totals over all years with shares of the grand total."""
    return kpi.agent_totals(current(spark, tables_dir))


AGENT_TOTALS_SQL = "WITH " + CURRENT_SALES + """,
per_agent AS (
  SELECT agente, CAST(sum(valor_usd) AS DECIMAL(28,4)) AS total_ventas, count(*) AS operaciones
  FROM cur WHERE fecha IS NOT NULL AND valor_usd IS NOT NULL GROUP BY agente
)
SELECT agente, total_ventas, operaciones,
       CAST(total_ventas AS DOUBLE) / nullif(CAST(sum(total_ventas) OVER () AS DOUBLE), 0) * 100
         AS porcentaje
FROM per_agent"""


def latest_sales(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The newest current sales, undated last."""
    return kpi.latest_sales(current(spark, tables_dir), n).select(
        "posicion", "venta_id", "fecha", "agente", "linea_producto", "valor_usd", "valor_mn")


LATEST_SALES_SQL = "WITH " + CURRENT_SALES + """
SELECT CAST(row_number() OVER (ORDER BY fecha DESC NULLS LAST, venta_id) AS INTEGER) AS posicion,
       venta_id, fecha, agente, linea_producto, valor_usd, valor_mn
FROM cur ORDER BY fecha DESC NULLS LAST, venta_id LIMIT 50"""


def stringify_dimensions(spark: SparkSession, tables_dir: str, null_label: str = "nan") -> DataFrame:
    """Salesperson and product line as text labels, NULL shown as 'nan'."""
    return kpi.stringify_dimensions(current(spark, tables_dir), null_label).select(
        "venta_id", "agente", "linea_producto")


STRINGIFY_DIMENSIONS_SQL = "WITH " + CURRENT_SALES + """
SELECT venta_id, coalesce(agente, 'nan') AS agente, coalesce(linea_producto, 'nan') AS linea_producto
FROM cur"""


def add_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and quarter of each sale date next to the exported year and month."""
    return kpi.add_calendar(current(spark, tables_dir)).select(
        "venta_id", "anio_fecha", "mes_fecha", "trimestre", "anio_export", "mes_export")


ADD_CALENDAR_SQL = "WITH " + CURRENT_SALES + """
SELECT venta_id, CAST(year(fecha) AS INTEGER) AS anio_fecha, CAST(month(fecha) AS INTEGER) AS mes_fecha,
       CAST(quarter(fecha) AS INTEGER) AS trimestre, anio AS anio_export,
       CASE WHEN mes BETWEEN 1 AND 12 THEN mes END AS mes_export
FROM cur"""


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct years, salespeople and product lines users choose from."""
    return kpi.dimension_values(current(spark, tables_dir))


DIMENSION_VALUES_SQL = "WITH " + CURRENT_SALES + """,
vals AS (
  SELECT DISTINCT 'anio' AS dimension, CAST(year(fecha) AS VARCHAR) AS valor, year(fecha) AS num
  FROM cur WHERE fecha IS NOT NULL
  UNION ALL SELECT DISTINCT 'agente', agente, NULL FROM cur
  UNION ALL SELECT DISTINCT 'linea_producto', linea_producto, NULL FROM cur
)
SELECT dimension, valor,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY num ASC NULLS LAST,
                               valor ASC NULLS LAST) AS INTEGER) AS orden
FROM vals"""


def format_report_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-salesperson totals, counts and shares rendered as display text."""
    return kpi.format_report_values(current(spark, tables_dir))


FORMAT_REPORT_VALUES_SQL = "WITH " + CURRENT_SALES + """,
per_agent AS (
  SELECT agente, CAST(sum(valor_usd) AS DECIMAL(28,4)) AS total, count(*) AS n
  FROM cur WHERE fecha IS NOT NULL AND valor_usd IS NOT NULL GROUP BY agente
), shares AS (
  SELECT *, sum(total) OVER () AS grand FROM per_agent
)
SELECT agente,
       '$' || format('{:,.2f}', round_even(total, 2)) AS total_txt,
       '$' || format('{:,.0f}', round_even(total, 0)) AS total_redondo_txt,
       format('{:,d}', n) AS operaciones_txt,
       CASE WHEN grand <> 0 THEN
         format('{:.1f}', round_even(CAST(total AS DECIMAL(38,10)) * 100 / grand, 1)) || '%' END
         AS porcentaje_txt
FROM shares"""


def approx_distinct_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct salespeople and product lines selling in each year."""
    return kpi.approx_distinct_dimensions(current(spark, tables_dir))


EXACT_DISTINCT_DIMENSIONS_SQL = "WITH " + CURRENT_SALES + """
SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(count(DISTINCT agente) AS DOUBLE) AS agentes,
       CAST(count(DISTINCT linea_producto) AS DOUBLE) AS lineas, count(*) AS ventas
FROM cur WHERE fecha IS NOT NULL GROUP BY year(fecha)"""


def kpi_report(converted_sales: DataFrame, agent: str | None = None, line: str | None = None,
               latest_n: int = 50) -> dict[str, DataFrame]:
    """All parts of the sales KPI report over converted current sales.

    Overall totals use every row; the optional salesperson and line filter
    applies to everything else. Every part except the latest sales derives
    from one salesperson x year aggregate, ``_base``, which is persisted here
    for the caller to free.
    """
    chosen = kpi.filter_sales(converted_sales, agent, line)
    all_base = kpi.agent_year_base(converted_sales)
    base = (all_base if agent is None and line is None else kpi.agent_year_base(chosen)).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "ranking": kpi.ranking_from_base(base),
        "totales": kpi.totals_from_base(all_base),
        "totales_filtrados": kpi.totals_from_base(base),
        "agente_anio": kpi.agent_year_from_base(base),
        "agente_total": kpi.agent_totals_from_base(base),
        "ultimas_ventas": kpi.latest_sales(chosen, latest_n),
        "_base": base,
    }


def sales_kpi_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, agent: str | None = None,
                     line: str | None = None) -> DataFrame:
    """Run the KPI report, write every part, and return the salesperson ranking.

    ``agent`` and ``line`` choose a salesperson and a product line for all parts
    but ``totales``.

    Only the salesperson x year aggregate is persisted (its size is
    salespeople x years, whatever the number of sales); the latest sales are
    a separate top-k over current sales.
    """
    parts = kpi_report(converted(spark, tables_dir), agent, line)
    base = parts.pop("_base")
    try:
        paths = write_parts(parts, out_dir or run_dir(spark, "sales_kpi_report"))
    finally:
        base.unpersist()
    return read_part(spark, paths, "ranking")


SALES_KPI_REPORT_SQL = AGENT_RANKING_SQL
