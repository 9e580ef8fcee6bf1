"""Year-versus-year comparison jobs over the exported year and month of current sales."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tablero.operators import comparison as cmp
from tablero.plans.sales import current
from tablero.plans.sql import CURRENT_SALES
from tablero.session import run_dir
from tablero.sinks.reports import read_part, write_parts

# Years compared by default, and the base year of the default pair.
DEFAULT_Y1 = 2023
DEFAULT_Y2 = 2024
DEFAULT_BASE = 2025

_MONTHS = """
mon AS (
  SELECT anio, CASE WHEN mes BETWEEN 1 AND 12 THEN mes END AS mes,
         coalesce(valor_usd, 0) AS valor_usd
  FROM cur
), valid AS (SELECT * FROM mon WHERE anio IS NOT NULL AND mes IS NOT NULL)"""


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD sales per exported year and month."""
    return cmp.monthly_sales(current(spark, tables_dir))


MONTHLY_SALES_SQL = "WITH " + CURRENT_SALES + "," + _MONTHS + """
SELECT anio, mes, CAST(sum(valor_usd) AS DECIMAL(28,4)) AS valor_usd FROM valid GROUP BY anio, mes"""


def year_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year by month matrix of USD sales, zero-filled."""
    return cmp.year_month_matrix(current(spark, tables_dir))


YEAR_MONTH_MATRIX_SQL = "WITH " + CURRENT_SALES + "," + _MONTHS + """
SELECT anio, """ + ",\n       ".join(
    f'CAST(coalesce(sum(CASE WHEN mes = {m} THEN valor_usd END), 0) AS DECIMAL(28,4)) AS "{m}"'
    for m in range(1, 13)) + """
FROM valid GROUP BY anio"""


def year_month_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve zero-filled months per exported year, in long form."""
    return cmp.year_month_series(cmp.year_month_matrix(current(spark, tables_dir)))


YEAR_MONTH_SERIES_SQL = "WITH " + CURRENT_SALES + "," + _MONTHS + """,
years AS (SELECT DISTINCT anio FROM valid),
months AS (SELECT CAST(m AS INTEGER) AS mes FROM range(1, 13) t(m))
SELECT y.anio, m.mes, CAST(coalesce(sum(v.valor_usd), 0) AS DECIMAL(28,4)) AS valor_usd
FROM years y, months m LEFT JOIN valid v ON v.anio = y.anio AND v.mes = m.mes
GROUP BY y.anio, m.mes"""


def compare_years(spark: SparkSession, tables_dir: str, y1: int = DEFAULT_Y1, y2: int = DEFAULT_Y2) -> DataFrame:
    """Month-by-month comparison of two chosen years."""
    return cmp.compare_years(current(spark, tables_dir), y1, y2)


def _compare_sql(y1: str, y2: str) -> str:
    return f"""
cmp AS (
  SELECT mes,
         CAST(coalesce(sum(CASE WHEN anio = {y1} THEN valor_usd END), 0) AS DECIMAL(28,4)) AS valor_1,
         CAST(coalesce(sum(CASE WHEN anio = {y2} THEN valor_usd END), 0) AS DECIMAL(28,4)) AS valor_2
  FROM valid WHERE anio = {y1} OR anio = {y2} GROUP BY mes
), res AS (
  SELECT mes, valor_1, valor_2, CAST(valor_2 - valor_1 AS DECIMAL(29,4)) AS diferencia,
         CAST(CASE WHEN valor_1 <> 0 THEN
           round_even(CAST(valor_2 - valor_1 AS DECIMAL(38,12)) * 100 / valor_1, 2) END AS DOUBLE)
           AS pct_variacion
  FROM cmp
)"""


COMPARE_YEARS_SQL = "WITH " + CURRENT_SALES + "," + _MONTHS + "," + _compare_sql("2023", "2024") + """
SELECT * FROM res"""


def comparison_series(spark: SparkSession, tables_dir: str, y1: int = DEFAULT_Y1,
                      y2: int = DEFAULT_Y2) -> DataFrame:
    """The two-year comparison in long form, four series per month."""
    return cmp.comparison_series(cmp.compare_years(current(spark, tables_dir), y1, y2), y1, y2)


COMPARISON_SERIES_SQL = "WITH " + CURRENT_SALES + "," + _MONTHS + "," + _compare_sql("2023", "2024") + """
SELECT mes, '2023' AS variable, CAST(valor_1 AS DOUBLE) AS valor FROM res
UNION ALL SELECT mes, '2024', CAST(valor_2 AS DOUBLE) FROM res
UNION ALL SELECT mes, 'Diferencia', CAST(diferencia AS DOUBLE) FROM res
UNION ALL SELECT mes, '% Variación', pct_variacion FROM res"""


def default_year_pair(spark: SparkSession, tables_dir: str, base: int | None = DEFAULT_BASE) -> DataFrame:
    """The default pair of years to compare."""
    return cmp.year_pair(current(spark, tables_dir), base)


DEFAULT_YEAR_PAIR_SQL = "WITH " + CURRENT_SALES + "," + _MONTHS + """,
ys AS (SELECT DISTINCT anio FROM valid),
a AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM ys WHERE anio = 2025) THEN 2025 ELSE (SELECT min(anio) FROM ys) END AS a1)
SELECT a1 AS anio_1, coalesce((SELECT min(anio) FROM ys WHERE anio > a1), (SELECT min(anio) FROM ys)) AS anio_2
FROM a WHERE (SELECT count(*) FROM ys) >= 2"""


def comparison_report(sales: DataFrame, base: int | None = None, years: tuple[int, int] | None = None) -> dict[str, DataFrame]:
    """All parts of the comparison report over current sales or their year x month totals.

    The compared years are ``years``, or else ``base`` (or the earliest year)
    and the next exported year; they enter the plan as scalar subqueries, so the
    default pair is computed once by Spark.
    """
    pair = sales.sparkSession.createDataFrame([years], "anio_1 int, anio_2 int") if years else cmp.year_pair(sales, base)
    y1 = pair.select("anio_1").scalar()
    y2 = pair.select("anio_2").scalar()
    matrix = cmp.year_month_matrix(sales)
    comparison = cmp.compare_years(sales, y1, y2)
    return {
        "comparacion": comparison,
        "matriz": matrix,
        "serie_mensual": cmp.year_month_series(matrix),
        "serie_comparacion": cmp.comparison_series(comparison, y1, y2),
        "anios": pair,
    }


def year_comparison_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           years: tuple[int, int] | None = None) -> DataFrame:
    """Run the comparison report of two ``years``, write every part, and return the monthly comparison.

    Only the year x month totals are persisted; every part derives from them
    (sums of monthly sums equal sums of sales).
    """
    monthly = cmp.monthly_sales(current(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = write_parts(comparison_report(monthly, years=years), out_dir or run_dir(spark, "year_comparison_report"))
    finally:
        monthly.unpersist()
    return read_part(spark, paths, "comparacion")


YEAR_COMPARISON_REPORT_SQL = "WITH " + CURRENT_SALES + "," + _MONTHS + """,
ys AS (SELECT DISTINCT anio FROM valid),
pair AS (SELECT min(anio) AS y1, (SELECT min(anio) FROM ys WHERE anio > (SELECT min(anio) FROM ys)) AS y2 FROM ys),
""" + _compare_sql("(SELECT y1 FROM pair)", "(SELECT y2 FROM pair)") + """
SELECT * FROM res"""
