"""Heatmap jobs: period by product-line grids of local-currency sales with growth.

All jobs read current sales (latest version of every sale) and keep dated
rows; ``importe`` is ``valor_mn`` with NULL as 0 and a NULL product line is a
line of its own.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import periods as P
from tablero.operators import heatmap as hm
from tablero.plans.sales import current
from tablero.plans.sql import CURRENT_SALES
from tablero.session import run_dir, shared_root
from tablero.sinks.heatmap_export import export_workbooks
from tablero.sinks.reports import read_part, write_parts

# Default custom range (inclusive, end at midnight), mask bounds, top-N and
# the product lines of the line filter.
RANGE_START = "2019-01-01 00:00:00"
RANGE_END = "2020-12-31 00:00:00"
MASK_LO = 50000
MASK_HI = 2000000
TOP_N = 10
DEFAULT_LINES = ["Tintas Base Agua", "Línea Marina", "Barnices"]

GROWTH_GRAINS = (P.MONTHLY, P.QUARTERLY, P.ANNUAL)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current(spark, tables_dir).select("fecha", "linea_producto", "valor_mn")


def _grid(spark: SparkSession, tables_dir: str, grain: str = P.MONTHLY) -> DataFrame:
    return hm.grid(_sales(spark, tables_dir), grain)


# ---- reference statements -------------------------------------------------

_SLOT = {P.MONTHLY: "month(fecha)", P.QUARTERLY: "quarter(fecha)", P.ANNUAL: "1", P.CUSTOM: "month(fecha)"}
_YY = "lpad(CAST(anio % 100 AS VARCHAR), 2, '0')"
_MM = "lpad(CAST(slot AS VARCHAR), 2, '0')"
_ID = {P.MONTHLY: f"{_YY} || '.' || {_MM}", P.QUARTERLY: f"{_YY} || '.Q' || CAST(slot AS VARCHAR)",
       P.ANNUAL: _YY, P.CUSTOM: f"{_YY} || '.' || {_MM}"}
_LABEL = {
    P.MONTHLY: _ID[P.MONTHLY] + " || ' - ' || strftime(make_date(anio, slot, 1), '%b-%Y')",
    P.QUARTERLY: _ID[P.QUARTERLY] + " || ' - ' || CAST(anio AS VARCHAR) || 'Q' || CAST(slot AS VARCHAR)",
    P.ANNUAL: _ID[P.ANNUAL] + " || ' - ' || CAST(anio AS VARCHAR)",
    P.CUSTOM: _ID[P.CUSTOM] + " || ' - Rango Personalizado'",
}


def _grid_sql(grain: str = P.MONTHLY, where: str = "") -> str:
    """CTEs ``cells`` and ``grid`` of a grain (the reference forms the full product)."""
    return "WITH " + CURRENT_SALES + f""",
rws AS (
  SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST({_SLOT[grain]} AS INTEGER) AS slot,
         linea_producto AS linea, coalesce(valor_mn, 0) AS importe
  FROM cur WHERE fecha IS NOT NULL {where}
), cells AS (SELECT anio, slot, linea, sum(importe) AS importe FROM rws GROUP BY anio, slot, linea),
periods AS (SELECT DISTINCT anio, slot FROM cells),
lines AS (SELECT DISTINCT linea FROM cells),
grid AS (
  SELECT p.anio, p.slot, l.linea, CAST(coalesce(c.importe, 0) AS DECIMAL(28,4)) AS importe
  FROM periods p CROSS JOIN lines l
  LEFT JOIN cells c ON c.anio = p.anio AND c.slot = p.slot AND c.linea IS NOT DISTINCT FROM l.linea
)"""


def _calendar_growth_sql(src: str = "grid") -> str:
    return f"""
gr AS (
  SELECT g.*, p.importe AS importe_previo FROM {src} g
  LEFT JOIN {src} p ON p.linea IS NOT DISTINCT FROM g.linea AND p.slot = g.slot AND p.anio = g.anio - 1
), grw AS (
  SELECT *, CASE WHEN importe_previo <> 0 THEN
              (CAST(importe AS DOUBLE) / CAST(importe_previo AS DOUBLE) - 1) * 100 END AS crecimiento,
            coalesce(importe_previo = 0 AND importe <> 0, false) AS is_new
  FROM gr
)"""


def _top_sql(src: str, value: str, n: int = TOP_N) -> str:
    return f"""
scores AS (SELECT linea, coalesce(sum({value}), 0) AS score FROM {src} GROUP BY linea),
ranked AS (SELECT linea, CAST(row_number() OVER (ORDER BY score DESC, linea ASC NULLS LAST) AS INTEGER) AS rango
           FROM scores),
top AS (SELECT * FROM ranked WHERE rango <= {n})"""


# ---- jobs -------------------------------------------------------------------

def add_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated current sale labelled with its period in the four grains."""
    sales = current(spark, tables_dir).filter(F.col("fecha").isNotNull()).select("venta_id", "fecha")
    grains = F.array(*[F.struct(
        F.lit(g).alias("grano"), F.year("fecha").alias("anio"), P.period_slot(F.col("fecha"), g).alias("slot"),
    ) for g in P.GRAINS])
    long = sales.select("venta_id", F.inline(grains))
    label_id = None
    label = None
    for g in P.GRAINS:
        pid = P.period_id(F.col("anio"), F.col("slot"), g)
        plab = P.period_label(F.col("anio"), F.col("slot"), g)
        label_id = F.when(F.col("grano") == g, pid) if label_id is None else label_id.when(F.col("grano") == g, pid)
        label = F.when(F.col("grano") == g, plab) if label is None else label.when(F.col("grano") == g, plab)
    return long.select("venta_id", "grano", "anio", "slot", label_id.alias("periodo_id"),
                       label.alias("periodo_etiqueta"))


ADD_PERIOD_LABELS_SQL = "WITH " + CURRENT_SALES + ",\n" + ",\n".join(
    f"""g_{g} AS (SELECT venta_id, '{g}' AS grano, CAST(year(fecha) AS INTEGER) AS anio,
         CAST({_SLOT[g]} AS INTEGER) AS slot FROM cur WHERE fecha IS NOT NULL)""" for g in P.GRAINS) + "\n" + \
    "\nUNION ALL\n".join(f"SELECT venta_id, grano, anio, slot, {_ID[g]} AS periodo_id, "
                         f"{_LABEL[g]} AS periodo_etiqueta FROM g_{g}" for g in P.GRAINS)


def filter_date_range(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                      end: str = RANGE_END) -> DataFrame:
    """Current sales inside an inclusive date range ending at midnight."""
    return hm.filter_date_range(current(spark, tables_dir), start, end).select(
        "venta_id", "fecha", "linea_producto", "valor_usd", "valor_mn")


FILTER_DATE_RANGE_SQL = "WITH " + CURRENT_SALES + """
SELECT venta_id, fecha, linea_producto, valor_usd, valor_mn FROM cur
WHERE fecha >= TIMESTAMP '2019-01-01 00:00:00' AND fecha <= TIMESTAMP '2020-12-31 00:00:00'"""


def _matrix(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    return hm.with_labels(_grid(spark, tables_dir, grain), grain).select(
        "anio", "slot", "periodo_id", "periodo_etiqueta", "linea", "importe")


def _matrix_sql(grain: str, where: str = "") -> str:
    return _grid_sql(grain, where) + f"""
SELECT anio, slot, {_ID[grain]} AS periodo_id, {_LABEL[grain]} AS periodo_etiqueta, linea, importe FROM grid"""


def period_line_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly local-currency sales for every observed month x line, zero-filled."""
    return _matrix(spark, tables_dir, P.MONTHLY)


PERIOD_LINE_MATRIX_SQL = _matrix_sql(P.MONTHLY)


def quarterly_line_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly local-currency sales for every observed quarter x line, zero-filled."""
    return _matrix(spark, tables_dir, P.QUARTERLY)


QUARTERLY_LINE_MATRIX_SQL = _matrix_sql(P.QUARTERLY)


def annual_line_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual local-currency sales for every observed year x line, zero-filled."""
    return _matrix(spark, tables_dir, P.ANNUAL)


ANNUAL_LINE_MATRIX_SQL = _matrix_sql(P.ANNUAL)


def custom_range_matrix(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                        end: str = RANGE_END) -> DataFrame:
    """Matrix of a chosen date range, split by month and labelled as a custom range."""
    sales = hm.filter_date_range(_sales(spark, tables_dir), start, end)
    return hm.with_labels(hm.grid(sales, P.CUSTOM), P.CUSTOM).select(
        "anio", "slot", "periodo_id", "periodo_etiqueta", "linea", "importe")


CUSTOM_RANGE_MATRIX_SQL = _matrix_sql(
    P.CUSTOM, "AND fecha >= TIMESTAMP '2019-01-01 00:00:00' AND fecha <= TIMESTAMP '2020-12-31 00:00:00'")


def period_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed months in time order with ids and labels."""
    return hm.period_axis(hm.line_cells(_sales(spark, tables_dir), P.MONTHLY), P.MONTHLY)


PERIOD_AXIS_SQL = _grid_sql(P.MONTHLY) + f"""
SELECT CAST(row_number() OVER (ORDER BY anio, slot) AS INTEGER) AS orden, anio, slot,
       {_ID[P.MONTHLY]} AS periodo_id, {_LABEL[P.MONTHLY]} AS periodo_etiqueta
FROM periods"""


def select_lines(spark: SparkSession, tables_dir: str, lines: list[str] | None = None) -> DataFrame:
    """Grid cells of the chosen lines; every period of the full grid stays."""
    lines = DEFAULT_LINES if lines is None else lines
    return hm.select_lines(_grid(spark, tables_dir), lines).select("anio", "slot", "linea", "importe")


SELECT_LINES_SQL = _grid_sql() + """
SELECT anio, slot, linea, importe FROM grid
WHERE linea IN ('Tintas Base Agua', 'Línea Marina', 'Barnices')"""


def value_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date bounds of the sales and value bounds of the monthly grid."""
    sales = _sales(spark, tables_dir)
    return hm.value_bounds(sales, hm.grid(sales))


VALUE_BOUNDS_SQL = _grid_sql() + """
SELECT (SELECT min(fecha) FROM cur) AS fecha_min, (SELECT max(fecha) FROM cur) AS fecha_max,
       min(importe) AS importe_min, max(importe) AS importe_max
FROM grid"""


def mask_cells(spark: SparkSession, tables_dir: str, lo=MASK_LO, hi=MASK_HI) -> DataFrame:
    """The monthly grid with cells outside ``[lo, hi]`` blanked."""
    return hm.mask_cells(_grid(spark, tables_dir), lo, hi).select(
        "anio", "slot", "linea", "importe", "importe_visible")


_MASKED = """,
masked AS (SELECT *, CASE WHEN importe BETWEEN 50000 AND 2000000 THEN importe END AS importe_visible FROM grid)"""

MASK_CELLS_SQL = _grid_sql() + _MASKED + """
SELECT anio, slot, linea, importe, importe_visible FROM masked"""


def top_lines(spark: SparkSession, tables_dir: str, lo=MASK_LO, hi=MASK_HI, n: int = TOP_N) -> DataFrame:
    """Cells of the lines with the largest visible totals, in rank order."""
    masked = hm.mask_cells(_grid(spark, tables_dir), lo, hi)
    return hm.keep_top_lines(masked, "importe_visible", n).select(
        "rango", "anio", "slot", "linea", "importe_visible")


TOP_LINES_SQL = _grid_sql() + _MASKED + "," + _top_sql("masked", "importe_visible") + """
SELECT t.rango, m.anio, m.slot, m.linea, m.importe_visible
FROM masked m JOIN top t ON t.linea IS NOT DISTINCT FROM m.linea"""


def yoy_growth_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of every cell against one calendar year earlier, for three grains.

    Quarterly and annual cells are rolled up from the monthly cells, which
    are checkpointed to the shared folder, so the sales are read and
    aggregated once and the three grids share that small table.
    """
    shared_root(spark)
    monthly = hm.line_cells(_sales(spark, tables_dir), P.MONTHLY).checkpoint()
    parts = [hm.yoy_growth_calendar(hm.zero_fill(hm.roll_up(monthly, g))).select(F.lit(g).alias("grano"), "*")
             for g in GROWTH_GRAINS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("grano", "anio", "slot", "linea", "importe", "importe_previo", "crecimiento", "is_new")


YOY_GROWTH_CALENDAR_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + _grid_sql(g) + "," + _calendar_growth_sql() +
    f"\nSELECT '{g}' AS grano, anio, slot, linea, importe, importe_previo, crecimiento, is_new FROM grw)"
    for g in GROWTH_GRAINS)


def yoy_growth_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly growth against the latest earlier observed year of the same month."""
    return hm.yoy_growth_observed(_grid(spark, tables_dir)).select(
        "anio", "slot", "linea", "importe", "importe_previo", "crecimiento", "is_new")


YOY_GROWTH_OBSERVED_SQL = _grid_sql() + """,
prev AS (
  SELECT g.anio, g.slot, g.linea, max(p.anio) AS prev_anio FROM grid g
  LEFT JOIN periods p ON p.slot = g.slot AND p.anio < g.anio GROUP BY g.anio, g.slot, g.linea
), gr AS (
  SELECT g.*, q.importe AS importe_previo FROM grid g
  JOIN prev ON prev.anio = g.anio AND prev.slot = g.slot AND prev.linea IS NOT DISTINCT FROM g.linea
  LEFT JOIN grid q ON q.anio = prev.prev_anio AND q.slot = g.slot AND q.linea IS NOT DISTINCT FROM g.linea
)
SELECT anio, slot, linea, importe, importe_previo,
       CASE WHEN importe_previo <> 0 THEN (CAST(importe AS DOUBLE) / CAST(importe_previo AS DOUBLE) - 1) * 100 END
         AS crecimiento,
       coalesce(importe_previo = 0 AND importe <> 0, false) AS is_new
FROM gr"""


def annotate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of every monthly cell."""
    return hm.annotate_cells(hm.yoy_growth_calendar(_grid(spark, tables_dir))).select(
        "anio", "slot", "linea", "etiqueta")


_ETIQUETA = """CASE WHEN is_new THEN 'NEW'
     WHEN crecimiento IS NOT NULL THEN '$' || format('{:,.2f}', round_even(importe, 2)) || chr(10) || '(' ||
       (CASE WHEN crecimiento < 0 AND round_even(CAST(crecimiento AS DECIMAL(38,10)), 1) = 0 THEN '-' ELSE '' END) ||
       format('{:.1f}', round_even(CAST(crecimiento AS DECIMAL(38,10)), 1)) || '%)'
     ELSE '$' || format('{:,.2f}', round_even(importe, 2)) END"""

ANNOTATE_CELLS_SQL = _grid_sql() + "," + _calendar_growth_sql() + f"""
SELECT anio, slot, linea, {_ETIQUETA} AS etiqueta FROM grw"""


def new_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with at least one NEW monthly cell."""
    return hm.new_lines(hm.yoy_growth_calendar(_grid(spark, tables_dir)))


NEW_LINES_SQL = _grid_sql() + "," + _calendar_growth_sql() + """
SELECT linea, count(*) AS celdas_new, arg_min(anio, anio * 100 + slot) AS primer_anio,
       arg_min(slot, anio * 100 + slot) AS primer_mes
FROM grw WHERE is_new GROUP BY linea"""


def _top_growth(sales: DataFrame, n: int = TOP_N) -> DataFrame:
    return hm.yoy_growth_calendar(hm.zero_fill_top_lines(hm.line_cells(sales, P.MONTHLY), n))


def cell_intensity(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Score and class of every cell of the top lines."""
    return hm.cell_intensity(_top_growth(_sales(spark, tables_dir), n)).select(
        "anio", "slot", "linea", "importe", "score", "clase")


_TOP_GROWTH = _grid_sql() + "," + _top_sql("grid", "importe") + """,
tg AS (SELECT g.* FROM grid g JOIN top t ON t.linea IS NOT DISTINCT FROM g.linea),""" + \
    _calendar_growth_sql("tg")

CELL_INTENSITY_SQL = _TOP_GROWTH + """,
b AS (SELECT CAST(min(importe) AS DOUBLE) AS lo, CAST(max(importe) AS DOUBLE) AS hi FROM grw),
s AS (SELECT grw.*, CASE WHEN b.hi = b.lo THEN 0.0 ELSE (CAST(importe AS DOUBLE) - b.lo) / (b.hi - b.lo) END AS score
      FROM grw, b)
SELECT anio, slot, linea, importe, score,
       CASE WHEN is_new THEN 'new' WHEN score > 0.6 THEN 'high' ELSE 'low' END AS clase
FROM s"""


def heatmap_report(sales: DataFrame, n: int = TOP_N, cells: DataFrame | None = None) -> dict[str, DataFrame]:
    """All parts of the monthly heatmap report for the top ``n`` lines.

    Every part derives from the labelled top-line cells with growth (periods
    x ``n`` rows), computed here unless given.
    """
    cells = cells if cells is not None else hm.with_labels(_top_growth(sales, n), P.MONTHLY)
    annotated = hm.annotate_cells(cells)
    return {
        "celdas": annotated.select("anio", "slot", "periodo_id", "periodo_etiqueta", "linea", "importe",
                                   "importe_previo", "crecimiento", "is_new", "etiqueta"),
        "lineas_nuevas": hm.new_lines(cells),
        "intensidad": hm.cell_intensity(cells).select("anio", "slot", "linea", "importe", "score", "clase"),
        "matriz": cells.select("rango", "anio", "slot", "periodo_id", "periodo_etiqueta", "linea", "importe"),
    }


def sales_heatmap_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the heatmap report, write every part, and return the annotated cells.

    Only the top-line cells are persisted; the sales are read once.
    """
    cells = hm.with_labels(_top_growth(_sales(spark, tables_dir)), P.MONTHLY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = write_parts(heatmap_report(None, cells=cells), out_dir or run_dir(spark, "sales_heatmap_report"))
    finally:
        cells.unpersist()
    return read_part(spark, paths, "celdas")


SALES_HEATMAP_REPORT_SQL = _TOP_GROWTH + f"""
SELECT anio, slot, {_ID[P.MONTHLY]} AS periodo_id, {_LABEL[P.MONTHLY]} AS periodo_etiqueta, linea, importe,
       importe_previo, crecimiento, is_new, {_ETIQUETA} AS etiqueta
FROM grw"""


# Product lines the report with options shows by default.
REPORT_LINES = ["Tintas Base Agua", "Resinas Epóxicas", "Barnices", "Solventes", "Línea Marina", "Silicones",
                "Muestras Técnicas", "Kits Reparación"]


def heatmap_options_report(spark: SparkSession, tables_dir: str, grain: str = P.QUARTERLY, start: str | None = "2018-01-01",
                           end: str | None = "2024-12-31", lines: list[str] | None = REPORT_LINES, lo=0, hi=1_000_000,
                           n: int = 5) -> DataFrame:
    """The heatmap with all its options: grain, date range, lines, amount mask, top lines, growth.

    The options apply in that order; growth compares what the mask leaves. ``None``
    leaves a date range, the lines or a mask bound open.
    """
    sales = hm.filter_date_range(_sales(spark, tables_dir), start, end)
    shown = hm.mask_cells(hm.select_lines(hm.grid(sales, grain), lines), lo, hi)
    top = hm.keep_top_lines(shown, "importe_visible", n)
    cells = hm.yoy_growth_calendar(top.drop("importe").withColumnRenamed("importe_visible", "importe"))
    period = {P.QUARTERLY: "trimestre", P.MONTHLY: "mes"}.get(grain, "periodo")
    return cells.select("rango", "anio", F.col("slot").alias(period), "linea", "importe", "importe_previo", "crecimiento", "is_new")


HEATMAP_OPTIONS_REPORT_SQL = "WITH " + CURRENT_SALES + """,
rws AS (
  SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(quarter(fecha) AS INTEGER) AS trimestre, linea_producto AS linea,
         coalesce(valor_mn, 0) AS v
  FROM cur WHERE fecha BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2024-12-31'
), grid AS (
  SELECT p.anio, p.trimestre, l.linea, CAST(coalesce(sum(v), 0) AS DECIMAL(28,4)) AS total
  FROM (SELECT DISTINCT anio, trimestre FROM rws) p CROSS JOIN (SELECT DISTINCT linea FROM rws) l
  LEFT JOIN rws r ON r.anio = p.anio AND r.trimestre = p.trimestre AND r.linea = l.linea
  WHERE l.linea IN (""" + ", ".join(f"'{line}'" for line in REPORT_LINES) + """) GROUP BY ALL
), masked AS (SELECT *, CASE WHEN total BETWEEN 0 AND 1000000 THEN total END AS importe FROM grid),
top AS (SELECT linea, CAST(row_number() OVER (ORDER BY coalesce(sum(importe), 0) DESC, linea) AS INTEGER) AS rango
        FROM masked GROUP BY linea QUALIFY rango <= 5)
SELECT rango, m.anio, m.trimestre, m.linea, m.importe, p.importe AS importe_previo,
       CASE WHEN p.importe <> 0 THEN (CAST(m.importe AS DOUBLE) / CAST(p.importe AS DOUBLE) - 1) * 100 END AS crecimiento,
       coalesce(p.importe = 0 AND m.importe > 0, false) AS is_new
FROM masked m JOIN top USING (linea)
LEFT JOIN masked p ON p.linea = m.linea AND p.trimestre = m.trimestre AND p.anio = m.anio - 1"""


def heatmap_pivot_wide(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The top-line monthly heatmap pivoted wide: one row per period, one column per line.

    The column list is the ranked top-``n`` lines, a list of at most ``n`` names.
    It and the result read the same small checkpointed table of top-line cells.
    """
    shared_root(spark)
    top = hm.zero_fill_top_lines(hm.line_cells(_sales(spark, tables_dir), P.MONTHLY), n)
    cells = hm.with_labels(top, P.MONTHLY).checkpoint()
    ranked = [r["linea"] for r in cells.select("linea", "rango").distinct().orderBy("rango").collect()]
    return hm.pivot_wide(cells, ranked).orderBy("anio", "slot")


def agent_heatmap_cells(sales: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per salesperson: every month they sold in x their top ``n`` lines, zero-filled."""
    cells = (hm.dated_rows(sales, P.MONTHLY, keep=("agente",))
             .groupBy("agente", *hm.KEY).agg(F.sum("importe").cast(hm.AMOUNT).alias("importe")))
    return hm.with_labels(hm.zero_fill_top_lines(cells, n, by=["agente"]), P.MONTHLY)


def heatmap_workbook_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            n: int = TOP_N) -> DataFrame:
    """Export the monthly top-line heatmap, one workbook per salesperson, and return the exported cells.

    Writes ``celdas`` (the exported cells) and ``libros``: the workbooks, and
    ``manifiesto`` with one row per written file.
    """
    out_dir = out_dir or run_dir(spark, "heatmap_workbook_export")
    sales = current(spark, tables_dir).select("agente", "fecha", "linea_producto", "valor_mn")
    cells_path = os.path.join(out_dir, "celdas")
    agent_heatmap_cells(sales, n).write.parquet(cells_path)
    cells = spark.read.parquet(cells_path)
    export_workbooks(cells, os.path.join(out_dir, "libros"), "agente")
    return cells.select("agente", "periodo_etiqueta", "linea", "importe")


HEATMAP_WORKBOOK_EXPORT_SQL = "WITH " + CURRENT_SALES + f""",
rws AS (
  SELECT agente, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS slot,
         linea_producto AS linea, coalesce(valor_mn, 0) AS importe
  FROM cur WHERE fecha IS NOT NULL
), cells AS (SELECT agente, anio, slot, linea, sum(importe) AS importe FROM rws GROUP BY ALL),
periods AS (SELECT DISTINCT agente, anio, slot FROM cells),
scores AS (SELECT agente, linea, sum(importe) AS score FROM cells GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agente ORDER BY score DESC, linea ASC NULLS LAST) AS rango
                       FROM scores) WHERE rango <= 10),
grid AS (
  SELECT p.agente, p.anio, p.slot, t.linea, CAST(coalesce(c.importe, 0) AS DECIMAL(28,4)) AS importe
  FROM periods p JOIN top t ON t.agente IS NOT DISTINCT FROM p.agente
  LEFT JOIN cells c ON c.agente IS NOT DISTINCT FROM p.agente AND c.anio = p.anio AND c.slot = p.slot
                   AND c.linea IS NOT DISTINCT FROM t.linea
)
SELECT agente, {_LABEL[P.MONTHLY]} AS periodo_etiqueta, linea, importe FROM grid"""
