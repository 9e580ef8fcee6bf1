"""Ingestion jobs over staged sheet rows (``hojas``): from raw exports to typed tables.

Jobs that land tables write them under a fresh run folder of the shared root
(``spark.checkpoint.dir``) or under ``out_dir``, and return what was written.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions.dates import parse_sales_timestamp
from tablero.functions.numbers import decimal_or_zero, plain_decimal, whole_number
from tablero.operators import conform as C
from tablero.plans.sql import due_date
from tablero.session import run_dir
from tablero.sources import staged as S
from tablero.sources import tables



def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.hojas(spark, tables_dir)


# ---- reference statements -------------------------------------------------------

_SNAKE = ("regexp_replace(strip_accents(replace(trim(lower({c})), ' ', '_')), '[^\\x00-\\x7F]', '', 'g')")
_FOLD = "regexp_replace(strip_accents(lower(trim({c}))), '[^\\x00-\\x7F]', '', 'g')"

_SALES_ROWS = """
sales_rows AS (
  SELECT * FROM hojas
  WHERE formato = 'csv'
     OR (formato = 'xlsx' AND NOT list_has_any(hojas, ['CXC VIGENTES', 'CXC VENCIDAS'])
         AND (len(hojas) = 1 OR CASE WHEN list_contains(hojas, 'X AGENTE') THEN hoja = 'X AGENTE' ELSE true END))
)"""


def _summary_sql(rows: str) -> str:
    return f"""
raw_summ AS (
  SELECT archivo, hoja, max(formato) AS formato, max(hojas) AS hojas,
         max(celdas) FILTER (WHERE fila = 0) AS r0, max(celdas) FILTER (WHERE fila = 3) AS r3,
         count(*) FILTER (WHERE fila > 0) AS a0, count(*) FILTER (WHERE fila > 3) AS a3
  FROM {rows} GROUP BY archivo, hoja
), summ AS (
  SELECT archivo, hoja, formato,
         CASE WHEN b THEN 3 ELSE 0 END::BIGINT AS fila_encabezado,
         CASE WHEN b THEN r3 ELSE r0 END AS encabezado,
         CASE WHEN b THEN a3 ELSE a0 END::BIGINT AS filas_datos
  FROM (SELECT *, coalesce(formato = 'xlsx' AND len(hojas) = 1 AND contains(lower(r0[1]), 'contpaqi'), false) AS b
        FROM raw_summ)
), hcells AS (
  SELECT archivo, hoja, CAST(generate_subscripts(encabezado, 1) - 1 AS INTEGER) AS posicion,
         unnest(encabezado) AS original
  FROM summ
), named AS (
  SELECT *, CASE WHEN occ = 1 THEN base ELSE base || '_' || CAST(occ AS VARCHAR) END AS nombre
  FROM (SELECT *, row_number() OVER (PARTITION BY archivo, hoja, base ORDER BY posicion) AS occ
        FROM (SELECT *, coalesce({_SNAKE.format(c='original')}, '') AS base FROM hcells))
), dedup AS (
  SELECT *, row_number() OVER (PARTITION BY archivo, hoja, nombre ORDER BY posicion) = 1 AS conservada FROM named
), names AS (
  SELECT archivo, hoja, list(nombre ORDER BY posicion) AS nombres FROM dedup GROUP BY archivo, hoja
)"""


def _bind_sql(role: C.Role, names: str = "nombres") -> str:
    aliases = "[" + ", ".join(f"'{a}'" for a in role.aliases) + "]"
    if role.mode == "leftmost":
        return f"list_filter({names}, lambda n: list_contains({aliases}, n))[1]"
    return f"list_filter({aliases}, lambda a: list_contains({names}, a))[1]"


# ---- jobs ----------------------------------------------------------------------

def select_sales_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheets of each sales workbook that hold the sales rows."""
    return S.select_sales_sheet(_staged(spark, tables_dir))


SELECT_SALES_SHEET_SQL = """
WITH books AS (
  SELECT DISTINCT archivo, hojas FROM hojas
  WHERE formato = 'xlsx' AND NOT list_has_any(hojas, ['CXC VIGENTES', 'CXC VENCIDAS'])
), chosen AS (
  SELECT archivo, unnest(CASE WHEN len(hojas) = 1 THEN hojas
                              WHEN list_contains(hojas, 'X AGENTE') THEN ['X AGENTE'] ELSE hojas END) AS hoja
  FROM books
)
SELECT archivo, hoja, hoja = 'X AGENTE' AS derivar_calendario FROM chosen"""


def skip_banner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header row of every sales sheet and csv file, skipping accounting-system banners."""
    return S.skip_banner(_staged(spark, tables_dir))


SKIP_BANNER_SQL = "WITH " + _SALES_ROWS + "," + _summary_sql("sales_rows") + """
SELECT archivo, hoja, fila_encabezado, encabezado, filas_datos FROM summ"""


def read_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """csv exports in long cell form under their header."""
    return S.read_csv_exports(_staged(spark, tables_dir))


READ_CSV_EXPORTS_SQL = """
WITH csv AS (SELECT * FROM hojas WHERE formato = 'csv'),
hdr AS (SELECT archivo, celdas AS h FROM csv WHERE fila = 0),
cells AS (
  SELECT c.archivo, c.fila, c.celdas, CAST(generate_subscripts(h.h, 1) - 1 AS INTEGER) AS posicion,
         unnest(h.h) AS encabezado
  FROM csv c JOIN hdr h ON h.archivo = c.archivo WHERE c.fila > 0
)
SELECT archivo, fila, posicion, encabezado,
       CASE WHEN celdas[posicion + 1] IN ('NA', 'N/A', 'null', '') THEN NULL ELSE celdas[posicion + 1] END AS valor
FROM cells"""


def select_ledger_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivables workbooks accepted when they hold both ledger sheets."""
    return S.select_ledger_sheets(_staged(spark, tables_dir))


SELECT_LEDGER_SHEETS_SQL = """
SELECT archivo,
       list_contains(max(hojas), 'CXC VIGENTES') AS tiene_vigentes,
       list_contains(max(hojas), 'CXC VENCIDAS') AS tiene_vencidas,
       list_contains(max(hojas), 'CXC VIGENTES') AND list_contains(max(hojas), 'CXC VENCIDAS') AS aceptado,
       count(*) FILTER (WHERE hoja = 'CXC VIGENTES' AND fila > 0) AS filas_vigentes,
       count(*) FILTER (WHERE hoja = 'CXC VENCIDAS' AND fila > 0) AS filas_vencidas
FROM hojas WHERE list_has_any(hojas, ['CXC VIGENTES', 'CXC VENCIDAS'])
GROUP BY archivo"""


def _all_sheets_summary(staged: DataFrame) -> DataFrame:
    return S.sheet_summary(staged)


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell of every staged sheet in the snake, fold and lower styles."""
    return C.header_cells(_all_sheets_summary(_staged(spark, tables_dir)))


NORMALIZE_HEADERS_SQL = "WITH " + _summary_sql("hojas") + f"""
SELECT archivo, hoja, posicion, original, {_SNAKE.format(c='original')} AS snake,
       {_FOLD.format(c='original')} AS fold, trim(lower(original)) AS lower
FROM hcells"""


def dedupe_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique column names per staged sheet."""
    return C.dedupe_headers(C.header_cells(_all_sheets_summary(_staged(spark, tables_dir))))


DEDUPE_HEADERS_SQL = "WITH " + _summary_sql("hojas") + """
SELECT archivo, hoja, posicion, nombre, conservada FROM dedup"""


def _sales_named(staged: DataFrame) -> DataFrame:
    return C.named_sheets(S.sheet_summary(S.sales_sheet_rows(staged)))


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header bound to each report role in every sales sheet and csv file."""
    return C.resolve_columns(_sales_named(_staged(spark, tables_dir)))


RESOLVE_COLUMNS_SQL = "WITH " + _SALES_ROWS + "," + _summary_sql("sales_rows") + ",\nbound AS (\n" + \
    "\n  UNION ALL\n".join(
        f"  SELECT s.archivo, s.hoja, '{perfil}' AS perfil, '{role.name}' AS rol, "
        f"{_bind_sql(role, 'coalesce(n.nombres, [])')} AS columna "
        f"FROM summ s LEFT JOIN names n ON n.archivo = s.archivo AND n.hoja IS NOT DISTINCT FROM s.hoja"
        for perfil, roles in C.PROFILES.items() for role in roles) + "\n)\nSELECT * FROM bound"


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales sheet and report profile, the missing required roles."""
    return C.validate_inputs(C.resolve_columns(_sales_named(_staged(spark, tables_dir))))


VALIDATE_INPUTS_SQL = RESOLVE_COLUMNS_SQL.replace("\nSELECT * FROM bound", """,
have AS (SELECT archivo, hoja, perfil, list(rol) FILTER (WHERE columna IS NOT NULL) AS h
         FROM bound GROUP BY archivo, hoja, perfil),
h2 AS (SELECT archivo, hoja, perfil, coalesce(h, []) AS h FROM have),
miss AS (
  SELECT archivo, hoja, perfil,
    CASE perfil
      WHEN 'kpi' THEN [CASE WHEN NOT list_contains(h, 'fecha') THEN 'fecha' END,
                       CASE WHEN NOT list_contains(h, 'valor_usd') THEN 'valor_usd' END]
      WHEN 'heatmap' THEN [CASE WHEN NOT list_contains(h, 'fecha') THEN 'fecha' END,
                           CASE WHEN NOT list_contains(h, 'linea') THEN 'linea' END,
                           CASE WHEN NOT list_contains(h, 'importe') THEN 'importe' END]
      ELSE [CASE WHEN NOT list_contains(h, 'valor_usd') THEN 'valor_usd' END,
            CASE WHEN NOT (list_contains(h, 'fecha') OR (list_contains(h, 'anio') AND list_contains(h, 'mes')))
                 THEN (CASE WHEN NOT list_contains(h, 'fecha') THEN 'fecha' END) END,
            CASE WHEN NOT (list_contains(h, 'fecha') OR (list_contains(h, 'anio') AND list_contains(h, 'mes')))
                 THEN (CASE WHEN NOT list_contains(h, 'anio') THEN 'anio' END) END,
            CASE WHEN NOT (list_contains(h, 'fecha') OR (list_contains(h, 'anio') AND list_contains(h, 'mes')))
                 THEN (CASE WHEN NOT list_contains(h, 'mes') THEN 'mes' END) END]
    END AS l
  FROM h2
)
SELECT archivo, hoja, perfil, list_filter(l, lambda x: x IS NOT NULL) AS faltantes,
       len(list_filter(l, lambda x: x IS NOT NULL)) = 0 AS ok
FROM miss""")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct amount, year or month text of the sales exports, read as numbers.

    Missing-value tokens are texts that do not parse.
    """
    texts = (C.header_cells_of(_staged(spark, tables_dir), C.NUMERIC_HEADERS)
             .filter(F.col("texto").isNotNull()).distinct())
    t = F.col("texto")
    return texts.select("texto", plain_decimal(t).alias("valor"), decimal_or_zero(t).alias("valor_o_cero"),
                        whole_number(t).alias("entero"))


def _header_texts_sql(names: tuple[str, ...]) -> str:
    in_list = ", ".join(f"'{n}'" for n in names)
    return f"""
wanted AS (
  SELECT archivo, hoja, list(posicion + 1) AS ps FROM hcells
  WHERE {_SNAKE.format(c='original')} IN ({in_list}) GROUP BY archivo, hoja
), texts AS (
  SELECT unnest(list_transform(w.ps, lambda p: r.celdas[p])) AS texto
  FROM sales_rows r JOIN summ s ON s.archivo = r.archivo AND s.hoja IS NOT DISTINCT FROM r.hoja
  JOIN wanted w ON w.archivo = r.archivo AND w.hoja IS NOT DISTINCT FROM r.hoja
  WHERE r.fila > s.fila_encabezado
)"""


_PLAIN = "regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?')"

COERCE_NUMERIC_SQL = "WITH " + _SALES_ROWS + "," + _summary_sql("sales_rows") + "," + \
    _header_texts_sql(C.NUMERIC_HEADERS) + f""",
d AS (SELECT DISTINCT texto FROM texts WHERE texto IS NOT NULL),
v AS (SELECT texto, CASE WHEN {_PLAIN.format(t='texto')} THEN TRY_CAST(texto AS DECIMAL(18,4)) END AS valor FROM d)
SELECT texto, valor, coalesce(valor, CAST(0 AS DECIMAL(18,4))) AS valor_o_cero,
       CASE WHEN regexp_full_match(texto, '-?[0-9]+(\\.0+)?') THEN TRY_CAST(valor AS INTEGER) END AS entero
FROM v"""


def parse_sales_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct sales date text with its month-first timestamp."""
    texts = (C.header_cells_of(_staged(spark, tables_dir), ("fecha",))
             .filter(F.col("texto").isNotNull()).distinct())
    return texts.select("texto", parse_sales_timestamp(F.col("texto")).alias("fecha"))


_SALES_TS = """(CASE
  WHEN regexp_matches({t}, '^([0-9]{{1,2}}/[0-9]{{1,2}}/0000|0000-)') THEN NULL
  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} || ' 00:00:00' AS TIMESTAMP)
  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({t} AS TIMESTAMP)
  WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN
    TRY_CAST(regexp_extract({t}, '/([0-9]{{4}})$', 1) || '-' ||
             lpad(regexp_extract({t}, '^([0-9]{{1,2}})/', 1), 2, '0') || '-' ||
             lpad(regexp_extract({t}, '^[0-9]{{1,2}}/([0-9]{{1,2}})/', 1), 2, '0') || ' 00:00:00' AS TIMESTAMP)
END)"""

PARSE_SALES_DATES_SQL = "WITH " + _SALES_ROWS + "," + _summary_sql("sales_rows") + "," + \
    _header_texts_sql(("fecha",)) + f"""
SELECT texto, {_SALES_TS.format(t='texto')} AS fecha FROM (SELECT DISTINCT texto FROM texts WHERE texto IS NOT NULL)"""


def load_sales_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn every staged sales export into one typed sales table.

    Writes, under ``out_dir``: ``validacion`` (the role bound per sheet and
    the missing required roles), ``rechazadas`` (sheets set aside) and
    ``ventas`` (typed rows, partitioned by year). Returns the typed table as
    written.
    """
    written = write_typed_sales(_staged(spark, tables_dir), out_dir or run_dir(spark, "load_sales_exports"))
    return written.select("archivo", "hoja", "fila", "fecha", "anio", "mes", "agente", "linea_producto", "valor_usd")


def write_typed_sales(staged: DataFrame, out_dir: str) -> DataFrame:
    """Write the validation report, the rejected sheets and the typed sales of staged rows; return the sales."""
    bindings = C.sales_bindings(staged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = C.validation_report(bindings)
        report.write.parquet(os.path.join(out_dir, "validacion"))
        (report.filter(~F.col("ok")).select("archivo", "hoja", "faltantes")
         .write.parquet(os.path.join(out_dir, "rechazadas")))
        # Few files per year; adaptive execution splits a heavy year over several tasks.
        (C.typed_sales(staged, bindings).hint("rebalance", "anio")
         .write.partitionBy("anio").parquet(os.path.join(out_dir, "ventas")))
    finally:
        bindings.unpersist()
    return staged.sparkSession.read.parquet(os.path.join(out_dir, "ventas"))


_SALES_BIND = ",\n".join(
    f"  {_bind_sql(r, 'coalesce(n.nombres, [])')} AS c_{r.name}" for r in C.SALES_ROLES)

LOAD_SALES_EXPORTS_SQL = "WITH " + _SALES_ROWS + "," + _summary_sql("sales_rows") + f""",
b AS (
  SELECT s.*,
{_SALES_BIND}
  FROM summ s LEFT JOIN names n ON n.archivo = s.archivo AND n.hoja IS NOT DISTINCT FROM s.hoja
), p AS (
  SELECT b.*, n.nombres FROM b LEFT JOIN names n ON n.archivo = b.archivo AND n.hoja IS NOT DISTINCT FROM b.hoja
  WHERE c_fecha IS NOT NULL AND c_valor_usd IS NOT NULL
), cells AS (
  SELECT r.archivo, r.hoja, r.fila, """ + ", ".join(
    f"CASE WHEN r.celdas[list_position(p.nombres, p.c_{x.name})] IN ('NA', 'N/A', 'null', '') THEN NULL "
    f"ELSE r.celdas[list_position(p.nombres, p.c_{x.name})] END AS {x.name}" for x in C.SALES_ROLES) + f"""
  FROM sales_rows r JOIN p ON p.archivo = r.archivo AND p.hoja IS NOT DISTINCT FROM r.hoja
  WHERE r.fila > p.fila_encabezado
), typed AS (
  SELECT archivo, hoja, fila, {_SALES_TS.format(t='fecha')} AS ts, anio AS anio_t, mes AS mes_t, agente,
         linea_producto,
         CASE WHEN {_PLAIN.format(t='valor_usd')} THEN TRY_CAST(valor_usd AS DECIMAL(18,4)) END AS valor_usd
  FROM cells
), nums AS (
  SELECT *, CASE WHEN {_PLAIN.format(t='anio_t')} THEN TRY_CAST(anio_t AS DECIMAL(18,4)) END AS anio_d,
            CASE WHEN {_PLAIN.format(t='mes_t')} THEN TRY_CAST(mes_t AS DECIMAL(18,4)) END AS mes_d
  FROM typed
)
SELECT archivo, hoja, fila, ts AS fecha,
       CASE WHEN hoja = 'X AGENTE' THEN CAST(year(ts) AS INTEGER)
            WHEN anio_d = floor(anio_d) THEN TRY_CAST(anio_d AS INTEGER) END AS anio,
       CASE WHEN hoja = 'X AGENTE' THEN CAST(month(ts) AS INTEGER)
            WHEN mes_d = floor(mes_d) AND mes_d BETWEEN 1 AND 12 THEN TRY_CAST(mes_d AS INTEGER) END AS mes,
       agente, linea_producto, valor_usd
FROM nums"""


def load_receivables_workbooks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn staged receivables workbooks into one typed ledger; see ``write_typed_ledger``."""
    return write_typed_ledger(_staged(spark, tables_dir), out_dir or run_dir(spark, "load_receivables_workbooks"))


def write_typed_ledger(staged: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed ledger of staged receivables workbooks and return it as written.

    Writes, under ``out_dir``: ``cartera`` (the ledger) and ``rechazados``
    (workbooks set aside, with the sheets or columns they lack).
    """
    rows = C.ledger_rows(staged, C.ledger_bindings(staged)).checkpoint()
    rejected = C.rejected_workbooks(staged).unionByName(C.incomplete_workbooks(rows), allowMissingColumns=True)
    rejected.write.parquet(os.path.join(out_dir, "rechazados"))
    C.typed_ledger(rows).write.parquet(os.path.join(out_dir, "cartera"))
    return staged.sparkSession.read.parquet(os.path.join(out_dir, "cartera"))


_LEDGER_ROWS = """
books AS (
  SELECT archivo FROM hojas WHERE list_has_any(hojas, ['CXC VIGENTES', 'CXC VENCIDAS']) GROUP BY archivo
  HAVING list_contains(max(hojas), 'CXC VIGENTES') AND list_contains(max(hojas), 'CXC VENCIDAS')
), led_rows AS (
  SELECT h.*, 0 AS dummy FROM hojas h JOIN books USING (archivo) WHERE hoja IN ('CXC VIGENTES', 'CXC VENCIDAS')
)"""

LOAD_RECEIVABLES_WORKBOOKS_SQL = "WITH " + _LEDGER_ROWS + "," + _summary_sql("led_rows") + """,
b AS (
  SELECT s.archivo, s.hoja, n.nombres,
""" + ",\n".join(f"    {_bind_sql(r, 'n.nombres')} AS c_{r.name}" for r in C.LEDGER_ROLES) + """
  FROM summ s JOIN names n ON n.archivo = s.archivo AND n.hoja = s.hoja
), b2 AS (
  SELECT *, CASE WHEN c_cliente IS NOT NULL THEN c_cliente ELSE c_razon_social END AS c_deudor FROM b
), common AS (
  SELECT archivo, """ + ", ".join(f"bool_and(c_{r} IS NOT NULL) AS k_{r}" for r in C.LEDGER_OUTPUT_ROLES) + """
  FROM b2 GROUP BY archivo
), cells AS (
  SELECT r.archivo, r.hoja, r.fila, """ + ", ".join(
    f"CASE WHEN k.k_{x} THEN r.celdas[list_position(b2.nombres, b2.c_{x})] END AS {x}"
    for x in C.LEDGER_OUTPUT_ROLES) + """
  FROM led_rows r JOIN b2 ON b2.archivo = r.archivo AND b2.hoja = r.hoja JOIN common k ON k.archivo = r.archivo
  WHERE r.fila > 0
)
SELECT archivo, hoja, fila, CASE WHEN hoja = 'CXC VIGENTES' THEN 'VIGENTE' ELSE 'VENCIDA' END AS origen,
       deudor, vendedor, """ + \
    "coalesce(TRY_CAST(regexp_replace(saldo_adeudado, '[^0-9.]', '', 'g') AS DECIMAL(18,4)), 0) AS saldo_adeudado," + \
    """ estatus, """ + due_date("fecha_vencimiento") + \
    """ AS fecha_vencimiento, linea_negocio
FROM cells
QUALIFY count(deudor) OVER (PARTITION BY archivo) > 0 AND count(cells.saldo_adeudado) OVER (PARTITION BY archivo) > 0"""
