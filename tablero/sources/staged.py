"""Staged sheet rows: choosing sheets, finding header rows, reading csv exports.

Raw export files land as staged rows ``(archivo, formato, hoja, hojas, fila,
celdas)``: one row per sheet row with the cell texts left to right. Which
sheet holds the sales rows and which row is the header are decided per file
from a small per-sheet summary, computed with one partial aggregation over
the rows and joined back; data rows never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.functions.text import null_tokens

CURRENT_SHEET = "CXC VIGENTES"
OVERDUE_SHEET = "CXC VENCIDAS"
LEDGER_SHEETS = [CURRENT_SHEET, OVERDUE_SHEET]

# The sheet of a multi-sheet sales workbook that holds one row per sale.
AGENT_SHEET = "X AGENTE"

# Accounting-system exports put this marker in cell A1 and a three-row banner on top.
BANNER_MARKER = "contpaqi"
BANNER_ROWS = 3

SHEET_KEY = ["archivo", "hoja"]


def _ledger_workbook() -> Column:
    return F.arrays_overlap(F.col("hojas"), F.array(*[F.lit(s) for s in LEDGER_SHEETS]))


def sales_file_rows(staged: DataFrame) -> DataFrame:
    """Rows of sales files: csv exports and workbooks without a ledger sheet."""
    csv = F.col("formato") == "csv"
    xlsx = (F.col("formato") == "xlsx") & ~F.coalesce(_ledger_workbook(), F.lit(False))
    return staged.filter(csv | xlsx)


def _fallback(fallback: list[str] | None) -> Column:
    return F.lit(True) if fallback is None else F.col("hoja").isin(*fallback)


def chosen_sheet(fallback: list[str] | None = None) -> Column:
    """True for rows of the sheet a sales workbook is read from.

    One sheet: that sheet. Otherwise the sheet named exactly ``X AGENTE`` if
    present, else the caller's ``fallback`` sheets (every sheet by default).
    csv rows always qualify.
    """
    hojas = F.col("hojas")
    return ((F.col("formato") == "csv") | (F.size(hojas) == 1)
            | F.when(F.array_contains(hojas, AGENT_SHEET), F.col("hoja") == AGENT_SHEET)
            .otherwise(_fallback(fallback)))


def sales_sheet_rows(staged: DataFrame, fallback: list[str] | None = None) -> DataFrame:
    """Rows of the chosen sheets of sales workbooks, plus every csv row (a row-level filter)."""
    return sales_file_rows(staged).filter(chosen_sheet(fallback))


def select_sales_sheet(staged: DataFrame, fallback: list[str] | None = None) -> DataFrame:
    """One row per chosen ``(archivo, hoja)`` of the sales workbooks, from their sheet lists.

    ``derivar_calendario`` marks the ``X AGENTE`` sheet, whose year and month
    are taken from the sale date.
    """
    books = (sales_file_rows(staged).filter(F.col("formato") == "xlsx")
             .select("archivo", "hojas").distinct())
    hojas = F.col("hojas")
    others = hojas if fallback is None else F.filter(
        hojas, lambda h: F.array_contains(F.array(*[F.lit(x) for x in fallback]), h))
    chosen = (F.when(F.size(hojas) == 1, hojas)
              .when(F.array_contains(hojas, AGENT_SHEET), F.array(F.lit(AGENT_SHEET)))
              .otherwise(others))
    return (books.select("archivo", F.explode(chosen).alias("hoja"))
            .withColumn("derivar_calendario", F.col("hoja") == AGENT_SHEET))


def sheet_summary(rows: DataFrame) -> DataFrame:
    """Per sheet (csv files have ``hoja`` NULL): header row, header cells and data-row count.

    The header is row 3 when a one-sheet workbook's cell A1 contains the
    banner marker in any letter case, else row 0. Cell arrays are read only
    for the candidate header rows (the ``fila`` filter reaches the Parquet
    scan); row counts come from a second aggregation over the narrow key
    columns. Both results have one row per sheet.
    """
    fila = F.col("fila")
    heads = rows.filter(fila.isin(0, BANNER_ROWS)).groupBy(*SHEET_KEY).agg(
        F.max(F.when(fila == 0, F.col("celdas"))).alias("_row0"),
        F.max(F.when(fila == BANNER_ROWS, F.col("celdas"))).alias("_rowb"),
    )
    counts = rows.groupBy(*SHEET_KEY).agg(
        F.max("formato").alias("formato"),
        F.max("hojas").alias("hojas"),
        F.count_if(fila > 0).alias("_after0"),
        F.count_if(fila > BANNER_ROWS).alias("_afterb"),
    )
    c, h = counts.alias("c"), heads.alias("h")
    cond = [F.col("c.archivo") == F.col("h.archivo"), F.col("c.hoja").eqNullSafe(F.col("h.hoja"))]
    summary = c.join(h, cond, "left").select("c.*", "h._row0", "h._rowb")
    a1 = F.lower(F.try_element_at(F.col("_row0"), F.lit(1)))
    banner = ((F.col("formato") == "xlsx") & (F.size("hojas") == 1)
              & F.coalesce(a1.contains(BANNER_MARKER), F.lit(False)))
    return summary.select(
        *SHEET_KEY, "formato", "hojas",
        F.when(banner, F.lit(BANNER_ROWS)).otherwise(F.lit(0)).cast("bigint").alias("fila_encabezado"),
        F.when(banner, F.col("_rowb")).otherwise(F.col("_row0")).alias("encabezado"),
        F.when(banner, F.col("_afterb")).otherwise(F.col("_after0")).cast("bigint").alias("filas_datos"),
    )


def skip_banner(staged: DataFrame) -> DataFrame:
    """Header row, header cells and data-row count of every sales sheet and csv file."""
    return sheet_summary(sales_sheet_rows(staged)).select(
        *SHEET_KEY, "fila_encabezado", "encabezado", "filas_datos")


def data_rows(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Rows after each sheet's header row, with the sheet summary columns attached.

    The summary has one row per sheet; adaptive execution broadcasts it when
    small and otherwise splits a file that holds a large share of the rows.
    """
    r, s = rows.alias("r"), summary.alias("s")
    cond = [F.col("r.archivo") == F.col("s.archivo"), F.col("r.hoja").eqNullSafe(F.col("s.hoja"))]
    joined = r.join(s, cond, "inner")
    return (joined.filter(F.col("r.fila") > F.col("s.fila_encabezado"))
            .select("r.archivo", "r.formato", "r.hoja", "r.fila", "r.celdas",
                    *[F.col(f"s.{c}") for c in summary.columns if c not in ("archivo", "hoja", "formato", "hojas")]))


def read_csv_exports(staged: DataFrame) -> DataFrame:
    """csv exports in long cell form under their header, missing-value tokens as NULL.

    Row 0 is the header; every later row yields one output row per header
    position (a short row gives NULL cells, cells beyond the header are ignored).
    """
    csv = staged.filter(F.col("formato") == "csv")
    headers = csv.filter(F.col("fila") == 0).select("archivo", F.col("celdas").alias("_header"))
    rows = csv.filter(F.col("fila") > 0).join(headers, "archivo", "inner")
    cells = rows.select("archivo", "fila", "celdas", F.posexplode("_header").alias("posicion", "encabezado"))
    return cells.select(
        "archivo", "fila", F.col("posicion").cast("int").alias("posicion"), "encabezado",
        null_tokens(F.try_element_at(F.col("celdas"), F.col("posicion") + 1)).alias("valor"))


def select_ledger_sheets(staged: DataFrame) -> DataFrame:
    """Receivables workbooks: which of the two ledger sheets each has, and its data rows.

    A workbook is accepted only with both sheets.
    """
    books = staged.filter(F.coalesce(_ledger_workbook(), F.lit(False)))
    per_book = books.groupBy("archivo").agg(
        F.max("hojas").alias("hojas"),
        F.count_if((F.col("hoja") == CURRENT_SHEET) & (F.col("fila") > 0)).alias("filas_vigentes"),
        F.count_if((F.col("hoja") == OVERDUE_SHEET) & (F.col("fila") > 0)).alias("filas_vencidas"),
    )
    has_cur = F.array_contains("hojas", CURRENT_SHEET)
    has_ovd = F.array_contains("hojas", OVERDUE_SHEET)
    return per_book.select(
        "archivo", has_cur.alias("tiene_vigentes"), has_ovd.alias("tiene_vencidas"),
        (has_cur & has_ovd).alias("aceptado"),
        F.col("filas_vigentes").cast("bigint"), F.col("filas_vencidas").cast("bigint"))
