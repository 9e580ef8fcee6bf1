"""Jobs over raw spreadsheet files: from files as received to typed tables and reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions import periods as P
from tablero.functions.dates import days_overdue
from tablero.operators import comparison as cmp
from tablero.operators import conform as C
from tablero.operators import heatmap as hm
from tablero.operators import kpi
from tablero.operators import receivables as rx
from tablero.operators.currency import convert_currency
from tablero.plans.receivables import AS_OF
from tablero.plans.sales import DEFAULT_LINE
from tablero.plans.staging import write_typed_ledger, write_typed_sales
from tablero.session import run_dir
from tablero.sinks.reports import read_part, write_parts
from tablero.sources.tables import read_table, tipos_cambio
from tablero.sources.workbooks import read_spreadsheet_files, readable, stage_files


def read_workbook_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Stage every raw .xlsx and .csv file under ``files_dir`` as sheet rows, in parallel."""
    return read_spreadsheet_files(spark, files_dir)


def _staged(spark: SparkSession, tables_dir: str, out_dir: str, whole_dates: bool = False) -> DataFrame:
    """Stage the received files of ``archivos``, told apart by ``ruta``, and list unreadable ones.

    The staged rows are a table from then on.
    """
    files = read_table(spark, tables_dir, "archivos")
    files = files.select(F.col("ruta").alias("archivo"), "contenido", "codificacion").repartition("archivo")
    stage_files(files, whole_dates).write.parquet(f"{out_dir}/hojas")
    staged = spark.read.parquet(f"{out_dir}/hojas")
    staged.where("error is not null").select("archivo", "error").write.parquet(f"{out_dir}/ilegibles")
    return readable(staged)


def load_raw_sales_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the raw sales exports of ``archivos`` into one typed sales table.

    Writes, under ``out_dir``: ``ventas``, ``validacion`` (the role bound per
    sheet), ``rechazadas`` (sheets set aside) and ``ilegibles`` (files that
    cannot be read, with the reason). Returns the typed table as written.
    """
    out_dir = out_dir or run_dir(spark, "load_raw_sales_files")
    written = write_typed_sales(_staged(spark, tables_dir, out_dir), out_dir)
    return written.select(F.col("archivo").alias("ruta"), "hoja", "fila", "fecha", "anio", "mes", "agente",
                          "linea_producto", "valor_usd", "valor_mn")


def heatmap_per_sales_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly product-line grid with yearly growth of each raw sales export in ``archivos``.

    Writes, under ``out_dir``: ``rechazadas`` (sheets left out, with the missing
    roles) and ``ilegibles``.
    """
    out_dir = out_dir or run_dir(spark, "heatmap_per_sales_file")
    rows, rejected = C.heatmap_rows(_staged(spark, tables_dir, out_dir))
    rejected.write.parquet(f"{out_dir}/rechazadas")
    cells = hm.dated_rows(rows, P.MONTHLY, keep=("archivo",)).groupBy("archivo", *hm.KEY)
    grid = hm.zero_fill(cells.agg(F.sum("importe").cast(hm.AMOUNT).alias("importe")), ["archivo"])
    return hm.yoy_growth_calendar(grid, ["archivo"]).select(
        F.col("archivo").alias("ruta"), "anio", F.col("slot").alias("mes"), "linea", "importe", "importe_previo", "crecimiento")


def aging_per_ledger_workbook(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Balance and share per risk bucket of each raw receivables workbook in ``archivos``.

    Writes, under ``out_dir``: ``cartera`` (the typed ledger), ``rechazados``
    (workbooks that lack a sheet or a column) and ``ilegibles``.
    """
    out_dir = out_dir or run_dir(spark, "aging_per_ledger_workbook")
    staged = _staged(spark, tables_dir, out_dir, whole_dates=True)
    ledger = write_typed_ledger(staged, out_dir)
    ledger = ledger.withColumn("dias_vencido", days_overdue(F.col("fecha_vencimiento"), as_of))
    return rx.aging_profile(ledger, ["archivo"]).withColumnRenamed("archivo", "ruta")


PER_FILE = ("archivo",)
LATEST_SALES = 50


def kpi_per_sales_file(spark: SparkSession, tables_dir: str, agent: str | None = None, line: str | None = DEFAULT_LINE,
                       out_dir: str | None = None) -> DataFrame:
    """Salesperson ranking of each raw sales export in ``archivos``, for a chosen salesperson or product line.

    Writes, under ``out_dir``: ``ranking``; ``totales`` and ``totales_filtrados``,
    before and after the choice; ``agente_anio``; ``ultimas_ventas``, the newest
    chosen sales of each file; ``rechazadas`` and ``ilegibles``.
    """
    out_dir = out_dir or run_dir(spark, "kpi_per_sales_file")
    rows, rejected = C.kpi_rows(_staged(spark, tables_dir, out_dir))
    rows = rows.checkpoint()  # parsed once for all parts
    sales = convert_currency(rows, tipos_cambio(spark, tables_dir))
    chosen = kpi.filter_sales(sales, agent, line)
    newest = Window.partitionBy("archivo").orderBy(F.desc_nulls_last("fecha"), "hoja", "fila")
    latest = chosen.withColumn("posicion", F.row_number().over(newest)).where(F.col("posicion") <= LATEST_SALES)
    base = kpi.agent_year_base(chosen, PER_FILE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = write_parts({
            "ranking": kpi.ranking_from_base(base, PER_FILE),
            "totales": kpi.totals_from_base(kpi.agent_year_base(sales, PER_FILE), PER_FILE),
            "totales_filtrados": kpi.totals_from_base(base, PER_FILE),
            "agente_anio": kpi.agent_year_from_base(base, PER_FILE),
            "ultimas_ventas": latest,
            "rechazadas": rejected,
        }, out_dir)
    finally:
        base.unpersist()
    return read_part(spark, paths, "ranking").withColumnRenamed("archivo", "ruta")


def comparison_per_sales_file(spark: SparkSession, tables_dir: str, years: tuple[int, int] = (2023, 2024),
                              out_dir: str | None = None) -> DataFrame:
    """Month-by-month comparison of two years for each raw sales export in ``archivos`` that has both.

    Writes, under ``out_dir``: ``comparacion``, ``matriz`` (year by month),
    ``rechazadas`` and ``ilegibles``.
    """
    out_dir = out_dir or run_dir(spark, "comparison_per_sales_file")
    rows, rejected = C.comparison_rows(_staged(spark, tables_dir, out_dir))
    rows = rows.select("archivo", "anio", "mes", "valor_usd").checkpoint()  # parsed once for all parts
    matrix = cmp.year_month_matrix(rows, PER_FILE)
    complete = matrix.groupBy("archivo").agg(*(F.max((F.col("anio") == year).cast("int")).alias(f"y{n}") for n, year in enumerate(years)))
    compared = cmp.compare_years(rows, *years, PER_FILE).join(complete.where("y0 + y1 = 2"), "archivo", "left_semi")
    paths = write_parts({"comparacion": compared, "matriz": matrix, "rechazadas": rejected}, out_dir)
    return read_part(spark, paths, "comparacion").withColumnRenamed("archivo", "ruta")


def debtor_statements_per_workbook(spark: SparkSession, tables_dir: str, debtor: str | None = None, as_of: str = AS_OF,
                                   out_dir: str | None = None) -> DataFrame:
    """What every debtor, or the chosen one, owes in each raw receivables workbook of ``archivos``.

    Writes, under ``out_dir``: ``estados_cuenta`` (the documents of each debtor,
    latest due date first), ``cartera``, ``rechazados`` and ``ilegibles``.
    """
    out_dir = out_dir or run_dir(spark, "debtor_statements_per_workbook")
    ledger = write_typed_ledger(_staged(spark, tables_dir, out_dir, whole_dates=True), out_dir)
    owed = ledger.where(F.col("deudor") == debtor if debtor is not None else F.col("deudor").isNotNull())
    documents = owed.select("archivo", "deudor", "fecha_vencimiento", "saldo_adeudado", "estatus",
                            days_overdue(F.col("fecha_vencimiento"), as_of).alias("dias_vencido"), "hoja", "fila")
    order = ["archivo", "deudor", F.desc_nulls_last("fecha_vencimiento"), "hoja", "fila"]
    documents.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{out_dir}/estados_cuenta")
    return rx.debtor_balances(owed, as_of, PER_FILE).withColumnRenamed("archivo", "ruta")


def unreadable_files_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per folder and reason, how many raw files of ``archivos`` no report can use, and when the latest arrived.

    A file counts under every reason that holds: ``ilegible``; for receivables
    workbooks ``sin hoja``, ``sin deudor`` and ``sin saldo_adeudado``; for sales
    exports whose every chosen sheet is rejected, ``sin`` with each missing role.
    """
    out_dir = out_dir or run_dir(spark, "unreadable_files_report")
    staged = _staged(spark, tables_dir, out_dir)
    unreadable = spark.read.parquet(f"{out_dir}/ilegibles").select("archivo", F.lit("ilegible").alias("motivo"))
    no_sheet = C.rejected_workbooks(staged).select("archivo", F.lit("sin hoja").alias("motivo"))
    empty = C.incomplete_workbooks(C.ledger_rows(staged, C.ledger_bindings(staged)))
    no_column = empty.select("archivo", F.explode("columnas_faltantes").alias("motivo"))
    sheets = C.sales_bindings(staged).groupBy("archivo").agg(
        F.min(F.size("faltantes")).alias("fewest"), F.array_distinct(F.flatten(F.collect_list("faltantes"))).alias("faltantes"))
    no_role = sheets.where("fewest > 0").select("archivo", F.explode("faltantes").alias("motivo"))
    lacking = no_column.unionByName(no_role).select("archivo", F.concat(F.lit("sin "), "motivo").alias("motivo"))
    reasons = unreadable.unionByName(no_sheet).unionByName(lacking).distinct()
    arrived = read_table(spark, tables_dir, "recepciones").groupBy("archivo_id").agg(F.max("recibido_en").alias("recibido_en"))
    files = read_table(spark, tables_dir, "archivos").select("archivo_id", F.col("ruta").alias("archivo")).join(arrived, "archivo_id", "left")
    folder = F.regexp_extract("archivo", r"(?s)^(.*)/", 1).alias("carpeta")
    return reasons.join(files, "archivo").groupBy(folder, "motivo").agg(
        F.count("*").alias("archivos"), F.max("recibido_en").alias("ultima_recepcion"))
