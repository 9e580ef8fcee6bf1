"""Audit jobs: where the landed tables disagree with themselves, and by how much.

Sales jobs count rows that were landed twice once; ledger jobs count every row,
as the receivables reports do. Jobs that also write tables put them under
``out_dir``, by default a new folder of the shared root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions.dates import parse_due_date
from tablero.functions.text import folded
from tablero.operators import receivables as rx
from tablero.plans.receivables import AS_OF
from tablero.plans.sales import converted, current
from tablero.plans.sql import CONVERTED_SALES, CURRENT_SALES, clean_saldo, due_date
from tablero.session import run_dir
from tablero.sources import tables


def _usd() -> Column:
    return F.coalesce(F.col("valor_usd"), F.lit(0).cast("decimal(18,4)"))


def _landed_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every sale; rows equal in sale and load time are copies."""
    return tables.ventas(spark, tables_dir).dropDuplicates(["venta_id", "cargado_en"])


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each revised sale with the change in amount since the version before."""
    sale = Window.partitionBy("venta_id")
    loads = sale.orderBy("cargado_en")
    return (
        _landed_once(spark, tables_dir)
        .select(
            "venta_id", F.row_number().over(loads).alias("version"), "cargado_en", "archivo", "valor_usd", "valor_mn",
            (F.col("valor_usd") - F.lag("valor_usd").over(loads)).alias("cambio_usd"),
            (F.col("valor_mn") - F.lag("valor_mn").over(loads)).alias("cambio_mn"),
            F.count("*").over(sale).alias("versiones"),
        )
        .where("versiones > 1")
        .drop("versiones")
    )


_LANDED_ONCE = "landed AS (SELECT DISTINCT ON (venta_id, cargado_en) * FROM ventas)"

REVISION_HISTORY_SQL = f"""WITH {_LANDED_ONCE}
SELECT venta_id, CAST(row_number() OVER w AS INTEGER) AS version, cargado_en, archivo, valor_usd, valor_mn,
       valor_usd - lag(valor_usd) OVER w AS cambio_usd, valor_mn - lag(valor_mn) OVER w AS cambio_mn
FROM landed WINDOW w AS (PARTITION BY venta_id ORDER BY cargado_en)
QUALIFY count(*) OVER (PARTITION BY venta_id) > 1"""


def late_loaded_sales(spark: SparkSession, tables_dir: str, days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Per month of sale: rows loaded more than ``days`` days later, and how they restate the month.

    Writes the late rows themselves as ``tardias``.
    """
    before = F.lag(_usd()).over(Window.partitionBy("venta_id").orderBy("cargado_en"))
    late = (
        _landed_once(spark, tables_dir)
        .withColumn("cambio_usd", _usd() - F.coalesce(before, F.lit(0).cast("decimal(18,4)")))
        .where(F.date_diff("cargado_en", "fecha") > days)
    )
    late = _written(late, f"{out_dir or run_dir(spark, 'late_loaded_sales')}/tardias")
    return late.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes")).agg(
        F.count("*").alias("filas_tardias"),
        F.sum("cambio_usd").cast("decimal(29,4)").alias("cambio_usd"),
        F.max("cargado_en").alias("ultima_carga"),
    )


LATE_LOADED_SALES_SQL = f"""WITH {_LANDED_ONCE}, changes AS (
  SELECT *, coalesce(valor_usd, 0) - coalesce(lag(valor_usd) OVER (PARTITION BY venta_id ORDER BY cargado_en), 0) AS cambio
  FROM landed)
SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, count(*) AS filas_tardias,
       CAST(sum(cambio) AS DECIMAL(29,4)) AS cambio_usd, max(cargado_en) AS ultima_carga
FROM changes WHERE date_diff('day', CAST(fecha AS DATE), CAST(cargado_en AS DATE)) > 30 GROUP BY ALL"""


def export_year_mismatch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per export file: sales whose exported year or month disagrees with the sale date.

    Writes the disagreeing sales as ``distintas``.
    """
    sales = _landed_once(spark, tables_dir).withColumns({
        "anio_distinto": F.coalesce(F.col("anio") != F.year("fecha"), F.lit(False)),
        "mes_distinto": F.coalesce(F.col("mes") != F.month("fecha"), F.lit(False)),
        "mes_invalido": F.coalesce(~F.col("mes").between(1, 12), F.lit(False)),
    })
    differs = F.col("anio_distinto") | F.col("mes_distinto") | F.col("mes_invalido")
    sales.where(differs).write.parquet(f"{out_dir or run_dir(spark, 'export_year_mismatch')}/distintas")
    counts = [F.count_if(F.col(name)).alias(name) for name in ("anio_distinto", "mes_distinto", "mes_invalido")]
    per_file = sales.groupBy("archivo").agg(F.count("*").alias("filas"), F.count_if(differs).alias("ventas_distintas"), *counts)
    return per_file.where("ventas_distintas > 0")


EXPORT_YEAR_MISMATCH_SQL = f"""WITH {_LANDED_ONCE}, marked AS (
  SELECT archivo, coalesce(anio <> year(fecha), false) AS a, coalesce(mes <> month(fecha), false) AS m,
         coalesce(mes NOT BETWEEN 1 AND 12, false) AS i FROM landed)
SELECT archivo, count(*) AS filas, count(*) FILTER (a OR m OR i) AS ventas_distintas, count(*) FILTER (a) AS anio_distinto,
       count(*) FILTER (m) AS mes_distinto, count(*) FILTER (i) AS mes_invalido
FROM marked GROUP BY archivo HAVING bool_or(a OR m OR i)"""


def reconcile_local_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale year: exported local-currency amounts against USD converted at the yearly rate."""
    zero = F.lit(0).cast("decimal(38,8)")
    exported = F.coalesce(F.sum("valor_mn"), F.lit(0)).cast("decimal(28,4)")
    calculated = F.coalesce(F.sum("valor_mn_calc"), zero).cast("decimal(38,8)")
    missing = F.coalesce(F.sum(F.when(F.col("valor_mn").isNull(), F.col("valor_mn_calc"))), zero).cast("decimal(38,8)")
    per_year = converted(spark, tables_dir).groupBy(F.year("fecha").alias("anio")).agg(
        exported.alias("total_exportado"), calculated.alias("total_calculado"), missing.alias("sin_exportar"))
    exact = [F.col(name).cast("decimal(37,8)") for name in ("total_exportado", "total_calculado")]
    difference = (exact[0] - exact[1]).cast("decimal(38,8)")
    return per_year.select("anio", "total_exportado", "total_calculado", difference.alias("diferencia"), "sin_exportar")


RECONCILE_LOCAL_CURRENCY_SQL = f"""WITH {CONVERTED_SALES}, years AS (
  SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(coalesce(sum(valor_mn), 0) AS DECIMAL(28,4)) AS e,
         CAST(coalesce(sum(valor_mn_calc), 0) AS DECIMAL(38,8)) AS c,
         CAST(coalesce(sum(valor_mn_calc) FILTER (valor_mn IS NULL), 0) AS DECIMAL(38,8)) AS s
  FROM conv GROUP BY 1)
SELECT anio, e AS total_exportado, c AS total_calculado, CAST(e AS DECIMAL(38,8)) - c AS diferencia, s AS sin_exportar FROM years"""


def split_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salespeople and product lines whose sales are split over several spellings of one name."""
    names = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).alias("valor")) for name in ("agente", "linea_producto")))
    values = (
        current(spark, tables_dir).select(_usd().alias("usd"), F.inline(names)).where("valor is not null")
        .groupBy("dimension", "valor")
        .agg(F.count("*").alias("operaciones"), F.sum("usd").cast("decimal(28,4)").alias("total_usd"))
        .withColumn("clave", folded(F.col("valor")))
        .where("clave <> ''")
    )
    group = Window.partitionBy("dimension", "clave")
    return (
        values.withColumn("total_grupo", F.sum("total_usd").over(group).cast("decimal(38,4)"))
        .withColumn("formas", F.count("*").over(group))
        .where("formas > 1")
        .select("dimension", "clave", "valor", "operaciones", "total_usd", "total_grupo")
    )


def dependent_choice_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product lines sold by each salesperson, and the debtors of the ledger."""
    lines = current(spark, tables_dir).select(F.lit("linea").alias("lista"), "agente", F.col("linea_producto").alias("valor"))
    debtors = rx.with_debtor(tables.cxc_documentos(spark, tables_dir))
    debtors = debtors.select(F.lit("deudor").alias("lista"), F.lit(None).cast("string").alias("agente"), F.col("deudor").alias("valor"))
    return lines.unionByName(debtors).distinct()


DEPENDENT_CHOICE_LISTS_SQL = f"""WITH {CURRENT_SALES}
SELECT DISTINCT 'linea' AS lista, agente, linea_producto AS valor FROM cur
UNION ALL
SELECT DISTINCT 'deudor', NULL, deudor FROM (
  SELECT CASE WHEN count(cliente) OVER (PARTITION BY archivo, hoja) > 0 THEN cliente ELSE razon_social END AS deudor
  FROM cxc_documentos)"""


def receivables_by_business_line(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Balance owed per business line and risk bucket, with the bucket's share of the line."""
    return rx.aging_profile(rx.balances(tables.cxc_documentos(spark, tables_dir), as_of), ["linea_negocio"])


def overdue_definitions(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rows and balance for each combination of the three signs that a receivable is overdue."""
    docs = rx.balances(tables.cxc_documentos(spark, tables_dir))
    return docs.groupBy(
        (F.col("hoja") == rx.OVERDUE_SHEET).alias("por_hoja"),
        F.coalesce(F.col("estatus").contains(rx.OVERDUE_TOKEN), F.lit(False)).alias("por_estatus"),
        (parse_due_date(F.col("vencimiento")) < F.lit(as_of).cast("date")).alias("por_fecha"),
    ).agg(F.count("*").alias("filas"), F.sum("saldo_adeudado").cast("decimal(28,4)").alias("saldo_adeudado"))


OVERDUE_DEFINITIONS_SQL = f"""
SELECT hoja = 'CXC VENCIDAS' AS por_hoja, coalesce(contains(estatus, 'VENCID'), false) AS por_estatus,
       {due_date('vencimiento')} < DATE '2025-06-30' AS por_fecha, count(*) AS filas,
       CAST(sum({clean_saldo('saldo')}) AS DECIMAL(28,4)) AS saldo_adeudado
FROM cxc_documentos GROUP BY ALL"""


def ledger_overcount(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Documents counted more than once, and how much they inflate the total owed.

    Writes, as ``cartera``, a ledger with every document once: from the overdue
    sheet if it stands there, else from the current one.
    """
    docs = rx.balances(tables.cxc_documentos(spark, tables_dir))
    overdue = F.col("hoja") == rx.OVERDUE_SHEET
    first = Window.partitionBy("documento").orderBy(overdue.desc(), "archivo")
    once = docs.withColumn("_lugar", F.row_number().over(first)).where("_lugar = 1").drop("_lugar")
    once.write.parquet(f"{out_dir or run_dir(spark, 'ledger_overcount')}/cartera")
    real = F.coalesce(F.max(F.when(overdue, F.col("saldo_adeudado"))), F.max("saldo_adeudado"))
    counted = docs.groupBy("documento").agg(
        F.count("*").alias("filas"), (F.count_distinct("hoja") > 1).alias("en_ambas_hojas"),
        F.sum("saldo_adeudado").cast("decimal(28,4)").alias("saldo_contado"), real.alias("saldo_real"))
    excess = (F.col("saldo_contado") - F.col("saldo_real")).cast("decimal(29,4)")
    return counted.where("filas > 1").withColumn("exceso", excess)


LEDGER_OVERCOUNT_SQL = f"""WITH docs AS (SELECT documento, hoja, {clean_saldo('saldo')} AS saldo FROM cxc_documentos), sums AS (
  SELECT documento, count(*) AS filas, count(DISTINCT hoja) > 1 AS en_ambas_hojas, CAST(sum(saldo) AS DECIMAL(28,4)) AS saldo_contado,
         coalesce(max(saldo) FILTER (hoja = 'CXC VENCIDAS'), max(saldo)) AS saldo_real
  FROM docs GROUP BY documento HAVING count(*) > 1)
SELECT *, CAST(saldo_contado - saldo_real AS DECIMAL(29,4)) AS exceso FROM sums"""


def stale_current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sales that the maintained table ``ventas_actuales`` lacks or holds in an older version."""
    held = tables.read_table(spark, tables_dir, "ventas_actuales").select(
        "venta_id", F.col("cargado_en").alias("cargado_mantenido"), F.col("valor_usd").alias("usd_mantenido"))
    landed = tables.ventas(spark, tables_dir).select("venta_id", "cargado_en", "valor_usd").join(held, "venta_id", "left")
    missed = landed.where("cargado_mantenido is null or cargado_en > cargado_mantenido").distinct()
    return missed.groupBy("venta_id", "cargado_mantenido", "usd_mantenido").agg(
        F.max("cargado_en").alias("cargado_nuevo"), F.max_by("valor_usd", "cargado_en").alias("usd_nuevo"),
        F.count("*").alias("cargas_posteriores"),
    ).select("venta_id", "cargado_mantenido", "cargado_nuevo", "usd_mantenido", "usd_nuevo", "cargas_posteriores")


STALE_CURRENT_TABLE_SQL = """WITH loads AS (SELECT DISTINCT venta_id, cargado_en, valor_usd FROM ventas)
SELECT l.venta_id, a.cargado_en AS cargado_mantenido, max(l.cargado_en) AS cargado_nuevo, a.valor_usd AS usd_mantenido,
       arg_max_null(l.valor_usd, l.cargado_en) AS usd_nuevo, count(*) AS cargas_posteriores
FROM loads l LEFT JOIN ventas_actuales a USING (venta_id)
WHERE a.cargado_en IS NULL OR l.cargado_en > a.cargado_en GROUP BY l.venta_id, a.cargado_en, a.valor_usd"""


def debtors_across_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total owed per real debtor, over all short and legal names that the ledger sheets use for it."""
    return rx.debtors_across_names(tables.cxc_documentos(spark, tables_dir))


DEBTORS_ACROSS_NAMES_SQL = f"""WITH RECURSIVE docs AS (
  SELECT CASE WHEN trim(cliente, ' ') <> '' THEN cliente END AS c,
         CASE WHEN trim(razon_social, ' ') <> '' THEN razon_social END AS r, {clean_saldo('saldo')} AS saldo FROM cxc_documentos),
names AS (SELECT c AS name FROM docs WHERE c IS NOT NULL UNION SELECT r FROM docs WHERE r IS NOT NULL),
links AS (SELECT c AS a, r AS b FROM docs WHERE c <> r UNION SELECT r, c FROM docs WHERE c <> r),
reached AS (SELECT name, name AS other FROM names UNION SELECT name, b FROM reached JOIN links ON other = a),
debtors AS (SELECT name, min(other) AS first FROM reached GROUP BY name),
named AS (SELECT first, count(*) AS nombres, coalesce(min(name) FILTER (name IN (SELECT c FROM docs)), min(name)) AS deudor
  FROM debtors GROUP BY first)
SELECT deudor, nombres, count(*) AS filas, CAST(sum(saldo) AS DECIMAL(28,4)) AS saldo_adeudado
FROM docs JOIN debtors ON name = coalesce(c, r) JOIN named USING (first) GROUP BY first, deudor, nombres"""


def kpi_report_changes(
    spark: SparkSession, tables_dir: str, first_run: str = "2024-12-31 00:00:00", second_run: str = "2025-03-31 00:00:00"
) -> DataFrame:
    """Why the salesperson totals of the KPI report changed between two runs.

    A run knows the rows loaded up to its time and counts the latest version of
    each sale. The change is split into sales that the first run did not know
    and revisions of those it did, moves to another salesperson included.
    """
    first, second = (F.lit(run).cast("timestamp_ntz") for run in (first_run, second_run))
    version = F.struct("cargado_en", "agente", _usd().alias("usd"))
    sales = tables.ventas(spark, tables_dir).where(F.col("cargado_en") <= second).groupBy("venta_id").agg(
        F.max(F.when(F.col("cargado_en") <= first, version)).alias("antes"), F.max(version).alias("despues"))
    none, unknown = F.lit(0).cast("decimal(18,4)"), F.col("antes").isNull()

    def counted(agente: str, *amounts: Column) -> Column:
        names = ("usd_antes", "usd_despues", "por_nuevas")
        return F.struct(F.col(agente).alias("agente"), *(amount.alias(name) for name, amount in zip(names, amounts, strict=True)))

    before = counted("antes.agente", F.col("antes.usd"), none, none)
    after = counted("despues.agente", none, F.col("despues.usd"), F.when(unknown, F.col("despues.usd")).otherwise(none))
    entries = sales.select(F.inline(F.when(unknown, F.array(after)).otherwise(F.array(before, after))))
    totals = entries.groupBy("agente").agg(
        *(F.sum(name).cast("decimal(28,4)").alias(name) for name in ("usd_antes", "usd_despues", "por_nuevas")))
    revised = F.col("usd_despues") - F.col("usd_antes") - F.col("por_nuevas")
    return totals.withColumn("por_revisiones", revised.cast("decimal(30,4)"))


KPI_REPORT_CHANGES_SQL = """WITH known AS (
  SELECT run, venta_id, agente, coalesce(valor_usd, 0) AS usd
  FROM ventas JOIN (VALUES (1, TIMESTAMP '2024-12-31'), (2, TIMESTAMP '2025-03-31')) runs(run, until) ON cargado_en <= until
  QUALIFY row_number() OVER (PARTITION BY run, venta_id ORDER BY cargado_en DESC) = 1),
totals AS (
  SELECT agente, coalesce(sum(usd) FILTER (run = 1), 0) AS antes, coalesce(sum(usd) FILTER (run = 2), 0) AS despues,
         coalesce(sum(usd) FILTER (run = 2 AND venta_id NOT IN (SELECT venta_id FROM known WHERE run = 1)), 0) AS nuevas
  FROM known GROUP BY agente)
SELECT agente, CAST(antes AS DECIMAL(28,4)) AS usd_antes, CAST(despues AS DECIMAL(28,4)) AS usd_despues,
       CAST(nuevas AS DECIMAL(28,4)) AS por_nuevas, CAST(despues - antes - nuevas AS DECIMAL(30,4)) AS por_revisiones
FROM totals"""
