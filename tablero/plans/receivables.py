"""Receivables jobs over the landed ``cxc_documentos`` table.

Every document row counts, repeats included. Aging is measured against a
snapshot date passed as ``as_of``, never the wall clock.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import buckets
from tablero.functions.dates import days_overdue as _days, parse_due_date
from tablero.functions.numbers import clean_money as _clean, signed_money
from tablero.operators import receivables as rx
from tablero.plans.sql import clean_saldo, due_date
from tablero.session import run_dir
from tablero.sinks.reports import read_part, write_parts
from tablero.sources import tables

# Snapshot date of the receivables ledger, and the debtor the statement shows.
AS_OF = "2025-06-30"
DEFAULT_DEBTOR = "Mezquite"


def docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.cxc_documentos(spark, tables_dir)


def typed_ledger(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return rx.ledger(docs(spark, tables_dir), as_of)


# Reference fragments: balance, due date, days and debtor per row.
_LEDGER = f"""
led AS (
  SELECT d.*, {clean_saldo('d.saldo')} AS saldo_adeudado,
         {due_date('d.vencimiento')} AS fecha_vencimiento
  FROM cxc_documentos d
), led2 AS (
  SELECT *, CAST(DATE '2025-06-30' - fecha_vencimiento AS INTEGER) AS dias_vencido FROM led
), sheets AS (
  SELECT archivo, hoja, bool_or(cliente IS NOT NULL) AS has_cliente FROM cxc_documentos GROUP BY archivo, hoja
), ledger AS (
  SELECT l.*, CASE WHEN s.has_cliente THEN l.cliente ELSE l.razon_social END AS deudor
  FROM led2 l JOIN sheets s ON s.archivo = l.archivo AND s.hoja = l.hoja
)"""


def clean_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct typed balance with its unsigned and signed cleaned values."""
    texts = docs(spark, tables_dir).select("saldo").filter(F.col("saldo").isNotNull()).distinct()
    return texts.select("saldo", _clean(F.col("saldo")).alias("saldo_adeudado"),
                        signed_money(F.col("saldo")).alias("saldo_firmado"))


CLEAN_MONEY_SQL = f"""
WITH t AS (SELECT DISTINCT saldo FROM cxc_documentos WHERE saldo IS NOT NULL),
v AS (SELECT saldo, {clean_saldo('saldo')} AS saldo_adeudado,
             regexp_replace(saldo, '[\\s$]', '', 'g') AS compact FROM t)
SELECT saldo, saldo_adeudado,
       CASE WHEN starts_with(compact, '-') OR (starts_with(compact, '(') AND ends_with(compact, ')'))
            THEN -saldo_adeudado ELSE saldo_adeudado END AS saldo_firmado
FROM v"""


def parse_due_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct due-date text with its day-first parsed date."""
    texts = docs(spark, tables_dir).select("vencimiento").filter(F.col("vencimiento").isNotNull()).distinct()
    return texts.select("vencimiento", parse_due_date(F.col("vencimiento")).alias("fecha_vencimiento"))


PARSE_DUE_DATES_SQL = f"""
SELECT vencimiento, {due_date('vencimiento')} AS fecha_vencimiento
FROM (SELECT DISTINCT vencimiento FROM cxc_documentos WHERE vencimiento IS NOT NULL)"""


def days_overdue(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every distinct parsed due date with its days overdue as of the snapshot."""
    dates = (docs(spark, tables_dir).select(parse_due_date(F.col("vencimiento")).alias("fecha_vencimiento"))
             .filter(F.col("fecha_vencimiento").isNotNull()).distinct())
    return dates.withColumn("dias_vencido", _days(F.col("fecha_vencimiento"), as_of))


DAYS_OVERDUE_SQL = f"""
WITH d AS (SELECT DISTINCT {due_date('vencimiento')} AS fecha_vencimiento FROM cxc_documentos)
SELECT fecha_vencimiento, CAST(DATE '2025-06-30' - fecha_vencimiento AS INTEGER) AS dias_vencido
FROM d WHERE fecha_vencimiento IS NOT NULL"""


def _bucket_values(spark: SparkSession, tables_dir: str, as_of: str, edges: list[int],
                   labels: list[str]) -> DataFrame:
    days = (docs(spark, tables_dir)
            .select(_days(parse_due_date(F.col("vencimiento")), as_of).alias("dias_vencido")).distinct())
    ordinal = buckets.bucket_ord(F.col("dias_vencido"), edges)
    return days.select("dias_vencido", ordinal.alias("bucket_ord"),
                       buckets.bucket_label(ordinal, labels).alias("bucket"))


def risk_bucket(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every distinct days-overdue value with its risk bucket."""
    return _bucket_values(spark, tables_dir, as_of, buckets.RISK_EDGES, buckets.RISK_LABELS)


def _bucket_sql(edges: list[int], labels: list[str]) -> str:
    cases = " ".join(f"WHEN dias_vencido <= {e} THEN {i}" for i, e in enumerate(edges))
    cases += f" WHEN dias_vencido > {edges[-1]} THEN {len(edges)}"
    names = ", ".join(f"'{x}'" for x in labels)
    return f"""
WITH d AS (SELECT DISTINCT CAST(DATE '2025-06-30' - {due_date('vencimiento')} AS INTEGER) AS dias_vencido
           FROM cxc_documentos),
b AS (SELECT dias_vencido, CASE {cases} END AS bucket_ord FROM d)
SELECT dias_vencido, bucket_ord, [{names}][bucket_ord + 1] AS bucket FROM b"""


RISK_BUCKET_SQL = _bucket_sql(buckets.RISK_EDGES, buckets.RISK_LABELS)


def agent_bucket(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every distinct days-overdue value with its salesperson-split bucket."""
    return _bucket_values(spark, tables_dir, as_of, buckets.AGENT_EDGES, buckets.AGENT_LABELS)


AGENT_BUCKET_SQL = _bucket_sql(buckets.AGENT_EDGES, buckets.AGENT_LABELS)


def conform_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents with the per-sheet debtor name."""
    return rx.conform_ledger(docs(spark, tables_dir))


CONFORM_LEDGER_SQL = f"""
WITH {_LEDGER.strip()}
SELECT documento, archivo, hoja, deudor, vendedor, saldo, estatus, vencimiento, linea_negocio FROM ledger"""


def union_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sheets of each workbook appended, keeping only the columns both carry."""
    return rx.union_ledgers(docs(spark, tables_dir))


UNION_LEDGERS_SQL = """
WITH flags AS (
  SELECT archivo, """ + ",\n         ".join(
    f"bool_or(hoja = 'CXC VIGENTES' AND {c} IS NOT NULL) AND bool_or(hoja = 'CXC VENCIDAS' AND {c} IS NOT NULL) "
    f"AS k_{c}" for c in rx.LEDGER_COLUMNS) + """
  FROM cxc_documentos GROUP BY archivo
)
SELECT d.documento, d.archivo,
       CASE d.hoja WHEN 'CXC VIGENTES' THEN 'VIGENTE' WHEN 'CXC VENCIDAS' THEN 'VENCIDA' END AS origen,
       """ + ",\n       ".join(f"CASE WHEN f.k_{c} THEN d.{c} END AS {c}" for c in rx.LEDGER_COLUMNS) + """
FROM cxc_documentos d JOIN flags f ON f.archivo = d.archivo"""


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook and column: kept when any row has a value, with the non-NULL count."""
    return rx.column_presence(docs(spark, tables_dir))


DROP_EMPTY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT archivo, '{c}' AS columna, count({c}) > 0 AS conservada, count({c}) AS no_nulos "
    f"FROM cxc_documentos GROUP BY archivo" for c in rx.LEDGER_COLUMNS)


def receivables_total(spark: SparkSession, tables_dir: str, debtor: str | None = None) -> DataFrame:
    """Total balance owed and number of documents."""
    if debtor is None:
        return rx.receivables_total(rx.balances(docs(spark, tables_dir)))
    return rx.receivables_total(typed_ledger(spark, tables_dir), debtor)


RECEIVABLES_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum({clean_saldo('saldo')}), 0) AS DECIMAL(28,4)) AS saldo_total, count(*) AS documentos
FROM cxc_documentos"""


def overdue_by_status(spark: SparkSession, tables_dir: str, token: str = rx.OVERDUE_TOKEN) -> DataFrame:
    """Balance whose status marks it overdue, and its share of the total."""
    return rx.overdue_by_status(rx.balances(docs(spark, tables_dir)), token)


OVERDUE_BY_STATUS_SQL = f"""
WITH b AS (SELECT estatus, {clean_saldo('saldo')} AS s FROM cxc_documentos),
a AS (SELECT CAST(coalesce(sum(CASE WHEN contains(estatus, 'VENCID') THEN s END), 0) AS DECIMAL(28,4)) AS v,
             sum(s) AS t FROM b)
SELECT v AS saldo_vencido, CASE WHEN t <> 0 THEN CAST(v AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS porcentaje
FROM a"""


def overdue_by_date(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Balance past its due date as of the snapshot."""
    return rx.overdue_by_date(rx.balances(docs(spark, tables_dir), as_of))


OVERDUE_BY_DATE_SQL = f"""
WITH {_LEDGER.strip()}
SELECT CAST(coalesce(sum(CASE WHEN dias_vencido > 0 THEN saldo_adeudado END), 0) AS DECIMAL(28,4))
         AS saldo_vencido
FROM led2"""


def aging_profile(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Balance and share in each of the six risk buckets."""
    return rx.aging_profile(rx.balances(docs(spark, tables_dir), as_of))


_RISK_CASE = " ".join(f"WHEN dias_vencido <= {e} THEN {i}" for i, e in enumerate(buckets.RISK_EDGES)) + \
    f" WHEN dias_vencido > {buckets.RISK_EDGES[-1]} THEN {len(buckets.RISK_EDGES)}"
_RISK_NAMES = ", ".join(f"'{x}'" for x in buckets.RISK_LABELS)

AGING_PROFILE_SQL = f"""
WITH {_LEDGER.strip()},
b AS (SELECT saldo_adeudado, CASE {_RISK_CASE} END AS bucket_ord FROM led2),
ords AS (SELECT CAST(i AS INTEGER) AS bucket_ord FROM range(0, 6) t(i)),
tot AS (SELECT sum(saldo_adeudado) AS t FROM led2)
SELECT o.bucket_ord, [{_RISK_NAMES}][o.bucket_ord + 1] AS bucket,
       CAST(coalesce(sum(b.saldo_adeudado), 0) AS DECIMAL(28,4)) AS saldo_adeudado,
       CASE WHEN (SELECT t FROM tot) <> 0 THEN
         CAST(coalesce(sum(b.saldo_adeudado), 0) AS DOUBLE) / CAST((SELECT t FROM tot) AS DOUBLE) * 100 END
         AS porcentaje
FROM ords o LEFT JOIN b ON b.bucket_ord = o.bucket_ord
GROUP BY o.bucket_ord"""


def receivables_summary(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One row: total owed, largest debtor and its balance, balance past due."""
    return rx.receivables_summary(typed_ledger(spark, tables_dir, as_of))


RECEIVABLES_SUMMARY_SQL = f"""
WITH {_LEDGER.strip()},
per AS (SELECT deudor, sum(saldo_adeudado) AS s FROM ledger WHERE deudor IS NOT NULL GROUP BY deudor),
top AS (SELECT deudor, s FROM per ORDER BY s DESC, deudor LIMIT 1)
SELECT CAST(coalesce(sum(saldo_adeudado), 0) AS DECIMAL(28,4)) AS saldo_total,
       (SELECT deudor FROM top) AS mayor_deudor,
       CAST((SELECT s FROM top) AS DECIMAL(28,4)) AS saldo_mayor_deudor,
       CAST(coalesce(sum(CASE WHEN dias_vencido > 0 THEN saldo_adeudado END), 0) AS DECIMAL(28,4))
         AS saldo_vencido
FROM ledger"""


def agent_aging_matrix(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Balance per salesperson in five aging buckets with a total."""
    return rx.agent_aging_matrix(rx.balances(docs(spark, tables_dir), as_of))


_AGENT_COLS = ",\n       ".join(
    f"CAST(coalesce(sum(CASE WHEN {cond} THEN saldo_adeudado END), 0) AS DECIMAL(28,4)) AS {name}"
    for name, cond in zip(rx.AGENT_BUCKET_COLUMNS, [
        "dias_vencido <= 0", "dias_vencido BETWEEN 1 AND 30", "dias_vencido BETWEEN 31 AND 60",
        "dias_vencido BETWEEN 61 AND 90", "dias_vencido > 90"]))

_AGENT_MATRIX = f"""
WITH {_LEDGER.strip()},
m AS (
  SELECT vendedor,
       {_AGENT_COLS}
  FROM led2 WHERE vendedor IS NOT NULL GROUP BY vendedor
)"""

AGENT_AGING_MATRIX_SQL = _AGENT_MATRIX + """
SELECT *, CAST(por_vencer + d1_30 + d31_60 + d61_90 + d91_mas AS DECIMAL(28,4)) AS total FROM m"""


def cumulative_aging(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Running balance per salesperson across the five aging buckets."""
    return rx.cumulative_aging(rx.agent_aging_matrix(rx.balances(docs(spark, tables_dir), as_of)))


CUMULATIVE_AGING_SQL = _AGENT_MATRIX + """,
l AS (
  SELECT vendedor, 0 AS bucket_ord, 'Por vencer' AS bucket, por_vencer AS saldo FROM m
  UNION ALL SELECT vendedor, 1, '1-30 días', d1_30 FROM m
  UNION ALL SELECT vendedor, 2, '31-60 días', d31_60 FROM m
  UNION ALL SELECT vendedor, 3, '61-90 días', d61_90 FROM m
  UNION ALL SELECT vendedor, 4, '>90 días', d91_mas FROM m
)
SELECT vendedor, CAST(bucket_ord AS INTEGER) AS bucket_ord, bucket, saldo,
       CAST(coalesce(sum(saldo) OVER (PARTITION BY vendedor ORDER BY bucket_ord
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(28,4)) AS acumulado_antes,
       CAST(sum(saldo) OVER (PARTITION BY vendedor ORDER BY bucket_ord
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,4)) AS acumulado_despues
FROM l"""


def top_debtors(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The debtors owing most."""
    return rx.top_debtors(typed_ledger(spark, tables_dir), n)


TOP_DEBTORS_SQL = f"""
WITH {_LEDGER.strip()},
per AS (SELECT deudor, CAST(sum(saldo_adeudado) AS DECIMAL(28,4)) AS saldo_adeudado
        FROM ledger WHERE deudor IS NOT NULL GROUP BY deudor)
SELECT CAST(row_number() OVER (ORDER BY saldo_adeudado DESC, deudor) AS INTEGER) AS rango, deudor, saldo_adeudado
FROM per ORDER BY saldo_adeudado DESC, deudor LIMIT 5"""


def debtor_statement(spark: SparkSession, tables_dir: str, debtor: str = DEFAULT_DEBTOR,
                     as_of: str = AS_OF) -> DataFrame:
    """One debtor's documents, latest due date first."""
    return rx.debtor_statement(typed_ledger(spark, tables_dir, as_of), debtor)


DEBTOR_STATEMENT_SQL = f"""
WITH {_LEDGER.strip()}
SELECT documento, fecha_vencimiento, saldo_adeudado, estatus, dias_vencido
FROM ledger WHERE deudor = 'Mezquite'"""


def conform_ledger_documents(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Write the typed ledger table and return it as written."""
    ledger = rx.ledger(docs(spark, tables_dir), as_of).drop("hoja")
    path = out_dir or run_dir(spark, "conform_ledger_documents")
    ledger.write.parquet(path)
    return spark.read.parquet(path)


CONFORM_LEDGER_DOCUMENTS_SQL = f"""
WITH {_LEDGER.strip()}
SELECT documento, archivo,
       CASE hoja WHEN 'CXC VIGENTES' THEN 'VIGENTE' WHEN 'CXC VENCIDAS' THEN 'VENCIDA' END AS origen,
       deudor, vendedor, saldo_adeudado, estatus, fecha_vencimiento, dias_vencido, linea_negocio
FROM ledger"""


def receivables_report(ledger_df: DataFrame, debtor: str | None = None, top_n: int = 5,
                       base: DataFrame | None = None) -> dict[str, DataFrame]:
    """All parts of the receivables report over a typed ledger.

    Every part but the debtor statement reads the small per-debtor,
    per-salesperson, per-bucket aggregate ``base`` (computed here when not
    given), so the ledger rows are scanned once.
    """
    base = base if base is not None else rx.ledger_base(ledger_df)
    rows = rx.base_as_rows(base)
    matrix = rx.agent_aging_matrix(rows)
    parts = {
        "aging": rx.aging_profile(rows),
        "total": rx.receivables_total_from_base(base),
        "vencido_estatus": rx.overdue_by_status(rows),
        "vencido_fecha": rx.overdue_by_date(rows),
        "top_deudores": rx.top_debtors(rows, top_n),
        "matriz_vendedor": matrix,
        "acumulado_vendedor": rx.cumulative_aging(matrix),
        "resumen": rx.receivables_summary(rows),
    }
    if debtor is not None:
        parts["estado_cuenta"] = rx.debtor_statement(ledger_df, debtor)
    return parts


def receivables_aging_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                             out_dir: str | None = None, debtor: str | None = None) -> DataFrame:
    """Run the receivables report, write every part, and return the aging profile.

    With ``debtor``, the part ``estado_cuenta`` has that debtor's documents.

    Only the per-debtor, per-salesperson, per-bucket aggregate is persisted.
    """
    ledger = typed_ledger(spark, tables_dir, as_of)
    base = rx.ledger_base(ledger).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = write_parts(receivables_report(ledger, debtor, base=base),
                            out_dir or run_dir(spark, "receivables_aging_report"))
    finally:
        base.unpersist()
    return read_part(spark, paths, "aging")


RECEIVABLES_AGING_REPORT_SQL = AGING_PROFILE_SQL
