"""Reusable SQL fragments of the reference statements (DuckDB dialect).

The reference statements state what each job returns in plain SQL over the
landed tables registered as views under their names; tests run them with
DuckDB and compare with the Spark jobs.
"""

# Current sales: the latest loaded version of every sale.
CURRENT_SALES = """
cur AS (
  SELECT * FROM ventas
  QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY cargado_en DESC) = 1
)"""

# Current sales with the rate of the sale year, 17.0 when absent or undated.
CONVERTED_SALES = CURRENT_SALES + """,
conv AS (
  SELECT cur.*, CAST(coalesce(r.tipo_cambio, 17.0) AS DECIMAL(9,4)) AS tipo_cambio,
         CAST(cur.valor_usd AS DECIMAL(28,4)) * CAST(coalesce(r.tipo_cambio, 17.0) AS DECIMAL(9,4))
           AS valor_mn_calc
  FROM cur LEFT JOIN tipos_cambio r ON r.anio = year(cur.fecha)
)"""

# Ledger balance: digits and '.' only, decimal rounded half up, 0 otherwise.
CLEAN_SALDO = ("coalesce(TRY_CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DECIMAL(18,4)), "
               "CAST(0 AS DECIMAL(18,4)))")

# Day-first due date (d/M/yyyy, d/M/yy as 20yy, yyyy-MM-dd, optional midnight time).
DUE_DATE = """(CASE
  WHEN regexp_matches({c}, '^([0-9]{{1,2}}/[0-9]{{1,2}}/0000|0000-)') THEN NULL
  WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})([ T]00:00:00)?$') THEN
    TRY_CAST(
      (CASE WHEN length(regexp_extract({c}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})', 3)) = 2
            THEN '20' ELSE '' END)
      || regexp_extract({c}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})', 3) || '-'
      || lpad(regexp_extract({c}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/', 2), 2, '0') || '-'
      || lpad(regexp_extract({c}, '^([0-9]{{1,2}})/', 1), 2, '0') AS DATE)
  WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]00:00:00)?$') THEN
    TRY_CAST(substr({c}, 1, 10) AS DATE)
END)"""


def clean_saldo(column: str) -> str:
    return CLEAN_SALDO.format(c=column)


def due_date(column: str) -> str:
    return DUE_DATE.format(c=column)
