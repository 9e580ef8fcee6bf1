"""Small tables built by the tests; the names and amounts are invented."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

VENTAS_SCHEMA = T.StructType([
    T.StructField("venta_id", T.LongType()),
    T.StructField("archivo", T.StringType()),
    T.StructField("hoja", T.StringType()),
    T.StructField("fecha", T.TimestampNTZType()),
    T.StructField("anio", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("agente", T.StringType()),
    T.StructField("linea_producto", T.StringType()),
    T.StructField("valor_usd", T.DecimalType(18, 4)),
    T.StructField("valor_mn", T.DecimalType(18, 4)),
    T.StructField("cargado_en", T.TimestampNTZType()),
    T.StructField("nota", T.StringType()),
])

RATES_SCHEMA = T.StructType([T.StructField("anio", T.IntegerType()),
                             T.StructField("tipo_cambio", T.DecimalType(9, 4))])

# Yearly exchange rates, local currency per USD, 2018 to 2025.
RATES = [(2018, "19.24"), (2019, "19.26"), (2020, "21.49"), (2021, "20.28"), (2022, "20.13"),
         (2023, "17.81"), (2024, "18.325"), (2025, "20.00")]

# Ten invented sales: (id, date, salesperson, line, USD).
SALES = [
    (1, "2017-06-01", "Ana", "Tintas", "10"),
    (2, "2022-01-15", "Ana", "Tintas", "100"),
    (3, "2022-03-10", "Luis", "Tintas", "40"),
    (4, "2023-01-20", "Ana", "Tintas", "150"),
    (5, "2023-01-25", "Luis", "Resinas", "80"),
    (6, "2023-02-05", "Luis", "Resinas", "200"),
    (7, "2024-01-31", "Ana", "Tintas", "300"),
    (8, "2024-03-12", None, "Tintas", "20"),
    (9, "2024-03-15", "Luis", "Resinas", None),
    (10, None, "Ana", "Resinas", "20"),
]

LOADED = dt.datetime(2025, 1, 1)


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def sales_rows():
    """The invented sales as landed rows; the local amount equals the USD amount."""
    rows = []
    for vid, fecha, agent, line, usd in SALES:
        ts = _ts(fecha)
        amount = None if usd is None else Decimal(usd)
        rows.append((vid, "f.csv", None, ts, ts.year if ts else None, ts.month if ts else None, agent, line,
                     amount, amount, LOADED, None))
    return rows


def ventas(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else sales_rows(), VENTAS_SCHEMA)


def rates(spark):
    return spark.createDataFrame([(y, Decimal(r)) for y, r in RATES], RATES_SCHEMA)


CXC_SCHEMA = T.StructType([T.StructField(n, T.LongType() if n == "documento" else T.StringType()) for n in (
    "documento", "archivo", "hoja", "cliente", "razon_social", "vendedor", "saldo", "estatus", "vencimiento",
    "linea_negocio", "notas", "zona")])

# An invented receivables workbook: the current sheet has a client column, the overdue one does not.
CURRENT = [
    ("Alfa", "Alfa SA", "Ana", "$1,000.00", "VIGENTE", "15/07/2025", None, "Norte"),
    ("Beta", "Beta SA", "Luis", "200", "VIGENTE", "30/06/2025", None, "Sur"),
    ("Alfa", "Alfa SA", "Ana", "-50", "VIGENTE", "29/06/2025", None, "Norte"),
    ("Gama", "Gama SA", "Luis", "70", "VIGENTE", "pendiente", None, "Sur"),
]
OVERDUE = [
    ("Beta", "Luis", "300", "VENCIDA", "31/05/2025", None),
    ("Beta", "Ana", "400", "VENCIDO", "30/05/2025", None),
    ("Gama", None, "500", "vencida", "01/05/2025", None),
    ("Delta", "Luis", "600", "VENCIDA", "31/03/2025", None),
    (None, "Ana", "80", "VENCIDA", "01/01/2025", None),
    ("Delta", "Ana", "800", None, "31/12/2024", None),
]


def cxc_rows():
    rows = []
    for i, (cli, rs, vend, saldo, est, venc, notas, zona) in enumerate(CURRENT):
        rows.append((i + 1, "c.xlsx", "CXC VIGENTES", cli, rs, vend, saldo, est, venc, None, notas, zona))
    for i, (rs, vend, saldo, est, venc, notas) in enumerate(OVERDUE):
        rows.append((i + 11, "c.xlsx", "CXC VENCIDAS", None, rs, vend, saldo, est, venc, None, notas, None))
    return rows


def cxc(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else cxc_rows(), CXC_SCHEMA)


HOJAS_SCHEMA = T.StructType([
    T.StructField("archivo", T.StringType()),
    T.StructField("formato", T.StringType()),
    T.StructField("hoja", T.StringType()),
    T.StructField("hojas", T.ArrayType(T.StringType())),
    T.StructField("fila", T.LongType()),
    T.StructField("celdas", T.ArrayType(T.StringType())),
])


def sheet(archivo, hoja, hojas, rows, formato="xlsx"):
    """Staged rows of one sheet: ``rows`` is a list of cell lists starting at row 0."""
    return [(archivo, formato, hoja, list(hojas), i, list(cells)) for i, cells in enumerate(rows)]


def hojas(spark, rows):
    return spark.createDataFrame(rows, HOJAS_SCHEMA)
