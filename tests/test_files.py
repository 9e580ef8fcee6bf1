import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablero.operators import conform
from tablero.plans import files
from tablero.sinks.workbooks import xlsx_bytes

# Invented exports: local currency, a damaged text, a missing role, and a receivables text that is no workbook.
EXPORTS = [
    ("a/v.csv", "UTF-8", "Fecha,Linea Producto,Valor USD,Valor MN,Vendedor\n01/05/2023,Uno,1.5,20,Ana\n2024-01-09,Uno,2,30,Ana\n,Uno,1,1,Ana\n".encode()),
    ("b/v.CSV", "ISO-8859-1", "Fecha,L\u00ednea Producto,Valor USD\n2024-02-01,Dos,1e3\n2024-02-02,Dos,7.12345\n".encode("latin-1")),
    ("b/w.csv", "UTF-8", "Fecha,L\u00ednea\n".encode("latin-1")),
    ("c.csv", "UTF-8", b"Fecha,Otra\n2024-01-01,1\n"),
]


@pytest.fixture()
def tables(spark, scratch):
    rows = [(i, path, encoding, content) for i, (path, encoding, content) in enumerate(EXPORTS)]
    schema = "archivo_id long, ruta string, codificacion string, contenido binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/archivos.parquet")
    spark.createDataFrame([(2023, Decimal(20))], "anio int, tipo_cambio decimal(9,4)").write.parquet(f"{scratch}/tipos_cambio.parquet")
    arrivals = [(0, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 2)), (2, dt.datetime(2024, 1, 3))]
    spark.createDataFrame(arrivals, "archivo_id long, recibido_en timestamp_ntz").write.parquet(f"{scratch}/recepciones.parquet")
    return scratch


# Invented receivables workbooks: one complete, one without balances, one without the overdue sheet.
LEDGERS = {
    "k/a.xlsx": [("CXC VIGENTES", [["Cliente", "Saldo", "Vencimiento"], ["Uno", "$10.50", "01/07/2025"], ["Dos", "5", None], [None, "3", None]]),
                 ("CXC VENCIDAS", [["Cliente", "Saldo", "Vencimiento"], ["Uno", "-2", "29/06/2025"], ["Uno", "4", "30/06/2025"]])],
    "k/b.xlsx": [("CXC VIGENTES", [["Cliente", "Saldo"], ["Uno", None]]), ("CXC VENCIDAS", [["Cliente"], ["Uno"]])],
    "c.xlsx": [("CXC VIGENTES", [["Cliente", "Saldo"], ["Uno", "1"]])],
}


@pytest.fixture()
def ledger_tables(spark, tables, tmp_path):
    books = [(name, xlsx_bytes([(sheet, list(enumerate(rows))) for sheet, rows in sheets])) for name, sheets in LEDGERS.items()]
    received = spark.read.parquet(f"{tables}/archivos.parquet")
    more = spark.createDataFrame([(10 + n, path, "UTF-8", bytearray(book)) for n, (path, book) in enumerate(books)], received.schema)
    out = tmp_path / "all"
    received.unionByName(more).write.parquet(f"{out}/archivos.parquet")
    spark.read.parquet(f"{tables}/recepciones.parquet").write.parquet(f"{out}/recepciones.parquet")
    return str(out)


def test_raw_exports_become_typed_sales(spark, tables):
    found = files.load_raw_sales_files(spark, tables, f"{tables}/out").collect()
    rows = sorted((row.ruta, row.fila, str(row.fecha), row.valor_usd, row.valor_mn) for row in found)
    assert rows == [
        ("a/v.csv", 1, "2023-01-05 00:00:00", Decimal("1.5"), Decimal(20)),
        ("a/v.csv", 2, "2024-01-09 00:00:00", Decimal(2), Decimal(30)),
        ("a/v.csv", 3, "None", Decimal(1), Decimal(1)),
        ("b/v.CSV", 1, "2024-02-01 00:00:00", None, None),
        ("b/v.CSV", 2, "2024-02-02 00:00:00", Decimal("7.1235"), None),
    ]
    assert [row.archivo for row in spark.read.parquet(f"{tables}/out/ilegibles").collect()] == ["b/w.csv"]
    assert [row.archivo for row in spark.read.parquet(f"{tables}/out/rechazadas").collect()] == ["c.csv"]


def test_each_export_is_a_heatmap_of_its_own(spark, tables):
    found = files.heatmap_per_sales_file(spark, tables, f"{tables}/map").collect()
    rows = sorted((row.ruta, row.anio, row.mes, row.linea, row.importe, row.importe_previo, row.crecimiento) for row in found)
    assert rows == [
        ("a/v.csv", 2023, 1, "Uno", Decimal(20), None, None),
        ("a/v.csv", 2024, 1, "Uno", Decimal(30), Decimal(20), 50.0),
        ("b/v.CSV", 2024, 2, "Dos", Decimal("7.1235"), None, None),
    ]


def _rows(frame, *columns):
    return sorted((tuple(row) for row in (frame.select(*columns) if columns else frame).collect()), key=repr)


def test_each_export_is_a_kpi_report_of_its_own(spark, tables):
    ranking = files.kpi_per_sales_file(spark, tables, line="Uno", out_dir=f"{tables}/kpi")
    # 1.5 USD at 20, 2 USD and an undated 1 USD at the fallback rate of 17; sums are rounded half even.
    assert _rows(ranking) == [("a/v.csv", 1, "Ana", Decimal(4), Decimal(81), 3)]
    total = _rows(spark.read.parquet(f"{tables}/kpi/totales"), "archivo", "total_usd", "operaciones")
    assert total == [("a/v.csv", Decimal("4.5"), 3), ("b/v.CSV", Decimal("7.1235"), 2)]
    latest = _rows(spark.read.parquet(f"{tables}/kpi/ultimas_ventas"), "posicion", "fila")
    assert latest == [(1, 2), (2, 1), (3, 3)]
    assert _rows(files.kpi_per_sales_file(spark, tables, "Eva", None, f"{tables}/eva")) == []
    everyone = files.kpi_per_sales_file(spark, tables, line=None, out_dir=f"{tables}/todos")
    assert _rows(everyone, "ruta", "ranking", "agente") == [("a/v.csv", 1, "Ana"), ("b/v.CSV", 1, None)]


def test_all_parts_of_a_kpi_report_share_one_parse(spark, tables, monkeypatch):
    parsed, kpi_rows = spark.sparkContext.accumulator(0), conform.kpi_rows

    def counted(staged):
        def seen(amount):
            parsed.add(1)
            return amount

        rows, rejected = kpi_rows(staged)
        return rows.withColumn("valor_usd", F.udf(seen, "decimal(18,4)")("valor_usd")), rejected

    monkeypatch.setattr(conform, "kpi_rows", counted)
    files.kpi_per_sales_file(spark, tables, line="Uno", out_dir=f"{tables}/kpi")
    assert parsed.value == 5


def test_each_export_with_both_years_is_compared(spark, tables):
    found = files.comparison_per_sales_file(spark, tables, out_dir=f"{tables}/cmp")
    assert _rows(found) == [("a/v.csv", 1, Decimal("1.5"), Decimal(2), Decimal("0.5"), 33.33)]
    assert spark.read.parquet(f"{tables}/cmp/matriz").count() == 3
    assert _rows(spark.read.parquet(f"{tables}/cmp/rechazadas"), "archivo", "faltantes") == [("c.csv", ["valor_usd"])]
    assert _rows(files.comparison_per_sales_file(spark, tables, (2022, 2024), f"{tables}/none")) == []


def test_statements_of_each_workbook(spark, ledger_tables):
    found = files.debtor_statements_per_workbook(spark, ledger_tables, out_dir=f"{ledger_tables}/out")
    assert _rows(found) == [
        ("k/a.xlsx", "Dos", 1, Decimal(5), Decimal(0), None),
        ("k/a.xlsx", "Uno", 3, Decimal("16.5"), Decimal(2), dt.date(2025, 7, 1)),
    ]
    assert spark.read.parquet(f"{ledger_tables}/out/estados_cuenta").count() == 4
    assert _rows(files.debtor_statements_per_workbook(spark, ledger_tables, "Dos", out_dir=f"{ledger_tables}/dos"), "deudor") == [("Dos",)]


def test_files_that_no_report_can_use(spark, ledger_tables):
    assert _rows(files.unreadable_files_report(spark, ledger_tables)) == [
        ("", "sin hoja", 1, None), ("", "sin valor_usd", 1, None),
        ("b", "ilegible", 1, dt.datetime(2024, 1, 3)), ("k", "sin saldo_adeudado", 1, None),
    ]
