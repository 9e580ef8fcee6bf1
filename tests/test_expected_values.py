"""Results worked out by hand from the small invented tables of ``fixtures``."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tablero.functions import periods as P
from tablero.operators import comparison, kpi
from tablero.operators import heatmap as hm
from tablero.operators.current import current_sales
from tablero.operators.receivables import ledger
from tablero.operators.scorecard import agent_scorecard
from tablero.plans.comparison import comparison_report
from tablero.plans.heatmap import heatmap_report
from tablero.plans.staging import write_typed_sales
from tablero.sinks.reports import write_parts
from tests import fixtures as fx


@pytest.fixture()
def sales(spark):
    return current_sales(fx.ventas(spark))


def _rows(df, *columns):
    """Rows as a set of tuples; none may repeat."""
    rows = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_dimension_values(sales):
    assert _rows(kpi.dimension_values(sales)) == {
        ("anio", "2017", 1), ("anio", "2022", 2), ("anio", "2023", 3), ("anio", "2024", 4),
        ("agente", "Ana", 1), ("agente", "Luis", 2), ("agente", None, 3),
        ("linea_producto", "Resinas", 1), ("linea_producto", "Tintas", 2),
    }


def test_calendar_of_dated_undated_and_misexported_sales(spark):
    rows = [list(r) for r in fx.sales_rows()]
    rows[6][4], rows[6][5] = 2025, 13  # exported under the next year and month 13
    got = _rows(kpi.add_calendar(fx.ventas(spark, [rows[1], rows[6], rows[9]])),
                "venta_id", "anio_fecha", "mes_fecha", "trimestre", "anio_export", "mes_export")
    assert got == {(2, 2022, 1, 1, 2022, 1), (7, 2024, 1, 1, 2025, None), (10, None, None, None, None, None)}


def test_missing_dimensions_get_a_label(sales):
    labels = {r.venta_id: (r.agente, r.linea_producto) for r in kpi.stringify_dimensions(sales, "sin dato").collect()}
    assert labels[8] == ("sin dato", "Tintas") and labels[9] == ("Luis", "Resinas")


def test_complete_sales_need_a_year_and_an_amount(sales):
    assert {r.venta_id for r in kpi.complete_sales(sales).collect()} == {1, 2, 3, 4, 5, 6, 7, 8}


def test_monthly_sales(sales):
    assert _rows(comparison.monthly_sales(sales), "anio", "mes", "valor_usd") == {
        (2017, 6, 10), (2022, 1, 100), (2022, 3, 40), (2023, 1, 230), (2023, 2, 200), (2024, 1, 300), (2024, 3, 20)}


def test_value_bounds_include_zero_filled_cells(sales):
    assert _rows(hm.value_bounds(sales, hm.grid(sales, P.MONTHLY))) == {
        (dt.datetime(2017, 6, 1), dt.datetime(2024, 3, 15), 0, 300)}


def test_new_lines(sales):
    growth = hm.yoy_growth_calendar(hm.grid(sales, P.MONTHLY))
    assert _rows(hm.new_lines(growth)) == {("Resinas", 1, 2023, 1)}


def test_cell_intensity(sales):
    growth = hm.yoy_growth_calendar(hm.grid(sales, P.MONTHLY))
    cells = {(r.anio, r.slot, r.linea): (r.score, r.clase) for r in hm.cell_intensity(growth).collect()}
    assert len(cells) == 14
    assert cells[2024, 1, "Tintas"] == (1.0, "high")
    assert cells[2023, 2, "Resinas"] == (pytest.approx(2 / 3), "high")
    assert cells[2023, 1, "Resinas"] == (pytest.approx(80 / 300), "new")
    assert cells[2023, 1, "Tintas"] == (0.5, "low")
    assert cells[2022, 1, "Resinas"] == (0.0, "low")


def test_agent_scorecard(spark, sales):
    assert _rows(agent_scorecard(sales, ledger(fx.cxc(spark), "2025-06-30"))) == {
        ("Ana", 580, 5, 2330, 1330), ("Luis", 320, 4, 1170, 900)}


def test_wide_pivot(sales):
    cells = hm.with_labels(hm.grid(sales, P.MONTHLY), P.MONTHLY)
    assert _rows(hm.pivot_wide(cells, ["Tintas", "Resinas"]), "anio", "slot", "Tintas", "Resinas") == {
        (2017, 6, 10, 0), (2022, 1, 100, 0), (2022, 3, 40, 0), (2023, 1, 150, 80), (2023, 2, 0, 200),
        (2024, 1, 300, 0), (2024, 3, 20, 0)}


def test_wide_pivot_of_lines_that_differ_in_case_can_be_written(spark, scratch):
    rows = [(2024, 1, "24.01", "x", line, Decimal(n)) for n, line in enumerate(["Tintas", "TINTAS", None, "null", "Anio"])]
    cells = spark.createDataFrame(rows, "anio int, slot int, periodo_id string, periodo_etiqueta string, linea string, "
                                        "importe decimal(28,4)")
    path = os.path.join(scratch, "wide")
    hm.pivot_wide(cells, [r[4] for r in rows]).write.parquet(path)
    row = spark.read.parquet(path).first()
    assert row.asDict() == {"anio": 2024, "slot": 1, "periodo_id": "24.01", "periodo_etiqueta": "x", "Tintas": 0,
                            "TINTAS (2)": 1, "null": 2, "null (2)": 3, "Anio (2)": 4}


def test_written_heatmap_parts(spark, sales, scratch):
    paths = write_parts(heatmap_report(sales, 1), scratch)
    assert _rows(spark.read.parquet(paths["lineas_nuevas"])) == set()
    scores = spark.read.parquet(paths["intensidad"])
    assert _rows(scores.where("anio = 2024"), "slot", "linea", "importe", "clase") == {
        (1, "Tintas", 300, "high"), (3, "Tintas", 20, "low")}


def test_written_comparison_series(spark, sales, scratch):
    paths = write_parts(comparison_report(sales, 2022), scratch)
    series = _rows(spark.read.parquet(paths["serie_comparacion"]).where("mes = 1"), "variable", "valor")
    assert series == {("2022", 100.0), ("2023", 230.0), ("Diferencia", 130.0), ("% Variación", 130.0)}


def test_written_validation_and_rejected_sheets(spark, scratch):
    # Two invented exports; the second has no date column.
    staged = fx.hojas(spark, fx.sheet("a.csv", None, [], [["Fecha", "Año", "Mes", "Agente", "Línea producto", "Valor USD"],
                                                          ["03/04/2024", "2024", "3", "Ana", "Tintas", "5"]], "csv")
                      + fx.sheet("b.csv", None, [], [["Año", "Agente", "Línea producto", "Valor USD"],
                                                     ["2024", "Ana", "Tintas", "5"]], "csv"))
    assert write_typed_sales(staged, scratch).count() == 1
    checked = {r.archivo: r.ok for r in spark.read.parquet(os.path.join(scratch, "validacion")).collect()}
    assert checked == {"a.csv": True, "b.csv": False}
    rejected = {r.archivo: list(r.faltantes) for r in spark.read.parquet(os.path.join(scratch, "rechazadas")).collect()}
    assert list(rejected) == ["b.csv"] and "fecha" in rejected["b.csv"]


def test_a_result_folder_is_never_replaced(spark, sales, scratch):
    write_parts({"ventas": sales}, scratch)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_parts({"ventas": sales.limit(0)}, scratch)
    assert spark.read.parquet(os.path.join(scratch, "ventas")).count() == 10
