from decimal import Decimal

from tablero.functions import periods as P
from tablero.operators import heatmap as hm
from tablero.operators.current import current_sales
from tests import fixtures as fx


def _sales(spark):
    return current_sales(fx.ventas(spark))


def test_monthly_grid_is_every_observed_period_by_line(spark):
    grid = hm.grid(_sales(spark), P.MONTHLY)
    assert grid.count() == 14
    assert grid.agg({"importe": "sum"}).collect()[0][0] == Decimal("900")


def test_grid_total_equals_dated_total(spark):
    sales = _sales(spark)
    for grain in (P.MONTHLY, P.QUARTERLY, P.ANNUAL):
        total = hm.grid(sales, grain).agg({"importe": "sum"}).collect()[0][0]
        assert total == Decimal("900")


def test_calendar_and_observed_growth(spark):
    grid = hm.grid(_sales(spark), P.MONTHLY)
    cal = {(r.anio, r.slot, r.linea): r for r in hm.yoy_growth_calendar(grid).collect()}
    obs = {(r.anio, r.slot, r.linea): r for r in hm.yoy_growth_observed(grid).collect()}
    assert cal[(2023, 1, "Tintas")].crecimiento == 50.0
    assert cal[(2023, 1, "Resinas")].is_new
    assert cal[(2024, 1, "Tintas")].crecimiento == 100.0
    assert cal[(2024, 1, "Resinas")].crecimiento == -100.0
    assert cal[(2024, 3, "Tintas")].importe_previo is None
    assert obs[(2024, 3, "Tintas")].crecimiento == -50.0


def test_annual_growth(spark):
    grid = hm.grid(_sales(spark), P.ANNUAL)
    cal = {(r.anio, r.linea): r for r in hm.yoy_growth_calendar(grid).collect()}
    assert round(cal[(2023, "Tintas")].crecimiento, 2) == 7.14
    assert cal[(2023, "Resinas")].is_new
    assert round(cal[(2024, "Tintas")].crecimiento, 2) == 113.33
    assert cal[(2024, "Resinas")].crecimiento == -100.0


def test_mask_then_top_line(spark):
    grid = hm.grid(_sales(spark), P.MONTHLY)
    masked = hm.mask_cells(grid, 160, 250)
    assert masked.count() == grid.count()
    top = hm.keep_top_lines(masked, "importe_visible", 1).select("linea").distinct().collect()
    assert [r.linea for r in top] == ["Resinas"]
    top_unmasked = hm.keep_top_lines(grid, "importe", 1).select("linea").distinct().collect()
    assert [r.linea for r in top_unmasked] == ["Tintas"]


def test_select_lines_keeps_the_period_axis(spark):
    grid = hm.grid(_sales(spark), P.MONTHLY)
    kept = hm.select_lines(grid, ["Resinas"])
    assert kept.count() == 7
    assert hm.select_lines(grid, []).count() == 0


def test_labels(spark):
    row = spark.createDataFrame([(1999, 5), (2024, 2)], "anio int, slot int")
    monthly = {r.anio: r for r in hm.with_labels(row, P.MONTHLY).collect()}
    assert monthly[2024].periodo_etiqueta == "24.02 - Feb-2024"
    assert monthly[1999].periodo_id == "99.05"
    quarterly = hm.with_labels(spark.createDataFrame([(2024, 2)], "anio int, slot int"), P.QUARTERLY).collect()[0]
    assert quarterly.periodo_etiqueta == "24.Q2 - 2024Q2"
    annual = hm.with_labels(spark.createDataFrame([(2024, 1)], "anio int, slot int"), P.ANNUAL).collect()[0]
    assert annual.periodo_etiqueta == "24 - 2024"
    custom = hm.with_labels(spark.createDataFrame([(2024, 5)], "anio int, slot int"), P.CUSTOM).collect()[0]
    assert custom.periodo_etiqueta == "24.05 - Rango Personalizado"


def test_period_axis_orders_by_year_not_id(spark):
    cells = spark.createDataFrame([(2000, 1, "x"), (1999, 12, "x")], "anio int, slot int, linea string")
    axis = hm.period_axis(cells).orderBy("orden").collect()
    assert [(r.anio, r.orden) for r in axis] == [(1999, 1), (2000, 2)]


def test_annotate_cells(spark):
    grid = hm.grid(_sales(spark), P.MONTHLY)
    labels = {(r.anio, r.slot, r.linea): r.etiqueta for r in hm.annotate_cells(hm.yoy_growth_calendar(grid)).collect()}
    assert labels[(2023, 1, "Resinas")] == "NEW"
    assert labels[(2023, 1, "Tintas")] == "$150.00\n(50.0%)"
    assert labels[(2022, 1, "Tintas")] == "$100.00"


def test_null_line_is_its_own_line(spark):
    rows = fx.sales_rows()
    rows[0] = rows[0][:7] + (None,) + rows[0][8:]
    grid = hm.grid(current_sales(fx.ventas(spark, rows)), P.MONTHLY)
    assert grid.filter("linea IS NULL").count() == 7


def test_whole_end_day_is_opt_in(spark):
    import datetime as dt

    rows = fx.sales_rows()
    late = list(rows[6])
    late[3] = dt.datetime(2024, 1, 31, 15, 0)
    rows[6] = tuple(late)
    sales = current_sales(fx.ventas(spark, rows))
    assert hm.filter_date_range(sales, "2024-01-01 00:00:00", "2024-01-31 00:00:00").count() == 0
    assert hm.filter_date_range(sales, "2024-01-01 00:00:00", "2024-01-31 00:00:00", whole_end_day=True).count() == 1


def test_month_names_option(spark):
    names = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]
    row = hm.with_labels(spark.createDataFrame([(2023, 1)], "anio int, slot int"), P.MONTHLY, names).collect()[0]
    assert row.periodo_etiqueta == "23.01 - Ene-2023"
