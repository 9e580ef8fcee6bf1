from decimal import Decimal

from pyspark.sql import functions as F

from tablero.operators import comparison as cmp
from tablero.operators import kpi
from tablero.operators.currency import convert_currency
from tablero.operators.current import current_sales
from tests import fixtures as fx


def _converted(spark):
    return convert_currency(current_sales(fx.ventas(spark)), fx.rates(spark))


def test_sales_totals_count_every_row_and_use_fallback_rate(spark):
    row = kpi.sales_totals(_converted(spark)).collect()[0]
    assert row.total_usd == Decimal("920")
    # Rows dated 2017 and undated take the 17.0 fallback rate.
    assert row.total_mn == Decimal("16850.50")
    assert row.operaciones == 10


def test_agent_ranking_rounds_half_even_after_ranking(spark):
    rows = [tuple(r) for r in kpi.agent_ranking(_converted(spark)).orderBy("ranking").collect()]
    assert rows == [(1, "Ana", Decimal("580"), Decimal("10692"), 5),
                    (2, "Luis", Decimal("320"), Decimal("5792"), 3),
                    (3, None, Decimal("20"), Decimal("366"), 1)]


def test_agent_totals_exclude_undated_sales(spark):
    rows = {r.agente: (r.total_ventas, r.operaciones) for r in kpi.agent_totals(current_sales(fx.ventas(spark))).collect()}
    assert rows == {"Ana": (Decimal("560"), 4), "Luis": (Decimal("320"), 3), None: (Decimal("20"), 1)}


def test_agent_shares_add_up_to_100(spark):
    shares = [r.porcentaje for r in kpi.agent_totals(current_sales(fx.ventas(spark))).collect()]
    assert abs(sum(shares) - 100.0) < 1e-9


def test_filters_compare_exactly_and_none_means_all(spark):
    sales = current_sales(fx.ventas(spark))
    assert kpi.filter_sales(sales, "Ana", None).count() == 5
    assert kpi.filter_sales(sales, "ana", None).count() == 0
    assert kpi.filter_sales(sales, None, "Resinas").count() == 4
    assert kpi.filter_sales(sales, None, None).count() == 10


def test_latest_sales_put_undated_last(spark):
    rows = kpi.latest_sales(current_sales(fx.ventas(spark)), 50).orderBy("posicion").collect()
    assert [r.venta_id for r in rows][:2] == [9, 8]
    assert rows[-1].venta_id == 10


def test_current_sales_keep_latest_revision_and_drop_repeats(spark):
    import datetime as dt

    base = fx.sales_rows()
    revision = list(base[0])
    revision[8] = Decimal("99")
    revision[10] = dt.datetime(2025, 2, 1)
    rows = base + [tuple(base[0]), tuple(revision)]
    cur = current_sales(fx.ventas(spark, rows))
    assert cur.count() == 10
    assert cur.filter("venta_id = 1").collect()[0].valor_usd == Decimal("99")


def test_compare_years_months_of_either_year_and_zero_base(spark):
    rows = {r.mes: r for r in cmp.compare_years(current_sales(fx.ventas(spark)), 2023, 2024).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].valor_1, rows[1].valor_2, rows[1].diferencia, rows[1].pct_variacion) == \
        (Decimal("230"), Decimal("300"), Decimal("70"), 30.43)
    assert (rows[2].valor_2, rows[2].pct_variacion) == (Decimal("0"), -100.0)
    assert rows[3].pct_variacion is None


def test_default_year_pair_wraps_to_earliest(spark):
    sales = current_sales(fx.ventas(spark))
    def pair(base):
        return tuple(cmp.year_pair(sales, base).collect()[0])

    assert pair(None) == (2017, 2022)
    assert pair(2023) == (2023, 2024)
    assert pair(2024) == (2024, 2017)


def test_year_month_series_has_twelve_rows_per_year(spark):
    series = cmp.year_month_series(cmp.year_month_matrix(current_sales(fx.ventas(spark))))
    counts = {r.anio: r["count"] for r in series.groupBy("anio").count().collect()}
    assert set(counts.values()) == {12}


def test_comparison_series_keeps_null_percentages(spark):
    comparison = cmp.compare_years(current_sales(fx.ventas(spark)), 2023, 2024)
    series = cmp.comparison_series(comparison, 2023, 2024)
    assert series.count() == 12
    assert series.filter((F.col("mes") == 3) & (F.col("variable") == "% Variación")).collect()[0].valor is None


def test_format_report_values(spark):
    rows = {r.agente: r for r in kpi.format_report_values(current_sales(fx.ventas(spark))).collect()}
    assert rows["Ana"].total_txt == "$560.00"
    assert rows["Ana"].operaciones_txt == "4"
    assert rows["Ana"].porcentaje_txt == "62.2%"


def test_results_survive_repartitioning(spark):
    sales = current_sales(fx.ventas(spark).repartition(7, "agente"))
    def rows(df):
        return sorted((r.agente or "", r.anio, r.total_ventas, r.operaciones) for r in kpi.agent_year_sales(df).collect())

    a = rows(sales)
    b = rows(current_sales(fx.ventas(spark).coalesce(1)))
    assert a == b


def test_comparing_a_year_with_itself(spark):
    rows = {r.mes: r for r in cmp.compare_years(current_sales(fx.ventas(spark)), 2023, 2023).collect()}
    assert rows[1].valor_1 == rows[1].valor_2 == Decimal("230")
    assert rows[1].diferencia == Decimal("0") and rows[1].pct_variacion == 0.0
