"""Report parts equal the stand-alone operators they summarise, and follow the choices made."""

from decimal import Decimal

import pytest

from tablero.operators import kpi
from tablero.operators import receivables as rx
from tablero.operators.currency import convert_currency
from tablero.operators.current import current_sales
from tablero.plans.audits import reconcile_local_currency
from tablero.plans.comparison import year_comparison_report
from tablero.plans.receivables import receivables_aging_report, receivables_report
from tablero.plans.sales import kpi_report, sales_kpi_report
from tests import fixtures as fx


def _rows(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_kpi_report_parts(spark):
    converted = convert_currency(current_sales(fx.ventas(spark)), fx.rates(spark))
    parts = kpi_report(converted)
    assert _rows(parts["ranking"]) == _rows(kpi.agent_ranking(converted))
    assert _rows(parts["totales"]) == _rows(kpi.sales_totals(converted))
    assert _rows(parts["agente_anio"]) == _rows(kpi.agent_year_sales(converted))
    assert _rows(parts["agente_total"]) == _rows(kpi.agent_totals(converted))


def test_kpi_report_filtered_parts(spark):
    converted = convert_currency(current_sales(fx.ventas(spark)), fx.rates(spark))
    parts = kpi_report(converted, agent="Luis")
    chosen = kpi.filter_sales(converted, "Luis")
    assert _rows(parts["ranking"]) == _rows(kpi.agent_ranking(chosen))
    assert _rows(parts["totales"]) == _rows(kpi.sales_totals(converted))
    assert _rows(parts["totales_filtrados"]) == _rows(kpi.sales_totals(chosen))


def test_receivables_report_parts(spark):
    ledger = rx.ledger(fx.cxc(spark), "2025-06-30")
    parts = receivables_report(ledger)
    assert _rows(parts["aging"]) == _rows(rx.aging_profile(ledger))
    assert _rows(parts["total"]) == _rows(rx.receivables_total(ledger))
    assert _rows(parts["vencido_estatus"]) == _rows(rx.overdue_by_status(ledger))
    assert _rows(parts["vencido_fecha"]) == _rows(rx.overdue_by_date(ledger))
    assert _rows(parts["top_deudores"]) == _rows(rx.top_debtors(ledger, 5))
    assert _rows(parts["matriz_vendedor"]) == _rows(rx.agent_aging_matrix(ledger))
    assert _rows(parts["acumulado_vendedor"]) == _rows(rx.cumulative_aging(rx.agent_aging_matrix(ledger)))
    assert _rows(parts["resumen"]) == _rows(rx.receivables_summary(ledger))


@pytest.fixture()
def landed(spark, scratch):
    """The small tables, with a rate of four decimals."""
    fx.ventas(spark).write.parquet(f"{scratch}/ventas.parquet")
    fx.cxc(spark).write.parquet(f"{scratch}/cxc_documentos.parquet")
    spark.createDataFrame([(2022, Decimal("20.1357"))], "anio int, tipo_cambio decimal(9,4)").write.parquet(f"{scratch}/tipos_cambio.parquet")
    return scratch


def test_reports_follow_their_choices(spark, landed):
    assert {r.agente for r in sales_kpi_report(spark, landed, f"{landed}/kpi", agent="Luis").collect()} == {"Luis"}
    years = (2022, 2024)
    compared = year_comparison_report(spark, landed, f"{landed}/cmp", years=years)
    assert [tuple(r) for r in spark.read.parquet(f"{landed}/cmp/anios").collect()] == [years]
    assert _rows(compared) != _rows(year_comparison_report(spark, landed, f"{landed}/default"))
    debtor = rx.top_debtors(rx.ledger(fx.cxc(spark), "2025-06-30"), 1).first().deudor
    receivables_aging_report(spark, landed, out_dir=f"{landed}/cxc", debtor=debtor)
    documents = spark.read.parquet(f"{landed}/cxc/estado_cuenta")
    assert _rows(documents) == _rows(rx.debtor_statement(rx.ledger(fx.cxc(spark), "2025-06-30"), debtor))


def test_local_currency_difference_keeps_all_decimals(spark, scratch):
    sale = list(fx.sales_rows()[1])
    sale[8], sale[9] = Decimal("1.0001"), Decimal("21")
    fx.ventas(spark, [tuple(sale)]).write.parquet(f"{scratch}/ventas.parquet")
    spark.createDataFrame([(2022, Decimal("20.1357"))], "anio int, tipo_cambio decimal(9,4)").write.parquet(f"{scratch}/tipos_cambio.parquet")
    assert reconcile_local_currency(spark, scratch).first().diferencia == Decimal("21") - Decimal("1.0001") * Decimal("20.1357")
