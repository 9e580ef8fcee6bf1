from decimal import Decimal

from tablero.operators import receivables as rx
from tests import fixtures as fx

AS_OF = "2025-06-30"


def _ledger(spark):
    return rx.ledger(fx.cxc(spark), AS_OF)


def test_union_keeps_common_columns_only(spark):
    union = {r.documento: r for r in rx.union_ledgers(fx.cxc(spark)).collect()}
    assert len(union) == 10
    assert all(r.zona is None and r.notas is None and r.cliente is None for r in union.values())
    assert union[1].razon_social == "Alfa SA" and union[1].origen == "VIGENTE"


def test_column_presence(spark):
    kept = {r.columna: r.conservada for r in rx.column_presence(fx.cxc(spark)).collect()}
    assert kept["notas"] is False and kept["zona"] is True and kept["saldo"] is True


def test_debtor_is_chosen_per_sheet(spark):
    debtors = {r.documento: r.deudor for r in _ledger(spark).collect()}
    assert debtors[1] == "Alfa"          # current sheet has the client column
    assert debtors[11] == "Beta"         # overdue sheet falls back to the legal name
    assert debtors[15] is None


def test_headline_figures(spark):
    ledger = _ledger(spark)
    assert rx.receivables_total(ledger).collect()[0].saldo_total == Decimal("4000")
    status = rx.overdue_by_status(ledger).collect()[0]
    assert status.saldo_vencido == Decimal("1380") and round(status.porcentaje, 6) == 34.5
    assert rx.overdue_by_date(ledger).collect()[0].saldo_vencido == Decimal("2730")


def test_aging_profile_keeps_undated_in_total(spark):
    rows = rx.aging_profile(_ledger(spark)).orderBy("bucket_ord").collect()
    assert [r.saldo_adeudado for r in rows] == [Decimal(x) for x in ("1200", "350", "900", "0", "680", "800")]
    assert round(sum(r.porcentaje for r in rows), 6) == 98.25
    assert [r.bucket for r in rows][-1] == ">180 días"


def test_agent_matrix_and_cumulative(spark):
    matrix = {r.vendedor: r for r in rx.agent_aging_matrix(_ledger(spark)).collect()}
    ana = matrix["Ana"]
    assert (ana.por_vencer, ana.d1_30, ana.d31_60, ana.d61_90, ana.d91_mas, ana.total) == tuple(
        Decimal(x) for x in ("1000", "50", "400", "0", "880", "2330"))
    assert matrix["Luis"].total == Decimal("1100")
    cum = rx.cumulative_aging(rx.agent_aging_matrix(_ledger(spark))).filter("vendedor = 'Ana'").orderBy("bucket_ord")
    last = cum.collect()[-1]
    assert last.acumulado_despues == Decimal("2330")


def test_top_debtors_and_summary(spark):
    top = [(r.rango, r.deudor, r.saldo_adeudado) for r in rx.top_debtors(_ledger(spark), 5).orderBy("rango").collect()]
    assert top == [(1, "Delta", Decimal("1400")), (2, "Alfa", Decimal("1050")), (3, "Beta", Decimal("900")),
                   (4, "Gama", Decimal("570"))]
    summary = rx.receivables_summary(_ledger(spark)).collect()[0]
    assert (summary.mayor_deudor, summary.saldo_mayor_deudor) == ("Delta", Decimal("1400"))


def test_debtor_statement(spark):
    rows = rx.debtor_statement(_ledger(spark), "Delta").collect()
    assert [r.dias_vencido for r in rows] == [91, 181]


def test_buckets_at_every_edge(spark):
    from pyspark.sql import functions as F

    from tablero.functions.buckets import risk_bucket

    days = [-1, 0, 1, 30, 31, 60, 61, 90, 91, 180, 181, None]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r.b for r in df.select(risk_bucket(F.col("d")).alias("b")).collect()]
    assert got == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, None]


def test_signed_reading_is_opt_in(spark):
    signed = {r.documento: r.saldo_adeudado for r in rx.ledger(fx.cxc(spark), AS_OF, signed=True).collect()}
    assert signed[3] == Decimal("-50")
    assert sum(signed.values()) == Decimal("3900")


def test_export_report_formats(spark, scratch):
    import os

    from tablero.sinks.reports import export_report

    ledger = _ledger(spark)
    export_report(rx.aging_profile(ledger), os.path.join(scratch, "csv"), "csv")
    export_report(rx.agent_aging_matrix(ledger), os.path.join(scratch, "pq"), "parquet", by=["vendedor"])
    assert spark.read.option("header", True).csv(os.path.join(scratch, "csv")).count() == 6
    assert spark.read.parquet(os.path.join(scratch, "pq")).count() == 2


def test_workbook_with_one_sheet_has_no_common_columns(spark):
    # An invented workbook whose overdue sheet has no rows.
    rows = [(1, "solo.xlsx", "CXC VIGENTES", "Alfa", "Alfa SA", "Ana", "10", "VIGENTE", "01/07/2025", "X", None, "N")]
    union = rx.union_ledgers(fx.cxc(spark, rows)).collect()
    assert len(union) == 1
    assert all(getattr(union[0], c) is None for c in rx.LEDGER_COLUMNS)


def test_empty_text_counts_as_a_value(spark):
    rows = fx.cxc_rows()
    rows[0] = rows[0][:10] + ("",) + rows[0][11:]
    kept = {r.columna: (r.conservada, r.no_nulos) for r in rx.column_presence(fx.cxc(spark, rows)).collect()}
    assert kept["notas"] == (True, 1)


def test_statement_lists_latest_due_first_and_undated_last(spark):
    rows = rx.debtor_statement(_ledger(spark), "Gama").collect()
    assert [r.documento for r in rows] == [13, 4]
    assert rows[-1].fecha_vencimiento is None and rows[-1].dias_vencido is None
