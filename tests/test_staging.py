import datetime as dt
from decimal import Decimal

from tablero.operators import conform as C
from tablero.sources import staged as S
from tests import fixtures as fx


def _layouts():
    """Staged rows of invented export files, one per layout the loader must handle."""
    rows = []
    rows += fx.sheet("agentes.xlsx", "Resumen", ["Resumen", "X AGENTE"], [["Concepto", "Total"], ["Neto", "10"]])
    rows += fx.sheet("agentes.xlsx", "X AGENTE", ["Resumen", "X AGENTE"], [
        ["Fecha", "Vendedor", "Agente", "Línea Producto", "Valor USD", "Año"],
        ["03/04/2024", "Ana", "Otro", "Tintas", "10.5", "2019"],
        ["2024-05-01", "Luis", None, "Resinas", "N/A", "2019"],
    ])
    rows += fx.sheet("banner.xlsx", "Reporte", ["Reporte"], [
        ["Exportación CONTPAQi"], ["Empresa"], [None, "Periodo"],
        [" FECHA ", "Ejecutivo", " Línea de Negocio ", "Importe"],
        ["01/02/2023", "Eva", "Barnices", "1,234.56"],
    ])
    rows += fx.sheet("meses.xlsx", "Enero", ["Enero", "Febrero"], [["fecha", "ventas_usd", "Mes"], ["2023-01-05", "5", "13"]])
    rows += fx.sheet("meses.xlsx", "Febrero", ["Enero", "Febrero"], [["fecha", "ventas_usd", "Mes"], ["2023-02-05", "6", "2.0"]])
    rows += fx.sheet("export.csv", None, [], [
        ["Fecha", "Vendedor", "Saldo", "SALDO", "saldo ", "Ventas USD"],
        ["12/31/2022", "Ana", "1", "2", "3", "NA"],
        ["12/30/2022", "null"],
    ], formato="csv")
    rows += fx.sheet("sin_fecha.csv", None, [], [["Agente", "Valor USD"], ["Ana", "3"]], formato="csv")
    rows += fx.sheet("cxc.xlsx", "CXC VIGENTES", ["CXC VIGENTES"], [["Cliente", "Saldo"], ["A", "1"]])
    return rows


def test_sheet_choice(spark):
    chosen = {(r.archivo, r.hoja): r.derivar_calendario for r in S.select_sales_sheet(fx.hojas(spark, _layouts())).collect()}
    assert chosen == {("agentes.xlsx", "X AGENTE"): True, ("banner.xlsx", "Reporte"): False,
                      ("meses.xlsx", "Enero"): False, ("meses.xlsx", "Febrero"): False}


def test_banner_moves_header_to_row_three(spark):
    info = {(r.archivo, r.hoja): r for r in S.skip_banner(fx.hojas(spark, _layouts())).collect()}
    assert info[("banner.xlsx", "Reporte")].fila_encabezado == 3
    assert info[("banner.xlsx", "Reporte")].filas_datos == 1
    assert info[("agentes.xlsx", "X AGENTE")].fila_encabezado == 0
    assert info[("export.csv", None)].encabezado[0] == "Fecha"


def test_dedupe_repeated_headers(spark):
    staged = fx.hojas(spark, _layouts())
    names = C.dedupe_headers(C.header_cells(S.sheet_summary(S.sales_sheet_rows(staged))))
    csv = [r.nombre for r in names.filter("archivo = 'export.csv'").orderBy("posicion").collect()]
    assert csv == ["fecha", "vendedor", "saldo", "saldo_2", "saldo_3", "ventas_usd"]


def test_leftmost_salesperson_and_validation(spark):
    staged = fx.hojas(spark, _layouts())
    named = C.named_sheets(S.sheet_summary(S.sales_sheet_rows(staged)))
    bound = {(r.archivo, r.perfil, r.rol): r.columna for r in C.resolve_columns(named).collect()}
    assert bound[("agentes.xlsx", "kpi", "agente")] == "vendedor"
    assert bound[("banner.xlsx", "heatmap", "linea")] == "linea_de_negocio"
    assert bound[("banner.xlsx", "heatmap", "importe")] == "importe"
    checks = {(r.archivo, r.perfil): list(r.faltantes) for r in C.validate_inputs(C.resolve_columns(named)).collect()}
    assert checks[("sin_fecha.csv", "kpi")] == ["fecha"]
    assert checks[("banner.xlsx", "kpi")] == ["valor_usd"]


def test_typed_sales(spark):
    staged = fx.hojas(spark, _layouts())
    bindings = C.sales_bindings(staged)
    rejected = {r.archivo for r in bindings.filter("size(faltantes) > 0").collect()}
    assert rejected == {"banner.xlsx", "sin_fecha.csv"}
    rows = {(r.archivo, r.hoja, r.fila): r for r in C.typed_sales(staged, bindings).collect()}
    a = rows[("agentes.xlsx", "X AGENTE", 1)]
    # Month first; the X AGENTE sheet takes year and month from the date.
    assert (a.fecha, a.anio, a.mes, a.agente, a.valor_usd) == (dt.datetime(2024, 3, 4), 2024, 3, "Ana", Decimal("10.5"))
    assert rows[("agentes.xlsx", "X AGENTE", 2)].valor_usd is None
    assert rows[("meses.xlsx", "Enero", 1)].mes is None
    assert rows[("meses.xlsx", "Febrero", 1)].mes == 2
    assert rows[("export.csv", None, 2)].agente is None
    assert len(rows) == 6


def test_csv_long_form(spark):
    cells = S.read_csv_exports(fx.hojas(spark, _layouts())).filter("archivo = 'export.csv'")
    got = {(r.fila, r.posicion): r.valor for r in cells.collect()}
    assert got[(1, 5)] is None and got[(2, 1)] is None and got[(2, 5)] is None and got[(1, 2)] == "1"
    assert len(got) == 12


def test_ledger_workbook_missing_a_sheet_is_rejected(spark):
    staged = fx.hojas(spark, _layouts())
    rejected = {r.archivo: list(r.hojas_faltantes) for r in C.rejected_workbooks(staged).collect()}
    assert rejected == {"cxc.xlsx": ["CXC VENCIDAS"]}


def test_typed_ledger_from_both_sheets(spark):
    # An invented receivables workbook with differently headed sheets.
    rows = fx.sheet("c.xlsx", "CXC VIGENTES", ["CXC VIGENTES", "CXC VENCIDAS"], [
        ["Cliente", "Razón Social", "Vendedor", "Saldo", "Estatus", "Vencimiento", "Zona"],
        ["Alfa", "Alfa SA", "Ana", "$1,000.00", "VIGENTE", "15/07/2025", "Norte"],
    ]) + fx.sheet("c.xlsx", "CXC VENCIDAS", ["CXC VIGENTES", "CXC VENCIDAS"], [
        ["Razón Social", "Vendedor", "Saldo USD", "Estatus", "Vencimiento"],
        ["Beta SA", "Luis", "(75.00)", "VENCIDA", "5/7/25"],
    ])
    staged = fx.hojas(spark, rows)
    ledger = {r.hoja: r for r in C.typed_ledger(C.ledger_rows(staged, C.ledger_bindings(staged))).collect()}
    assert ledger["CXC VIGENTES"].deudor == "Alfa"
    assert ledger["CXC VENCIDAS"].deudor == "Beta SA"
    assert ledger["CXC VENCIDAS"].saldo_adeudado == Decimal("75")
    assert ledger["CXC VENCIDAS"].fecha_vencimiento == dt.date(2025, 7, 5)
    assert ledger["CXC VIGENTES"].linea_negocio is None


def test_caller_chooses_among_month_sheets(spark):
    staged = fx.hojas(spark, _layouts())
    chosen = {(r.archivo, r.hoja) for r in S.select_sales_sheet(staged, fallback=["Febrero"]).collect()}
    assert ("meses.xlsx", "Febrero") in chosen and ("meses.xlsx", "Enero") not in chosen
    rows = S.sales_sheet_rows(staged, fallback=["Febrero"]).filter("archivo = 'meses.xlsx'")
    assert {r.hoja for r in rows.collect()} == {"Febrero"}
