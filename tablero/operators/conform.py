"""Schema conformance: header names, role binding and typed tables from staged rows.

Headers differ by file in case, accents, spacing and wording. Each header
cell is normalised (on the small per-sheet summary, never on data rows),
repeated names get suffixes, and every report role is bound to the header
that provides it by an alias list. Data rows then pick their cells by the
bound positions with native array functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.functions.dates import parse_due_date, parse_sales_timestamp
from tablero.functions.numbers import clean_money, plain_decimal, valid_month, whole_number
from tablero.functions.text import header_styles, null_tokens
from tablero.sources import staged as S

KEY = ["archivo", "hoja"]


@dataclass(frozen=True)
class Role:
    """A report role, the header aliases that provide it, and how a choice is made.

    ``mode`` is ``first`` (the first listed alias present wins) or
    ``leftmost`` (the leftmost matching column of the file wins).
    """
    name: str
    aliases: tuple[str, ...]
    mode: str = "first"


# Report profiles: the roles each report binds, with their header aliases.
PROFILES: dict[str, tuple[Role, ...]] = {
    "kpi": (
        Role("fecha", ("fecha",)),
        Role("agente", ("agente", "vendedor", "ejecutivo"), "leftmost"),
        Role("linea_producto", ("linea_producto",)),
        Role("valor_usd", ("valor_usd", "ventas_usd", "ventas_usd_con_iva")),
        Role("anio", ("ano", "anio"), "leftmost"),
    ),
    "comparacion": (
        Role("fecha", ("fecha",)),
        Role("valor_usd", ("valor_usd", "ventas_usd", "importe")),
        Role("anio", ("ano", "anio")),
        Role("mes", ("mes",)),
    ),
    "heatmap": (
        Role("fecha", ("fecha",)),
        Role("linea", ("linea_prodcucto", "linea_producto", "linea_de_negocio", "linea_de_producto")),
        Role("importe", ("valor_mn", "importe", "valor_usd")),
    ),
}

# Roles of the typed sales table built from every sales export.
SALES_ROLES = (
    Role("fecha", ("fecha",)),
    Role("agente", ("agente", "vendedor", "ejecutivo"), "leftmost"),
    Role("linea_producto", ("linea_producto", "linea_prodcucto", "linea_de_negocio", "linea_de_producto")),
    Role("valor_usd", ("valor_usd", "ventas_usd", "ventas_usd_con_iva")),
    Role("valor_mn", ("valor_mn",)),
    Role("anio", ("ano",)),
    Role("mes", ("mes",)),
)
SALES_REQUIRED = ("fecha", "valor_usd")

# Roles of the typed receivables ledger, per sheet.
LEDGER_ROLES = (
    Role("cliente", ("cliente",)),
    Role("razon_social", ("razon_social",)),
    Role("vendedor", ("vendedor",)),
    Role("saldo_adeudado", ("saldo_adeudado", "saldo", "saldo_usd")),
    Role("estatus", ("estatus",)),
    Role("fecha_vencimiento", ("fecha_vencimiento", "vencimiento")),
    Role("linea_negocio", ("linea_negocio", "linea_de_negocio")),
)

# Canonical ledger columns; each is kept only when both sheets of a workbook provide it.
LEDGER_OUTPUT_ROLES = ("deudor", "vendedor", "saldo_adeudado", "estatus", "fecha_vencimiento", "linea_negocio")

# Headers whose cells hold numbers (amounts, years, months) in sales exports.
NUMERIC_HEADERS = ("valor_usd", "ventas_usd", "ventas_usd_con_iva", "importe", "ano", "mes")


# ---- header cells -------------------------------------------------------------

def header_cells(summary: DataFrame) -> DataFrame:
    """One row per header cell of each sheet, with the three normalised styles."""
    cells = summary.select(*KEY, F.posexplode("encabezado").alias("posicion", "original"))
    styles = header_styles(F.col("original"))
    return cells.select(*KEY, F.col("posicion").cast("int").alias("posicion"), "original",
                        styles.snake.alias("snake"), styles.fold.alias("fold"), styles.lower.alias("lower"))


def dedupe_headers(cells: DataFrame) -> DataFrame:
    """Unique names per sheet: repeats of a snake name get '_2', '_3', ... left to right.

    NULL header cells are named from the empty string. When a produced name
    still equals an earlier column's name, only the leftmost is kept
    (``conservada``). The windows run over header cells, one partition per
    sheet and name.
    """
    base = F.coalesce(F.col("snake"), F.lit(""))
    occ = F.row_number().over(Window.partitionBy(*KEY, "_base").orderBy("posicion"))
    named = (cells.withColumn("_base", base).withColumn("_occ", occ)
             .withColumn("nombre", F.when(F.col("_occ") == 1, F.col("_base"))
                         .otherwise(F.concat(F.col("_base"), F.lit("_"), F.col("_occ").cast("string")))))
    first = F.row_number().over(Window.partitionBy(*KEY, "nombre").orderBy("posicion"))
    return named.withColumn("conservada", first == 1).select(*KEY, "posicion", "nombre", "conservada")


def sheet_names(deduped: DataFrame) -> DataFrame:
    """Per sheet, the array of unique column names in column order."""
    ordered = F.array_sort(F.collect_list(F.struct("posicion", "nombre")))
    return (deduped.groupBy(*KEY).agg(ordered.alias("_pairs"))
            .select(*KEY, F.transform("_pairs", lambda p: p["nombre"]).alias("nombres")))


def named_sheets(summary: DataFrame) -> DataFrame:
    """The sheet summary with its deduplicated column names (``nombres``) attached.

    The summary columns ride along the exploded header cells and are taken
    back when the names are gathered, so the summary is computed once and not
    joined to itself; a sheet without a header row keeps an empty name list.
    """
    carried = [c for c in summary.columns if c not in KEY]
    cells = summary.select(*KEY, *carried, F.posexplode_outer("encabezado").alias("posicion", "original"))
    base = F.coalesce(header_styles(F.col("original")).snake, F.lit(""))
    occ = F.row_number().over(Window.partitionBy(*KEY, "_base").orderBy("posicion"))
    named = (cells.withColumn("_base", base).withColumn("_occ", occ)
             .withColumn("nombre", F.when(F.col("_occ") == 1, F.col("_base"))
                         .otherwise(F.concat(F.col("_base"), F.lit("_"), F.col("_occ").cast("string")))))
    pairs = F.array_sort(F.collect_list(F.when(F.col("posicion").isNotNull(), F.struct("posicion", "nombre"))))
    gathered = named.groupBy(*KEY).agg(*[F.first(c).alias(c) for c in carried], pairs.alias("_pairs"))
    return gathered.select(*KEY, *carried, F.transform("_pairs", lambda p: p["nombre"]).alias("nombres"))


# ---- role binding -------------------------------------------------------------

def bind(names: Column, role: Role) -> Column:
    """The header name bound to ``role`` among ``names``, or NULL."""
    aliases = F.array(*[F.lit(a) for a in role.aliases])
    if role.mode == "leftmost":
        matches = F.filter(names, lambda n: F.array_contains(aliases, n))
    else:
        matches = F.filter(aliases, lambda a: F.array_contains(names, a))
    return F.try_element_at(matches, F.lit(1))


def resolve_columns(named: DataFrame, profiles: dict[str, tuple[Role, ...]] = PROFILES) -> DataFrame:
    """One row per sheet, profile and role with the bound header (``columna``) or NULL.

    The profile table is a fixed literal expanded per sheet with ``inline``;
    nothing is joined.
    """
    entries = []
    for perfil, roles in profiles.items():
        for role in roles:
            entries.append(F.struct(F.lit(perfil).alias("perfil"), F.lit(role.name).alias("rol"),
                                    bind(F.col("nombres"), role).alias("columna")))
    return named.select(*KEY, F.inline(F.array(*entries)))


def validate_inputs(bindings: DataFrame) -> DataFrame:
    """Per sheet and profile: required roles that are missing, in order, and ``ok``.

    kpi needs fecha and valor_usd; heatmap needs fecha, linea and importe;
    comparacion needs valor_usd and either fecha or both anio and mes (when
    none of those suffices, the missing ones among fecha, anio and mes are
    listed).
    """
    present = bindings.groupBy(*KEY, "perfil").agg(
        F.collect_list(F.when(F.col("columna").isNotNull(), F.col("rol"))).alias("_have"))
    have = F.col("_have")

    def missing(role: str) -> Column:
        return F.when(~F.array_contains(have, role), F.lit(role))

    kpi = F.array(missing("fecha"), missing("valor_usd"))
    heat = F.array(missing("fecha"), missing("linea"), missing("importe"))
    date_ok = F.array_contains(have, "fecha") | (F.array_contains(have, "anio") & F.array_contains(have, "mes"))
    cmp = F.array(missing("valor_usd"), F.when(~date_ok, missing("fecha")), F.when(~date_ok, missing("anio")),
                  F.when(~date_ok, missing("mes")))
    listed = (F.when(F.col("perfil") == "kpi", kpi).when(F.col("perfil") == "heatmap", heat).otherwise(cmp))
    faltantes = F.filter(listed, lambda x: x.isNotNull())
    return (present.withColumn("faltantes", faltantes)
            .select(*KEY, "perfil", "faltantes", (F.size("faltantes") == 0).alias("ok")))


def bind_positions(named: DataFrame, roles: tuple[Role, ...]) -> DataFrame:
    """Per sheet: the bound header of each role and its 1-based cell position (NULL when absent)."""
    cols = {}
    for role in roles:
        cols[f"_col_{role.name}"] = bind(F.col("nombres"), role)
    out = named.withColumns(cols)
    return out.withColumns({
        f"_pos_{role.name}": F.when(F.col(f"_col_{role.name}").isNotNull(),
                                    F.array_position(F.col("nombres"), F.col(f"_col_{role.name}")).cast("int"))
        for role in roles})


def cell_at(role: str, tokens_as_null: bool = True) -> Column:
    """The data row's cell under the header bound to ``role``; missing tokens as NULL."""
    cell = F.try_element_at(F.col("celdas"), F.col(f"_pos_{role}"))
    return null_tokens(cell) if tokens_as_null else cell


# ---- typed sales table --------------------------------------------------------

def sales_bindings(staged: DataFrame) -> DataFrame:
    """Per sales sheet and csv file: header row, names, role positions and missing roles."""
    named = named_sheets(S.sheet_summary(S.sales_sheet_rows(staged)))
    bound = bind_positions(named, SALES_ROLES)
    missing = F.filter(F.array(*[F.when(F.col(f"_col_{r}").isNull(), F.lit(r)) for r in SALES_REQUIRED]),
                       lambda x: x.isNotNull())
    return bound.withColumn("faltantes", missing)


def validation_report(bindings: DataFrame) -> DataFrame:
    """Per sheet: the header bound to each role and the missing required roles."""
    return bindings.select(
        *KEY, "fila_encabezado", "filas_datos",
        *[F.col(f"_col_{r.name}").alias(r.name) for r in SALES_ROLES],
        "faltantes", (F.size("faltantes") == 0).alias("ok"))


def typed_sales(staged: DataFrame, bindings: DataFrame) -> DataFrame:
    """One typed row per data row of every accepted sales sheet.

    Dates are month first; amounts are plain decimals; year and month are
    whole numbers, or taken from the date on the ``X AGENTE`` sheet; months
    outside 1..12 are NULL; absent roles are NULL.
    """
    accepted = bindings.filter(F.size("faltantes") == 0).drop("faltantes")
    rows = S.data_rows(S.sales_sheet_rows(staged).select(*KEY, "formato", "fila", "celdas"), accepted)
    fecha = parse_sales_timestamp(cell_at("fecha"))
    derive = F.coalesce(F.col("hoja") == S.AGENT_SHEET, F.lit(False))
    anio = F.when(derive, F.year(fecha)).otherwise(whole_number(cell_at("anio")))
    mes = F.when(derive, F.month(fecha)).otherwise(valid_month(whole_number(cell_at("mes"))))
    return rows.select(
        *KEY, "fila",
        fecha.alias("fecha"),
        anio.cast("int").alias("anio"),
        mes.cast("int").alias("mes"),
        cell_at("agente").alias("agente"),
        cell_at("linea_producto").alias("linea_producto"),
        plain_decimal(cell_at("valor_usd")).alias("valor_usd"),
        plain_decimal(cell_at("valor_mn")).alias("valor_mn"),
    )


def _report_sheets(staged: DataFrame, profile: str) -> tuple[DataFrame, DataFrame]:
    """The data rows of the sales sheets that a report can use, and the sheets it can't, with the missing roles."""
    roles = PROFILES[profile]
    bound = bind_positions(named_sheets(S.sheet_summary(S.sales_sheet_rows(staged))), roles)
    bindings = bound.select(*KEY, F.inline(F.array(*(
        F.struct(F.lit(profile).alias("perfil"), F.lit(role.name).alias("rol"), F.col(f"_col_{role.name}").alias("columna")) for role in roles))))
    checked = validate_inputs(bindings).select(F.col("archivo").alias("_a"), F.col("hoja").alias("_h"), "faltantes")
    bound = bound.join(checked, (F.col("archivo") == F.col("_a")) & F.col("hoja").eqNullSafe(F.col("_h"))).drop("_a", "_h")
    accepted = bound.filter(F.size("faltantes") == 0).drop("faltantes")
    rows = S.data_rows(S.sales_sheet_rows(staged).select(*KEY, "formato", "fila", "celdas"), accepted)
    return rows, bound.filter(F.size("faltantes") > 0).select(*KEY, "faltantes")


def heatmap_rows(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Date, line and amount of every row of the sheets that have all three, and the sheets that do not.

    The amount comes from the first header present: local currency, then any amount, then USD.
    """
    rows, rejected = _report_sheets(staged, "heatmap")
    typed = rows.select(*KEY, parse_sales_timestamp(cell_at("fecha")).alias("fecha"), cell_at("linea").alias("linea_producto"),
                        plain_decimal(cell_at("importe")).alias("valor_mn"))
    return typed, rejected


def kpi_rows(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Date, salesperson, line and USD amount of the sheets with a date and an amount, and the other sheets."""
    rows, rejected = _report_sheets(staged, "kpi")
    typed = rows.select(*KEY, "fila", parse_sales_timestamp(cell_at("fecha")).alias("fecha"), cell_at("agente").alias("agente"),
                        cell_at("linea_producto").alias("linea_producto"), plain_decimal(cell_at("valor_usd")).alias("valor_usd"))
    return typed, rejected


def comparison_rows(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Year, month and USD amount of the sheets that have them or a date instead, and the other sheets.

    Year and month come from the date when either header is absent, and on the ``X AGENTE`` sheet.
    """
    rows, rejected = _report_sheets(staged, "comparacion")
    fecha = parse_sales_timestamp(cell_at("fecha"))
    absent = F.col("_pos_anio").isNull() | F.col("_pos_mes").isNull() | F.coalesce(F.col("hoja") == S.AGENT_SHEET, F.lit(False))
    derive = F.col("_pos_fecha").isNotNull() & absent
    typed = rows.select(
        *KEY, F.when(derive, F.year(fecha)).otherwise(whole_number(cell_at("anio"))).alias("anio"),
        F.when(derive, F.month(fecha)).otherwise(whole_number(cell_at("mes"))).alias("mes"), plain_decimal(cell_at("valor_usd")).alias("valor_usd"))
    return typed, rejected


def header_cells_of(staged: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Data-row cells of sales sheets under headers whose snake name is in ``names``."""
    summary = S.sheet_summary(S.sales_sheet_rows(staged))
    cells = header_cells(summary).filter(F.col("snake").isin(*names))
    wanted = cells.groupBy(*KEY).agg(F.collect_list(F.col("posicion") + 1).alias("_positions"))
    s, w = summary.alias("s"), wanted.alias("w")
    cond = [F.col("s.archivo") == F.col("w.archivo"), F.col("s.hoja").eqNullSafe(F.col("w.hoja"))]
    sheets = s.join(w, cond, "inner").select("s.*", "w._positions")
    rows = S.data_rows(S.sales_sheet_rows(staged).select(*KEY, "formato", "fila", "celdas"), sheets)
    return rows.select(F.explode(F.transform("_positions", lambda p: F.try_element_at(F.col("celdas"), p)))
                       .alias("texto"))


# ---- typed receivables ledger ---------------------------------------------------

def ledger_bindings(staged: DataFrame) -> DataFrame:
    """Per sheet of accepted receivables workbooks: header names and role positions.

    A role one of the two sheets lacks is unbound in both (columns common to
    both sheets only).
    """
    books = S.select_ledger_sheets(staged)
    accepted = books.filter("aceptado").select("archivo")
    rows = (staged.filter(F.col("hoja").isin(*S.LEDGER_SHEETS))
            .join(accepted, "archivo", "left_semi"))
    named = named_sheets(S.sheet_summary(rows).withColumn("fila_encabezado", F.lit(0).cast("bigint")))
    bound = bind_positions(named, LEDGER_ROLES)
    # The debtor is the client column when the sheet has that header, else the legal name.
    bound = bound.withColumn("_pos_deudor", F.when(F.col("_col_cliente").isNotNull(), F.col("_pos_cliente"))
                             .otherwise(F.col("_pos_razon_social")))
    per_book = Window.partitionBy("archivo")
    for role in LEDGER_OUTPUT_ROLES:
        both = F.min(F.col(f"_pos_{role}").isNotNull().cast("int")).over(per_book) == 1
        bound = bound.withColumn(f"_pos_{role}", F.when(both, F.col(f"_pos_{role}")))
    return bound


def rejected_workbooks(staged: DataFrame) -> DataFrame:
    """Receivables workbooks missing a ledger sheet, with the missing sheet names."""
    books = S.select_ledger_sheets(staged)
    missing = F.filter(F.array(F.when(~F.col("tiene_vigentes"), F.lit(S.CURRENT_SHEET)),
                               F.when(~F.col("tiene_vencidas"), F.lit(S.OVERDUE_SHEET))),
                       lambda x: x.isNotNull())
    return books.filter(~F.col("aceptado")).select("archivo", missing.alias("hojas_faltantes"))


def typed_ledger(rows: DataFrame) -> DataFrame:
    """The ``ledger_rows`` of workbooks that have a debtor and a balance in some row."""
    complete = rows.groupBy("archivo").agg(F.count("deudor").alias("d"), F.count("_saldo").alias("s")).where("d > 0 and s > 0")
    return rows.join(complete, "archivo", "left_semi").drop("_saldo")


def incomplete_workbooks(rows: DataFrame) -> DataFrame:
    """Workbooks with both sheets but without any debtor or any balance, with the missing columns."""
    lacks = [F.when(F.count(column) == 0, F.lit(name)) for column, name in (("deudor", "deudor"), ("_saldo", "saldo_adeudado"))]
    found = rows.groupBy("archivo").agg(F.array_compact(F.array(*lacks)).alias("columnas_faltantes"))
    return found.where(F.size("columnas_faltantes") > 0)


def ledger_rows(staged: DataFrame, bindings: DataFrame) -> DataFrame:
    """One typed row per data row of both sheets of every accepted workbook, with the balance as typed in ``_saldo``."""
    rows = S.data_rows(staged.filter(F.col("hoja").isin(*S.LEDGER_SHEETS)).select(*KEY, "formato", "fila", "celdas"),
                       bindings)
    raw = {r: cell_at(r, tokens_as_null=False) for r in LEDGER_OUTPUT_ROLES}
    origen = F.when(F.col("hoja") == S.CURRENT_SHEET, F.lit("VIGENTE")).otherwise(F.lit("VENCIDA"))
    return rows.select(
        *KEY, "fila", origen.alias("origen"), raw["deudor"].alias("deudor"), raw["vendedor"].alias("vendedor"),
        clean_money(raw["saldo_adeudado"]).alias("saldo_adeudado"), raw["saldo_adeudado"].alias("_saldo"),
        raw["estatus"].alias("estatus"),
        parse_due_date(raw["fecha_vencimiento"]).alias("fecha_vencimiento"),
        raw["linea_negocio"].alias("linea_negocio"))
