"""Receivables ledger: conforming landed documents, balances, aging and debtor views.

The ledger comes from two sheets per workbook: ``CXC VIGENTES`` (current) and
``CXC VENCIDAS`` (overdue). Balances are typed text and are cleaned the way
the ledger report always did: only digits and '.' are kept, so the sign is
lost and credits count as debt (see :func:`tablero.functions.numbers.clean_money`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.functions import buckets
from tablero.functions.dates import days_overdue, parse_due_date
from tablero.functions.numbers import clean_money, signed_money
from tablero.operators.linked_names import linked_groups

CURRENT_SHEET = "CXC VIGENTES"
OVERDUE_SHEET = "CXC VENCIDAS"
ORIGIN_BY_SHEET = {CURRENT_SHEET: "VIGENTE", OVERDUE_SHEET: "VENCIDA"}

SUM = "decimal(28,4)"

# Landed text columns of the two sheets, as checked for presence per workbook.
LEDGER_COLUMNS = ["cliente", "razon_social", "vendedor", "saldo", "estatus", "vencimiento",
                  "linea_negocio", "notas", "zona"]

# Status text that marks a document overdue (case-sensitive substring).
OVERDUE_TOKEN = "VENCID"


def _zero() -> Column:
    return F.lit(0).cast(SUM)


def origin(hoja: Column) -> Column:
    """'VIGENTE' for the current sheet, 'VENCIDA' for the overdue sheet."""
    return (F.when(hoja == CURRENT_SHEET, F.lit(ORIGIN_BY_SHEET[CURRENT_SHEET]))
            .when(hoja == OVERDUE_SHEET, F.lit(ORIGIN_BY_SHEET[OVERDUE_SHEET])))


def with_debtor(docs: DataFrame) -> DataFrame:
    """Add ``deudor``: ``cliente`` for sheets that carry it, else ``razon_social``.

    A sheet ``(archivo, hoja)`` carries the client column when any of its rows
    has a non-NULL ``cliente``; the choice is per sheet, never a per-row
    fallback. The per-sheet flag is a small partial aggregate joined back on
    the sheet key; adaptive execution broadcasts it by measured size and splits
    a skewed sheet otherwise.
    """
    sheets = docs.groupBy("archivo", "hoja").agg(
        F.max(F.col("cliente").isNotNull()).alias("_has_cliente"))
    joined = docs.join(sheets, ["archivo", "hoja"], "left")
    return joined.withColumn(
        "deudor", F.when(F.col("_has_cliente"), F.col("cliente")).otherwise(F.col("razon_social"))
    ).drop("_has_cliente")


def conform_ledger(docs: DataFrame) -> DataFrame:
    """Landed documents with the per-sheet debtor, other columns as stored."""
    return with_debtor(docs).select("documento", "archivo", "hoja", "deudor", "vendedor", "saldo",
                                    "estatus", "vencimiento", "linea_negocio")


def ledger(docs: DataFrame, as_of: str, signed: bool = False) -> DataFrame:
    """The typed ledger: debtor, cleaned balance, due date and days overdue as of ``as_of``.

    Balances lose their sign by default, as the ledger report always read
    them; ``signed=True`` keeps credits negative.
    """
    fecha = parse_due_date(F.col("vencimiento"))
    money = signed_money if signed else clean_money
    return with_debtor(docs).select(
        "documento", "archivo", "hoja",
        origin(F.col("hoja")).alias("origen"),
        "deudor", "vendedor",
        money(F.col("saldo")).alias("saldo_adeudado"),
        "estatus",
        fecha.alias("fecha_vencimiento"),
        days_overdue(fecha, as_of).alias("dias_vencido"),
        "linea_negocio",
    )


def balances(docs: DataFrame, as_of: str | None = None) -> DataFrame:
    """Cleaned balance (and days overdue when ``as_of`` is given) without the debtor join."""
    cols = {"saldo_adeudado": clean_money(F.col("saldo"))}
    if as_of is not None:
        cols["dias_vencido"] = days_overdue(parse_due_date(F.col("vencimiento")), as_of)
    return docs.withColumns(cols)


def union_ledgers(docs: DataFrame) -> DataFrame:
    """Tag the origin and keep, per workbook, only the columns both sheets carry.

    A column is common to a workbook when each of its two sheets has at least
    one non-NULL value in it; other columns are NULL in every row of that
    workbook. Presence is a per-workbook aggregate joined back; rows are never
    deduplicated.
    """
    flags = []
    for c in LEDGER_COLUMNS:
        for sheet, tag in ((CURRENT_SHEET, "cur"), (OVERDUE_SHEET, "ovd")):
            flags.append(F.max((F.col("hoja") == sheet) & F.col(c).isNotNull()).alias(f"_{c}_{tag}"))
    per_book = docs.groupBy("archivo").agg(*flags)
    joined = docs.join(per_book, "archivo", "left")
    out = [F.col("documento"), F.col("archivo"), origin(F.col("hoja")).alias("origen")]
    for c in LEDGER_COLUMNS:
        common = F.coalesce(F.col(f"_{c}_cur") & F.col(f"_{c}_ovd"), F.lit(False))
        out.append(F.when(common, F.col(c)).alias(c))
    return joined.select(*out)


def column_presence(docs: DataFrame) -> DataFrame:
    """Per workbook and ledger column: non-NULL count, and whether the column is kept."""
    counts = docs.groupBy("archivo").agg(*[F.count(c).alias(c) for c in LEDGER_COLUMNS])
    long = counts.unpivot("archivo", LEDGER_COLUMNS, "columna", "no_nulos")
    return long.select("archivo", "columna", (F.col("no_nulos") > 0).alias("conservada"),
                       F.col("no_nulos").cast("bigint").alias("no_nulos"))


def receivables_total(ledger_df: DataFrame, debtor: str | None = None) -> DataFrame:
    """Total balance owed (optionally for one debtor) and the number of documents."""
    rows = ledger_df if debtor is None else ledger_df.filter(F.col("deudor") == F.lit(debtor))
    return rows.agg(F.coalesce(F.sum("saldo_adeudado"), _zero()).cast(SUM).alias("saldo_total"),
                    F.count(F.lit(1)).alias("documentos"))


def overdue_by_status(ledger_df: DataFrame, token: str = OVERDUE_TOKEN) -> DataFrame:
    """Balance whose status contains ``token`` (case-sensitive), and its share of the total."""
    counted = F.coalesce(F.col("estatus").contains(token), F.lit(False))
    agg = ledger_df.agg(
        F.coalesce(F.sum(F.when(counted, F.col("saldo_adeudado"))), _zero()).cast(SUM).alias("saldo_vencido"),
        F.sum("saldo_adeudado").alias("_total"))
    share = F.try_divide(F.col("saldo_vencido").cast("double"), F.col("_total").cast("double")) * 100
    return agg.select("saldo_vencido", F.when(F.col("_total") != 0, share).alias("porcentaje"))


def overdue_by_date(ledger_df: DataFrame) -> DataFrame:
    """Balance past its due date (days overdue > 0)."""
    return ledger_df.agg(
        F.coalesce(F.sum(F.when(F.col("dias_vencido") > 0, F.col("saldo_adeudado"))), _zero())
        .cast(SUM).alias("saldo_vencido"))


def aging_profile(ledger_df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Balance and share of the total in each of the six risk buckets (per group ``by``), all six always.

    One aggregation computes the six conditional sums and the total (undated
    balances stay in the total, so shares may add up to less than 100); the
    result is then unfolded into six rows.
    """
    by = by or []
    ordinal = buckets.risk_bucket(F.col("dias_vencido"))
    n = len(buckets.RISK_LABELS)
    sums = [F.coalesce(F.sum(F.when(ordinal == i, F.col("saldo_adeudado"))), _zero()).cast(SUM).alias(f"b{i}")
            for i in range(n)]
    agg = ledger_df.groupBy(*by).agg(*sums, F.sum("saldo_adeudado").alias("_total"))
    rows = F.array(*[F.struct(F.lit(i).alias("bucket_ord"), F.lit(buckets.RISK_LABELS[i]).alias("bucket"),
                              F.col(f"b{i}").alias("saldo_adeudado")) for i in range(n)])
    long = agg.select(*by, F.inline(rows), "_total")
    share = F.try_divide(F.col("saldo_adeudado").cast("double"), F.col("_total").cast("double")) * 100
    return long.select(*by, "bucket_ord", "bucket", "saldo_adeudado",
                       F.when(F.col("_total") != 0, share).alias("porcentaje"))


def debtor_totals(ledger_df: DataFrame) -> DataFrame:
    """Summed balance per named debtor (partial aggregation absorbs a dominant debtor)."""
    return (ledger_df.filter(F.col("deudor").isNotNull()).groupBy("deudor")
            .agg(F.sum("saldo_adeudado").cast(SUM).alias("saldo_adeudado")))


def top_debtors(ledger_df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` debtors owing most, ties by name; a top-k over per-debtor sums."""
    order = [F.col("saldo_adeudado").desc(), F.col("deudor").asc()]
    top = debtor_totals(ledger_df).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rango"), "deudor", "saldo_adeudado")


def receivables_summary(ledger_df: DataFrame) -> DataFrame:
    """One row: total owed, the largest debtor with its balance, and the balance past due.

    The largest debtor (ties by name) is one scalar subquery over the
    per-debtor sums, returning debtor and balance together.
    """
    totals = ledger_df.agg(
        F.coalesce(F.sum("saldo_adeudado"), _zero()).cast(SUM).alias("saldo_total"),
        F.coalesce(F.sum(F.when(F.col("dias_vencido") > 0, F.col("saldo_adeudado"))), _zero())
        .cast(SUM).alias("saldo_vencido"))
    largest = debtor_totals(ledger_df).agg(
        F.min(F.struct((-F.col("saldo_adeudado")).alias("neg"), F.col("deudor").alias("deudor"))).alias("m"))
    top = largest.select(F.col("m")).scalar()
    return totals.select(
        "saldo_total",
        top.getField("deudor").alias("mayor_deudor"),
        (-top.getField("neg")).cast(SUM).alias("saldo_mayor_deudor"),
        "saldo_vencido",
    )


AGENT_BUCKET_COLUMNS = ["por_vencer", "d1_30", "d31_60", "d61_90", "d91_mas"]


def agent_aging_matrix(ledger_df: DataFrame) -> DataFrame:
    """Balance per salesperson in the five aging buckets plus a total, largest first.

    Undated balances fall in no bucket, so a salesperson with only undated
    balances keeps a row of zeros. Five conditional sums in one aggregation.
    """
    ordinal = buckets.agent_bucket(F.col("dias_vencido"))
    sums = [F.coalesce(F.sum(F.when(ordinal == i, F.col("saldo_adeudado"))), _zero()).cast(SUM).alias(name)
            for i, name in enumerate(AGENT_BUCKET_COLUMNS)]
    matrix = ledger_df.filter(F.col("vendedor").isNotNull()).groupBy("vendedor").agg(*sums)
    total = sum((F.col(c) for c in AGENT_BUCKET_COLUMNS[1:]), F.col(AGENT_BUCKET_COLUMNS[0]))
    return matrix.withColumn("total", total.cast(SUM))


def cumulative_aging(matrix: DataFrame) -> DataFrame:
    """Per salesperson, the running balance before and after each of the five buckets."""
    rows = F.array(*[F.struct(F.lit(i).alias("bucket_ord"), F.lit(buckets.AGENT_LABELS[i]).alias("bucket"),
                              F.col(c).alias("saldo")) for i, c in enumerate(AGENT_BUCKET_COLUMNS)])
    long = matrix.select("vendedor", F.inline(rows))
    before = Window.partitionBy("vendedor").orderBy("bucket_ord").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum("saldo").over(before), _zero()).cast(SUM)
    return (long.withColumn("acumulado_antes", prior)
            .withColumn("acumulado_despues", (F.col("acumulado_antes") + F.col("saldo")).cast(SUM)))


def debtor_statement(ledger_df: DataFrame, debtor: str) -> DataFrame:
    """One debtor's documents, latest due date first and undated last."""
    return (ledger_df.filter(F.col("deudor") == F.lit(debtor))
            .select("documento", "fecha_vencimiento", "saldo_adeudado", "estatus", "dias_vencido")
            .orderBy(F.col("fecha_vencimiento").desc_nulls_last(), F.col("documento")))


def debtor_balances(ledger_df: DataFrame, as_of: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Per named debtor (and group ``by``): documents, balance, the part past due at ``as_of`` and the latest due date."""
    late = F.when(F.col("fecha_vencimiento") < F.lit(as_of).cast("date"), F.col("saldo_adeudado"))
    return ledger_df.where("deudor is not null").groupBy(*by, "deudor").agg(
        F.count("*").alias("documentos"), F.sum("saldo_adeudado").cast(SUM).alias("saldo_adeudado"),
        F.coalesce(F.sum(late), _zero()).cast(SUM).alias("saldo_vencido"), F.max("fecha_vencimiento").alias("ultimo_vencimiento"))


def ledger_base(ledger_df: DataFrame, token: str = OVERDUE_TOKEN) -> DataFrame:
    """Balances summed per debtor, salesperson, risk bucket and status flag, with row counts.

    Every headline figure of the receivables report derives from this table:
    the risk bucket fixes the salesperson bucket (``min(bucket, 4)``) and
    whether the document is past due (``bucket >= 1``). Its size is debtors x
    salespeople x 7 x 2 at most, whatever the number of documents.
    """
    status = F.coalesce(F.col("estatus").contains(token), F.lit(False))
    return ledger_df.groupBy(
        "deudor", "vendedor", buckets.risk_bucket(F.col("dias_vencido")).alias("bucket_ord"),
        status.alias("vencido_estatus"),
    ).agg(F.sum("saldo_adeudado").alias("saldo_adeudado"), F.count(F.lit(1)).alias("documentos"))


def base_as_rows(base: DataFrame) -> DataFrame:
    """The base in the shape the ledger operators read: a day count standing for each bucket.

    Each bucket is represented by its upper edge (or 181 for the oldest), so
    the bucket operators place it where its documents belonged.
    """
    edges = buckets.RISK_EDGES + [buckets.RISK_EDGES[-1] + 1]
    days = None
    for i, edge in enumerate(edges):
        days = F.when(F.col("bucket_ord") == i, F.lit(edge)) if days is None else \
            days.when(F.col("bucket_ord") == i, F.lit(edge))
    status = F.when(F.col("vencido_estatus"), F.lit(OVERDUE_TOKEN))
    return base.select("deudor", "vendedor", "saldo_adeudado", days.alias("dias_vencido"),
                       status.alias("estatus"), "documentos")


def receivables_total_from_base(base: DataFrame) -> DataFrame:
    return base.agg(F.coalesce(F.sum("saldo_adeudado"), _zero()).cast(SUM).alias("saldo_total"),
                    F.coalesce(F.sum("documentos"), F.lit(0)).cast("bigint").alias("documentos"))


def debtors_across_names(docs: DataFrame) -> DataFrame:
    """Total owed per real debtor, whose short and legal names may stand in different sheets.

    ``cliente`` and ``razon_social`` of one row name the same debtor, and so do
    names linked over any chain of rows. Empty and blank texts are no names;
    rows without a name are left out. The debtor goes by its first short name,
    or by its first legal name if it has no short one. Rows are summed per pair
    of names before names are linked.
    """
    short, legal = (F.when(F.trim(name) != "", F.col(name)).alias(name) for name in ("cliente", "razon_social"))
    pairs = balances(docs).groupBy(short, legal).agg(F.count("*").alias("filas"), F.sum("saldo_adeudado").alias("saldo")).checkpoint()
    only_legal = F.col("cliente").isNull()
    bearers = F.array(
        F.struct(F.col("cliente").alias("name"), F.lit(True).alias("corto"), "filas", "saldo"),
        F.struct(F.col("razon_social").alias("name"), F.lit(False).alias("corto"),
                 F.when(only_legal, F.col("filas")).alias("filas"), F.when(only_legal, F.col("saldo")).alias("saldo")),
    )
    names = pairs.select(F.inline(bearers)).where("name is not null").groupBy("name").agg(
        F.max("corto").alias("corto"), F.sum("filas").alias("filas"), F.sum("saldo").alias("saldo"))
    groups = linked_groups(pairs.select(F.col("cliente").alias("a"), F.col("razon_social").alias("b")))
    return names.join(groups, "name", "left").groupBy(F.coalesce("grupo", "name").alias("grupo")).agg(
        F.coalesce(F.min(F.when(F.col("corto"), F.col("name"))), F.min("name")).alias("deudor"),
        F.count("*").alias("nombres"), F.sum("filas").alias("filas"), F.sum("saldo").cast(SUM).alias("saldo_adeudado"),
    ).drop("grupo")
