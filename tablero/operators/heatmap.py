"""Period by product-line heatmap of local-currency sales.

The heatmap is kept long, one row per ``(anio, slot, linea)`` cell, and
pivoted only for output. Order matters and is fixed:
aggregate -> zero-fill -> select lines -> mask -> top-N -> growth.

Cells are built from a partial aggregation of the sales rows first, so every
later step (zero-fill, ranking, growth windows) works on aggregated cells
whose count is periods x lines, independent of the number of sales rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.functions import formatting as fmt
from tablero.functions import periods as P

AMOUNT = "decimal(28,4)"
KEY = ["anio", "slot", "linea"]


def _zero() -> Column:
    return F.lit(0).cast(AMOUNT)


def filter_date_range(sales: DataFrame, start: str | None = None, end: str | None = None,
                      whole_end_day: bool = False) -> DataFrame:
    """Sales with ``start <= fecha <= end``; NULL dates drop out.

    The end is taken as given, so an end at midnight excludes later sales of
    that day; ``whole_end_day=True`` keeps the whole last day instead.
    """
    out = sales.filter(F.col("fecha").isNotNull())
    if start is not None:
        out = out.filter(F.col("fecha") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        if whole_end_day:
            next_day = F.date_add(F.lit(end).cast("timestamp_ntz").cast("date"), 1).cast("timestamp_ntz")
            out = out.filter(F.col("fecha") < next_day)
        else:
            out = out.filter(F.col("fecha") <= F.lit(end).cast("timestamp_ntz"))
    return out


def dated_rows(sales: DataFrame, grain: str = P.MONTHLY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dated sales keyed by period, with ``linea`` and ``importe = valor_mn`` (NULL as 0).

    ``keep`` names extra columns to carry, such as a grouping key.
    """
    fecha = F.col("fecha")
    return sales.filter(fecha.isNotNull()).select(
        *keep,
        F.year(fecha).alias("anio"),
        P.period_slot(fecha, grain).alias("slot"),
        F.col("linea_producto").alias("linea"),
        F.coalesce(F.col("valor_mn"), F.lit(0).cast("decimal(18,4)")).alias("importe"),
    )


def line_cells(sales: DataFrame, grain: str = P.MONTHLY) -> DataFrame:
    """Observed cells only: summed amount per period and line (NULL line is its own line)."""
    return (dated_rows(sales, grain).groupBy(*KEY)
            .agg(F.sum("importe").cast(AMOUNT).alias("importe")))


def _with_period_keys(lines: DataFrame, by: list[str]) -> DataFrame:
    """Attach the group's observed period keys (``anio * 100 + slot``) to each line as ``_all_keys``.

    They are the distinct map keys of the group's lines, at most one per calendar
    period, gathered once per group. Lines stay spread over tasks.
    """
    observed = lines.select(*by, F.explode(F.map_keys("_values")).alias("key"))
    if not by:
        return lines.withColumn("_all_keys", observed.agg(F.collect_set("key")).scalar())
    groups = observed.groupBy(*(F.col(name).alias(f"_of_{name}") for name in by)).agg(F.collect_set("key").alias("_all_keys"))
    same = [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in by]
    return lines.join(groups, same).drop(*(f"_of_{name}" for name in by))


def _top(lines: DataFrame, n: int, by: list[str]) -> DataFrame:
    """The ``n`` lines with the largest ``_score`` (per group ``by``), numbered as ``rango``."""
    order = [F.col("_score").desc(), F.col("linea").asc_nulls_last()]
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    kept = lines if by else lines.orderBy(*order).limit(n)
    return kept.withColumn("rango", rank).filter(F.col("rango") <= n)


def _expand_keys(per_line: DataFrame, by: list[str], extra: list[str]) -> DataFrame:
    """One row per line and period key of ``_all_keys``, amounts looked up in the line's map."""
    expanded = per_line.select(*by, "linea", *extra, "_values", F.explode("_all_keys").alias("_key"))
    value = F.coalesce(F.element_at(F.col("_values"), F.col("_key")), _zero())
    return expanded.select(*by, (F.col("_key") / 100).cast("int").alias("anio"),
                           (F.col("_key") % 100).cast("int").alias("slot"), "linea",
                           value.cast(AMOUNT).alias("importe"), *extra)


def _line_values(cells: DataFrame, by: list[str]) -> DataFrame:
    """One row per line (per group): its amounts by period key, and its total."""
    key = F.col("anio") * 100 + F.col("slot")
    return cells.groupBy(*by, "linea").agg(
        F.map_from_entries(F.collect_list(F.struct(key, F.col("importe")))).alias("_values"),
        F.coalesce(F.sum("importe"), _zero()).alias("_score"))


def roll_up(monthly: DataFrame, grain: str) -> DataFrame:
    """Cells of a coarser grain from monthly cells (sums of monthly sums)."""
    if grain in (P.MONTHLY, P.CUSTOM):
        return monthly
    month = F.col("slot")
    slot = ((month + 2) / 3).cast("int") if grain == P.QUARTERLY else F.lit(1)
    return (monthly.groupBy("anio", slot.alias("slot"), "linea")
            .agg(F.sum("importe").cast(AMOUNT).alias("importe")))


def zero_fill(cells: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every observed period x every observed line, absent pairs as 0.

    Each line's amounts become one map; each group's observed periods (``by``,
    or all cells) are the union of its lines' map keys, attached to each line
    row and expanded. No Cartesian join is planned and a NULL line
    is a line of its own.
    """
    by = by or []
    return _expand_keys(_with_period_keys(_line_values(cells, by), by), by, [])


def zero_fill_top_lines(cells: DataFrame, n: int = 10, by: list[str] | None = None) -> DataFrame:
    """Zero-filled grid of only the ``n`` top lines (per group ``by``), with their ``rango``.

    Equivalent to zero-filling every line and keeping the top ones, since a
    zero-filled cell adds nothing to a line's score, but lines are ranked on
    their sparse totals first (one row per line), so only kept lines are
    expanded. Periods still come from all cells of the group.
    """
    by = by or []
    lines = _with_period_keys(_line_values(cells, by), by)
    return _expand_keys(_top(lines, n, by), by, ["rango"])


def grid(sales: DataFrame, grain: str = P.MONTHLY) -> DataFrame:
    """The zero-filled heatmap grid of a grain."""
    return zero_fill(line_cells(sales, grain))


def with_labels(cells: DataFrame, grain: str = P.MONTHLY, month_names: list[str] | None = None) -> DataFrame:
    """Add ``periodo_id`` and ``periodo_etiqueta`` from ``(anio, slot)``."""
    return cells.withColumns({
        "periodo_id": P.period_id(F.col("anio"), F.col("slot"), grain),
        "periodo_etiqueta": P.period_label(F.col("anio"), F.col("slot"), grain, month_names),
    })


def period_axis(cells: DataFrame, grain: str = P.MONTHLY) -> DataFrame:
    """Observed periods in time order, numbered 1..n, with ids and labels."""
    periods = cells.select("anio", "slot").distinct()
    numbered = periods.withColumn("orden", F.row_number().over(Window.orderBy("anio", "slot")))
    return with_labels(numbered, grain).select("orden", "anio", "slot", "periodo_id", "periodo_etiqueta")


def select_lines(cells: DataFrame, lines: list[str] | None = None) -> DataFrame:
    """Keep the cells of the chosen lines (exact text); ``None`` keeps all, ``[]`` keeps none."""
    if lines is None:
        return cells
    if not lines:
        return cells.filter(F.lit(False))
    return cells.filter(F.col("linea").isin(*lines))


def value_bounds(sales: DataFrame, cells: DataFrame) -> DataFrame:
    """One row: date bounds of the sales and value bounds of the grid cells."""
    dates = sales.agg(F.min("fecha").alias("fecha_min"), F.max("fecha").alias("fecha_max"))
    values = cells.agg(F.min("importe").alias("importe_min"), F.max("importe").alias("importe_max"))
    return dates.select("fecha_min", "fecha_max",
                        values.select("importe_min").scalar().alias("importe_min"),
                        values.select("importe_max").scalar().alias("importe_max"))


def mask_cells(cells: DataFrame, lo=None, hi=None) -> DataFrame:
    """``importe_visible``: the amount inside ``[lo, hi]``, else NULL; no row is removed."""
    v = F.col("importe")
    keep = F.lit(True)
    if lo is not None:
        keep = keep & (v >= F.lit(lo))
    if hi is not None:
        keep = keep & (v <= F.lit(hi))
    return cells.withColumn("importe_visible", F.when(keep, v))


def keep_top_lines(cells: DataFrame, value: str = "importe", n: int = 10, by: list[str] | None = None) -> DataFrame:
    """Cells of the ``n`` top lines (per group ``by``), with their ``rango``.

    Lines are ranked on their totals, one row per line, and the few kept ones
    joined back to their cells. A NULL line is a line of its own.
    """
    by = by or []
    scores = cells.groupBy(*by, "linea").agg(F.coalesce(F.sum(value), _zero()).alias("_score"))
    top = _top(scores, n, by).select(*(F.col(name).alias(f"_top_{name}") for name in [*by, "linea"]), "rango")
    same = [F.col(name).eqNullSafe(F.col(f"_top_{name}")) for name in [*by, "linea"]]
    return cells.join(top, same).drop(*(f"_top_{name}" for name in [*by, "linea"]))


def growth_columns(cells: DataFrame) -> DataFrame:
    """``crecimiento`` and ``is_new`` from ``importe`` and ``importe_previo``.

    Growth is ``(importe / importe_previo - 1) x 100``, NULL when the base is
    NULL or 0; a negative base is not made positive. A cell is NEW when the
    base is 0 and the amount is not.
    """
    cur, prev = F.col("importe"), F.col("importe_previo")
    growth = (cur.cast("double") / prev.cast("double") - F.lit(1.0)) * F.lit(100.0)
    return cells.withColumns({
        "crecimiento": F.when(prev.isNotNull() & (prev != 0), growth),
        "is_new": F.coalesce((prev == 0) & (cur != 0), F.lit(False)),
    })


def yoy_growth_calendar(cells: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Growth against the same line and slot (per group ``by``) exactly one calendar year earlier.

    ``importe_previo`` is NULL when that period was not observed. The window
    partitions zero-filled cells by ``(linea, slot)``; each partition holds one
    row per observed year.
    """
    w = Window.partitionBy(*(by or []), "linea", "slot").orderBy("anio").rangeBetween(-1, -1)
    return growth_columns(cells.withColumn("importe_previo", F.max("importe").over(w)))


def yoy_growth_observed(cells: DataFrame) -> DataFrame:
    """Growth against the same line and slot in the latest earlier observed year, however far back."""
    w = Window.partitionBy("linea", "slot").orderBy("anio")
    return growth_columns(cells.withColumn("importe_previo", F.lag("importe").over(w)))


def annotate_cells(growth: DataFrame) -> DataFrame:
    """``etiqueta``: 'NEW', or the amount with the growth on a second line, or the amount alone."""
    amount = fmt.money_text(F.col("importe"), 2)
    with_growth = F.concat(amount, F.lit("\n"), fmt.growth_text(F.col("crecimiento"), 1))
    label = (F.when(F.col("is_new"), F.lit("NEW"))
             .when(F.col("crecimiento").isNotNull(), with_growth)
             .otherwise(amount))
    return growth.withColumn("etiqueta", label)


def new_lines(growth: DataFrame) -> DataFrame:
    """Lines with at least one NEW cell: how many, and the earliest."""
    first = F.min(F.struct("anio", "slot"))
    return (growth.filter("is_new").groupBy("linea")
            .agg(F.count(F.lit(1)).alias("celdas_new"), first.alias("_first"))
            .select("linea", "celdas_new", F.col("_first.anio").alias("primer_anio"),
                    F.col("_first.slot").alias("primer_mes")))


def cell_intensity(growth: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Min-max score of every cell against all cells (0 when all are equal) and its class.

    ``clase`` is 'new' for NEW cells, else 'high' above ``threshold``, else
    'low'. The bounds are one aggregate read as scalar subqueries.
    """
    bounds = growth.agg(F.min("importe").alias("lo"), F.max("importe").alias("hi"))
    lo = bounds.select(F.col("lo").cast("double")).scalar()
    hi = bounds.select(F.col("hi").cast("double")).scalar()
    score = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("importe").cast("double") - lo) / (hi - lo))
    scored = growth.withColumn("score", score)
    clase = (F.when(F.col("is_new"), F.lit("new"))
             .when(F.col("score") > threshold, F.lit("high")).otherwise(F.lit("low")))
    return scored.withColumn("clase", clase)


def pivot_wide(cells: DataFrame, lines: list, value: str = "importe") -> DataFrame:
    """One row per period, one column per line, for display and export.

    ``lines`` is the ranked list of displayed lines (a top-N, so bounded);
    a NULL line becomes the column 'null'. File formats do not tell column names
    apart by case, so a name that is taken gets a number: 'TINTAS (2)'.
    """
    period = ["anio", "slot", "periodo_id", "periodo_etiqueta"]
    taken, columns = set(period), []
    for line in lines:
        name = base = "null" if line is None else str(line)
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{base} ({number})"
        taken.add(name.lower())
        columns.append(F.sum(F.when(F.col("linea").eqNullSafe(F.lit(line)), F.col(value))).alias(name))
    return cells.groupBy(*period).agg(*columns)
