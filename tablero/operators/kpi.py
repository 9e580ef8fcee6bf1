"""Sales KPI operators: totals, filters, salesperson rankings and shares.

Salesperson and product-line names compare exactly as stored (case, spaces
and Unicode form matter) and a NULL name forms its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.functions import formatting as fmt
from tablero.functions.numbers import rounded_ratio
from tablero.operators.numbering import number_rows

USD_SUM = "decimal(28,4)"
MN_SUM = "decimal(38,8)"


def _zero(type_: str) -> Column:
    return F.lit(0).cast(type_)


def sales_totals(converted: DataFrame) -> DataFrame:
    """One row: USD total, local-currency total and the count of all rows."""
    return converted.agg(
        F.coalesce(F.sum("valor_usd"), _zero(USD_SUM)).cast(USD_SUM).alias("total_usd"),
        F.coalesce(F.sum("valor_mn_calc"), _zero(MN_SUM)).cast(MN_SUM).alias("total_mn"),
        F.count(F.lit(1)).alias("operaciones"),
    )


def filter_sales(sales: DataFrame, agent: str | None = None, line: str | None = None) -> DataFrame:
    """Rows of one salesperson and one product line; ``None`` means no filter on that column."""
    out = sales
    if agent is not None:
        out = out.filter(F.col("agente") == F.lit(agent))
    if line is not None:
        out = out.filter(F.col("linea_producto") == F.lit(line))
    return out


def filtered_totals(converted: DataFrame, agent: str | None = None, line: str | None = None) -> DataFrame:
    """The headline totals after :func:`filter_sales`."""
    return sales_totals(filter_sales(converted, agent, line))


def agent_ranking(converted: DataFrame) -> DataFrame:
    """Per salesperson: USD and local-currency revenue, count of rows with an amount, and rank.

    The rank orders the unrounded USD total descending, ties by name with NULL
    last; totals are then rounded half-even to whole units.
    """
    per_agent = converted.groupBy("agente").agg(
        F.coalesce(F.sum("valor_usd"), _zero(USD_SUM)).alias("_usd"),
        F.coalesce(F.sum("valor_mn_calc"), _zero(MN_SUM)).alias("_mn"),
        F.count("valor_usd").alias("operaciones"),
    )
    return _ranked(per_agent)


def _ranked(per_agent: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Number the salespeople by ``_usd`` and round their totals."""
    order = [F.col("_usd").desc(), F.col("agente").asc_nulls_last()]
    if by:
        ranked = per_agent.withColumn("ranking", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    else:
        ranked = number_rows(per_agent, order, "ranking")
    return ranked.select(
        *by, F.col("ranking").cast("int").alias("ranking"), "agente",
        F.bround("_usd", 0).cast("decimal(28,0)").alias("total_usd"),
        F.bround("_mn", 0).cast("decimal(38,0)").alias("total_mn"),
        "operaciones",
    )


def complete_sales(sales: DataFrame) -> DataFrame:
    """Salesperson, sale year and amount of rows with both a year and an amount."""
    return (
        sales.select("venta_id", "agente", F.year("fecha").alias("anio"), "valor_usd")
        .filter(F.col("anio").isNotNull() & F.col("valor_usd").isNotNull())
    )


def dated_with_amount(sales: DataFrame) -> DataFrame:
    """Rows with a sale date and an amount, the base of the per-salesperson charts."""
    return sales.filter(F.col("fecha").isNotNull() & F.col("valor_usd").isNotNull())


def agent_year_sales(sales: DataFrame) -> DataFrame:
    """Sales total and count per salesperson and year of the sale date."""
    return (
        dated_with_amount(sales)
        .groupBy("agente", F.year("fecha").alias("anio"))
        .agg(F.sum("valor_usd").cast(USD_SUM).alias("total_ventas"),
             F.count(F.lit(1)).alias("operaciones"))
    )


def _with_share(per_agent: DataFrame, value: str, name: str = "porcentaje") -> DataFrame:
    grand = F.sum(value).over(Window.partitionBy())
    return per_agent.withColumn(
        name, F.try_divide(F.col(value).cast("double"), grand.cast("double")) * F.lit(100.0))


def agent_totals(sales: DataFrame) -> DataFrame:
    """Per salesperson over all years: total, count and share of the grand total.

    The share divides by the total over all salespeople (a window over the
    aggregated rows); it is NULL when that total is 0.
    """
    per_agent = dated_with_amount(sales).groupBy("agente").agg(
        F.sum("valor_usd").cast(USD_SUM).alias("total_ventas"),
        F.count(F.lit(1)).alias("operaciones"),
    )
    return _with_share(per_agent, "total_ventas")


def latest_sales(sales: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest sales, undated last, ties by ``venta_id``; a top-k, not a full sort."""
    top = sales.orderBy(F.col("fecha").desc_nulls_last(), F.col("venta_id").asc()).limit(n)
    order = Window.orderBy(F.col("fecha").desc_nulls_last(), F.col("venta_id").asc())
    return top.withColumn("posicion", F.row_number().over(order))


def stringify_dimensions(sales: DataFrame, null_label: str = "nan",
                         columns: tuple[str, ...] = ("agente", "linea_producto")) -> DataFrame:
    """Salesperson and product line as text labels, NULL shown as ``null_label``."""
    return sales.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(null_label)) for c in columns})


def add_calendar(sales: DataFrame) -> DataFrame:
    """Year, month and quarter of the sale date next to the exported year and month.

    Exported months outside 1..12 become NULL.
    """
    return sales.withColumns({
        "anio_fecha": F.year("fecha"),
        "mes_fecha": F.month("fecha"),
        "trimestre": F.quarter("fecha"),
        "anio_export": F.col("anio"),
        "mes_export": F.when(F.col("mes").between(1, 12), F.col("mes")),
    })


def dimension_values(sales: DataFrame) -> DataFrame:
    """Distinct years of the sale date, salespeople and product lines, numbered per dimension.

    One grouping-sets aggregation computes the three distinct lists in a
    single pass; ``grouping_id`` tells the sets apart, so a NULL salesperson
    or line stays a value of its own. Values sort ascending with NULL last;
    years sort numerically and undated sales give no year.
    """
    rows = sales.select(F.year("fecha").alias("_anio"), "agente", "linea_producto")
    sets = rows.groupingSets([["_anio"], ["agente"], ["linea_producto"]], "_anio", "agente", "linea_producto") \
        .agg(F.grouping_id().alias("_gid"))
    # grouping_id bits follow (_anio, agente, linea_producto); a set keeps its own column's bit at 0.
    dimension = (F.when(F.col("_gid") == 3, F.lit("anio")).when(F.col("_gid") == 5, F.lit("agente"))
                 .otherwise(F.lit("linea_producto")))
    valor = (F.when(F.col("_gid") == 3, F.col("_anio").cast("string"))
             .when(F.col("_gid") == 5, F.col("agente")).otherwise(F.col("linea_producto")))
    values = (sets.filter((F.col("_gid") != 3) | F.col("_anio").isNotNull())
              .select(dimension.alias("dimension"), valor.alias("valor"),
                      F.when(F.col("_gid") == 3, F.col("_anio")).alias("_num")))
    numbered = number_rows(values, [F.col("_num").asc_nulls_last(), F.col("valor").asc_nulls_last()], "orden", within="dimension")
    return numbered.select("dimension", "valor", F.col("orden").cast("int").alias("orden"))


def format_report_values(sales: DataFrame) -> DataFrame:
    """Display text of per-salesperson totals, counts and shares for report tables."""
    per_agent = dated_with_amount(sales).groupBy("agente").agg(
        F.sum("valor_usd").cast(USD_SUM).alias("_total"),
        F.count(F.lit(1)).alias("_n"),
    )
    grand = F.sum("_total").over(Window.partitionBy())
    share = rounded_ratio(F.col("_total") * F.lit(100), grand, 1)
    # A small negative share that rounds to zero keeps its sign, as '-0.0%'.
    sign = F.when((share == 0) & (F.col("_total") * F.signum(grand) < 0), "-").otherwise("")
    return per_agent.select(
        "agente",
        fmt.money_text(F.col("_total"), 2).alias("total_txt"),
        fmt.money_text(F.col("_total"), 0).alias("total_redondo_txt"),
        fmt.count_text(F.col("_n")).alias("operaciones_txt"),
        F.when(grand != 0, F.concat(sign, fmt.percent_text(share, 1))).alias("porcentaje_txt"),
    )


def approx_distinct_dimensions(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sale year: estimated distinct salespeople and product lines, and the exact row count.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per year and task whatever the number of rows; ``rsd`` is the
    relative standard deviation of the estimate.
    """
    return (sales.filter(F.col("fecha").isNotNull())
            .groupBy(F.year("fecha").alias("anio"))
            .agg(F.approx_count_distinct("agente", rsd).cast("double").alias("agentes"),
                 F.approx_count_distinct("linea_producto", rsd).cast("double").alias("lineas"),
                 F.count(F.lit(1)).alias("ventas")))


def agent_year_base(converted: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per salesperson and sale year (NULL when undated): the sums and counts every KPI part needs.

    With ``by``, such as the file a sale came from, every group is a report of its own.

    ``sum_usd`` and ``sum_mn`` ignore NULL amounts; ``n_usd`` counts rows with
    an amount and ``n_all`` every row. One partial aggregation turns the
    sales into a table of salespeople x years, from which the ranking, the
    totals, the per-year sales and the shares are all derived.
    """
    return converted.groupBy(*by, "agente", F.year("fecha").alias("anio")).agg(
        F.sum("valor_usd").alias("sum_usd"),
        F.sum("valor_mn_calc").alias("sum_mn"),
        F.count("valor_usd").alias("n_usd"),
        F.count(F.lit(1)).alias("n_all"),
    )


def totals_from_base(base: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """:func:`sales_totals` from the salesperson x year base."""
    return base.groupBy(*by).agg(
        F.coalesce(F.sum("sum_usd"), _zero(USD_SUM)).cast(USD_SUM).alias("total_usd"),
        F.coalesce(F.sum("sum_mn"), _zero(MN_SUM)).cast(MN_SUM).alias("total_mn"),
        F.coalesce(F.sum("n_all"), F.lit(0)).cast("bigint").alias("operaciones"),
    )


def ranking_from_base(base: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """:func:`agent_ranking` from the salesperson x year base."""
    converted = base.select(*by, "agente", F.col("sum_usd").alias("valor_usd"), F.col("sum_mn").alias("valor_mn_calc"),
                            "n_usd")
    per_agent = converted.groupBy(*by, "agente").agg(
        F.coalesce(F.sum("valor_usd"), _zero(USD_SUM)).alias("_usd"),
        F.coalesce(F.sum("valor_mn_calc"), _zero(MN_SUM)).alias("_mn"),
        F.sum("n_usd").cast("bigint").alias("operaciones"),
    )
    return _ranked(per_agent, by)


def agent_year_from_base(base: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """:func:`agent_year_sales` from the salesperson x year base."""
    return (base.filter(F.col("anio").isNotNull() & (F.col("n_usd") > 0))
            .select(*by, "agente", "anio", F.col("sum_usd").cast(USD_SUM).alias("total_ventas"),
                    F.col("n_usd").alias("operaciones")))


def agent_totals_from_base(base: DataFrame) -> DataFrame:
    """:func:`agent_totals` from the salesperson x year base."""
    per_agent = agent_year_from_base(base).groupBy("agente").agg(
        F.sum("total_ventas").cast(USD_SUM).alias("total_ventas"),
        F.sum("operaciones").cast("bigint").alias("operaciones"))
    return _with_share(per_agent, "total_ventas")
