"""Year-versus-year comparison of monthly sales, by the exported year and month.

Exported months outside 1..12 count as NULL; rows with a NULL year or month
drop out; a NULL amount counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.functions.numbers import rounded_ratio, valid_month

USD_SUM = "decimal(28,4)"
MONTHS = list(range(1, 13))


def _zero() -> Column:
    return F.lit(0).cast(USD_SUM)


def exported_months(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows keyed by exported year and valid month, with the amount NULL as 0."""
    return (
        sales.select(*by, "anio", valid_month(F.col("mes")).alias("mes"),
                     F.coalesce(F.col("valor_usd"), F.lit(0).cast("decimal(18,4)")).alias("valor_usd"))
        .filter(F.col("anio").isNotNull() & F.col("mes").isNotNull())
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """USD sales per exported year and month present."""
    return (exported_months(sales).groupBy("anio", "mes")
            .agg(F.sum("valor_usd").cast(USD_SUM).alias("valor_usd")))


def year_month_matrix(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per exported year (and group ``by``), months '1'..'12' zero-filled.

    Written as twelve conditional sums in one aggregation rather than a
    ``pivot``, which would need a value-discovery job and a second shuffle.
    """
    rows = exported_months(sales, by)
    cols = [F.coalesce(F.sum(F.when(F.col("mes") == m, F.col("valor_usd"))), _zero()).cast(USD_SUM).alias(str(m))
            for m in MONTHS]
    return rows.groupBy(*by, "anio").agg(*cols)


def year_month_series(matrix: DataFrame) -> DataFrame:
    """The matrix in long form: twelve rows per year."""
    return (matrix.unpivot("anio", [str(m) for m in MONTHS], "mes", "valor_usd")
            .select("anio", F.col("mes").cast("int").alias("mes"), F.col("valor_usd").cast(USD_SUM)))


def compare_years(sales: DataFrame, y1, y2, by: tuple[str, ...] = ()) -> DataFrame:
    """Month by month: both years' totals, difference and percentage change.

    ``y1`` and ``y2`` are years or Columns (for example scalar subqueries of a
    data-dependent year pair). One row per month present in either year; the
    missing side is 0. The percentage divides in decimal arithmetic, is
    rounded half-even to 2 places and is NULL when the first year is 0. With
    ``by``, every group is compared on its own.
    """
    y1c = y1 if isinstance(y1, Column) else F.lit(y1)
    y2c = y2 if isinstance(y2, Column) else F.lit(y2)
    rows = exported_months(sales, by).filter((F.col("anio") == y1c) | (F.col("anio") == y2c))
    out = rows.groupBy(*by, "mes").agg(
        F.coalesce(F.sum(F.when(F.col("anio") == y1c, F.col("valor_usd"))), _zero()).cast(USD_SUM).alias("valor_1"),
        F.coalesce(F.sum(F.when(F.col("anio") == y2c, F.col("valor_usd"))), _zero()).cast(USD_SUM).alias("valor_2"),
    )
    diff = (F.col("valor_2") - F.col("valor_1")).cast("decimal(29,4)")
    pct = rounded_ratio(F.col("diferencia") * 100, F.col("valor_1"), 2)
    return (out.withColumn("diferencia", diff)
            .withColumn("pct_variacion", F.when(F.col("valor_1") != 0, pct).cast("double")))


def comparison_series(comparison: DataFrame, y1, y2) -> DataFrame:
    """The comparison in long form: four series per month, NULL percentages kept as rows."""
    label1 = (y1 if isinstance(y1, Column) else F.lit(y1)).cast("string")
    label2 = (y2 if isinstance(y2, Column) else F.lit(y2)).cast("string")
    series = F.array(
        F.struct(label1.alias("variable"), F.col("valor_1").cast("double").alias("valor")),
        F.struct(label2.alias("variable"), F.col("valor_2").cast("double").alias("valor")),
        F.struct(F.lit("Diferencia").alias("variable"), F.col("diferencia").cast("double").alias("valor")),
        F.struct(F.lit("% Variación").alias("variable"), F.col("pct_variacion").alias("valor")),
    )
    return comparison.select("mes", F.inline(series))


def year_pair(sales: DataFrame, base: int | None = None) -> DataFrame:
    """The default pair of years to compare, as one row ``(anio_1, anio_2)``.

    ``anio_1`` is ``base`` when present, else the earliest year; ``anio_2`` is
    the next larger year present, wrapping to the earliest. No row when fewer
    than two years are present. The distinct years are a tiny set collected in
    one aggregate; nothing reaches the driver.
    """
    years = (exported_months(sales).select("anio").distinct()
             .agg(F.array_sort(F.collect_list("anio")).alias("ys")))
    ys = F.col("ys")
    first = F.try_element_at(ys, F.lit(1))
    a1 = first if base is None else F.when(F.array_contains(ys, F.lit(base)), F.lit(base)).otherwise(first)
    a2 = F.coalesce(F.try_element_at(F.filter(ys, lambda y: y > F.col("anio_1")), F.lit(1)), first)
    return (years.filter(F.size(ys) >= 2)
            .withColumn("anio_1", a1.cast("int"))
            .withColumn("anio_2", a2.cast("int"))
            .select("anio_1", "anio_2"))
