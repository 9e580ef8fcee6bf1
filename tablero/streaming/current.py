"""Totals over current sales, kept up to date while landed rows arrive.

A sale can be loaded again with a later ``cargado_en`` (a revision); totals
count only its latest version. Every micro-batch is compared with the versions
stored so far: what it replaces and what it adds change the totals with sign -1
and +1. A late row changes the group of its own sale date, however old.

Both tables are plain Parquet and only ever appended to. Each row carries the
batch it came from: a batch that runs again after a failure leaves its own
versions out of the comparison, so it appends the same changes again, and equal
changes of one batch count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablero.operators.current import current_sales
from tablero.session import has_table

VERSIONS = "versiones"
TOTALS = "cambios"
BATCH = "lote"
OPERATIONS = "operaciones"


def agent_year_changes(changes: DataFrame) -> DataFrame:
    """Signed totals per salesperson and sale year (dated rows with an amount)."""
    rows = changes.filter(F.col("fecha").isNotNull() & F.col("valor_usd").isNotNull())
    return rows.groupBy("agente", F.year("fecha").alias("anio")).agg(
        F.sum(F.col("signo") * F.col("valor_usd")).alias("total_ventas"), F.sum("signo").alias(OPERATIONS))


def monthly_line_changes(changes: DataFrame) -> DataFrame:
    """Signed local-currency totals per sale month and product line (dated rows)."""
    rows = changes.filter(F.col("fecha").isNotNull())
    amount = F.coalesce(F.col("valor_mn"), F.lit(0).cast("decimal(18,4)"))
    return rows.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
                        F.col("linea_producto").alias("linea")).agg(
        F.sum(F.col("signo") * amount).alias("importe"), F.sum("signo").alias(OPERATIONS))


def signed_changes(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The versions that ``batch`` adds to current sales (``signo`` 1) and those that they replace (-1)."""
    rows = current_sales(batch).withColumn("_stored", F.lit(False))
    if stored is not None:
        touched = stored.join(batch.select("venta_id"), "venta_id", "left_semi")
        rows = rows.unionByName(current_sales(touched).select(batch.columns).withColumn("_stored", F.lit(True)))
    newest_first = Window.partitionBy("venta_id").orderBy(F.desc("cargado_en"), F.desc("_stored"))
    ranked = rows.withColumn("_place", F.row_number().over(newest_first))
    sign = F.when(F.col("_stored") & (F.col("_place") > 1), -1).when(~F.col("_stored") & (F.col("_place") == 1), 1)
    return ranked.withColumn("signo", sign).where("signo is not null").drop("_stored", "_place")


def apply_batch(batch: DataFrame, name: str, path: str, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Append the landed rows of the batch called ``name``, and what they change in the totals, at ``path``.

    ``summarise`` turns signed changes into groups with a measure and
    ``operaciones``. A table keeps one kind of totals from its first batch on.
    """
    spark, versions = batch.sparkSession, f"{path}/{VERSIONS}"
    others = spark.read.parquet(versions).where(F.col(BATCH) != name) if has_table(spark, versions) else None
    totals = summarise(signed_changes(batch, others))
    totals.withColumn(BATCH, F.lit(name)).write.mode("append").parquet(f"{path}/{TOTALS}")
    batch.withColumn(BATCH, F.lit(name)).write.mode("append").parquet(versions)


def start_totals(stream: DataFrame, path: str, checkpoint_path: str, summarise: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Keep current sales and their totals at ``path`` up to date with a stream of landed rows."""

    def apply(batch: DataFrame, number: int) -> None:
        # The query's id lives in its checkpoint, so a restarted query names its batches as before.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_batch(batch, f"{query}/{number}", path, summarise)

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path).start()


def read_totals(spark: SparkSession, path: str, measure: str) -> DataFrame:
    """The current totals, without groups whose every row was replaced."""
    if not has_table(spark, f"{path}/{TOTALS}"):
        raise ValueError(f"no totals at {path}")
    changes = spark.read.parquet(f"{path}/{TOTALS}").distinct()
    group = [name for name in changes.columns if name not in (BATCH, measure, OPERATIONS)]
    totals = changes.groupBy(*group).agg(F.sum(measure).alias(measure), F.sum(OPERATIONS).alias(OPERATIONS))
    return totals.filter(F.col(OPERATIONS) > 0)
