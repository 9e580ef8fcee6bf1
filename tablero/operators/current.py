"""Current sales: the latest loaded version of every sale.

Sales are exported more than once: exact repeats of a row, and revisions with
the same ``venta_id`` and a later ``cargado_en``. Every sales report reads the
current version only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_sales(ventas: DataFrame) -> DataFrame:
    """One row per ``venta_id``: the one with the greatest ``cargado_en``.

    Planned as a row-number-equals-one window, which Spark executes as a
    partial per-task group limit before the shuffle on ``venta_id`` and a final
    one after it, so repeated rows are dropped map-side. Rows equal in
    ``venta_id`` and ``cargado_en`` are copies, so the choice among them does
    not matter. Columns not used downstream are pruned from the scan.
    """
    latest = Window.partitionBy("venta_id").orderBy(F.col("cargado_en").desc())
    return (
        ventas.withColumn("_version", F.row_number().over(latest))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )
