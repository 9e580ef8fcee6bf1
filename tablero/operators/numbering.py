"""Numbering all rows of a table in one order, without gathering them in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLACE = "_place"


def number_rows(rows: DataFrame, order: list[Column], name: str, within: str | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, … over all rows in the given order; rows that are equal in it take any turn.

    ``within`` names a column without NULLs whose every value has numbers of its own.

    Rows are sorted over range partitions and written to the checkpoint folder;
    then each partition's numbers start after the row counts of those before it.
    Only these counts, one per partition, reach the driver.
    """
    order = [F.asc(within), *order] if within else order
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = spread.withColumn(_PLACE, F.monotonically_increasing_id()).checkpoint()
    # The upper bits of that number name the partition, the lower 33 count its rows from 0.
    part, row = F.shiftright(_PLACE, 33), F.col(_PLACE).bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = accumulate((size for _, size in sizes), initial=1)
    first = rows.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "_part long, _first long")
    numbered = placed.join(F.broadcast(first), part == F.col("_part"))
    numbered = numbered.select(*rows.columns, (F.col("_first") + row).alias(name))
    if within is None:
        return numbered
    before = numbered.groupBy(within).agg((F.min(name) - 1).alias("_before"))
    return numbered.join(before, within).select(*rows.columns, (F.col(name) - F.col("_before")).alias(name))
