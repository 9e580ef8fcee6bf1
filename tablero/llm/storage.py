"""Results between the steps of an operator, kept without the shuffle files that led to them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(rows: DataFrame) -> DataFrame:
    """Write a small or medium result to the shared checkpoint folder and go on from there."""
    with _freeing_shuffles(rows.sparkSession):
        return rows.checkpoint()


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep a large result as a compressed table beside the checkpoints, for as long as the block runs."""
    spark = rows.sparkSession
    folder = spark.sparkContext._jsc.sc().getCheckpointDir()
    if folder.isEmpty():
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.get()}/table-{uuid.uuid4().hex}")
    with _freeing_shuffles(spark):
        rows.write.option("compression", "zstd").parquet(path.toString())
    try:
        yield spark.read.parquet(path.toString())
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
