"""Streaming reads of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A file-source path for ``path``: folders as they are, a single file as a glob matching only it."""
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))
