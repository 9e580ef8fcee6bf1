"""Report outputs: every part of a report written as its own Parquet table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_parts(parts: dict[str, DataFrame], out_dir: str, partition_by: dict[str, list[str]] | None = None
                ) -> dict[str, str]:
    """Write each named part under ``out_dir/<name>``; returns the paths.

    Writes are whole-folder and deterministic, so a retried task or a re-run
    into a fresh folder gives the same files.
    """
    partition_by = partition_by or {}
    paths = {}
    for name, df in parts.items():
        path = os.path.join(out_dir, name)
        writer = df.write
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(path)
        paths[name] = path
    return paths


def read_part(spark: SparkSession, paths: dict[str, str], name: str) -> DataFrame:
    return spark.read.parquet(paths[name])


def export_report(df: DataFrame, path: str, fmt: str = "parquet", by: list[str] | None = None) -> DataFrame | None:
    """Write a report table as Parquet or CSV (partitioned by ``by``), or as one workbook per key.

    For ``fmt='xlsx'`` the frame needs the heatmap cell columns and ``by``
    holds the single key column; the manifest of written files is returned.
    """
    if fmt == "xlsx":
        from tablero.sinks.heatmap_export import export_workbooks

        if not by or len(by) != 1:
            raise ValueError("workbook export needs exactly one key column in 'by'")
        manifest = export_workbooks(df, path, by[0])
        return manifest
    writer = df.write
    if by:
        writer = writer.partitionBy(*by)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return None
