"""Landed tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name``; accepts ``name.parquet`` files or plain folders."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table lazily; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def ventas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sales rows, one per exported line, repeats and revisions included."""
    return read_table(spark, tables_dir, "ventas")


def tipos_cambio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly exchange rates, local currency per USD."""
    return read_table(spark, tables_dir, "tipos_cambio")


def cxc_documentos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivables documents as read from the current and overdue ledger sheets."""
    return read_table(spark, tables_dir, "cxc_documentos")


def hojas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged cells of raw export files, one row per sheet row."""
    return read_table(spark, tables_dir, "hojas")
