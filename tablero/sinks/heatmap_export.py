"""Export of heatmap matrices as one workbook per key, built on executors.

Cells arrive already aggregated (periods x top lines of one key), so each
group handed to Python is bounded by the number of periods times the number
of displayed lines, never by the number of sales rows.
"""

from __future__ import annotations

import hashlib
import unicodedata
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.session import qualified
from tablero.sinks.workbooks import write_bytes, xlsx_bytes

SHEET_NAME = "Heatmap_Filtrado"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("clave", T.StringType()),
    T.StructField("ruta", T.StringType()),
    T.StructField("filas", T.LongType()),
    T.StructField("columnas", T.LongType()),
    T.StructField("bytes", T.LongType()),
])


def file_name(key: str | None) -> str:
    """A stable file name per key: a readable ASCII slug and a digest of the exact text."""
    text = "" if key is None else key
    slug = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    slug = "".join(ch if ch.isalnum() else "_" for ch in slug).strip("_")[:40] or "sin_nombre"
    digest = hashlib.sha1(("\x00null" if key is None else "\x01" + text).encode("utf-8")).hexdigest()[:10]
    return f"heatmap_{slug}_{digest}.xlsx"


def _matrix_rows(pdf: pd.DataFrame) -> tuple[list[tuple[int, list]], int]:
    periods = pdf[["anio", "slot", "periodo_etiqueta"]].drop_duplicates().sort_values(["anio", "slot"])
    lines = pdf[["rango", "linea"]].drop_duplicates().sort_values("rango")
    header = ["Periodo"] + [("(sin línea)" if x is None else x) for x in lines["linea"]]
    values = {(a, s, r): v for a, s, r, v in zip(pdf["anio"], pdf["slot"], pdf["rango"], pdf["importe"])}
    rows = [(0, header)]
    for i, (a, s, label) in enumerate(periods.itertuples(index=False), start=1):
        rows.append((i, [label] + [values.get((a, s, r)) for r in lines["rango"]]))
    return rows, len(header)


def _write_one(pdf: pd.DataFrame, key, out_dir: str) -> tuple:
    rows, width = _matrix_rows(pdf)
    data = xlsx_bytes([(SHEET_NAME, rows)])
    path = f"{out_dir.rstrip('/')}/{file_name(key)}"
    write_bytes(path, data)
    return key, path, len(rows) - 1, width - 1, len(data)


def workbook_writer(out_dir: str, key_column: str):
    """A grouped-map function writing the workbook of one key; returns its manifest row."""
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf[key_column].iloc[0]
        row = _write_one(pdf, None if pd.isna(key) else key, out_dir)
        return pd.DataFrame([row], columns=[f.name for f in MANIFEST_SCHEMA.fields])
    return write


def export_workbooks(cells: DataFrame, out_dir: str, key_column: str) -> DataFrame:
    """Write one workbook per key under ``out_dir``, and return the manifest of them.

    ``cells`` needs ``key_column, anio, slot, periodo_etiqueta, rango, linea, importe``.
    A key's cells are bounded (periods x displayed lines), so each key is one
    group. The set is written beside ``out_dir``, together with its manifest
    (``manifiesto``), and takes that name once it is whole: an export that fails
    leaves no ``out_dir``. Nothing that exists there is replaced.
    """
    spark = cells.sparkSession
    target = qualified(spark, out_dir).rstrip("/")
    parent, name = target.rsplit("/", 1)
    passing = f"{parent}/_{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(target)):
        raise FileExistsError(out_dir)
    cols = [key_column, "anio", "slot", "periodo_etiqueta", "rango", "linea", "importe"]
    written = cells.select(*cols).groupBy(key_column).applyInPandas(workbook_writer(passing, key_column), MANIFEST_SCHEMA)
    final = F.concat(F.lit(target), F.substring("ruta", len(passing) + 1, 1000))
    try:
        written.withColumn("ruta", final).write.parquet(f"{passing}/manifiesto")
        if not files.rename(path(passing), path(target)):
            raise OSError(f"could not move the workbooks to {out_dir}")
    except BaseException:
        files.delete(path(passing), True)
        raise
    return spark.read.parquet(f"{target}/manifiesto")
