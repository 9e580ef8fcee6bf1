"""Csv files cut into pieces give the records of the whole file."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablero.sources import csv_records
from tablero.sources.csv_records import borders, records
from tablero.sources.workbooks import read_spreadsheet_files, stage_files

FILES = "archivo string, contenido binary, codificacion string"


@pytest.fixture()
def small_pieces(monkeypatch):
    monkeypatch.setattr(csv_records, "PIECE_BYTES", 40)


def export(rows):
    """An invented export; every third text has a line break, a comma and quotes."""
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    writer.writerow(["Fecha", "Nota", "Valor"])
    for n in range(rows):
        writer.writerow(["2024-01-01", f'dijo "sí",\n\n"{n}"\r\nfin' if n % 3 == 0 else f"nota {n}", n])
    return out.getvalue()


def whole(text):
    """The records as one reader over the whole file has them."""
    return list(records(text))


def staged_rows(spark, *files):
    rows = stage_files(spark.createDataFrame(files, FILES)).collect()
    return {name: sorted((r.fila, r.celdas) for r in rows if r.archivo == name and not r.error) for name, _, _ in files}, rows


def test_pieces_of_a_file_are_parsed_as_one(spark, small_pieces):
    text = export(60)
    long = "a," + '"' + "línea\n" * 200 + '"' + "\n,,\n\nfin,,\n"
    files = [("a.csv", text.encode(), "UTF-8"), ("b.CSV", long.encode("latin-1"), "ISO-8859-1"), ("c.csv", b"\xef\xbb\xbf\"x\ny\",1", "UTF-8"), ("d.csv", b"", "UTF-8")]
    found, _ = staged_rows(spark, *files)
    assert found["a.csv"] == whole(text)
    assert found["b.CSV"] == [(0, ["a", "línea\n" * 200]), (1, []), (3, ["fin"])]
    assert found["c.csv"] == [(0, ["x\ny", "1"])]
    assert found["d.csv"] == []


def test_a_large_file_is_parsed_by_several_tasks(spark, small_pieces):
    files = spark.createDataFrame([("a.csv", export(200).encode(), "UTF-8")], FILES)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = stage_files(files).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert tasks > 4


def test_many_small_files_are_not_grouped_one_by_one(spark):
    """A Python call with a data frame per file costs more than reading the file."""
    staged = stage_files(spark.createDataFrame([("a.csv", b"a\n", "UTF-8")], FILES))
    assert "FlatMapGroups" not in staged._jdf.queryExecution().optimizedPlan().toString()


def test_long_fields_and_wrong_encodings(spark):
    text = "a,b\n" + "x" * 200_000 + ",1\n"
    found, rows = staged_rows(spark, ("a.csv", text.encode(), "UTF-8"), ("b.csv", b"ok\n" * 9 + b"\xe9\n", "UTF-8"), ("c.csv", b"a\n", "no-such"))
    assert found["a.csv"] == [(0, ["a", "b"]), (1, ["x" * 200_000, "1"])]
    assert sorted(r.archivo for r in rows if r.error) == ["b.csv", "c.csv"]
    assert found["b.csv"] == found["c.csv"] == []


def test_files_in_a_folder_are_split_by_the_text_reader(spark, tmp_path, small_pieces):
    text = export(300)
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "a+b ñ%20.csv").write_bytes(b"\xef\xbb\xbf" + text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_spreadsheet_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.fila, r.celdas) for r in found) == whole(text)
    assert {r.archivo for r in found} == {"sub/a+b ñ%20.csv"}


@settings(max_examples=300, deadline=None)
@given(st.text('a",\n\r', max_size=40), st.text('a",\n\r', max_size=40))
def test_borders_agree_with_the_csv_reader(first, second):
    """Wherever a file is cut, the second part begins as the first one ended."""
    first += "\n"
    inside, ends, _ = borders(first.encode(), False)
    rows = list(csv.reader(io.StringIO(first + second, newline="")))
    head = borders(second.encode(), True)[2] if inside else 0
    before = list(csv.reader(io.StringIO(first + second[:head], newline="")))
    assert len(before) == ends + inside
    assert before + list(csv.reader(io.StringIO(second[head:], newline=""))) == rows
