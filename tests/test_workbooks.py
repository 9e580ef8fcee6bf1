import io
import os
import re
import tracemalloc
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablero.plans.heatmap import agent_heatmap_cells
from tablero.operators.current import current_sales
from tablero.sinks.heatmap_export import export_workbooks, file_name
from tablero.sinks.workbooks import xlsx_bytes
from tablero.sources.workbooks import parse_xlsx, read_spreadsheet_files, readable, stage_files
from tests import fixtures as fx


def test_xlsx_round_trip():
    sheets = [("Resumen", [(0, ["Concepto", "Total"]), (2, ["Neto", None, "x & <y>"])]),
              ("X AGENTE", [(0, ["Fecha"]), (1, ["2024-01-01"])])]
    rows = list(parse_xlsx(xlsx_bytes(sheets)))
    assert rows[0] == ("Resumen", ["Resumen", "X AGENTE"], 0, ["Concepto", "Total"])
    assert rows[1] == ("Resumen", ["Resumen", "X AGENTE"], 2, ["Neto", None, "x & <y>"])
    assert rows[3][2:] == (1, ["2024-01-01"])


def test_file_names_distinguish_exact_keys():
    assert file_name("Ana") != file_name("ana") != file_name("Ana ")
    assert file_name(None).endswith(".xlsx")


def test_heatmap_export_writes_one_workbook_per_salesperson(spark, scratch):
    cells = agent_heatmap_cells(current_sales(fx.ventas(spark)))
    manifest = export_workbooks(cells, os.path.join(scratch, "libros"), "agente").collect()
    assert len(manifest) == 3
    ana = [m for m in manifest if m.clave == "Ana"][0]
    rows = list(parse_xlsx(open(ana.ruta.removeprefix("file:"), "rb").read()))
    assert rows[0][0] == "Heatmap_Filtrado"
    assert rows[0][3][0] == "Periodo"
    assert ana.filas == 4
    staged = read_spreadsheet_files(spark, os.path.join(scratch, "libros"))
    assert staged.filter("fila = 0").count() == 3
    total = sum(Decimal(c) for r in staged.filter("fila > 0").collect() for c in r.celdas[1:] if c is not None)
    assert total == Decimal("900")


def styled_workbook(cells):
    """An invented workbook whose styles 1 to 3 are a built-in date, a date with time, and money with a [Red] part."""
    plain = xlsx_bytes([("Hoja1", [(0, ["x"])])])
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(plain)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            if name.endswith("sheet1.xml"):
                data = re.sub(b"<c .*</c>", cells.encode(), data)
            new.writestr(name, data)
        new.writestr("xl/styles.xml", '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts>'
                     '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/><numFmt numFmtId="165" formatCode="#,##0.00;[Red]-#,##0.00"/></numFmts>'
                     '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
    return out.getvalue()


def test_dates_and_numbers_are_read_as_shown():
    cells = ('<c r="A1" s="1"><v>45356</v></c><c r="B1" s="2"><v>45356.75</v></c><c r="C1" s="3"><v>-1250.5</v></c>'
             '<c r="D1"><v>1.25E3</v></c><c r="E1"><f>1/100000</f><v>1e-05</v></c>')
    assert [row[3] for row in parse_xlsx(styled_workbook(cells))] == [["2024-03-05", "2024-03-05 18:00:00", "-1250.5", "1250", "0.00001"]]
    assert next(parse_xlsx(styled_workbook(cells), whole_dates=True))[3][:2] == ["2024-03-05", "2024-03-05"]


def test_names_encodings_and_damaged_files(spark, tmp_path):
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "V.CSV").write_bytes(f"Línea,{folder}\n".encode("latin-1"))
    found = read_spreadsheet_files(spark, str(tmp_path), "latin-1").collect()
    assert sorted((row.archivo, row.celdas) for row in found) == [("a/V.CSV", ["Línea", "a"]), ("b/V.CSV", ["Línea", "b"])]
    with pytest.raises(Exception, match="cannot read"):
        read_spreadsheet_files(spark, str(tmp_path)).collect()
    files = [("a.xlsx", styled_workbook("")[:200], "UTF-8"), ("b.csv", b"\xe9", "UTF-8"), ("c.csv", b'"a, ""b""\nc",2', "UTF-8")]
    rows = stage_files(spark.createDataFrame(files, "archivo string, contenido binary, codificacion string")).collect()
    assert {row.archivo: row.celdas for row in rows} == {"a.xlsx": None, "b.csv": None, "c.csv": ['a, "b"\nc', "2"]}
    assert [bool(row.error) for row in sorted(rows)] == [True, True, False]


def test_a_date_that_does_not_exist_is_null():
    cells = '<c r="A1" s="1"><v>99999999</v></c><c r="B1" s="2"><v>-1e300</v></c><c r="C1" s="1"><v>x</v></c><c r="D1"><v>1e999999</v></c><c r="E1"><v>7</v></c>'
    assert [row[3] for row in parse_xlsx(styled_workbook(cells))] == [[None, None, None, "1e999999", "7"]]


def test_memory_does_not_grow_with_the_sheet():
    def peak(count):
        book = xlsx_bytes([("Hoja1", [(n, [f"texto {n}", n, None, "x" * 50]) for n in range(count)])])
        tracemalloc.start()
        assert sum(1 for _ in parse_xlsx(book)) == count
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(20_000) < 1.5 * peak(2_000)


def test_a_workbook_damaged_inside_gives_no_rows(spark):
    """The sheet's last rows are cut off, in an archive that is whole."""
    book, out = xlsx_bytes([("Hoja1", [(n, ["x"]) for n in range(20_000)])]), io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name)[:-90] if name.endswith("sheet1.xml") else old.read(name))
    files = [("bad.xlsx", out.getvalue(), "UTF-8"), ("good.XLSX", xlsx_bytes([("Hoja1", [(0, ["y"])])]), "UTF-8"), ("other.txt", b"z", "UTF-8")]
    staged = stage_files(spark.createDataFrame(files, "archivo string, contenido binary, codificacion string"))
    assert [row.archivo for row in staged.where("error is not null").collect()] == ["bad.xlsx"]
    assert [(row.archivo, row.celdas) for row in readable(staged).collect()] == [("good.XLSX", ["y"])]


def test_a_failed_export_leaves_nothing_that_looks_finished(spark, scratch):
    cells = agent_heatmap_cells(current_sales(fx.ventas(spark)))
    failing = cells.withColumn("importe", F.when(F.col("agente") == "Ana", F.raise_error(F.lit("stop")).cast("decimal(28,4)")).otherwise(F.col("importe")))
    target = os.path.join(scratch, "libros")
    with pytest.raises(Exception, match="stop"):
        export_workbooks(failing, target, "agente")
    assert os.listdir(scratch) == []
    manifest = export_workbooks(cells, target, "agente").collect()
    assert sorted(row.ruta.rsplit("/", 1)[1] for row in manifest) == sorted(name for name in os.listdir(target) if name.endswith(".xlsx"))
    with pytest.raises(FileExistsError):
        export_workbooks(cells, target, "agente")
