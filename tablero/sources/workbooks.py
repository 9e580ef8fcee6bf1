"""Reading raw spreadsheet exports (.xlsx and .csv) into staged sheet rows, in parallel.

Every sheet row becomes one staged row: ``(archivo, formato, hoja, hojas, fila,
celdas)``. A workbook is a zip archive and cannot be split, so one task reads it,
row by row; csv files are split (see ``csv_records``). Only cell values are read:
shared and inline strings, plain numbers, dates, booleans and cached formula
results. Empty cells are NULL and trailing empty cells are cut.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from typing import IO
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.session import qualified
from tablero.sources.csv_records import Pieces, cut_files, join_lines, read_records
from tablero.sources.rows import map_rows

STAGED = "archivo string, formato string, hoja string, hojas array<string>, fila long, celdas array<string>, error string"

# What a damaged workbook raises: a cut archive or part, missing parts, or an unknown compression.
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, KeyError, IndexError, ValueError, NotImplementedError, RuntimeError)

# No number of a spreadsheet has more digits before or after its point.
MOST_DIGITS = 400

# Numbers of the built-in date and time formats.
BUILT_IN_DATES = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL, _VALUE = f"{{{_NS['m']}}}c", f"{{{_NS['m']}}}v"
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _date_styles(styles: bytes) -> set[int]:
    """Numbers of the cell styles that show a number as a date or time."""
    root = ElementTree.fromstring(styles)
    own = {int(n.get("numFmtId")): n.get("formatCode", "") for n in root.iterfind("m:numFmts/m:numFmt", _NS)}

    def is_date(number: int) -> bool:
        if number not in own:
            return number in BUILT_IN_DATES
        shown = re.sub(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', "", own[number].lower())
        return re.search("[dmyhs]", shown) is not None

    return {i for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)) if is_date(int(xf.get("numFmtId", 0)))}


def _number(text: str, is_date: bool, origin: dt.datetime, whole_dates: bool) -> str | None:
    """A number cell as plain digits, or as an ISO date (with a time unless midnight); NULL if there is no such date."""
    if is_date:
        try:
            moment = origin + dt.timedelta(seconds=round(float(text) * 86_400))
        except (OverflowError, ValueError):
            return None
        return str(moment.date() if whole_dates or moment.time() == dt.time() else moment)
    try:
        number = Decimal(text)
    except InvalidOperation:
        return text
    if not number.is_finite() or abs(number.adjusted()) > MOST_DIGITS:
        return text
    plain = format(number, "f")
    return plain.rstrip("0").rstrip(".") if "." in plain else plain


def _trim(cells: list) -> list:
    while cells and cells[-1] is None:
        cells.pop()
    return cells


def _elements(part: IO[bytes], parent: str, child: str) -> Iterator[ElementTree.Element]:
    """The children of one kind, each freed before the next is read."""
    parent, child, above = f"{{{_NS['m']}}}{parent}", f"{{{_NS['m']}}}{child}", None
    for event, node in ElementTree.iterparse(part, ("start", "end")):
        if event == "start" and node.tag == parent:
            above = node
        elif event == "end" and node.tag == child and above is not None:
            yield node
            above.clear()


def parse_xlsx(content: bytes, whole_dates: bool = False) -> Iterator[tuple[str, list[str], int, list]]:
    """Yield ``(sheet, sheet_names, row_index, cells)`` for every non-empty row of a workbook.

    ``whole_dates`` leaves out the time of date cells.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as texts:
                shared = [_text(text) for text in _elements(texts, "sst", "si")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")):
                target = rel.get("Target")
                rels[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else \
                    posixpath.normpath(posixpath.join("xl", target))
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        dates = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        settings = workbook.find("m:workbookPr", _NS)
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        origin = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
        sheets = [(s.get("name"), rels.get(s.get(_REL))) for s in workbook.find("m:sheets", _NS)]
        sheet_names = [name for name, _ in sheets]
        for name, part in sheets:
            if part is None or part not in names:
                continue
            for position, row in enumerate(_elements(z.open(part), "sheetData", "row")):
                r = row.get("r")
                row_index = int(r) - 1 if r else position
                cells: list = []
                for c in row:
                    if c.tag != _CELL:
                        continue
                    ref = _REF.match(c.get("r", ""))
                    col = _column_index(ref.group(1)) if ref else len(cells)
                    kind = c.get("t")
                    v = next((part for part in c if part.tag == _VALUE), None)
                    if kind == "inlineStr":
                        value = _text(c.find("m:is", _NS))
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text == "1" else "FALSE"
                    elif kind in (None, "n"):
                        value = _number(v.text, int(c.get("s", 0)) in dates, origin, whole_dates)
                    else:
                        value = v.text
                    while len(cells) < col:
                        cells.append(None)
                    if len(cells) == col:
                        cells.append(value)
                    else:
                        cells[col] = value
                cells = _trim(cells)
                if cells:
                    yield name, sheet_names, row_index, cells


def _stage_workbooks(files: DataFrame, whole_dates: bool) -> DataFrame:
    def stage(books: Iterator[tuple]) -> Iterator[tuple]:
        for name, content in books:
            try:
                for row in parse_xlsx(content, whole_dates):
                    yield name, "xlsx", *row, None
            except DAMAGED as error:
                yield name, None, None, None, None, None, f"{type(error).__name__}: {error}"

    return map_rows(files.select("archivo", "contenido"), stage, STAGED)


def _stage_records(source: DataFrame, pieces: Pieces) -> DataFrame:
    no_text = F.lit(None).cast("string")
    kind = F.when(F.col("error").isNull(), F.lit("csv"))
    sheets = F.when(F.col("error").isNull(), F.array().cast("array<string>"))
    return read_records(source, pieces).select("archivo", kind.alias("formato"), no_text.alias("hoja"), sheets.alias("hojas"), "fila", "celdas", "error")


def stage_files(files: DataFrame, whole_dates: bool = False) -> DataFrame:
    """Stage files given as ``archivo`` (path), ``contenido`` and ``codificacion`` (of csv texts).

    Returns the staged columns and ``error``, the reason in one more row of each
    file that cannot be read to its end; ``readable`` leaves such files out.
    Other files than .xlsx and .csv, in any letter case, give no rows.
    ``whole_dates`` leaves out the time of date cells.
    """
    kind = F.lower(F.element_at(F.split("archivo", r"\."), -1))
    records = _stage_records(*cut_files(files.where(kind == "csv")))
    return _stage_workbooks(files.where(kind == "xlsx"), whole_dates).unionByName(records)


def readable(staged: DataFrame) -> DataFrame:
    """The rows of ``stage_files`` without those of files that have an error."""
    damaged = staged.where("error is not null").select("archivo").distinct()
    return staged.where("error is null").drop("error").join(damaged, "archivo", "left_anti")


def read_spreadsheet_files(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Stage every .xlsx and .csv file under ``path``, in any letter case, as sheet rows.

    ``archivo`` is the file's path below ``path``. Csv files may have any size.
    Reading fails on a damaged file or one not in ``encoding``; with
    ``stage_files`` such files can be set aside.
    """
    root = re.sub("^file:/+", "file:/", qualified(spark, path)).rstrip("/") + "/"

    def name(full: str | Column) -> Column:
        return F.regexp_replace(F.regexp_replace(full, "^file:/+", "file:/"), "^" + re.escape(root), "").alias("archivo")

    read = spark.read.option("recursiveFileLookup", "true")
    books = read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(path)
    lines = read.format("text").option("pathGlobFilter", "*.[cC][sS][vV]").option("lineSep", "\n").load(path)
    lines = lines.select(
        name(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))), F.col("_metadata.file_block_start").alias("bloque"), F.col("value").cast("binary").alias("linea"))
    staged = _stage_workbooks(books.select(name("path"), F.col("content").alias("contenido")), False)
    staged = staged.unionByName(_stage_records(*join_lines(lines, encoding)))
    failed = F.raise_error(F.concat(F.lit("cannot read "), "archivo", F.lit(": "), "error"))
    return staged.where(F.when(F.col("error").isNull(), True).otherwise(failed.cast("boolean"))).drop("error")
