"""Csv files read by several tasks each.

A file is cut after line feeds into pieces. A line feed may stand inside quotes,
so a piece begins either with a record or inside a quoted field. Each piece is
looked at for both cases; from the first piece on, that settles how every other
one begins and which number its first record has. What a piece holds of a record
that began earlier then moves to the piece with the record's beginning, and all
pieces are parsed on their own.

This needs an encoding that writes quotes, commas and line ends as ASCII does,
such as UTF-8 or ISO-8859-1.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Callable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.sources.rows import map_rows

PIECE_BYTES = 4 << 20

# Makes pieces, as PIECE lists their columns, of the rows of a partition.
Pieces = Callable[[Iterator[tuple]], Iterator[tuple]]

PIECE = "archivo string, codificacion string, inicio long, datos binary"
_LOOK = "archivo string, inicio long, error string, abre boolean, fines long, abre_dentro boolean, fines_dentro long, resto long"
_START = "archivo string, inicio long, resto long, fila long, registro long, error string"
ROW = "archivo string, fila long, celdas array<string>, error string"

# A field that begins with a quote, up to the quote that closes it or the end of the data.
_QUOTED = re.compile(rb'(?:^|(?<=[,\r\n]))"[^"]*+(?:""[^"]*+)*+("?)')
_LINE_END = re.compile(rb"\r\n?|\n")
_LINE_FEED = re.compile(rb"\n")


def cut(content: bytes | memoryview, encoding: str) -> Iterator[tuple[int, bytes]]:
    """Pieces of about PIECE_BYTES, each up to a line feed, with their places in the file."""
    start = 3 if encoding.lower().replace("-", "") == "utf8" and content[:3] == b"\xef\xbb\xbf" else 0
    while start < len(content):
        feed = _LINE_FEED.search(content, start + PIECE_BYTES - 1)
        end = feed.end() if feed else len(content)
        yield start, bytes(content[start:end])
        start = end


def cut_files(files: DataFrame) -> tuple[DataFrame, Pieces]:
    """What ``read_records`` takes, for files given as ``archivo``, ``contenido`` and ``codificacion``."""

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, encoding, content in rows:
            for start, data in cut(content, encoding):
                yield name, encoding, start, data

    return files.select("archivo", "codificacion", "contenido"), pieces


def join_lines(lines: DataFrame, encoding: str) -> tuple[DataFrame, Pieces]:
    """What ``read_records`` takes, for the lines of files as Spark's text source splits them.

    ``lines`` has ``archivo``, ``bloque`` (where the line's part of the file
    begins) and ``linea`` (bytes without the line feed), in file order within each part.
    """

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        place, waiting, start, size = None, [], 0, 0

        def piece() -> tuple:
            data = b"".join(waiting)
            if start == 0 and encoding.lower().replace("-", "") == "utf8":
                data = data.removeprefix(b"\xef\xbb\xbf")
            return place[0], encoding, start, data

        for name, block, line in rows:
            if waiting and (place != (name, block) or size >= PIECE_BYTES):
                yield piece()
                waiting, start, size = [], start + size, 0
            if place != (name, block):
                place, start = (name, block), block
            waiting.append(bytes(line) + b"\n")
            size += len(line) + 1
        if waiting:
            yield piece()

    return lines.select("archivo", "bloque", "linea"), pieces


def borders(data: bytes, inside: bool) -> tuple[bool, int, int]:
    """Whether the data ends inside quotes, how many records end in it, and where the first one begins.

    ``inside`` says that the data begins inside a quoted field.
    """
    is_open = False

    def hidden(field: re.Match) -> bytes:
        nonlocal is_open
        is_open = not field[1]
        return b"x" * len(field[0])

    shown = _QUOTED.sub(hidden, b'"' + data if inside else data)
    ends = shown.count(b"\n") + shown.count(b"\r") - shown.count(b"\r\n")
    first = _LINE_END.search(shown) if inside else None
    return is_open, ends, (first.end() - 1 if first else len(data)) if inside else 0


def _look(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for name, encoding, start, data in pieces:
        error = None
        try:
            data.decode(encoding)
        except (UnicodeDecodeError, LookupError) as wrong:
            error = f"{type(wrong).__name__}: {wrong}"
        yield name, start, error, *borders(data, False)[:2], *borders(data, True)


def _chain(looked: Iterator[tuple]) -> Iterator[tuple]:
    """How each piece of a file begins; or the file's first error, at its first piece. Pieces come in file order."""
    for name, pieces in groupby(looked, lambda piece: piece[0]):
        pieces = list(pieces)
        wrong = next((error for _, _, error, *_ in pieces if error is not None), None)
        if wrong is not None:
            yield name, pieces[0][1], 0, None, None, wrong
            continue
        inside, record, owner = False, 0, None
        for _, start, _, opens, ends, opens_inside, ends_inside, rest in pieces:
            yield name, start, rest if inside else 0, record + inside, owner if inside else start, None
            if not inside or ends_inside:
                owner = start
            inside, record = (opens_inside, record + ends_inside) if inside else (opens, record + ends)


def _deal(begun: DataFrame) -> DataFrame:
    """Send the rest of an earlier record to the piece where it began."""
    rest = F.struct("registro", F.lit(None).cast("long").alias("fila"), F.substring("datos", F.lit(1), F.col("resto").cast("int")).alias("datos"))
    own = F.struct(F.col("inicio").alias("registro"), "fila", F.substring("datos", F.col("resto").cast("int") + 1, F.length("datos")).alias("datos"))
    dealt = begun.select("archivo", "codificacion", "inicio", "error", F.inline(F.array(rest, own)))
    return dealt.where(F.length("datos") > 0).select("archivo", "codificacion", "registro", "inicio", "fila", "datos", "error")


def _parse(dealt: Iterator[tuple]) -> Iterator[tuple]:
    """Parse each piece with what follows of its last record."""
    csv.field_size_limit(sys.maxsize)
    for (name, _), parts in groupby(dealt, lambda part: (part[0], part[2])):
        _, encoding, _, _, first, data, error = next(parts)
        if error is not None:
            yield name, None, None, error
            continue
        text = b"".join([data, *(part[5] for part in parts)]).decode(encoding)
        for number, cells in records(text, first):
            yield name, number, cells, None


def records(text: str, first: int = 0) -> Iterator[tuple[int, list]]:
    """Number and cells of every csv record but blank lines; empty fields are NULL, and cut at the end."""
    for number, fields in enumerate(csv.reader(io.StringIO(text, newline="")), first):
        if fields:
            cells = [field or None for field in fields]
            while cells and cells[-1] is None:
                cells.pop()
            yield number, cells


def read_records(source: DataFrame, pieces: Pieces) -> DataFrame:
    """Every record of the files whose ``pieces`` are cut from ``source``: ``archivo``, ``fila`` (from 0), ``celdas`` and ``error``.

    A file that isn't in its encoding gives one row with the ``error`` and no others.
    """
    looked = map_rows(source, lambda rows: _look(pieces(rows)), _LOOK)
    starts = map_rows(looked.repartition("archivo").sortWithinPartitions("archivo", "inicio"), _chain, _START)
    dealt = _deal(map_rows(source, pieces, PIECE).join(starts, ["archivo", "inicio"]))
    return map_rows(dealt.repartition("archivo", "registro").sortWithinPartitions("archivo", "registro", "inicio"), _parse, ROW)
