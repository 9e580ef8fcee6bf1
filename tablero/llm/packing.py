"""Packing documents into training sequences, planned on a histogram of lengths.

The plan is best-fit decreasing over counts: it handles all pieces of one length
at once, so its size and time depend on the sequence length and not on the
number of documents. Each piece then takes the slot of its rank among pieces of
its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.storage import settled
from tablero.llm.tokens import encoding, token_ids, vocabulary_path
from tablero.llm.words import slices

SALTS = 256


class Slots(NamedTuple):
    """Places for the pieces of one length with ranks ``low`` to ``high``, ``each`` to a sequence."""

    length: int
    low: int
    high: int
    each: int
    sequence: int
    offset: int


def pack(docs: DataFrame, size: int = 1024, end_id: int = 2, path: str | None = None) -> DataFrame:
    """Place every document's tokens, closed by ``end_id``, in sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in
    that sequence. Only documents longer than ``size`` are cut, into whole
    sequences after a first piece that may be shorter. NULL and empty texts
    hold the end token alone. Repeated rows are packed as often as they occur.
    Other columns are not read.
    """
    pieces = settled(_pieces(docs, size, end_id, path or vocabulary_path()))
    counts = {row.length: row.pieces for row in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    schema = "length int, low long, high long, each int, sequence long, first int"
    slots = docs.sparkSession.createDataFrame([tuple(map(int, slot)) for slot in plan(counts, size)], schema)
    nth = F.col("rank") - F.col("low")
    return (
        _ranked(pieces)
        .join(F.broadcast(slots), "length")
        .where("rank between low and high")
        .select(
            "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32",
            (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("first") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
        )
    )


def plan(counts: dict[int, int], size: int) -> list[Slots]:
    """Best-fit decreasing for so many pieces of each length.

    Sequences with the same free space are one group, split only where a length
    runs out, so there are at most about ``size`` groups more than lengths.
    """
    slots: list[Slots] = []
    groups: list[tuple[int, int, int]] = []  # free space, first sequence, number of sequences
    sequences = 0
    for length in sorted(counts, reverse=True):
        done, count = 0, counts[length]
        after = [group for group in groups if group[0] < length]
        waiting = sorted((group for group in groups if group[0] >= length), reverse=True)
        while waiting or done < count:
            if not waiting:
                number = -(-(count - done) // (size // length))
                waiting = [(size, sequences, number)]
                sequences += number
            free, first, number = waiting.pop()
            each = free // length
            full = min(number, (count - done) // each)
            some = count - done - full * each if full < number else 0
            for many, held in ((full, each), (min(some, 1), some)):
                if many:
                    slots.append(Slots(length, done, done + many * held - 1, held, first, size - free))
                    after.append((free - held * length, first, many))
                    first, number, done = first + many, number - many, done + many * held
            if number:
                after.append((free, first, number))
        groups = after
    return slots


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0; a common length is dealt over many tasks."""
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy("length", "salt").agg(F.count("*").alias("pieces"))
    starts = starts.select("length", "salt", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    numbered = salted.withColumn("place", F.row_number().over(order))
    return numbered.join(starts, ["length", "salt"]).withColumn("rank", F.col("before") + F.col("place") - 1)


def _pieces(docs: DataFrame, size: int, end_id: int, path: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(path)
        for batch in batches:
            for low, high in slices(batch.column("text")):
                rows, columns = [], [[], [], [], []]
                for row, text in enumerate(batch.column("text").slice(low, high - low).to_pylist(), low):
                    ids = np.append(token_ids(text, encoder), end_id).astype("<u4")
                    ends = np.arange(len(ids), 0, -size)[::-1]
                    for piece, end in enumerate(ends.tolist()):
                        start = max(end - size, 0)
                        rows.append(row)
                        values = (piece, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                        for column, value in zip(columns, values, strict=True):
                            column.append(value)
                types = (pa.int32(), pa.int64(), pa.int32(), pa.int64())
                ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(column, kind) for column, kind in zip(columns, types, strict=True))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length int, ids_crc32 long")
