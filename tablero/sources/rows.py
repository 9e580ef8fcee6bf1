"""Python functions over rows that may hold whole files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_ROWS = 10_000
BATCH_BYTES = 4 << 20

_ARROW = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}


def _values(column: pa.Array) -> Iterable:
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return (memoryview(value.as_buffer()).cast("B") if value.is_valid else None for value in column)
    return column.to_pylist()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Row by row; binary values are views of the batch, not copies."""
    for batch in batches:
        yield from zip(*map(_values, batch.columns))


def _size(value: object) -> int:
    if isinstance(value, list):
        return sum(len(text) for text in value if text)
    return len(value) if isinstance(value, (bytes, str)) else 0


def _write(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*waiting), schema)], schema=schema)

    for row in rows:
        waiting.append(row)
        size += sum(map(_size, row))
        if len(waiting) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def map_rows(frame: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``function`` makes of the rows of each partition, given one by one as tuples.

    Memory holds one batch from Spark and about BATCH_BYTES of results, however
    much a partition holds. ``schema`` lists columns as ``name type``. Binary
    values arrive as ``memoryview``.
    """
    fields = pa.schema([(name, _ARROW[kind]) for name, kind in (column.split(" ") for column in schema.split(", "))])
    return frame.mapInArrow(lambda batches: _write(function(_read(batches)), fields), schema)
