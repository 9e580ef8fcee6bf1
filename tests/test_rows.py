"""Rows that hold files pass through Python in small batches."""

import pyarrow as pa

from tablero.sources import rows


def test_results_are_handed_on_before_they_fill_the_memory():
    schema = pa.schema([("datos", pa.binary())])
    batches = list(rows._write(((b"x" * 1_000_000,) for _ in range(20)), schema))
    assert sum(batch.num_rows for batch in batches) == 20
    assert max(batch.nbytes for batch in batches) < rows.BATCH_BYTES + 1_100_000


def test_files_are_read_in_place():
    batch = pa.record_batch({"nombre": ["a", "b"], "datos": pa.array([b"\xff" * 9, None], pa.binary())})
    (name, data), (_, missing) = rows._read(iter([batch]))
    assert isinstance(data, memoryview)
    assert (name, bytes(data), missing) == ("a", b"\xff" * 9, None)
