"""Groups of rows inside tasks: whole groups from sorted batches, and links that connect a group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the row where each group starts and the number of rows at the end.

    Rows must arrive sorted by ``keys``, which hold no NULL. A group that
    continues in the next batch waits for it, so memory holds one batch and
    one group.
    """
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        new = np.zeros(batch.num_rows, dtype=bool)
        new[0] = last is not None and last != tuple(value[0] for value in values)
        for value in values:
            new[1:] |= value[1:] != value[:-1]
        last = tuple(value[-1] for value in values)
        cuts = np.flatnonzero(new)
        if len(cuts):
            yield _bounded([*waiting, batch.slice(0, cuts[-1])], keys)
            waiting = []
        waiting.append(batch.slice(cuts[-1] if len(cuts) else 0))
    if waiting:
        yield _bounded(waiting, keys)


def _bounded(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    new = np.zeros(table.num_rows + 1, dtype=bool)
    new[[0, -1]] = True
    for key in keys:
        value = table.column(key).to_numpy()
        new[1:-1] |= value[1:] != value[:-1]
    return table, np.flatnonzero(new)


def in_block_pairs(rows: DataFrame, sizes: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Deal each group to tasks so that any two members meet in one, and no task gets a large group whole.

    ``sizes`` has ``key`` and the group's ``size``. A group of up to ``most``
    stays together. A larger one is cut by a hash of ``member`` into blocks of
    about ``most``, and each pair of blocks becomes a group of its own. Adds
    the columns ``block_a`` and ``block_b``.
    """
    blocks = F.ceil(F.col("size") / F.lit(most)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (
        rows.join(sizes.select(key, blocks.alias("blocks")), key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("block_a", F.least("own", "other"))
        .withColumn("block_b", F.greatest("own", "other"))
        .drop("blocks", "own", "other")
    )


def connecting_links(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all members joined by chains of similar pairs, without listing every pair.

    ``similar(member, others)`` tells which others are similar to a member.
    Each member is compared only with those that nothing has reached yet.
    """
    links, waiting, rest = [], [], np.arange(count)
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
            continue
        member = waiting.pop()
        hit = similar(member, rest)
        reached = rest[hit].tolist()
        links += [(member, other) for other in reached]
        waiting += reached
        rest = rest[~hit]
    return links
