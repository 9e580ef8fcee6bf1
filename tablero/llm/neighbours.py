"""Nearest neighbours by inner product over one-bit codes of randomly rotated vectors.

A vector's code is the signs of its components under a few random rotations.
With two stored numbers, its length and how well the code agrees with it, the
signs give an unbiased estimate of the inner product with any query and a bound
on its error. The search runs over the codes alone, twice: first for each
query's bar, the lower bound that enough vectors reach, then for the vectors
whose upper bound reaches the bar. Only those are fetched and compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.groups import whole_groups
from tablero.llm.storage import settled

CODE_BITS = 512
QUERY_BLOCK = 2_048
VECTOR_BLOCK = 8_192
STRIP = 1_024
DEVIATIONS = 2.0
GROUP = ["dimension", "block", "part"]


@lru_cache(maxsize=4)
def rotations(dimension: int, seed: int = 0) -> np.ndarray:
    """Random rotations of the space side by side, as many as give ``CODE_BITS`` components or more."""
    random = np.random.default_rng(seed)
    turns = []
    for _ in range(-(-CODE_BITS // dimension)):
        square, signs = np.linalg.qr(random.normal(size=(dimension, dimension)))
        turns.append(square * np.sign(np.diag(signs)))
    return np.hstack(turns).astype(np.float32)


def encode(vectors: DataFrame) -> DataFrame:
    """The search index: ``row`` (a number of its own), ``vec_id``, ``dimension``, ``code`` (packed signs),
    ``length``, ``agreement`` and ``embedding``.

    Left out are vectors that are NULL, empty or zero, or that hold a NULL or
    non-finite component, and rows without a vec_id.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null").where(whole & F.exists("embedding", lambda x: x != 0))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch.column("dimension").to_numpy()).tolist():
                part = batch.filter(pc.equal(batch.column("dimension"), size))
                own = part.column("embedding").flatten().to_numpy().reshape(-1, size)
                length = np.linalg.norm(own, axis=1)
                turned = (own / length[:, None]).astype(np.float32) @ rotations(size)
                agreement = np.abs(turned).sum(1, dtype=np.float64) * np.sqrt(size) / turned.shape[1]
                codes = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
                known = {"code": pa.array(codes, pa.binary()), "length": pa.array(length), "agreement": pa.array(agreement)}
                columns = [known[name] if name in known else part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["row", "vec_id", "dimension", "code", "length", "agreement", "embedding"]
    plain = usable.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
        F.size("embedding").alias("dimension"), F.col("embedding").cast("array<double>").alias("embedding"),
    )
    schema = "row long, vec_id long, dimension int, code binary, length double, agreement double, embedding array<double>"
    return plain.mapInArrow(coded, schema)


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """For each query vector, the ``count`` other vectors with the largest inner product.

    ``is_query`` marks queries by ``vec_id``. Returns ``query_id``, ``rank``
    (from 1, ties to the smaller vec_id), ``vec_id`` and ``score`` (the inner
    product in double precision). Vectors are compared with those of their own
    dimension. Rows that repeat a vec_id count apart: each is found, and each
    query row gets its own ranks, but none is a neighbour of its own vec_id.
    See ``encode`` for vectors that take no part.
    """
    index = settled(encode(vectors))
    candidates, queries = find_candidates(index, is_query, count)
    near = candidates.join(index.select("row", "vec_id", "embedding"), "row")
    found = _by_group(queries, near, lambda table: _compared(table, count), "query long, query_id long, row long, vec_id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def find_candidates(index: DataFrame, is_query: Column, count: int) -> tuple[DataFrame, DataFrame]:
    """Search the codes: vectors to compare in full with their ``askers``, and the queries dealt to the same groups.

    Queries and vectors meet in blocks. Every block of queries meets every part
    of the codes, a few dozen bytes per vector.
    """
    total = index.agg(F.count("*").alias("all"), F.count(F.when(is_query, 1)).alias("asked")).first()
    blocks, parts = max(-(-total["asked"] // QUERY_BLOCK), 1), max(-(-total["all"] // VECTOR_BLOCK), 1)

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = index.where(is_query).select(
        F.col("row").alias("query"), F.col("vec_id").alias("query_id"), "dimension", F.col("embedding").alias("asked"), own(blocks).alias("block"))
    codes = index.drop("embedding").withColumn("part", own(parts)).withColumn("block", every(blocks))
    queries = asked.withColumn("part", every(parts))
    bounds = _by_group(queries, codes, lambda table: _lower_bounds(table, count), "query long, bar double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bar")))
    bars = bounds.withColumn("place", place).where(F.col("place") == count).drop("place")
    barred = asked.join(bars, "query", "left").withColumn("part", every(parts))
    return _by_group(barred, codes, _reaching, "dimension int, block int, part int, row long, askers array<long>"), queries


def _by_group(queries: DataFrame, others: DataFrame, task: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``task`` on each group that holds both queries and vectors."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, GROUP):
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                group = table.slice(low, high - low)
                if 0 < group.column("query").null_count < len(group):
                    yield from task(group)

    met = queries.unionByName(others, allowMissingColumns=True)
    return met.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(searched, schema)


def _sides(table: pa.Table) -> tuple[pa.Table, np.ndarray, pa.Table]:
    """The queries of a group, their vectors, and the other rows."""
    asked = table.column("query").is_valid()
    queries = table.filter(asked).combine_chunks()
    return queries, _matrix(queries.column("asked")), table.filter(pc.invert(asked)).combine_chunks()


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _estimates(queries: pa.Table, vectors: np.ndarray, codes: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per strip of codes: its first row, and the estimates and errors of all inner products, one row per code.

    A query's estimate with its own vec_id is minus infinity.
    """
    size = vectors.shape[1]
    turned = (vectors.astype(np.float32) @ rotations(size)).T
    width = len(turned)
    norms = np.linalg.norm(vectors, axis=1).astype(np.float32)
    length, agreement = codes.column("length").to_numpy(), codes.column("agreement").to_numpy()
    scale = length / agreement * np.sqrt(size) / width
    deviation = np.sqrt(np.maximum(1 - agreement**2, 0) * size / (width * max(size - 1, 1))) / agreement
    spread = length * (deviation * DEVIATIONS + 1e-5)
    ids, query_ids = codes.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
    packed = np.frombuffer(b"".join(codes.column("code").to_pylist()), np.uint8).reshape(len(codes), -1)
    for low in range(0, len(codes), STRIP):
        strip = slice(low, low + STRIP)
        signs = np.unpackbits(packed[strip], axis=1, count=width).astype(np.float32) * 2 - 1
        estimate = signs @ turned * scale[strip, None].astype(np.float32)
        estimate[ids[strip, None] == query_ids] = -np.inf
        yield low, estimate, spread[strip, None].astype(np.float32) * norms


def _lower_bounds(table: pa.Table, count: int) -> Iterator[pa.RecordBatch]:
    """For each query, the ``count`` largest lower bounds of its inner products."""
    queries, vectors, codes = _sides(table)
    best = np.full((count, len(queries)), -np.inf, dtype=np.float32)
    for _, estimate, error in _estimates(queries, vectors, codes):
        best = np.partition(np.concatenate([best, estimate - error]), -count, axis=0)[-count:]
    place, query = np.nonzero(best > -np.inf)
    yield pa.RecordBatch.from_arrays(
        [queries.column("query").combine_chunks().take(pa.array(query)), pa.array(best[place, query].astype(np.float64))],
        names=["query", "bar"],
    )


def _reaching(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The vectors whose upper bound reaches the bar of a query, with all such queries."""
    queries, vectors, codes = _sides(table)
    names = queries.column("query").combine_chunks()
    bar = queries.column("bar").fill_null(-np.inf).to_numpy().astype(np.float32)
    for low, estimate, error in _estimates(queries, vectors, codes):
        upper = estimate + error
        near = (upper >= bar) & (upper > -np.inf)
        found = np.flatnonzero(near.any(axis=1))
        ends = np.concatenate([[0], np.cumsum(near[found].sum(axis=1))]).astype(np.int32)
        askers = pa.ListArray.from_arrays(pa.array(ends), names.take(pa.array(np.nonzero(near[found])[1])))
        rows = codes.select([*GROUP, "row"]).take(pa.array(low + found)).combine_chunks()
        yield pa.RecordBatch.from_arrays([*(column.combine_chunks() for column in rows.columns), askers], names=[*GROUP, "row", "askers"])


def _compared(table: pa.Table, count: int) -> Iterator[pa.RecordBatch]:
    """The best of each query's candidates by their full inner products."""
    queries, asked, near = _sides(table)
    vectors, ids, rows = _matrix(near.column("embedding")), near.column("vec_id").to_numpy(), near.column("row").to_numpy()
    askers = near.column("askers").combine_chunks()
    names = queries.column("query").to_numpy()
    by_name = np.argsort(names)
    query = by_name[np.searchsorted(names, askers.flatten().to_numpy(), sorter=by_name)].astype(np.int32)
    vector = np.repeat(np.arange(len(near), dtype=np.int32), askers.value_lengths().to_numpy())
    vector = vector[np.argsort(query, kind="stable")]
    ends = np.cumsum(np.bincount(query, minlength=len(queries)))
    for place, own in enumerate(np.split(vector, ends[:-1])):
        scores = (vectors[own] * asked[place]).sum(1)
        best = np.lexsort((rows[own], ids[own], -scores))[:count]
        query_id = queries.column("query_id")[place].as_py()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(best), names[place])), pa.array(np.full(len(best), query_id)),
                pa.array(rows[own][best]), pa.array(ids[own][best]), pa.array(scores[best]),
            ],
            names=["query", "query_id", "row", "vec_id", "score"],
        )
