"""Near-duplicate documents: MinHash candidates, exact confirmation, connected components.

1. Every document becomes its set of word shingles, many universal-hash minima
   of that set, and one key per band of minima. Equal sets are one document
   from here on.
2. Documents that share a band key are compared by their minima; similar ones
   join one family. The bar lies five standard deviations below the wanted
   similarity, so a family holds every true link between its members.
3. Inside each family the whole sets decide. Only as many links are listed as
   connect the same documents, never all pairs. A large family is cut into
   blocks that all meet the same few pivots; only documents that no chain joins
   to the family's largest group then meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.components import connected_components
from tablero.llm.groups import connecting_links, in_block_pairs, whole_groups
from tablero.llm.words import shingles, slices, words

BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
BUCKET_MEMBERS = 8_192
BLOCK_SHINGLES = 1_000_000
PIVOTS = 8

_RANDOM = np.random.default_rng(20_240_101)
_FACTOR = _RANDOM.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, MINIMA, dtype=np.uint32)
_WEIGHT = _RANDOM.integers(0, 2**64, BAND_ROWS + 1, dtype=np.uint64) | np.uint64(1)


def near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that the document reaches over links, itself included) and ``kept`` (it is
    that smallest one), one row per input row. Words are compared with A to Z
    folded. NULL, empty and blank texts have no shingle and are linked with
    nothing. Rows with equal doc_id count as linked. Rows without a doc_id are
    left out. Other columns are not read.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    signed = sign(docs, shingle_words).checkpoint()
    copies = (
        signed.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "minima")).alias("first"))
        .select("set_a", "set_b", "first.*")
        .checkpoint()
    )
    families = connected_components(_similar_signatures(copies, percent))
    links = _similar_sets(docs, copies, families, percent, shingle_words)
    components = connected_components(links).withColumnRenamed("node", "copy_of")
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(copies.select("set_a", "set_b", F.col("doc_id").alias("copy_of")), ["set_a", "set_b"], "left")
        .join(components, "copy_of", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "copy_of", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def sign(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: size and 128-bit name of its shingle set, band keys, and the low byte of each minimum."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                sets = shingles(words(part.column("text"), lower=True), shingle_words)
                sizes = np.array([len(one) for one in sets], dtype=np.int64)
                names, bands, minima = _signatures(sets, sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes),
                        pa.array(names[:, 0]),
                        pa.array(names[:, 1]),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                        pa.array([row.tobytes() for row in minima], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "minima"],
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, minima binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, schema)


def _signatures(sets: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names = np.zeros((len(sets), 2), dtype=np.uint64)
    minima = np.zeros((len(sets), MINIMA), dtype=np.uint32)
    filled = np.flatnonzero(sizes)
    if len(filled):
        values = np.concatenate(sets)
        starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
        names[filled, 0] = np.add.reduceat(values, starts)
        names[filled, 1] = np.add.reduceat((values ^ (values >> np.uint64(29))) * _WEIGHT[0], starts)
        high = (values >> np.uint64(32)).astype(np.uint32)
        for place in range(MINIMA):
            minima[filled, place] = np.minimum.reduceat(high * _FACTOR[place] + _SHIFT[place], starts)
    rows = minima.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    bands = np.arange(BANDS, dtype=np.uint64) * _WEIGHT[0]
    for place in range(BAND_ROWS):
        bands = (bands ^ (bands >> np.uint64(31))) + rows[:, :, place] * _WEIGHT[place + 1]
    return names.view(np.int64), bands.view(np.int64), (minima & np.uint32(255)).astype(np.uint8)


def _similar_signatures(copies: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a band key and agree in enough minima."""
    share = percent / 100
    least = int(MINIMA * share - 5 * (MINIMA * share * (1 - share)) ** 0.5)
    members = copies.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    dealt = in_block_pairs(members, shared, "bucket", "doc_id", BUCKET_MEMBERS)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "block_a", "block_b"]):
            ids = table.column("doc_id").to_numpy()
            minima = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint8).reshape(-1, MINIMA)
            links = []
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                own = minima[low:high]
                found = connecting_links(high - low, lambda i, rest, own=own: (own[rest] == own[i]).sum(1) >= least)
                links += [(low + a, low + b) for a, b in found]
            yield _link_batch(ids, links)

    with_minima = dealt.join(copies.select("doc_id", "minima"), "doc_id")
    return _by_group(with_minima, ["bucket", "block_a", "block_b"]).mapInArrow(linked, "a long, b long")


def _similar_sets(
    docs: DataFrame, copies: DataFrame, families: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Links that connect each family's documents whose whole shingle sets are similar."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys):
            ids = table.column("doc_id").to_numpy()
            text = table.column("text").combine_chunks()
            links = []
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                sets = shingles(words(text.slice(low, high - low), lower=True), shingle_words)
                links += [(low + a, low + b) for a, b in links_of_sets(sets, percent)]
            yield _link_batch(ids, links)

    def compared(dealt: DataFrame) -> DataFrame:
        return _by_group(dealt.join(docs, "doc_id"), keys).mapInArrow(linked, "a long, b long")

    keys = ["family", "block", "apart"]
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = in_blocks(members.join(copies.select("doc_id", "n_shingles"), "doc_id")).checkpoint()
    links = compared(with_pivots(members))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    links = links.checkpoint()
    return links.unionByName(compared(left_apart(large, links)))


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal each family's documents to ``blocks`` of about ``BLOCK_SHINGLES``."""
    sizes = members.groupBy("family").agg(_block_count(F.sum("n_shingles")).alias("blocks"))
    return members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))


def with_pivots(members: DataFrame) -> DataFrame:
    """Every document in its own block, and the same ``PIVOTS`` documents of a family in all its blocks."""
    order = Window.partitionBy("family").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    pivots = members.where("blocks > 1").withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS)
    sent = pivots.withColumn("to", _every("blocks")).where("to <> block").select("doc_id", "family", F.col("to").alias("block"))
    return members.select("doc_id", "family", "block").unionByName(sent).withColumn("apart", F.lit(0))


def left_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Documents outside their family's largest group, dealt so that each meets every other document of the family.

    They form blocks of their own (``apart``), and each of these meets each block of the family.
    """
    own = links.join(members.select(F.col("doc_id").alias("a")), "a", "left_semi")
    groups = connected_components(own).withColumnRenamed("node", "doc_id")
    grouped = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    sizes = grouped.groupBy("family", "component").agg(F.sum("n_shingles").alias("size"))
    largest = sizes.groupBy("family").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"),
        _block_count(F.sum("size") - F.max("size")).alias("aparts"),
    ).where("aparts > 0")
    known = grouped.join(largest, "family").withColumn("outside", F.col("component") != F.col("largest"))
    known = known.withColumn("own", F.when(F.col("outside"), F.pmod(F.xxhash64("doc_id", F.lit(2)), "aparts").cast("int")))
    outside = known.where("outside").select("doc_id", "family", _every("blocks").alias("block"), F.col("own").alias("apart"))
    others = known.withColumn("apart", _every("aparts")).where("own is null or own <> apart")
    return outside.unionByName(others.select("doc_id", "family", "block", "apart"))


def _block_count(shingle_count: Column) -> Column:
    return F.ceil(shingle_count / F.lit(BLOCK_SHINGLES)).cast("int")


def _every(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def links_of_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets whose Jaccard similarity is ``percent`` or more, counted exactly."""
    sizes = np.array([len(one) for one in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if both and 100 * both >= percent * (sizes.sum() - both) else []
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    index = _Holders(codes, np.repeat(np.arange(len(sets)), sizes))

    def similar(member: int, others: np.ndarray) -> np.ndarray:
        nonlocal index
        if 2 * len(others) < index.members:
            index = index.only(others)
        both = index.shared(own[member], len(sets))[others]
        return (both > 0) & (100 * both >= percent * (sizes[member] + sizes[others] - both))

    return connecting_links(len(sets), similar)


class _Holders:
    """Which sets hold each shingle."""

    def __init__(self, codes: np.ndarray, holders: np.ndarray) -> None:
        order = np.argsort(codes, kind="stable")
        self.codes, self.holders = codes[order], holders[order]
        self.members = len(np.unique(holders))

    def only(self, members: np.ndarray) -> _Holders:
        keep = np.isin(self.holders, members)
        return _Holders(self.codes[keep], self.holders[keep])

    def shared(self, codes: np.ndarray, count: int) -> np.ndarray:
        """How many of these shingles each set holds."""
        low, high = np.searchsorted(self.codes, codes, "left"), np.searchsorted(self.codes, codes, "right")
        sizes = high - low
        places = np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        return np.bincount(self.holders[places], minlength=count)


def _by_group(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _link_batch(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[ends[:, 0]]), pa.array(ids[ends[:, 1]])], names=["a", "b"])
