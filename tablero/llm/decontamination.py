"""Benchmark items inside documents, found by SimHash fingerprints of item-sized windows.

Windows are placed wherever a document shares a word shingle with an item, which
every sufficiently similar passage does. A window's fingerprint is looked up in
an index of the items' fingerprints that finds all within a Hamming radius, and
the weighted similarity of the whole shingle sets decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.words import ngrams, slices, words

SHINGLE_WORDS = 5
ITEMS_AT_ONCE, BYTES_AT_ONCE = 20_000, 16 << 20
RADIUS = 20
FLIPS = 2  # in one of 8 blocks at least, as 8 * (FLIPS + 1) > RADIUS
TABLE_BITS = 20


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """The SimHash of a run of words: the majority of each bit, as 8 bytes."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes))


class FingerprintIndex:
    """Finds every stored fingerprint within RADIUS bits.

    Fingerprints that differ in at most RADIUS bits differ in at most FLIPS
    bits in one of their 8 bytes, so looking up all such bytes misses none.
    """

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        self._rows = [defaultdict(list) for _ in range(8)]
        for row, own in enumerate(prints.tolist()):
            for block, byte in enumerate(own):
                self._rows[block][byte].append(row)

    @cached_property
    def _near(self) -> list[int]:
        return [byte for byte in range(256) if byte.bit_count() <= FLIPS]

    def within_radius(self, wanted: np.ndarray) -> np.ndarray:
        rows = {row for block, byte in enumerate(wanted.tolist()) for flip in self._near for row in self._rows[block].get(byte ^ flip, ())}
        rows = np.array(sorted(rows), dtype=np.int64)
        return rows[np.bitwise_count(self.prints[rows] ^ wanted).sum(1) <= RADIUS]


class Benchmark:
    """Items with their shingles, fingerprints and a quick test for shared shingles."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        found = words(pa.array([text for _, text in items], pa.string()), lower=True)
        runs = [found.hashes[low:high] for low, high in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
        kept = [row for row, run in enumerate(runs) if len(run)]
        self.ids, self.runs = [items[row][0] for row in kept], [runs[row] for row in kept]
        self.index = FingerprintIndex(np.array([fingerprint(run) for run in self.runs], np.uint8).reshape(-1, 8))
        self.shingles = [shingle_counts(run) for run in self.runs]
        self.places: dict[int, dict[int, set[tuple[int, int]]]] = {}
        for run in self.runs:
            size = min(SHINGLE_WORDS, len(run))
            grams = self.places.setdefault(size, {})
            for place, gram in enumerate(ngrams(run, size).tolist()):
                grams.setdefault(gram, set()).add((place, len(run)))
        self.tables = {}
        for size, grams in self.places.items():
            self.tables[size] = np.zeros(1 << TABLE_BITS, dtype=bool)
            self.tables[size][np.array(list(grams), np.uint64) >> np.uint64(64 - TABLE_BITS)] = True

    def windows(self, hashes: np.ndarray) -> dict[int, set[tuple[int, int]]]:
        """First word and size of the windows around every shingle shared with an item, by that shingle's place."""
        found = defaultdict(set)
        for size, table in self.tables.items():
            grams = ngrams(hashes, size)
            for place in np.flatnonzero(table[grams >> np.uint64(64 - TABLE_BITS)]).tolist():
                for before, length in self.places[size].get(int(grams[place]), ()):
                    found[place].add((place - before, length))
        return found

    def matches(self, hashes: np.ndarray, spans: set[tuple[int, int]], percent: int) -> list[tuple[int, int, int, float]]:
        """Item, first word, words and similarity of matching windows of one document; those of one item do not overlap."""
        found = []
        for start, length in spans:
            low, high = max(start, 0), min(start + length, len(hashes))
            counts = shingle_counts(hashes[low:high])
            for row in self.index.within_radius(fingerprint(hashes[low:high])).tolist():
                both, either = (counts & self.shingles[row]).total(), (counts | self.shingles[row]).total()
                if 100 * both >= percent * either:
                    found.append((-both / either, low, high, self.ids[row]))
        kept: list[tuple[int, int, int, float]] = []
        for less, low, high, item in sorted(found):
            if all(item != other or high <= first or low >= first + size for other, first, size, _ in kept):
                kept.append((item, low, high - low, -less))
        return kept


def shingle_counts(hashes: np.ndarray) -> Counter[int]:
    """How often each shingle occurs; a shorter run is one shingle as a whole."""
    return Counter(ngrams(hashes, min(SHINGLE_WORDS, len(hashes))).tolist()) if len(hashes) else Counter()


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """Find passages of documents that repeat a benchmark item, word for word or nearly.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words`` and
    ``similarity``, one row per passage; clean documents have no row. Similarity
    is the weighted Jaccard of word shingles with A to Z folded, where weights
    are counts, and ``percent`` or more counts. NULL and blank texts match
    nothing, on both sides, and rows without an id are left out. Items are sent
    to the executors in blocks of about ITEMS_AT_ONCE items or BYTES_AT_ONCE of
    text, whichever is less. Other columns are not read.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(-(-size["items"] // ITEMS_AT_ONCE), -(-size["bytes"] // BYTES_AT_ONCE), 1)
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = _find(docs, Benchmark([tuple(row) for row in own.sort("item_id", "text").collect()]), percent)
        found = part if found is None else found.unionByName(part)
    return found


def _find(docs: DataFrame, benchmark: Benchmark, percent: int) -> DataFrame:
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for low, high in slices(batch.column("text")):
                found = words(batch.column("text").slice(low, high - low), lower=True)
                spans = defaultdict(set)
                for place, own in benchmark.windows(found.hashes).items():
                    row = int(np.searchsorted(found.offsets, place, side="right")) - 1
                    spans[row] |= {(start - int(found.offsets[row]), length) for start, length in own}
                rows = []
                for row, own in sorted(spans.items()):
                    hashes = found.hashes[found.offsets[row] : found.offsets[row + 1]]
                    rows += [(ids[low + row].as_py(), *match) for match in benchmark.matches(hashes, own, percent)]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(matched, "doc_id long, item_id long, first_word int, n_words int, similarity double")
