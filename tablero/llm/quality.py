"""Text quality with a factorisation machine over hashed words and structure statistics.

Every word and every statistic's value range has a weight and a short vector;
each pair of features interacts by the product of their vectors. The sum over
all pairs is half of (square of the sum minus sum of the squares), so a text is
scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.training import Adam
from tablero.llm.words import slices, words

BUCKETS = 1 << 13
FACTORS = 8
RANGES = 16
STATISTICS = 11

_KINDS = np.zeros((5, 256), dtype=bool)
_KINDS[0, 65:91] = True  # A to Z
_KINDS[1, 48:58] = True  # digits
_KINDS[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True  # ASCII signs
_KINDS[3, 128:] = True  # parts of other characters
_KINDS[4, 10] = True  # line ends


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of all texts, their offsets, and one row of structure statistics per text."""
    found = words(texts, lower=False)
    sizes, counts = np.diff(found.byte_offsets), np.diff(found.offsets)

    def total(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])

    kinds = [total(kind[found.data], found.byte_offsets) for kind in _KINDS]
    repeats = np.zeros(len(found.hashes), dtype=bool)
    repeats[1:] = found.hashes[1:] == found.hashes[:-1]
    bounds = zip(found.offsets[:-1], found.offsets[1:], strict=True)
    distinct = np.array([len(np.unique(found.hashes[low:high])) for low, high in bounds], dtype=np.int64)
    some_bytes, some_words = np.maximum(sizes, 1), np.maximum(counts, 1)
    statistics = [
        np.log1p(sizes), np.log1p(counts), total(found.ends - found.starts, found.offsets) / some_words,
        *(kind / some_bytes for kind in kinds[:4]), counts / (kinds[4] + 1),
        distinct / some_words, distinct / np.sqrt(some_words), total(repeats, found.offsets) / some_words,
    ]
    hashed = (found.hashes >> np.uint64(51)).astype(np.uint16)
    return hashed, found.offsets, np.stack(statistics, 1).astype(np.float32).reshape(len(texts), STATISTICS)


class FactorisationMachine:
    """Weights and vectors of word buckets, then of the value ranges of each statistic."""

    def __init__(self, edges: np.ndarray, seed: int = 0) -> None:
        size = BUCKETS + STATISTICS * RANGES
        self.edges = edges
        self.weights = {
            "base": np.zeros(1, np.float32),
            "linear": np.zeros(size, np.float32),
            "factors": np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS)).astype(np.float32),
        }

    def ranges(self, statistics: np.ndarray) -> np.ndarray:
        """The feature number of every statistic's value."""
        found = [np.searchsorted(edge, column) for edge, column in zip(self.edges, statistics.T, strict=True)]
        return np.stack(found, 1) + BUCKETS + np.arange(STATISTICS) * RANGES

    def forward(self, hashed: np.ndarray, offsets: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of good quality, and the sum of feature vectors, of each text."""
        linear, factors = self.weights["linear"], self.weights["factors"]
        counts = np.diff(offsets)
        share = 1 / np.maximum(counts, 1)
        own = factors[ranges]
        vectors, squares, line = own.sum(1), (own**2).sum((1, 2)), linear[ranges].sum(1)
        if filled := np.flatnonzero(counts).tolist():
            starts = offsets[:-1][filled]
            vectors[filled] += np.add.reduceat(factors[hashed], starts) * share[filled, None]
            squares[filled] += np.add.reduceat((factors**2).sum(1)[hashed], starts) * share[filled] ** 2
            line[filled] += np.add.reduceat(linear[hashed], starts) * share[filled]
        score = self.weights["base"][0] + line + ((vectors**2).sum(1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(score, -30, 30))), vectors

    def gradients(self, hashed: np.ndarray, offsets: np.ndarray, ranges: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy with a small pull towards zero."""
        found, vectors = self.forward(hashed, offsets, ranges)
        error = (found - wanted) / len(wanted)
        counts = np.diff(offsets)
        share = 1 / np.maximum(counts, 1)
        features = np.concatenate([hashed.astype(np.int64), ranges.ravel()])
        owners = np.concatenate([np.repeat(np.arange(len(wanted)), counts), np.repeat(np.arange(len(wanted)), STATISTICS)])
        value = np.concatenate([np.repeat(share, counts), np.ones(ranges.size)])
        weight = error[owners] * value
        size, factors = len(self.weights["linear"]), self.weights["factors"]
        linear = np.bincount(features, weight, size)
        own = np.bincount(features, weight * value, size)
        pairs = [np.bincount(features, weight * vectors[owners, f], size) - own * factors[:, f] for f in range(FACTORS)]
        return {
            "base": error.sum(keepdims=True),
            "linear": linear + 1e-5 * self.weights["linear"],
            "factors": np.stack(pairs, 1) + 1e-5 * factors,
        }


def train(samples: DataFrame, steps: int = 300, batch: int = 200, seed: int = 0) -> FactorisationMachine:
    """Fit a machine to ``text`` and ``quality`` (0 or 1) of a bounded sample, see ``labelled_sample``.

    Only the features of its rows reach the caller. Without rows, the machine
    gives every text the score 0.5.
    """

    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            hashed, offsets, statistics = features(part.column("text"))
            own = [hashed[low:high].tobytes() for low, high in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("quality"), pa.array(own, pa.binary()), pa.array([row.tobytes() for row in statistics], pa.binary())],
                names=["doc_id", "quality", "hashed", "statistics"],
            )

    chosen = samples.select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    rows = chosen.mapInArrow(collected, "doc_id long, quality int, hashed binary, statistics binary").collect()
    if not rows:
        machine = FactorisationMachine(np.zeros((STATISTICS, RANGES - 1)), seed)
        machine.weights["factors"][:] = 0
        return machine
    rows.sort(key=lambda row: (row.doc_id, row.quality))
    statistics = np.stack([np.frombuffer(row.statistics, np.float32) for row in rows])
    hashed = [np.frombuffer(row.hashed, np.uint16) for row in rows]
    wanted = np.array([row.quality for row in rows], dtype=np.float32)
    machine = FactorisationMachine(np.quantile(statistics, np.arange(1, RANGES) / RANGES, axis=0).T, seed)
    ranges, random = machine.ranges(statistics), np.random.default_rng(seed)
    adam = Adam(machine.weights, 0.02)
    for _ in range(steps):
        own = random.integers(0, len(rows), batch)
        offsets = np.concatenate([[0], np.cumsum([len(hashed[row]) for row in own])])
        adam.step(machine.gradients(np.concatenate([hashed[row] for row in own]), offsets, ranges[own], wanted[own]))
    return machine


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 4000) -> DataFrame:
    """Texts with their quality label, for up to ``most`` labels chosen by a hash of ``doc_id``."""
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Score every whole text from 0 to 1, higher for better.

    Returns ``doc_id`` and ``score``, one row per input row. NULL texts count
    as empty; empty texts have a score too. Only the text is read.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                hashed, offsets, statistics = features(part.column("text"))
                found, _ = machine.forward(hashed, offsets, machine.ranges(statistics))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.astype(np.float64))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
