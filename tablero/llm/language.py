"""Language identification with a convolutional network over bytes, trained and run in numpy.

Filters of several widths slide over fixed-length byte windows, each filter's
largest response feeds a softmax, and a text's windows vote by their length.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.training import Adam
from tablero.llm.words import slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
SLICE_BYTES = 1 << 16
UNKNOWN = "und"


def sample_windows(labelled: DataFrame, per_language: int = 1000) -> list[tuple[bytes, str]]:
    """One window from a random place of up to ``per_language`` texts of each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a NULL in them
    or without a letter are not used; a language whose texts mostly have none gives
    fewer windows. The sample depends on doc_id alone, so it is the same for every
    order of the rows. The rows of all languages together are what reaches the caller.
    """
    labelled = labelled.where("doc_id is not null and lang is not null").select("doc_id", "text", "lang")
    # Hashes are even, so this share of a language's rows holds its first ones, and few rows meet in one task.
    shares = labelled.groupBy("lang").agg((F.lit(4.0 * per_language) / F.count("*")).alias("share"))
    early = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 <= F.col("share")
    usable = labelled.join(F.broadcast(shares), "lang").where(early & F.expr(r"text rlike '\\p{L}'"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int") + 1
    chosen = (
        usable.select("lang", "doc_id", F.substring("text", start, F.lit(WINDOW)).alias("part"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
    )
    rows = sorted(chosen.collect(), key=lambda row: (row.place, row.lang))
    return [(row.part.encode(), row.lang) for row in rows]


def scrambled(samples: list[tuple[bytes, str]], every: int = 4, seed: int = 0) -> list[tuple[bytes, str]]:
    """Every few windows with their characters in random order, labelled ``und``.

    A network that also learns from them tells text in no language from the rest.
    """
    order = random.Random(seed)
    texts = (part.decode() for part, _ in samples[::every])
    return [("".join(order.sample(text, len(text))).encode(), UNKNOWN) for text in texts]


class ByteNetwork:
    """Byte embedding, filters of several widths, max pooling, softmax."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        normal = np.random.default_rng(seed).normal
        self.languages = languages
        self.weights = {"bytes": normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)}
        for width in WIDTHS:
            scale = (width * EMBEDDING) ** -0.5
            self.weights[f"filter{width}"] = normal(0, scale, (width, EMBEDDING, FILTERS)).astype(np.float32)
            self.weights[f"bias{width}"] = np.zeros(FILTERS, np.float32)
        self.weights["out"] = normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.weights["out_bias"] = np.zeros(len(languages), np.float32)

    def _responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Each filter's response at every place of every window."""
        tables = self.weights["bytes"] @ self.weights[f"filter{width}"]
        places = windows.shape[1] - width + 1
        total = tables[0][windows[:, :places]]
        for step in range(1, width):
            total += tables[step][windows[:, step : step + places]]
        return total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row per window, one column per language."""
        pooled = [self._responses(windows, width).max(1) + self.weights[f"bias{width}"] for width in WIDTHS]
        return self._softmax(np.concatenate(pooled, 1))

    def gradients(self, windows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; only each filter's strongest place counts."""
        best = {width: self._responses(windows, width).argmax(1) for width in WIDTHS}
        rows = np.arange(len(windows))[:, None]
        inputs = {width: windows[rows[:, :, None], best[width][:, :, None] + np.arange(width)] for width in WIDTHS}
        embedded = {width: self.weights["bytes"][inputs[width]] for width in WIDTHS}
        pooled = np.concatenate(
            [
                np.einsum("bfwe,wef->bf", embedded[width], self.weights[f"filter{width}"]) + self.weights[f"bias{width}"]
                for width in WIDTHS
            ],
            1,
        )
        error = self._softmax(pooled)
        error[np.arange(len(windows)), wanted] -= 1
        error /= len(windows)
        found = {"out": np.maximum(pooled, 0).T @ error, "out_bias": error.sum(0), "bytes": np.zeros((256, EMBEDDING), np.float32)}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        for number, width in enumerate(WIDTHS):
            own = back[:, number * FILTERS : (number + 1) * FILTERS]
            found[f"bias{width}"] = own.sum(0)
            found[f"filter{width}"] = np.einsum("bf,bfwe->wef", own, embedded[width])
            np.add.at(found["bytes"], inputs[width], np.einsum("bf,wef->bfwe", own, self.weights[f"filter{width}"]))
        return found


def train(samples: list[tuple[bytes, str]], steps: int = 400, batch: int = 64, seed: int = 0) -> ByteNetwork:
    """Fit a network to labelled byte windows; without any, it gives every text ``und``."""
    if not samples:
        return ByteNetwork([UNKNOWN], seed)
    languages = sorted({language for _, language in samples})
    windows = np.stack([np.frombuffer(part[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for part, _ in samples])
    wanted = np.array([languages.index(language) for _, language in samples])
    network, draws = ByteNetwork(languages, seed), np.random.default_rng(seed)
    adam = Adam(network.weights, 0.01)
    for _ in range(steps):
        rows = draws.integers(0, len(samples), batch)
        adam.step(network.gradients(windows[rows], wanted[rows]))
    return network


def language_of(text: Column, network: ByteNetwork) -> Column:
    """The language of a whole text: a struct of ``lang_pred`` and ``score`` (0 to 1).

    NULL texts and texts without a letter get ``und`` and 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [_votes(texts.slice(low, high - low), network) for low, high in slices(texts, SLICE_BYTES)]
        votes = np.concatenate(parts) if parts else np.zeros((0, len(network.languages)))
        names = np.array(network.languages, dtype=object)[votes.argmax(1)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(votes.max(1))], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predicted(text)).otherwise(unknown)


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, one row per input row; see
    ``language_of``. Only the text is read.
    """
    return docs.select("doc_id", language_of(F.col("text"), network).alias("found")).select("doc_id", "found.*")


def _votes(texts: pa.Array, network: ByteNetwork) -> np.ndarray:
    """Mean language probabilities of each text's windows, weighted by their bytes."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    votes = np.zeros((len(texts), len(network.languages)))
    place = np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], sizes)
    windows = np.zeros(first[-1] * WINDOW, np.uint8)
    windows[place] = data
    windows = windows.reshape(-1, WINDOW)
    owners = np.repeat(np.arange(len(texts)), counts)
    shares = np.minimum(sizes[owners] - (np.arange(len(owners)) - first[owners]) * WINDOW, WINDOW) / np.maximum(sizes[owners], 1)
    step = SLICE_BYTES // WINDOW
    for low in range(0, len(windows), step):
        found = network.probabilities(windows[low : low + step])
        np.add.at(votes, owners[low : low + step], found * shares[low : low + step, None])
    return np.minimum(votes, 1)
