"""Drawing documents that resemble a target corpus, by importance resampling over hashed word n-grams.

Words and pairs of neighbouring words fall into a fixed number of buckets. A
bucket's gain says how much likelier the target corpus is to use it than the
documents are. A document's weight is its mean gain; adding Gumbel noise to the
weights and keeping the highest sums draws documents without replacement, with
chances that follow their weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.words import slices
from tablero.operators.numbering import number_rows

BUCKETS = 10_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Features(NamedTuple):
    """Buckets of the words and word pairs of several texts, in text order; text t has ``words[t]`` and ``pairs[t]`` of them."""

    word_buckets: np.ndarray
    pair_buckets: np.ndarray
    words: np.ndarray
    pairs: np.ndarray


def features(texts: pa.Array, buckets: int = BUCKETS) -> Features:
    """The bucket of every word and every two consecutive words of each text; NULL has none.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A to Z folded.
    """
    # Folded before it is widened: Arrow folds the wrong bytes of a slice that was widened first.
    lowered = pc.fill_null(pc.ascii_lower(texts).cast(pa.large_string()), "")
    split = pc.split_pattern_regex(lowered, pattern=BETWEEN_WORDS)
    found, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(found, "")
    found, owner = found.filter(filled), owner.filter(filled).to_numpy().astype(np.int64)
    coded = found.dictionary_encode()
    index, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    together = owner[:-1] == owner[1:]
    pairs, which = np.unique((index[:-1] * len(distinct) + index[1:])[together], return_inverse=True)
    first, second = np.divmod(pairs, max(len(distinct), 1))
    joined = pc.binary_join_element_wise(distinct.take(pa.array(first)), distinct.take(pa.array(second)), pa.scalar(" ", distinct.type))
    words = np.bincount(owner, minlength=len(texts))
    return Features(_bucket(distinct, buckets)[index], _bucket(joined, buckets)[which], words, np.maximum(words - 1, 0))


def _bucket(strings: pa.Array, buckets: int) -> np.ndarray:
    codes = (zlib.crc32(value) for value in strings.cast(pa.large_binary()).to_pylist())
    return np.fromiter(codes, np.int64, len(strings)) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``text`` fall into each bucket; only these sums reach the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            column = batch.column("text")
            for low, high in slices(column):
                found = features(column.slice(low, high - low), buckets)
                total += np.bincount(found.word_buckets, minlength=buckets)
                total += np.bincount(found.pair_buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the target's and the documents' add-one shares of each bucket, rounded down."""
    among_documents = (documents + 1.0) * (target.sum() + float(len(target)))
    among_target = (target + 1.0) * (documents.sum() + float(len(documents)))
    return np.floor(1000 * np.log(among_target / among_documents)).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down.

    A text without words, or NULL, has weight 0.
    """

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                rows = batch.slice(low, high - low)
                found = features(rows.column("text"), len(gains))
                count = found.words + found.pairs
                total = _sums(gains[found.word_buckets], found.words) + _sums(gains[found.pair_buckets], found.pairs)
                columns = [rows.column("doc_id"), *map(pa.array, (found.words, count, total // np.maximum(count, 1)))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    schema = "doc_id long, n_words long, n_features long, weight long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(weighed, schema)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over consecutive segments of the given lengths, empty ones included."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(lengths)])])


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, rounded down, fixed by the seed and the document."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, by their likeness to the ``text`` of ``target``.

    Returns every row of ``documents``: ``doc_id``, ``n_features``, ``weight``,
    ``score`` (weight plus noise) and ``rank``, from 1 by falling score with ties
    to the smaller doc_id; it is NULL for documents that are not drawn. Repeated
    rows count apart. A row without a doc_id has no score and is never drawn, but
    its text counts. An empty target makes every bucket's share there equal.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = weigh(documents, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    scored = scored.withColumn("eligible", eligible)
    numbered = number_rows(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "place")
    drawn = numbered.agg(F.floor(F.count_if("eligible") * percent / 100)).first()[0]
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).alias("rank")
    return numbered.select("doc_id", "n_features", "weight", "score", rank)
