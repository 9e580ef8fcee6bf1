"""Removal of passages that an earlier document already has, found with suffix automata.

The reference is the collection itself, so no task can hold or receive all of
it. It is dealt into shards that are small wherever text is unique:

1. Every run of ``window`` words names the smallest-hashed short phrase inside
   it as its anchor. Equal runs have equal anchors, wherever they stand.
2. Only anchors that occur in several documents can lie in repeated text. Each
   of their occurrences gives one passage: the runs that name it, in one piece.
3. Each shard holds the distinct passages of one anchor, oldest document first.
   A suffix automaton of the passages so far tells, for every run of the next
   one, which document had it first. An anchor with too many distinct passages
   for one shard has them taken apart: its distinct runs are dealt to several
   shards by their own hash.
4. Every document drops the words of runs that a smaller doc_id had first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.groups import whole_groups
from tablero.llm.storage import settled, stored
from tablero.llm.suffix_automaton import SuffixAutomaton
from tablero.llm.words import Words, ngrams, slices, words

ANCHOR_WORDS = 5
SHARD_RUNS = 16_384


def remove_repeated_passages(docs: DataFrame, window: int = 13, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Cut every word that stands in a run of ``window`` words which an earlier document contains.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (what is left,
    with its own white space), one row per input row. Earlier means a smaller
    doc_id; repeats inside one document stay. Runs are judged on the input
    texts. NULL, empty and blank texts have no words and come back as empty or
    blank text. Rows with equal doc_id are judged apart and never repeat each
    other. Rows without a doc_id are left out. Other columns are not read. No
    automaton is built of many more than ``shard_runs`` runs; the result does
    not depend on it.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be at least {ANCHOR_WORDS} words")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    with (
        stored(_passages(docs, _repeated_anchors(docs, window), window)) as passages,
        stored(_first_documents(passages, window, shard_runs)) as firsts,
    ):
        repeats = settled(_repeats(passages, firsts))
    return _cut(docs.join(repeats, ["doc_id", "version"], "left"), window)


def _anchored_runs(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring windows with one anchor: document, first and last window start, anchor."""
    grams = ngrams(found.hashes, ANCHOR_WORDS)
    count = max(len(found.hashes) - window + 1, 0)
    best, place = grams[:count].copy(), np.arange(count)
    for step in range(1, window - ANCHOR_WORDS + 1):
        smaller = grams[step : step + count] < best
        best[smaller] = grams[step : step + count][smaller]
        place[smaller] = np.flatnonzero(smaller) + step
    document = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    inside = np.flatnonzero(document[:count] == document[window - 1 :]) if count else np.zeros(0, np.int64)
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (np.diff(inside) != 1)
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)] if len(inside) else first
    return document[first], first, last, best[first].view(np.int64)


def _repeated_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Per document, its anchors that occur in other documents too."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, high in slices(batch.column("text")):
                document, _, _, anchor = _anchored_runs(words(batch.column("text").slice(low, high - low)), window)
                order = np.lexsort((anchor, document))
                document, anchor = document[order], anchor[order]
                new = np.ones(len(anchor), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[low:high][document[new]]), pa.array(anchor[new])], names=["doc_id", "anchor"]
                )

    held = docs.select("doc_id", "text").mapInArrow(anchors, "doc_id long, anchor long")
    repeated = held.groupBy("anchor").agg(F.count("*").alias("holders")).where("holders > 1").select("anchor")
    return held.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def _passages(docs: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """One row per place where a repeated anchor stands, with the words of all windows that name it."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                found = words(part.column("text"))
                document, first, last, anchor = _anchored_runs(found, window)
                wanted = part.column("anchors")
                sizes = np.diff(wanted.offsets.to_numpy())
                known = np.rec.fromarrays([np.repeat(np.arange(len(part)), sizes), wanted.flatten().to_numpy()])
                keep = np.isin(np.rec.fromarrays([document, anchor]), known) if len(known) else np.zeros(len(anchor), bool)
                document, first, last, anchor = document[keep], first[keep], last[keep], anchor[keep]
                texts, split, current, at = [], [], -1, found.offsets[document]
                for row, start, stop in zip(document.tolist(), (first - at).tolist(), (last - at + window).tolist(), strict=True):
                    if row != current:
                        split, current = part.column("text")[row].as_py().encode().split(), row
                    texts.append(b" ".join(split[start:stop]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(document)),
                        part.column("version").take(pa.array(document)),
                        pa.array(anchor),
                        pa.array((first - at).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                        pa.array(texts, pa.binary()),
                    ],
                    names=["doc_id", "version", "anchor", "place", "windows", "words"],
                )

    schema = "doc_id long, version long, anchor long, place int, windows int, words binary"
    return docs.join(anchors, "doc_id").mapInArrow(cut_out, schema).withColumn("passage", F.xxhash64("words"))


def _repeats(passages: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per document, the stretches of windows that an earlier document has."""
    runs = F.struct((F.col("place") + F.col("low")).alias("low"), (F.col("place") + F.col("high")).alias("high"))
    return (
        passages.drop("words")
        .join(firsts, ["anchor", "passage"])
        .where("first_doc < doc_id")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(runs).alias("runs"))
    )


def _first_documents(passages: DataFrame, window: int, shard_runs: int) -> DataFrame:
    """For every distinct passage, stretches of windows (low to high) and the first document that has them."""
    sizes = passages.groupBy("anchor", "passage").agg(F.max("windows").alias("windows"))
    sizes = sizes.groupBy("anchor").agg(F.ceil(F.sum("windows") / F.lit(shard_runs)).cast("int").alias("shards"))
    large = F.broadcast(settled(sizes.where("shards > 1")))  # at most one row per shard_runs windows
    whole = _distinct(passages.join(large, "anchor", "left_anti").withColumn("shard", F.lit(0)))
    return _looked_up(whole, window).unionByName(_first_documents_of_runs(passages.join(large, "anchor"), window))


def _first_documents_of_runs(passages: DataFrame, window: int) -> DataFrame:
    """The same for anchors with many passages: every run of ``window`` words is looked up by itself."""
    split = F.split(F.col("words").cast("string"), " ")
    runs = F.transform(F.sequence(F.lit(1), F.col("windows")), lambda at: F.array_join(F.slice("split", at, window), " "))
    single = (
        _distinct(passages, "shards")
        .withColumn("split", split)
        .select("anchor", "shards", "doc_id", F.col("passage").alias("whole"), F.posexplode(runs).alias("at", "run"))
        .withColumn("words", F.col("run").cast("binary"))
        .withColumn("passage", F.xxhash64("words"))
    )
    shard = F.pmod("passage", "shards").cast("int")
    owners = _looked_up(_distinct(single.withColumn("windows", F.lit(1)).withColumn("shard", shard)), window)
    placed = single.select("anchor", "passage", "whole", "at").join(owners.drop("low", "high"), ["anchor", "passage"])
    nth = F.row_number().over(Window.partitionBy("anchor", "whole", "first_doc").orderBy("at"))
    return (
        placed.withColumn("stretch", F.col("at") - nth)
        .groupBy("anchor", F.col("whole").alias("passage"), "first_doc", "stretch")
        .agg(F.min("at").alias("low"), F.max("at").alias("high"))
        .drop("stretch")
    )


def _distinct(passages: DataFrame, dealt: str = "shard") -> DataFrame:
    """Every distinct passage with the smallest doc_id that has it."""
    return passages.groupBy("anchor", dealt, "passage", "windows", "words").agg(F.min("doc_id").alias("doc_id"))


def _looked_up(distinct: DataFrame, window: int) -> DataFrame:
    """Stretches of windows and their first documents, from one automaton per anchor and shard."""

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["anchor", "shard"]):
            owners, windows = table.column("doc_id").to_numpy(), table.column("windows").to_numpy()
            alone = bounds[:-1][np.diff(bounds) == 1]
            yield _stretches(table, alone, np.zeros(len(alone)), windows[alone] - 1, owners[alone])
            found = []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if high - low > 1:
                    found += _compared(table.column("words").slice(low, high - low).to_pylist(), owners[low:high].tolist(), low, window)
            if found:
                yield _stretches(table, *np.array(found, dtype=np.int64).T)

    schema = "anchor long, passage long, low int, high int, first_doc long"
    dealt = distinct.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "doc_id", "passage")
    return dealt.mapInArrow(looked_up, schema)


def _compared(passages: list[bytes], owners: list[int], row: int, window: int) -> list[tuple[int, int, int, int]]:
    """Row, first and last window, and first document, for one anchor's passages in order of age."""
    automaton, found = SuffixAutomaton(), []
    for number, (passage, owner) in enumerate(zip(passages, owners, strict=True), row):
        split = passage.split()
        firsts = automaton.first_owners(split, window)
        if None in firsts:
            automaton.add(split, owner)
        firsts = [owner if first is None else first for first in firsts]
        low = 0
        for high in range(1, len(firsts) + 1):
            if high == len(firsts) or firsts[high] != firsts[low]:
                found.append((number, low, high - 1, firsts[low]))
                low = high
    return found


def _stretches(table: pa.Table, rows: np.ndarray, low: np.ndarray, high: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    columns = [table.column(name).to_numpy()[rows] for name in ("anchor", "passage")]
    columns += [low.astype(np.int32), high.astype(np.int32), owners]
    return pa.RecordBatch.from_arrays([pa.array(one) for one in columns], names=["anchor", "passage", "low", "high", "first_doc"])


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Drop the words of the windows listed in ``runs`` from each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                found = words(part.column("text"))
                texts, removed = part.column("text").to_pylist(), np.zeros(len(part), dtype=np.int64)
                for row in np.flatnonzero(part.column("runs").is_valid().to_numpy(zero_copy_only=False)):
                    own = slice(*found.offsets[row : row + 2])
                    gone = np.zeros(own.stop - own.start + 1, dtype=np.int64)
                    for run in part.column("runs")[row].as_py():
                        gone[run["low"]] += 1
                        gone[run["high"] + window] -= 1
                    gone = np.cumsum(gone) > 0
                    removed[row] = gone.sum()
                    texts[row] = _without(texts[row].encode(), found.starts[own] - found.byte_offsets[row], gone)
                sizes = pa.array(np.diff(found.offsets))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), sizes, pa.array(removed), pa.array(texts, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    return docs.select("doc_id", "text", "runs").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def _without(text: bytes, starts: np.ndarray, gone: np.ndarray) -> str:
    """The text less its marked words, each cut up to the start of the next word."""
    edges = np.append(starts, len(text))
    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0))
    kept, at = [], 0
    for first, after in zip(turns[::2], turns[1::2], strict=True):
        kept.append(text[at : edges[first]])
        at = edges[after]
    return b"".join([*kept, text[at:]]).decode()
