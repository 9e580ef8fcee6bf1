"""Hard negatives by exact search in a multiway hyperplane tree over distances.

Every node of the tree has a few split points, and a vector belongs to the
subtree of the nearest one. For each pair of siblings the node keeps the range
of distances from one's split point to all vectors of the other. A search for a
window of scores is a search in a ring around the query: a subtree whose range
the ring can't meet, seen from any split point beside it, is left out. What
remains is compared in full.

Inner products become distances by one more coordinate that gives all vectors
the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.storage import settled

FANOUT = 16
SAMPLE_ROWS = 16_384
SAMPLE_VALUES = 1 << 21
LEAST_SPLIT = 512
LEAF_ROWS = 32_768
STRIP_SCORES = 1 << 21
LONGEST = 2.0**31


class Node(NamedTuple):
    """Split points, and below each a node or the number of a leaf; ranges[i, j] holds distances from point i to subtree j."""

    points: np.ndarray
    below: list
    near: np.ndarray
    far: np.ndarray


class Tree(NamedTuple):
    root: Node | int
    nodes: list[Node]
    leaves: int
    length: float


def _lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with the coordinate that gives all of them the same length."""
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def plant(sample: np.ndarray, length: float) -> Tree:
    """A tree whose split points come from the sample; its ranges are still empty."""
    nodes: list[Node] = []
    leaves = 0

    def grow(rows: np.ndarray) -> Node | int:
        nonlocal leaves
        points = _spread_points(rows) if len(rows) >= LEAST_SPLIT else rows[:0]
        if len(points) < 2:
            leaves += 1
            return leaves - 1
        nearest = _distances(rows, points).argmin(1)
        node = Node(points, [], np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf))
        nodes.append(node)
        node.below.extend(grow(rows[nearest == k]) for k in range(len(points)))
        return node

    return Tree(grow(_lifted(sample, length)), nodes, leaves, length)


def _spread_points(rows: np.ndarray) -> np.ndarray:
    """Up to FANOUT distinct rows, each the farthest from those before it among a few candidates."""
    rows = rows[:: max(len(rows) // (FANOUT * 8), 1)]
    chosen, away = [0], _distances(rows, rows[:1])[:, 0]
    while len(chosen) < FANOUT and away.max() > 0.5:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def _descend(tree: Tree, vectors: np.ndarray, widen: bool = False) -> np.ndarray:
    """The leaf of every vector; with ``widen`` the nodes' ranges grow to hold them."""
    leaf = np.zeros(len(vectors), np.int32)

    def down(at: Node | int, rows: np.ndarray, which: np.ndarray) -> None:
        if isinstance(at, int):
            leaf[which] = at
            return
        away = _distances(rows, at.points)
        nearest = away.argmin(1)
        for k, below in enumerate(at.below):
            mine = nearest == k
            if mine.any():
                if widen:
                    np.minimum(at.near[:, k], away[mine].min(0), out=at.near[:, k])
                    np.maximum(at.far[:, k], away[mine].max(0), out=at.far[:, k])
                down(below, rows[mine], which[mine])

    down(tree.root, _lifted(vectors, tree.length), np.arange(len(vectors)))
    return leaf


def leaves_in_reach(tree: Tree, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which leaves (columns) may hold a vector whose score with a query (rows) lies in one of its windows.

    ``low`` and ``high`` have a row per query and a column per window; an empty
    window has ``low`` over ``high``.
    """
    reach = np.zeros((len(vectors), tree.leaves), bool)
    square = (vectors**2).sum(1)[:, None] + tree.length**2
    slack = 1e-6 * (tree.length + np.sqrt(square)) + 1e-6
    inner = np.sqrt(np.maximum(square - 2 * high, 0)) - slack
    outer = np.where(low <= high, np.sqrt(np.maximum(square - 2 * low, 0)) + slack, -1)

    def down(at: Node | int, which: np.ndarray) -> None:
        if isinstance(at, int):
            reach[which, at] = True
            return
        lifted = np.concatenate([vectors[which], np.zeros((len(which), 1))], axis=1)
        away = _distances(lifted, at.points)[:, :, None]
        ring_in, ring_out = inner[which][:, None], outer[which][:, None]
        # A vector in the ring is this far from a split point at least and at most.
        least, most = np.maximum(away - ring_out, ring_in - away), away + ring_out
        for k, below in enumerate(at.below):
            meets = (at.near[:, k, None] <= most) & (at.far[:, k, None] >= least) & (ring_out >= 0)
            kept = meets.all(1).any(1)
            if kept.any():
                down(below, which[kept])

    down(tree.root, np.arange(len(vectors)))
    return reach


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


class Index(NamedTuple):
    """All vectors in their leaves (``leaf``, ``part``, ``vec_id``, ``label``, ``vector``), and the tree over them."""

    rows: DataFrame
    tree: Tree
    parts: np.ndarray
    dimension: int


def build_index(vectors: DataFrame) -> Index:
    """Put every row of ``vec_id``, ``label`` and ``vector`` (whole numbers) in a leaf.

    Split points come from a sample of 16,384 rows, or fewer of long vectors;
    the ranges hold for all rows. A leaf of many rows, such as copies of one
    vector, is dealt over parts.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    dimension, longest, total = vectors.agg(F.max(F.size("vector")), F.max(square), F.count("*")).first()
    dimension, length = max(dimension or 1, 1), float(np.sqrt(longest or 0.0)) + 1
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dimension) - F.size("vector"))).alias("vector")
    vectors = vectors.select("vec_id", "label", padded)
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(SAMPLE_ROWS, max(SAMPLE_VALUES // dimension, 1)))
    tree = plant(np.array([row[0] for row in picked.select("vector").collect()], np.float64).reshape(-1, dimension), length)

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _descend(tree, _matrix(batch.column("vector"), dimension), widen=True)
        cells = [(n, i, k, node.near[i, k], node.far[i, k]) for n, node in enumerate(tree.nodes) for i, k in np.argwhere(node.far >= 0)]
        yield pa.RecordBatch.from_arrays([pa.array([c[x] for c in cells], t) for x, t in enumerate(_RANGE.types)], schema=_RANGE)

    ranges = vectors.select("vector").mapInArrow(ranged, "node int, point int, subtree int, near double, far double")
    for n, i, k, near, far in ranges.groupBy("node", "point", "subtree").agg(F.min("near"), F.max("far")).collect():
        tree.nodes[n].near[i, k], tree.nodes[n].far[i, k] = near, far

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(_descend(tree, _matrix(batch.column("vector"), dimension))))

    rows = settled(vectors.mapInArrow(placed, "vec_id long, label long, vector array<double>, leaf int"))
    parts = np.ones(tree.leaves, np.int64)
    for leaf, size in rows.groupBy("leaf").count().collect():
        parts[leaf] = -(-size // LEAF_ROWS)
    many = F.element_at(F.lit(parts.tolist()), F.col("leaf") + 1)
    return Index(rows.withColumn("part", F.pmod(F.monotonically_increasing_id(), many).cast("int")), tree, parts, dimension)


_RANGE = pa.schema([("node", pa.int32()), ("point", pa.int32()), ("subtree", pa.int32()), ("near", pa.float64()), ("far", pa.float64())])
_FOUND = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def search(index: Index, queries: DataFrame, same_label: bool, count: int, home: bool | None = None) -> DataFrame:
    """The ``count`` best rows of every leaf part for each window of each query: ``anchor_id``, ``window``, ``vec_id``, ``score``.

    ``queries`` has ``vec_id``, ``label``, ``vector`` and the arrays ``low`` and
    ``high`` of equal length, the least and the largest score of each window.
    Only rows of the same or of other labels count, never the query's own
    vec_id. ``home`` restricts the search to the query's own leaf, or to others.
    """
    tree, parts, dimension = index.tree, index.parts, index.dimension

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_024):
                batch = whole.slice(start, 1_024)
                vectors = _matrix(batch.column("vector"), dimension)
                windows = len(batch.column("low")[0]) if batch.num_rows else 1
                reach = leaves_in_reach(tree, vectors, _matrix(batch.column("low"), windows), _matrix(batch.column("high"), windows))
                if home is not None:
                    own = _descend(tree, vectors)[:, None] == np.arange(tree.leaves)
                    reach &= own if home else ~own
                for leaf in np.flatnonzero(reach.any(0)).tolist():
                    sent = batch.take(pa.array(np.flatnonzero(reach[:, leaf])))
                    for part in range(parts[leaf]):
                        place = [pa.array(np.full(sent.num_rows, value, np.int32)) for value in (leaf, part)]
                        yield pa.RecordBatch.from_arrays([*sent.columns, *place], names=[*sent.schema.names, "leaf", "part"])

    columns = ["vec_id", "label", "vector", "low", "high"]
    schema = "vec_id long, label long, vector array<double>, low array<long>, high array<long>, leaf int, part int"
    asked = queries.select(columns).mapInArrow(routed, schema)
    met = index.rows.unionByName(asked, allowMissingColumns=True).withColumn("asks", F.col("low").isNotNull())

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, leaf, pieces = None, None, []
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("leaf", "part", "asks")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
                if start == stop:
                    continue
                run = batch.slice(start, stop - start)
                if tuple(keys[start][:2]) != place:
                    place, leaf, pieces = tuple(keys[start][:2]), None, []
                if not keys[start][2]:
                    pieces.append((run.column("vec_id").to_numpy(), run.column("label").to_numpy(), _matrix(run.column("vector"), dimension)))
                elif pieces or leaf:
                    if leaf is None:
                        leaf, pieces = _by_id(pieces), []
                    yield from _compare(leaf, run, dimension, same_label, count)

    # The rows of a leaf part come first, then all that ask for it, so memory holds one part and one batch.
    together = met.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks")
    return together.mapInArrow(compared, "anchor_id long, window int, vec_id long, score long")


def _by_id(pieces: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors = (np.concatenate(column) for column in zip(*pieces))
    order = ids.argsort(kind="stable")
    return ids[order], labels[order], vectors[order]


def _compare(leaf: tuple, asked: pa.RecordBatch, dimension: int, same_label: bool, count: int) -> Iterator[pa.RecordBatch]:
    """The best ``count`` of one leaf part for each window of the queries, ties to the smaller vec_id."""
    ids, labels, vectors = leaf
    windows = len(asked.column("low")[0])
    for start in range(0, asked.num_rows, max(STRIP_SCORES // len(ids), 1)):
        strip = asked.slice(start, max(STRIP_SCORES // len(ids), 1))
        own, label = strip.column("vec_id").to_numpy(), strip.column("label").to_numpy()
        turned = _matrix(strip.column("vector"), dimension)
        scores = _scores(turned, vectors)
        fits = ((labels == label[:, None]) == same_label) & (ids != own[:, None])
        low, high = (np.array(strip.column(name).to_pylist(), np.int64).reshape(-1, windows) for name in ("low", "high"))
        for window in range(windows):
            inside = fits & (scores >= low[:, [window]]) & (scores <= high[:, [window]])
            query, row = np.nonzero(inside)
            if len(ids) > count:  # leave out what is below the last place, before sorting
                bar = np.partition(np.where(inside, scores, np.iinfo(np.int64).min), -count, axis=1)[:, -count]
                above = scores[query, row] >= bar[query]
                query, row = query[above], row[above]
            order = np.lexsort((row, -scores[query, row], query))
            query, row = query[order], row[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < count
            query, row = query[best], row[best]
            columns = own[query], np.full(len(query), window, np.int32), ids[row], scores[query, row]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=_FOUND)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in doubles while all sums fit them."""
    if np.sqrt((a**2).sum(1).max() * (b**2).sum(1).max()) < 2.0**52:
        return np.rint(a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Per key, the ``count`` best as one sorted array ``best`` of (``score``, ``vec_id``)."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    place = F.struct((-F.col("score")).alias("behind"), "vec_id")
    first = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
    return first.groupBy(*keys).agg(F.sort_array(F.collect_list(place)).alias("best"))


def whole_vectors(vectors: DataFrame, label: Column) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, whose components are those of ``embedding`` times 256, rounded down.

    Left out are rows with a NULL in any of them, with a NULL or non-finite
    component, or so long (2**31 after scaling) that scores leave the range of a
    long. Of rows with one vec_id, the one with the smallest label and vector stays.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")).cast("double"))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), label.cast("long").alias("label"), scaled.alias("vector"))
    short = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < LONGEST**2
    one = F.min(F.struct("label", "vector")).alias("row")
    return rows.where(short).dropna().groupBy("vec_id").agg(one).select("vec_id", "row.label", "row.vector")


def mine_negatives(vectors: DataFrame, is_anchor: Column, label: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the hardest rows of other labels.

    ``vectors`` has ``vec_id``, ``embedding`` and what ``label`` needs;
    ``is_anchor`` marks anchors by ``vec_id``. A score is the inner product of
    the vectors of ``whole_vectors``; the highest comes first, ties go to the
    smaller vec_id. A negative scores from 80 % of its positive's score up to
    all of it; a negative positive_score leaves none. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Shorter vectors count as if they ended in zeros.
    """
    index = build_index(settled(whole_vectors(vectors, label)))
    lowest, highest = -(2**62), 2**62
    anchors = index.rows.where(is_anchor).drop("leaf", "part")
    everything = anchors.withColumns({"low": F.array(F.lit(lowest)), "high": F.array(F.lit(highest))})
    near = settled(_best(search(index, everything, True, positives, home=True), ["anchor_id"], positives))
    # The last place found in an anchor's own leaf bounds what other leaves can add.
    bar = F.when(F.size("best") >= positives, -F.element_at("best", -1)["behind"])
    bounded = everything.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left")
    bounded = bounded.withColumn("low", F.array(F.coalesce(bar, F.lit(lowest)))).drop("best")
    others = search(index, bounded, True, positives, home=False)
    own = near.select("anchor_id", F.inline("best")).select("anchor_id", "vec_id", (-F.col("behind")).alias("score"))
    chosen = settled(_best(others.select("anchor_id", "vec_id", "score").unionByName(own), ["anchor_id"], positives))

    # Exactly: 5 * low >= 4 * score. Windows of missing positives are empty.
    scores, missing = F.transform("best", lambda x: -x["behind"]), F.lit(positives) - F.size("best")
    least = F.transform(scores, lambda x: x - F.floor(x.cast("decimal(20,0)") / 5).cast("long"))
    windows = chosen.select(
        F.col("anchor_id").alias("vec_id"),
        F.concat(least, F.array_repeat(F.lit(1).cast("long"), missing)).alias("low"),
        F.concat(scores, F.array_repeat(F.lit(0).cast("long"), missing)).alias("high"),
    )
    hits = _best(search(index, anchors.join(windows, "vec_id"), False, negatives), ["anchor_id", "window"], negatives)
    hits = hits.select("anchor_id", "window", F.posexplode("best").alias("place", "negative"))
    pairs = chosen.select("anchor_id", F.posexplode("best").alias("window", "positive"))
    return pairs.join(hits, ["anchor_id", "window"]).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"), (-F.col("positive.behind")).alias("positive_score"),
        (-F.col("negative.behind")).alias("negative_score"),
    )
