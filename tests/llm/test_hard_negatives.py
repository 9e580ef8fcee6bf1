"""Hard negatives: against all pairs, and the tree leaves out what can't match."""

import math

import numpy as np
from pyspark.sql import functions as F

from tablero.llm import hard_negatives
from tablero.llm.hard_negatives import build_index, leaves_in_reach, mine_negatives, whole_vectors

VECTORS = "vec_id long, embedding array<float>, label int, vector string"


def by_all_pairs(rows, every, size):
    """Scores of every anchor with every other row, in Python's whole numbers."""
    usable = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            usable[vec_id] = min(usable.get(vec_id, (label, whole + [0] * (size - len(whole)))), (label, whole + [0] * (size - len(whole))))
    found = []
    for anchor in (v for v in usable if v % every == 0):
        label, own = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, k) for i, (k, v) in usable.items() if i != anchor)
        for behind, positive, _ in [s for s in scores if s[2] == label][:5]:
            hard = [s for s in scores if s[2] != label and 80 * -behind <= 100 * -s[0] <= 100 * -behind][:5]
            found += [(anchor, positive, rank, i, -behind, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(found)


def clustered(count, size, seed=3):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, size)) * 3
    return [(n, (centres[n % 12] + random.normal(size=size) * 0.3).tolist(), int(random.integers(4)), "clash") for n in range(count)]


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_SPLIT", 40)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 50)
    rows = clustered(700, 6)
    rows += [(n, [1.0, 2.0, 0.5, 0.0, 0.0, 1.0], n % 3, None) for n in range(700, 1000)]  # copies of one vector: ties
    nan, inf = float("nan"), float("inf")
    rows += [(1000, None, 1, None), (1010, [1.0, None], 1, None), (1020, [nan] * 6, 1, None), (1030, [inf] * 6, 1, None), (1040, [1.0] * 6, None, None)]
    rows += [(None, [1.0] * 6, 1, None), (1050, [], 1, None), (1060, [0.0] * 6, 2, None), (1070, [-1.5, 2.0], 3, None), (0, [9.0] * 6, 3, None), (30, rows[30][1], rows[30][2], None)]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    found = mine_negatives(table, F.col("vec_id") % 10 == 0, F.col("label"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == by_all_pairs(rows, 10, 6)


def test_far_leaves_are_left_out_but_no_match_is_lost(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_SPLIT", 100)
    index = build_index(whole_vectors(spark.createDataFrame(clustered(3000, 8), VECTORS), F.col("label")))
    rows = index.rows.select("vector", "leaf").toPandas()
    vectors, leaf = np.stack(rows["vector"]), rows["leaf"].to_numpy()
    queries = vectors[::50]
    scores = queries @ vectors.T
    high = np.partition(scores, -5, axis=1)[:, [-5]]
    reach = leaves_in_reach(index.tree, queries, 0.9 * high, high)
    query, match = np.nonzero((scores >= 0.9 * high) & (scores <= high))
    assert reach[query, leaf[match]].all()
    assert reach.mean() < 0.3


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert mine_negatives(none, F.col("vec_id") % 100 == 0, F.col("label")).count() == 0
