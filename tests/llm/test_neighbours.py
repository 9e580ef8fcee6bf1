import numpy as np
from pyspark.sql import functions as F

from tablero.llm.neighbours import encode, find_candidates, nearest


def test_neighbours_match_all_inner_products(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 24)).astype(np.float32)
    vectors[700] = vectors[3]
    vectors[900:905] = vectors[20] * 3
    rows = [(i, vector.tolist(), 1.0, "x") for i, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(2000 + 20 * i, vector, 1.0, "x") for i, vector in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double, part string")
    found = {}
    for row in nearest(table, F.col("vec_id") % 20 == 0, 20).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    scores = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    assert set(found) == set(range(0, 1500, 20))
    same = 0
    for query, ranks in found.items():
        assert sorted(ranks) == list(range(1, 21))
        order = [i for i in sorted(range(1500), key=lambda i: (-round(scores[query, i], 9), i)) if i != query][:20]
        same += len({vec for vec, _ in ranks.values()} & set(order))
        assert all(abs(scores[query, vec] - score) < 1e-9 for vec, score in ranks.values())
    assert same >= 0.99 * 20 * len(found)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])], schema)
    found = nearest(table, F.col("vec_id") == 0).sort("rank").collect()
    assert [(row.rank, row.vec_id, row.score) for row in found] == [(1, 1, 2.0), (2, 2, 2.0)]
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_only_few_vectors_are_compared_in_full(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    index = encode(vectors).checkpoint()
    candidates, _ = find_candidates(index, F.col("vec_id") % 20 == 0, 20)
    pairs = candidates.agg(F.sum(F.size("askers"))).first()[0]
    assert pairs < 0.2 * index.count() * index.where("vec_id % 20 = 0").count()


def test_repeated_rows_count_apart(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, F.col("vec_id") == 0, 3).sort("rank").collect()
    assert [(row.query_id, row.rank, row.vec_id) for row in found] == [
        (0, rank, vector) for rank, vector in ((1, 1), (2, 1), (3, 2)) for _ in range(2)]
