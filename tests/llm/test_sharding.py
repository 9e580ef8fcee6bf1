import hashlib

from pyspark.sql import functions as F

from tablero.llm.jobs import document_shards
from tablero.llm.sharding import _leaves, assign_shards, shard_growth, write_shards


def sizes_by_shard(rows):
    sizes = {}
    for row in rows:
        sizes.setdefault(row.shard, []).append(row.n_bytes)
    return sizes


def test_only_oversized_buckets_are_split(spark):
    rows = [(i, "é" * (i % 50), 0, "x") for i in range(3000)] + [(5000, "y" * 9000, 0, "x"), (None, None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, depth int, shard string")
    found = assign_shards(docs, 4000).collect()
    assert len(found) == len(rows)
    sizes = sizes_by_shard(found)
    assert all(row.shard_bytes == sum(sizes[row.shard]) and row.depth == len(row.shard) for row in found)
    assert all(sum(own) <= 4000 or own == [9000] or 9000 in own and len(own) == 1 for own in sizes.values())
    for shard in sizes:
        parent = sum(sum(own) for other, own in sizes.items() if other.startswith(shard[:-1]))
        assert parent > 4000
        assert not any(other != shard and other.startswith(shard) for other in sizes)


def test_small_and_inseparable_tables(spark):
    schema = "doc_id long, text string"
    assert assign_shards(spark.createDataFrame([], schema)).count() == 0
    assert [row.shard for row in assign_shards(spark.createDataFrame([(1, "a"), (2, None)], schema)).collect()] == ["", ""]
    same = assign_shards(spark.createDataFrame([(7, "abc")] * 4 + [(8, "d")], schema), 5).collect()
    assert sorted(sizes_by_shard(same).values()) == [[1], [3, 3, 3, 3]]


def test_written_shards_hold_every_document(spark, scratch):
    docs = spark.createDataFrame([(i, "t" * 10, i) for i in range(200)], "doc_id long, text string, extra int")
    write_shards(docs, f"{scratch}/out", 300)
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted(tuple(row) for row in back.select("doc_id", "text", "extra").collect()) == sorted(tuple(row) for row in docs.collect())
    assert back.groupBy("shard").count().where("count > 30").count() == 0


def test_job_returns_what_the_shards_hold(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = document_shards(spark, f"{data_dir}/sf0.001", f"{scratch}/full")
    assert sorted(tuple(row) for row in found.collect()) == sorted(tuple(row) for row in assign_shards(docs).collect())
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert document_shards(spark, scratch, f"{scratch}/none").count() == 0


def split(shard, docs, most):
    """Split a shard until its parts fit: ``{prefix: docs}``, empty parts included."""
    if sum(size for _, size in docs) <= most or len(docs) < 2:
        return {shard: docs}
    parts = {}
    for bit in "01":
        parts |= split(shard + bit, [doc for doc in docs if doc[0][len(shard)] == bit], most)
    return parts


def test_growth_equals_splitting_shard_by_shard(spark):
    rows = [(i, "é" * (i * 7 % 90)) for i in range(900)] + [(900, None), (901, "x" * 5000), (902, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys = {i: hashlib.sha256(str(i).encode()).hexdigest() for i, _ in rows}
    all_docs = [(f"{int(keys[i], 16):0256b}", len((text or "").encode()), keys[i][-1] in "012345678") for i, text in rows]
    expected = []
    for shard, old in split("", [doc[:2] for doc in all_docs if not doc[2]], 400).items():
        new = [doc[:2] for doc in all_docs if doc[2] and doc[0].startswith(shard)]
        parts = split(shard, old + new, 400)
        if len(parts) > 1:
            leaving = [doc for part, own in parts.items() if part[len(shard):].strip("0") for doc in own]
            moved = sum(doc[1] for doc in leaving if doc in old)
            sizes = sum(size for _, size in old), sum(size for _, size in new)
            expected.append((shard, *sizes, sum(bool(own) for own in parts.values()), moved))
    is_new = F.right("key", F.lit(1)).isin(*"012345678")
    assert sorted(tuple(row) for row in shard_growth(docs, is_new, 400).collect()) == sorted(expected)
    assert any(row[1] == 0 for row in expected)
    assert shard_growth(docs.limit(0), is_new).count() == 0


def test_slots_leave_their_hashes_behind(spark):
    rows = spark.range(50).select(F.lpad(F.bin(F.xxhash64("id")), 64, "0").alias("bits"), F.lit(9).alias("n_bytes"), F.lit(True).alias("counts"))
    plan = _leaves(rows.withColumns({"slot": F.left("bits", F.lit(12)), "own": F.col("bits")}), 0, 100)._jdf.queryExecution().optimizedPlan()
    windows = [line for line in plan.toString().splitlines() if "Window [" in line]
    assert windows and not any("low#" in line or "high#" in line for line in windows)
