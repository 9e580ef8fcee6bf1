"""Shards of bounded size by extendible hashing.

A shard is named by the leading bits that the hashes of its documents share.
All documents start in one bucket; only a bucket that exceeds the limit is
split on the next bit. New documents find their shard by the same bits, and
growth splits single shards instead of moving everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.llm.storage import settled

STEP_BITS = 12
BROADCAST_SLOTS = 100_000


def assign_shards(docs: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """Give every document a shard whose texts hold ``most_bytes`` of UTF-8 or less.

    Returns ``doc_id``, ``n_bytes``, ``shard`` (leading hash bits as text, empty
    if all fits in one), ``depth`` (their number) and ``shard_bytes``, one row
    per input row. NULL texts have no bytes. Rows with equal doc_id, NULL
    included, have one hash and cannot be parted; such a group, or one single
    longer text, is a larger shard of its own. Only the text's length is used.
    """
    rows = _sizes(docs, _short_key())
    return _placed(rows, _directory(rows, most_bytes)).select("doc_id", "n_bytes", "shard", "depth", "shard_bytes")


def write_shards(docs: DataFrame, path: str, most_bytes: int = 64 << 20) -> None:
    """Write whole documents as one folder per shard under a new ``path``.

    Shards are those of ``assign_shards``. A column ``shard`` of the input is
    replaced, all others are kept.
    """
    directory = _directory(_sizes(docs, _short_key()), most_bytes)
    whole = docs.drop("shard").select(F.struct("*").alias("doc"), _short_key().alias("bits"))
    placed = _placed(whole, directory).select("doc.*", F.concat(F.lit("s"), "shard").alias("shard"))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def written_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents that the shards under ``path`` hold, with the columns of ``assign_shards``."""
    stored = spark.read.schema("doc_id long, text string, shard string").parquet(path)
    shard = F.substring("shard", 2, 1_000)
    docs = settled(stored.select("doc_id", _text_bytes().alias("n_bytes"), shard.alias("shard"), F.length(shard).alias("depth")))
    return docs.join(docs.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select(
        "doc_id", "n_bytes", "shard", "depth", "shard_bytes")


def shard_growth(docs: DataFrame, is_new: Column, most_bytes: int = 64 << 10) -> DataFrame:
    """The shards of stored documents that new documents split, and the stored bytes that move.

    ``is_new`` tells by ``key``, the hexadecimal SHA-256 of doc_id, which
    documents arrive now. The bits of that key name the shards. Returns
    ``fragmento`` (the shard that splits), ``bytes_antes`` and ``bytes_nuevos``
    (its stored and new bytes), ``fragmentos`` (how many shards with documents
    it becomes) and ``bytes_movidos`` (stored bytes that leave its first part,
    which keeps the place). NULL texts have no bytes; rows with equal doc_id
    stay together.
    """
    key = F.sha2(F.col("doc_id").cast("string"), 256)
    quarters = [F.lpad(F.conv(F.substring(key, start, 16), 16, 2), 64, "0") for start in (1, 17, 33, 49)]
    named = docs.where("doc_id is not null").select("doc_id", "text", key.alias("key")).withColumn("new", is_new)
    rows = _sizes(named, F.concat(*quarters), "new")
    stored = rows.withColumns({"n_bytes": F.when(F.col("new"), 0).otherwise(F.col("n_bytes")), "counts": ~F.col("new")})
    before = _placed(rows, _directory(stored, most_bytes)).withColumnsRenamed({"shard": "fragmento", "depth": "old_depth"})
    both = _placed(before.drop("shard_bytes"), _directory(rows, most_bytes)).where("depth > old_depth")
    old, stays = F.when(~F.col("new"), F.col("n_bytes")), F.col("shard") == F.rpad("fragmento", F.col("depth"), F.lit("0"))
    sums = {
        "bytes_antes": F.sum(old), "bytes_nuevos": F.sum(F.when(F.col("new"), F.col("n_bytes"))),
        "fragmentos": F.count_distinct("shard"), "bytes_movidos": F.sum(F.when(~stays, old)),
    }
    return both.groupBy("fragmento").agg(*(F.coalesce(value, F.lit(0)).alias(name) for name, value in sums.items()))


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _short_key() -> Column:
    return F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")


def _sizes(docs: DataFrame, bits: Column, *more: str) -> DataFrame:
    """Per document: its bytes, the bits of its hash, and that it ``counts`` when a shard is split."""
    rows = docs.select("doc_id", *more, _text_bytes().alias("n_bytes"), bits.alias("bits"))
    return settled(rows.withColumn("counts", F.lit(True)))


def _directory(rows: DataFrame, most_bytes: int) -> list[tuple[int, DataFrame]]:
    """Which shard each run of leading bits (``slot``) belongs to.

    One table per step of bits, with the bits' number; a slot whose shard needs
    more bits has no depth and goes on in the next table.
    """
    levels, depth = [], 0
    while True:
        width = depth + STEP_BITS
        leaves = settled(_leaves(rows.withColumn("slot", F.left("bits", F.lit(width))), depth, most_bytes))
        levels.append((width, leaves))
        parted = leaves.where("depth is null").select("slot")
        if parted.isEmpty():
            return levels
        rows = settled(rows.join(_small(parted), F.left("bits", F.lit(width)) == F.col("slot"), "left_semi"))
        depth = width


def _placed(rows: DataFrame, directory: list[tuple[int, DataFrame]]) -> DataFrame:
    """Add ``shard``, ``depth`` and ``shard_bytes`` to rows by their ``bits``."""
    for step, (width, leaves) in enumerate(directory):
        names = {name: f"{name}_{step}" for name in leaves.columns}
        slots = _small(leaves.where("depth is not null")).withColumnsRenamed(names)
        rows = rows.join(slots, F.left("bits", F.lit(width)) == F.col(f"slot_{step}"), "left")
    steps = range(len(directory))
    depth, size = (F.coalesce(*(F.col(f"{name}_{step}") for step in steps)) for name in ("depth", "shard_bytes"))
    known = rows.withColumns({"depth": depth, "shard_bytes": size}).withColumn("shard", F.left("bits", F.col("depth")))
    return known.drop(*(f"{name}_{step}" for name in ("slot", "depth", "shard_bytes") for step in steps))


def _small(slots: DataFrame) -> DataFrame:
    """Broadcast slots that are few enough, so that documents need not move to meet them."""
    return F.broadcast(slots) if slots.count() <= BROADCAST_SLOTS else slots


def _leaves(rows: DataFrame, depth: int, most_bytes: int) -> DataFrame:
    """For every slot, the fewest bits from ``depth`` on at which its bucket fits, or NULL if more are needed.

    A bucket above has at most two to the power of STEP_BITS slots below it.
    Hashes in different slots differ, so each slot only tells whether it has
    none, one or several of them; the hashes themselves stay behind.
    """
    own = F.when(F.col("counts"), F.col("bits"))
    slots = rows.groupBy("slot").agg(F.sum("n_bytes").alias("bytes"), F.min(own).alias("low"), F.max(own).alias("high"))
    hashes = F.when(F.col("low").isNull(), 0).when(F.col("low") == F.col("high"), 1).otherwise(2)
    slots = slots.select("slot", "bytes", hashes.alias("hashes"))
    depths = F.sequence(F.lit(depth), F.lit(depth + STEP_BITS))
    levels = slots.withColumn("depth", F.explode(depths)).withColumn("bucket", F.left("slot", F.col("depth")))
    bucket = Window.partitionBy("depth", "bucket")
    sized = levels.select(
        "slot", "depth", F.sum("bytes").over(bucket).alias("bytes"),
        (F.sum("hashes").over(bucket) <= 1).alias("single"),
    )
    fits = (F.col("bytes") <= most_bytes) | F.col("single")
    first = F.min(F.when(fits, F.struct("depth", "bytes")))
    return sized.groupBy("slot").agg(first.alias("leaf")).select("slot", "leaf.depth", F.col("leaf.bytes").alias("shard_bytes"))
