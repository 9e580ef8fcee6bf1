"""Jobs over the landed text, page and vector tables, one per operator.

Each takes ``(spark, tables_dir)`` and runs its operator over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm import language, quality
from tablero.llm.decontamination import find_benchmark_items
from tablero.llm.hard_negatives import mine_negatives
from tablero.llm.importance import draw_like_target
from tablero.llm.main_text import extract_main_text
from tablero.llm.near_duplicates import near_duplicates
from tablero.llm.neighbours import nearest
from tablero.llm.packing import pack
from tablero.llm.repeated_passages import remove_repeated_passages
from tablero.llm.sharding import shard_growth, write_shards, written_shards
from tablero.llm.tokens import count_tokens
from tablero.llm.web_archive import find_captures, read_records, write_archives
from tablero.session import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it stands for the group."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and the SHA-256 of its words after repeated passages are cut."""
    cut = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return count_tokens(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return pack(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is never learned from."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = language.train(language.sample_windows(docs.where(~held_out)))
    found = language.identify_language(docs, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is never learned from."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = quality.train(quality.labelled_sample(docs, labels.where(~held_out)))
    found = quality.score_quality(docs, machine)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return found.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document to shards of up to 64 MiB of text under ``out_dir``, and return what the shards then hold."""
    out_dir = out_dir or run_dir(spark, "document_shards")
    write_shards(_table(spark, tables_dir, "documents"), out_dir)
    return written_shards(spark, out_dir)


def growth_of_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64 KiB shards that split when three sixteenths of the documents arrive after the others."""
    return shard_growth(_table(spark, tables_dir, "documents"), F.right("key", F.lit(1)).isin("0", "1", "2"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark item."""
    return find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every landed web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is in the quarter drawn by it."""
    return draw_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every landed page to WARC archives under ``out_dir``, and return what the archives then hold."""
    out_dir = out_dir or run_dir(spark, "archived_pages")
    pages = _table(spark, tables_dir, "pages")
    write_archives(pages, out_dir)
    records = read_records(find_captures(pages, out_dir), out_dir)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the hardest vectors of other labels near each of its five positives.

    The label of every seventh vector moves on by one first, so that some neighbours disagree.
    """
    vectors = _table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(vectors, F.col("vec_id") % 100 == 0, label)
