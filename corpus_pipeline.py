"""From landed documents to packed training sequences.

STAGES are run in order. Each takes ``(spark, docs, sf_dir)``, with the documents
that the stage before kept, and returns documents with the same columns; the
last returns the place of every piece in its training sequence.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.llm import language
from tablero.llm.decontamination import find_benchmark_items
from tablero.llm.near_duplicates import near_duplicates
from tablero.llm.packing import pack
from tablero.llm.repeated_passages import remove_repeated_passages
from tablero.llm.storage import settled, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language, such as keys and random letters; mixed ones stay.

    The network learns the languages that ``lang`` names, and what scrambled text
    looks like. Without a labelled text, every document with a letter stays.
    """
    samples = language.sample_windows(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    network = language.train(samples + language.scrambled(samples))
    return docs.where(language.language_of(F.col("text"), network)["lang_pred"] != language.UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates, in one row.

    Of several rows with that doc_id, the one with the longest text stays.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id")
    others = [F.col(name) for name in docs.columns if name not in ("doc_id", "text")]
    longest = Window.partitionBy("doc_id").orderBy(F.length("text").desc_nulls_last(), "text", *others)
    rows = docs.join(kept, "doc_id", "left_semi").withColumn("nth", F.row_number().over(longest))
    return rows.where("nth = 1").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words").select("doc_id", "text")
    whole = docs.drop("text").join(cut, "doc_id")
    return whole.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``; every stage's documents are written before the next reads them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with ExitStack() as tables:
        for _, stage in STAGES[:-1]:
            docs = tables.enter_context(stored(stage(spark, docs, sf_dir)))
        return settled(STAGES[-1][1](spark, docs, sf_dir))
