"""Token ids and token counts of whole texts, from a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablero.llm.words import slices

# The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 20

# A single space between two visible characters always starts a new token.
_SAFE = re.compile(r"(?<=\S) (?=\S)")

# tiktoken fails on white space of a million characters in one piece.
_LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer .json file that holds a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    # Each vocabulary character stands for one byte: printable ones for themselves, the rest from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in stated["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in stated["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _slow_encoding(path: str) -> Tokenizer:
    """An encoder with the same ids that takes white space of any length."""
    return Tokenizer.from_file(path)


def token_ids(text: str, encoder: tiktoken.Encoding) -> np.ndarray:
    """The ids of one text; a special token's string in it becomes that token."""
    parts = [_part_ids(part, encoder) for part in safe_parts(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _part_ids(part: str, encoder: tiktoken.Encoding) -> np.ndarray:
    if _LONG_SPACE.search(part):
        return np.array(_slow_encoding(encoder.name).encode(part, add_special_tokens=False).ids, dtype=np.uint32)
    return encoder.encode_to_numpy(part, allowed_special="all")


def safe_parts(text: str, most: int = LONG_TEXT) -> list[str]:
    """A text cut where its tokens stay the same, into parts of little more than ``most`` characters."""
    parts, at = [], 0
    while len(text) - at > most and (space := _SAFE.search(text, at + most)):
        parts.append(text[at : space.start()])
        at = space.start()
    return [*parts, text[at:]]


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row. NULL texts count as
    empty. No token is added at either end, nothing is cut. Only lengths leave
    the tasks. Other columns are not read.
    """
    path = path or vocabulary_path()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(path)
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                counts = [len(token_ids(text, encoder)) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    found = texts.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
