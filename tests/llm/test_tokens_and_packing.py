import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablero.llm.packing import pack, plan
from tablero.llm.tokens import count_tokens, encoding, safe_parts, token_ids, vocabulary_path

TEXTS = [None, "", " ", "a", "It's  two\n\n spaces\t", "x<|endoftext|>y", "ñandú 你好 🙂 é́", "12345 ... !!", "\0\x1c\x85", "w " * 3000]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(vocabulary_path())


def ids_of(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer_library(spark, reference):
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    found = {row.doc_id: row for row in count_tokens(docs).collect()}
    for i, text in enumerate(TEXTS):
        count = len(ids_of(reference, text))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), count, count > 1024)
    assert count_tokens(docs.limit(0)).count() == 0


def test_white_space_of_any_length_is_encoded(spark, reference):
    texts = [" " * 1_100_000, "a b" + "\n" * 1_100_000 + "c<|endoftext|> d", "e" + " " * 100_000 + "f"]
    for text in texts:
        assert token_ids(text, encoding(vocabulary_path())).tolist() == ids_of(reference, text)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {i: len(ids_of(reference, text)) for i, text in enumerate(texts)}
    assert {row.doc_id: row.n_tokens for row in count_tokens(docs).collect()} == counts
    packed = pack(docs).groupBy("doc_id").sum("length").collect()
    assert dict(map(tuple, packed)) == {i: count + 1 for i, count in counts.items()}


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t.,'sdreABcé1٣你🙂 　<|>"), max_size=60))
def test_parts_do_not_change_tokens(text):
    encoder = encoding(vocabulary_path())
    parts = safe_parts(text, 7)
    assert "".join(parts) == text
    assert np.concatenate([token_ids(part, encoder) for part in parts]).tolist() == token_ids(text, encoder).tolist()


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40), min_size=1))
def test_plan_fills_sequences_without_gaps(counts):
    taken = defaultdict(list)
    for slot in plan(counts, 32):
        for nth in range(slot.high - slot.low + 1):
            sequence = slot.sequence + nth // slot.each
            taken[sequence].append((slot.offset + nth % slot.each * slot.length, slot.length))
    placed = defaultdict(int)
    for pieces in taken.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
            placed[length] += 1
        assert at <= 32
    assert placed == counts
    items = [length for length in sorted(counts, reverse=True) for _ in range(counts[length])]
    assert len(taken) == plain_best_fit(items, 32)


def plain_best_fit(items, size):
    free = []
    for item in items:
        fitting = [space for space in free if space >= item]
        space = min(fitting, default=size)
        if fitting:
            free.remove(space)
        free.append(space - item)
    return len(free)


def test_packing_returns_every_token_once(spark, reference):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 4000))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in pack(docs).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append(row)
    assert len(documents) == len(texts)
    for i, text in enumerate(texts):
        ids, at = [*ids_of(reference, text), 2], 0
        for number, row in enumerate(sorted(documents[i], key=lambda row: row.piece)):
            assert (row.piece, row.start) == (number, at)
            assert row.length == 1024 or number == 0
            assert row.ids_crc32 == zlib.crc32(np.array(ids[at : at + row.length], "<u4").tobytes())
            at += row.length
        assert at == len(ids)
        assert len(documents[i]) == -(-len(ids) // 1024)
    for pieces in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert ends[:-1] == sorted(offset for offset, _ in pieces)
        assert ends[-1] <= 1024
    assert pack(docs.limit(0)).count() == 0
