import random

import numpy as np
import pyarrow as pa
import pytest

from tablero.llm import near_duplicates as steps
from tablero.llm.components import connected_components
from tablero.llm.groups import connecting_links
from tablero.llm.near_duplicates import links_of_sets, near_duplicates
from tablero.llm.words import shingles, words


def plain_sets(texts, n=5):
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        runs = [tuple(found[i : i + n]) for i in range(len(found) - n + 1)]
        sets.append(set(runs or ([tuple(found)] if found else [])))
    return sets


def plain_components(ids, sets, percent=75):
    root = {one: one for one in ids}

    def find(one):
        while root[one] != one:
            one = root[one]
        return one

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                low, high = sorted((find(ids[i]), find(ids[j])))
                root[high] = low
    return {one: find(one) for one in ids}


def invented_texts(seed=7):
    """Made-up texts: edited copies at every distance, short and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One\tTWO", "é É", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 40, 120]))
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 13):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def test_components_match_all_pairs(spark):
    texts = invented_texts()
    ids = [3 * i + 1 for i in range(len(texts))]
    docs = spark.createDataFrame(
        [(i, text, None, 1) for i, text in zip(ids, texts, strict=True)],
        "doc_id long, text string, component_id string, family int",
    )
    rows = {row.doc_id: row for row in near_duplicates(docs).collect()}
    sets = plain_sets(texts)
    expected = plain_components(ids, sets)
    assert len(rows) == len(texts)
    assert {one: row.component_id for one, row in rows.items()} == expected
    assert [rows[one].n_shingles for one in ids] == [len(one) for one in sets]
    assert all(row.kept == (one == expected[one]) for one, row in rows.items())


def test_families_in_many_blocks_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(steps, "BLOCK_SHINGLES", 150)
    monkeypatch.setattr(steps, "PIVOTS", 1)
    rng = random.Random(5)
    text = [f"w{i}" for i in range(60)]
    texts = []
    for number in range(90):  # made-up texts: each drifts from the one before, so that only chains join them
        text[rng.randrange(60)] = f"n{number}"
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_duplicates(docs).collect()}
    assert found == plain_components(range(90), plain_sets(texts))


def test_copies_of_one_text_are_sent_once(spark):
    for count in (4_000, 16_000):
        members = steps.in_blocks(spark.range(count).selectExpr("id as doc_id", "0L as family", "1000L as n_shingles"))
        assert steps.with_pivots(members).count() == count + steps.PIVOTS * (count // 1000 - 1)
        star = spark.range(1, count).selectExpr("0L as a", "id as b")
        assert steps.left_apart(members, star).count() == 0
        blocks = count // 1000
        assert steps.left_apart(members, star.where("b > 5")).count() == 5 * blocks + count - 5


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (9, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((row.doc_id, row.component_id, row.kept) for row in found) == [(5, 5, True), (5, 5, True), (9, 5, False)]


def test_words_match_byte_split():
    texts = invented_texts() + ["x" * 500 + " y", "a\x0bb\x0cc d e", "tail "]
    found = words(pa.array(texts), lower=True)
    for number, text in enumerate(texts):
        low, high = found.offsets[number : number + 2]
        spans = zip(found.starts[low:high], found.ends[low:high], strict=True)
        assert [found.data[a:b].tobytes() for a, b in spans] == (text or "").encode().lower().split()
    distinct = {found.data[a:b].tobytes() for a, b in zip(found.starts, found.ends, strict=True)}
    assert len(np.unique(found.hashes)) == len(distinct)
    assert [len(one) for one in shingles(found, 5)] == [len(one) for one in plain_sets(texts)]


@pytest.mark.parametrize("seed", range(4))
def test_links_of_sets_connect_the_same_groups(seed):
    texts = [text for text in invented_texts(seed) if text and text.strip()]
    sets = shingles(words(pa.array(texts), lower=True), 5)
    expected = plain_components(range(len(texts)), plain_sets(texts))
    found = {one: one for one in range(len(texts))}
    for a, b in links_of_sets(sets, 75):
        low, high = sorted((found[a], found[b]))
        found = {one: low if root == high else root for one, root in found.items()}
    assert found == expected


def test_connecting_links_are_few():
    links = connecting_links(500, lambda member, others: np.ones(len(others), bool))
    assert len(links) == 499


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame(chain + star + [(7, 7), (200, 200), (None, 3), (149, 100)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
