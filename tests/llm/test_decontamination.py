import random

import numpy as np

from tablero.llm import decontamination
from tablero.llm.decontamination import RADIUS, FingerprintIndex, find_benchmark_items


def test_planted_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(4)
    vocabulary = [f"wü{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(15, 60)))) for i in range(30)]
    odd = [(90, None), (91, " "), (92, "short one"), (None, "x y z"), (3, items[3][1])]
    benchmark = spark.createDataFrame(items + odd, "item_id long, text string")
    docs, planted = [(0, None), (1, ""), (2, "Short\nONE"), (3, "a short one more"), (None, items[0][1])], {(2, 92), (3, 92)}
    for doc_id in range(10, 130):
        before, after = (" ".join(rng.choices(vocabulary, k=rng.randint(0, 80))) for _ in range(2))
        if doc_id % 3:
            docs.append((doc_id, f"{before} {after}"))
            continue
        item, text = rng.choice(items)
        split = text.replace("w", "W").split()
        if doc_id % 2 and len(split) > 45:
            split[len(split) // 2] = "changed"
        docs.append((doc_id, f"{before}\n{'  '.join(split)}\t{after}"))
        planted.add((doc_id, item))
    table = spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, item_id int")
    found = find_benchmark_items(table, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == planted
    assert len(found) == len(planted)
    texts = dict(docs)
    for row in found:
        passage = texts[row.doc_id].lower().split()[row.first_word : row.first_word + row.n_words]
        assert len(set(passage) - set(dict(items + odd)[row.item_id].split())) <= 1
    assert find_benchmark_items(table.limit(0), benchmark).count() == 0
    assert find_benchmark_items(table, benchmark.limit(0)).count() == 0


def test_index_finds_all_within_the_radius():
    prints = np.random.default_rng(1).integers(0, 256, (400, 8), dtype=np.uint8)
    prints[200:] = prints[:200] ^ np.random.default_rng(2).choice([0, 1, 4, 16, 130], (200, 8)).astype(np.uint8)
    index = FingerprintIndex(prints)
    for own in prints[:100]:
        distance = np.bitwise_count(prints ^ own).sum(1)
        assert index.within_radius(own).tolist() == np.flatnonzero(distance <= RADIUS).tolist()


def test_long_items_are_sent_in_several_blocks(spark, monkeypatch):
    sent = []

    class Noted(decontamination.Benchmark):
        def __init__(self, items):
            sent.append(sum(len(text) for _, text in items))
            super().__init__(items)

    monkeypatch.setattr(decontamination, "Benchmark", Noted)
    monkeypatch.setattr(decontamination, "BYTES_AT_ONCE", 20_000)
    items = [(i, " ".join(f"t{i}x{place}" for place in range(300))) for i in range(60)]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in items], "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(i, i) for i in range(60)]
    assert len(sent) > 5 and max(sent) < 60_000
