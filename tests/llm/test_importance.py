"""Importance resampling: against a plain version, with odd texts and empty tables."""

import hashlib
import math
import re
import zlib
from collections import Counter

from tablero.llm.importance import draw_like_target

DOCS = "doc_id long, text string, source string"


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target):
    """Every rule worked out row by row."""
    have, want = (Counter(b for text in texts for b in grams(text)[1]) for texts in ([d[1] for d in docs], target))
    s, t = sum(have.values()), sum(want.values())
    rows = []
    for doc_id, text, *_ in docs:
        n_words, found = grams(text)
        gain = [math.floor(1000 * math.log((want[b] + 1) * (s + 10_000) / ((have[b] + 1) * (t + 10_000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, n_words >= 20 and score is not None])
    ranked = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): place for place, r in enumerate(ranked[: 25 * len(ranked) // 100], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=str)


def test_equals_a_plain_version(spark):
    odd = [None, "", " \t\n", "!?.", "Ünïcode ÀB 12ab", "one", "A a A a", "x" * 70_000, "tail words " * 20_000, "\x00nul\x7fdel nbsp"]
    docs = [(n, text, "s") for n, text in enumerate(odd)]
    docs += [(100 + n, " ".join(f"w{(n * k) % 37}" for k in range(n % 60)), "s") for n in range(200)]
    docs += [(None, "a row without an id " * 9, None)]
    target = ["w1 w2 w3 W4", "w7, w14; w21", None, ""]
    table = spark.createDataFrame(docs, DOCS).repartition(5).withColumnsRenamed({"source": "score"})
    drawn = draw_like_target(table, spark.createDataFrame([(x,) for x in target], "text string"))
    assert sorted(map(tuple, drawn.collect()), key=str) == plain(docs, target)


def test_tables_of_many_megabytes(spark):
    docs = [(n, " ".join(f"Word{(n * k) % 997}" for k in range(400)), "s") for n in range(1, 900)]
    target = ["word1 word2 word3"]
    table = spark.createDataFrame(docs, DOCS).coalesce(1)
    drawn = draw_like_target(table, spark.createDataFrame([(x,) for x in target], "text string"))
    assert sorted(map(tuple, drawn.collect()), key=str) == plain(docs, target)


def test_repeated_rows_count_apart(spark):
    docs = [(1, "same words again " * 10, None)] * 8
    drawn = draw_like_target(spark.createDataFrame(docs, DOCS), spark.createDataFrame([("other",)], "text string"))
    assert sorted((r["rank"] for r in drawn.collect()), key=str) == [1, 2, *[None] * 6]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert draw_like_target(none, none).columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert draw_like_target(none, none).count() == 0
    docs = [(n, "some words of a document " * 5, None) for n in range(8)]
    assert sum(r["rank"] is not None for r in draw_like_target(spark.createDataFrame(docs, DOCS), none).collect()) == 2
