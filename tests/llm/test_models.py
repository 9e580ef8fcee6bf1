import itertools
import random
import time

from pyspark.sql import functions as F

from tablero.llm import jobs, language, quality
from tablero.llm.labelled_pages import labelled_pages
from tablero.llm.main_text import extract_main_text, train
from tablero.llm.page_blocks import page_blocks

# Made-up words in the spelling of each language.
WORDS = {
    "de": "schung keit und der pfer über nicht straße ein zwischen ge".split(),
    "en": "the thing with ough and of ing which tion why".split(),
    "fr": "été que eaux le où ment ai çon les tre".split(),
}


def invented_texts(seed, count=360):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(sorted(WORDS))
        words = ["".join(rng.choices(WORDS[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(8, 200))]
        good = i % 4 > 0
        rows.append((i, " ".join(words if good else [word.upper() + "!!" for word in words]), lang, int(good)))
    return rows


def test_language_of_held_out_texts(spark):
    schema = "doc_id long, text string, lang string, score int"
    network = language.train(language.sample_windows(spark.createDataFrame(invented_texts(1), schema)), steps=200)
    odd = [(1000, None, None, 0), (1001, "", None, 0), (1002, "123 !?", None, 0), (1003, "the thing " * 40_000, "en", 0)]
    rows = invented_texts(2) + odd
    found = {row.doc_id: row for row in language.identify_language(spark.createDataFrame(rows, schema), network).collect()}
    assert len(found) == len(rows)
    assert [(found[i].lang_pred, found[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    known = [row for row in rows if row[2]]
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in known) >= 0.95 * len(known)
    assert all(0 <= row.score <= 1 for row in found.values())
    assert language.identify_language(spark.createDataFrame([], schema), network).count() == 0


def test_quality_of_held_out_texts(spark):
    schema = "doc_id long, text string, lang string, quality int"
    docs = spark.createDataFrame(invented_texts(1), schema)
    sample = quality.labelled_sample(docs.drop("quality"), docs.select("doc_id", "quality"), 300)
    assert sample.count() == 300
    machine = quality.train(sample, steps=120)
    rows = invented_texts(2) + [(1000, None, None, None), (1001, " \n", None, None)]
    found = {row.doc_id: row.score for row in quality.score_quality(spark.createDataFrame(rows, schema), machine).collect()}
    assert len(found) == len(rows)
    assert all(0 <= score <= 1 for score in found.values())
    assert sum((found[i] >= 0.3) == good for i, _, _, good in rows if good is not None) >= 0.95 * 360


def test_pairs_by_the_sum_of_squares_identity():
    texts = quality.pa.array(["a b a", "", "c\nd e f"])
    hashed, offsets, statistics = quality.features(texts)
    edges = quality.np.tile(quality.np.arange(1.0, quality.RANGES), (quality.STATISTICS, 1))
    machine = quality.FactorisationMachine(edges)
    machine.weights["factors"] *= 20
    ranges = machine.ranges(statistics)
    found, _ = machine.forward(hashed, offsets, ranges)
    for row in range(3):
        own = hashed[offsets[row] : offsets[row + 1]].tolist()
        parts = [(place, 1.0) for place in ranges[row]] + [(place, 1 / len(own)) for place in own]
        vectors = [machine.weights["factors"][place] * value for place, value in parts]
        total = sum(float(a @ b) for i, a in enumerate(vectors) for b in vectors[:i])
        assert abs(found[row] - 1 / (1 + quality.np.exp(-total))) < 1e-5


def test_main_text_of_held_out_pages():
    labeller = train(labelled_pages(200))
    right = total = 0
    for html, labels in labelled_pages(100, seed=5):
        found = labeller.decode(page_blocks(html))
        right, total = right + sum(a == b for a, b in zip(found, labels, strict=True)), total + len(labels)
    assert right >= 0.97 * total


def test_page_text_is_whole_and_decoded(spark):
    # An invented page with open tags, a script that holds markup, and character references.
    page = (
        '<!DOCTYPE html><html><head><title>No</title><script>var a = "</p><p>no";</script></head><body><nav><ul><li><a href="/">Home</a>'
        "<li><a href='/b'>News</a></ul></nav><article><h1>Fish &amp;\n chips</h1><p>One <b>bold</b> &lt;word&gt;,<br>then a second line of text."
        "<p>Another&#33; paragraph of the <i>same</i> article with enough words.</article><div class='comments'><p>I liked it.</p></div>"
        "<footer>&copy; somebody</footer>"
    )
    rows = [(1, "u", page, 3), (2, None, None, 3), (3, "u", "", 3), (4, "u", "<p", 3)]
    found = {row.page_id: row for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()}
    text = "Fish & chips\n\nOne bold <word>, then a second line of text.\n\nAnother! paragraph of the same article with enough words."
    assert (found[1].text, found[1].n_chars, found[1].url) == (text, len(text), "u")
    assert [(found[i].text, found[i].n_chars) for i in (2, 3)] == [("", 0)] * 2
    assert found[4].n_chars == len(found[4].text)


def test_sample_is_bounded_per_language(spark):
    docs = spark.createDataFrame(invented_texts(1), "doc_id long, text string, lang string, quality int")
    sample = language.sample_windows(docs.withColumn("text", F.repeat("text", 5)), 20)
    assert len(sample) == 60
    assert all(len(part.decode()) <= language.WINDOW for part, _ in sample)


def test_language_sample_ignores_other_columns_and_is_bounded(spark):
    rows = [(n, "palabra", "es", 0.5) for n in range(300)] + [(300, "word", "en", 0.5), (301, "word", None, 0.5)]
    sample = language.sample_windows(spark.createDataFrame(rows, "doc_id long, text string, lang string, share double"), 20)
    assert sorted(sample) == [(b"palabra", "es")] * 20 + [(b"word", "en")]


def test_labels_are_the_best_of_all_sequences():
    labeller = train(labelled_pages(60))
    for html, _ in labelled_pages(60, seed=9):
        blocks = page_blocks(html)[:9]
        own = [labeller.score(block) for block in blocks]

        def total(labels):
            moves = sum(labeller.moves[int(a), int(b)] for a, b in zip(labels, labels[1:]))
            return labels[0] * labeller.start + sum(s for s, main in zip(own, labels, strict=True) if main) + moves

        best = max(itertools.product((0, 1), repeat=len(blocks)), key=total)
        assert abs(total(labeller.decode(blocks)) - total(best)) < 1e-9


def test_a_head_without_an_end_tag_ends_where_the_page_begins():
    article = "<article><p>The text of the page.</p></article>"
    for head in ("<head><title>No</title><meta charset=utf-8>", "<head><title>No</title><noscript><img src=a></noscript>", "<html><head>"):
        assert [block.text for block in page_blocks(head + article)] == ["The text of the page."]
    assert [block.text for block in page_blocks("<head><title>No</title> \n words at once <p>and more")] == ["words at once", "and more"]


def test_deep_pages_take_time_in_proportion():
    # Made-up pages of 100,000 open tags, with names of their own, and end tags that close nothing.
    started = time.monotonic()
    for tag in ("div", "center", "span", "b"):
        page = "".join(f"<{tag} class=n{chr(97 + n % 26)}{chr(97 + n // 26 % 26)}>" for n in range(100_000))
        assert [block.text for block in page_blocks(f"<p><div>{page}deep{'</i>' * 100_000}", {"<div>"})] == ["deep"]
    assert time.monotonic() - started < 60


def test_whole_jobs_on_empty_and_unlabelled_tables(spark, scratch):
    docs, labels = "doc_id long, text string, lang string, source string, n_chars long", "doc_id long, quality int, toxic int"
    spark.createDataFrame([], docs).write.parquet(f"{scratch}/none/documents.parquet")
    rows = [(n, text, None, None, None) for n, text in enumerate(["some words", "", None])]
    spark.createDataFrame(rows * 2, docs).write.parquet(f"{scratch}/few/documents.parquet")
    for folder in ("none", "few"):
        spark.createDataFrame([], labels).write.parquet(f"{scratch}/{folder}/labels.parquet")
    assert jobs.document_languages(spark, f"{scratch}/none").collect() == jobs.document_quality(spark, f"{scratch}/none").collect() == []
    found = jobs.document_languages(spark, f"{scratch}/few").collect()
    assert len(found) == 6 and {row.lang_pred for row in found} == {"und"}
    assert sorted((row.doc_id, row.score, row.predicted) for row in jobs.document_quality(spark, f"{scratch}/few").collect()) == [
        (n, 0.5, 1) for n in range(3) for _ in range(2)]
