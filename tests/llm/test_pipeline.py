import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_pack_what_is_left(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.run(spark, tables)
    assert packed.select("doc_id").distinct().count() == count
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_one_row_of_each_document_stays(spark, scratch):
    # Made-up documents: exact copies of a row, and rows with one doc_id and different texts.
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one)] * 3 + [(2, two), (2, f"{two} more"), (2, None), (3, three), (4, one)]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], COLUMNS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    expected = [(1, one), (2, f"{two} more"), (3, three)]
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == expected
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, scratch)
    assert sorted((row.doc_id, row.text) for row in cut.collect()) == expected


def test_text_in_no_language_goes(spark, scratch):
    rng = random.Random(4)
    words = {"en": "the thing with ough and of ing which tion why".split(), "fr": "été que eaux le où ment ai çon les tre".split()}
    # Made-up documents: 300 in two languages, one of both, and 20 of random letters.
    texts = [(" ".join(rng.choices(words[lang], k=60)), lang) for lang in ("en", "fr") for _ in range(150)]
    texts += [(" ".join(rng.choices(words["en"] + words["fr"], k=80)), None)]
    texts += [("".join(rng.choices("qxzjkvwpbgfy0123456789 eai", k=300)), None) for _ in range(20)] + [(None, "en"), ("", None), ("12 !?", "fr")]
    docs = spark.createDataFrame([(n, text, lang, "web", len(text or "")) for n, (text, lang) in enumerate(texts)], COLUMNS)
    kept = {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()}
    assert set(range(301)) <= kept and len(kept) < 304
    unlabelled = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), scratch)
    assert unlabelled.count() == 321


def test_no_documents(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "an item of the benchmark")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
