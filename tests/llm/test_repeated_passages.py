import random
import uuid
from pathlib import Path

from tablero.llm import repeated_passages
from tablero.llm.repeated_passages import remove_repeated_passages
from tablero.llm.suffix_automaton import SuffixAutomaton


def plain_removal(rows, window):
    """The kept words of each text, by looking every window up in all earlier documents."""
    first = {}
    for doc_id, text in rows:
        split = (text or "").encode().split()
        for i in range(len(split) - window + 1):
            run = tuple(split[i : i + window])
            first[run] = min(first.get(run, doc_id), doc_id)
    kept = []
    for doc_id, text in rows:
        split = (text or "").encode().split()
        gone = set()
        for i in range(len(split) - window + 1):
            if first[tuple(split[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept.append([word for i, word in enumerate(split) if i not in gone])
    return kept


def invented_documents(seed=3):
    """Made-up documents that share passages of every length, in any order of ids."""
    rng = random.Random(seed)
    vocabulary = [f"é{i}" for i in range(30)]
    shared = [rng.choices(vocabulary, k=rng.choice([5, 12, 13, 14, 40])) for _ in range(12)]
    texts = [None, "", " \n ", " ".join(["same"] * 60), " ".join(["same"] * 30)]
    for _ in range(90):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += rng.choices(vocabulary, k=rng.randint(0, 20)) + rng.choice(shared)
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts) + rng.choice(["", "\n"]))
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_removal_matches_plain_lookup(spark):
    rows = invented_documents()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, place int, words string")
    found = {row.doc_id: row for row in remove_repeated_passages(docs.repartition(3)).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), kept in zip(rows, plain_removal(rows, 13), strict=True):
        assert found[doc_id].text.encode().split() == kept
        assert found[doc_id].n_words == len((text or "").split())
        assert found[doc_id].n_removed == found[doc_id].n_words - len(kept)
    assert sum(row.n_removed for row in found.values()) > 500
    dealt = remove_repeated_passages(docs, shard_runs=2).collect()
    assert {row.doc_id: row for row in dealt} == found


def test_no_automaton_gets_all_passages_around_a_common_line(spark, monkeypatch, scratch):
    # Made-up documents: one line that all share, with other words around it in each.
    line = " ".join(f"line{i}" for i in range(20))
    rows = [(i, " ".join([*(f"a{i}x{j}" for j in range(i % 9)), line, *(f"b{i % 40}x{j}" for j in range(15))])) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    compared = repeated_passages._compared

    def noted(passages, owners, row, window):
        with open(f"{scratch}/{uuid.uuid4().hex}", "w") as file:
            file.write(str(sum(len(passage.split()) - window + 1 for passage in passages)))
        return compared(passages, owners, row, window)

    monkeypatch.setattr(repeated_passages, "_compared", noted)
    found = {row.doc_id: row.text.encode().split() for row in remove_repeated_passages(docs, shard_runs=50).collect()}
    assert [found[i] for i, _ in rows] == plain_removal(rows, 13)
    sizes = [int(path.read_text()) for path in Path(scratch).iterdir()]
    assert 20 < max(sizes) < 100


def test_unrepeated_text_keeps_its_white_space(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    rows = [(1, f"a\n\n{passage}\nb"), (2, f" c\n\n{passage}\n\nd  e\n"), (2, "another text"), (None, passage)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row.text for row in found) == [" c\n\nd  e\n", f"a\n\n{passage}\nb", "another text"]


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_automaton_names_the_first_owner_of_every_run():
    rng = random.Random(5)
    texts = [(owner, [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 30))]) for owner in range(40)]
    automaton, first = SuffixAutomaton(), {}
    for owner, split in texts:
        runs = [tuple(split[i : i + 4]) for i in range(len(split) - 3)]
        assert automaton.first_owners(split, 4) == [first.get(run) for run in runs]
        automaton.add(split, owner)
        for run in runs:
            first.setdefault(run, owner)
