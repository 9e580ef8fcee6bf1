"""Row numbers over sorted partitions equal those of one sorted list."""

from pyspark.sql import functions as F

from tablero.operators.numbering import number_rows


def test_numbers_follow_the_order_over_many_partitions(spark):
    values = [(n * 7919 % 1000, None if n % 50 == 0 else n % 13) for n in range(1000)]
    rows = spark.createDataFrame(values, "id int, grade int").repartition(9)
    numbered = number_rows(rows, [F.desc_nulls_last("grade"), F.asc("id")], "n").collect()
    want = sorted(values, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r["id"], r["grade"]) for r in sorted(numbered, key=lambda r: r["n"])] == want
    assert sorted(r["n"] for r in numbered) == list(range(1, 1001))


def test_each_value_has_numbers_of_its_own(spark):
    rows = spark.createDataFrame([("ab"[n % 5 == 0], n) for n in range(100)], "kind string, id int").repartition(7)
    numbered = number_rows(rows, [F.desc("id")], "n", within="kind").collect()
    for kind in "ab":
        assert [r["id"] for r in sorted((r for r in numbered if r["kind"] == kind), key=lambda r: r["n"])] == [
            n for n in reversed(range(100)) if "ab"[n % 5 == 0] == kind]
        assert min(r["n"] for r in numbered if r["kind"] == kind) == 1


def test_no_rows(spark):
    assert number_rows(spark.createDataFrame([], "id int"), [F.asc("id")], "n").count() == 0
