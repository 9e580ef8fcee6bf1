import random
from decimal import Decimal

from pyspark.sql import functions as F

from tablero.operators.linked_names import linked_groups
from tablero.operators.receivables import debtors_across_names


def test_long_chains_and_hubs_become_one_group(spark):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(400)]
    hub = [("hub", f"h{i}") for i in range(300)]
    rows = chain + hub + [("x", "x"), ("y", None), (None, "z"), ("p", "q"), ("q", "p")]
    random.Random(4).shuffle(rows)
    groups = {}
    for row in linked_groups(spark.createDataFrame(rows, "a string, b string")).collect():
        groups.setdefault(row.grupo, set()).add(row.name)
    assert all(group in names for group, names in groups.items())
    expected = [{name for link in links for name in link} for links in (chain, hub, [("p", "q")])]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_tables_of_many_turns_keep_their_true_size(spark):
    ends = [F.concat(F.lit("c"), F.col("id") + step).alias(name) for step, name in enumerate("ab")]
    groups = linked_groups(spark.range(3_000).select(*ends))
    assert groups.select("grupo").distinct().count() == 1
    assert groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 40


def test_debtor_owes_under_all_its_names(spark):
    rows = [
        ("Sol", "Sol SA", "10"), (None, "Sol SA", "5"), ("Luna", "Sol SA", "1"), ("Sol", None, "$2"), (" ", "", "99"),
        (None, "Mar SA", "x"), ("Mar SA", None, "3"), (None, "Cal SA", None),
    ]
    found = debtors_across_names(spark.createDataFrame(rows, "cliente string, razon_social string, saldo string")).collect()
    assert sorted(tuple(row) for row in found) == [
        ("Cal SA", 1, 1, Decimal(0)), ("Luna", 3, 4, Decimal(18)), ("Mar SA", 1, 2, Decimal(3))]
    empty = spark.createDataFrame([], "cliente string, razon_social string, saldo string")
    assert debtors_across_names(empty).count() == 0
