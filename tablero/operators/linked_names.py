"""Names that belong to one owner because rows link them, directly or over other names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.session import run_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """Groups of names joined by any chain of links.

    ``links`` has the text columns ``a`` and ``b``. Returns ``name`` and
    ``grupo`` (one of the group's names), one row per name that is linked to
    another one. Links with a NULL end and links of a name with itself are left out.

    In every turn each name moves to whichever comes first of itself and its
    neighbours. In even turns the name with the most links comes first, so a
    name with many others around it gathers them at once. In odd turns the order
    is drawn anew. That halves even a long chain, so the turns grow with the
    logarithm of its length.

    Each turn's tables are written under the shared root. Read back, they have
    their true sizes; the sizes that Spark expects of checkpointed joins multiply
    from turn to turn, until planning takes longer than the work.
    """
    folder = run_dir(links.sparkSession, "linked_groups")
    links = links.where("a <> b").select("a", "b")
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links = _kept(links, f"{folder}/links")
    groups = links.select(F.col("a").alias("name"), F.col("a").alias("grupo")).distinct()
    turn = 0
    while not links.isEmpty():
        moves = _kept(_moves(links, turn), f"{folder}/moves_{turn}")
        groups = groups.join(moves, F.col("grupo") == F.col("old"), "left")
        groups = _kept(groups.select("name", F.coalesce("new", "grupo").alias("grupo")), f"{folder}/groups_{turn}")
        moved_a = moves.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        moved_b = moves.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        ends = links.join(moved_a, "a").join(moved_b, "b").where("new_a <> new_b")
        links = _kept(ends.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), f"{folder}/links_{turn}")
        turn += 1
    return groups


def _kept(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _moves(links: DataFrame, turn: int) -> DataFrame:
    """Where every linked name (``old``) moves in this turn (``new``)."""
    own, links = F.lit(0), links.withColumn("fewer", F.lit(0))
    if turn % 2 == 0:
        own, links = -F.count("*"), links.drop("fewer").join(links.groupBy("b").agg((-F.count("*")).alias("fewer")), "b")
    first = F.least(F.min(_place("b", turn, F.col("fewer"))), _place("a", turn, own))
    return links.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("old"), F.col("first.name").alias("new"))


def _place(name: str, turn: int, fewer: Column) -> Column:
    return F.struct(fewer.alias("fewer"), F.xxhash64(F.col(name), F.lit(turn)).alias("drawn"), F.col(name).alias("name"))
