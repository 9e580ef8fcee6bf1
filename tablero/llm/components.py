"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops do
    not matter, links with a NULL end are left out. Returns ``node`` and
    ``component``, one row per node that has a link to another. The links stay
    distributed; every step is written to the checkpoint folder, so a lost
    executor does not restart the loop.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, state = _settled(stars)
    while True:
        stars, new_state = _settled(_small_star(_large_star(stars)))
        if new_state == state:
            break
        state = new_state
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _settled(stars: DataFrame) -> tuple[DataFrame, tuple]:
    """Distinct links, written to the checkpoint folder, and a fingerprint of them all."""
    stars = stars.distinct().checkpoint()
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return stars, tuple(stars.agg(F.count("*"), total).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the smallest of them."""
    least = stars.groupBy("a").agg(F.min("b").alias("least"))
    moved = stars.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))
