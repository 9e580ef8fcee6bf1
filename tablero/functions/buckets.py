"""Right-closed aging buckets over days overdue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk buckets of the aging profile, in order: upper day edges and labels.
RISK_EDGES = [0, 30, 60, 90, 180]
RISK_LABELS = ["Por vencer", "1-30 días", "31-60 días", "61-90 días", "91-180 días", ">180 días"]

# Buckets of the salesperson aging split, in order.
AGENT_EDGES = [0, 30, 60, 90]
AGENT_LABELS = ["Por vencer", "1-30 días", "31-60 días", "61-90 días", ">90 días"]


def bucket_ord(days: Column, edges: list[int]) -> Column:
    """Index of the right-closed bucket holding ``days``; NULL days stay NULL."""
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(days <= edge, F.lit(i)) if expr is None else expr.when(days <= edge, F.lit(i))
    return expr.when(days > edges[-1], F.lit(len(edges)))


def bucket_label(ordinal: Column, labels: list[str]) -> Column:
    """Label of a bucket index; NULL stays NULL."""
    expr = None
    for i, label in enumerate(labels):
        expr = F.when(ordinal == i, F.lit(label)) if expr is None else expr.when(ordinal == i, F.lit(label))
    return expr


def risk_bucket(days: Column) -> Column:
    return bucket_ord(days, RISK_EDGES)


def agent_bucket(days: Column) -> Column:
    return bucket_ord(days, AGENT_EDGES)
