"""Display text for report tables (money, counts, percentages)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(value: Column, decimals: int = 2) -> Column:
    """'$' and the amount with comma thousands separators, half-even: '$1,234.50', '$-5.00'."""
    return F.concat(F.lit("$"), F.format_number(value, decimals))


def count_text(value: Column) -> Column:
    """Integer with comma thousands separators: '1,234'."""
    return F.format_number(value, 0)


def percent_text(value: Column, decimals: int = 1) -> Column:
    """Percentage without thousands separators, half-even: '12.3%'."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    rounded = F.bround(value, decimals)
    text = F.call_function("format_number", rounded, F.lit(pattern))
    # A small negative share that rounds to zero keeps its sign, as '-0.0%'.
    signed = F.when((value < 0) & (rounded == 0), F.concat(F.lit("-"), text)).otherwise(text)
    return F.concat(signed, F.lit("%"))


def growth_text(growth: Column, decimals: int = 1) -> Column:
    """Growth in parentheses: '(12.3%)', '(-4.0%)'."""
    return F.concat(F.lit("("), percent_text(growth, decimals), F.lit(")"))
