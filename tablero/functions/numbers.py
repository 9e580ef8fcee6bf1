"""Numeric parsing of typed texts: amounts, years, months and ledger balances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# A plain decimal: optional leading '-', digits, optionally '.' and digits.
# Thousands separators, currency signs and repeated points do not parse.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal text as ``decimal(18,4)``; anything else is NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(MONEY))


def decimal_or_zero(text: Column) -> Column:
    """Like :func:`plain_decimal` but 0 instead of NULL, as the comparison report reads amounts."""
    return F.coalesce(plain_decimal(text), F.lit(0).cast(MONEY))


def whole_number(text: Column) -> Column:
    """An integer read through a decimal, so ``'2024.0'`` is 2024; fractions and junk give NULL."""
    return F.when(text.rlike(r"^-?[0-9]+(\.0+)?\z"), plain_decimal(text).try_cast("int"))


def rounded_ratio(part: Column, whole: Column, places: int) -> Column:
    """``part / whole`` of two decimals, rounded half-even to ``places``; NULL when ``whole`` is 0.

    Ties are told from the exact remainder, not from a quotient that is already cut.
    """
    scaled = part * F.lit(10**places)
    rest = F.try_mod(scaled, whole)
    down = F.try_divide(scaled - rest, whole).cast("decimal(38,0)")
    twice = F.abs(rest) * 2
    up = (twice > F.abs(whole)) | ((twice == F.abs(whole)) & (down % 2 != 0))
    away = F.when((part < 0) == (whole < 0), 1).otherwise(-1)
    return ((down + F.when(up, away).otherwise(0)) / F.lit(10**places)).cast(f"decimal(38,{places})")


def valid_month(month: Column) -> Column:
    """The month when it lies in 1..12, else NULL (exports carry 0 and 13)."""
    return F.when(month.between(1, 12), month)


def clean_money(text: Column) -> Column:
    """Ledger balance: keep only digits and '.', parse, 0 when nothing parses.

    The sign and any parentheses are lost, so credits count as debt; the value
    is rounded half up to four places.
    """
    kept = F.regexp_replace(text, r"[^0-9.]", "")
    return F.coalesce(kept.try_cast(MONEY), F.lit(0).cast(MONEY))


def signed_money(text: Column) -> Column:
    """Opt-in signed reading of a ledger balance.

    The unsigned value of :func:`clean_money`, negated when the text without
    spaces and '$' starts with '-' or is wrapped in parentheses.
    """
    compact = F.regexp_replace(text, r"[\s$]", "")
    negative = compact.startswith("-") | (compact.startswith("(") & compact.endswith(")"))
    value = clean_money(text)
    return F.when(F.coalesce(negative, F.lit(False)), -value).otherwise(value).cast(MONEY)
