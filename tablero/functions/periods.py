"""Heatmap periods: the integer key (anio, slot) and its id and label texts.

Periods are ordered by ``(anio, slot)``, never by the two-digit id text, so
1999 sorts before 2000. ``slot`` is the month, the quarter, or 1 for years.
Labels use English month abbreviations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHLY = "mensual"
QUARTERLY = "trimestral"
ANNUAL = "anual"
CUSTOM = "rango"
GRAINS = (MONTHLY, QUARTERLY, ANNUAL, CUSTOM)

CUSTOM_LABEL = "Rango Personalizado"


def period_slot(fecha: Column, grain: str) -> Column:
    """The slot of a timestamp for a grain."""
    if grain in (MONTHLY, CUSTOM):
        return F.month(fecha)
    if grain == QUARTERLY:
        return F.quarter(fecha)
    if grain == ANNUAL:
        return F.lit(1)
    raise ValueError(f"unknown grain {grain!r}")


def _yy(anio: Column) -> Column:
    return F.lpad(F.pmod(anio, F.lit(100)).cast("string"), 2, "0")


def _mm(slot: Column) -> Column:
    return F.lpad(slot.cast("string"), 2, "0")


def period_id(anio: Column, slot: Column, grain: str) -> Column:
    """'24.05' monthly and custom, '24.Q2' quarterly, '24' annual."""
    if grain in (MONTHLY, CUSTOM):
        return F.concat(_yy(anio), F.lit("."), _mm(slot))
    if grain == QUARTERLY:
        return F.concat(_yy(anio), F.lit(".Q"), slot.cast("string"))
    if grain == ANNUAL:
        return _yy(anio)
    raise ValueError(f"unknown grain {grain!r}")


def period_label(anio: Column, slot: Column, grain: str, month_names: list[str] | None = None) -> Column:
    """'24.05 - May-2024', '24.Q2 - 2024Q2', '24 - 2024', '24.05 - Rango Personalizado'.

    Monthly labels use English month abbreviations unless ``month_names``
    gives twelve names, January first.
    """
    pid = period_id(anio, slot, grain)
    if grain == MONTHLY:
        if month_names is not None:
            if len(month_names) != 12:
                raise ValueError("month_names needs twelve names")
            name = F.element_at(F.array(*[F.lit(m) for m in month_names]), slot)
            return F.concat(pid, F.lit(" - "), name, F.lit("-"), anio.cast("string"))
        first_day = F.make_date(anio, slot, F.lit(1))
        return F.concat(pid, F.lit(" - "), F.date_format(first_day, "MMM-yyyy"))
    if grain == QUARTERLY:
        return F.concat(pid, F.lit(" - "), anio.cast("string"), F.lit("Q"), slot.cast("string"))
    if grain == ANNUAL:
        return F.concat(pid, F.lit(" - "), anio.cast("string"))
    if grain == CUSTOM:
        return F.concat(pid, F.lit(" - " + CUSTOM_LABEL))
    raise ValueError(f"unknown grain {grain!r}")
