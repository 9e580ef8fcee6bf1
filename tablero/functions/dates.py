"""Date parsing with explicit accepted forms, never guessing from the first value.

Texts are matched against fixed patterns, rebuilt as ISO text and cast with
``try_cast``, so a date that does not exist (30 February) becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales dates: ISO date, ISO date and time, or month first M/d/yyyy.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
ISO_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Due dates: day first d/M/yyyy or d/M/yy (20yy), or ISO; an optional
# midnight time after a space or 'T' is dropped.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})([ T]00:00:00)?\z"
ISO_DUE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T]00:00:00)?\z"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _pad(part: Column) -> Column:
    return F.lpad(part, 2, "0")


def parse_sales_timestamp(text: Column) -> Column:
    """Month-first sales date text to ``timestamp_ntz``; midnight when no time is given."""
    iso = F.concat_ws(" ", _group(text, ISO_DATE_TIME, 0).substr(1, 10),
                      _group(text, ISO_DATE_TIME, 0).substr(12, 8))
    month_first = F.concat(
        _group(text, MONTH_FIRST, 3), F.lit("-"), _pad(_group(text, MONTH_FIRST, 1)),
        F.lit("-"), _pad(_group(text, MONTH_FIRST, 2)), F.lit(" 00:00:00"))
    canonical = (
        F.when(text.rlike(ISO_DATE), F.concat(text, F.lit(" 00:00:00")))
        .when(text.rlike(ISO_DATE_TIME), iso)
        .when(text.rlike(MONTH_FIRST), month_first)
    )
    return _existing_year(canonical).try_cast("timestamp_ntz")


def _existing_year(canonical: Column) -> Column:
    """Year 0000 does not exist in the calendar; such texts give NULL."""
    return F.when(canonical.substr(1, 4) != "0000", canonical)


def parse_due_date(text: Column) -> Column:
    """Day-first due date text to ``date``; other texts such as 'pendiente' give NULL."""
    year = _group(text, DAY_FIRST, 3)
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    day_first = F.concat(full_year, F.lit("-"), _pad(_group(text, DAY_FIRST, 2)),
                         F.lit("-"), _pad(_group(text, DAY_FIRST, 1)))
    canonical = (
        F.when(text.rlike(DAY_FIRST), day_first)
        .when(text.rlike(ISO_DUE), text.substr(1, 10))
    )
    return _existing_year(canonical).try_cast("date")


def days_overdue(due: Column, as_of: str) -> Column:
    """Whole days from the due date to ``as_of``: 0 when due that day, negative before."""
    return F.datediff(F.lit(as_of).cast("date"), due)
