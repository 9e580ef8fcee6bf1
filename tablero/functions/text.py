"""Text helpers: missing-value tokens and header normalisation.

Header normalisation needs Unicode compatibility decomposition, which Spark
SQL lacks, so it runs as a vectorised pandas UDF. It is applied to header
cells only (one row per sheet), never to data rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that csv exports use for a missing value (exact, case-sensitive).
MISSING_TOKENS = ["NA", "N/A", "null", ""]


def null_tokens(cell: Column) -> Column:
    """NULL for the missing-value tokens, the text unchanged otherwise."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def _ascii(text: str) -> str:
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


def snake_name(text: str | None) -> str | None:
    """'  Línea Producto ' -> 'linea_producto': lower, trim, spaces to '_', accents dropped."""
    if text is None:
        return None
    return _ascii(text.lower().strip().replace(" ", "_"))


def fold_name(text: str | None) -> str | None:
    """Trim, lower, decompose and drop non-ASCII; spaces kept."""
    if text is None:
        return None
    return _ascii(text.strip().lower())


def lower_name(text: str | None) -> str | None:
    """Lower-case and trim only; accents kept."""
    if text is None:
        return None
    return text.lower().strip()


HEADER_STYLES = T.StructType([T.StructField(n, T.StringType()) for n in ("snake", "fold", "lower")])


@F.pandas_udf(HEADER_STYLES)
def header_styles(original: pd.Series) -> pd.DataFrame:
    """All three normalisations of a header cell, as a struct."""
    return pd.DataFrame({
        "snake": original.map(snake_name),
        "fold": original.map(fold_name),
        "lower": original.map(lower_name),
    })


@F.pandas_udf(T.StringType())
def folded(original: pd.Series) -> pd.Series:
    """The fold normalisation alone, for distinct values."""
    return original.map(fold_name)
