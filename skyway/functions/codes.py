"""Cleaning of codes that arrive padded or in lower case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_SPACE))


def clean_code(col: Column | str) -> Column:
    """Strip white space and upper-case; NULL stays NULL."""
    return F.upper(strip_space(col))


def clean_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Apply :func:`clean_code` to each named column in place."""
    return df.withColumns({c: clean_code(c) for c in columns})
