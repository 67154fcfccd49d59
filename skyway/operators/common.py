"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_join(df: DataFrame, single: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a broadcast of one row)."""
    return df.join(F.broadcast(single), how="left", on=F.lit(True))
