"""UTC offsets written as ``+05:30`` or ``-03:00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET = r"^([+-])(\d{1,2}):(\d{2})$"


def utc_offset_minutes(col: Column | str) -> Column:
    """Signed minutes east of UTC; NULL when the text is not ``±HH:MM``."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    ok = text.rlike(_OFFSET)
    sign = F.when(F.regexp_extract(text, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, _OFFSET, 2).try_cast("int")
    minutes = F.regexp_extract(text, _OFFSET, 3).try_cast("int")
    return F.when(ok, sign * (hours * 60 + minutes)).cast("int")


def utc_offset_hours(col: Column | str) -> Column:
    """Whole hours, rounded half away from zero: ``+05:30`` is 6 and ``-03:30`` is -4."""
    minutes = utc_offset_minutes(col)
    return F.round(minutes.cast("decimal(10,2)") / F.lit(60), 0).cast("int")
