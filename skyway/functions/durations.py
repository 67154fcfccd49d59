"""ISO-8601 flight durations such as ``PT1H25M`` or ``P1DT2H5M``, in hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days, hours and minutes of an ISO-8601 duration; every part is optional.
_DURATION = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?)?$"


def _part(col: Column, group: int) -> Column:
    raw = F.regexp_extract(col, _DURATION, group)
    return F.coalesce(F.when(raw != "", raw).try_cast("int"), F.lit(0))


def duration_hours(col: Column | str) -> Column:
    """Hours as ``decimal(9,2)``: days x 24 + hours + minutes / 60, rounded half up.

    Missing parts count as 0; a NULL or unreadable duration gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    readable = c.rlike(_DURATION)
    whole = (_part(c, 1) * 24 + _part(c, 2)).cast("decimal(12,0)")
    minutes = _part(c, 3).cast("decimal(12,0)")
    hours = F.round(whole + minutes / F.lit(60).cast("decimal(12,0)"), 2).cast("decimal(9,2)")
    return F.when(readable, hours)


def duration_hours_compat(col: Column | str) -> Column:
    """The older rule: only ``PTnHnM`` is read, and anything else counts as 0 hours."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = r"^PT(?:(\d+)H)?(?:(\d+)M)?$"
    h = F.regexp_extract(c, pattern, 1)
    m = F.regexp_extract(c, pattern, 2)
    hours = F.coalesce(F.when(h != "", h).try_cast("int"), F.lit(0)).cast("decimal(12,0)")
    minutes = F.coalesce(F.when(m != "", m).try_cast("int"), F.lit(0)).cast("decimal(12,0)")
    value = F.round(hours + minutes / F.lit(60).cast("decimal(12,0)"), 2).cast("decimal(9,2)")
    return F.when(F.coalesce(c.rlike(pattern), F.lit(False)), value).otherwise(F.lit(0).cast("decimal(9,2)"))
