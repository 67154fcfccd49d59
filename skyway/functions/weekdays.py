"""Days of operation written as a digit string, 1 = Monday ... 7 = Sunday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Weekday names in ISO order, Monday first.
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def weekday_flags(col: Column | str) -> dict[str, Column]:
    """One boolean per weekday: true when the string holds that day's digit; NULL gives all false."""
    c = F.col(col) if isinstance(col, str) else col
    return {day: F.coalesce(c.contains(str(i + 1)), F.lit(False)) for i, day in enumerate(WEEKDAYS)}
