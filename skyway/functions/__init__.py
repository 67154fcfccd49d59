"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from skyway.functions.codes import clean_code, clean_codes, strip_space
from skyway.functions.jsontext import as_json_array, canonical_json, json_node_array, json_value_key, unwrap_json_node
from skyway.functions.durations import duration_hours, duration_hours_compat
from skyway.functions.offsets import utc_offset_hours, utc_offset_minutes
from skyway.functions.weekdays import WEEKDAYS, weekday_flags

__all__ = [
    "clean_code", "clean_codes", "strip_space",
    "as_json_array", "canonical_json", "json_node_array", "json_value_key", "unwrap_json_node",
    "duration_hours", "duration_hours_compat",
    "utc_offset_hours", "utc_offset_minutes",
    "WEEKDAYS", "weekday_flags",
]
