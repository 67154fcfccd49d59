"""skyway: airline operations analytics on Spark.

Raw flight-status pages, schedules, reference data and bird-strike reports are
refined into validated dimension and fact tables, searched for multi-leg
routes, profiled per airport and fed to delay models, all with DataFrames,
Spark SQL, Structured Streaming and MLlib.

Sub-packages:

* ``sources``   - reading raw tables and files, landing and snapshot writers.
* ``functions`` - column-level helpers (code cleaning, durations, offsets, JSON).
* ``operators`` - DataFrame -> DataFrame transformations, one per business rule.
* ``plans``     - batch jobs that compose operators and write warehouse tables.
* ``streaming`` - incremental loads driven by Structured Streaming.
"""

__all__ = ["session", "warehouse"]
