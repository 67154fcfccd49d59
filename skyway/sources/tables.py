"""Scans of the raw input tables.

Every raw table is one Parquet dataset ``<source_dir>/<name>.parquet``.  Reads
go through ``spark.read.parquet`` so that filters and column selections of the
callers reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyway.session import ensure_checkpoint_dir

#: The raw tables of the airline-operations feed, as landed by the loaders.
RAW_TABLES = (
    "status_pages",
    "schedule_staging",
    "refdata_pages",
    "bird_strike_reports",
    "fetch_log",
    "watch_airports",
    "trip_requests",
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the session's checkpoint folder and read it back.

    For results that several later steps use: they are computed once, survive
    the loss of an executor, and have a known size, so that Spark can broadcast
    small ones.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/written/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"
