"""Archive jobs: the landing zone of status responses and stamped snapshots of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyway.sources import landing
from skyway.sources.tables import read_table
from skyway.warehouse import Warehouse

SNAPSHOT_TABLES = ("status_pages", "schedule_staging", "refdata_pages", "bird_strike_reports", "fetch_log")


def landing_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write status responses to ``landing/status`` and return what reads back from it."""
    wh = Warehouse.for_source(spark, source_dir)
    target = wh.new_version("landing", "status")
    landing.write_landing(read_table(spark, source_dir, "status_pages"), target)
    return landing.read_landing(spark, target)


def snapshot_tables(spark: SparkSession, source_dir: str, stamp: str = "20240601T000000") -> DataFrame:
    """Stamped, compressed copies of the raw tables under ``landing/snapshots``; verified equal to the sources."""
    wh = Warehouse.for_source(spark, source_dir)
    tables = {name: read_table(spark, source_dir, name) for name in SNAPSHOT_TABLES}
    return landing.snapshot_tables(spark, tables, wh.new_version("landing", "snapshots"), stamp)
