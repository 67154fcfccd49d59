"""Jobs over the watched-airport list and the reference-data paging log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway.operators import requests as rq
from skyway.sources.tables import RAW_TABLES, read_table


def watch_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.watch_list(read_table(spark, source_dir, "watch_airports"))


def status_request_grid(spark: SparkSession, source_dir: str, run_date: str = "2024-06-01") -> DataFrame:
    return rq.status_request_grid(read_table(spark, source_dir, "watch_airports"), run_date)


def status_gap_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that close the gaps in the fetched status pages."""
    return rq.status_gap_requests(read_table(spark, source_dir, "status_pages"), read_table(spark, source_dir, "watch_airports"))


def schedule_request_grid(spark: SparkSession, source_dir: str, run_date: str = "2024-06-01", offset: int = 90,
                          days: int = 1) -> DataFrame:
    return rq.schedule_request_grid(read_table(spark, source_dir, "watch_airports"), run_date, offset, days)


def refdata_page_ranges(spark: SparkSession, source_dir: str, step: int = 100) -> DataFrame:
    """Paging plan per resource, sized by the largest offset the log has seen."""
    log = read_table(spark, source_dir, "fetch_log")
    sizes = log.groupBy("resource").agg(F.max("last_offset").alias("n"))
    return rq.page_ranges(sizes, step)


def refetch_plan(spark: SparkSession, source_dir: str, max_level: int = 11) -> DataFrame:
    return rq.split_failed_pages(read_table(spark, source_dir, "fetch_log"), max_level)


def fetch_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.fetch_status_summary(read_table(spark, source_dir, "fetch_log"))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.table_row_counts({name: read_table(spark, source_dir, name) for name in RAW_TABLES})
