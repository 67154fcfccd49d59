"""Download paged reference data from an API that fails on some records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.operators.refdata import unwrap_reference_records
from skyway.operators.requests import page_ranges, split_failed_pages
from skyway.warehouse import Warehouse


def download_reference_data(resources: DataFrame, fetch: Callable[[DataFrame], DataFrame], warehouse: Warehouse,
                            page_size: int = 100, max_level: int = 11) -> DataFrame:
    """Fetch every record of ``resources`` (``resource``, named ``<entity>`` or ``<entity>:<lang>``, and its size ``n``).

    The first level asks for whole pages.  Each next one narrows the failed
    ranges down, until only records that can't be had are missing.  ``fetch``
    adds ``http_status`` and ``body`` to requests (``resource, first_offset,
    last_offset, level, url_kind``); a call to a real service goes through
    ``skyway.sources.api.fetch_pages``.  Answers are written as they come, pages
    to ``landing/reference_pages`` and a line for every request to
    ``raw/fetch_log``, so no request is sent twice.

    Returns a row for each record: ``entity, lang, record_nb``, the ``level`` of
    the request that returned it (NULL if none did), the number of ``requests``
    for ranges that held it, and ``record``.
    """
    spark = warehouse.spark
    requests = page_ranges(resources, page_size).select(
        F.lit("download").alias("run_id"), "resource", F.lit(0).alias("level"), "first_offset", "last_offset", F.lit("primary").alias("url_kind"))
    folders: list[str] = []
    while not requests.isEmpty():
        folders.append(warehouse.write(fetch(requests), "landing", "reference_pages", append=True))
        answers = spark.read.parquet(folders[-1])
        warehouse.write(answers.drop("body"), "raw", "fetch_log", append=True)
        requests = split_failed_pages(answers, max_level)
    if not folders:
        return spark.createDataFrame([], "entity string, lang string, record_nb int, level int, requests int, record string")
    parts = F.split("resource", ":")
    answers = spark.read.parquet(*folders).withColumns({"entity": parts[0], "lang": F.get(parts, F.lit(1)), "page_id": F.lit(0)})
    asked = (answers.select("resource", "entity", "lang", "level", "http_status", F.explode(F.sequence("first_offset", "last_offset")).alias("record_nb"))
             .groupBy("resource", "entity", "lang", "record_nb")
             .agg(F.min(F.when(F.col("http_status") == 200, F.col("level"))).alias("level"), F.count("*").cast("int").alias("requests")))
    records = (unwrap_reference_records(answers.where("http_status = 200"), keep=("resource", "first_offset"))
               .select("resource", (F.col("first_offset") + F.col("position")).alias("record_nb"), "record"))
    return asked.join(records, ["resource", "record_nb"], "left").select("entity", "lang", "record_nb", "level", "requests", "record")
