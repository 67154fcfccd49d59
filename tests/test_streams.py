"""Streaming loaders: after all input has arrived, in several micro-batches and with a
restart, each stream's tables equal the batch load of the same rows."""

import os
import uuid
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from skyway.plans import schedules
from skyway.plans.context import FlightData
from skyway.sources.tables import read_table
from skyway.streaming.schedules import ScheduleBatch, ScheduleTables, run_schedule_stream
from skyway.warehouse import Warehouse


def _fresh(spark, label):
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return Warehouse(spark, f"{base}/stream-tests/{label}-{uuid.uuid4().hex[:8]}")


def _land_in_two_waves(spark, df, wh, name, order_col, run):
    """Split ``df`` into four ordered files, land two, run, land two more, run again."""
    staged = wh.path("staged", name)
    df.repartitionByRange(4, F.col(order_col)).write.parquet(staged)
    local = urlparse(staged).path
    files = sorted(os.path.join(local, f) for f in os.listdir(local) if f.endswith(".parquet"))
    landing = wh.path("landing", name)
    for wave in (files[:2], files[2:]):
        for f in wave:
            spark.read.parquet(f).write.mode("append").parquet(landing)
        result = run(landing)
    return result


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def streamed_schedules(spark, odd):
    dims = FlightData(spark, odd)
    wh = _fresh(spark, "schedules")
    return _land_in_two_waves(
        spark, read_table(spark, odd, "schedule_staging"), wh, "schedule_staging", "row_id",
        lambda landing: run_schedule_stream(spark, landing, wh, dims.airports, dims.airlines,
                                            max_files_per_trigger=1))


def test_schedule_stream_equals_batch_load(spark, odd, streamed_schedules):
    assert streamed_schedules.schedules.all().select("batch_id").distinct().count() >= 2
    _same(streamed_schedules.schedules_table(), schedules.schedule_load(spark, odd))
    _same(streamed_schedules.times_table(), schedules.schedule_time_dimension(spark, odd))


def test_route_averages_equal_batch_routes(spark, odd, streamed_schedules):
    _same(streamed_schedules.routes_table(), schedules.scheduled_routes(spark, odd))
    vertices, edges = streamed_schedules.graph()
    routes = schedules.scheduled_routes(spark, odd)
    assert edges.count() == routes.count()
    ends = routes.select(F.explode(F.array("departure_airport_code", "arrival_airport_code")).alias("id"))
    _same(vertices, ends.distinct())


def test_schedule_quarantine_matches_batch_rejects(spark, odd, streamed_schedules):
    ctx = FlightData(spark, odd)
    _, rejects, _ = schedules.load_schedules(ctx.table("schedule_staging"), ctx.airports, ctx.airlines)
    _same(streamed_schedules.quarantine().select("row_id", "reasons"), rejects.select("row_id", "reasons"))


def test_rerun_of_a_batch_replaces_its_output(spark, odd):
    """A batch id run twice (a crash before the commit) leaves the tables as after one run."""
    ctx = FlightData(spark, odd)
    staging = ctx.table("schedule_staging")
    tables = ScheduleTables(_fresh(spark, "rerun"), staging.schema)
    ScheduleBatch(tables, ctx.airports, ctx.airlines)(staging, 0)
    counts = [t.all().count() for t in (tables.schedules, tables.times, tables.rejects, tables.route_log)]
    ScheduleBatch(tables, ctx.airports, ctx.airlines)(staging, 0)
    assert [t.all().count() for t in (tables.schedules, tables.times, tables.rejects, tables.route_log)] == counts
    _same(tables.schedules_table(), schedules.schedule_load(spark, odd))


def test_batch_of_one_file_is_dealt_to_several_tasks(spark):
    class Counted(ScheduleBatch):
        def _load(self, staged, batch_id):
            self.partitions, self.rows = staged.rdd.getNumPartitions(), staged.count()

    loader = Counted(None, None, None)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # joins partitions as small as these
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        loader(spark.range(100).select(F.col("id").cast("string").alias("row_id")).coalesce(1), 1)
    finally:
        spark.conf.set(setting, before)
    assert loader.partitions > 1 and loader.rows == 100
