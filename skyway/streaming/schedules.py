"""Staged schedule rows as a stream: schedules, time dimension, rejects and route averages.

Every micro-batch (rows arrive in ``row_id`` order)::

    normalize + check against the airports and airlines dimensions (broadcast)
    first accepted row per key, minus keys already in the schedules table
    schedules log     <- the new rows
    times log         <- scheduled times not seen before
    rejects log       <- the batch's own failing rows, with reasons
    route log         <- for each route touched: running sum and count of durations
    graph logs        <- changed routes as edges, and airports new to the graph

Every run starts with a retry: the quarantine is loaded again like a batch,
against the dimensions of that run.

The lookup of existing keys is limited to the departure days the batch
touches (the schedules log is partitioned by day), so it reads a few days of
history rather than all of it.  Route means are kept as exact decimal sums and
counts, so a batch only reads the previous state of the routes it changes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from skyway.operators import routes as rt
from skyway.operators import schedules as sc
from skyway.plans.schedules import load_schedules
from skyway.streaming.incremental import (BATCH, BETWEEN, BatchLog, RetriedBatches, checkpoint_location, file_stream, finished_batches,
                                         latest, pinned_lookup, run_to_end)
from skyway.warehouse import Warehouse

ROUTE_KEY = ["departure_airport_code", "arrival_airport_code"]
SCHEDULE_SCHEMA = ("departure_date_idx string, departure_airport_code string, arrival_date_idx string, "
                   "arrival_airport_code string, airline_code string, flight_duration_hours decimal(9,2), "
                   "monday boolean, tuesday boolean, wednesday boolean, thursday boolean, friday boolean, "
                   "saturday boolean, sunday boolean, departure_day string")
TIME_SCHEMA = "date_idx string, scheduled_time timestamp_ntz"
ROUTE_STATE_SCHEMA = ("departure_airport_code string, arrival_airport_code string, total_hours decimal(19,2), "
                      "timed_schedules bigint, avg_flight_duration_hours double")
VERTEX_SCHEMA = "id string"
EDGE_SCHEMA = "src string, dst string, duration double, route string"
EDGE_COLUMNS = ["src", "dst", "duration", "route"]
RELEASED_SCHEMA = "row_id string"


class ScheduleTables:
    """The stream's output tables inside one warehouse."""

    def __init__(self, warehouse: Warehouse, staging_schema: StructType):
        self.schedules = BatchLog(warehouse, "norm", "schedules_stream", SCHEDULE_SCHEMA,
                                  partition_by=("departure_day",))
        self.times = BatchLog(warehouse, "norm", "schedule_times_stream", TIME_SCHEMA)
        reject_schema = StructType(list(staging_schema.fields) + [
            StructField("reasons", ArrayType(StringType()))])
        self.rejects = BatchLog(warehouse, "norm", "schedule_rejects_stream", reject_schema)
        self.released = BatchLog(warehouse, "norm", "schedule_rejects_released", RELEASED_SCHEMA)
        self.route_log = BatchLog(warehouse, "business", "route_averages_log", ROUTE_STATE_SCHEMA)
        self.vertices = BatchLog(warehouse, "business", "route_graph_vertices_log", VERTEX_SCHEMA)
        self.edges = BatchLog(warehouse, "business", "route_graph_edges_log", EDGE_SCHEMA)
        self.finished = finished_batches(warehouse, "schedules")

    def schedules_table(self) -> DataFrame:
        return self.schedules.all().select(*sc.SCHEDULE_COLUMNS)

    def times_table(self) -> DataFrame:
        return self.times.all().select("date_idx", "scheduled_time")

    def routes_table(self) -> DataFrame:
        """Current routes: the latest version of every route ever touched."""
        return latest(self.route_log.all(), ROUTE_KEY).select(*ROUTE_KEY, "avg_flight_duration_hours")

    def route_history(self) -> DataFrame:
        """Every route's mean after each micro-batch, also after those that didn't touch it; ``batch`` counts from 1."""
        last = self.finished.all().filter("micro_batch").agg(F.max(BATCH)).first()[0] or 0
        following = F.lead(BATCH).over(Window.partitionBy(*ROUTE_KEY).orderBy(BATCH))
        states = self.route_log.all().select(
            *ROUTE_KEY, "avg_flight_duration_hours", F.ceil(F.col(BATCH) / BETWEEN).cast("int").alias("first"),  # a retry counts to the next batch
            F.coalesce(F.ceil(following / BETWEEN) - 1, F.lit(last // BETWEEN)).cast("int").alias("last"))
        return states.filter("first <= last").select(
            F.explode(F.sequence("first", "last")).alias("batch"), *ROUTE_KEY, "avg_flight_duration_hours")

    def graph(self) -> tuple[DataFrame, DataFrame]:
        edges = latest(self.edges.all(), ["src", "dst"]).select(*EDGE_COLUMNS)
        return self.vertices.all().select("id"), edges

    def quarantine(self, batch_id: int | None = None) -> DataFrame:
        rejects = self.rejects.all() if batch_id is None else self.rejects.before(batch_id)
        released = self.released.all() if batch_id is None else self.released.before(batch_id)
        return rejects.join(released.select("row_id"), "row_id", "left_anti")


class ScheduleBatch:
    """Loads the staged rows of a micro-batch, or those in quarantine again."""

    def __init__(self, tables: ScheduleTables, airports: DataFrame, airlines: DataFrame, compat: bool = False):
        self.tables = tables
        self.airports = airports
        self.airlines = airlines
        self.compat = compat

    def _existing(self, days: DataFrame, batch_id: int) -> DataFrame:
        """Keys of earlier batches on the departure days in ``days`` (a calendar-sized list)."""
        wanted = [r[0] for r in days.collect()]
        return self.tables.schedules.before(batch_id).filter(F.col("departure_day").isin(wanted))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A batch may be a single file, which one task would read and check alone.
        batch = batch.repartition("row_id").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._load(batch, batch_id)
        finally:
            batch.unpersist()

    def retry(self, batch_id: int) -> None:
        """Load quarantined rows that now pass."""
        waiting = self.tables.quarantine(batch_id).drop("reasons", BATCH)
        if not waiting.isEmpty():
            self._load(waiting, batch_id, retried=True)

    def _load(self, staged: DataFrame, batch_id: int, retried: bool = False) -> None:
        t = self.tables
        normalized_days = sc.normalize_schedules(staged, self.compat).select(
            F.substring("departure_date_idx", 1, 8).alias("day")).dropna().distinct()
        existing = self._existing(normalized_days, batch_id)
        new_rows, rejects, accepted = load_schedules(staged, self.airports, self.airlines, existing=existing,
                                                     compat=self.compat)
        new_rows = new_rows.withColumn("departure_day", F.substring("departure_date_idx", 1, 8))
        # One task for each day, or a few for a large one; else every task would add a file to every day.
        t.schedules.write(new_rows.hint("rebalance", "departure_day"), batch_id)
        new_rows = t.schedules.all().filter(F.col(BATCH) == batch_id)

        times = sc.schedule_time_dimension(accepted)
        t.times.write(times.join(t.times.before(batch_id).select("date_idx"), "date_idx", "left_anti"), batch_id)

        if retried:
            t.released.write(accepted, batch_id)
        else:
            t.rejects.write(rejects, batch_id)

        changed = self._update_routes(new_rows, batch_id)
        self._update_graph(changed, batch_id)

    def _update_routes(self, new_rows: DataFrame, batch_id: int) -> DataFrame:
        t = self.tables
        delta = new_rows.groupBy(*ROUTE_KEY).agg(
            F.sum("flight_duration_hours").alias("d_total"), F.count("flight_duration_hours").alias("d_n"))
        touched = delta.select(*ROUTE_KEY)
        previous = latest(t.route_log.before(batch_id).join(touched, ROUTE_KEY, "left_semi"), ROUTE_KEY)
        merged = delta.join(previous, ROUTE_KEY, "left")
        total = (F.coalesce("total_hours", F.lit(0)) + F.coalesce("d_total", F.lit(0))).cast("decimal(19,2)")
        n = F.coalesce("timed_schedules", F.lit(0)) + F.col("d_n")
        state = merged.select(*ROUTE_KEY, total.alias("total_hours"), n.alias("timed_schedules"))
        state = state.withColumn("avg_flight_duration_hours", sc.route_mean(F.col("total_hours"), F.col("timed_schedules")))
        t.route_log.write(state, batch_id)
        return t.route_log.all().filter(F.col(BATCH) == batch_id).drop(BATCH)

    def _update_graph(self, changed: DataFrame, batch_id: int) -> None:
        t = self.tables
        vertices = t.vertices.before(batch_id).select("id")
        edges = latest(t.edges.before(batch_id), ["src", "dst"]).select(*EDGE_COLUMNS)
        merged_vertices, _ = rt.merge_route_graph(vertices, edges, changed)
        _, changed_edges = rt.build_route_graph(changed)
        t.vertices.write(merged_vertices.join(vertices, "id", "left_anti"), batch_id)
        t.edges.write(changed_edges, batch_id)


def run_schedule_stream(spark: SparkSession, staging_dir: str, warehouse: Warehouse, airports: DataFrame,
                        airlines: DataFrame, *, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, compat: bool = False,
                        available_now: bool = True) -> ScheduleTables:
    """Load every staged schedule file in ``staging_dir`` that earlier runs have not loaded."""
    stream = file_stream(spark, staging_dir, max_files_per_trigger=max_files_per_trigger)
    tables = ScheduleTables(warehouse, stream.schema)
    airports = pinned_lookup(warehouse, airports.select("airport"), "airports")
    airlines = pinned_lookup(warehouse, airlines.select("airline_id"), "airlines")
    loader = ScheduleBatch(tables, airports, airlines, compat)
    batches = RetriedBatches(tables.finished, loader, loader.retry)
    batches.retry_first()
    writer = (stream.writeStream.foreachBatch(batches)
              .option("checkpointLocation", checkpoint_location(spark, warehouse, "schedules", checkpoint)))
    run_to_end(writer, available_now)
    return tables
