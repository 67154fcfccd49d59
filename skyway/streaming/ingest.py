"""Request messages as a stream: fetch each one, land the pages, bring failures back.

Every micro-batch::

    requests still pending from earlier batches  +  the batch's new messages
      -> one row per request path
      -> fetch_pages (parallel tasks, retries, back-off)
      -> responses log  <- every answer, written once (fetching has side effects)

A request is pending while its latest answer is ``failed`` or ``try_later``;
it is fetched again in the next batch, so each message is fetched, and its
page landed, at least once.  :func:`status_pages_view` turns the landed status
answers into rows shaped like the fetched status pages, which the flight
status stream reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyway.sources.api import FETCH_FIELDS, RetryPolicy, fetch_pages
from skyway.streaming.incremental import (BATCH, BatchLog, RetriedBatches, checkpoint_location, file_stream, finished_batches,
                                         latest, run_to_end)
from skyway.warehouse import Warehouse

DONE = ("ok", "empty")


class IngestTables:
    def __init__(self, warehouse: Warehouse, request_schema: StructType):
        schema = StructType([f for f in request_schema.fields if f.name != BATCH] + FETCH_FIELDS)
        self.responses = BatchLog(warehouse, "raw", "api_responses", schema)
        self.request_columns = [f.name for f in request_schema.fields if f.name != BATCH]

    def pending(self, batch_id: int | None = None) -> DataFrame:
        """Requests whose latest answer (before ``batch_id``) is a failure."""
        log = self.responses.all() if batch_id is None else self.responses.before(batch_id)
        last = latest(log.select(*self.request_columns, "outcome", BATCH), ["path"])
        return last.filter(~F.col("outcome").isin(*DONE)).select(*self.request_columns)

    def landed(self) -> DataFrame:
        return self.responses.all().filter(F.col("outcome").isin(*DONE))


class IngestBatch:
    def __init__(self, tables: IngestTables, transport, policy: RetryPolicy, concurrency: int):
        self.tables = tables
        self.transport = transport
        self.policy = policy
        self.concurrency = concurrency

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        t = self.tables
        todo = t.pending(batch_id).unionByName(batch.select(*t.request_columns)).dropDuplicates(["path"])
        t.responses.write(fetch_pages(todo, self.transport, self.policy, self.concurrency), batch_id)

    def retry(self, batch_id: int) -> None:
        """Fetch what has failed so far."""
        t = self.tables
        t.responses.write(fetch_pages(t.pending(batch_id), self.transport, self.policy, self.concurrency), batch_id)


def status_pages_view(responses: DataFrame) -> DataFrame:
    """Landed status answers as fetched-page rows (the flight-status stream's input)."""
    status = responses.filter((F.col("kind") == "status") & F.col("outcome").isin(*DONE))
    return status.select(
        F.xxhash64("path", "fetched_at").alias("page_id"),
        F.concat(F.lit("ingest-"), F.col(BATCH).cast("string")).alias("load_id"),
        F.col("path").alias("source_file"),
        F.col("airport_iata").alias("request_airport"), "direction", "slot_start", "fetched_at",
        "http_status", "body")


def run_raw_ingest_stream(spark: SparkSession, queue_dir: str, warehouse: Warehouse, transport, *,
                          policy: RetryPolicy = RetryPolicy(), concurrency: int = 8,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> IngestTables:
    """Fetch every request message landed in ``queue_dir`` (columns ``kind, path`` and any others)."""
    stream = file_stream(spark, queue_dir, max_files_per_trigger=max_files_per_trigger)
    tables = IngestTables(warehouse, stream.schema)
    loader = IngestBatch(tables, transport, policy, concurrency)
    batches = RetriedBatches(finished_batches(warehouse, "raw_ingest"), loader, loader.retry)
    batches.retry_first()
    writer = (stream.writeStream.foreachBatch(batches)
              .option("checkpointLocation", checkpoint_location(spark, warehouse, "raw_ingest", checkpoint)))
    run_to_end(writer, available_now)
    return tables
