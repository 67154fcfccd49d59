"""Fetching request tables from the flight API, in parallel Spark tasks.

A request table has ``kind`` (``status`` or ``schedule``) and ``path`` (the
URL path below the API root) plus any columns the caller wants carried along.
:func:`fetch_pages` spreads the rows over ``concurrency`` tasks (that number
caps the open connections) and each task fetches its rows one after another,
retrying with exponential back-off:

* status requests are retried on 404, 429, 500, 502, 503 and 504;
* schedule requests are retried on the same codes except 404, which means
  "no flight on that day" and is an empty answer;
* 403 means the quota is used up: the row is returned as ``try_later``.

The transport is a small picklable object with ``get(path) -> (status, body)``;
it is shipped to the executors and opened once per task.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

#: HTTP codes after which a status request is sent again.
STATUS_RETRY_CODES = (404, 429, 500, 502, 503, 504)
#: HTTP codes after which a schedule request is sent again (404 is an empty day).
SCHEDULE_RETRY_CODES = (429, 500, 502, 503, 504)
TRY_LATER_CODE = 403

FETCH_FIELDS = [
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("attempts", IntegerType()),
    StructField("outcome", StringType()),
    StructField("fetched_at", TimestampNTZType()),
]


@dataclass(frozen=True)
class RetryPolicy:
    """How often and how fast one task sends requests."""

    max_attempts: int = 5
    backoff_seconds: float = 1.0
    min_interval_seconds: float = 0.2


class HttpTransport:
    """``GET <base_url>/<path>`` with an optional bearer token."""

    def __init__(self, base_url: str, token: str | None = None, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.token = token
        self.timeout = timeout

    def get(self, path: str) -> tuple[int, str | None]:
        request = urllib.request.Request(f"{self.base_url}/{path.lstrip('/')}",
                                         headers={"Accept": "application/json"})
        if self.token:
            request.add_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return err.code, body
        except (urllib.error.URLError, TimeoutError):
            return 503, None


def status_paths(grid: DataFrame) -> DataFrame:
    """Status request rows of :func:`status_request_grid` output, with ``kind`` and ``path``."""
    when = F.date_format("slot_start", "yyyy-MM-dd'T'HH:mm")
    return grid.withColumns({"kind": F.lit("status"),
                             "path": F.concat_ws("/", "direction", "airport_iata", when)})


def schedule_paths(grid: DataFrame) -> DataFrame:
    """Schedule request rows of :func:`schedule_request_grid` output, with ``kind`` and ``path``."""
    return grid.withColumns({"kind": F.lit("schedule"),
                             "path": F.concat_ws("/", "origin", "destination",
                                                 F.date_format("request_date", "yyyy-MM-dd"))})


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def fetch_with_retries(transport, path: str, kind: str, policy: RetryPolicy, pace=lambda: None) -> tuple:
    """``(status, body, attempts, outcome, fetched_at)`` of one request after its retries."""
    retry_codes = SCHEDULE_RETRY_CODES if kind == "schedule" else STATUS_RETRY_CODES
    status, body, attempt = None, None, 0
    while attempt < policy.max_attempts:
        attempt += 1
        pace()
        status, body = transport.get(path)
        if status == 200:
            return status, body, attempt, "ok", _utc_now()
        if status == TRY_LATER_CODE:
            return status, body, attempt, "try_later", _utc_now()
        if kind == "schedule" and status == 404:
            return status, None, attempt, "empty", _utc_now()
        if status not in retry_codes:
            break
        if attempt < policy.max_attempts and policy.backoff_seconds > 0:
            time.sleep(policy.backoff_seconds * 2 ** (attempt - 1))
    return status, body, attempt, "failed", _utc_now()


def fetch_pages(requests: DataFrame, transport, policy: RetryPolicy = RetryPolicy(),
                concurrency: int = 8) -> DataFrame:
    """Each request row with ``http_status, body, attempts, outcome, fetched_at`` added.

    ``outcome`` is ``ok``, ``empty`` (a schedule 404), ``try_later`` (403) or
    ``failed`` (retries used up, or a code that is not retried).  The result
    has side effects: write it once, then read what was written.
    """
    schema = StructType(list(requests.schema.fields) + FETCH_FIELDS)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = transport.open() if hasattr(transport, "open") else transport
        last = [0.0]

        def pace():
            wait = last[0] + policy.min_interval_seconds - time.monotonic()
            if wait > 0:
                time.sleep(wait)
            last[0] = time.monotonic()

        for pdf in batches:
            results = [fetch_with_retries(client, p, k, policy, pace) for p, k in zip(pdf["path"], pdf["kind"])]
            out = pdf.copy()
            out["http_status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["attempts"] = pd.array([r[2] for r in results], dtype="Int32")
            out["outcome"] = [r[3] for r in results]
            out["fetched_at"] = pd.Series([r[4] for r in results], dtype="datetime64[us]", index=out.index)
            yield out

    return requests.repartition(concurrency).mapInPandas(fetch, schema)
