"""Request grids for the flight API and analysis of the reference-data paging log.

The grids replace the producers' loops with generators (``explode`` of
``sequence``) over the watched airports; dates are parameters, never the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.functions.codes import strip_space

#: Start hours of the six four-hour slots of a day's status requests.
SLOT_HOURS = (2, 6, 10, 14, 18, 22)
DIRECTIONS = ("departures", "arrivals")


def watch_list(airports: DataFrame) -> DataFrame:
    """Watched airports with white space removed; case is kept."""
    return airports.select(strip_space("iata").alias("iata"), "line_no")


def _distinct_codes(airports: DataFrame) -> DataFrame:
    return watch_list(airports).select("iata").distinct()


def status_request_grid(airports: DataFrame, run_date: dt.date | str = "2024-06-01", days: int = 1) -> DataFrame:
    """Airport x direction x the six slots of each of the ``days`` days before ``run_date``, as JSON messages."""
    run = F.lit(str(run_date)).cast("date")
    slots = F.flatten(F.transform(F.sequence(F.date_sub(run, days), F.date_sub(run, 1)), lambda day: F.array(
        *[F.timestamp_add("HOUR", F.lit(h), day.cast("timestamp_ntz")) for h in SLOT_HOURS])))
    grid = _distinct_codes(airports).select(
        F.col("iata").alias("airport_iata"),
        F.explode(F.array(*[F.lit(d) for d in DIRECTIONS])).alias("direction")).select(
        "airport_iata", "direction", F.explode(slots).alias("slot_start"))
    message = F.to_json(F.struct(F.date_format("slot_start", "yyyy-MM-dd'T'HH:mm").alias("date"),
                                 F.col("airport_iata").alias("airport_iata")))
    return grid.select("airport_iata", "direction", "slot_start", message.alias("message"))


def status_gap_requests(pages: DataFrame, airports: DataFrame) -> DataFrame:
    """Requests for every slot of the watched airports without a good answer, with the ``attempts`` made.

    Slots are expected from the first to the last day of ``slot_start`` in
    ``pages``, days without any page included.  A slot is done once a page with
    status 200 and a body came in, whatever followed.
    """
    first, last = pages.agg(F.min(F.to_date("slot_start")), F.max(F.to_date("slot_start"))).first()
    if first is None:
        return status_request_grid(airports).withColumn("attempts", F.lit(0).cast("bigint")).limit(0)
    expected = status_request_grid(airports, last + dt.timedelta(days=1), (last - first).days + 1)
    fetched = pages.groupBy(F.col("request_airport").alias("airport_iata"), "direction", "slot_start").agg(
        F.count(F.lit(1)).alias("attempts"), F.max((F.col("http_status") == 200) & F.col("body").isNotNull()).alias("done"))
    return (expected.join(fetched, ["airport_iata", "direction", "slot_start"], "left").where("done is null or not done")
            .select("airport_iata", "direction", "slot_start", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "message"))


def schedule_request_grid(airports: DataFrame, run_date: dt.date | str = "2024-06-01", offset: int = 90,
                          days: int = 1) -> DataFrame:
    """Ordered pairs of different watched airports x days ``offset+1 .. offset+days`` after ``run_date``.

    The pair list is the product the API needs; both sides are the watched
    list (fixed size, checked before broadcasting).
    """
    codes = _distinct_codes(airports)
    dest = codes.select(F.col("iata").alias("destination"))
    pairs = codes.select(F.col("iata").alias("origin")).join(dest, F.col("origin") != F.col("destination"))
    ahead = F.array(*[F.lit(offset + day) for day in range(1, days + 1)]).cast("array<int>")
    request_date = F.date_add(F.lit(str(run_date)).cast("date"), F.col("ahead"))
    grid = pairs.select("origin", "destination", F.explode(ahead).alias("ahead")).select("origin", "destination", request_date.alias("request_date"))
    message = F.to_json(F.struct(F.date_format("request_date", "yyyy-MM-dd").alias("date"),
                                 F.col("origin").alias("origin"), F.col("destination").alias("destination")))
    return grid.select("origin", "destination", "request_date", message.alias("message"))


def page_ranges(resources: DataFrame, step: int = 100) -> DataFrame:
    """Inclusive 1-based offset ranges per resource (``resource, n``); step clamped to 1..100."""
    size = max(1, min(100, int(step)))
    starts = F.sequence(F.lit(1), F.col("n"), F.lit(size))
    return (resources.filter(F.col("n") >= 1)
            .select("resource", F.posexplode(starts).alias("pos", "first_offset"), "n")
            .select("resource", (F.col("pos") + 1).cast("int").alias("page"),
                    F.col("first_offset").cast("int").alias("first_offset"),
                    F.least(F.col("first_offset") + size - 1, F.col("n")).cast("int").alias("last_offset")))


def split_failed_pages(fetch_log: DataFrame, max_level: int = 11) -> DataFrame:
    """Next round of requests from each run's deepest level: failed ranges halve, single records retry.

    A single record keeps its URL kind, swapped between primary and backup
    when the level is odd; halves of a split range use the primary URL.
    """
    deepest = fetch_log.groupBy("run_id").agg(F.max("level").alias("level"))
    failed = (fetch_log.filter(F.col("http_status") != 200)
              .join(deepest, ["run_id", "level"])
              .filter(F.col("level") < max_level))
    n = F.col("last_offset") - F.col("first_offset") + 1
    half = F.floor(n / 2).cast("int")
    swapped = F.when(F.col("url_kind") == "primary", F.lit("backup")).otherwise(F.lit("primary"))
    kind = F.when(F.col("level") % 2 == 1, swapped).otherwise(F.col("url_kind"))
    retry = F.array(F.struct(F.col("first_offset").alias("f"), F.col("last_offset").alias("l"), kind.alias("k")))
    split = F.array(
        F.struct(F.col("first_offset").alias("f"), (F.col("first_offset") + half - 1).alias("l"),
                 F.lit("primary").alias("k")),
        F.struct((F.col("first_offset") + half).alias("f"), F.col("last_offset").alias("l"),
                 F.lit("primary").alias("k")))
    parts = F.when(n > 1, split).otherwise(retry)
    return failed.select("run_id", "resource", (F.col("level") + 1).cast("int").alias("level"),
                         F.inline(parts)).select(
        "run_id", "resource", "level", F.col("f").cast("int").alias("first_offset"),
        F.col("l").cast("int").alias("last_offset"), F.col("k").alias("url_kind"))


def fetch_status_summary(fetch_log: DataFrame) -> DataFrame:
    """Requests per resource and HTTP status, with first, last and elapsed seconds."""
    return (fetch_log.groupBy("resource", "http_status")
            .agg(F.count(F.lit(1)).alias("requests"), F.min("started_at").alias("first_started_at"),
                 F.max("started_at").alias("last_started_at"))
            .withColumn("elapsed_seconds",
                        F.timestamp_diff("MICROSECOND", F.col("first_started_at"), F.col("last_started_at"))
                        / F.lit(1e6)))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Name and row count of each table, largest first (one aggregate per table, unioned)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc("row_count"), "table_name")
