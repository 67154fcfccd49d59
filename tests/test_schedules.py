"""Schedule rules on small rows made up for these tests."""

import datetime
import json

from pyspark.sql import functions as F

from skyway.operators import schedules as sc
from skyway.operators.requests import schedule_request_grid
from skyway.plans.schedules import load_schedule_pages, load_schedules, quarantine_replay_job
from skyway.sources.api import RetryPolicy, fetch_pages, schedule_paths
from skyway.warehouse import Warehouse


def test_time_keys_do_not_depend_on_the_session_time_zone(spark):
    time = spark.createDataFrame([(datetime.datetime(2024, 3, 31, 2, 30),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")  # has no 02:30 on that day
    try:
        assert time.select(sc.time_key(F.col("t"))).first()[0] == "20240331023000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_route_mean_is_exact(spark):
    rows = spark.createDataFrame([("A", "B", "1.00"), ("A", "B", "1.00"), ("A", "B", "2.00"), ("B", "A", None)], "d string, a string, h string")
    schedules = rows.select(F.col("d").alias("departure_airport_code"), F.col("a").alias("arrival_airport_code"),
                            F.col("h").cast("decimal(9,2)").alias("flight_duration_hours"))
    found = {r[0]: r[2] for r in sc.scheduled_routes(schedules).collect()}
    assert found == {"A": 4 / 3, "B": None}


def test_replay_moves_repaired_rows_into_schedules(spark, odd):
    staging = spark.read.parquet(f"{odd}/schedule_staging.parquet")
    codes = staging.select(F.upper(F.trim("flight__departure__airport_code")).alias("airport")).union(
        staging.select(F.upper(F.trim("flight__arrival__airport_code")))).dropna().distinct()
    carrier = F.coalesce("flight__operating_carrier__airline_id", "flight__marketing_carrier__airline_id")
    airlines = staging.select(F.upper(F.trim(carrier)).alias("airline_id")).dropna().distinct()
    closed = codes.agg(F.min("airport")).first()[0]
    loaded, rejects, _ = load_schedules(staging, codes.filter(F.col("airport") != closed), airlines)
    still = quarantine_replay_job(spark, odd, rejects, codes, airlines, loaded)
    warehouse = Warehouse.for_source(spark, odd)
    schedules = warehouse.read("norm", "schedule_load")
    assert schedules.count() == load_schedules(staging, codes, airlines)[0].count() > loaded.count()
    assert still.count() == warehouse.read("norm", "schedule_rejects").count() < rejects.count()


def test_fetched_schedule_page_loads_into_schedules(spark, tmp_path):
    flight = {"TotalJourney": {"Duration": "PT1H"}, "Flight": {
        "Departure": {"AirportCode": "AAA", "ScheduledTimeLocal": {"DateTime": "2024-08-31T10:50"}},
        "Arrival": {"AirportCode": "BBB", "ScheduledTimeLocal": {"DateTime": "2024-08-31T12:00:00"}},
        "MarketingCarrier": {"AirlineID": "xa", "FlightNumber": 7}, "Details": {"Stops": {"StopQuantity": 0}}}}
    page = json.dumps({"ScheduleResource": {"Schedule": [flight, flight]}})  # made up for this test

    class Api:
        def get(self, path):
            return (200, page) if path == "AAA/BBB/2024-08-31" else (404, None)

    airports = spark.createDataFrame([("AAA", 1), (" BBB", 2)], "iata string, line_no int")
    fetched = fetch_pages(schedule_paths(schedule_request_grid(airports)), Api(), RetryPolicy(2, 0, 0)).collect()
    assert {r["path"]: r["outcome"] for r in fetched} == {"AAA/BBB/2024-08-31": "ok", "BBB/AAA/2024-08-31": "empty"}
    pages = spark.createDataFrame([(7, "l", r["body"]) for r in fetched if r["body"]], "page_id long, load_id string, body string")
    staged = sc.flatten_schedules(pages).orderBy("row_id").collect()
    assert len({r["row_id"] for r in staged}) == 2
    assert staged[0]["flight__departure__scheduled_time_local__date_time"] == datetime.datetime(2024, 8, 31, 10, 50)
    assert (staged[0]["flight__arrival__airport_code"], staged[0]["flight__details__stops__stop_quantity"]) == ("BBB", 0)

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    airlines = spark.createDataFrame([("XA",)], "airline_id string")
    codes = spark.createDataFrame([("AAA",), ("BBB",)], "airport string")
    broken = spark.createDataFrame([(8, "l", ""), (9, "l", None), (10, "l", '{"ProcessingErrors": {}}')], pages.schema)
    for _ in range(2):  # the same pages again change nothing
        loaded = load_schedule_pages(warehouse, pages.union(broken), codes, airlines).collect()
        assert [(r["departure_airport_code"], r["airline_code"], r["arrival_date_idx"]) for r in loaded] == [("AAA", "XA", "20240831120000")]
    assert warehouse.read("raw", "schedule_records").count() == 4
