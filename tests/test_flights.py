"""Flight records from fetched status pages, on small pages written for the test.

The pages, codes and flights below are made up for the test.
"""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from skyway.operators import flights as fl
from skyway.plans.context import FlightData


def _page(page_id, flights, status=200):
    body = None if flights is None else json.dumps({"FlightInformation": {"Flights": {"Flight": flights}}})
    return (page_id, "fs-1", f"landing/{page_id}.json", dt.datetime(2024, 6, 2, 3, 0), status, body)


def _flight(dep="AAA", arr="BBB", airline="XA", number="12", dep_status="DP", dep_time=None, arr_time=None):
    return {
        "Departure": {"AirportCode": dep, "Scheduled": dep_time or {"Date": "2024-06-01", "Time": "10:00"},
                      "Actual": {"Date": "2024-06-01", "Time": "10:20"},
                      "Terminal": {"Name": 2, "Gate": " a1 "}, "Status": {"Code": dep_status, "Description": "x"}},
        "Arrival": {"AirportCode": arr, "Scheduled": arr_time or {"DateTime": "2024-06-01T12:00Z"},
                    "Actual": {"DateTime": "2024-06-01T12:05Z"}, "Terminal": {"Gate": ""},
                    "Status": {"Code": "LD", "Description": "Landed"}},
        "OperatingCarrier": {"AirlineID": airline, "FlightNumber": number},
        "Equipment": {"AircraftCode": "320"},
        "Status": {"Code": "LD", "Description": "Landed"},
    }


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, load_id string, source_file string, fetched_at timestamp_ntz, "
                                       "http_status int, body string")


def _dims(spark):
    airports = spark.createDataFrame([("AAA", "Europe/Paris", 120), ("BBB", None, -300), ("CCC", None, None)],
                                     "airport string, time_zone_id string, utc_offset_minutes int")
    airlines = spark.createDataFrame([("XA",)], "airline_id string")
    return airports, airlines


def test_single_object_and_array_pages_both_unwrap(spark):
    pages = _pages(spark, [_page(1, _flight()), _page(2, [_flight(number="1"), _flight(number="2")]),
                           _page(3, None, status=404)])
    got = sorted((r.page_id, r.position) for r in fl.unwrap_flight_records(pages).collect())
    assert got == [(1, 0), (2, 0), (2, 1)]


def test_copies_with_reordered_keys_and_spaces_count_once(spark):
    one = _flight()
    reordered = dict(reversed(list(one.items())))
    text_a = json.dumps({"FlightInformation": {"Flights": {"Flight": one}}})
    text_b = json.dumps({"FlightInformation": {"Flights": {"Flight": [reordered, _flight(number="99")]}}},
                        indent=3)
    rows = [(1, "l", "f", dt.datetime(2024, 6, 2), 200, text_a), (2, "l", "f", dt.datetime(2024, 6, 3), 200, text_b)]
    records = fl.unwrap_flight_records(_pages(spark, rows))
    copies = {(r.page_id, r.position): r.copies for r in fl.document_copies(records).collect()}
    assert copies == {(1, 0): 2, (2, 1): 1}
    assert sorted((r.page_id, r.position) for r in fl.first_copies(records).collect()) == [(1, 0), (2, 1)]


def test_flatten_cleans_codes_and_converts_times(spark):
    airports, airlines = _dims(spark)
    pages = _pages(spark, [_page(1, _flight(dep=" aaa ", arr="bbb", airline=" xa"))])
    flat = fl.flatten_flights(fl.parse_flights(fl.unwrap_flight_records(pages)), airports, airlines).first()
    assert flat.reasons == []
    assert (flat.departure_airport_code, flat.arrival_airport_code, flat.operating_airline_id) == ("AAA", "BBB", "XA")
    assert flat.departure_terminal_name == "2" and flat.departure_terminal_gate == "A1"
    assert flat.arrival_terminal_gate is None
    # Paris is UTC+2 in June: 10:00 local is 08:00 UTC.
    assert flat.departure_scheduled_datetime == dt.datetime(2024, 6, 1, 8, 0)
    assert flat.arrival_scheduled_datetime == dt.datetime(2024, 6, 1, 12, 0)
    assert flat.operating_flight_nb == 12


def test_offset_and_date_only_times(spark):
    airports, airlines = _dims(spark)
    flight = _flight(dep="BBB", arr="CCC", dep_time={"Date": "2024-06-01", "Time": "10:00"},
                     arr_time={"Date": "2024-06-01"})
    pages = _pages(spark, [_page(1, flight)])
    flat = fl.flatten_flights(fl.parse_flights(fl.unwrap_flight_records(pages)), airports, airlines).first()
    # BBB has no zone but an offset of -5 h: local 10:00 is 15:00 UTC.
    assert flat.departure_scheduled_datetime == dt.datetime(2024, 6, 1, 15, 0)
    assert flat.arrival_scheduled_datetime == dt.datetime(2024, 6, 1, 0, 0)


def test_rejects_carry_every_reason(spark):
    airports, airlines = _dims(spark)
    bad = _flight(dep="ZZZ", airline="QQ", number="12a", dep_status="XX")
    no_arrival = {k: v for k, v in _flight().items() if k != "Arrival"}
    pages = _pages(spark, [_page(1, [bad, no_arrival, _flight()])])
    flat = fl.flatten_flights(fl.parse_flights(fl.unwrap_flight_records(pages)), airports, airlines)
    reasons = {r.position: r.reasons for r in flat.select("position", "reasons").collect()}
    assert reasons[0] == sorted(["unknown_departure_airport", "unknown_airline", "bad_flight_number",
                                 "bad_departure_status"])
    assert "missing_arrival" in reasons[1]
    assert reasons[2] == []
    valid, rejects = fl.split_flights(flat)
    assert valid.count() == 1 and rejects.count() == 2
    assert rejects.filter(F.col("raw").isNull()).count() == 0


def test_times_are_resolved_once(spark):
    airports, airlines = _dims(spark)
    pages = _pages(spark, [_page(1, [_flight(), {**_flight(), "Arrival": {"AirportCode": "BBB"}}])])
    flat = fl.flatten_flights(fl.parse_flights(fl.unwrap_flight_records(pages)), airports, airlines)
    delays = fl.with_delays(fl.completed_flights(flat)).select("departure_delay", "arrival_delay")
    assert [tuple(r) for r in delays.collect()] == [(20.0, -15.0)]
    assert delays._jdf.queryExecution().optimizedPlan().toString().count("convert_timezone") == 4


def test_code_of_delays_is_small_enough_for_the_jvm_to_compile(spark, odd, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        FlightData(spark, odd).delays.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # the JVM interprets longer methods
