"""Airport profiles and flight delays on small rows made up for these tests."""

from datetime import datetime, timedelta

import pytest

from skyway.operators import airports, flights

MONDAY = datetime(2026, 5, 4)
MOVEMENTS = ("airport_code string, direction string, terminal_name string, gate string, scheduled timestamp, actual timestamp, "
             "delay double, on_time boolean")


def at(hour, minute=0):
    return MONDAY + timedelta(hours=hour, minutes=minute)


@pytest.fixture(scope="module")
def movements(spark):
    return spark.createDataFrame([
        ("AAA", "departure", "1", "A1", at(8), at(8, 10), 10.0, True),
        ("AAA", "departure", "1", "A2", at(9), at(9, 40), 40.0, False),
        ("AAA", "arrival", "2", "A1", at(10), at(10), 0.0, True),
        ("AAA", "departure", "", None, at(11), at(11, 20), 20.0, False),
        ("BBB", "arrival", None, "", at(7), at(7, 5), 5.0, True)], MOVEMENTS)


def test_facilities_count_each_name_once(movements):
    found = {r["airport_code"]: tuple(r)[1:] for r in airports.facility_counts(movements).collect()}
    assert found == {"AAA": (2, 2, 1.0), "BBB": (None, None, None)}
    names = {r["airport_code"]: tuple(r)[1:] for r in airports.facility_lists(movements).collect()}
    assert names == {"AAA": (["1", "2"], ["A1", "A2"]), "BBB": ([], [])}


def test_profile_keeps_airports_without_names_or_bird_strikes(spark, movements):
    birds = spark.createDataFrame([("AAA", 3, 0, 1, 0)], "airport_code string, accident int, incident int, report int, crash int")
    names = spark.createDataFrame([("AAA", "Alpha", 1.5, 2.5)], "airport string, airport_name_en string, latitude double, longitude double")
    found = {r["airport_code"]: r for r in airports.airport_statistics(movements, birds, names).collect()}
    a, b = found["AAA"], found["BBB"]
    assert (a["departure_flights"], a["departure_delayed_flights"], a["arrival_flights"], a["accident"]) == (3, 2, 1, 3)
    assert (a["departure_first_actual"], a["departure_last_actual"]) == (at(8, 10), at(11, 20))
    assert (a["departure_delay_q1"], a["departure_delay_q3"], a["departure_delay_std"]) == (15.0, 30.0, pytest.approx(15.2752523))
    assert (b["airport_name_en"], b["departure_flights"], b["departure_delay_mean"], b["accident"]) == (None, 0, None, 0)


def test_missing_facilities_are_filled_before_rates(spark):
    def row(code, terminals, gates, ratio, flights_, days):
        return (code, terminals, gates, ratio, flights_, 5, at(0), at(24 * days), 0, 0, None, None, 2, 0, 0)
    profile = spark.createDataFrame(
        [row("AAA", 2, 6, 3.0, 20, 10), row("BBB", 2, None, None, 20, 10), row("CCC", None, 3, None, 20, 0), row("DDD", 1, 1, 1.0, 20, 5)],
        "airport_code string, terminals long, gates long, gates_per_terminal double, departure_flights long, departure_delayed_flights long, "
        "departure_first_actual timestamp, departure_last_actual timestamp, arrival_flights long, arrival_delayed_flights long, "
        "arrival_first_actual timestamp, arrival_last_actual timestamp, accident long, incident long, crash long")
    filled = {r["airport_code"]: (r["terminals_imputed"], r["gates_per_terminal_imputed"], r["gates_imputed"])
              for r in airports.impute_facilities(profile).collect()}
    assert filled == {"AAA": (2, 3, 6), "BBB": (2, 2, 4), "CCC": (2, 2, 3), "DDD": (1, 1, 1)}
    rates = {r["airport_code"]: r for r in airports.airport_rates(profile).collect()}
    assert {r["direction"] for r in rates.values()} == {"departure"}  # nobody arrives
    b, c = rates["BBB"], rates["CCC"]
    assert (b["flights_per_day"], b["flights_per_day_per_gate"], b["flights_per_day_per_terminal"]) == (2.0, 0.5, 1.0)
    assert (b["accident_per_flight"], b["delayed_share"]) == (0.1, 0.25)
    assert (c["flights_per_day"], c["flights_per_day_per_gate"], c["delayed_share"]) == (None, None, 0.25)


def test_arrival_delay_is_net_of_a_late_departure_only(spark):
    rows = [(1, at(10), at(10, 20), at(12), at(12, 50)), (2, at(10), at(9, 55), at(12), at(12, 10)), (3, at(23, 50), at(24, 5), at(26), at(26))]
    found = {r["id"]: r for r in flights.with_delays(spark.createDataFrame(
        rows, "id int, departure_scheduled_datetime timestamp, departure_actual_datetime timestamp, "
              "arrival_scheduled_datetime timestamp, arrival_actual_datetime timestamp")).collect()}
    assert [(r["departure_delay"], r["arrival_delay"]) for _, r in sorted(found.items())] == [(20, 30), (-5, 10), (15, -15)]
    assert [(r["departure_on_time"], r["arrival_on_time"]) for _, r in sorted(found.items())] == [(False, False), (True, True), (False, True)]
    assert (found[3]["departure_weekday"], found[3]["departure_hour"]) == (1, pytest.approx(5 / 60))


def test_first_flights_break_ties_by_airline_and_number(spark):
    rows = [("AAA", at(9), "LH", 2, "x"), ("AAA", at(8), "LH", 9, "y"), ("AAA", at(9), "LH", 1, "z"), ("BBB", at(5), "AF", 1, "w")]
    delays = spark.createDataFrame([(*r, "CCC", 0.0, True) for r in rows],
                                   "departure_airport_code string, departure_scheduled_datetime timestamp, operating_airline_id string, "
                                   "operating_flight_nb int, record_key string, arrival_airport_code string, departure_delay double, "
                                   "departure_on_time boolean")
    found = sorted((r["airport_code"], r["rank"], r["operating_flight_nb"]) for r in airports.first_flights_per_airport(delays).collect())
    assert found == [("AAA", 1, 9), ("AAA", 2, 1), ("BBB", 1, 1)]
    assert airports.first_flights_per_airport(delays, 1, ["BBB"]).count() == 1
