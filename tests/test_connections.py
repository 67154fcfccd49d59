"""Journeys and missed changes against plain searches over all flights, which are made up for the test."""

import datetime as dt
import random

from skyway.operators import connections as co

START = dt.datetime(2024, 7, 1)


def test_earliest_arrivals_equal_a_search_over_all_flights(spark):
    rng = random.Random(6)
    flights = []
    for _ in range(150):
        src, dst = rng.sample("ABCDEF", 2)
        leaves = START + dt.timedelta(minutes=30 * rng.randrange(240))
        flights.append((f"{leaves:%Y%m%d%H%M%S}", src, f"{leaves + dt.timedelta(minutes=30 * rng.randrange(-2, 12)):%Y%m%d%H%M%S}", dst))
    requests = [(i, *rng.sample("ABCDEF", 2), i % 5) for i in range(12)] + [(20, "A", "A", 3), (21, "A", "Q", 3), (22, " b", "C ", 4)]
    wanted = {}

    def fly(request, day, at, ready, legs, route):
        number, origin, destination, max_legs = request
        for leaves, src, arrives, dst in flights if legs < max_legs else ():
            leaves, arrives = (dt.datetime.strptime(t, "%Y%m%d%H%M%S") for t in (leaves, arrives))
            if src != at or dst == origin or (ready and leaves < ready):
                continue
            key = (number, day or leaves.date())
            if dst == destination:
                wanted.setdefault(key, []).append((arrives, legs + 1, f"{route}->{dst}"))
            else:
                fly(request, key[1], dst, arrives + dt.timedelta(hours=1), legs + 1, f"{route}->{dst}")
    for number, origin, destination, max_legs in requests:
        origin, destination = origin.strip().upper(), destination.strip().upper()
        if origin != destination:
            fly((number, origin, destination, min(max_legs, 3)), None, origin, None, 0, origin)
    schedules = spark.createDataFrame(flights, "departure_date_idx string, departure_airport_code string, "
                                               "arrival_date_idx string, arrival_airport_code string")
    table = spark.createDataFrame([(*r[:3], min(r[3], 3)) for r in requests], "request_id bigint, origin string, destination string, max_legs int")
    found = {(r[0], r[1]): (r[2], r[3], r[4]) for r in co.earliest_connections(schedules, table).collect()}
    assert {k: v[:2] for k, v in found.items()} == {k: min(v)[:2] for k, v in wanted.items()}
    assert len(found) > 20 and all(v in wanted[k] for k, v in found.items())


def test_missed_changes_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)

    def at(minute):
        return START + dt.timedelta(minutes=minute)
    flights = []
    for _ in range(250):
        src, dst = rng.sample("ABCD", 2)
        leaves = 10 * rng.randrange(300)
        lands = leaves + 10 * rng.randrange(3, 20)
        flights.append((src, dst, at(leaves), at(leaves + rng.randrange(90)), at(lands), at(lands + rng.randrange(-9, 120))))
    counts = {}
    for src, here, _, _, due, landed in flights:
        for again, dst, leaves, left, _, _ in flights:
            if again == here and dst != src and dt.timedelta(hours=1) <= leaves - due <= dt.timedelta(hours=4):
                planned, missed = counts.get(here, (0, 0))
                counts[here] = planned + 1, missed + (left - landed < dt.timedelta(minutes=30))
    table = spark.createDataFrame(flights, "departure_airport_code string, arrival_airport_code string, departure_scheduled_datetime timestamp_ntz, "
                                           "departure_actual_datetime timestamp_ntz, arrival_scheduled_datetime timestamp_ntz, arrival_actual_datetime timestamp_ntz")
    found = {r[0]: (r[1], r[2]) for r in co.missed_connections(table).collect()}
    assert found == counts and all(missed for _, missed in counts.values())
