"""States of flights over repeated fetches, recomputed row by row from the same sightings."""

import itertools

import pytest
from skyway.operators.flights import FLIGHT_COLUMNS
from skyway.plans import reference
from skyway.plans.context import FlightData


def test_watched_airports_view(spark, odd):
    view = {r["airport"]: r for r in reference.view_airports(spark, odd).collect()}
    listed = {(r["iata"] or "").strip() for r in FlightData(spark, odd).table("watch_airports").collect()}
    found = reference.watched_airports_view(spark, odd).collect()
    assert found and sorted(found) == sorted(view[a] for a in listed & set(view))
