"""Each job against its reference SQL over the same raw tables."""

import pytest

from skyway.plans import analytics, reference, requests, routes, schedules
from skyway.plans.oracles import load_oracles
from tests.compare import assert_same_rows

JOBS = {
    "watch_list": requests.watch_list,
    "status_request_grid": requests.status_request_grid,
    "status_gap_requests": requests.status_gap_requests,
    "schedule_request_grid": requests.schedule_request_grid,
    "refdata_page_ranges": requests.refdata_page_ranges,
    "refetch_plan": requests.refetch_plan,
    "fetch_status_summary": requests.fetch_status_summary,
    "table_row_counts": requests.table_row_counts,
    "dedup_schedules": schedules.dedup_schedules,
    "schedule_load": schedules.schedule_load,
    "scheduled_routes": schedules.scheduled_routes,
    "route_graph": routes.route_graph,
    "route_neighbourhood": routes.route_neighbourhood,
    "schedule_time_dimension": schedules.schedule_time_dimension,
    "schedule_rejects": schedules.schedule_rejects,
    "dim_aircraft": reference.dim_aircraft,
    "dim_airlines": reference.dim_airlines,
    "dim_cities": reference.dim_cities,
    "dim_countries": reference.dim_countries,
    "cities_per_country": reference.cities_per_country,
    "reference_data_load": reference.reference_data_load,
    "dim_names": reference.dim_names,
    "dim_languages": reference.dim_languages,
    "language_coverage": reference.language_coverage,
    "view_countries": reference.view_countries,
    "view_airlines": reference.view_airlines,
    "view_cities": reference.view_cities,
    "airport_labels": reference.airport_labels,
    "reference_rejects": reference.reference_rejects,
    "unwrap_reference_records": reference.unwrap_reference_records,
    "view_airports": reference.view_airports,
    "airports_missing_french_name": reference.airports_missing_french_name,
    "bird_strike_geocode": analytics.bird_strike_geocode,
    "bird_strike_pivot": analytics.bird_strike_pivot,
    "view_aircraft": reference.view_aircraft,
}

ORACLES = load_oracles()


def test_every_oracle_has_a_job():
    assert set(ORACLES) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_oracle(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, source_dir), source_dir, ORACLES[name])
