"""Airport and delay analytics against brute-force pandas/numpy computations.

The flight chain (records -> flights -> delays -> features) runs on Spark; the
small result over the odd-rows tables is collected and every aggregation is
recomputed by hand, so each operator is checked on nulls, repeats and ties.
"""

import math

import numpy as np
import pandas as pd
import pytest

from skyway.operators import airports as ap
from skyway.plans.context import FlightData


@pytest.fixture(scope="module", params=["odd", "sf001"])
def ctx(spark, request):
    return FlightData(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def features(ctx):
    return ctx.features


@pytest.fixture(scope="module")
def features_pd(features):
    return features.toPandas()


@pytest.fixture(scope="module")
def movements_pd(ctx):
    return ctx.movements.toPandas()


def _close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= tol * max(1.0, abs(b))


def test_features_are_one_row_per_completed_flight(ctx, features):
    assert features.count() == ctx.delays.count() > 0


def test_airport_traffic(ctx, movements_pd):
    got = {(r.airport_code, r.direction): r for r in ap.airport_traffic(ctx.movements).collect()}
    for (code, direction), g in movements_pd.groupby(["airport_code", "direction"], dropna=False):
        r = got[(code, direction)]
        assert r.flights == len(g)
        assert r.delayed_flights == int(g["on_time"].eq(False).sum())
        assert r.first_actual == g["actual"].min() and r.last_actual == g["actual"].max()
    assert len(got) == movements_pd.groupby(["airport_code", "direction"], dropna=False).ngroups


def test_delay_statistics(ctx, movements_pd):
    got = {(r.airport_code, r.direction): r for r in ap.delay_statistics(ctx.movements).collect()}
    for (code, direction), g in movements_pd.groupby(["airport_code", "direction"], dropna=False):
        d = g["delay"].dropna().to_numpy()
        r = got[(code, direction)]
        assert _close(r.delay_min, d.min()) and _close(r.delay_max, d.max())
        assert _close(r.delay_q1, float(np.quantile(d, 0.25))) and _close(r.delay_q3, float(np.quantile(d, 0.75)))
        assert _close(r.delay_mean, d.mean())
        assert _close(r.delay_std, float(np.std(d, ddof=1)) if len(d) > 1 else None)


def test_top_airports_orders_by_metric_then_code(ctx):
    stats = ctx.airport_statistics
    rows = stats.select("airport_code", "departure_delayed_flights").toPandas()
    rows = rows.sort_values(["departure_delayed_flights", "airport_code"], ascending=[False, True],
                            na_position="last").head(10)
    got = ap.top_airports(stats, "departure_delayed_flights", 10).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(rows) + 1))
    assert [r.airport_code for r in got] == list(rows["airport_code"])
