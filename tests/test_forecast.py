"""Delay forecasts: no worse than the mean on flights not learnt from, and defined for unknown airports."""

import random

import pytest
from pyspark.sql import functions as F

from skyway.operators import forecast as fc
from skyway.plans.schedules import schedule_delay_forecast, schedule_load
from skyway.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_held_out_error_is_no_worse_than_the_mean(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    found = schedule_delay_forecast(spark, source_dir)
    held = Warehouse.for_source(spark, source_dir).read("business", "delay_forecast_check").toPandas()
    assert held["predicted_delay"].notna().all() and len(held) > 50
    error = ((held["departure_delay"] - held["predicted_delay"]) ** 2).mean()
    assert error <= held["departure_delay"].var(ddof=0)  # the held-out mean itself is the best constant
    assert found.count() == schedule_load(spark, source_dir).count()
    assert found.where("predicted_delay is null or isnan(predicted_delay)").isEmpty()
    same = found.groupBy("departure_date_idx", "departure_airport_code", "arrival_airport_code", "airline_code")
    assert same.agg(F.count_distinct("predicted_delay").alias("n")).where("n > 1").isEmpty()


def test_effects_are_found_and_noise_is_not(spark):
    rng = random.Random(9)
    rows = [(rng.choice("AB"), rng.choice("XYZ"), rng.choice("KLMN"), rng.randrange(24), rng.randrange(7)) for _ in range(3000)]
    rows = [(*r, 10.0 + 20 * (r[0] == "A") + 3 * (r[3] > 12) + rng.gauss(0, 5)) for r in rows]
    past = spark.createDataFrame(rows, "departure_airport_code string, arrival_airport_code string, airline_code string, hour int, weekday int, delay double")
    mean, effects = fc.learn_delays(past, "delay")
    new = spark.createDataFrame([("A", "X", "K", 20, 1), ("B", "X", "K", 2, 1), ("Q", None, "?", None, None)], ", ".join(f"{n} {t}" for n, t in past.dtypes[:-1]))
    late, early, unknown = (r["forecast"] for r in fc.forecast(new, mean, effects).orderBy("departure_airport_code").collect())
    assert late == pytest.approx(33, abs=1.5) and early == pytest.approx(10, abs=1.5) and unknown == pytest.approx(mean)
    no_past = fc.learn_delays(past.limit(0), "delay")
    assert no_past == (0.0, [])
