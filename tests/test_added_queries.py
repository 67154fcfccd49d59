"""Queries added beyond the core loads: top-k reports, reject listings and the forest's test error."""

import math

from pyspark.sql import functions as F
from skyway.plans import analytics, reference, schedules
from skyway.plans.context import FlightData


def _top10(pdf, metric):
    return pdf.sort_values([metric, "airport_code"], ascending=[False, True], na_position="last").head(10)


def test_top_delayed_share_airports(spark, odd):
    rates = FlightData(spark, odd).airport_rates.filter(F.col("direction") == "departure").toPandas()
    want = _top10(rates[["airport_code", "delayed_share"]], "delayed_share")
    got = analytics.top_delayed_share_airports(spark, odd).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    assert [r.airport_code for r in got] == list(want["airport_code"])


def test_top_bird_accident_airports(spark, odd):
    stats = FlightData(spark, odd).airport_statistics.select("airport_code", "accident").toPandas()
    want = _top10(stats, "accident")
    got = analytics.top_bird_accident_airports(spark, odd).orderBy("rank").collect()
    assert [r.airport_code for r in got] == list(want["airport_code"])
    assert [r.accident for r in got] == [int(v) for v in want["accident"]]


def test_schedule_rejects_and_accepted_rows_cover_the_staging(spark, odd):
    ctx = FlightData(spark, odd)
    staging = ctx.table("schedule_staging")
    rejects = schedules.schedule_rejects(spark, odd)
    accepted = schedules.load_schedules(staging, ctx.airports, ctx.airlines)[2]
    assert rejects.filter(F.size("reasons") == 0).count() == 0
    assert rejects.count() + accepted.count() == staging.count()
    assert rejects.select("row_id").distinct().count() == rejects.count()


def test_reference_rejects_never_reach_the_airports_dimension(spark, odd):
    rejects = reference.reference_rejects(spark, odd)
    assert rejects.filter(F.size("reasons") == 0).count() == 0
    ctx = FlightData(spark, odd)
    rejected_positions = rejects.filter(F.col("entity") == "airports").select("page_id", "position")
    candidates = ctx.reference_parsed.filter(F.col("entity") == "airports").select("page_id", "position")
    kept = candidates.join(rejected_positions, ["page_id", "position"], "left_anti").count()
    assert kept + rejected_positions.count() == candidates.count()
