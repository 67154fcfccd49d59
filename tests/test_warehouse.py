"""Tables of the warehouse over reruns, and what loads write there."""

import json

import pytest
from skyway.plans.rebuild import warehouse_rebuild
from skyway.plans.reference import view_airports
from skyway.plans.schedules import schedule_load
from skyway.warehouse import Warehouse


def test_versions_replace_and_add(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        warehouse.read("norm", "t")
    warehouse.write(spark.range(3), "norm", "t")
    old = warehouse.read("norm", "t")
    warehouse.write(old.limit(1), "norm", "t")  # replaces the table it reads
    warehouse.write(spark.range(10, 12), "norm", "t", append=True)
    assert warehouse.read("norm", "t").count() == 3 and {r[0] for r in old.collect()} == {0, 1, 2}
    assert warehouse.publish(spark.range(0), "norm", "t").count() == 0


def test_rebuild_twice_gives_the_same_tables(spark, odd):
    first = {tuple(r) for r in warehouse_rebuild(spark, odd).collect()}
    warehouse = Warehouse.for_source(spark, odd)
    assert len(first) == 15 and sorted(layer for _, layer, _ in first).count("normalized") == 10
    assert {tuple(r) for r in warehouse_rebuild(spark, odd).collect()} == first
    counts = {name: count for name, _, count in first}
    assert counts["schedule_load"] == schedule_load(spark, odd).count() > 0
    assert counts["reference_data_load"] == view_airports(spark, odd).count() == warehouse.read("norm", "reference_data_load").count()
