"""What is known of buildings: values that deliveries change, and estimates of unknown areas.  All rows are made up for the tests."""

import math
import os
from datetime import date
from statistics import median

import pytest
from pyspark.sql import functions as F

from domlake.operators.estimates import estimate_areas
from domlake.operators.history import changes_since_last_row
from domlake.plans import delivery_jobs, quality_jobs
from domlake.schema import MART_SCHEMA

HOUSES = "house_id long, square double, population int, region string, locality_name string"


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def day(n):
    return date(2026, 12, n)


def test_changes_since_the_last_row(spark):
    def row(house, n, **values):
        return tuple({"house_id": house, "run_date": day(n), **values}.get(name) for name in MART_SCHEMA.names)

    nan = float("nan")
    rows = [
        row(1, 1, region="a", square=nan), row(1, 1, region="a", square=nan), row(1, 5, region="b", square=nan, population=3),
        row(2, 1, region="a"), row(2, 4, region="b"), row(2, 4, region="c"), row(2, 5),
        row(3, 5, region="a"), row(4, 5, region="a"), row(4, 6, region="a", address=""),
        row(5, 1, region="a"), row(5, 5, region="b"), row(5, 5, region="a"), row(5, 6, region="x"),
    ]
    days = spark.createDataFrame([(day(5),), (day(6),), (day(6),), (day(7),)], "run_date date")
    changes, conflicts = changes_since_last_row(spark.createDataFrame(rows, MART_SCHEMA), days)
    assert {(r.run_date.day, r.house_id, r.name, r.change, r.previous_date.day, r.previous_value, r.delivered_value) for r in changes.collect()} == {
        (5, 1, "region", "changed", 1, "a", "b"), (5, 1, "population", "added", 1, None, "3"), (5, 2, "region", "lost", 1, "a", None),
        (6, 4, "address", "added", 5, None, ""), (6, 5, "region", "changed", 1, "a", "x"),
    }
    assert {(r.house_id, r.run_date.day, r.n_rows) for r in conflicts.collect()} == {(2, 4, 2), (5, 5, 2)}


def test_deliveries_change_each_value_once(spark, tables):
    found = delivery_jobs.delivery_changes(spark, tables).collect()
    delivered = {r.snapshot_date for r in spark.read.parquet(f"{tables}/house_deliveries.parquet").select("snapshot_date").collect()}
    assert found and len({(r.snapshot_date, r.house_id, r.name) for r in found}) == len(found)
    assert all(r.snapshot_date in delivered and r.previous_date < r.snapshot_date and r.previous_value != r.delivered_value for r in found)


def test_a_known_area_has_no_part_in_its_estimate(spark):
    rows = [(i, 30.0 * (i % 9 + 1), i % 9 + 1, "r" if i % 2 else None, f"l{i % 3}") for i in range(60)]
    odd = [(60, None, None, None, None), (61, float("nan"), 0, "r", "l1"), (62, float("inf"), -1, "", ""), (63, -5.0, 4, "r", "l1"), (64, 0.0, 4, "r", "l1")]
    estimates = lambda rows: {r.house_id: r.estimated_square for r in estimate_areas(spark.createDataFrame(rows, HOUSES)).collect()}
    found = estimates(rows + odd)
    assert len(found) == 65 and all(0 < x < float("inf") for x in found.values())
    for area in (1e300, None):
        other = estimates([*odd, (7, area, *rows[7][2:]), *reversed(rows[:7] + rows[8:])])
        assert other[7] == found[7] and other[16] != found[16]
    assert estimates([(1, 80.0, 2, "r", "l")])[1] == pytest.approx(50)
    assert estimate_areas(spark.createDataFrame([], HOUSES)).count() == 0


def test_estimates_come_closer_than_the_median_area(spark, tables):
    found = quality_jobs.missing_area_estimates(spark, tables).where(F.col("square").isNotNull()).collect()
    usual = median(r.square for r in found)
    error = lambda guess: median(abs(math.log(guess(r) / r.square)) for r in found)
    assert error(lambda r: r.estimated_square) <= 0.5 * error(lambda r: usual)
