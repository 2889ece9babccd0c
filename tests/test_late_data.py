"""Late and replaced data: daily runs over a growing inbox, and what they change.  All archives are made up for the tests."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from domlake.operators.cleaning import clean, live_rows, mart_rows
from domlake.plans import inbox_runs, quality_jobs, report_jobs
from domlake.plans.tables import live, snapshots
from domlake.schema import MART_SCHEMA
from domlake.sources.mart import create_mart, read_mart
from domlake.sources.stage import read_stage_days
from test_odd_arrivals import csv_of, folder, zipped


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def day(n):
    return date(2026, 12, n)


def delivery(name, snapshot, received, content):
    return f"inbox/{name}.zip", day(snapshot), datetime(2026, 12, received, 10), content


def test_late_replacing_and_emptying_archives_correct_earlier_days(spark):
    rows = [
        delivery("a", 1, 1, zipped("a.csv", csv_of(1, 2, -5))),
        delivery("b", 1, 1, zipped("b.csv", csv_of(3))),
        delivery("broken", 1, 1, b"no archive"),
        delivery("late", 1, 2, zipped("_c.csv", csv_of(4, 4))),
        delivery("next", 2, 2, zipped("a.csv", csv_of(1))),
        delivery("replacing", 1, 3, zipped("a.csv", csv_of(7))),
        delivery("folder", 2, 3, zipped("data/")),
        delivery("emptying", 2, 4, zipped("a.csv", csv_of())),
    ]
    inbox = spark.createDataFrame(rows, "archive_path string, snapshot_date date, received_at timestamp, content binary")
    lake = folder()
    mart = f"{lake}/mart"
    create_mart(spark, mart)
    runs = [row for n in (1, 2, 3, 4) for row in inbox_runs.run_inbox_day(spark, inbox, lake, mart, day(n))]
    assert runs == [
        (day(1), day(1), 3, 1, 3, 1, 3),
        (day(2), day(1), 1, 0, 5, 1, 6),
        (day(2), day(2), 1, 0, 1, 0, 6),
        (day(3), day(1), 1, 0, 4, 0, 5),
        (day(3), day(2), 1, 1, 1, 0, 5),
        (day(4), day(2), 1, 0, 0, 0, 4),
    ]
    assert sorted((r.run_date, r.house_id) for r in read_mart(spark, mart).collect()) == [(day(1), i) for i in (3, 4, 4, 7)]
    assert sorted((r.stage_date, r.house_id) for r in read_stage_days(spark, lake).collect()) == [(day(1), i) for i in (3, 4, 4, 7)]
    # The same run again changes nothing.
    assert inbox_runs.run_inbox_day(spark, inbox, lake, mart, day(4)) == runs[-1:]


def test_columns_whose_type_drifted(spark):
    cleaned = [(i, 1.5, None, 1980, float("nan"), 3, str(i), "1e3" if i else "7", "-12345678901", None, 9.0, "x", day(1 + i // 2)) for i in range(3)]
    rows = spark.createDataFrame(cleaned, MART_SCHEMA).withColumnRenamed("run_date", "snapshot_date")
    days = spark.createDataFrame([(day(1),), (day(3),)], "snapshot_date date")
    found = defaultdict(dict)
    for r in inbox_runs.type_drift(rows, days).collect():
        found[r.snapshot_date][r.name] = r.inferred_type
    assert found[day(1)] == {"longitude": "string", "region": "int", "locality_name": "double", "address": "bigint"}
    numbers = {"house_id", "latitude", "longitude", "maintenance_year", "square", "population", "communal_service_id"}
    assert found[day(3)] == dict.fromkeys(numbers, "string")


def test_mart_differences_equal_two_whole_marts(spark, tables):
    rows = snapshots(spark, tables)
    per_day = lambda df: Counter(tuple(map(str, r)) for r in mart_rows(clean(live_rows(df))).collect())
    rebuilt, daily = per_day(rows), Counter()
    for (d,) in rows.select("snapshot_date").distinct().collect():
        in_time = rows.where(F.col("loaded_at") < F.lit(datetime.combine(d + timedelta(1), datetime.min.time())))
        daily += Counter({k: n for k, n in per_day(in_time).items() if k[-1] == str(d)})
    houses = {(k[-1], k[0]) for k in rebuilt | daily if rebuilt[k] != daily[k]}
    count = lambda mart, house: sum(n for k, n in mart.items() if (k[-1], k[0]) == house)
    found = {(str(r.run_date), str(r.house_id)): (r.n_daily, r.n_rebuilt) for r in quality_jobs.mart_differences(spark, tables).collect()}
    assert found and found == {house: (count(daily, house), count(rebuilt, house)) for house in houses}


def test_houses_of_spans_come_close_to_the_exact_number(spark, tables):
    houses = defaultdict(set)
    for r in live(spark, tables).select("snapshot_date", "region", "house_id").distinct().collect():
        houses[r.snapshot_date, r.region].add(r.house_id)
    exact = defaultdict(set)
    days = sorted({d for d, _ in houses})
    for first in days:
        for last in days:
            for (d, region), ids in houses.items():
                if first <= d <= last:
                    exact[first, last, region] |= ids - {None}
    found = {(r.first_day, r.last_day, r.region): r.n_houses for r in report_jobs.distinct_houses_by_span(spark, tables).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(n - len(exact[k])) <= 0.05 * len(exact[k]) for k, n in found.items())
