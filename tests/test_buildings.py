"""Building histories, shared ids, the housing stock and mart repairs on small made-up registers."""

import datetime

import pytest
from pyspark.sql import functions as F

from domlake.functions.cleaning import parse_grouped_double
from domlake.operators import reports
from domlake.operators.history import house_versions
from domlake.operators.same_buildings import same_buildings
from domlake.plans import load_jobs
from domlake.schema import CLEAN_SCHEMA, MART_SCHEMA


def day(n):
    return datetime.date(2026, 12, n)


def register(spark, rows):
    """Cleaned rows from (day, values) pairs; values that are not named are NULL."""
    names = CLEAN_SCHEMA.fieldNames()
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in CLEAN_SCHEMA)}, snapshot_date date"
    return spark.createDataFrame([(*[values.get(c) for c in names], day(n)) for n, values in rows], schema)


def test_versions_end_with_gaps_and_changes(spark):
    old, new, nan = {"house_id": 1, "region": "A"}, {"house_id": 1, "region": "B"}, {"house_id": 2, "square": float("nan")}
    rows = register(spark, [
        (1, old), (1, old), (2, old), (3, old), (3, new), (4, old), (5, new), (7, new), (8, old),
        (1, nan), (2, nan),
        (4, {"house_id": 3, "region": "A"}), (4, {"house_id": 3}),
    ])
    days = spark.createDataFrame([(day(n),) for n in range(1, 9)], "snapshot_date date")
    versions, conflicts = house_versions(rows, days)
    got = sorted((r.house_id, r.valid_from.day, r.valid_to.day, r.region, r.is_current) for r in versions.collect())
    assert got == [(1, 1, 4, "A", False), (1, 5, 5, "B", False), (1, 7, 7, "B", False), (1, 8, 8, "A", True), (2, 1, 2, None, False)]
    assert sorted((r.house_id, r.snapshot_date.day, r.n_rows) for r in conflicts.collect()) == [(1, 3, 2), (3, 4, 2)]


def test_a_version_is_current_if_only_conflicts_follow(spark):
    rows = register(spark, [(1, {"house_id": 1}), (2, {"house_id": 1}), (2, {"house_id": 1, "region": "A"})])
    assert [r.is_current for r in house_versions(rows, rows)[0].collect()] == [True]


def test_shared_addresses_chain_ids_together(spark):
    place = lambda house, region, town, address: (1, {"house_id": house, "region": region, "locality_name": town, "address": address})
    chain = [place(house, "r", "t", f"street {n}") for n in range(20) for house in (100 - n, 99 - n)]
    rows = register(spark, chain + [
        place(5, "Орёл", "город", " ул.  Мира"), place(7, "ОРЕЛ", "Город", "ул. мира"), place(7, "ОРЕЛ", "Город", "ул. мира"),
        place(1, None, "t", "a"), place(2, None, "t", "a"), place(3, " ", "t", "a"), place(4, " ", "t", "a"), place(6, "r", "t", "alone"),
    ])
    got = {tuple(r) for r in same_buildings(rows).collect()}
    assert got == {(n, 80, 21) for n in range(80, 101)} | {(5, 5, 2), (7, 5, 2)}
    assert same_buildings(rows.limit(0)).count() == 0


def test_housing_stock_adds_up(spark):
    rows = register(spark, [
        (1, {"region": "A", "locality_name": "x", "square": 100.0, "population": 4}),
        (1, {"region": " a", "locality_name": "X", "square": 50.0}),
        (1, {"region": "A", "locality_name": None, "square": float("nan"), "population": 6}),
        (1, {"region": None, "square": float("inf"), "population": 0}),
        (1, {"region": None, "square": 30.0, "population": 0}),
    ])
    got = {tuple(r)[1:] for r in reports.housing_stock(rows).collect()}
    assert got == {
        ("country", None, None, 5, 180.0, 10, 32.5),
        ("region", "a", None, 3, 150.0, 10, 25.0),
        ("region", None, None, 2, 30.0, 0, None),
        ("locality", "a", "x", 2, 150.0, 4, 25.0),
        ("locality", "a", None, 1, None, 6, None),
        ("locality", None, None, 2, 30.0, 0, None),
    }


def test_most_residents_first(spark):
    house = lambda n, address, people: (1, {"house_id": n, "region": "A", "address": address, "population": people})
    rows = register(spark, [house(1, "b", 5), house(1, "a", 5), house(1, "0", 4), house(2, None, 5), house(3, "a", 5), house(4, "z", 9), house(5, "z", None)])
    got = [tuple(r)[2:] for r in reports.top_houses_by_population(rows, 3).orderBy("rank").collect()]
    assert got == [(1, 4, "z", 9), (2, 2, None, 5), (3, 1, "a", 5)]


def test_repair_removes_repeats_within_a_day(spark, tmp_path):
    row = lambda house, n, area=None: tuple({"house_id": house, "run_date": day(n), "square": area}.get(c) for c in MART_SCHEMA.fieldNames())
    nan = float("nan")
    rows = [row(1, 1), row(1, 1), row(1, 2), row(2, 1, nan), row(2, 1, nan), row(2, 1, 3.0)]
    spark.createDataFrame(rows, MART_SCHEMA).write.parquet(f"{tmp_path}/house_mart.parquet")
    repaired = load_jobs.mart_repair(spark, str(tmp_path))
    assert sorted((r.house_id, r.run_date.day, str(r.square)) for r in repaired.collect()) == [
        (1, 1, "None"), (1, 2, "None"), (2, 1, "3.0"), (2, 1, "nan"),
    ]


@pytest.mark.parametrize("text, area", [
    ("1 234.50", 1234.5), ("1.5d", 1.5), ("0x1.8p3", 12.0), ("\t7\r\n", 7.0), ("-INF", float("-inf")), (".5", 0.5),
    ("1,5", None), ("1\u00a0000", None), ("", None), ("—", None), ("0x18", None), ("five", None),
])
def test_areas_read_as_a_cast_reads_them(spark, text, area):
    assert spark.createDataFrame([(text,)], "t string").select(parse_grouped_double(F.col("t"))).first()[0] == area
