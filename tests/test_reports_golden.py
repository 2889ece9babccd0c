"""The single-snapshot reports on a small hand-made table, order included."""

import pytest

from domlake.operators import reports
from domlake.operators.cleaning import clean, split_conformed
from domlake.schema import RAW_SCHEMA

# Made-up register rows; columns not listed are NULL.
GOLDEN = [
    # house_id, region, address, maintenance_year, square
    (1, "A", "a2", "1965", "100"),
    (2, "A", "a1", "01.06.98", "100"),
    (3, "A", "a3", "975", "1 200.5"),
    (4, "B", "b1", "2010 г.", "60"),
    (5, "B", None, "—", "60"),
    (6, "C", "c1", "1969", "—"),
    (7, None, "x1", "2026", "500"),
    (None, None, None, "—", "—"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = []
    for hid, region, address, year, square in GOLDEN:
        d = dict.fromkeys(RAW_SCHEMA.fieldNames())
        d.update(house_id=hid, region=region, address=address, maintenance_year=year, square=square)
        rows.append(tuple(d[c] for c in RAW_SCHEMA.fieldNames()))
    return clean(spark.createDataFrame(rows, RAW_SCHEMA))


ONE = ()


def test_empty_rows(cleaned):
    assert reports.count_empty_rows(cleaned, by=ONE).collect()[0].empty_rows == 1


def test_year_mean_and_median(cleaned):
    r = reports.year_stats(cleaned, by=ONE).collect()[0]
    assert (r.mean_year, r.median_year) == (1983.4, 1975.0)


def test_top_regions_order(cleaned):
    got = [(r.region, r.objects_count) for r in reports.top_regions(cleaned, by=ONE).orderBy("rank").collect()]
    assert got == [("A", 3), (None, 2), ("B", 2), ("C", 1)]


def test_region_extremes(cleaned):
    got = [tuple(r) for r in reports.region_extremes(cleaned, by=ONE).collect()]
    assert got == [("A", "a1", "a3"), ("B", None, None)]


def test_decades_in_order(cleaned):
    got = [tuple(r) for r in reports.decade_histogram(cleaned, by=ONE).orderBy("decade").collect()]
    assert got == [(1960, 2), (1970, 1), (1990, 1), (2010, 1)]


def test_ranked_top_buildings(cleaned):
    got = [tuple(r) for r in reports.ranked_top_buildings(cleaned).orderBy("rank").collect()]
    assert got == [(1, "a3"), (2, "x1"), (3, "a1"), (4, "a2")]
    assert [r.address for r in reports.top_buildings(cleaned).collect()] == ["a3", "x1", "a1", "a2"]


def test_conform_splits_rows(cleaned):
    accepted, rejected = split_conformed(cleaned)
    assert (accepted.count(), rejected.count()) == (7, 1)
    assert rejected.collect()[0].reason == "missing_id"


def test_empty_input_gives_null_stats(spark, cleaned):
    r = reports.year_stats(cleaned.limit(0), by=ONE).collect()[0]
    assert (r.mean_year, r.median_year) == (None, None)


def test_nan_area_sorts_above_infinity(spark):
    from domlake.operators.cleaning import clean as clean_rows

    rows = [(1, "R", "inf", "Infinity"), (2, "R", "nan", "NaN"), (3, "R", "one", "1")]
    raw = spark.createDataFrame(
        [tuple({"house_id": h, "region": g, "address": a, "square": s}.get(c) for c in RAW_SCHEMA.fieldNames()) for h, g, a, s in rows],
        RAW_SCHEMA,
    )
    got = reports.region_extremes(clean_rows(raw), by=ONE).collect()[0]
    assert (got.house_with_min_square, got.house_with_max_square) == ("one", "nan")
