"""The search for the nearest other address equals a comparison of all pairs."""

import math
import random

import pytest

from domlake.operators.nearest import EARTH_RADIUS, nearest_other_address

SCHEMA = "house_id bigint, latitude double, longitude double, region string, locality_name string, address string"


def metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a[1:3], *b[1:3]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return math.floor(2 * EARTH_RADIUS * math.asin(math.sqrt(min(h, 1.0))) + 0.5)


def all_pairs(houses):
    best = {a[0]: min(((metres(a, b), b[0]) for b in houses if b[5] != a[5]), default=None) for a in houses}
    return {(house, found[1], found[0]) for house, found in best.items() if found}


def answer(spark, houses, **options):
    return sorted(tuple(r) for r in nearest_other_address(spark.createDataFrame(houses, SCHEMA), **options).collect())


@pytest.mark.parametrize("crowd", [2, 64])
def test_equals_all_pairs(spark, crowd):
    pick = random.Random(5)
    spots = [(55.75, 37.61), (55.7501, 37.61), (-12.5, 179.99999), (-12.5, -179.99999), (90.0, 10.0), (89.9999, -170.0), (0.0, 5.0), (-33.0, -70.0)]
    houses = [(n, *pick.choice(spots), "r", "t", f"a{pick.randrange(6)}") for n in range(60)]
    # One address spread over many positions, with others only at its edge.
    houses += [(100 + n, 60 + n / 1e4, 30 + (n % 7) / 1e4, "r", "t", "wide") for n in range(80)]
    houses += [(300 + n, 60.01, 30.0 + n, "r", "t", f"edge {n}") for n in range(3)]
    houses += [(400 + n, pick.uniform(50, 51), pick.uniform(40, 41), "r", "t", f"b{n // 2}") for n in range(60)]
    assert answer(spark, houses, crowd=crowd) == sorted(all_pairs(houses))


def test_who_takes_part(spark):
    houses = [
        (1, 50.0, 40.0, "Орёл", "t", "ул.  Мира"), (2, 50.0, 40.0, "ОРЕЛ", "t", "ул. мира"),
        (3, 0.0, 0.0, "r", "t", "x"), (4, None, 40.0, "r", "t", "x"), (5, 50.0, 181.0, "r", "t", "x"), (6, float("nan"), 40.0, "r", "t", "x"),
        (7, 50.0, 40.0, None, "t", "x"), (8, 50.0, 40.0, "r", " ", "x"),
    ]
    assert answer(spark, houses) == []
    assert answer(spark, [*houses, (9, -50.0, -140.0, "r", "t", "x")]) == [(1, 9, 20015087), (2, 9, 20015087), (9, 1, 20015087)]
