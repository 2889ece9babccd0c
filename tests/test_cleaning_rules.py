"""The cleaning rules on hand-made values, with ANSI mode on and off."""

import pytest

from domlake.functions.cleaning import (
    PLACEHOLDER,
    normalize_year,
    null_if_placeholder,
    parse_grouped_double,
    parse_grouped_int,
    parse_unsigned_decimal,
    range_pattern,
    year_from_short_date,
    year_from_truncated,
    year_in_text,
    year_rule,
)

NBSP = "\u00a0"

YEARS = [
    ("1800", 1800),
    ("2025", 2025),
    ("1799", None),
    ("2026", None),
    ("1987 г.", 1987),
    ("1965-2005", 1965),
    ("1700-1850", 1850),
    ("119750", 1975),
    ("01.06.1998", 1998),
    ("01.06.00", 2000),
    ("01.06.24", 2024),
    ("01.06.25", 1925),
    ("99.99.50", 1950),
    ("15.03.2027", 2020),
    ("01.06.975", 1997),
    ("1.6.98", None),
    ("950", 1950),
    ("949", None),
    ("2958", 1958),
    (PLACEHOLDER, None),
    ("нет данных", None),
    ("", None),
    (None, None),
    ("١٩٧٥", None),  # Arabic-Indic digits are not ASCII digits
]

NUMBERS = [
    # text, area, residents, service id
    ("42", 42.0, 42, 42.0),
    ("007", 7.0, 7, 7.0),
    ("12.7", 12.7, 12, 12.7),
    ("12.", 12.0, 12, None),
    (".5", 0.5, None, None),
    ("1 234.50", 1234.5, 1234, None),
    (f"1{NBSP}200", None, None, None),
    ("12,5", None, None, None),
    ("-5", -5.0, -5, None),
    ("70 000", 70000.0, 70000, None),
    ("1e3", 1000.0, None, None),
    ("0.7e3", 700.0, None, None),
    ("3000000000", 3000000000.0, None, 3000000000.0),
    ("Infinity", float("inf"), None, None),
    (PLACEHOLDER, None, None, None),
    ("нет", None, None, None),
    ("", None, None, None),
    ("   ", None, None, None),
    ("1.5d", 1.5, None, None),
    ("0x1p3", 8.0, None, None),
    ("inf", float("inf"), None, None),
    ("12\n", 12.0, None, 12.0),
    ("id 12", None, None, None),
    (None, None, None, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_year_rules(session):
    df = session.createDataFrame([(t,) for t, _ in YEARS], "t string")
    got = [r.y for r in df.select(normalize_year("t").alias("y")).collect()]
    assert got == [y for _, y in YEARS]


def test_single_year_rules(session):
    df = session.createDataFrame([("119750",), ("15.03.2027",), ("2958",), ("1975",), ("x",)], "t string")
    rows = df.select(
        year_in_text("t").alias("a"), year_from_short_date("t").alias("b"), year_from_truncated("t").alias("c"), year_rule("t").alias("r")
    ).collect()
    assert [(r.a, r.b, r.c) for r in rows] == [
        (1975, None, 1975),
        (None, 2020, None),
        (None, None, 1958),
        (1975, None, 1975),
        (None, None, None),
    ]
    assert [r.r for r in rows] == ["four_digit", "short_date", "three_digit", "four_digit", "none"]


def test_numbers(session):
    df = session.createDataFrame([(t,) for t, *_ in NUMBERS], "t string")
    rows = df.select(
        parse_grouped_double("t").alias("a"), parse_grouped_int("t").alias("p"), parse_unsigned_decimal("t").alias("s")
    ).collect()
    assert [(r.a, r.p, r.s) for r in rows] == [(a, p, s) for _, a, p, s in NUMBERS]


def test_nan_area_is_kept(session):
    df = session.createDataFrame([("NaN",), ("-NaN",)], "t string")
    vals = [r.a for r in df.select(parse_grouped_double("t").alias("a")).collect()]
    assert all(v != v for v in vals)


def test_placeholder_only_exact(session):
    vals = [PLACEHOLDER, " " + PLACEHOLDER, "-", "–", None, "x"]
    df = session.createDataFrame([(v,) for v in vals], "t string")
    got = [r.v for r in df.select(null_if_placeholder("t").alias("v")).collect()]
    assert got == [None, " " + PLACEHOLDER, "-", "–", None, "x"]


@pytest.mark.parametrize("low,high,width", [(1800, 2025, 4), (950, 999, 3), (0, 99, 2), (123, 4567, 4)])
def test_range_pattern_is_exact(low, high, width):
    import re

    pat = re.compile(range_pattern(low, high, width))
    for v in range(10**width):
        assert (pat.fullmatch(str(v).zfill(width)) is not None) == (low <= v <= high)


def test_window_search_is_leftmost_in_range(session):
    df = session.createDataFrame([("17001850",), ("x1799y2001",), ("12345",)], "t string")
    got = [r.y for r in df.select(year_in_text("t").alias("y")).collect()]
    assert got == [1850, 2001, None]


def test_year_range_and_pivot_are_parameters(session):
    df = session.createDataFrame([("1850 и 1950",), ("01.01.29",), ("01.01.30",), ("2020",)], "t string")
    got = [r.y for r in df.select(normalize_year("t", low=1900, high=1999, pivot=30).alias("y")).collect()]
    # 1850 is outside 1900-1999, so the later 1950 wins; pivot 30 turns 29 into 2029 and 30 into 1930;
    # 2020 is outside the range and has no other shape.
    assert got == [1950, 2029, 1930, None]
