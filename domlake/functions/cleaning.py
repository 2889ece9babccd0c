"""Cleaning rules for the register's free-text columns.

Every function maps a string Column to a typed Column using only built-in
Spark expressions, so the rules run inside whole-stage code generation and
behave the same with ANSI mode on or off: no conversion here can raise.

Construction year
    Three rules are tried in order and the first that finds something wins:

    1. ``year_in_text``: the leftmost four consecutive ASCII digits, at any
       position (also inside longer digit runs), whose value lies in
       1800-2025.  ``119750`` gives 1975 and ``1700-1850`` gives 1850.
    2. ``year_from_short_date``: the leftmost ``dd.dd.dd`` shape; day and
       month are not checked; the last pair ``yy`` gives 20yy below the pivot
       25, otherwise 19yy.  ``15.03.2027`` reads ``15.03.20`` and gives 2020.
    3. ``year_from_truncated``: the leftmost three consecutive digits worth
       950-999, plus 1000, repairing a lost leading ``1``.

Numbers
    The exact text ``—`` (U+2014) is the source's "unknown" placeholder.
    Digits may be grouped with plain spaces (U+0020), which are removed.
    No-break spaces and decimal commas are not repaired and give NULL.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The source's placeholder for an unknown value: an em dash, U+2014.
PLACEHOLDER = "—"

# Years the register accepts, and the two-digit pivot of dd.mm.yy dates.
YEAR_LOW = 1800
YEAR_HIGH = 2025
SHORT_DATE_PIVOT = 25

# Three-digit years that lost their leading 1.
TRUNCATED_LOW = 950
TRUNCATED_HIGH = 999

# A dd.mm.yy shape: two digits, a dot, two digits, a dot, two digits.
SHORT_DATE_PATTERN = r"([0-9]{2})\.([0-9]{2})\.([0-9]{2})"

# Signs that numbers are written with, between control characters.  Other texts
# (words, decimal commas, no-break spaces) are not worth the slow failure of a cast.
NUMBER_SIGNS_PATTERN = r"^[\x00-\x1f]*[0-9A-Za-z.+-]+[\x00-\x1f]*\z"

# An integer with an optional fraction to be cut off; group 1 is the integer part.
INTEGER_PART_PATTERN = r"^([+-]?[0-9]+)(?:\.[0-9]*)?\z"

# An unsigned decimal service id: digits, optionally a dot and more digits.
# Java's '$' also accepts one line terminator at the very end.
UNSIGNED_DECIMAL_PATTERN = r"^[0-9]+(?:\.[0-9]+)?$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_pattern(low: int, high: int, width: int) -> str:
    """A regular expression for ``width``-digit numbers from ``low`` to ``high``.

    Built digit by digit: ``range_pattern(1800, 2025, 4)`` gives
    ``(1[8-9][0-9]{2}|200[0-9]|20[1-1][0-9]{1}|202[0-5])``.
    """

    def parts(lo: str, hi: str):
        n = len(lo)
        if lo == hi:
            return [lo]
        if n == 1:
            return [f"[{lo}-{hi}]"]
        if lo[1:] == "0" * (n - 1) and hi[1:] == "9" * (n - 1):
            return [f"[{lo[0]}-{hi[0]}][0-9]{{{n - 1}}}"]
        if lo[0] == hi[0]:
            return [lo[0] + p for p in parts(lo[1:], hi[1:])]
        out = [lo[0] + p for p in parts(lo[1:], "9" * (n - 1))]
        if int(hi[0]) - int(lo[0]) > 1:
            out.append(f"[{int(lo[0]) + 1}-{int(hi[0]) - 1}][0-9]{{{n - 1}}}")
        return out + [hi[0] + p for p in parts("0" * (n - 1), hi[1:])]

    if not (0 <= low <= high < 10**width):
        raise ValueError(f"range {low}-{high} does not fit {width} digits")
    return "(" + "|".join(parts(str(low).zfill(width), str(high).zfill(width))) + ")"


def _digits(extracted: Column) -> Column:
    """An extracted run of ASCII digits as int; no match ('') gives NULL.

    The empty text is turned into NULL before the cast: casting '' is the
    slow failure path of a cast, and most texts have no match.
    """
    return F.nullif(extracted, F.lit("")).cast("int")


def _leftmost_digit_window(c: Column, width: int, low: int, high: int) -> Column:
    """Value of the leftmost run of ``width`` consecutive digits in [low, high].

    Every alternative of the pattern is exactly ``width`` digits long, so
    the leftmost match is the leftmost window in range, also inside a longer
    digit run.
    """
    return _digits(F.regexp_extract(c, range_pattern(low, high, width), 1))


def year_in_text(c, low: int = YEAR_LOW, high: int = YEAR_HIGH) -> Column:
    """Rule 1: the leftmost four-digit window whose value lies in [low, high]."""
    return _leftmost_digit_window(_as_col(c), 4, low, high)


def year_from_short_date(c, pivot: int = SHORT_DATE_PIVOT) -> Column:
    """Rule 2: the year of the leftmost ``dd.dd.dd`` shape, pivoting at ``pivot``."""
    c = _as_col(c)
    yy = _digits(F.regexp_extract(c, SHORT_DATE_PATTERN, 3))
    # Branch-free, so the extraction is computed once per row.
    return yy + 1900 + (yy < pivot).cast("int") * 100


def year_from_truncated(c, low: int = TRUNCATED_LOW, high: int = TRUNCATED_HIGH) -> Column:
    """Rule 3: the leftmost three-digit window in [low, high], plus 1000."""
    return _leftmost_digit_window(_as_col(c), 3, low, high) + 1000


def normalize_year(
    c,
    low: int = YEAR_LOW,
    high: int = YEAR_HIGH,
    pivot: int = SHORT_DATE_PIVOT,
) -> Column:
    """The construction year by the three rules in order, else NULL."""
    c = _as_col(c)
    return F.coalesce(
        year_in_text(c, low, high),
        year_from_short_date(c, pivot),
        year_from_truncated(c),
    ).cast("int")


def year_rule(c, low: int = YEAR_LOW, high: int = YEAR_HIGH, pivot: int = SHORT_DATE_PIVOT) -> Column:
    """Name of the rule that produced the year: four_digit, short_date, three_digit or none."""
    c = _as_col(c)
    return (
        F.when(year_in_text(c, low, high).isNotNull(), F.lit("four_digit"))
        .when(year_from_short_date(c, pivot).isNotNull(), F.lit("short_date"))
        .when(year_from_truncated(c).isNotNull(), F.lit("three_digit"))
        .otherwise(F.lit("none"))
    )


def null_if_placeholder(c, token: str = PLACEHOLDER) -> Column:
    """NULL when the text is exactly the placeholder, else the text unchanged."""
    return F.nullif(_as_col(c), F.lit(token))


def _ungrouped(c: Column, token: str) -> Column:
    return F.replace(null_if_placeholder(c, token), F.lit(" "), F.lit(""))


def parse_grouped_double(c, token: str = PLACEHOLDER) -> Column:
    """Area text to double: drop U+0020 spaces, then read a number as Spark's cast does.

    ``1 234.50`` gives 1234.5, ``0.7e3`` 700, ``1.5d`` 1.5, ``0x1.8p3`` 12, and
    ``inf`` and ``nan`` keep their meaning; control characters around the number
    are ignored.  A decimal comma, a no-break space or a word gives NULL.
    """
    s = _ungrouped(_as_col(c), token)
    return F.when(s.rlike(NUMBER_SIGNS_PATTERN), s.try_cast("double"))


def parse_grouped_int(c, token: str = PLACEHOLDER) -> Column:
    """Residents text to int: drop U+0020 spaces, keep the integer part.

    The fraction is cut, not rounded (``12.7`` gives 12, ``12.`` 12); values
    beyond the 32-bit range, exponents, ``.5`` and words give NULL.
    """
    s = _ungrouped(_as_col(c), token)
    return F.nullif(F.regexp_extract(s, INTEGER_PART_PATTERN, 1), F.lit("")).try_cast("int")


def parse_unsigned_decimal(c) -> Column:
    """Service id to double, only when the whole text is an unsigned decimal."""
    m = F.regexp_extract(_as_col(c), UNSIGNED_DECIMAL_PATTERN, 0)
    return F.when(m != "", m.try_cast("double"))


def decade(c) -> Column:
    """A year rounded down to its decade."""
    c = _as_col(c)
    return c - c % 10


def _fold_text(text):
    if text is None:
        return None
    s = unicodedata.normalize("NFC", text).replace("\u00a0", " ")
    s = " ".join(part for part in s.split(" ") if part)
    return s.lower().replace("\u0451", "\u0435")


def _fold_series(texts: pd.Series) -> pd.Series:
    return texts.map(_fold_text, na_action="ignore")


def fold_region(c) -> Column:
    """Spelling-insensitive form of a region name.

    Unicode NFC, no-break spaces as spaces, runs of spaces as one, trimmed,
    lower case and ``ё`` read as ``е``.  Spark has no built-in Unicode
    normalization, so this is a vectorized pandas UDF; apply it to distinct
    names rather than to every row.
    """
    return F.pandas_udf(_fold_series, T.StringType())(_as_col(c))
