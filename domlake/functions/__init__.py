"""Column functions: each takes and returns a native Spark Column."""

from domlake.functions.cleaning import (
    decade,
    fold_region,
    normalize_year,
    null_if_placeholder,
    parse_grouped_double,
    parse_grouped_int,
    parse_unsigned_decimal,
    year_from_short_date,
    year_from_truncated,
    year_in_text,
    year_rule,
)

__all__ = [
    "decade",
    "fold_region",
    "normalize_year",
    "null_if_placeholder",
    "parse_grouped_double",
    "parse_grouped_int",
    "parse_unsigned_decimal",
    "year_from_short_date",
    "year_from_truncated",
    "year_in_text",
    "year_rule",
]
