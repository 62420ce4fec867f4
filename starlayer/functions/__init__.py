"""Column expressions shared by every layer."""

from starlayer.functions.calendar import (
    date_of,
    days_between,
    month_of,
    month_start,
    seconds_between,
    weekday_of,
    year_of,
)
from starlayer.functions.money import cents, exact_sum, is_finite
from starlayer.functions.parsing import parse_double, parse_int, parse_timestamp
from starlayer.functions.text import (
    fold_accents,
    lower_text,
    normalize_city,
    normalize_message,
    trim_spaces,
    words,
)

__all__ = [
    "cents",
    "date_of",
    "days_between",
    "exact_sum",
    "fold_accents",
    "is_finite",
    "lower_text",
    "month_of",
    "month_start",
    "normalize_city",
    "normalize_message",
    "parse_double",
    "parse_int",
    "parse_timestamp",
    "seconds_between",
    "trim_spaces",
    "weekday_of",
    "words",
    "year_of",
]
