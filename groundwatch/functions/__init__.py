"""Scalar column expressions shared by the operators (all JVM-side, no UDFs)."""

from groundwatch.functions.dates import date_of, parse_obs_date, seconds_of
from groundwatch.functions.numbers import (
    exact,
    exact_mean,
    integer_of,
    no_nan,
    number_of,
    one_decimal_label,
    parse_integer,
    parse_number,
    round2,
    round_half_up,
    safe_rate,
)
from groundwatch.functions.text import is_missing_token, key_of, measure_text, normalize_key, strip_space, two_decimal_text

__all__ = [
    "date_of",
    "exact",
    "exact_mean",
    "integer_of",
    "is_missing_token",
    "key_of",
    "measure_text",
    "no_nan",
    "number_of",
    "normalize_key",
    "one_decimal_label",
    "parse_integer",
    "parse_number",
    "parse_obs_date",
    "round2",
    "round_half_up",
    "safe_rate",
    "seconds_of",
    "strip_space",
    "two_decimal_text",
]
