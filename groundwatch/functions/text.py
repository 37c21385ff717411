"""Text-cell expressions: missing tokens, key normalisation and number-to-text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundwatch.schemas import MISSING_TOKENS

# Leading or trailing Unicode white space (space, tab, U+3000 and the like).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def is_missing_token(cell: Column) -> Column:
    """True when a text cell is null or exactly one of the CSV missing tokens."""
    return cell.isNull() | cell.isin(MISSING_TOKENS)


def strip_space(cell: Column) -> Column:
    """Remove leading and trailing Unicode white space, changing nothing else."""
    # Few cells have any, and looking is cheaper than replacing.
    return F.when(cell.rlike(r"(?U)^\s|\s$"), F.regexp_replace(cell, _EDGE_SPACE, "")).otherwise(cell)


def normalize_key(cell: Column) -> Column:
    """Normalise a point key: strip edge white space; null, tokens and blanks become null.

    The token test applies after stripping, so a padded ' nan ' is missing too.
    Case, inner spaces and other characters are kept, so the result is stable:
    normalising a normalised key changes nothing.
    """
    return key_of(strip_space(cell))


def key_of(text: Column) -> Column:
    """The point key in a text without surrounding white space."""
    return F.when(~is_missing_token(text), text)


def two_decimal_text(value: Column) -> Column:
    """A value already rounded to two decimals, as its shortest decimal text.

    At least one decimal digit is kept: 27.6 -> '27.6', 45 -> '45.0', 37.61 -> '37.61'.
    Built on the exact decimal, so large values never turn into exponent form.
    """
    text = value.cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, r"(\.\d)0$", "$1")


def measure_text(value: Column, unit: str = "mm", missing: str = "暂无数据") -> Column:
    """A measure with its unit, or the 'no data' text when it is null."""
    return F.coalesce(F.concat(two_decimal_text(value), F.lit(unit)), F.lit(missing))
