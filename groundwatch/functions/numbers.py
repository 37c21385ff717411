"""Numeric expressions: lenient parsing of text cells and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundwatch.functions.text import strip_space

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exact decimal type for stored values (they carry at most a few decimals).
EXACT = "decimal(28,10)"


def parse_number(cell: Column) -> Column:
    """Parse a text cell as a double; anything but a decimal number becomes null.

    Null cells, missing tokens, 'NaN' in any case, '—', 'abc' and the empty string
    are all null.  Surrounding white space is removed first.  The row is kept.
    """
    return number_of(strip_space(cell))


def number_of(text: Column) -> Column:
    """The number in a text without surrounding white space, or null."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_integer(cell: Column) -> Column:
    """Parse a text cell as a number and round it to an integer, halves to even."""
    return integer_of(strip_space(cell))


def integer_of(text: Column) -> Column:
    """The rounded number in a text without surrounding white space, or null."""
    return F.bround(number_of(text), 0).try_cast("int")


def no_nan(value: Column) -> Column:
    """Turn a NaN double into null, so that comparisons and casts stay safe."""
    return F.when(~F.isnan(value), value)


def exact(value: Column) -> Column:
    """The stored double as an exact decimal (its shortest decimal form)."""
    return no_nan(value).try_cast(EXACT)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return a double: 32.845 -> 32.85."""
    return F.round(value, scale).cast("double")


def round2(value: Column) -> Column:
    """Round a stored double to 2 decimals, half away from zero, via its exact decimal."""
    return round_half_up(exact(value), 2)


def exact_mean(value: Column, scale: int = 2) -> Column:
    """Mean of stored doubles computed in decimal, rounded half away from zero."""
    return round_half_up(F.avg(exact(value)), scale)


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, or 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def _two_product_residual_sign(x: Column, k: float, n: Column) -> Column:
    """Sign of the exact value x*k - n for a double x, an integer-valued k and integer n.

    x*k is split into its rounded product p and the exact error e (Dekker), so
    x*k - n = (p - n) + e is decided without rounding.
    """
    p = x * F.lit(k)
    c = x * F.lit(134217729.0)
    xh = c - (c - x)
    xl = x - xh
    e = (xh * F.lit(k) - p) + xl * F.lit(k)
    d = p - n
    return F.when(d != 0, F.signum(d)).otherwise(F.signum(e))


def one_decimal_label(value: Column) -> Column:
    """A double written with one decimal, rounded from its exact binary value, ties to even.

    37.65 is stored as 37.6499... and gives '37.6'; 0.15 gives '0.1'; 37.75 is
    exact and gives '37.8'.  Matches printf-style formatting of the binary value.
    """
    v = no_nan(value)
    d = v.cast("decimal(38,12)")
    tenths = d * F.lit(10)
    low = F.floor(tenths)
    # A decimal tie: the shortest form lies exactly half-way between two tenths.
    is_tie = (tenths - low) == F.lit(0.5)
    side = _two_product_residual_sign(v, 100.0, (d * F.lit(100)).cast("double"))
    even_up = (F.pmod(low, F.lit(2)) == 1)
    up = F.when(~is_tie, (tenths - low) > F.lit(0.5)).when(side != 0, side > 0).otherwise(even_up)
    rounded = ((low + F.when(up, 1).otherwise(0)) / F.lit(10)).cast("decimal(38,1)")
    text = rounded.cast("string")
    return F.when(v.isNull(), F.lit(None).cast("string")).when((v < 0) & (rounded == 0), F.lit("-0.0")).otherwise(text)
