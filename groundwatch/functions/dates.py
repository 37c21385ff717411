"""Date expressions: parsing the mixed date forms of delivered readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundwatch.functions.text import strip_space

# Accepted forms, as one pattern: yyyy-MM-dd, optionally followed by a space or 'T'
# and HH:mm or HH:mm:ss; or yyyy/M/d with one- or two-digit month and day.
_DATE_FORMS = (
    r"^([0-9]{4})(?:-([0-9]{2})-([0-9]{2})(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
    r"|/([0-9]{1,2})/([0-9]{1,2}))$"
)
# Rewrites any accepted form to year-month-day (the unused alternative's groups are empty).
_AS_YMD = "$1-$2$4-$3$5"


def parse_obs_date(cell: Column) -> Column:
    """Parse a delivered date cell to a date, discarding any time of day.

    Impossible dates (2024-02-30), other forms (2024.01.05, 'yesterday'),
    missing tokens and null all give null.  One pattern match and one rewrite
    per cell; the calendar check is Spark's own date parser.
    """
    return date_of(strip_space(cell))


def date_of(text: Column) -> Column:
    """The date in a text without surrounding white space, or null."""
    return F.when(text.rlike(_DATE_FORMS), F.try_to_date(F.regexp_replace(text, _DATE_FORMS, _AS_YMD), "yyyy-M-d"))


def seconds_of(text: Column) -> Column:
    """Seconds after midnight of the time in an accepted date text; 0 if it has none."""
    # Only digits are cast: a failed cast costs far more than the rest of the parsing.
    clock = F.regexp_extract(text, r"[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2})?)$", 1)
    part = lambda i: F.when(F.length(clock) >= 3 * i - 1, F.substring(clock, 3 * i - 2, 2).cast("int")).otherwise(0)
    return part(1) * 3600 + part(2) * 60 + part(3)
