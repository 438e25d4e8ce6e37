"""Column expressions for text labels, locations and status codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space in a street address: spaces, tabs and no-break spaces.
LOCATION_SPACE = "[ \t\u00a0]+"


def normalize_label(c: Column) -> Column:
    """Upper-case with the full Unicode mapping, then strip outer U+0020 spaces.

    Tabs, no-break spaces and inner spaces are kept, and blank text becomes ''.
    NULL stays NULL.
    """
    return F.trim(F.upper(c))


def normalize_location(c: Column) -> Column:
    """Street address with white-space runs made one space, trimmed, upper-cased.

    NULL or empty text means the record has no location and gives NULL.
    """
    text = F.upper(F.trim(F.regexp_replace(c, LOCATION_SPACE, " ")))
    return F.when(text != "", text)


def status_code(c: Column) -> Column:
    """Case status code with outer U+0020 spaces removed, upper-cased."""
    return F.upper(F.trim(c))


def is_arrest(status: Column, arrest_codes=("AR", "AJ")) -> Column:
    """True when the case status code says it was closed by an arrest."""
    return status_code(status).isin(*arrest_codes)


def digits_as_int(c: Column, max_digits: int = 9) -> Column:
    """1 to ``max_digits`` ASCII digits read as an integer; anything else NULL."""
    return F.when(c.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), c.try_cast("int"))
