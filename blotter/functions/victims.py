"""Column expressions for victim ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import AGE_BANDS, SENIOR_BAND, UNKNOWN_BAND

# Age text: optional spaces, optional sign, digits, optional '.' and digits,
# optional spaces. The signed whole part is the age.
AGE_SHAPE = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"


def parse_age(vict_age: Column) -> Column:
    """Victim age as an int, or NULL for other text or values beyond 32 bits.

    '12.5' gives 12 and ' 25 ' gives 25; there is no range check, so 0 and
    negative ages are kept as they are.
    """
    whole = F.substring_index(F.trim(vict_age), ".", 1)
    return F.when(vict_age.rlike(AGE_SHAPE), whole.try_cast("int"))


def age_band(age: Column, bands=AGE_BANDS, senior=SENIOR_BAND, unknown=UNKNOWN_BAND) -> Column:
    """Label of the first band whose exclusive upper bound exceeds the age.

    Ages below the first bound (zero and negatives included) fall in the first
    band, ages at or above the last bound are ``senior`` and NULL is ``unknown``.
    """
    expr = None
    for bound, label in bands:
        expr = F.when(age < bound, label) if expr is None else expr.when(age < bound, label)
    return expr.when(age >= bands[-1][0], senior).otherwise(unknown)


def victim_age_group(vict_age: Column) -> Column:
    """Age band of the raw age text."""
    return age_band(parse_age(vict_age))
