"""Column expressions for modus-operandi code lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A code token: 1 to 4 ASCII digits.
CODE_TOKEN = r"^[0-9]{1,4}\z"


def mo_code_set(mocodes: Column) -> Column:
    """Distinct codes of a record, ascending.

    The text is split on runs of U+0020 spaces; tokens of 1 to 4 ASCII digits
    are read as integers, other tokens are ignored. NULL text gives an empty set.
    """
    tokens = F.split(F.coalesce(mocodes, F.lit("")), " +")
    codes = F.transform(F.filter(tokens, lambda t: t.rlike(CODE_TOKEN)), lambda t: t.cast("int"))
    return F.array_sort(F.array_distinct(codes))
