"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code lists (areas, offence codes, modus-operandi codes) hold tens to hundreds
# of rows; anything above this many rows is joined by shuffling instead.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows.

    The count runs on the small table only; a larger table is returned as is,
    so the join falls back to a shuffle (or to adaptive execution's choice).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
