"""Ordered scans within a key that stay balanced when one key is huge.

A window partitioned by a key sends every row of that key to one task. Here
the keys with very many rows are found first, by a count, and their rows are
also dealt out by day; each day is scanned by itself and takes over what the
day before it ended with. All other keys are scanned by one plain window.

Which part a row belongs to follows from the row alone, so the result does not
depend on how Spark plans or reuses the shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import ensure_checkpoint_dir

PART = "_part_of_key"
#: Rows of one key that one task scans without trouble.
MOST_ROWS = 1_000_000


def busy_keys(df: DataFrame, key: str, most: int = MOST_ROWS) -> DataFrame:
    """The values of ``key`` with more than ``most`` rows; there are at most (all rows / ``most``)."""
    return df.groupBy(key).count().where(F.col("count") > most).select(key)


def dealt_by_day(
    df: DataFrame, key: str, at: str, most: int = MOST_ROWS, counted: DataFrame | None = None
) -> DataFrame:
    """Add the day of ``at`` to the rows of keys with more than ``most`` rows, NULL to others.

    There are at most (all rows / ``most``) such keys, which bounds the table broadcast here.
    The count runs at once. Where ``df`` is costly to compute, ``counted`` is a cheaper table to
    count instead, with each ``key`` at least as often as in ``df``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = df if counted is None else counted
    busy = busy_keys(keys, key, most).withColumn("_busy", F.lit(True)).checkpoint()
    if busy.isEmpty():
        return df.withColumn(PART, F.lit(None).cast("date"))
    marked = df.join(F.broadcast(busy), key, "left")
    return marked.select(*df.columns, F.when(F.col("_busy"), F.to_date(at)).alias(PART))


def _with_earlier_parts(dealt: DataFrame, scanned: DataFrame, key: str, order: Sequence[str], value: Column) -> DataFrame:
    """Add ``_carried`` to the scanned rows: the last non-NULL ``value`` of the key's earlier parts."""
    last = dealt.where(F.col(PART).isNotNull()).withColumn("_value", value).where(F.col("_value").isNotNull()).groupBy(
        key, PART).agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    parts = dealt.where(F.col(PART).isNotNull()).select(key, PART).distinct().join(last, [key, PART], "left")
    before = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(key, PART, F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return scanned.join(carried, [key, PART], "left")


def with_previous(dealt: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row
    of the same key in ``order``, NULL on a key's first row.

    ``dealt`` comes from :func:`dealt_by_day` by the first column of ``order``; the
    order columns make rows unique within a key.
    """
    value = F.struct(*carry)
    scanned = dealt.withColumn("_lag", F.lag(value).over(Window.partitionBy(key, PART).orderBy(*order)))
    previous = F.coalesce("_lag", "_carried")
    return _with_earlier_parts(dealt, scanned, key, order, value).select(
        *dealt.columns, *[previous[c].alias(f"prev_{c}") for c in carry])


def fill_forward(dealt: DataFrame, key: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value`` at or before each row within its key.

    ``dealt`` and ``order`` are as in :func:`with_previous`.
    """
    upto = Window.partitionBy(key, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = dealt.withColumn("_latest", F.last(value, ignorenulls=True).over(upto))
    return _with_earlier_parts(dealt, scanned, key, order, value).select(
        *dealt.columns, F.coalesce("_latest", "_carried").alias(name))
