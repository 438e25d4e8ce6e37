"""Raw landed rows → cleaned incident rows, and the checks behind cleaning.

Cleaning is one filter and one projection: no shuffle, no Python, and the
NULL checks on the required fields reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import normalize_label, occurrence_timestamp
from ..schema import (
    FETCH_WINDOW,
    LABEL_COLUMNS,
    LABEL_DEFAULTS,
    PORTAL_COLUMNS,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
)


def project_columns(df: DataFrame, columns: Iterable[str] = RECORD_FIELDS) -> DataFrame:
    """Keep ``columns`` in that order and nothing else."""
    return df.select(*columns)


def require_fields(df: DataFrame, columns: Iterable[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL; empty strings pass."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def cleaned_label(name: str, defaults: Mapping[str, str] = LABEL_DEFAULTS) -> Column:
    """Normalised label column with its NULL default applied."""
    value = normalize_label(F.col(name))
    if name in defaults:
        value = F.coalesce(value, F.lit(defaults[name]))
    return value.alias(name)


def cleaned_columns(
    labels: Iterable[str] = LABEL_COLUMNS, defaults: Mapping[str, str] = LABEL_DEFAULTS
) -> list[Column]:
    """The 16 cleaned columns as expressions over raw columns."""
    labels = set(labels)
    ts = occurrence_timestamp(F.col("date_occ"), F.col("time_occ"))
    out = [
        cleaned_label(c, defaults) if c in labels else F.col(c).alias(c)
        for c in RECORD_FIELDS
    ]
    return out + [
        ts.alias("datetime_occurrence"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
    ]


def clean_incidents(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Cleaned rows: required fields present, labels normalised, time parsed.

    Repeated rows and repeated ``dr_no`` are all kept. Extra ``keep`` columns
    (such as ``batch_id``) are carried after the 16 cleaned ones.
    """
    return require_fields(raw).select(*cleaned_columns(), *[F.col(c) for c in keep])


def quarantine_reasons() -> Column:
    """Array of the cleaning checks a raw row fails, in a fixed order."""
    ts = occurrence_timestamp(F.col("date_occ"), F.col("time_occ"))
    complete = F.col("dr_no").isNotNull() & F.col("date_occ").isNotNull() & F.col("time_occ").isNotNull()
    checks = [
        F.when(F.col("dr_no").isNull(), F.lit("missing_dr_no")),
        F.when(F.col("date_occ").isNull(), F.lit("missing_date_occ")),
        F.when(F.col("time_occ").isNull(), F.lit("missing_time_occ")),
        F.when(complete & ts.isNull(), F.lit("bad_occurrence_time")),
    ]
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def quarantine_invalid_records(raw: DataFrame) -> DataFrame:
    """Raw rows failing a cleaning check, with the reasons, one row per raw row."""
    return (
        raw.select("dr_no", "date_occ", "time_occ", "batch_id", "fetched_at",
                   quarantine_reasons().alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """How many quarantined rows carry each reason."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").count()


def filter_day_window(
    raw: DataFrame, column: str = "date_occ", first: str = FETCH_WINDOW[0], last: str = FETCH_WINDOW[1]
) -> DataFrame:
    """Rows whose day text lies in [first, last], compared as text.

    The upper bound is the day after ``last`` (half-open), so any time of the
    last day is inside. Text in other layouts falls outside.
    """
    end = (date.fromisoformat(last) + timedelta(days=1)).isoformat()
    c = F.col(column)
    return raw.where((c >= F.lit(first)) & (c < F.lit(end)))


def landing_order() -> list[Column]:
    """Stable landing order: fetched_at, batch_id, then the portal columns as text."""
    return [F.col("fetched_at").asc_nulls_first(), F.col("batch_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in PORTAL_COLUMNS
    ]


def first_n_records(raw: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` raw rows in landing order, numbered from 1.

    Spark plans the order-plus-limit as a per-partition top-n and one merge
    of ``n`` rows per partition, so no full sort of the table happens.
    """
    top = raw.orderBy(*landing_order()).limit(n)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*landing_order())).cast("long"))
    return numbered.select("position", *raw.columns)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate landed batches as UNION ALL, matching columns by name.

    Duplicates stay; a column missing from a batch is NULL in its rows.
    """
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out
