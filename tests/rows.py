"""Builders for small landed-row DataFrames used by the tests."""

from __future__ import annotations

import datetime as dt

from blotter.schema import RAW_COLUMNS, RAW_SCHEMA

BASE_TIME = dt.datetime(2021, 1, 1, 0, 0, 0)


def raw_row(**fields) -> tuple:
    """One landed row; unspecified portal fields are NULL, landing fields defaulted."""
    values = {c: None for c in RAW_COLUMNS}
    values["batch_id"] = 1
    values["fetched_at"] = BASE_TIME
    values.update(fields)
    return tuple(values[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([raw_row(**r) for r in rows], RAW_SCHEMA)
