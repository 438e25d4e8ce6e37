"""Cases with results worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.operators import current
from rows import raw_frame

RUNS = "run_id long, started_at timestamp_ntz, outcome string, resumes_run_id long"
START = dt.datetime(2024, 1, 1)


def versions(df):
    return {r.dr_no: (r.versions, r.status) for r in df.collect()}


def test_merged_batches_can_change_and_repeat(spark, scratch):
    one = {"dr_no": "1", "status": "IC", "batch_id": 1}
    later = {"dr_no": "1", "status": "AA", "batch_id": 2, "fetched_at": dt.datetime(2022, 1, 1)}
    first = current.merge_into_current(spark, raw_frame(spark, [one, one]), scratch)
    assert versions(first) == {"1": (2, "IC")}
    both = raw_frame(spark, [one, one, later])
    assert versions(current.merge_into_current(spark, both, scratch)) == {"1": (3, "AA")}
    assert versions(current.merge_into_current(spark, both, scratch)) == {"1": (3, "AA")}
    grown = raw_frame(spark, [one, one, later, {"dr_no": "2", "batch_id": 1}])
    assert versions(current.merge_into_current(spark, grown, scratch)) == {"1": (3, "AA"), "2": (1, None)}


def test_merging_no_rows_gives_no_records(spark, scratch):
    assert current.merge_into_current(spark, raw_frame(spark, [{"dr_no": "1"}]).limit(0), scratch).collect() == []
