"""File round trips, publishing and the full refresh."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from blotter.operators import cleaning
from blotter.plans import analyses, refresh


def write_text(path, text):
    with open(path, "w") as f:
        f.write(text)


# Made-up portal records, one with a key beyond the declared ones.
RECORDS = [
    {"dr_no": "1", "date_occ": "2021-01-02T00:00:00.000", "time_occ": 930, "area_name": "North", "zz_extra": {"a": 1}},
    {"dr_no": "2", "date_occ": "2021-01-03T00:00:00.000", "time_occ": "0100", "weapon_desc": "knife"},
]


def test_publish_twice_keeps_one_copy(spark, sf001):
    n = refresh.cleaned_rows(spark, sf001).count()
    first = {r.table_name: (r.row_count, r.crime_count_total) for r in refresh.publish_reports(spark, sf001).collect()}
    second = {r.table_name: (r.row_count, r.crime_count_total) for r in refresh.publish_reports(spark, sf001).collect()}
    assert first == second
    assert set(first) == {"monthly_trend", "counts_by_type", "counts_by_area", "victim_profile", "counts_by_weapon"}
    assert all(total == n for _, total in first.values())
    assert first["monthly_trend"][0] == refresh.monthly_trend(spark, sf001).count()


def test_refresh_all(spark, sf001):
    summary = {r.report: r for r in refresh.refresh_all(spark, sf001).collect()}
    assert len(summary) == 6 and len({r.crime_count_total for r in summary.values()}) == 1
    runs = {r.run_id: r for r in spark.read.parquet(f"{sf001}/fetch_runs.parquet").collect()}
    run = max((r for r in runs.values() if r.outcome == "complete"), key=lambda r: r.started_at)
    chain = set()
    while run is not None and run.run_id not in chain:
        chain.add(run.run_id)
        run = runs.get(run.resumes_run_id)
    delivered = analyses.fetch_incident_records(spark, sf001).where(F.col("run_id").isin(chain))
    wanted = delivered.where("dr_no IS NOT NULL AND date_occ IS NOT NULL AND time_occ IS NOT NULL").count()
    assert wanted > 0 and {r.crime_count_total for r in summary.values()} == {wanted}


def test_refresh_stops_at_a_failed_stage(spark, scratch, sf001):
    # A landing folder without fetch pages: the fetch stage fails, nothing later is written.
    os.makedirs(f"{scratch}/tables")
    os.symlink(f"{sf001}/fetch_runs.parquet", f"{scratch}/tables/fetch_runs.parquet")
    with pytest.raises(Exception):
        refresh.refresh_all(spark, f"{scratch}/tables").collect()
    from blotter.workspace import output_path

    assert not os.path.exists(output_path(spark, f"{scratch}/tables", "refresh", "reports").replace("file:", ""))


def test_union_batches_fills_missing_columns(spark):
    from blotter.operators.cleaning import union_batches

    a = spark.createDataFrame([("1", "knife"), ("2", None)], "dr_no string, weapon_desc string")
    b = spark.createDataFrame([("2",), ("3",)], "dr_no string")
    got = sorted(map(tuple, union_batches(a, b).collect()), key=str)
    assert got == sorted([("1", "knife"), ("2", None), ("2", None), ("3", None)], key=str)


def test_quarantine_reports_reason_counts(spark, sf001):
    from blotter.workspace import output_path

    stored = refresh.quarantine_invalid_records(spark, sf001)
    counts = {r.reason: r["count"] for r in spark.read.parquet(output_path(spark, sf001, "quarantine_reasons")).collect()}
    want = {}
    for r in stored.collect():
        for reason in r.reasons:
            want[reason] = want.get(reason, 0) + 1
    assert counts == want and "bad_occurrence_time" in counts


def test_refresh_all_from_the_portal_source(spark, scratch, sf001):
    # Made-up portal pages stored as files stand in for the live portal.
    os.makedirs(f"{scratch}/pages")
    records = [
        {"dr_no": str(i), "date_occ": f"2022-0{1 + i % 9}-01T00:00:00.000", "time_occ": 1200 + i % 50,
         "area_name": f"Area {i % 3}", "extra": {"k": i}}
        for i in range(25)
    ]
    for n, offset in enumerate(range(0, 25, 10)):
        write_text(f"{scratch}/pages/page_{offset}.json", json.dumps(records[offset:offset + 10]))
    write_text(f"{scratch}/pages/page_30.json", "[]")
    spark.conf.set("blotter.portal.url", f"file://{scratch}/pages/page_{{offset}}.json")
    spark.conf.set("blotter.portal.page_size", "10")
    spark.conf.set("blotter.portal.pause", "0")
    try:
        summary = {r.report: r for r in refresh.refresh_all(spark, f"{scratch}/tables").collect()}
        # Fetching again from an offset keeps the records before it.
        spark.conf.set("blotter.portal.start_offset", "20")
        again = refresh.refresh_all(spark, f"{scratch}/tables").collect()
    finally:
        for key in ("url", "page_size", "pause", "start_offset"):
            spark.conf.unset(f"blotter.portal.{key}")
    assert {r.crime_count_total for r in summary.values()} == {r.crime_count_total for r in again} == {25}
    assert summary["counts_by_area"].row_count == 3
    published = spark.table("`incident_reports`.`counts_by_area`")
    assert published.count() == 3 and published.agg(F.sum("crime_count")).first()[0] == 25
