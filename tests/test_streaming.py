"""Streams over a landing folder that receives files between runs."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rows import raw_frame

from blotter.operators import cleaning, current
from blotter.streaming import jobs, streams

T0 = dt.datetime(2023, 5, 1, 8, 0, 0)


def landed_batches(spark):
    """Three landing batches of made-up rows; the second repeats a row and a report."""
    def rows(batch, hour, items):
        return [dict(r, batch_id=batch, fetched_at=T0 + dt.timedelta(hours=hour)) for r in items]

    a = {"dr_no": "1", "date_occ": "2023-04-30T00:00:00.000", "time_occ": "2330", "status": "IC"}
    b = {"dr_no": "2", "date_occ": "2023-04-30T00:00:00.000", "time_occ": "2400", "status": "IC"}
    c = {"dr_no": None, "date_occ": "2023-05-01T00:00:00.000", "time_occ": "0100"}
    return [
        raw_frame(spark, rows(1, 0, [a, b, c])),
        raw_frame(spark, rows(2, 2, [dict(a, status="AA"), dict(a, status="AA"), b])),
        raw_frame(spark, rows(3, 5, [dict(b, status="AO", time_occ="0015")])),
    ]


def land(batch, folder, i):
    batch.coalesce(1).write.parquet(f"{folder}/landing_{i}")


def run_in_two_parts(spark, scratch, start_query, read_back):
    """Stream batches 1-2, stop, land batch 3, resume; compare with all batches at once."""
    batches = landed_batches(spark)
    land(batches[0], f"{scratch}/in", 0)
    land(batches[1], f"{scratch}/in", 1)

    def source():
        return streams.landed_stream(spark, f"{scratch}/in/*", max_files_per_trigger=1)

    for q in start_query(source()):
        streams.run_to_end(q)
    land(batches[2], f"{scratch}/in", 2)
    for q in start_query(source()):
        streams.run_to_end(q)
    for q in start_query(source()):
        streams.run_to_end(q)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    return read_back(), everything


def rowset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_clean_append_resumes_without_loss_or_repeat(spark, scratch):
    got, raw = run_in_two_parts(
        spark, scratch,
        lambda s: [streams.clean_append(s, f"{scratch}/out", f"{scratch}/ck")],
        lambda: spark.read.parquet(f"{scratch}/out"),
    )
    want = cleaning.clean_incidents(raw, keep=["batch_id", "fetched_at"])
    assert rowset(got.select(*want.columns)) == rowset(want)


def test_latest_state_matches_batch_upsert(spark, scratch):
    got, raw = run_in_two_parts(
        spark, scratch,
        lambda s: [streams.latest_state(s, f"{scratch}/table", f"{scratch}/ck", buckets=4)],
        lambda: current.read_current(spark, f"{scratch}/table"),
    )
    assert rowset(got) == rowset(current.latest_versions(raw))


def test_monthly_counts_and_dedup(spark, scratch):
    got, raw = run_in_two_parts(
        spark, scratch,
        lambda s: [streams.monthly_counts(s, f"{scratch}/counts", f"{scratch}/ck1"),
                   streams.dedup_rows(s, f"{scratch}/dedup", f"{scratch}/ck2")],
        lambda: spark.read.parquet(f"{scratch}/counts"),
    )
    want = cleaning.clean_incidents(raw).groupBy("year", "month").agg(F.count(F.lit(1)).alias("crime_count"))
    assert rowset(got) == rowset(want)
    assert rowset(spark.read.parquet(f"{scratch}/dedup")) == rowset(raw.distinct())


def test_quarantine_split_and_hourly_counts(spark, scratch):
    got, raw = run_in_two_parts(
        spark, scratch,
        lambda s: [streams.quarantine_split(s, f"{scratch}/clean", f"{scratch}/quar", f"{scratch}/ck1"),
                   *streams.arrival_hourly_counts(s, f"{scratch}/hourly", f"{scratch}/ck2")],
        lambda: spark.read.parquet(f"{scratch}/quar").drop("epoch"),
    )
    assert rowset(got) == rowset(cleaning.quarantine_invalid_records(raw))
    cleaned = spark.read.parquet(f"{scratch}/clean").drop("epoch")
    assert cleaned.count() == cleaning.clean_incidents(raw).count()
    hourly = {r.window_start.hour: (r.rows, r.reports) for r in streams.read_arrival_hourly_counts(spark, f"{scratch}/hourly").collect()}
    assert hourly == {8: (3, 2), 10: (3, 2), 13: (1, 1)}


@pytest.mark.parametrize("job", [
    "stream_arrival_hourly_counts",
    "stream_latest_state",
    "stream_monthly_counts",
    "stream_quarantine_split",
    "stream_occurrence_day_counts_watermark",
    "stream_clean_append",
    "stream_dedup_rows",
])
def test_table_stored_as_a_folder_streams_like_one_file(spark, scratch, job):
    rows = landed_batches(spark)[0]
    rows.coalesce(1).write.parquet(f"{scratch}/folder/incident_reports.parquet")
    part, = Path(f"{scratch}/folder/incident_reports.parquet").glob("part-*.parquet")
    Path(f"{scratch}/file").mkdir()
    shutil.copy(part, f"{scratch}/file/incident_reports.parquet")
    from_folder = rowset(getattr(jobs, job)(spark, f"{scratch}/folder"))
    assert from_folder
    assert from_folder == rowset(getattr(jobs, job)(spark, f"{scratch}/file"))


def test_landed_rows_without_report_numbers_give_an_empty_table_of_current_records(spark, scratch):
    rows = landed_batches(spark)[0].where(F.col("dr_no").isNull())
    rows.write.parquet(f"{scratch}/incident_reports.parquet")
    got = jobs.stream_latest_state(spark, scratch)
    assert got.columns == current.latest_versions(rows).columns
    assert got.collect() == []
