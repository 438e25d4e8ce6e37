"""Current records, incremental cleaning and partition rebuilds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from rows import BASE_TIME, raw_frame

from blotter.operators import current, incremental
from blotter.plans import refresh
from blotter.schema import PORTAL_COLUMNS, RAW_COLUMNS
from blotter.sources import tables

LATER = BASE_TIME + dt.timedelta(days=3)

# Made-up landed rows: versions of three report numbers, ties, NULL fields.
ROWS = [
    {"dr_no": "A", "status": "IC", "batch_id": 1, "fetched_at": BASE_TIME},
    {"dr_no": "A", "status": "AA", "batch_id": 2, "fetched_at": LATER},
    {"dr_no": "A", "status": "AO", "batch_id": 1, "fetched_at": LATER},
    {"dr_no": "B", "status": "IC", "area": "01", "batch_id": 2, "fetched_at": LATER},
    {"dr_no": "B", "status": None, "area": "01", "batch_id": 2, "fetched_at": LATER},
    {"dr_no": "B", "status": "AA", "area": None, "batch_id": 2, "fetched_at": LATER},
    {"dr_no": "C", "status": "IC", "batch_id": 3, "fetched_at": BASE_TIME},
    {"dr_no": "C", "status": "IC", "batch_id": 3, "fetched_at": BASE_TIME},
    {"dr_no": None, "status": "IC", "batch_id": 3, "fetched_at": LATER},
]


def brute_force_latest(rows):
    """Latest version by the stated rule, computed row by row in Python."""
    out = {}
    for r in rows:
        if r.get("dr_no") is None:
            continue
        full = {c: r.get(c) for c in RAW_COLUMNS}
        key = (
            -full["fetched_at"].timestamp(), -full["batch_id"],
            tuple((v is not None, v or "") for v in (full[c] for c in PORTAL_COLUMNS)),
        )
        best = out.get(full["dr_no"])
        if best is None or key < best[0]:
            out[full["dr_no"]] = (key, full, (best[2] if best else 0))
        out[full["dr_no"]] = (out[full["dr_no"]][0], out[full["dr_no"]][1], out[full["dr_no"]][2] + 1)
    return {k: (v[1]["status"], v[1]["area"], v[1]["batch_id"], v[2]) for k, v in out.items()}


def test_latest_versions_matches_brute_force(spark):
    got = {r.dr_no: (r.status, r.area, r.batch_id, r.versions) for r in current.latest_versions(raw_frame(spark, ROWS)).collect()}
    assert got == brute_force_latest(ROWS)
    assert got["A"] == ("AA", None, 2, 3)
    assert got["B"] == ("AA", None, 2, 3)


def test_merge_is_idempotent_and_order_free(spark, scratch):
    raw = raw_frame(spark, ROWS)
    one_shot = {tuple(r) for r in current.latest_versions(raw).collect()}
    for order in ([1, 2, 3], [3, 1, 2]):
        path = f"{scratch}/merge_{order[0]}"
        for b in order:
            current.merge_into_current(spark, raw.where(F.col("batch_id") == b), path)
        again = current.merge_into_current(spark, raw, path)
        assert {tuple(r) for r in again.collect()} == one_shot


def test_records_that_left_the_input_leave_the_table(spark, scratch):
    raw, path = raw_frame(spark, ROWS), f"{scratch}/current"
    current.merge_into_current(spark, raw, path)
    fewer = raw.where(F.col("batch_id") != 3)
    numberless = fewer.withColumn("dr_no", F.when(F.col("batch_id") != 2, F.col("dr_no")))
    for rows in (fewer, numberless, raw):
        assert {tuple(r) for r in current.merge_into_current(spark, rows, path).collect()} == {
            tuple(r) for r in current.latest_versions(rows).collect()}


def test_replayed_upsert_does_not_double_count(spark, scratch):
    raw = raw_frame(spark, ROWS)
    table = f"{scratch}/table"
    first = current.latest_versions(raw.where(F.col("batch_id") <= 2))
    second = current.latest_versions(raw.where(F.col("batch_id") == 3))
    current.upsert_latest(spark, first, table, stamp=0, buckets=4)
    current.upsert_latest(spark, second, table, stamp=1, buckets=4)
    current.upsert_latest(spark, second, table, stamp=1, buckets=4)
    got = {tuple(r) for r in current.read_current(spark, table).collect()}
    assert got == {tuple(r) for r in current.latest_versions(raw).collect()}


def test_incremental_append_adds_each_batch_once(spark, scratch):
    raw = raw_frame(spark, [dict(r, date_occ="2021-05-01", time_occ="0100") for r in ROWS])
    table, log = f"{scratch}/cleaned", f"{scratch}/log"
    assert incremental.append_new_batches(spark, raw.where(F.col("batch_id") == 2), table, log) == 1
    assert incremental.append_new_batches(spark, raw, table, log) == 2
    assert incremental.append_new_batches(spark, raw, table, log) == 0
    got = spark.read.parquet(table)
    assert got.count() == raw.where(F.col("dr_no").isNotNull()).count()
    assert sorted(r.batch_id for r in got.select("batch_id").distinct().collect()) == [1, 2, 3]


def test_refresh_year_partition_leaves_other_years(spark, sf001):
    refresh.clean_incidents(spark, sf001)
    first = refresh.refresh_year_partition(spark, sf001, 2023).count()
    from blotter.workspace import output_path

    root = output_path(spark, sf001, "cleaned").replace("file:", "")
    def listing():
        return {
            (d, f, os.path.getmtime(os.path.join(root, d, f)))
            for d in os.listdir(root) if d.startswith("year=") and d != "year=2023"
            for f in os.listdir(os.path.join(root, d))
        }
    before = listing()
    again = refresh.refresh_year_partition(spark, sf001, 2023)
    assert listing() == before
    assert first == again.count() == refresh.cleaned_rows(spark, sf001).where("year = 2023").count()


def test_duplicate_audit_and_transitions(spark):
    raw = raw_frame(spark, ROWS)
    audit = {r.dr_no: r for r in current.duplicate_report_audit(raw).collect()}
    assert set(audit) == {"A", "B", "C"}
    assert (audit["C"].rows, audit["C"].versions, audit["C"].status_changed) == (2, 1, False)
    assert (audit["A"].batches, audit["A"].versions, audit["A"].status_changed) == (2, 3, True)
    trans = {(r.from_status, r.to_status): r.transitions for r in current.status_transitions(raw).collect()}
    # A: IC (t0) -> AA (t1, batch 2) after AO (t1, batch 1); B: AA -> IC within one landing.
    assert trans == {("IC", "AO"): 1, ("AO", "AA"): 1, ("AA", "IC"): 1}


def test_latest_version_ignores_session_time_zone(spark):
    # 02:30 does not exist on 2021-03-14 in New York; a zoned cast would tie it with 03:30.
    rows = [
        {"dr_no": "Z", "status": "IC", "batch_id": 7, "fetched_at": dt.datetime(2021, 3, 14, 2, 30)},
        {"dr_no": "Z", "status": "AA", "batch_id": 1, "fetched_at": dt.datetime(2021, 3, 14, 3, 30)},
        {"dr_no": "Y", "status": "IC", "batch_id": 1, "fetched_at": dt.datetime(2021, 1, 1, 0, 0, 0, 1)},
        {"dr_no": "Y", "status": "AA", "batch_id": 2, "fetched_at": dt.datetime(2021, 1, 1, 0, 0, 0, 0)},
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.dr_no: r.status for r in current.latest_versions(raw_frame(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == {"Z": "AA", "Y": "IC"}


def test_no_task_sorts_whole_rows_of_its_part_of_the_input(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        latest = current.latest_versions(tables.incident_reports(spark, sf001))
        plan = latest._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    last_exchange = max(i for i, line in enumerate(plan) if "Exchange" in line)
    before_exchange = [line for line in plan[last_exchange:] if "Aggregate" in line]
    assert before_exchange
    assert not any("date_rptd" in line for line in before_exchange)


def test_last_landings_are_not_broadcast_to_the_readers_of_whole_rows(spark, sf001):
    latest = current.latest_versions(tables.incident_reports(spark, sf001))
    latest.collect()  # the plan may change while it runs
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_merging_moves_whole_rows_once(spark, scratch):
    rows = raw_frame(spark, [{"dr_no": str(k % 5), "status": str(k), "batch_id": 1} for k in range(9)])
    tables = rows.withColumn("versions", F.lit(1).cast("long"))
    folded = current.fold_versions(tables)
    assert folded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.dr_no, r.status, r.versions) for r in folded.collect()) == sorted(
        (r.dr_no, r.status, r.versions) for r in current.latest_versions(rows).collect())
