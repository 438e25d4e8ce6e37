"""Jobs of the full refresh: clean, report, publish, and their incremental forms.

Each job takes a Spark session and the folder holding the landed tables,
writes what it produces below the session's work folder (see
:mod:`blotter.workspace`) and returns the written result read back.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import cleaning, current, dashboard, fetch, history, portal_fetch, reports
from ..schema import (
    CLEANED_COLUMNS, CLEANED_SCHEMA, FETCH_WINDOW, RECORD_FIELDS, RECORD_SCHEMA, REPORT_SCHEMAS, extended)
from ..sources import portal, publish, storage, tables
from ..workspace import folder_names, output_path


def cleaned_rows(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Cleaned rows of all landed incident rows (lazy; nothing is written)."""
    return cleaning.clean_incidents(tables.incident_reports(spark, tables_dir), keep=keep)


def current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every report number, computed from the landed rows as they are now."""
    return current.latest_versions(tables.incident_reports(spark, tables_dir))


def clean_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every landed row and replace the year-partitioned cleaned table."""
    path = output_path(spark, tables_dir, "cleaned")
    storage.write_partitioned(cleaned_rows(spark, tables_dir), path)
    return storage.scan_partitioned(spark, path)


def store_report(spark: SparkSession, name: str, cleaned: DataFrame, path: str) -> DataFrame:
    """Compute one named report from cleaned rows, replace it at ``path``, read it back."""
    builder = reports.REPORTS[name][0]
    storage.write_report(builder(cleaned), path)
    return reports.report_order(name, storage.scan_report(spark, path, REPORT_SCHEMAS[name]))


def report_job(name: str):
    """Job computing report ``name`` from all landed rows and storing it."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        path = output_path(spark, tables_dir, "reports", name)
        return store_report(spark, name, cleaned_rows(spark, tables_dir), path)

    job.__name__ = name
    job.__doc__ = reports.REPORTS[name][0].__doc__
    return job


monthly_trend = report_job("monthly_trend")
yearly_trend = report_job("yearly_trend")
counts_by_type = report_job("counts_by_type")
counts_by_area = report_job("counts_by_area")
counts_by_weapon = report_job("counts_by_weapon")
victim_profile = report_job("victim_profile")


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the five dashboard reports, then publish each to a database table.

    The target database comes from ``blotter.publish.*`` settings (see
    :class:`blotter.sources.publish.PublishTarget`). Returns, per table read
    back after publishing, its row count and the sum of its counts.
    """
    # The five reports come from one scan and one shuffle (grouping sets); only
    # their combined groups are kept in memory while each report is stored.
    combined, cut = reports.reports_in_one_pass(cleaned_rows(spark, tables_dir), reports.PUBLISHED_REPORTS)
    combined.persist(StorageLevel.MEMORY_AND_DISK)
    stored = {}
    try:
        for name in reports.PUBLISHED_REPORTS:
            path = output_path(spark, tables_dir, "reports", name)
            storage.write_report(cut[name], path)
            stored[name] = path
    finally:
        combined.unpersist()
    target = publish.PublishTarget.from_conf(spark, output_path(spark, tables_dir, "published"))
    return publish.publish_reports(
        spark, stored, target,
        lambda s, p: storage.scan_report(s, p),
    )


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh in one application: fetch, land, clean, report, publish.

    The records come from the live portal when ``blotter.portal.url`` is set
    (see :func:`live_snapshot`); otherwise they are those the latest
    complete stored fetch run delivered, with those of every run it resumed.
    Each stage runs only after the one before it has
    succeeded; an exception stops the refresh before anything later is
    written. Returns one row per report: report, row_count, crime_count_total.
    """
    raw = landed_snapshot(spark, tables_dir)
    cleaned_path = output_path(spark, tables_dir, "refresh", "cleaned")
    storage.write_partitioned(cleaning.clean_incidents(raw), cleaned_path)
    cleaned = storage.scan_partitioned(spark, cleaned_path)

    combined, cut = reports.reports_in_one_pass(cleaned)
    combined.persist(StorageLevel.MEMORY_AND_DISK)
    stored = {}
    try:
        for name in reports.REPORTS:
            path = output_path(spark, tables_dir, "refresh", "reports", name)
            storage.write_report(cut[name], path)
            stored[name] = path
    finally:
        combined.unpersist()

    target = publish.PublishTarget.from_conf(spark, output_path(spark, tables_dir, "refresh", "published"))
    publish.publish_reports(
        spark, {n: stored[n] for n in reports.PUBLISHED_REPORTS}, target,
        lambda s, p: storage.scan_report(s, p),
    ).collect()

    summaries = [
        storage.scan_report(spark, stored[name], REPORT_SCHEMAS[name]).agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum("crime_count"), F.lit(0)).cast("long").alias("crime_count_total"),
        )
        for name in reports.REPORTS
    ]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def landed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw snapshot that a refresh works on and return its records' declared fields.

    A snapshot is a folder of its own, so the last one stays whole while the next is landed.
    """
    if spark.conf.get("blotter.portal.url", None):
        return live_snapshot(spark, output_path(spark, tables_dir, "refresh", "live"))
    runs = tables.fetch_runs(spark, tables_dir)
    chain = fetch.run_chain(runs)
    delivered = fetch.delivered_records(runs.join(chain, "run_id", "left_semi"), tables.fetch_pages(spark, tables_dir))
    landing = output_path(spark, tables_dir, "refresh", "snapshots", uuid.uuid4().hex)
    storage.land_raw(delivered.select("run_id", "page_id", "position", "record"), landing)
    return storage.scan_json(spark, landing, landed_record_schema()).select("record.*")


def live_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Fetch the live portal into the newest snapshot below ``root`` and return its records.

    A fetch that was stopped goes on where it ended; after a complete one, the next starts a new
    snapshot. Settings, all below ``blotter.portal``: ``url``, ``page_size``, ``where`` (the occurrence window
    unless set), ``max_rows``, ``parallelism``, ``pause`` and ``pages_at_once``. With ``start_offset`` the newest
    snapshot keeps its records before that offset and is fetched again from there.
    """
    def setting(name, default=None):
        return spark.conf.get(f"blotter.portal.{name}", default)

    def number(name, default=None):
        return None if setting(name, default) is None else int(setting(name, default))

    window = f"date_occ >= '{FETCH_WINDOW[0]}T00:00:00' AND date_occ <= '{FETCH_WINDOW[1]}T23:59:59'"
    page_size, start_offset = number("page_size", "1000"), number("start_offset")

    def read(offset: int, rows: int) -> DataFrame:
        return portal.read_portal(
            spark, setting("url"), page_size=page_size, where=setting("where", window), start_offset=offset, max_rows=rows,
            parallelism=setting("parallelism", "4"), pause=setting("pause", "0.5"))

    newest = max((int(name) for name in folder_names(spark, root)), default=1)
    ends = portal_fetch.fetch_ends(spark, f"{root}/{newest}").first()
    if ends and ends["complete"] and start_offset is None:
        newest += 1
    portal_fetch.fetch_live_into(
        spark, f"{root}/{newest}", read, page_size, number("pages_at_once", "500"), start_offset, number("max_rows"))
    return portal_fetch.landed_pages(spark, f"{root}/{newest}").select(*RECORD_FIELDS)


def landed_record_schema() -> StructType:
    """Schema of a landed snapshot line: provenance and the record's 13 fields."""
    return extended(StructType(), ("run_id", "long"), ("page_id", "long"), ("position", "integer")).add("record", RECORD_SCHEMA)


def quarantine_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside raw rows that fail a cleaning check, in a table beside the cleaned one.

    The count of each reason is written beside it (``quarantine_reasons``),
    computed from the stored quarantine table rather than from the raw rows.
    """
    path = output_path(spark, tables_dir, "quarantine")
    quarantined = cleaning.quarantine_invalid_records(tables.incident_reports(spark, tables_dir))
    quarantined.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    cleaning.reason_counts(stored).write.mode("overwrite").parquet(output_path(spark, tables_dir, "quarantine_reasons"))
    return stored


def upsert_latest_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed row into the current-records table and return it."""
    path = output_path(spark, tables_dir, "current")
    return current.merge_into_current(spark, tables.incident_reports(spark, tables_dir), path)


def incremental_clean_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean landed batches not yet in the cleaned table and append them.

    Processed batches are recorded in the table itself (its ``batch_id``
    column) and in a commit log written after each append, so a rerun or a
    restart after a failure adds nothing twice and loses nothing.
    """
    path = output_path(spark, tables_dir, "incremental", "cleaned")
    log = output_path(spark, tables_dir, "incremental", "batches")
    from ..operators.incremental import append_new_batches

    append_new_batches(spark, tables.incident_reports(spark, tables_dir), path, log)
    schema = extended(CLEANED_SCHEMA, ("batch_id", "long"))
    return storage.scan_partitioned(spark, path, schema)


def refresh_year_partition(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Rebuild one year of the cleaned table that :func:`clean_incidents` keeps.

    The table is written in full when it does not exist yet; else only the
    folder of ``year`` is replaced, and other years keep their files.
    """
    path = output_path(spark, tables_dir, "cleaned")
    cleaned = cleaned_rows(spark, tables_dir)
    if storage.table_exists(spark, path):
        storage.overwrite_partition(cleaned, path, year)
    else:
        storage.write_partitioned(cleaned, path)
    return storage.scan_partitioned(spark, path).where(F.col("year") == year).select(*CLEANED_COLUMNS)


def dashboard_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the dashboards' detail table: current reports with standard area and offence names."""
    path = output_path(spark, tables_dir, "dashboard_incidents")
    dashboard.dashboard_incidents(
        current_records(spark, tables_dir), tables.police_areas(spark, tables_dir), tables.offense_codes(spark, tables_dir),
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incident_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the history table: every landed version of each report and when it was current."""
    path = output_path(spark, tables_dir, "version_history")
    history.version_history(tables.incident_reports(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def portal_fetch_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch all datasets of the stored portal once, into a new snapshot, and return its records."""
    snapshot = output_path(spark, tables_dir, "portal", uuid.uuid4().hex)
    portal_fetch.fetch_pages_into(spark, tables.portal_responses(spark, tables_dir), snapshot)
    return portal_fetch.landed_pages(spark, snapshot)


def resume_portal_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch all datasets, restart those that stopped where they ended, and return the one snapshot of both.

    The snapshot stays between calls: one that was stopped goes on where it ended, and a finished one
    gains nothing. Datasets that are still incomplete are listed by
    :func:`blotter.operators.portal_fetch.fetch_ends`.
    """
    snapshot = output_path(spark, tables_dir, "portal", "resumed")
    responses = tables.portal_responses(spark, tables_dir)
    portal_fetch.fetch_pages_into(spark, responses, snapshot)
    portal_fetch.fetch_pages_into(spark, responses, snapshot, patient=True)
    return portal_fetch.landed_pages(spark, snapshot)
