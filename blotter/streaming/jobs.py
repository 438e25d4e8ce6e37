"""Streaming jobs over the landed incident table.

Each job streams ``incident_reports`` Parquet files, or folders of such files, from the
landing folder ``tables_dir`` until no file is left (an available-now trigger, in
micro-batches of ``blotter.stream.max_files_per_trigger`` files when set), keeps its
checkpoint and sink below the session's work folder, and returns the sink
read back. Running a job again resumes from its checkpoint: files already
processed are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import current
from ..schema import CLEANED_SCHEMA, RAW_COLUMNS, extended
from ..sources import storage
from ..workspace import output_path
from . import streams

LANDED_FILES = "incident_reports*.parquet"


def _paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    base = output_path(spark, tables_dir, "streams", name)
    return f"{base}/sink", f"{base}/checkpoint"


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files as a stream; ``blotter.stream.max_files_per_trigger`` sizes micro-batches."""
    max_files = spark.conf.get("blotter.stream.max_files_per_trigger", None)
    # A pattern in the path, unlike a filter on file names, also reaches the files of a table stored as a folder.
    landed = f"{tables_dir.rstrip('/')}/{LANDED_FILES}"
    return streams.landed_stream(spark, landed, int(max_files) if max_files else None)


def stream_clean_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean newly landed rows continuously and append them to a year-partitioned table."""
    sink, checkpoint = _paths(spark, tables_dir, "clean_append")
    streams.run_to_end(streams.clean_append(_source(spark, tables_dir), sink, checkpoint))
    schema = extended(CLEANED_SCHEMA, ("batch_id", "long"), ("fetched_at", "timestamp_ntz"))
    return storage.scan_partitioned(spark, sink, schema)


def stream_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly incident counts kept up to date as landed rows stream in."""
    sink, checkpoint = _paths(spark, tables_dir, "monthly_counts")
    streams.run_to_end(streams.monthly_counts(_source(spark, tables_dir), sink, checkpoint))
    return spark.read.schema("year int, month int, crime_count bigint").parquet(sink)


def stream_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-records table maintained by upserting every streamed version."""
    table, checkpoint = _paths(spark, tables_dir, "latest_state")
    streams.run_to_end(streams.latest_state(_source(spark, tables_dir), table, checkpoint))
    return current.read_current(spark, table)


def stream_arrival_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct reports landed per one-hour window of arrival."""
    sink, checkpoint = _paths(spark, tables_dir, "arrival_hourly")
    for q in streams.arrival_hourly_counts(_source(spark, tables_dir), sink, checkpoint):
        streams.run_to_end(q)
    return streams.read_arrival_hourly_counts(spark, sink)


def stream_dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed row once, exact re-deliveries dropped."""
    sink, checkpoint = _paths(spark, tables_dir, "dedup_rows")
    streams.run_to_end(streams.dedup_rows(_source(spark, tables_dir), sink, checkpoint))
    from ..schema import RAW_SCHEMA

    return spark.read.schema(RAW_SCHEMA).parquet(sink).select(*RAW_COLUMNS)


def stream_quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows routed to the cleaned and quarantine sinks; returns the quarantine sink."""
    base = output_path(spark, tables_dir, "streams", "quarantine_split")
    query = streams.quarantine_split(
        _source(spark, tables_dir), f"{base}/cleaned", f"{base}/quarantine", f"{base}/checkpoint"
    )
    streams.run_to_end(query)
    return streams.read_quarantine(spark, f"{base}/quarantine")


def stream_occurrence_day_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per occurrence day, rows later than a 30-day watermark left out."""
    sink, checkpoint = _paths(spark, tables_dir, "occurrence_days")
    streams.run_to_end(streams.occurrence_day_counts(_source(spark, tables_dir), sink, checkpoint))
    return streams.read_occurrence_day_counts(spark, sink).orderBy(F.col("day"))
