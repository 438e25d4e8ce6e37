"""Structured Streaming counterparts of the batch jobs.

Landed rows arrive as Parquet files in a landing folder, in ascending
``fetched_at``. Each stream reads that folder with a declared schema and keeps
its progress in a checkpoint folder, so a stopped stream resumes exactly where
it stopped. ``max_files_per_trigger`` sets the micro-batch size.

Sinks are exactly-once: the file sink commits through its own log, and the
``foreachBatch`` sinks either replace a partition named after the micro-batch
id or stamp what they rewrite with it, so a replayed micro-batch rewrites the
same data instead of adding it twice.

Watermarks need a zoned timestamp while the landed times are local clock
times, so each stream derives an event-time column for state eviction only;
grouping keys keep the clock values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import cleaning, current
from ..schema import RAW_COLUMNS, RAW_SCHEMA


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed rows from the Parquet files at ``path``.

    ``path`` may be a pattern. What it matches may be files or folders of files.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def event_time(ntz_col: str) -> F.Column:
    """Zoned copy of a clock-time column, used only to drive a watermark."""
    return F.col(ntz_col).cast("timestamp")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_append(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Clean landed rows and append them, with batch_id and fetched_at, to ``sink``.

    The sink is partitioned by year, like the batch cleaned table.
    """
    cleaned = cleaning.clean_incidents(stream, keep=["batch_id", "fetched_at"])
    return (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year")
        .trigger(availableNow=True)
        .start(sink)
    )


def monthly_counts(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Running counts per (year, month) of cleaned rows, rewritten after each micro-batch.

    The counts live in the streaming state store (checkpointed); each
    micro-batch replaces the sink with the complete, updated table.
    """
    counts = cleaning.clean_incidents(stream).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("crime_count")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def latest_state(stream: DataFrame, table: str, checkpoint: str, buckets: int = 64) -> StreamingQuery:
    """Upsert each micro-batch's rows into the current-records table at ``table``."""

    def upsert(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        current.upsert_latest(spark, current.latest_versions(batch), table, stamp=epoch, buckets=buckets)

    return (
        stream.select(*RAW_COLUMNS).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )


def arrival_hourly_counts(
    stream: DataFrame, sink: str, checkpoint: str, lateness: str = "1 hour"
) -> list[StreamingQuery]:
    """Rows and distinct report numbers landed per one-hour window of ``fetched_at``.

    Two queries share the source: one counts rows per window, the other drops
    repeated (window, dr_no) pairs, evicting them once the watermark passes
    the window, and counts what remains. Both sinks are complete tables.
    """
    # The clock's own minutes and seconds are taken off, so no session time zone moves an hour.
    clock = F.col("fetched_at").cast("timestamp_ntz")
    past_hour = F.make_dt_interval(mins=F.minute(clock), secs=F.date_part(F.lit("SECOND"), clock))
    windowed = stream.withColumn("window_start", clock - past_hour)
    rows = windowed.groupBy("window_start").agg(F.count(F.lit(1)).alias("rows"))
    reports = (
        windowed.where(F.col("dr_no").isNotNull())
        .withColumn("event_hour", event_time("window_start"))
        .withWatermark("event_hour", lateness)
        .dropDuplicates(["window_start", "event_hour", "dr_no"])
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("reports"))
    )

    def writer(df: DataFrame, name: str) -> StreamingQuery:
        def publish(batch: DataFrame, epoch: int) -> None:
            batch.write.mode("overwrite").parquet(f"{sink}/{name}")

        return (
            df.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start()
        )

    return [writer(rows, "rows"), writer(reports, "reports")]


def read_arrival_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    rows = spark.read.parquet(f"{sink}/rows")
    reports = spark.read.parquet(f"{sink}/reports")
    return rows.join(reports, "window_start", "left").select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "rows",
        F.coalesce("reports", F.lit(0).cast("long")).alias("reports"),
    )


def dedup_rows(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "1 day") -> StreamingQuery:
    """Pass each distinct landed row once; exact re-deliveries are dropped.

    Identical rows share ``fetched_at``, so the seen-row state of rows older
    than the watermark can be evicted without letting a repeat through.
    """
    distinct = (
        stream.withColumn("event_time", event_time("fetched_at"))
        .withWatermark("event_time", lateness)
        .dropDuplicates([*RAW_COLUMNS, "event_time"])
        .select(*RAW_COLUMNS)
    )
    return (
        distinct.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


def quarantine_split(stream: DataFrame, cleaned_sink: str, quarantine_sink: str, checkpoint: str) -> StreamingQuery:
    """Route each micro-batch to the cleaned sink and to the quarantine sink.

    Both sinks are written from one ``foreachBatch``, so they share one
    checkpoint; each micro-batch replaces its own ``epoch=`` partitions in both,
    which makes a replayed micro-batch idempotent. The cleaned sink is
    partitioned by year first, as that of :func:`clean_append`.
    """

    def route(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            stamp = F.lit(epoch).cast("long").alias("epoch")
            (
                cleaning.clean_incidents(batch, keep=["batch_id", "fetched_at"]).select("*", stamp)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("year", "epoch").parquet(cleaned_sink)
            )
            (
                cleaning.quarantine_invalid_records(batch).select("*", stamp)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("epoch").parquet(quarantine_sink)
            )
        finally:
            batch.unpersist()

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(route)
        .trigger(availableNow=True)
        .start()
    )


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of the quarantine sink, which may hold none."""
    columns = "dr_no string, date_occ string, time_occ string, batch_id long, fetched_at timestamp_ntz, reasons array<string>"
    return spark.read.schema(columns).parquet(sink).drop("epoch")


def occurrence_day_counts(
    stream: DataFrame, sink: str, checkpoint: str, lateness: str = "30 days"
) -> StreamingQuery:
    """Counts per occurrence day, dropping rows later than a 30-day event-time watermark.

    Rows whose occurrence day is older than the watermark (the latest day seen
    minus ``lateness``) when they arrive are not counted. Updated days are
    written per micro-batch; the latest update of each day is its count.
    """
    days = (
        cleaning.clean_incidents(stream)
        .where(F.col("datetime_occurrence").isNotNull())
        .withColumn("day", F.to_date("datetime_occurrence"))
        .withColumn("event_day", F.col("day").cast("timestamp"))
        .withWatermark("event_day", lateness)
        .groupBy("event_day", "day")
        .agg(F.count(F.lit(1)).alias("crime_count"))
        .select("day", "crime_count")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        (
            batch.select("*", F.lit(epoch).cast("long").alias("epoch"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch").parquet(sink)
        )

    return (
        days.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def read_occurrence_day_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Final count per day: the one written by the latest micro-batch updating it."""
    updates = spark.read.parquet(sink)
    return updates.groupBy("day").agg(F.max_by("crime_count", "epoch").alias("crime_count"))
