"""Current records: the latest landed version of every report number.

The portal serves a report again when it changes (a new case status, say),
so the landed table holds several versions of many report numbers. The
current version is the one landed last (greatest ``fetched_at``, then
greatest ``batch_id``); versions landed together that still differ are
settled by the least portal columns compared as text, NULL first.

The choice takes two steps. The last landing of each report number is found from
the numbers and landing times alone, with partial results before the shuffle.
Only rows of that landing are then compared whole, so no task sorts all columns of
its part of the input, and the other rows of a report number landed very many
times are spread over all tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import clock_micros
from ..schema import PORTAL_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, extended
from ..workspace import ensure_checkpoint_dir, remove_own_folder

#: Landed rows behind one file of a batch's delta.
ROWS_PER_FILE = 250_000


def version_key() -> Column:
    """Struct whose least value is the current version of a report number."""
    fields = [
        (-clock_micros(F.col("fetched_at"))).alias("k_time"),
        (-F.col("batch_id")).alias("k_batch"),
        *[F.col(c) for c in PORTAL_COLUMNS],
        F.col("batch_id"),
        F.col("fetched_at"),
    ]
    return F.struct(*fields)


def current_of(rows: DataFrame, keys: list[str], **also: Column) -> DataFrame:
    """Per group of ``keys`` its current version, a struct ``v``, and the aggregates ``also`` of all its rows.

    ``keys`` must not be NULL. The last landings are never broadcast: the tasks that read the input would then hold all
    of them, and sort the whole rows of their part.
    """
    landing = F.struct((-clock_micros(F.col("fetched_at"))).alias("k_time"), (-F.col("batch_id")).alias("k_batch"))
    timed = rows.withColumn("landing", landing)
    last = timed.groupBy(*keys).agg(F.min("landing").alias("landing"), *[a.alias(name) for name, a in also.items()])
    whole = timed.select(*keys, "landing", *[c for c in RAW_COLUMNS if c not in keys])
    return whole.join(last.hint("merge"), [*keys, "landing"]).groupBy(*keys, "landing").agg(
        F.min(version_key()).alias("v"), *[F.first(name).alias(name) for name in also]).drop("landing")


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per non-NULL ``dr_no``: its current version plus ``versions``.

    ``versions`` counts the landed rows with that report number.
    """
    best = current_of(raw.where(F.col("dr_no").isNotNull()), ["dr_no"], versions=F.count(F.lit(1)))
    return best.select(*[F.col(f"v.{c}").alias(c) for c in RAW_COLUMNS], "versions")


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Fold two current-records tables into one.

    Both have the current-record columns with ``versions``. The result is what
    :func:`latest_versions` gives over all landed rows behind both, whatever
    order the rows arrived in.
    """
    return fold_versions(current.select(*RAW_COLUMNS, "versions").unionByName(incoming.select(*RAW_COLUMNS, "versions")))


def fold_versions(tables: DataFrame) -> DataFrame:
    """The latest version of each report number among current-shaped rows, with all their versions counted.

    Each table has a report number once, so few rows share one. They are moved whole, and only once.
    """
    best = tables.repartition("dr_no").groupBy("dr_no").agg(
        F.min(version_key()).alias("v"), F.sum("versions").cast("long").alias("versions"))
    return best.select(*[F.col(f"v.{c}").alias(c) for c in RAW_COLUMNS], "versions")


def _bucket(n: int) -> Column:
    return F.pmod(F.xxhash64("dr_no"), F.lit(n)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def merge_into_current(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Bring the table at ``path`` up to date with the landed rows and return the current records.

    The table keeps one delta per landed batch: the batch's latest version of each
    report, and a mark made from the batch's rows. Only batches that are new or
    whose mark changed are written, each replacing its own delta whole, so a
    run that stops anywhere can be repeated. Deltas are merged when read, those alone that the landed
    rows still stand behind.
    """
    ensure_checkpoint_dir(spark)
    deltas = f"{path}/deltas"
    # A NULL counts as a value of its own, as the hash would pass over it.
    row_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in RAW_COLUMNS])
    landed = raw.groupBy("batch_id").agg(
        F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))).alias("mark"),
        F.count(F.lit(1)).alias("rows")).checkpoint()
    marks = landed
    if _exists(spark, deltas):
        stored = spark.read.parquet(deltas).select("batch_id", "mark").distinct()
        marks = landed.join(stored, ["batch_id", "mark"], "left_anti").checkpoint()
    if not marks.isEmpty():
        of_batch = F.broadcast(marks.withColumnRenamed("batch_id", "delta"))
        part = F.pmod(F.xxhash64("dr_no"), F.ceil(F.col("rows") / ROWS_PER_FILE)).alias("part")
        # Rows move once, to the task that both merges and writes their part of the delta.
        rows = raw.where(F.col("dr_no").isNotNull()).join(of_batch, F.col("batch_id") == F.col("delta")).select(
            "delta", part, *RAW_COLUMNS).repartition("delta", "part")
        best = rows.groupBy("delta", "part", "dr_no").agg(
            F.min(version_key()).alias("v"), F.count(F.lit(1)).alias("versions")).join(of_batch, "delta")
        (
            best.select("delta", *[F.col(f"v.{c}").alias(c) for c in RAW_COLUMNS], "versions", "mark")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delta").parquet(deltas)
        )
    if not _exists(spark, deltas):
        return latest_versions(raw)
    # A batch that left the input, or has no report numbers any more, leaves its delta behind.
    valid = spark.read.parquet(deltas).join(F.broadcast(landed), ["batch_id", "mark"], "left_semi")
    return fold_versions(valid.select(*RAW_COLUMNS, "versions"))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current-records table without its bookkeeping columns; it may hold no record yet."""
    return spark.read.schema(extended(RAW_SCHEMA, ("versions", "long"))).parquet(table).select(*RAW_COLUMNS, "versions")


def upsert_latest(
    spark: SparkSession, latest: DataFrame, table: str, stamp: int, buckets: int = 64
) -> None:
    """Upsert current-shaped rows into the bucketed table at ``table``.

    The table is partitioned by a hash bucket of ``dr_no``; only buckets the
    new rows touch are rewritten, each stamped with ``stamp``. Writes are
    rebalanced on the bucket, so adaptive execution sizes the files of each
    bucket (splitting a large bucket over several tasks) instead of every
    task writing a small file into every bucket. A bucket that
    already carries ``stamp`` was rewritten by this same upsert before a
    restart and is skipped, so replaying an upsert never counts versions twice.
    """
    incoming = latest.withColumn("bucket", _bucket(buckets))
    if not _exists(spark, table):
        (
            incoming.withColumn("stamp", F.lit(stamp).cast("long"))
            .hint("rebalance", "bucket")
            .write.mode("overwrite").partitionBy("bucket").parquet(table)
        )
        return
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return
    existing = spark.read.parquet(table).where(F.col("bucket").isin(touched))
    done = [r.bucket for r in existing.where(F.col("stamp") == stamp).select("bucket").distinct().collect()]
    todo = [b for b in touched if b not in set(done)]
    if not todo:
        return
    merged = merge_versions(
        existing.where(F.col("bucket").isin(todo)), incoming.where(F.col("bucket").isin(todo))
    ).withColumn("bucket", _bucket(buckets)).withColumn("stamp", F.lit(stamp).cast("long"))
    # Stage the merged buckets first: a path cannot be overwritten while the
    # same job still reads it.
    staging = f"{table}_staging/{uuid.uuid4().hex}"
    merged.hint("rebalance", "bucket").write.parquet(staging)
    (
        spark.read.parquet(staging).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket").parquet(table)
    )
    remove_own_folder(spark, staging)


def duplicate_report_audit(raw: DataFrame) -> DataFrame:
    """Report numbers landed more than once and how their copies differ.

    Most report numbers land once; they are left out by a count of numbers alone, before whole
    rows are compared.
    """
    known = raw.where(F.col("dr_no").isNotNull())
    repeated = known.groupBy("dr_no").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2).select("dr_no")
    copies = known.join(repeated, "dr_no", "left_semi")
    # Rows of one version in one batch are merged first, so the distinct counts see few rows.
    merged = copies.groupBy("dr_no", "batch_id", F.struct(*PORTAL_COLUMNS).alias("version")).agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    return merged.groupBy("dr_no").agg(
        F.sum("n").cast("long").alias("rows"),
        F.size(F.collect_set("batch_id")).cast("long").alias("batches"),
        F.size(F.collect_set("version")).cast("long").alias("versions"),
        F.min("first").alias("first_fetched_at"),
        F.max("last").alias("last_fetched_at"),
        F.coalesce(F.min("version.status") != F.max("version.status"), F.lit(False)).alias("status_changed"),
    )


def _status_landings(raw: DataFrame) -> tuple[DataFrame, Window]:
    """Landed statuses of each report, exact repeats merged, and their order.

    A report has at most one row per batch and status, so one task can order them.
    """
    rows = (
        raw.where(F.col("dr_no").isNotNull() & F.col("status").isNotNull())
        .select("dr_no", "fetched_at", "batch_id", "status")
        .distinct()
    )
    return rows, Window.partitionBy("dr_no").orderBy("fetched_at", "batch_id", "status")


def status_transitions(raw: DataFrame) -> DataFrame:
    """Counts of case-status changes between successive landed versions."""
    rows, order = _status_landings(raw)
    steps = rows.withColumn("from_status", F.lag("status").over(order)).where(F.col("from_status") != F.col("status"))
    return steps.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("dr_no").alias("reports")
    )


def status_dwell_time(raw: DataFrame) -> DataFrame:
    """How long cases stay in a status before it changes, per status left.

    For each report number, its landed versions are ordered as in
    :func:`status_transitions`; a status holds from the first landing that
    shows it until the landing that shows a different one. One row per status
    left at least once: changes (how often it was left), median_days and
    p90_days (the least duration that at least half, or nine tenths, of them
    do not exceed).

    Counts per whole hour show which hour holds each percentile; only the
    durations within that hour are then put in order.
    """
    rows, order = _status_landings(raw)
    begins = rows.withColumn("before", F.lag("status").over(order)).where(
        F.col("before").isNull() | (F.col("before") != F.col("status")))
    began = clock_micros(F.col("fetched_at"))
    held = (
        begins.select("status", (F.lead(began).over(order) - began).alias("micros"))
        .where(F.col("micros").isNotNull())
        .groupBy("status", "micros").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("hour", F.expr("micros div 3600000000"))
    )
    of_status = Window.partitionBy("status")
    targets = (
        held.groupBy("status", "hour").agg(F.sum("n").alias("n"))
        .withColumn("changes", F.sum("n").over(of_status))
        .withColumn("before", F.sum("n").over(of_status.orderBy("hour")) - F.col("n"))
        .withColumn("percent", F.explode(F.array(F.lit(50), F.lit(90))))
        .withColumn("place", F.expr("(changes * percent + 99) div 100 - before"))
        .where(F.col("place").between(1, F.col("n")))
        .drop("n", "before")
    )
    upto = F.sum("n").over(Window.partitionBy("status", "percent").orderBy("micros"))
    reached = held.join(targets, ["status", "hour"]).withColumn("upto", upto).where(F.col("upto") >= F.col("place"))

    def days(percent: int) -> Column:
        return F.min(F.when(F.col("percent") == percent, F.col("micros"))) / F.lit(86_400_000_000.0)

    return reached.groupBy("status").agg(
        F.max("changes").alias("changes"), days(50).alias("median_days"), days(90).alias("p90_days"))
