"""Incremental cleaning: append only landed batches not cleaned before.

The cleaned table carries each row's ``batch_id``. A run takes the landed
batches absent from both the table and the commit log beside it, cleans them
and appends them, then logs their ids. Because the table itself is consulted,
a run that stopped after appending but before logging does not append the
same batch again; a batch whose rows were all dropped by cleaning is skipped
through the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from .cleaning import clean_incidents


def _batch_ids(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select("batch_id")
    except AnalysisException:
        return None


def processed_batches(spark: SparkSession, table: str, log: str) -> DataFrame | None:
    """Batch ids already in the cleaned table or in the commit log."""
    seen = [df for df in (_batch_ids(spark, table), _batch_ids(spark, log)) if df is not None]
    if not seen:
        return None
    out = seen[0]
    for df in seen[1:]:
        out = out.unionByName(df)
    return out.distinct()


def append_new_batches(spark: SparkSession, raw: DataFrame, table: str, log: str) -> int:
    """Clean and append the landed batches not processed yet; return how many."""
    done = processed_batches(spark, table, log)
    new_rows = raw if done is None else raw.join(done, "batch_id", "left_anti")
    new_ids = [r.batch_id for r in new_rows.select("batch_id").distinct().collect()]
    if not new_ids:
        return 0
    fresh = raw.where(F.col("batch_id").isin(new_ids))
    cleaned = clean_incidents(fresh, keep=["batch_id"])
    cleaned.write.mode("append").partitionBy("year").parquet(table)
    spark.createDataFrame([(b,) for b in new_ids], "batch_id long").write.mode("append").parquet(log)
    return len(new_ids)
