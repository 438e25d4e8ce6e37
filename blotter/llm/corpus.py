"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import output_path

TEXT_BYTES_PER_BUCKET = 8 << 20


def read_corpus(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    """One text table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def long_id(docs: DataFrame) -> Column:
    """`doc_id` as long. One that is long already stays a plain column: only then does Spark see that two
    joins move the same texts, and move them once."""
    own = F.col("doc_id")
    return own if isinstance(docs.schema["doc_id"].dataType, T.LongType) else own.cast("long").alias("doc_id")


def fresh_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder for one written result that no other run uses."""
    import uuid

    return output_path(spark, tables_dir, "corpus", f"{name}-{uuid.uuid4().hex[:12]}")


def bucket_count(docs: DataFrame, text: str = "text", size: int = TEXT_BYTES_PER_BUCKET) -> int:
    """Buckets to deal work out to, so that one holds about `size` bytes' worth of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(4, math.ceil(total / size))


def fold(doc_id: Column | str, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
