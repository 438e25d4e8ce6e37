"""Tokenised corpora as bit-packed blocks.

A written corpus is two Parquet tables in one folder. `blocks` holds runs of whole documents:
`shard` and `block` (order), `first` (ids of the shard before the block), `doc_ids`, `lengths`
(ids per document) and `packed`, the ids at `width` bits each. `shards` holds each shard's `start`,
the ids of the corpus before it. Position p of the corpus is found by its shard's start and its
block's first id, then read straight from the packed bits (`packing.unpack`).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import packing
from .corpus import bucket_count, fresh_path, read_corpus
from .encoding import TextEncoder

IDS_PER_BLOCK = 1 << 18
BLOCKS = ("shard int, block int, first long, n_ids long, width int, doc_ids array<long>, "
          "lengths array<long>, packed binary")

_encoders: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker process, so that later tasks find the words it has met."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Encode `text` of every document and write the ids in ascending `doc_id` order to `path`.

    `end_id` is appended to each document. A null or empty text has no ids but that one. Documents
    with the same id follow each other in the order of their texts; a null id comes first. Other
    columns are ignored. The texts are range-partitioned once, compressed, and encoded where they
    arrive; no task holds more than a block or the longest document.
    """
    tokenizer_json = Path(tokenizer_file).read_text()
    width = packing.width_for(max(_vocabulary_size(tokenizer_json), (end_id or 0) + 1))

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [compress(t.as_buffer()) if t.is_valid else None for t in batch.column(1).cast(pa.large_binary())]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, expand = _encoder(tokenizer_json), zstandard.ZstdDecompressor().decompress
        end = np.array([] if end_id is None else [end_id], np.uint32)
        shard, block, first, held = TaskContext.get().partitionId(), 0, 0, []
        waiting = 0
        for doc_id, ids in _encoded(batches, encoder, expand):
            held.append((doc_id, np.concatenate([ids, end])))
            waiting += len(held[-1][1])
            if waiting >= IDS_PER_BLOCK:
                yield _block(shard, block, first, width, held)
                block, first, held, waiting = block + 1, first + waiting, [], 0
        if held:
            yield _block(shard, block, first, width, held)

    shards = bucket_count(docs, size=32 << 20)
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(squeeze, "doc_id long, text binary")
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, BLOCKS)
        .write.option("compression", "zstd").parquet(f"{path}/blocks")
    )
    _write_shards(docs.sparkSession, path)


def _encoded(batches: Iterator[pa.RecordBatch], encoder: TextEncoder, expand) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, a few hundred texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            few = batch.slice(at, 256)
            doc_ids = few.column(0).to_pylist()
            texts = pa.array([expand(t.as_py()) if t.is_valid else b"" for t in few.column(1)], pa.large_binary())
            for row, ids, counts in encoder(texts):
                stops = np.cumsum(counts)
                for k, (stop, count) in enumerate(zip(stops.tolist(), counts.tolist())):
                    yield doc_ids[row + k], ids[stop - count : stop]


def _block(shard: int, block: int, first: int, width: int, held: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    """One row of the blocks table."""
    ids = np.concatenate([own for _, own in held])
    row = [shard, block, first, len(ids), width, [d for d, _ in held], [len(own) for _, own in held], packing.pack(ids, width)]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    names = [c.split()[0] for c in BLOCKS.split(", ")]
    return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], names)


def _vocabulary_size(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json).get_vocab_size()


def _write_shards(spark: SparkSession, path: str) -> None:
    """Start of each shard; there is one row per shard, a few dozen megabytes of text each."""
    totals = (
        spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n"))
        .orderBy("shard").collect()
    )
    start, rows = 0, []
    for total in totals:
        rows.append((total["shard"], start, total["n"]))
        start += total["n"]
    spark.createDataFrame(rows, "shard int, start long, n_ids long").coalesce(1).write.parquet(f"{path}/shards")


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with `start`, the position of each block's first id in the whole corpus."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    shards = spark.read.schema("shard int, start long, n_ids long").parquet(f"{path}/shards")
    starts = shards.select("shard", F.col("start").alias("shard_start"))
    return blocks.join(starts, "shard").withColumn("start", F.col("shard_start") + F.col("first")).drop("shard_start")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: `doc_id`, `start`, `n_tokens` and the CRC-32 of its ids."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, width, doc_ids, lengths, packed = (c[row].as_py() for c in batch.columns)
                counts = np.array(lengths, np.int64)
                stops = np.cumsum(counts)
                ids = packing.unpack(packed, width, 0, int(stops[-1])).astype("<u4")
                sums = [zlib.crc32(ids[b - n : b].tobytes()) for b, n in zip(stops.tolist(), lengths)]
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + stops - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    wanted = read_blocks(spark, path).select("start", "width", "doc_ids", "lengths", "packed")
    return wanted.mapInArrow(describe, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_range(spark: SparkSession, path: str, first: int, count: int) -> np.ndarray:
    """`count` ids from position `first` of the corpus, from the blocks that hold them alone."""
    rows = (
        read_blocks(spark, path)
        .where((F.col("start") < first + count) & (F.col("start") + F.col("n_ids") > first))
        .orderBy("start").select("start", "n_ids", "width", "packed").collect()
    )
    parts = [np.zeros(0, np.uint32)]
    for start, n, width, packed in rows:
        low, high = max(first, start), min(first + count, start + n)
        parts.append(packing.unpack(bytes(packed), width, low - start, high - low))
    return np.concatenate(parts)


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as token ids with the 50k byte-level vocabulary and describe what was written."""
    path = fresh_path(spark, tables_dir, "tokens")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_corpus(spark, tables_dir), path, tokenizer_file, end_id=2)
    return read_documents(spark, path)
