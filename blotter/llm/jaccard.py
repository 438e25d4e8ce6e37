"""Joining documents on the Jaccard similarity of their word n-grams.

Each text is its set of five-word shingles. MinHash values propose candidates: sets that agree on
some short combination of values are brought together. Within a group of candidates the values are
compared a few at a time, and a pair is dropped as soon as the posterior probability that it reaches
the threshold falls below a tolerance (Bayesian pruning). The shingle sets decide on all pairs left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import spans
from .corpus import fresh_path, read_corpus
from .groups import connected

WORDS = 5
THRESHOLD = 0.8
VALUES = 128
#: Combinations of MinHash values that bring sets together, and their length. A pair at the threshold
#: misses all of them less than once in a million times, also though combinations share values.
COMBINATIONS, LENGTH = 84, 6
#: Values compared between two looks at the posterior, and the probability under which a pair is dropped.
STEP, TOLERANCE = 32, 1e-7
#: Most sets of one kind in a task; larger groups are compared block by block.
BLOCK = 256

_rng = np.random.Generator(np.random.PCG64(10))
_MULTIPLIERS = _rng.integers(1, 1 << 62, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Each shuffle of the values is dealt out to combinations that have none in common.
_AT_ONCE = VALUES // LENGTH
_CHOSEN = np.concatenate([_rng.permutation(VALUES)[: _AT_ONCE * LENGTH].reshape(-1, LENGTH) for _ in range(COMBINATIONS // _AT_ONCE)])

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = True
_WORD[128:] = True


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, distinct shingles in order of their documents, and where each document's start.

    A text of fewer words than a shingle is one shingle of them all; one without words is a single
    shingle of its bytes, so that equal texts always have equal sets.
    """
    for chunk in spans.chunks(pc.utf8_lower(texts.cast(pa.large_string())).fill_null("")):
        starts, ends, docs = spans.runs(_WORD[chunk.data], chunk.bounds)
        hasher = spans.SpanHasher(chunk.data)
        grams, owners = spans.joined(hasher(starts, ends), docs, WORDS)
        short = np.flatnonzero(np.bincount(owners, minlength=chunk.rows) == 0)
        if len(short):
            low, high = chunk.bounds[short].copy(), chunk.bounds[short + 1].copy()
            words = np.bincount(docs, minlength=chunk.rows)[short]
            first = np.searchsorted(docs, short)
            whole = hasher(low, high)
            for k in np.flatnonzero(words):
                own = hasher(starts[first[k] : first[k] + words[k]], ends[first[k] : first[k] + words[k]])
                whole[k] = spans.joined(own, np.zeros(len(own), np.int64), len(own))[0][0]
            grams, owners = np.concatenate([grams, whole]), np.concatenate([owners, short])
        order = np.lexsort((grams, owners))
        grams, owners = grams[order], owners[order]
        keep = np.ones(len(grams), bool)
        keep[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
        grams, owners = grams[keep], owners[keep]
        yield chunk.first_row, grams, np.searchsorted(owners, np.arange(chunk.rows + 1))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set by hash, with its MinHash values cut to a byte and their combinations."""
    for batch in batches:
        for first, grams, bounds in _shingles(batch.column(1)):
            starts, rows = bounds[:-1], len(bounds) - 1
            least = np.stack([np.minimum.reduceat(grams * m, starts) for m in _MULTIPLIERS], 1)
            # The sum of distinct hashes stands for the set, whatever their order.
            sets = spans.mix(np.add.reduceat(spans.mix(grams), starts))
            keys = np.zeros((rows, COMBINATIONS), np.uint64)
            for k in range(LENGTH):
                keys = keys * np.uint64(0x9E3779B97F4A7C15) + least[:, _CHOSEN[:, k]]
            keys = spans.mix(keys + np.arange(COMBINATIONS, dtype=np.uint64))
            values = (spans.mix(least) >> np.uint64(56)).astype(np.uint8)
            flat = pa.array(spans.signed(keys).ravel())
            yield pa.record_batch(
                [batch.column(0).slice(first, rows), pa.array(spans.signed(sets)), pa.array([v.tobytes() for v in values], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * COMBINATIONS, pa.int32()), flat)],
                ["doc_id", "set", "values", "keys"],
            )


@lru_cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among `compared` that keep a pair, under a uniform prior on similarity."""
    similarity = (np.arange(20_000) + 0.5) / 20_000
    # Values cut to a byte also agree by chance.
    equal = similarity + (1 - similarity) / 256
    for matches in range(compared + 1):
        log = matches * np.log(equal) + (compared - matches) * np.log1p(-equal + 1e-12)
        weight = np.exp(log - log.max())
        if weight[similarity >= threshold].sum() >= tolerance * weight.sum():
            return matches
    return compared


def _pairs_to_verify(values: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that sizes and, step by step, MinHash values leave possible."""
    small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    possible = small >= threshold * large
    left, right = left[possible], right[possible]
    matches = np.zeros(len(left), np.int64)
    for start in range(0, VALUES, STEP):
        matches += (values[left, start : start + STEP] == values[right, start : start + STEP]).sum(1)
        stay = matches >= least_matches(start + STEP, threshold, TOLERANCE)
        left, right, matches = left[stay], right[stay], matches[stay]
    return left, right


def _compare(threshold: float) -> callable:
    """Compares the sets of one pair of blocks; gives each set's links there and its lowest relative."""

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        second = table.column("second").to_numpy(zero_copy_only=False)
        grams = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("grams")]
        values = np.stack([np.frombuffer(x.as_py(), np.uint8) for x in table.column("values")])
        sizes = np.array([len(g) for g in grams])
        root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        cross = second.any()
        for k in range(len(ids)):
            others = np.flatnonzero(second) if cross else np.arange(k + 1, len(ids))
            if cross and second[k]:
                continue
            for a, b in zip(*_pairs_to_verify(values, sizes, np.full(len(others), k), others, threshold)):
                x, y = (grams[a], grams[b]) if sizes[a] <= sizes[b] else (grams[b], grams[a])
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                if common >= threshold * (len(x) + len(y) - common):
                    links[a] += copies[b]
                    links[b] += copies[a]
                    low, high = sorted((top(a), top(b)), key=lambda i: ids[i])
                    root[high] = low
        linked = np.flatnonzero(links)
        return pa.table({"node": ids[linked], "links": links[linked], "root": ids[[top(k) for k in linked]] if len(linked) else ids[:0]})

    return compare


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, grams, bounds in _shingles(batch.column("text")):
            own = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            rest = batch.select(["node", "group", "copies", "blocks", "values"]).slice(first, len(own))
            yield pa.record_batch([*rest.columns, pa.array(own, pa.binary())], [*rest.schema.names, "grams"])


def similar_documents(docs: DataFrame, work_path: str, threshold: float = THRESHOLD) -> DataFrame:
    """`class_id` and `n_links` of every document: its group of similar texts, and how many it is similar to.

    A class is named by its smallest `doc_id`; a document without similar ones is a class of its own.
    Links count every other document at `threshold` or above, copies included. Texts without words,
    null and empty ones too, are similar to equal texts alone. Rows without `doc_id` get no class and
    no links. Columns other than `doc_id` and `text` are ignored.

    Copies are compared once, through the one with the smallest id. Intermediate tables are written below `work_path`.
    """
    spark = docs.sparkSession
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    named.mapInArrow(_describe, "doc_id long, set long, values binary, keys array<long>").write.parquet(f"{work_path}/described")
    described = spark.read.parquet(f"{work_path}/described")
    sets = described.groupBy("set").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    members = described.select("doc_id", "set").join(sets, "set")

    # Documents that share a combination with another: the bucket's smallest id stands for the bucket.
    heads = described.select("doc_id", "set", "keys", "values").join(sets.withColumnRenamed("node", "doc_id"), ["set", "doc_id"])
    heads = heads.dropDuplicates(["doc_id"])
    postings = heads.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    buckets = postings.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = postings.join(buckets, "key").where("node > low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    hung = connected(met)
    groups = hung.select(F.col("id").alias("node"), F.col("root").alias("group")).union(hung.select("root", "root").distinct())
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    candidates = groups.join(sizes, "group").join(heads.select(F.col("doc_id").alias("node"), "copies", "values"), "node")

    # Each block meets itself and every other block of its group, so a group of any size is spread out.
    texts = candidates.join(named.withColumnRenamed("doc_id", "node"), "node").dropDuplicates(["node"])
    packed = texts.select("node", "group", "copies", "blocks", "values", "text").mapInArrow(
        _sets, "node long, group long, copies long, blocks int, values binary, grams binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = packed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = meetings.select(
        "group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
        (F.col("own") > F.col("other")).alias("second"), "node", "copies", "values", "grams",
    ).groupBy("group", "one", "two").applyInArrow(_only_meetings(_compare(threshold)), "node long, links long, root long")
    compared.write.parquet(f"{work_path}/compared")
    compared = spark.read.parquet(f"{work_path}/compared")

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = links.join(classes.withColumnRenamed("id", "node"), "node", "left")
    result = members.join(found, "node", "left").select(
        "doc_id", F.coalesce("root", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    unnamed = docs.where("doc_id is null").select(F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(0).cast("long"))
    return result.union(unnamed)


def _only_meetings(compare: callable) -> callable:
    """Two different blocks are compared only if both have sets."""

    def of(table: pa.Table) -> pa.Table:
        one, two = table.column("one")[0].as_py(), table.column("two")[0].as_py()
        second = table.column("second").to_numpy(zero_copy_only=False)
        if one != two and (second.all() or not second.any()):
            table = table.slice(0, 1)
        return compare(table)

    return of


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of similar texts and number of links of every document."""
    return similar_documents(read_corpus(spark, tables_dir), fresh_path(spark, tables_dir, "similar"))


def one_of_each(docs: DataFrame, work_path: str) -> DataFrame:
    """`docs` with one document of each class of similar texts, the one with the smallest id.

    Repeated rows of one id count as copies and leave one row. Rows without `doc_id` all stay.
    """
    found = similar_documents(docs, work_path).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
