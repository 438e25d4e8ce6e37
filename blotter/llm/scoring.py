"""Language-model scores of texts, with n-gram counts in a log-frequency Bloom filter.

Counts are cut to levels that grow geometrically, and a word pair of level q is put into the filter q
times, once for each level up to its own. Its count is read back by probing level after level until
one is missing. The filter holds every pair of the corpus and grows with it, so it is made in slices
by key, as are the exact counts of words. Texts are worked on in groups: a group sends its different
words and pairs to their slices, with their counts in the texts to learn from. A slice adds them up,
and what it then says about each of the group's keys goes back to the group.

A word's probability mixes the pair's relative frequency after the word before it with the word's own
frequency. The weight of pairs is the share of all pairs' occurrences that are not their only one, which
is how likely the next pair of a text is to be a known one.

The probabilities of all words that may follow add up to no more than one: counts are read as the least of
their level, and a pair that isn't there is so rarely found that this adds less than is held back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import spans
from .corpus import bucket_count, fold, read_corpus

GROWTH = 1.25
#: Probes that tell levels apart. One probe more halves the share of absent keys that seem present.
PROBES = 4
#: Part of a pair's probability held back for pairs that seem present.
HELD_BACK = 0.05

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_END = np.uint64(0x5EED5EED5EED5EED)
_PAIR = np.uint64(0xA0761D6478BD642F)


def tokens(chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words, each text closed by an end token, and their rows."""
    data = _LOWER[chunk.data]
    starts, ends, docs = spans.runs(~_SEPARATOR[data], chunk.bounds)
    out = np.full(len(starts) + chunk.rows, _END, np.uint64)
    out[np.arange(len(starts)) + docs] = spans.SpanHasher(data)(starts, ends)
    return out, np.repeat(np.arange(chunk.rows), np.bincount(docs, minlength=chunk.rows) + 1)


def before(words: np.ndarray) -> np.ndarray:
    """The word before each; texts follow each other, so a text's first word comes after an end."""
    return np.concatenate([[_END], words[:-1]]).astype(np.uint64)


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return spans.mix(first * _PAIR + second)


def levels(least: int, most: int = 1 << 50) -> np.ndarray:
    """Smallest count of each level: exact for small counts, growing geometrically afterwards."""
    steps = [max(1, least)]
    while steps[-1] < most:
        steps.append(max(steps[-1] + 1, int(steps[-1] * GROWTH)))
    return np.array(steps)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


class CountFilter:
    """Bloom filter from keys to count levels. The first level, which says whether a key is there, takes more probes."""

    def __init__(self, data: bytes, levels: int, first_probes: int):
        # Bits of the first level come first; their number is ahead of them.
        self.bits = int.from_bytes(data[:8], "little"), 8 * len(data) - 64 - int.from_bytes(data[:8], "little")
        self.data, self.levels, self.first_probes = np.frombuffer(data, np.uint8, offset=8), levels, first_probes

    @staticmethod
    def places(keys: np.ndarray, level: int, bits: int, probes: int) -> Iterator[np.ndarray]:
        """The bits of keys at a level, probe by probe, among `bits` bits."""
        own = spans.mix(keys + np.uint64(level * 0xC2B2AE3D27D4EB4F % (1 << 64)))
        step = spans.mix(own + np.uint64(1)) | np.uint64(1)
        for _ in range(probes):
            yield ((own >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)).astype(np.int64)
            own = own + step

    @classmethod
    def of(cls, keys: np.ndarray, level: np.ndarray, first_probes: int) -> bytes:
        """The filter of keys and their levels. Half of the bits of each part are set."""
        parts = []
        for first, probes, items in ((True, first_probes, len(keys)), (False, PROBES, int(level.sum()) - len(keys))):
            bits = 8 * (int(items * probes / np.log(2)) // 8 + 1)
            marks = np.zeros(bits, bool)
            for step in range(1, 2) if first else range(2, int(level.max(initial=0)) + 1):
                for at in cls.places(keys[level >= step], step, bits, probes):
                    marks[at] = True
            parts.append(np.packbits(marks, bitorder="little").tobytes())
        return (8 * len(parts[0])).to_bytes(8, "little") + b"".join(parts)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key; 0 for those not in the filter."""
        found = np.zeros(len(keys), np.uint8)
        left = np.arange(len(keys))
        for level in range(1, self.levels + 1):
            first = level == 1
            own, at_least = keys[left], np.arange(len(left))
            for probe in self.places(own, level, self.bits[not first], self.first_probes if first else PROBES):
                at = probe[at_least] + (0 if first else self.bits[0])
                at_least = at_least[self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0]
            left = left[at_least]
            if not len(left):
                break
            found[left] = level
        return found


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key in order with its total count, if it has any."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, counts = keys[first], np.add.reduceat(counts, first)
    return keys[counts > 0], counts[counts > 0]


class Model(NamedTuple):
    """Totals of tokens and of different words, and the weight of pairs."""

    total: int
    distinct: int
    weight: float


class Counts(NamedTuple):
    """Per token of some texts: its text, and the counts of the word, of the one before it, and of both together."""

    rows: np.ndarray
    single: np.ndarray
    history: np.ndarray
    together: np.ndarray


def _different(words: np.ndarray) -> tuple[tuple[int, np.ndarray], ...]:
    return (1, words), (2, pair(before(words), words))


SENT = "part int, kind int, bucket int, keys binary, counts binary"
#: `number` counts a slice's different words, or its pairs that occur once; it and `total` are in one row of a slice.
ANSWERED = "part int, kind int, bucket int, counts binary, number long, total long"
_KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [c.split() for c in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table([pa.array(c, _KINDS[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = [compress(t.as_buffer()) if t.is_valid else None for t in batch.column(2).cast(pa.large_binary())]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["row", "learns", "text"])


def _tokens_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    expand = zstandard.ZstdDecompressor().decompress
    texts = pa.array([expand(t.as_py()) if t.is_valid else b"" for t in table.column("text")], pa.large_binary())
    found = [(words, rows + chunk.first_row) for chunk in spans.chunks(texts) for words, rows in [tokens(chunk)]]
    return tuple(np.concatenate(c) for c in zip(*found))


def with_counts(docs: DataFrame, learns: Column, use: Callable[[np.ndarray, Counts, Model], pa.Table], schema: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """What `use` makes of the keys of a group of texts, the counts of all their tokens, and the model.

    Counts are those in the texts for which `learns` is true. Texts are grouped by `key`, some megabytes at
    a time. Answers come back in the order in which the keys were sent, so without them.
    """
    groups = buckets = bucket_count(docs, text, size=16 << 20)
    # Words take two bytes or more, so there are fewer different ones than this. A pair that isn't there
    # may seem present after any word: for all words together, this adds less than is held back.
    probes = math.ceil(math.log2((buckets << 24) / HELD_BACK))
    steps = levels(1)
    texts = docs.select(F.col(key).cast("long").alias("row"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col(text).alias("text")).mapInArrow(
        _squeeze, "row long, learns boolean, text binary").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))

    def send(table: pa.Table) -> pa.Table:
        (words, rows), out = _tokens_of(table), []
        learned = table.column("learns").to_numpy()[rows]
        for kind, keys in _different(words):
            keys, which = np.unique(keys, return_inverse=True)
            counts = np.bincount(which, learned, len(keys)).astype("<u4")
            bounds = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1))
            out += [(table.column("part")[0].as_py(), kind, b, keys[x:y].tobytes(), counts[x:y].tobytes())
                    for b, (x, y) in enumerate(zip(bounds[:-1], bounds[1:])) if y > x]
        return _table(out, SENT)

    def answer(sent: pa.Table) -> pa.Table:
        """Add up a slice's counts, make its part of the filter, and look up what each group sent."""
        kind = sent.column("kind")[0].as_py()
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in sent.column("keys")]
        known, counts = _added(np.concatenate(keys), np.concatenate([np.frombuffer(c.as_py(), "<u4") for c in sent.column("counts")]))
        if kind == 2:
            pairs = CountFilter(CountFilter.of(known, np.searchsorted(steps, counts, "right"), probes), len(steps), probes)
        out = []
        for part, bucket, own in zip(sent.column("part").to_pylist(), sent.column("bucket").to_pylist(), keys):
            if kind == 2:
                found = pairs(own)
            else:
                at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
                found = np.where(known[at] == own, counts[at], 0).astype("<i8") if len(known) else np.zeros(len(own), "<i8")
            number = int((counts == 1).sum()) if kind == 2 else len(known)
            out.append((part, kind, bucket, found.tobytes(), *((0, 0) if out else (number, int(counts.sum())))))
        return _table(out, ANSWERED)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, rows = _tokens_of(table)
        first = answers.slice(0, 1).to_pylist()[0]
        model = Model(first["tokens"], first["words"], 1 - first["once"] / (first["tokens"] + 1) if first["tokens"] else 0.0)
        answers, found = answers.sort_by("bucket"), []
        for kind, keys in _different(words):
            packed = b"".join(answers.filter(pc.equal(answers.column("kind"), kind)).column("counts").to_pylist())
            counts = np.frombuffer(packed, "<i8").astype(float) if kind == 1 else np.append(0.0, steps)[np.frombuffer(packed, np.uint8)]
            found.append(counts[np.unique(keys, return_inverse=True)[1]])
        single, together = found
        # The texts' last token is an end, as is what comes before their first.
        return use(table.column("row").to_numpy(), Counts(rows, single, np.roll(single, 1), together), model)

    answers = texts.groupBy("part").applyInArrow(send, SENT).groupBy("kind", "bucket").applyInArrow(answer, ANSWERED)
    words = F.col("kind") == 1
    # One row, sent along with the answers.
    totals = answers.agg(F.sum(F.when(words, F.col("total"))).alias("tokens"), F.sum(F.when(words, F.col("number"))).alias("words"),
                         F.sum(F.when(~words, F.col("number"))).alias("once"))
    told = answers.select("part", "kind", "bucket", "counts").join(F.broadcast(totals))
    return texts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(finish, schema)


def probabilities(counts: Counts, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Every token's probability under word counts with one added to each, and under the model."""
    own = (counts.single + 1) / (model.total + model.distinct + 1)
    after = np.minimum(counts.together / np.maximum(counts.history, 1), 1) * ((counts.history > 0) & (counts.single > 0))
    # Only a word after a known word gives up part of its own probability to pairs.
    return own, model.weight * (1 - HELD_BACK) * after + np.where(counts.history > 0, 1 - model.weight, 1) * own


def score(docs: DataFrame, learns: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` of every text.

    The model learns from the texts for which `learns` is true. `base_score` is the log10 probability under
    word counts with one added to each; `score` is the model's. A null or empty text is one end token. `key`
    holds whole numbers that tell rows apart; rows with the same key are added up. Without texts to learn
    from, both scores are those of unseen words.
    """

    def sums(keys: np.ndarray, counts: Counts, model: Model) -> pa.Table:
        ids, which = np.unique(keys, return_inverse=True)
        rows = which[counts.rows]
        own, mixed = probabilities(counts, model)
        n, known = np.bincount(rows, minlength=len(ids)), np.bincount(rows, counts.single > 0, len(ids)).astype(np.int64)
        return pa.table([ids, n, known, np.full(len(ids), model.total), np.bincount(rows, np.log10(own), len(ids)), np.bincount(rows, np.log10(mixed), len(ids))],
                        ["row", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "row long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_counts(docs, learns, sums, schema, text, key).withColumnRenamed("row", key)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model of six sevenths of them; the others are held out."""
    held_out = fold("doc_id", 7) == 2
    found = score(read_corpus(spark, tables_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
