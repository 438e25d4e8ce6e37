"""Quality classification by ordinal regression on graded ratings.

A document's grade is one of the ordered levels 0..K. One weight per hashed text feature, shared by
all levels, gives its merit; ordered thresholds cut the merit into levels (a cumulative-link model):
P(grade > k) = logistic(merit - threshold[k]). The model gives an expected grade and the tail
probability of reaching a grade, on which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from . import spans
from .corpus import read_corpus

BUCKETS = 1 << 18
#: Most rated documents that the model is fitted on.
SAMPLE_DOCUMENTS = 8_000
PREFIX = 6
#: Standard deviations from chance at which a feature is taken to say something of the grade.
LEAST_DEVIATIONS = 5.0

_VISIBLE = np.ones(256, bool)
_VISIBLE[[0x20, 9, 10, 11, 12, 13]] = False
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LETTER[128:] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True


class Model(NamedTuple):
    """A weight per feature bucket, and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(raw: spans.Chunk, lower: spans.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct feature buckets of each document: (document, bucket, weight).

    Words and word beginnings count once however often they occur. Marks around words, words in
    capitals and words that repeat the one before count by their share of all words.
    """
    starts, ends, docs = spans.runs(_LETTER[lower.data], lower.bounds)
    hasher = spans.SpanHasher(lower.data)
    words = hasher(starts, ends)
    begin = hasher(starts, np.minimum(ends, starts + PREFIX)) + np.uint64(1)
    once = np.concatenate([words, begin[ends - starts > PREFIX]])
    once_docs = np.concatenate([docs, docs[ends - starts > PREFIX]])
    keys = spans.distinct((once_docs.astype(np.uint64) << np.uint64(18)) | (once >> np.uint64(46)))
    doc, bucket = (keys >> np.uint64(18)).astype(np.int64), (keys & np.uint64(BUCKETS - 1)).astype(np.int64)

    tokens, token_ends, token_docs = spans.runs(_VISIBLE[raw.data], raw.bounds)
    total = np.maximum(np.bincount(token_docs, minlength=raw.rows), 1)
    shares = []
    if len(tokens):
        last = raw.data[token_ends - 1]
        capital = _CAPITAL[raw.data[tokens]] & _CAPITAL[raw.data[np.minimum(tokens + 1, token_ends - 1)]] & (token_ends - tokens > 2)
        hashes = spans.SpanHasher(raw.data)(tokens, token_ends)
        again = np.zeros(len(tokens), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (token_docs[1:] == token_docs[:-1])
        marks = ~_LETTER[last] & (last != ord(".")) & (last != ord(","))
        shares = [np.bincount(token_docs, kind, raw.rows) / total for kind in (marks, capital, again)]
    # The last buckets of the table are kept for the shares, ten times a word's weight at most.
    rows = np.arange(raw.rows)
    doc = np.concatenate([doc, *[rows for _ in shares]])
    bucket = np.concatenate([bucket, *[np.full(raw.rows, BUCKETS + k) for k in range(len(shares))]])
    weight = np.concatenate([np.ones(len(keys)), *[10 * s for s in shares]])
    return doc, bucket, weight


def _chunks(texts: pa.Array) -> Iterator[tuple[spans.Chunk, spans.Chunk]]:
    """The same documents as they are and in lower case."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for raw in spans.chunks(texts):
        own = texts.slice(raw.first_row, raw.rows)
        yield raw, next(spans.chunks(pc.utf8_lower(own), size=2 * len(raw.data) + 16))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grades, keys = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        for raw, lower in _chunks(batch.column(0)):
            doc, bucket, weight = features(raw, lower)
            order = np.argsort(doc, kind="stable")
            for row, own in enumerate(np.split(order, np.searchsorted(doc[order], np.arange(1, raw.rows)))):
                yield pa.record_batch(
                    [pa.array([grades[raw.first_row + row]], pa.int32()), pa.array([keys[raw.first_row + row]], pa.int64()),
                     pa.array([bucket[own].astype("<i4").tobytes()]), pa.array([weight[own].astype("<f4").tobytes()])],
                    ["grade", "key", "buckets", "weights"],
                )


def fit(rated: DataFrame, text: str = "text", grade: str = "grade", sample: int = SAMPLE_DOCUMENTS, epochs: int = 15, seed: int = 11) -> Model:
    """Train on at most about `sample` rated documents, chosen by a hash of their text.

    `grade` holds 0, 1, .. K; rows without text or grade are left out. Without ratings every
    document gets the same merit and counts as good. The driver holds the sample's distinct features.
    """
    rows = rated.select(F.col(text).alias("text"), F.col(grade).cast("int").alias("grade")).where("text is not null and grade is not null")
    total = rows.count()
    if not total:
        return Model(np.zeros(BUCKETS + 3, np.float32), np.full(1, -10.0))
    key = F.abs(F.xxhash64("text", F.lit(seed)) % F.lit(1 << 40))
    chosen = rows.withColumn("key", key).where(F.col("key") < min(1.0, sample / total) * (1 << 40))
    found = sorted(chosen.mapInArrow(_examples, "grade int, key long, buckets binary, weights binary").collect(), key=lambda r: (r["key"], r["grade"]))
    grades = np.array([r["grade"] for r in found])
    index = [np.frombuffer(r["buckets"], "<i4") for r in found]
    weight = [np.frombuffer(r["weights"], "<f4") for r in found]
    return _descend(index, weight, grades, int(max(1, grades.max(initial=1))), epochs, seed)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _telling(seen: np.ndarray, index: list[np.ndarray], grades: np.ndarray, top: int) -> np.ndarray:
    """Marks the features whose documents are graded otherwise than chance allows, and the shares.

    A text has hundreds of words that say nothing of its grade; left in, they would learn the sample by heart.
    """
    telling = np.zeros(BUCKETS + 3, bool)
    telling[BUCKETS:] = True
    if index:
        every, rows = np.concatenate(index), np.repeat(np.arange(len(index)), [len(i) for i in index])
        for level in range(top):
            share = np.clip((grades > level).mean(), 1e-3, 1 - 1e-3)
            above = np.bincount(every, (grades > level)[rows], BUCKETS + 3)
            telling |= np.abs(above - seen * share) > LEAST_DEVIATIONS * np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    return telling


def _descend(index, weight, grades, top, epochs, seed) -> Model:
    """Stochastic gradient descent with per-feature steps; features that say nothing of the grade are left out."""
    rng = np.random.default_rng(seed)
    seen = np.bincount(np.concatenate(index), minlength=BUCKETS + 3) if index else np.zeros(BUCKETS + 3)
    common = _telling(seen, index, grades, top)
    place, size = np.cumsum(common) - 1, int(common.sum())
    index, weight = [place[i[common[i]]] for i in index], [w[common[i]] for i, w in zip(index, weight)]
    weights = np.zeros(size)
    squares = np.full(size, 1e-2)
    # Gaps between thresholds are kept positive, so that the thresholds stay ordered.
    first, gaps = -1.0 * top, np.ones(top - 1)
    for epoch in range(epochs):
        rate = 0.15 * (1 - epoch / (epochs + 1))
        for few in np.array_split(rng.permutation(len(grades)), max(1, len(grades) // 16)):
            if not len(few):
                continue
            lengths = np.array([len(index[i]) for i in few])
            own, amount = np.concatenate([index[i] for i in few]), np.concatenate([weight[i] for i in few])
            rows = np.repeat(np.arange(len(few)), lengths)
            merit = np.bincount(rows, weights[own] * amount, len(few))
            thresholds = first + np.concatenate([[0.0], np.cumsum(gaps)])
            above = grades[few][:, None] > np.arange(top)
            slope = _logistic(merit[:, None] - thresholds) - above
            step = np.bincount(own, slope.sum(1)[rows] * amount, size)
            touched = np.unique(own)
            squares[touched] += step[touched] ** 2
            weights[touched] -= rate * (step[touched] / np.sqrt(squares[touched]) + 1e-3 * weights[touched])
            push = slope.mean(0)
            first += rate * push.sum()
            gaps = np.maximum(gaps + rate * np.cumsum(push[::-1])[::-1][1:], 0.1)
    table = np.zeros(BUCKETS + 3, np.float32)
    table[common] = weights
    return Model(table, first + np.concatenate([[0.0], np.cumsum(gaps)]))


def grade(model: Model) -> callable:
    """A column function of a text column: the chances P(grade > k) for each k, highest last.

    A null or empty text has no features and is graded by the thresholds alone.
    """
    @pandas_udf("array<double>")
    def chances(texts: pd.Series) -> pd.Series:
        merit = np.zeros(len(texts))
        for raw, lower in _chunks(pa.array(texts, pa.large_string(), from_pandas=True)):
            doc, bucket, weight = features(raw, lower)
            merit[raw.first_row : raw.first_row + raw.rows] = np.bincount(doc, model.weights[bucket] * weight, raw.rows)
        return pd.Series(list(_logistic(merit[:, None] - model.thresholds)))

    return chances


def with_quality(docs: DataFrame, model: Model, text: str = "text", least_chance: float = 0.5) -> DataFrame:
    """`docs` with `expected_grade`, `top_chance` (of the highest grade) and `keep`.

    A document is kept when it reaches the highest grade with at least `least_chance`.
    """
    graded = docs.withColumn("_chances", grade(model)(text))
    return graded.withColumns({
        "expected_grade": F.aggregate("_chances", F.lit(0.0), lambda a, x: a + x),
        "top_chance": F.element_at("_chances", -1),
        "keep": F.element_at("_chances", -1) >= least_chance,
    }).drop("_chances")


def good_documents(docs: DataFrame, model: Model, text: str = "text", least_chance: float = 0.5) -> DataFrame:
    """Only the documents that reach the highest grade with at least `least_chance`, with all their columns."""
    return docs.where(F.element_at(grade(model)(text), -1) >= least_chance)


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a rating: 0 for toxic ones, 1 for other poor ones, 2 for good ones."""
    ratings = labels.select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"),
    ).where("grade is not null")
    return docs.select("doc_id", "text").join(ratings, "doc_id")


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """The model for documents, learned from their labels.

    The labels are thinned by a hash of `doc_id` first, so that only about the fitted sample's texts are joined.
    """
    total = labels.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, total))
    few = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return fit(rated_documents(docs, few))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is kept, learned from the labelled documents."""
    docs = read_corpus(spark, tables_dir)
    model = fit_on_labels(docs, read_corpus(spark, tables_dir, "labels"))
    return with_quality(docs.select("doc_id", "text"), model).drop("text")
