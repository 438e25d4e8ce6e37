"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte 2- to 4-grams inside and around words; a linear
layer turns the average into one score per language. Both are trained by mini-batch stochastic
gradient descent in numpy on a bounded sample of labelled documents. Scores are calibrated with a
temperature on documents held back from the training, and so is the score under which a prediction
is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from . import spans
from .corpus import fold, read_corpus

BUCKETS = 1 << 15
DIMENSIONS = 16
SIZES = (2, 3, 4)
UNKNOWN = "und"
#: Gradient steps that training takes at least; a small sample is gone through more often.
LEAST_STEPS = 1000
#: Most documents per language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 400

# Letters keep their bytes; everything else counts as the space between words.
_AS_LETTER = np.full(256, 0x20, np.uint8)
_AS_LETTER[97:123] = np.arange(97, 123)
_AS_LETTER[128:] = np.arange(128, 256)


class Model(NamedTuple):
    """Scores of every bucket for every language, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def subwords(chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every subword of a chunk of lower-case texts, and its document."""
    letters = _AS_LETTER[chunk.data].astype(np.uint64)
    # A space on either side marks the ends of words at the ends of a text as well.
    padded = np.full(len(letters) + 2 * chunk.rows, 0x20, np.uint64)
    owner = np.repeat(np.arange(chunk.rows), np.diff(chunk.bounds))
    padded[np.arange(len(letters)) + 2 * owner + 1] = letters
    owners = np.repeat(np.arange(chunk.rows), np.diff(chunk.bounds) + 2)
    buckets, docs = [], []
    for size in SIZES:
        count = len(padded) - size + 1
        if count <= 0:
            continue
        gram = np.full(count, size, np.uint64)
        blank = np.zeros(count, bool)
        for k in range(size):
            gram = (gram << np.uint64(8)) | padded[k : k + count]
            if k:
                blank |= (padded[k : k + count] == 0x20) & (padded[k - 1 : k - 1 + count] == 0x20)
        keep = ~blank & (owners[:count] == owners[size - 1 :])
        mixed = gram[keep] * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((mixed >> np.uint64(49)).astype(np.int64))
        docs.append(owners[:count][keep])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(docs)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts and, from each, two short passages, as distinct subwords with their weights."""
    for batch in batches:
        texts, languages, keys = (c.to_pylist() for c in batch.columns)
        rows = []
        for text, language, key in zip(texts, languages, keys):
            words = text.split()
            passages = [text]
            for k, size in enumerate((3, 12)):
                at = (key * (k + 7)) % max(1, len(words) - size)
                passages.append(" ".join(words[at : at + size]))
            rows += [(p, language, key) for p in passages]
        column = _lower(pa.array([r[0] for r in rows], pa.string()))
        for chunk in spans.chunks(column):
            buckets, docs = subwords(chunk)
            order = np.argsort(docs, kind="stable")
            for row, own in enumerate(np.split(buckets[order], np.searchsorted(docs[order], np.arange(1, chunk.rows)))):
                own, counts = np.unique(own, return_counts=True)
                if len(own):
                    _, language, key = rows[chunk.first_row + row]
                    weights = (counts / counts.sum()).astype(np.float32)
                    yield pa.record_batch(
                        [pa.array([language]), pa.array([key], pa.int64()), pa.array([own.astype("<u2").tobytes()]), pa.array([weights.tobytes()])],
                        ["language", "key", "buckets", "weights"],
                    )


def fit(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE,
        epochs: int = 8, accepted_accuracy: float = 0.98, seed: int = 7) -> Model:
    """Train on at most about `per_language` documents of each language, chosen by a hash of their text.

    Rows without text or language are left out. Without any labelled row the model knows no
    language. The driver holds the sampled documents' subword counts, a few kilobytes each.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    known = [(r["language"], r["count"]) for r in labelled.groupBy("language").count().orderBy("language").collect()]
    languages = [name for name, _ in known]
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 1.0)
    share = F.create_map(*[F.lit(x) for name, n in known for x in (name, min(1.0, per_language / n))])
    key = F.xxhash64("text", F.lit(seed))
    chosen = labelled.withColumn("key", F.abs(key % F.lit(1 << 40))).where(F.col("key") < share[F.col("language")] * (1 << 40))
    rows = chosen.mapInArrow(_examples, "language string, key long, buckets binary, weights binary").collect()
    rows.sort(key=lambda r: (r["key"], bytes(r["buckets"])))
    target = np.array([languages.index(r["language"]) for r in rows])
    features = [np.frombuffer(r["buckets"], "<u2").astype(np.int64) for r in rows]
    weights = [np.frombuffer(r["weights"], np.float32) for r in rows]
    held_back = np.array([r["key"] % 5 == 0 for r in rows], bool)
    scores, bias = _descend(features, weights, target, np.flatnonzero(~held_back), len(languages), epochs, seed)
    check = np.flatnonzero(held_back) if held_back.any() else np.arange(len(rows))
    logits = np.array([weights[i] @ scores[features[i]] + bias for i in check])
    return Model(languages, scores, bias, *_calibrate(logits, target[check], accepted_accuracy))


def _softmax(logits: np.ndarray) -> np.ndarray:
    top = np.exp(logits - logits.max(-1, keepdims=True))
    return top / top.sum(-1, keepdims=True)


def _descend(features, weights, target, order, classes, epochs, seed) -> tuple[np.ndarray, np.ndarray]:
    """Mini-batch gradient descent on embeddings and softmax; returns their product and the bias."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, classes), np.float32)
    bias = np.zeros(classes, np.float32)
    batch = 32
    epochs = max(epochs, LEAST_STEPS * batch // max(1, len(order)))
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for few in np.array_split(rng.permutation(order), max(1, len(order) // batch)):
            if not len(few):
                continue
            index = np.concatenate([features[i] for i in few])
            weight = np.concatenate([weights[i] for i in few])
            lengths = np.array([len(features[i]) for i in few])
            starts = np.cumsum(lengths) - lengths
            average = np.add.reduceat(embedding[index] * weight[:, None], starts)
            error = _softmax(average @ layer + bias)
            error[np.arange(len(few)), target[few]] -= 1
            back = error @ layer.T
            layer -= rate * average.T @ error / len(few)
            bias -= rate * error.mean(0)
            # Averaging makes each subword's own gradient small, so embeddings take larger steps.
            np.subtract.at(embedding, index, 20 * rate / len(few) * weight[:, None] * np.repeat(back, lengths, 0))
    return embedding @ layer, bias


def _calibrate(logits: np.ndarray, target: np.ndarray, accuracy: float) -> tuple[float, float]:
    """Temperature with the least log loss, and the lowest score above which enough predictions hold."""
    choices = np.geomspace(0.05, 5, 40)
    rows = np.arange(len(target))
    loss = [-np.log(_softmax(logits / t)[rows, target] + 1e-12).mean() for t in choices]
    temperature = float(choices[int(np.argmin(loss))])
    chances = _softmax(logits / temperature)
    best, right = chances.max(1), chances.argmax(1) == target
    order = np.argsort(-best)
    holds = np.cumsum(right[order]) / (1 + rows)
    good = np.flatnonzero(holds >= accuracy)
    return temperature, float(best[order][good[-1]]) if len(good) else 1.0


def predict(model: Model) -> callable:
    """A column function of a text column: struct of `language`, `score` and `accepted`.

    A text that is null or has no letter, or any text under a model without languages, is `und` with
    score 0. Long texts are read whole, a chunk at a time.
    """
    @pandas_udf("language string, score double, accepted boolean")
    def language_of(texts: pd.Series) -> pd.DataFrame:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        chances = np.zeros((len(texts), max(1, len(model.languages))))
        if model.languages:
            for chunk in spans.chunks(_lower(column)):
                buckets, docs = subwords(chunk)
                count = np.maximum(np.bincount(docs, minlength=chunk.rows), 1)
                logits = np.stack([np.bincount(docs, model.scores[buckets, k], chunk.rows) / count for k in range(len(model.languages))], 1)
                chances[chunk.first_row : chunk.first_row + chunk.rows] = _softmax((logits + model.bias) / model.temperature)
        lettered = lettered & bool(model.languages)
        names = np.array([*model.languages, UNKNOWN], object)
        score = np.where(lettered, chances.max(1), 0.0)
        return pd.DataFrame({
            "language": names[np.where(lettered, chances.argmax(1), len(model.languages))],
            "score": score,
            "accepted": lettered & (score >= model.threshold),
        })

    return language_of


def with_language(docs: DataFrame, model: Model, text: Column | str = "text") -> DataFrame:
    """`docs` with the prediction's fields in the columns `lang_pred`, `score` and `accepted`."""
    found = docs.withColumn("_language", predict(model)(text))
    return found.withColumns({
        "lang_pred": F.col("_language.language"), "score": F.col("_language.score"), "accepted": F.col("_language.accepted"),
    }).drop("_language")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the documents and held out on the rest."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text", "lang", (fold("doc_id", 3) == 1).alias("held_out"))
    model = fit(docs.where(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score", "accepted")
