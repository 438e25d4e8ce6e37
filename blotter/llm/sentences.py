"""Removing passages that repeat across documents, by runs of consecutive sentences and long stretches.

Every run of several consecutive sentences is hashed, at the length at which it says enough to be
told from chance. The runs of all documents are joined on their hash, and sentences covered by any
run that also stands earlier are removed.

A longer stretch of words that stands earlier is removed wherever it begins and ends, also inside
sentences. Every such stretch holds an anchor: a few words chosen by the text around them, and so the
same ones in each copy. Only stretches around anchors that repeat are hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import spans
from .corpus import long_id, read_corpus
from .repeats import covered, gathered, repeated_ranges, with_ranges

LEAST_SENTENCES, LEAST_WORDS = 2, 25
#: Words of a stretch that is removed whatever its sentences, and of its anchor.
STRETCH_WORDS, ANCHOR_WORDS = 50, 25
_PLACES = STRETCH_WORDS - ANCHOR_WORDS + 1

_VISIBLE = np.ones(256, bool)
_VISIBLE[[0x20, 9, 10, 11, 12, 13]] = False
_STOP = np.zeros(256, bool)
_STOP[[ord("."), ord("!"), ord("?")]] = True


def sentences(chunk: spans.Chunk) -> tuple[np.ndarray, ...]:
    """Word hashes, each sentence's document, first word and word after its last, and each word's first byte.

    A sentence ends with a word that ends in a full stop, exclamation or question mark, at a line
    break, and with its text.
    """
    starts, ends, docs = spans.runs(_VISIBLE[chunk.data], chunk.bounds)
    none = np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), none, none, none, none
    words = spans.SpanHasher(chunk.data)(starts, ends)
    lines = np.concatenate([[0], np.cumsum(chunk.data == ord("\n"))])
    last = _STOP[chunk.data[ends - 1]]
    last[:-1] |= (lines[starts[1:]] > lines[ends[:-1]]) | (docs[1:] != docs[:-1])
    last[-1] = True
    after = np.flatnonzero(last) + 1
    first = np.concatenate([[0], after[:-1]])
    return words, docs[first], first, after, starts


def sentence_runs(chunk: spans.Chunk, least_sentences: int = LEAST_SENTENCES, least_words: int = LEAST_WORDS) -> tuple:
    """Keys, documents, first words and ends of the shortest runs of sentences that are long enough.

    There is one run from each sentence on and one up to each sentence, so that a repeated passage is
    covered from its first to its last whole sentence.
    """
    words, docs, first, after, _ = sentences(chunk)
    count = np.arange(len(docs))
    onward = np.maximum(np.searchsorted(after, first + least_words), count + least_sentences - 1)
    back = np.minimum(np.searchsorted(first, after - least_words, "right") - 1, count - least_sentences + 1)
    low, high = np.concatenate([count, back]), np.concatenate([onward, count])
    whole = (low >= 0) & (high < len(docs))
    low, high = low[whole], high[whole]
    same = docs[low] == docs[high]
    low, high = low[same], high[same]
    pairs = spans.distinct(low * max(1, len(docs)) + high)
    low, high = pairs // max(1, len(docs)), pairs % max(1, len(docs))
    keys = spans.SpanHasher(words)(first[low], after[high])
    # Words are counted from the start of their own document.
    before = first[np.searchsorted(docs, docs[low])]
    return keys, docs[low], first[low] - before, after[high] - before


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of every `width` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: size - width], values[width - size :]) if size < width else values


def _stretches(chunk: spans.Chunk) -> tuple[np.ndarray, ...]:
    """Word hashes, each word's document, each document's first word, and which words start a whole stretch."""
    words, docs, first, after, _ = sentences(chunk)
    owner = np.repeat(docs, after - first)
    return words, owner, np.searchsorted(owner, np.arange(chunk.rows)), owner[: 1 - STRETCH_WORDS] == owner[STRETCH_WORDS - 1 :]


def anchors(chunk: spans.Chunk) -> tuple[np.ndarray, ...]:
    """Keys, documents and places of the anchors' first words: in each stretch, the words with the lowest hash."""
    words, owner, opens, whole = _stretches(chunk)
    if not whole.any():
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    at = np.arange(len(words) - ANCHOR_WORDS + 1)
    keys = spans.SpanHasher(words)(at, at + ANCHOR_WORDS)
    lowest = np.where(whole, _sliding(np.minimum, keys, _PLACES), np.uint64(0))
    # Words are an anchor if they are the lowest of any stretch that holds them.
    at = np.flatnonzero(_sliding(np.maximum, np.pad(lowest, _PLACES - 1), _PLACES) == keys)
    return keys[at], owner[at], at - opens[owner[at]], at - opens[owner[at]] + 1


def stretches(chunk: spans.Chunk, ranges: pa.Array) -> tuple[np.ndarray, ...]:
    """Keys, documents, first words and ends of all stretches that hold one of the given anchors."""
    words, owner, opens, whole = _stretches(chunk)
    change = np.zeros(len(words) + 1, np.int64)
    for row, places in enumerate(ranges.field("starts").to_pylist()):
        at = np.frombuffer(places, "<i4") + opens[row]
        np.add.at(change, np.maximum(at - _PLACES + 1, 0), 1)
        np.add.at(change, at + 1, -1)
    at = np.flatnonzero(whole & (np.cumsum(change)[: len(whole)] > 0))
    return spans.SpanHasher(words)(at, at + STRETCH_WORDS), owner[at], at - opens[owner[at]], at - opens[owner[at]] + STRETCH_WORDS


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ranges = batch.column(1), batch.column(2)
        for chunk in spans.chunks(texts):
            _, docs, first, after, starts = sentences(chunk)
            bounds = np.searchsorted(docs, np.arange(chunk.rows + 1))
            kept, counts, removed = [], [], []
            for row in range(chunk.rows):
                opens = first[bounds[row] : bounds[row + 1]]
                own = starts[opens[0] : after[bounds[row + 1] - 1]] - chunk.bounds[row] if len(opens) else starts[:0]
                drop = covered(len(own), ranges[chunk.first_row + row].as_py())
                data = chunk.data[chunk.bounds[row] : chunk.bounds[row + 1]]
                gone = 0
                if drop.any():
                    gone = int(np.logical_and.reduceat(drop, opens - opens[0]).sum())
                    # What stands before the first word belongs to it.
                    sizes = np.diff(np.append(np.concatenate([[0], own[1:]]), len(data)))
                    data = data[np.repeat(~drop, sizes)]
                kept.append(data.tobytes().decode())
                counts.append(len(opens))
                removed.append(gone)
            yield pa.record_batch(
                [batch.column(0).slice(chunk.first_row, chunk.rows), pa.array(kept, pa.string()), pa.array(counts, pa.int32()), pa.array(removed, pa.int32())],
                ["doc_id", "text", "n_sentences", "n_removed"],
            )


def without_repeated_passages(docs: DataFrame, least_sentences: int = LEAST_SENTENCES, least_words: int = LEAST_WORDS) -> DataFrame:
    """`doc_id`, the `text` that is left, `n_sentences` and `n_removed` of every document.

    A passage stays in the document with the smallest id, at its first place there; of words that repeat
    over and over without a break, one round stays. `n_removed` counts the sentences of which nothing is
    left. A null text counts as empty. Rows without `doc_id` are left as they are. `doc_id` is unique; rows that repeat one are
    treated as copies of one document and lose the same sentences. Other columns are dropped.
    """
    own = docs.select(long_id(docs), F.coalesce("text", F.lit("")).alias("text"))
    find = partial(sentence_runs, least_sentences=least_sentences, least_words=least_words)
    known = own.where("doc_id is not null")
    around = gathered(repeated_ranges(known, anchors, all_of_them=True))
    ranges = gathered(repeated_ranges(known, find).union(repeated_ranges(known, stretches, within=around)))
    return with_ranges(own, ranges).mapInArrow(_remove, "doc_id long, text string, n_sentences int, n_removed int")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return without_repeated_passages(read_corpus(spark, tables_dir))
