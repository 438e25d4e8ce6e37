"""I-Match fingerprints of documents over randomised lexicons.

Very common terms say nothing about a text and very rare ones change with any edit, so only terms
within a band of inverse document frequency count. A text's distinct terms are cut down to each of
several random subsets of that lexicon and hashed; two texts share a hash when they agree on every
term of its subset. Subsets come in sizes, and a text uses those of which it holds one to a few
terms, so short and long texts alike keep some hashes through an edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from . import spans

#: Shares of all documents that a term of the lexicon is in: its inverse document frequency band.
LEAST_SHARE, MOST_SHARE = 0.001, 0.2
SUBSETS = 16
#: Subset sizes that a text uses, as halvings from the one that leaves it about one term.
AROUND = (-1, 0, 1)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)
_LEVELS = np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)
_BLANK = ord(".")
_GROUP = 1 + 4 * SUBSETS
_SEEDS = np.random.Generator(np.random.PCG64(3)).integers(1, 1 << 62, (64, SUBSETS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_TERM = np.zeros(256, bool)
_TERM[48:58] = _TERM[97:123] = True
_TERM[128:] = True


def _terms(chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each document of a chunk, and the document of each."""
    starts, ends, docs = spans.runs(_TERM[chunk.data], chunk.bounds)
    terms = spans.SpanHasher(chunk.data)(starts, ends)
    pairs = spans.mix(terms + docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.sort(np.unique(pairs, return_index=True)[1])
    return terms[first], docs[first]


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()))


def _few_at_once(texts: pa.Array, rows: int = 500) -> Iterator[pa.Array]:
    """Parts of a column, so that only a few texts are copied at a time."""
    return (texts.slice(at, rows) for at in range(0, len(texts), rows))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms with the number of documents that hold them, added up over many texts at a time."""

    def added() -> pa.RecordBatch:
        terms, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(spans.signed(terms)), pa.array(counts)], ["term", "documents"])

    held: list[np.ndarray] = []
    for batch in batches:
        for chunk in chain.from_iterable(spans.chunks(_lower(few)) for few in _few_at_once(batch.column(0))):
            held.append(_terms(chunk)[0])
            if sum(map(len, held)) > 1_000_000:
                yield added()
                held = []
    if held:
        yield added()


def lexicon(docs: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """Hashes of the terms within the band, counted over all documents.

    Its size has a bound whatever the number of documents: the distinct terms of an average
    document, divided by `least`.
    """
    total = docs.count()
    counts = docs.select(text).mapInArrow(_document_counts, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n"))
    rows = counts.where((F.col("n") >= least * total) & (F.col("n") <= max(1.0, most * total))).select("term").toArrow()
    return np.sort(rows.column("term").to_numpy().astype(np.int64).view(np.uint64))


def _signatures(terms: np.ndarray, docs: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Level and text form of each document's subset hashes; documents without terms stay blank."""
    counts = np.bincount(docs, minlength=rows)
    level = np.round(np.log2(np.maximum(counts, 1))).astype(np.int64)
    out = np.full((rows, len(AROUND) * _GROUP), _BLANK, np.uint8)
    filled = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[filled]
    for k, step in enumerate(AROUND):
        own = np.clip(level + step, 0, len(_LEVELS) - 1)
        out[:, k * _GROUP] = _LEVELS[own]
        if not len(filled):
            continue
        shift = (63 - own[docs]).astype(np.uint64)
        for subset in range(SUBSETS):
            mixed = terms * _SEEDS[own[docs], subset]
            inside = ((mixed >> np.uint64(1)) >> shift) == 0
            # A sum over distinct terms needs no sorting to be the same for the same terms.
            total = np.add.reduceat(np.where(inside, spans.mix(mixed), np.uint64(0)), starts)
            some = np.add.reduceat(inside.astype(np.int64), starts) > 0
            at = k * _GROUP + 1 + 4 * subset
            digits = _HEX[(total[:, None] >> np.array([60, 56, 52, 48], np.uint64) & np.uint64(15)).astype(np.int64)]
            out[filled[some], at : at + 4] = digits[some]
    return counts, out


def fingerprints_of(texts: pa.Array, terms_in_use: np.ndarray) -> list[str]:
    """The fingerprint of each text, a string of fixed length.

    Equal texts have equal fingerprints. A text without terms of the lexicon, as a null or empty
    one, is told by a hash of the whole text.
    """
    out = []
    for column in _few_at_once(texts.fill_null("")):
        for chunk in spans.chunks(_lower(column)):
            terms, docs = _terms(chunk)
            at = np.minimum(np.searchsorted(terms_in_use, terms), max(0, len(terms_in_use) - 1))
            known = terms_in_use[at] == terms if len(terms_in_use) else np.zeros(len(terms), bool)
            counts, signs = _signatures(terms[known], docs[known], chunk.rows)
            for row in np.flatnonzero(counts == 0):
                whole = column[chunk.first_row + int(row)].as_buffer()
                data = np.frombuffer(whole, np.uint8) if whole is not None and whole.size else np.zeros(0, np.uint8)
                own = int(spans.SpanHasher(data)(np.array([0]), np.array([len(data)]))[0])
                group = b"-" + (f"{own:016x}" * (SUBSETS // 4)).encode()
                signs[row] = np.frombuffer(group * len(AROUND), np.uint8)
            width = signs.shape[1]
            raw = signs.tobytes().decode("ascii")
            out += [raw[i : i + width] for i in range(0, len(raw), width)]
    return out


def fingerprint(terms_in_use: np.ndarray) -> callable:
    """`fingerprints_of` as a column function."""

    @arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints_of(texts, terms_in_use), pa.string())

    return of


def likeness_of(left: list[str], right: list[str]) -> np.ndarray:
    """Share of subset hashes on which fingerprints agree, 0 to 1, pair by pair."""
    if not left:
        return np.zeros(0)
    a, b = (np.frombuffer("".join(x).encode("ascii"), np.uint8).reshape(len(x), len(AROUND), _GROUP) for x in (left, right))
    agreed, compared = np.zeros(len(left)), np.zeros(len(left))
    for i in range(len(AROUND)):
        for j in range(len(AROUND)):
            level = (a[:, i, 0] == b[:, j, 0])[:, None]
            if (a[:, i, 0] == ord("-")).any() and i != j:
                level &= (a[:, i, 0] != ord("-"))[:, None]
            x, y = (s[:, 1:].reshape(len(left), SUBSETS, 4) for s in (a[:, i], b[:, j]))
            some = level & ((x != _BLANK).any(2) | (y != _BLANK).any(2))
            agreed += (some & (x == y).all(2)).sum(1)
            compared += some.sum(1)
    same = (a == b).all((1, 2))
    return np.where(same, 1.0, agreed / np.maximum(compared, 1))


def likeness(left: Column | str, right: Column | str) -> Column:
    """`likeness_of` two columns of fingerprints; null where either is."""

    @pandas_udf("double")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        both = (a.notna() & b.notna()).to_numpy()
        out = np.full(len(a), None, object)
        out[both] = likeness_of(a[both].tolist(), b[both].tolist())
        return pd.Series(out)

    return near(left, right)
