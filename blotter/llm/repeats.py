"""Finding what repeats across a corpus: spans of text whose hash also occurs earlier.

Every span is a key with its document and place. Tasks gather the spans of many texts, settle the
repeats among them, and send one span per key on, so a key that a third of all documents hold costs
one row per task. Keys are spread over buckets by their own hash, as packed arrays. What repeats comes
back in packed arrays too, by groups of documents, where overlapping ranges become one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import spans
from .corpus import bucket_count

#: Bytes of text whose spans a task holds at once.
TEXTS_AT_ONCE = 32 << 20
PACKED = "bucket int, keys binary, docs binary, starts binary, ends binary"
#: Ranges of a group of documents.
RANGES = "part int, docs binary, starts binary, ends binary"


class Spans(NamedTuple):
    """Keyed spans: hash, document id, and start and end within the document."""

    keys: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, which: np.ndarray) -> Spans:
        return Spans(*(column[which] for column in self))


def together(parts: list[Spans]) -> Spans:
    return Spans(*(np.concatenate(columns) for columns in zip(*parts)))


def not_first(found: Spans) -> np.ndarray:
    """Marks every span but the first of its key: lowest document, then lowest start."""
    order = np.lexsort((found.starts, found.docs, found.keys))
    later = np.zeros(len(order), bool)
    later[order[1:]] = found.keys[order[1:]] == found.keys[order[:-1]]
    return later


def merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges by document and start, with those that overlap made into one."""
    if not len(docs):
        return docs, starts, ends
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    # Documents are laid out one after the other, so that no range reaches into the next.
    base = np.concatenate([[0], np.cumsum(docs[1:] != docs[:-1])]) << 32
    reach = np.maximum.accumulate(base + ends)
    first = np.flatnonzero(np.concatenate([[True], (base + starts)[1:] >= reach[:-1]]))
    last = np.append(first[1:], len(docs)) - 1
    return docs[first], starts[first], reach[last] - base[last]


def _split(to: np.ndarray, count: int) -> list[tuple[int, np.ndarray]]:
    """Which items go to each number below `count` that gets any."""
    order = np.argsort(to, kind="stable")
    parts = np.split(order, np.searchsorted(to[order], np.arange(1, count)))
    return [(k, own) for k, own in enumerate(parts) if len(own)]


def _spread(hashes: np.ndarray, count: int) -> np.ndarray:
    """Even numbers below `count` from 64-bit hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _places(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, bytes, bytes]:
    return docs.astype("<i8").tobytes(), starts.astype("<i4").tobytes(), ends.astype("<i4").tobytes()


def ranges_by_part(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, parts: int) -> list[tuple]:
    """Rows of `RANGES`: the merged ranges, dealt to groups by the hash of their document."""
    docs, starts, ends = merged(docs, starts, ends)
    to = _spread(spans.mix(docs.astype(np.uint64)), parts)
    return [(part, *_places(docs[own], starts[own], ends[own])) for part, own in _split(to, parts)]


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def repeated(found: Spans) -> np.ndarray:
    """Marks every span whose key occurs more than once."""
    _, which, counts = np.unique(found.keys, return_inverse=True, return_counts=True)
    return counts[which] > 1


def _deal(found: Spans, buckets: int, all_of_them: bool) -> pa.RecordBatch:
    """One row per bucket of firsts to compare elsewhere, and one of repeats settled here."""
    later = not_first(found)
    settled, firsts = found.take(repeated(found) if all_of_them else later), found.take(~later)
    # Anchors are chosen for their low hashes, which would all go to the first buckets.
    to = _spread(spans.mix(firsts.keys), buckets)
    rows = [(b, firsts.keys[own].tobytes(), *_places(*firsts.take(own)[1:])) for b, own in _split(to, buckets)]
    rows += [(part, b"", *places) for part, *places in ranges_by_part(*settled[1:], buckets)]
    return _rows(rows, PACKED)


def repeated_ranges(docs: DataFrame, find: Callable[..., tuple], all_of_them: bool = False, within: DataFrame | None = None) -> DataFrame:
    """Ranges of every document that repeat, in rows of `RANGES`; `gathered` gives them by document.

    `find` gives the spans of a chunk of texts: keys, rows, starts and ends. A range repeats if its key
    occurs earlier; with `all_of_them`, the first one of a repeated key counts as well. Ranges that overlap
    become one. `docs` holds `doc_id`, which is never null, and `text`. `within` holds gathered ranges: only documents that have some are searched, and
    `find` is given them as well.
    """
    buckets = bucket_count(docs, size=16 << 20)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for chunk in spans.chunks(batch.column(1)):
                known = [c.slice(chunk.first_row, chunk.rows) for c in batch.columns[2:]]
                keys, rows, starts, ends = find(chunk, *known)
                held.append(Spans(keys, doc_ids[chunk.first_row + rows], starts, ends))
                size += len(chunk.data)
                if size >= TEXTS_AT_ONCE:
                    yield _deal(together(held), buckets, all_of_them)
                    held, size = [], 0
        if held:
            yield _deal(together(held), buckets, all_of_them)

    def compare(table: pa.Table) -> pa.Table:
        parts, found = [], []
        for keys, ids, starts, ends in zip(*(table.column(c) for c in ("keys", "docs", "starts", "ends"))):
            place = (np.frombuffer(ids.as_py(), "<i8"), np.frombuffer(starts.as_py(), "<i4"), np.frombuffer(ends.as_py(), "<i4"))
            own = np.frombuffer(keys.as_py(), np.uint64)
            if len(own):
                parts.append(Spans(own, *place))
            else:
                found.append(place)
        if parts:
            firsts = together(parts)
            again = repeated(firsts) if all_of_them else not_first(firsts)
            found.append(tuple(firsts.take(again))[1:])
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.Table.from_batches([_rows(ranges_by_part(*columns, buckets), RANGES)])

    searched = docs.select("doc_id", "text")
    if within is not None:
        searched = searched.join(within, "doc_id").select("doc_id", "text", "ranges")
    dealt = searched.mapInArrow(gather, PACKED)
    return dealt.groupBy("bucket").applyInArrow(compare, RANGES)


def gathered(ranges: DataFrame) -> DataFrame:
    """One row per document with its merged `ranges`, packed; they are bounded by its own length."""

    def by_document(table: pa.Table) -> pa.Table:
        kinds = {"docs": "<i8", "starts": "<i4", "ends": "<i4"}
        docs, starts, ends = merged(*(np.concatenate([np.frombuffer(x.as_py(), k) for x in table.column(c)]) for c, k in kinds.items()))
        own, first = np.unique(docs, return_index=True)
        sizes = np.append(first, len(docs)) * 4
        packed = [pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(places.astype("<i4"))])
                  for places in (starts, ends)]
        return pa.table({"doc_id": pa.array(own, pa.int64()), "ranges": pa.StructArray.from_arrays(packed, ["starts", "ends"])})

    return ranges.groupBy("part").applyInArrow(by_document, "doc_id long, ranges struct<starts: binary, ends: binary>")


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """`doc_id`, `text` and `ranges` (null if there are none) of all documents.

    Rows without `doc_id` take no part in the join. The others are dealt out as they are for a search
    `within` ranges, so Spark moves the texts once for both.
    """
    known = docs.where("doc_id is not null").join(ranges, "doc_id", "left").select("doc_id", "text", "ranges")
    kind = known.schema["ranges"].dataType
    return known.union(docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast(kind)))


def covered(size: int, ranges: dict | None) -> np.ndarray:
    """Marks the places 0..size that any of a document's packed ranges covers."""
    change = np.zeros(size + 1, np.int32)
    if ranges:
        np.add.at(change, np.frombuffer(ranges["starts"], "<i4"), 1)
        np.add.at(change, np.frombuffer(ranges["ends"], "<i4"), -1)
    return np.cumsum(change[:size]) > 0
