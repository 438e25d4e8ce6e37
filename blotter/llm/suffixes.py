"""Removing long byte strings that repeat, by a distributed merge sort of suffixes.

Only suffixes at anchors are sorted: places chosen by the text around them, so that every stretch of
`length` bytes has one, at the same place wherever the stretch stands. Suffixes whose beginning occurs
once are left out. Each task sorts the suffixes of its texts and sends them on by range as
front-coded runs: the bytes shared with the suffix before, as a number, and the rest. Runs are
merged by a loser tree that keeps each suffix's common prefix with the last one taken and compares
bytes only beyond it. The merged order, with its common prefixes, shows which stretches are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import spans
from .corpus import bucket_count, long_id, read_corpus
from .repeats import RANGES, TEXTS_AT_ONCE, covered, gathered, ranges_by_part, repeated_ranges, with_ranges

LENGTH = 100
#: Bytes that choose an anchor; they are the beginning of its suffix.
SEED_BYTES = 24
_PLACES = 24
_SEGMENT = 8 << 20


def anchors(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all stretches of `length` bytes within documents.

    Returns each anchor, and the first and last start of the stretches it stands for. A stretch's
    anchor is where the seed bytes with the lowest hash begin, the first of them on a tie.
    """
    width = length - SEED_BYTES + 1
    parts = []
    for base in range(0, max(1, len(data)), _SEGMENT):
        own = data[base : base + _SEGMENT + length - 1]
        if len(own) < length:
            continue
        at = np.arange(len(own) - SEED_BYTES + 1)
        lowest = spans.SpanHasher(own)(at, at + SEED_BYTES) >> np.uint64(_PLACES) << np.uint64(_PLACES) | at.astype(np.uint64)
        size = 1
        while 2 * size <= width:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        if size < width:
            lowest = np.minimum(lowest[: size - width], lowest[width - size :])
        chosen = (lowest & np.uint64((1 << _PLACES) - 1)).astype(np.int64) + base
        starts = np.arange(len(chosen)) + base
        ends = bounds[np.searchsorted(bounds, starts, "right")] if len(bounds) else starts
        whole = starts + length <= ends
        starts, chosen = starts[whole], chosen[whole]
        if len(starts):
            new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
            parts.append((chosen[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in zip(*parts))


def _seeds(chunk: spans.Chunk) -> tuple:
    """Keyed seed bytes and place of every anchor."""
    at, _, _ = anchors(chunk.data, chunk.bounds)
    rows = np.searchsorted(chunk.bounds, at, "right") - 1
    own = at - chunk.bounds[rows]
    return spans.SpanHasher(chunk.data)(at, at + SEED_BYTES), rows, own, own + 1


def _matrix(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Bytes from each start on (or back, with a step of -1), filled up with zeros."""
    place = np.arange(width)
    at = np.clip(starts[:, None] + step * place, 0, max(0, len(data) - 1))
    return np.where(place < lengths[:, None], data[at], 0).astype(np.uint8)


def common_prefixes(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bytes that each sorted row shares with the one before; 0 for the first."""
    if not len(rows):
        return np.zeros(0, np.int64)
    differ = rows[1:] != rows[:-1]
    first = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return np.concatenate([[0], np.minimum(first, np.minimum(lengths[1:], lengths[:-1]))])


RUNS = ("bucket int, docs binary, places binary, rights binary, lefts binary, shared binary, rest binary, left_bytes binary")
_KINDS = [pa.int32(), *[pa.binary()] * 7]
_NAMES = [c.split()[0] for c in RUNS.split(", ")]


def _run(bucket: int, docs, places, right: np.ndarray, rights: np.ndarray, left: np.ndarray, lefts: np.ndarray) -> tuple:
    """A sorted run of suffixes, front-coded."""
    shared = common_prefixes(right, rights)
    place = np.arange(right.shape[1])
    rest = right[(place >= shared[:, None]) & (place < rights[:, None])]
    return (bucket, docs.astype("<i8").tobytes(), places.astype("<i4").tobytes(), rights.astype(np.uint8).tobytes(), lefts.astype(np.uint8).tobytes(),
            shared.astype(np.uint8).tobytes(), rest.tobytes(), left[np.arange(left.shape[1]) < lefts[:, None]].tobytes())


def decode(shared: np.ndarray, lengths: np.ndarray, rest: bytes) -> list[bytes]:
    """The suffixes of a front-coded run."""
    out, before, at = [], b"", 0
    for common, length in zip(shared.tolist(), lengths.tolist()):
        stop = at + length - common
        before = before[:common] + rest[at:stop]
        out.append(before)
        at = stop
    return out


def merge(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of strings, given with the prefix each shares with the one before it.

    Returns the run each string in order comes from, and its common prefix with the one before. In the
    tree, a string's known prefix is the one it shares with the string that beat it; of two strings
    with different known prefixes the longer one is first, so only equal ones are compared, beyond them.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (size - len(runs))
    known, taken = [0] * size, [0] * size

    def beats(a: int, b: int) -> bool:
        """Whether run a's head comes before run b's; the loser's known prefix is brought up to date."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return x is not None or (y is None and a < b)
        at = known[a]
        if at != known[b]:
            return at > known[b]
        if x == y:
            first, at = a < b, len(x)
        else:
            short = min(len(x), len(y))
            while at < short and x[at] == y[at]:
                at += 1
            first = at == len(x) or (at < len(y) and x[at] < y[at])
        known[b if first else a] = at
        return first

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    order, prefixes = [], []
    while heads[best] is not None:
        order.append(best)
        prefixes.append(known[best])
        strings, shared = runs[best]
        taken[best] += 1
        if taken[best] < len(strings):
            heads[best], known[best] = strings[taken[best]], shared[taken[best]]
        else:
            heads[best] = None
        node = (best + size) // 2
        while node:
            other = losers[node]
            if beats(other, best):
                losers[node], best = best, other
            node //= 2
    return order, prefixes


def repeated_stretches(docs, places, rights, lefts, left, prefixes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Ranges covered by stretches of `length` bytes that also start earlier, from suffixes in order.

    `prefixes` are common prefixes with the suffix before, `left` the bytes before each anchor, nearest
    first. Stretches that begin `back` bytes before their anchors are equal if their suffixes share the
    other `length - back` bytes, which puts them next to each other, and so do the bytes before.
    """
    order = np.lexsort((places, docs))
    docs, places, rights, lefts, left = docs[order], places[order], rights[order], lefts[order], left[order]
    again = np.zeros((len(docs), left.shape[1] + 2), bool)
    before = np.zeros(len(docs), np.uint64)
    for back in range(left.shape[1] + 1):
        if back:
            before = spans.mix(before + left[:, back - 1].astype(np.uint64) + np.uint64(1))
        block = np.cumsum(prefixes < length - back)
        crowded = (np.bincount(block) > 1)[block][order]
        own = np.flatnonzero(crowded & (lefts >= back) & (length - rights.astype(np.int64) <= back))
        if len(own) > 1:
            keys = spans.mix(before[own] + spans.mix(block[order][own].astype(np.uint64)))
            by_key = np.argsort(keys, kind="stable")
            same = keys[by_key[1:]] == keys[by_key[:-1]]
            again[own[by_key[1:][same]], back + 1] = True
    # Neighbouring stretches of one anchor make one range.
    row, first = np.nonzero(again[:, 1:] & ~again[:, :-1])
    closing = again.copy()
    closing[:, :-1] &= ~again[:, 1:]
    last = np.nonzero(closing)[1] - 1
    return docs[row], places[row] - last, places[row] - first + length


def _merged(table: pa.Table, parts: int) -> pa.Table:
    """Ranges from all runs of a bucket, and those that the sending tasks had settled."""
    found, runs, fields = [], [], []
    for row in zip(*(table.column(c) for c in _NAMES[1:])):
        docs, places, rights, lefts, shared, rest, left = (x.as_py() for x in row)
        docs, places = np.frombuffer(docs, "<i8"), np.frombuffer(places, "<i4").astype(np.int64)
        if rest is None:
            found.append((docs, places, np.frombuffer(rights, "<i4").astype(np.int64)))
            continue
        rights, lefts, shared = (np.frombuffer(x, np.uint8) for x in (rights, lefts, shared))
        runs.append((decode(shared, rights, rest), shared.tolist()))
        padded = np.zeros((len(docs), LENGTH - SEED_BYTES), np.uint8)
        padded[np.arange(padded.shape[1]) < lefts[:, None]] = np.frombuffer(left, np.uint8)
        fields.append((docs, places, rights, lefts, padded))
    if runs:
        order, prefixes = merge(runs)
        # Strings of a run keep their order, so the n-th of a run in the merged order is its n-th.
        order = np.array(order)
        at = np.empty(len(order), np.int64)
        at[np.argsort(order, kind="stable")] = np.arange(len(order))
        columns = [np.concatenate(c)[at] for c in zip(*fields)]
        found.append(repeated_stretches(*columns, np.array(prefixes)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    rows = list(zip(*ranges_by_part(*columns, parts))) or [[], [], [], []]
    return pa.table([pa.array(c, k) for c, k in zip(rows, (pa.int32(), *[pa.binary()] * 3))], ["part", "docs", "starts", "ends"])


def _bounds(docs: DataFrame, buckets: int) -> np.ndarray:
    """Beginnings of suffixes that cut a sample of them into even parts; they affect the balance alone."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column(0)):
                at = anchors(chunk.data, chunk.bounds)[0]
                begin = _matrix(chunk.data, at[:: max(1, len(at) // 500)], np.full(1, 8), 8)
                yield pa.record_batch([pa.array(begin.view(">u8").ravel().astype(np.uint64).view(np.int64))], ["begin"])

    share = min(1.0, 4000 / max(1, docs.count()))
    few = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    begins = np.sort(few.select("text").mapInArrow(sample, "begin long").toArrow().column(0).to_numpy().view(np.uint64))
    return begins[np.arange(1, buckets) * len(begins) // buckets] if len(begins) else begins


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """Ranges of bytes covered by stretches of `LENGTH` bytes that start earlier as well.

    `docs` holds `doc_id` and `text`; earlier is a smaller `doc_id`, or an earlier start in the same
    text. Returns packed ranges by groups of documents.
    """
    buckets = bucket_count(docs, size=16 << 20)
    bounds = _bounds(docs, buckets)
    candidates = gathered(repeated_ranges(docs, _seeds, all_of_them=True))

    def send(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of many texts, settle equal ones, and cut the rest into runs by range."""
        docs, places, rights, lefts, keys, right, left = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((places, docs, keys))
        later = np.zeros(len(order), bool)
        later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        settled = ranges_by_part(docs[later], (places - lefts)[later], (places + rights)[later], buckets)
        rows = [(part, *ranges, b"", b"", None, b"") for part, *ranges in settled]
        firsts = np.flatnonzero(~later)
        firsts = firsts[np.argsort(np.ascontiguousarray(right[firsts]).view(f"S{right.shape[1]}").ravel(), kind="stable")]
        begin = np.ascontiguousarray(right[firsts, :8]).view(">u8").ravel().astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(begin, bounds, "left"), [len(firsts)]])
        for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            own = firsts[a:b]
            if len(own):
                rows.append(_run(bucket, docs[own], places[own], right[own], rights[own], left[own], lefts[own]))
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), _KINDS)], _NAMES)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            doc_ids, ranges = batch.column(0).to_numpy(), batch.column(2)
            for chunk in spans.chunks(batch.column(1)):
                at, low, high = anchors(chunk.data, chunk.bounds)
                wanted = np.concatenate([np.zeros(0, np.int64), *[
                    np.frombuffer(ranges[chunk.first_row + row].as_py()["starts"], "<i4") + chunk.bounds[row] for row in range(chunk.rows)]])
                some = np.isin(at, wanted)
                at, low, high = at[some], low[some], high[some]
                rows = np.searchsorted(chunk.bounds, at, "right") - 1
                rights, lefts = high + LENGTH - at, at - low
                keys = spans.mix(spans.SpanHasher(chunk.data)(low, high + LENGTH) + lefts.astype(np.uint64))
                held.append((doc_ids[chunk.first_row + rows], at - chunk.bounds[rows], rights, lefts, keys,
                             _matrix(chunk.data, at, rights, LENGTH), _matrix(chunk.data, at - 1, lefts, LENGTH - SEED_BYTES, -1)))
                size += 200 * len(at)
                if size >= TEXTS_AT_ONCE:
                    yield from send(held)
                    held, size = [], 0
        if sum(len(h[0]) for h in held):
            yield from send(held)

    suffixes = docs.select("doc_id", "text").join(candidates, "doc_id").select("doc_id", "text", "ranges").mapInArrow(sort, RUNS)

    def compare(table: pa.Table) -> pa.Table:
        return _merged(table, buckets)

    return suffixes.groupBy("bucket").applyInArrow(compare, RANGES)


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """`doc_id`, the bytes `kept`, and `n_bytes`, `n_removed` and `n_spans` of every document.

    Removes each UTF-8 byte covered by a stretch of `LENGTH` bytes that starts earlier as well; what is
    left may therefore begin or end inside a character. Null texts count as empty. Rows without
    `doc_id` are left as they are; `doc_id` is unique otherwise. Other columns are dropped.
    """
    own = docs.select(long_id(docs), F.coalesce("text", F.lit("")).alias("text"))
    ranges = gathered(repeated_bytes(own.where("doc_id is not null")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column(1)):
                rows = []
                for row in range(chunk.rows):
                    data = chunk.data[chunk.bounds[row] : chunk.bounds[row + 1]]
                    drop = covered(len(data), batch.column(2)[chunk.first_row + row].as_py())
                    opens = int(drop[:1].sum() + (drop[1:] & ~drop[:-1]).sum())
                    rows.append((data[~drop].tobytes(), len(data), int(drop.sum()), opens))
                kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.record_batch([batch.column(0).slice(chunk.first_row, chunk.rows), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_ranges(own, ranges).mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, with a digest of what is left."""
    found = without_repeated_bytes(read_corpus(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
