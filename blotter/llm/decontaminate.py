"""Finding benchmark items in documents, allowing for small edits.

An item may be altered by up to a budget of e single-byte edits. Cut into e + 1 pieces, at least one
piece then stands in the document unchanged. All texts are scanned once for the pieces; where one is
found, the text around it is compared with the whole item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from . import spans
from .corpus import read_corpus

EDIT_SHARE = 0.05
#: Items shorter than this many bytes are found only as they are, between other characters than letters and digits.
LEAST_BYTES = 30
#: Items are looked for in blocks of at most this many bytes, so that what each task gets is bounded.
BLOCK_BYTES = 16 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True


class Pieces(NamedTuple):
    """Items, and the first `size` bytes of every piece by hash: item and offset within it."""

    item_ids: list[int]
    items: list[bytes]
    size: int
    hashes: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    seen: np.ndarray


def normalise(chunk: spans.Chunk) -> spans.Chunk:
    """The texts with every run of white space as one space."""
    space = _SPACE[chunk.data]
    keep = np.ones(len(space), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    kept = np.concatenate([[0], np.cumsum(keep)])
    return spans.Chunk(chunk.first_row, np.where(space, 0x20, chunk.data).astype(np.uint8)[keep], kept[chunk.bounds])


def budget(size: int, share: float) -> int:
    """Edits allowed in an item of `size` bytes."""
    return int(size * share)


def normal_items(items: list[tuple[int, str | None]]) -> list[tuple[int, bytes]]:
    """The items that hold more than white space, as they would read in a normalised document.

    No-break spaces and their like are characters as any other, in items as in documents.
    """
    items = [(i, t) for i, t in items if t]
    lower = pc.utf8_lower(pa.array([t for _, t in items], pa.large_string()))
    whole = [normalise(chunk).data.tobytes().strip(b" ") for chunk in spans.chunks(lower, 0)]
    return [(i, t) for (i, _), t in zip(items, whole) if t]


def cut_items(texts: list[tuple[int, bytes]], share: float = EDIT_SHARE) -> Pieces | None:
    """Prepare normalised items for the search; None if there are none."""
    if not texts:
        return None
    size = min(len(t) // (budget(len(t), share) + 1) for _, t in texts)
    hashes, owner, offset = [], [], []
    for k, (_, text) in enumerate(texts):
        count = budget(len(text), share) + 1
        starts = np.arange(count) * len(text) // count
        hashes.append(spans.SpanHasher(np.frombuffer(text, np.uint8))(starts, starts + size))
        owner.append(np.full(count, k))
        offset.append(starts)
    found = np.concatenate(hashes)
    order = np.argsort(found, kind="stable")
    seen = np.zeros(1 << 22, bool)
    seen[(found >> np.uint64(42)).astype(np.int64)] = True
    return Pieces([i for i, _ in texts], [t for _, t in texts], size, found[order], np.concatenate(owner)[order], np.concatenate(offset)[order], seen)


def edit_distance(pattern: bytes, text: bytes, most: int) -> tuple[int, int]:
    """Least edit distance between `pattern` and any part of `text`, and where that part ends.

    Myers' algorithm: one column of the distance table is held as two bit vectors of vertical steps.
    """
    size = len(pattern)
    where: dict[int, int] = {}
    for k, byte in enumerate(pattern):
        where[byte] = where.get(byte, 0) | (1 << k)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best, end = full, 0, size, size, 0
    for at, byte in enumerate(text):
        match = where.get(byte, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise = down | ~(diagonal | up) & full
        fall = up & diagonal
        score += bool(rise & last) - bool(fall & last)
        rise = (rise << 1) & full
        fall = (fall << 1) & full
        up = fall | ~(diagonal | rise) & full
        down = rise & diagonal
        if score < best:
            best, end = score, at + 1
            if not best:
                break
    return (best, end) if best <= most else (most + 1, 0)


def _stands_alone(raw: bytes, bounds: np.ndarray, start: int, end: int) -> bool:
    """Whether no letter or digit touches a part of a document from outside."""
    around = raw[max(int(bounds[0]), start - 1) : start] + raw[end : min(int(bounds[1]), end + 1)]
    return not any(byte >= 0x80 or chr(byte).isalnum() for byte in around)


def _search(chunk: spans.Chunk, pieces: Pieces, share: float) -> list[list[tuple[int, int, int]]]:
    """For each document: (item, edits, end of the match in the normalised text)."""
    found: list[dict[int, tuple[int, int]]] = [{} for _ in range(chunk.rows)]
    count = len(chunk.data) - pieces.size + 1
    if count > 0:
        starts = np.arange(count)
        hashes = spans.SpanHasher(chunk.data)(starts, starts + pieces.size)
        starts = starts[pieces.seen[(hashes >> np.uint64(42)).astype(np.int64)]]
        low = np.searchsorted(pieces.hashes, hashes[starts], "left")
        high = np.searchsorted(pieces.hashes, hashes[starts], "right")
        raw = chunk.data.tobytes()
        tried: set[tuple[int, int, int]] = set()
        for at, a, b in zip(starts[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            doc = int(np.searchsorted(chunk.bounds, at, "right")) - 1
            for k in range(a, b):
                item, begin = int(pieces.owner[k]), at - int(pieces.offset[k])
                edits = budget(len(pieces.items[item]), share)
                # Hits of one copy's pieces differ by no more than the edits between them.
                if found[doc].get(item, (1, 0))[0] == 0 or (doc, item, begin) in tried:
                    continue
                tried.add((doc, item, begin))
                first = max(int(chunk.bounds[doc]), begin - edits)
                window = raw[first : min(int(chunk.bounds[doc + 1]), begin + len(pieces.items[item]) + edits)]
                distance, end = edit_distance(pieces.items[item], window, edits)
                if len(pieces.items[item]) < LEAST_BYTES and not _stands_alone(raw, chunk.bounds[doc : doc + 2], first, first + end):
                    continue
                if distance <= edits and distance < found[doc].get(item, (edits + 1, 0))[0]:
                    found[doc][item] = (distance, first + end - int(chunk.bounds[doc]))
    return [[(pieces.item_ids[i], *v) for i, v in sorted(own.items())] for own in found]


def _matcher(pieces: Pieces, share: float) -> callable:
    @pandas_udf("array<struct<item_id:long,edits:int,end:long>>")
    def found(texts: pd.Series) -> pd.Series:
        column = pc.utf8_lower(pa.array(texts, pa.large_string(), from_pandas=True))
        out: list[list] = []
        for chunk in spans.chunks(column):
            own = _search(normalise(chunk), pieces, share)
            out += [[{"item_id": i, "edits": e, "end": end} for i, e, end in row] for row in own]
        return pd.Series(out, dtype=object)

    return found


def leaks(items: DataFrame, text: str = "text", share: float = EDIT_SHARE) -> Column:
    """The items found in a text column, with the edits needed and where each ends.

    Case and the amount of white space don't matter. Each item is reported once per document, at its
    closest match. Null texts and null or blank items match nothing; an item with a null id is reported
    with that id. Documents stay where they are: nothing is shuffled.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    parts = [F.array().cast("array<struct<item_id:long,edits:int,end:long>>")]
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = own.select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text").collect()
        found = normal_items([(r[0], r[1]) for r in rows])
        long, short = ([x for x in found if (len(x[1]) >= LEAST_BYTES) == side] for side in (True, False))
        for some, own_share in ((long, share), (short, 0.0)):
            pieces = cut_items(some, own_share)
            if pieces:
                parts.append(_matcher(pieces, own_share)(F.col(text)))
    return F.concat(*parts)


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Only the documents in which no item is found, with all their columns."""
    return docs.where(F.size(leaks(items)) == 0)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the edits between them."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    found = docs.select("doc_id", F.explode(leaks(read_corpus(spark, tables_dir, "benchmark"))).alias("leak"))
    return found.select("doc_id", "leak.*")
