"""What each quality filter removes under every order of the filters.

Documents are reduced to masks of the filters they fail, counted per part of the corpus. A part's
masks make a decision diagram with one level per filter: one branch for what passes, one for what
fails, and the counts below. Swapping two neighbouring levels changes the order of two filters and
touches nothing else, so a chain of such swaps visits every order. The path on which every filter
passes then tells what each step of an order keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType
from pyspark.sql.window import Window

from . import spans
from .corpus import read_corpus

LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 100, 80, 10

#: Counts of documents: all, those labelled good, those labelled toxic.
Counts = tuple[int, ...]


class Node:
    """Documents that agree on the filters above: those that pass this level's filter, and those that fail it."""

    __slots__ = ("passed", "failed", "counts")

    def __init__(self, passed: Node | None, failed: Node | None, counts: Counts):
        self.passed, self.failed, self.counts = passed, failed, counts


class Diagram:
    """Decision diagram of counted failure masks; equal nodes of a level are one."""

    def __init__(self, filters: str, masks: dict[int, Counts]):
        """Bit k of a mask is set if the document fails filter k."""
        self.order = list(filters)
        width = len(next(iter(masks.values())))
        leaves: dict[Counts, Node] = {}
        below = []
        for path in range(1 << len(filters)):
            # The first filter is the highest bit of a path, so that neighbours share all but the last.
            mask = sum(1 << k for k in range(len(filters)) if path >> (len(filters) - 1 - k) & 1)
            counts = masks.get(mask, (0,) * width)
            below.append(leaves.setdefault(counts, Node(None, None, counts)))
        self.levels: list[list[Node]] = []
        while len(below) > 1:
            level: dict[tuple[int, int], Node] = {}
            below = [_node(level, a, b) for a, b in zip(below[::2], below[1::2])]
            self.levels.insert(0, list(level.values()))
        self.root = below[0]

    def swap(self, place: int) -> None:
        """Exchange the filters of a level and the next. Nodes above and below stay as they are."""
        level: dict[tuple[int, int], Node] = {}
        for node in self.levels[place]:
            a, b = node.passed, node.failed
            node.passed, node.failed = _node(level, a.passed, b.passed), _node(level, a.failed, b.failed)
        self.levels[place + 1] = list(level.values())
        self.order[place], self.order[place + 1] = self.order[place + 1], self.order[place]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """Each filter in order, with the counts of what is left after it and of what it removes."""
        node = self.root
        for name in self.order:
            yield name, node.passed.counts, node.failed.counts
            node = node.passed


def _node(level: dict[tuple[int, int], Node], passed: Node, failed: Node) -> Node:
    key = id(passed), id(failed)
    if key not in level:
        level[key] = Node(passed, failed, tuple(a + b for a, b in zip(passed.counts, failed.counts)))
    return level[key]


def neighbour_swaps(items: int) -> Iterator[int]:
    """Places to exchange with the next one, so that every order of the items comes up once."""
    if items < 2:
        return
    # The last item sweeps through the others, which take one step of their own at each turn.
    others = neighbour_swaps(items - 1)
    downward = True
    while True:
        yield from range(items - 2, -1, -1) if downward else range(items - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + downward
        downward = not downward


AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def audit_part(part: str, filters: str, masks: dict[int, Counts]) -> pd.DataFrame:
    """All steps of all orders of the filters over one part's counted masks."""
    diagram = Diagram(filters, masks)
    orders = [("".join(diagram.order), list(diagram.steps()))]
    for place in neighbour_swaps(len(filters)):
        diagram.swap(place)
        orders.append(("".join(diagram.order), list(diagram.steps())))
    fails, alone, total = {}, {}, dict.fromkeys(filters, 0)
    for _, steps in orders:
        # The first filter removes all that fails it, the last only what fails nothing else.
        fails[steps[0][0]], alone[steps[-1][0]] = steps[0][2][0], steps[-1][2][0]
        for name, _, removed in steps:
            total[name] += removed[0]
    rows = [
        (part, order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2], total[name])
        for order, steps in orders for step, (name, kept, removed) in enumerate(steps, 1)
    ]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")])


def audit_orders(masks: DataFrame, filters: str) -> DataFrame:
    """All orders of `filters`, one letter each, over counted failure masks, as `AUDIT` has them.

    `masks` holds `part`, `mask` and the counts `documents`, `good` and `toxic`, one row per part and
    mask; bit k of a mask stands for filter k. There are as many orders as permutations, so this is
    for a handful of filters. `shapley` is what a filter removes, added up over all orders.
    """

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {int(m): (int(n), int(g), int(t)) for m, n, g, t in zip(rows["mask"], rows["documents"], rows["good"], rows["toxic"])}
        return audit_part(rows["part"].iloc[0], filters, counts)

    return masks.groupBy("part").applyInPandas(audit, AUDIT)


def _marked(*codes: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


_SPACE = _marked(0x20, 9, 10, 11, 12, 13)
_CAPITAL = _marked(*range(65, 91))
_MARKUP = _marked(*b"#$%&*|")
_CONTINUED = _marked(*range(0x80, 0xC0))


@arrow_udf(IntegerType())
def text_failures(texts: pa.Array) -> pa.Array:
    """Mask of whether a text has too few words, too many repeated ones, too many capitals, or markup characters."""
    out = [np.zeros(0, np.int32)]
    for chunk in spans.chunks(texts):
        def number(table: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(table[chunk.data]), chunk.bounds))

        starts, ends, docs = spans.runs(~_SPACE[chunk.data], chunk.bounds)
        words = np.bincount(docs, minlength=chunk.rows)
        own = spans.mix(spans.SpanHasher(chunk.data)(starts, ends) + spans.mix(docs.astype(np.uint64) + np.uint64(1)))
        different = np.bincount(docs[np.unique(own, return_index=True)[1]], minlength=chunk.rows)
        characters = np.diff(chunk.bounds) - number(_CONTINUED)
        failures = (words < LEAST_WORDS, different * 100 < words * LEAST_DISTINCT_PERCENT,
                    number(_CAPITAL) * 100 > characters * MOST_CAPITALS_PERCENT, number(_MARKUP) > 0)
        out.append(sum(f.astype(np.int32) << k for k, f in enumerate(failures)))
    return pa.array(np.concatenate(out), pa.int32())


TEXT_FILTERS = 4


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counted masks of `text_failures` and, as the last filter, of being a copy, for each `lang`.

    A document is a copy if one with a smaller `doc_id` has the same text; of rows that repeat an id and
    its text, one is no copy. Rows without an id come last. Null texts count as empty, a null `lang` as
    the empty string. `labels` holds `doc_id`, `quality` and `toxic`; a document is good or toxic if any
    of its labels says 1.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    told = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    told = told.select("doc_id", "part", text_failures("text").alias("mask"), F.sha2("text", 256).alias("digest"))
    marks = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    known = told.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    # Copies are counted before they meet, so a text of very many copies is a few rows per task.
    alike = known.groupBy("digest", "mask", "part", "good", "toxic").agg(
        F.count("*").alias("documents"), F.min(F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("first"))
    order = Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")
    original = (F.row_number().over(order) == 1).cast("int")
    copy = 1 << TEXT_FILTERS
    split = alike.withColumn("original", original).select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("original").cast("long").alias("n")),
        F.struct((F.col("mask") + copy).alias("mask"), (F.col("documents") - F.col("original")).alias("n")))).alias("own"))
    n = F.col("own.n")
    return split.where(n > 0).groupBy("part", F.col("own.mask").alias("mask")).agg(
        F.sum(n).alias("documents"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order of the five filters over the documents of each language.

    A: few words, B: repeated words, C: capitals, D: markup characters, E: copies.
    """
    return audit_orders(failure_masks(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels")), "ABCDE")
