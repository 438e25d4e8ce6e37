"""Mixing sources to target weights by hierarchical budgets.

Documents hang in a tree (by default domain, language, source). A token budget is handed down from
the root in proportion to the weights of each node's children. A child that can't use its share,
because its documents are too few even when repeated, leaves the rest to its siblings; only what
they can't use either goes back up. Each leaf then takes whole epochs of its documents and a prefix
of one more, in an order drawn from a seed.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .corpus import read_corpus

#: Steps of the first, coarse look for the end of a leaf's prefix.
STEPS = 4096

Path = tuple[str, ...]


def share_out(budget: float, weights: dict[str, float], room: dict[str, float]) -> dict[str, float]:
    """Divide `budget` by weight; what exceeds a child's room goes to the others, by weight."""
    given = dict.fromkeys(weights, 0.0)
    open_children = {c for c in weights if weights[c] > 0 and room[c] > 0}
    left = min(budget, sum(room[c] for c in open_children))
    while open_children and left > 1e-9:
        total = sum(weights[c] for c in open_children)
        full = {c for c in open_children if room[c] - given[c] <= left * weights[c] / total}
        if not full:
            for c in open_children:
                given[c] += left * weights[c] / total
            break
        for c in full:
            left -= room[c] - given[c]
            given[c] = room[c]
        open_children -= full
    return given


def leaf_budgets(tokens: dict[Path, int], budget: float, weights: dict[str, dict[str, float]],
                 levels: tuple[str, ...], epochs: float) -> dict[Path, float]:
    """Budget of every leaf. `weights` holds, by level, the weight of each value; others weigh 1."""
    room: dict[Path, float] = defaultdict(float)
    children: dict[Path, set[str]] = defaultdict(set)
    for path, count in tokens.items():
        for depth in range(len(levels) + 1):
            room[path[:depth]] += count * epochs
            if depth:
                children[path[: depth - 1]].add(path[depth - 1])
    budgets = {(): min(budget, room[()])}
    for depth, level in enumerate(levels):
        for node in [p for p in budgets if len(p) == depth]:
            names = sorted(children[node])
            own = {c: weights.get(level, {}).get(c, 1.0) for c in names}
            shares = share_out(budgets[node], own, {c: room[(*node, c)] for c in names})
            budgets |= {(*node, c): share for c, share in shares.items()}
    return {p: b for p, b in budgets.items() if len(p) == len(levels)}


def _order(seed: int) -> Column:
    """A document's place in its leaf's order: a hash that doesn't depend on where it is stored."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.octet_length("text"))


def mix(docs: DataFrame, tokens: Column, levels: dict[str, Column], weights: dict[str, dict[str, float]],
        budget: int | None = None, epochs: int = 2, seed: int = 5) -> DataFrame:
    """The documents to train on: `docs`, repeated once for each epoch that a document is part of.

    `budget` is in tokens as `tokens` counts them; by default as many as there are. A null in a level
    is a value of its own, a null count is 0. Documents of a leaf without tokens come once. Repeated
    rows share one place in the order and are taken together. A leaf's prefix ends with the last
    document that fits its budget.
    """
    leaf = F.concat_ws("\u001f", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in levels.values()])
    light = docs.select(leaf.alias("_leaf"), _order(seed).alias("_place"), F.coalesce(tokens.cast("long"), F.lit(0)).alias("_tokens"))
    step = F.floor((F.shiftright("_place", 1).cast("double") / 2.0**62 + 1) / 2 * STEPS)
    steps = light.groupBy("_leaf", step.alias("_step")).agg(F.sum("_tokens").alias("n")).persist()
    # One row per leaf: the tree itself, small whatever the number of documents.
    held = {r["_leaf"]: r["n"] for r in steps.groupBy("_leaf").agg(F.sum("n").alias("n")).collect()}
    paths = {name: tuple("" if v == "\u0000" else v for v in name.split("\u001f")) for name in held}
    merged: dict[Path, int] = defaultdict(int)
    for name, n in held.items():
        merged[paths[name]] += n
    total = sum(held.values())
    budgets = leaf_budgets(dict(merged), total if budget is None else budget, weights, tuple(levels), epochs)
    rows = []
    for name, n in held.items():
        own = budgets[paths[name]] * (n / merged[paths[name]] if merged[paths[name]] else 0)
        whole = int(own // n) if n else 1
        rows.append((name, whole, int(own - whole * n) if n else 0))
    spark = docs.sparkSession
    leaves = F.broadcast(spark.createDataFrame(rows, "_leaf string, _whole int, _rest long"))

    # The prefix ends within one step of each leaf; only that step's documents are put in order.
    running = F.sum("n").over(W.partitionBy("_leaf").orderBy("_step"))
    ends = steps.withColumn("_until", running).join(leaves, "_leaf").where(
        (F.col("_until") > F.col("_rest")) & (F.col("_until") - F.col("n") <= F.col("_rest"))
    ).groupBy("_leaf").agg(F.min(F.struct("_step", (F.col("_until") - F.col("n")).alias("_before"), "_rest")).alias("_end")).select("_leaf", "_end.*")
    near = light.withColumn("_step", step).join(F.broadcast(ends), ["_leaf", "_step"])
    fits = F.sum("_tokens").over(W.partitionBy("_leaf").orderBy("_place")) + F.col("_before") <= F.col("_rest")
    last = near.withColumn("_fits", fits).groupBy("_leaf").agg(F.max(F.when(F.col("_fits"), F.col("_place"))).alias("_last"))
    found = {r["_leaf"]: (r["_step"], r["_last"]) for r in ends.join(last, "_leaf", "left").collect()}
    steps.unpersist()
    cuts = F.broadcast(spark.createDataFrame(
        [(name, whole, *found.get(name, (0, None))) for name, whole, _ in rows], "_leaf string, _whole int, _cut long, _last long"))
    extra = (F.col("_step") < F.col("_cut")) | ((F.col("_step") == F.col("_cut")) & F.coalesce(F.col("_place") <= F.col("_last"), F.lit(False)))
    # Documents travel whole, so none of their columns can clash with those added here.
    chosen = docs.select(F.struct(*docs.columns).alias("_doc"), leaf.alias("_leaf"), _order(seed).alias("_place"))
    chosen = chosen.withColumn("_step", step).join(cuts, "_leaf")
    times = F.col("_whole") + extra.cast("int")
    return (
        chosen.withColumn("_times", times).where(F.col("_times") > 0)
        .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_doc.*")
    )


#: Words that separate short texts from long ones in the domain level.
LONG_FORM_WORDS = 500
#: Target weights: long texts count twice, and English as much as the other languages together.
TARGETS = {"domain": {"long": 2.0, "short": 1.0}, "lang": {"en": 3.0}}


def word_count(text: str = "text") -> Column:
    """Words of a text, counted by the white space between them."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0))


def mix_corpus(docs: DataFrame) -> DataFrame:
    """Documents mixed to the target weights by length class, language and source."""
    domain = F.when(word_count() >= LONG_FORM_WORDS, "long").otherwise("short")
    return mix(docs, word_count(), {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, TARGETS)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture drawn from the documents: one row for each time a document is taken."""
    mixed = mix_corpus(read_corpus(spark, tables_dir))
    return mixed.select("doc_id", "lang", "source", word_count().alias("n_words"))
