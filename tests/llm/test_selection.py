"""Similar documents, benchmark leaks, mixing and the pipeline against brute force."""

from __future__ import annotations

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import decontaminate, jaccard, mixing
from blotter.llm.groups import connected
from llm.rows import DOCS, ODD, frame, prose


def shingles(text: str | None) -> set:
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {(text or "",)}


def test_links_match_brute_force(spark, scratch):
    rng = random.Random(1)
    texts = []
    for k in range(25):
        base = prose(k, 80).split()
        texts.append(" ".join(base))
        for _ in range(k % 5):
            own = list(base)
            for at in rng.sample(range(len(own)), rng.randint(0, 3)):
                own[at] = "new" + str(rng.random())[2:6]
            texts.append(" ".join(own))
    texts += [*ODD, "***", "one two", "One two!"]
    sets = [shingles(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    found = {r.doc_id: r for r in jaccard.similar_documents(frame(spark, texts, extra="set node"), scratch).collect()}
    assert {k: r.n_links for k, r in found.items()} == {k: len(n) for k, n in enumerate(near)}
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in n)]) for i, n in enumerate(near)]
    assert {k: r.class_id for k, r in found.items()} == dict(enumerate(root))


def test_pairs_at_the_threshold_share_a_combination():
    assert jaccard._CHOSEN.shape == (jaccard.COMBINATIONS, jaccard.LENGTH)
    values, similarity = jaccard.VALUES, jaccard.THRESHOLD
    # Values become equal one after another; a pair is found once some combination has all of its own.
    turns = np.random.default_rng(3).permuted(np.tile(np.arange(values), (20_000, 1)), axis=1)
    needed = turns[:, jaccard._CHOSEN].max(2).min(1) + 1
    missed = sum(math.comb(values, n) * similarity**n * (1 - similarity) ** (values - n) * (needed > n).mean() for n in range(values + 1))
    assert missed < 1e-6


def test_chains_and_rings_are_single_groups(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {r.id: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, 101: 100, 102: 100}


def distance(pattern: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern):
        new = [i + 1]
        for j, t in enumerate(text):
            new.append(min(row[j] + (p != t), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (bytes(rng.choices(b"abc", k=rng.randint(1, 14))) for _ in range(2))
        assert decontaminate.edit_distance(a, b, 99)[0] == distance(a, b)


def test_edited_items_are_found(spark):
    item = prose(1, 40)
    edited = item.upper().replace(" ", "\n  ", 3)
    worn = item[:50] + "zz" + item[52:120] + item[121:]
    texts = [prose(2, 50) + item + prose(3, 9), edited, "x " + worn, item[: len(item) // 2], prose(4, 60), *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (10, "")], "item_id long, text string")
    rows = frame(spark, texts).select("doc_id", decontaminate.leaks(items).alias("leaks")).collect()
    assert {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in rows if r.leaks} == {0: [(7, 0)], 1: [(7, 0)], 2: [(7, 3)]}
    clean = decontaminate.clean_documents(frame(spark, texts, extra="leaks"), items)
    assert clean.columns[-1] == "leaks" and clean.count() == len(texts) - 3
    assert decontaminate.clean_documents(frame(spark, texts), items.limit(0)).count() == len(texts)


def test_items_with_other_white_space_and_short_items_are_found(spark):
    item = "Combien de lignes\u00a0? " + prose(1, 20) + "\u2003fin\u00a0!"
    items = spark.createDataFrame([(1, item), (2, "Forty-Two km"), (3, "\u00e9t\u00e9"), (4, " \n ")], "item_id long, text string")
    texts = ["x " + item + " y", "it is forty-two\n km.", "forty-two kms", "l'\u00c9T\u00c9!", "\u00e9t\u00e9\u00e9", *ODD]
    rows = frame(spark, texts).select("doc_id", decontaminate.leaks(items).alias("leaks")).collect()
    assert {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in rows if r.leaks} == {0: [(1, 0)], 1: [(2, 0)], 3: [(3, 0)]}


def test_mixing_takes_documents_with_any_columns(spark):
    docs = frame(spark, [prose(k, 30) for k in range(40)], extra="_whole _cut _last _leaf _place _step _doc _times _tokens _epoch")
    mixed = mixing.mix_corpus(docs)
    assert mixed.columns == docs.columns and mixed.where("_whole <> 'mine' OR _leaf <> 'mine'").isEmpty() and mixed.count() > 10


def test_shortage_goes_to_siblings_before_ancestors():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    given = mixing.leaf_budgets(tokens, 400, {}, ("one", "two"), epochs=1)
    assert {k: round(v) for k, v in given.items()} == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    given = mixing.leaf_budgets({("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 1000}, 400, {}, ("one", "two"), epochs=1)
    assert {k: round(v) for k, v in given.items()} == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 370}


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    docs = frame(spark, ["w " * 10] * 400, extra="epoch").withColumn("source", F.when(F.col("doc_id") < 40, "small").otherwise("large"))
    mixed = mixing.mix(docs, F.lit(10), {"source": F.col("source")}, {}, budget=1210, epochs=3)
    assert mixed.columns == docs.columns
    times = {r["source"]: (r["n"], r["d"]) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert times == {"small": (60, 40), "large": (60, 60)}
    assert mixing.mix_corpus(frame(spark, ODD)).count() >= 1
    assert mixing.mix_corpus(spark.createDataFrame([], DOCS)).count() == 0


def test_every_stage_keeps_the_columns_and_odd_rows_pass(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({"epoch": F.lit(1), "leaks": F.lit("x")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        assert docs.count() > 400
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == docs.count()
