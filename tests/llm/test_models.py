"""Scores, languages, quality and fingerprints on made-up texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from blotter.llm import fingerprints, language, quality, scoring
from llm.rows import DOCS, ODD, frame, prose


def words(text: str | None) -> list[str]:
    return [*"".join(c.lower() if c < "\x80" else c for c in text or "").split(), "\n"]


def test_baseline_is_exact_and_known_text_scores_higher(spark):
    texts = [*[prose(k, 120) for k in range(12)], prose(3, 120), *ODD]
    docs = frame(spark, texts, extra="score")
    counts = Counter(w for t in texts[:12] for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in scoring.score(docs, F.col("doc_id") < 12).collect()}
    assert {r.train_tokens for r in found.values()} == {total}
    for doc_id, text in enumerate(texts):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words(text))
        row = found[doc_id]
        assert abs(row.base_score - base) < 1e-6
        assert (row.n_tokens, row.n_known) == (len(words(text)), sum(w in counts for w in words(text)))
        assert row.score <= 0
    assert found[12].score > found[12].base_score


def test_a_pair_seen_once_counts_in_a_large_corpus(spark):
    # 36 million tokens of one repeated word, so that a single pair is a tiny share of them.
    filler = spark.range(36).select(F.col("id").alias("doc_id"), F.expr("repeat('a ', 1000000)").alias("text"))
    once = spark.createDataFrame([(100, "left right"), (101, "up down")], "doc_id long, text string")
    asked = spark.createDataFrame([(200, "left right"), (201, "left down")], "doc_id long, text string")
    found = {r.doc_id: r for r in scoring.score(filler.union(once).union(asked), F.col("doc_id") < 200).collect()}
    assert found[200].n_known == found[201].n_known == 3
    assert found[200].score > found[201].score + 1


def test_filter_reads_levels_back():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000, dtype=np.uint64)
    steps = scoring.levels(1)
    level = np.arange(len(keys)) % 9 + 1
    known = scoring.CountFilter(scoring.CountFilter.of(keys, level, 24), len(steps), 24)
    found = known(keys)
    assert (found >= level).all() and (found == level).mean() > 0.9
    assert not known(keys + np.uint64(1)).any()


def test_probabilities_of_the_next_word_add_up_to_one_at_most(spark):
    # Made-up text of 3,000 different words, some very common and most rare.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(k)}" for k in np.minimum(rng.zipf(1.3, 400), 3000)) for _ in range(100)]
    counts = Counter(w for t in texts for w in t.split())
    before = [w for w, n in counts.items() if n == 1][:3] + [w for w, _ in counts.most_common(3)]
    asked = [f"{b} {w}" for b in before for w in [*counts, "\n"]]

    def second(keys, found, model):
        at = np.searchsorted(found.rows, np.arange(len(keys))) + 1
        return pa.table([keys, scoring.probabilities(found, model)[1][at]], ["row", "p"])

    docs = frame(spark, asked + texts)
    rows = {r.row: r.p for r in scoring.with_counts(docs, F.col("doc_id") >= len(asked), second, "row long, p double").collect()}
    sums = np.array([rows[k] for k in range(len(asked))]).reshape(len(before), -1).sum(1)
    assert (sums <= 1).all() and (sums > 0.5).all()


def test_scoring_without_texts(spark):
    assert scoring.score(spark.createDataFrame([], DOCS), F.lit(True)).collect() == []
    assert [(r.n_tokens, r.train_tokens, r.score) for r in scoring.score(frame(spark, ["a b"]), F.lit(None).cast("boolean")).collect()] == [(3, 0, 0.0)]


def test_languages_are_told_apart_and_blank_texts_are_not_named(spark):
    # Two made-up languages with letters of their own.
    texts = [(k, prose(k, 40, "abcdefgh" if k % 2 else "stuvwxyzé")) for k in range(120)]
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "one").otherwise("two"))
    model = language.fit(docs.where("doc_id < 80"))
    rows = language.with_language(docs.where("doc_id >= 80"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in rows)
    odd = language.with_language(frame(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, True, False, False, True]
    unlabelled = language.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.with_language(docs, unlabelled).collect()} == {"und"}


def test_poor_and_toxic_texts_are_rejected(spark):
    # "badword" stands for an insult; the ratings are made up.
    good = [prose(k, 60) for k in range(500)]
    docs = frame(spark, [t if k % 4 else (" ".join(w + "***" for w in t.split()) if k % 8 else "badword " + t) for k, t in enumerate(good)])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"), (F.col("doc_id") % 8 == 0).cast("int").alias("toxic"))
    model = quality.fit_on_labels(docs.where("doc_id < 400"), labels)
    assert (np.diff(model.thresholds) > 0).all()
    kept = {r.doc_id for r in quality.good_documents(docs, model).collect()}
    expected = {k for k in range(500) if k % 4}
    assert len(kept ^ expected) <= 5
    rows = quality.with_quality(frame(spark, ODD), model).collect()
    assert all(0 <= r.expected_grade <= 2 for r in rows)
    nothing = quality.fit_on_labels(docs, labels.limit(0))
    assert quality.good_documents(docs, nothing).count() == 500


def test_fingerprints_survive_an_edit(spark):
    texts = [prose(k, 150) for k in range(40)]
    edited = [t[: len(t) * 4 // 5] for t in texts]
    docs = frame(spark, [*texts, *ODD, texts[0]])
    mark = fingerprints.fingerprint(fingerprints.lexicon(docs))
    whole = [r[0] for r in docs.orderBy("doc_id").select(mark("text")).collect()]
    cut = [r[0] for r in frame(spark, edited).orderBy("doc_id").select(mark("text")).collect()]
    assert whole[0] == whole[-1] and whole[40] == whole[41] and len(set(whole[:40])) == 40
    near, far = fingerprints.likeness_of(whole[:40], cut), fingerprints.likeness_of(whole[:39], whole[1:40])
    assert near.mean() > 0.3 and far.mean() < 0.1 and (fingerprints.likeness_of(whole, whole) == 1).all()
