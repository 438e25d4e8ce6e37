"""The audit of filter orders against a plain count over all documents and orders."""

from __future__ import annotations

import re
from itertools import permutations

from blotter.llm import filter_audit

from llm.rows import ODD, frame, prose


def plain_audit(docs: list[tuple], labels: dict) -> set[tuple]:
    """docs: (doc_id, text, lang); labels: doc_id to (quality, toxic)."""
    seen, fails, parts = {}, {}, {}
    for doc_id, text, _ in docs:
        text = text or ""
        seen[text] = min(seen.get(text, doc_id), doc_id)
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails[doc_id] = {name for name, failed in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text) is not None, seen[text] < doc_id)) if failed}
        parts.setdefault(lang or "", []).append(doc_id)
    rows = set()
    for part, own in parts.items():
        steps = []
        for order in permutations("ABCDE"):
            left = list(own)
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in fails[d]]
                left = [d for d in left if name not in fails[d]]
                steps.append(("".join(order), step, name, len(left), removed))
        for order, step, name, kept, removed in steps:
            rows.add((part, order, step, kept, len(removed), sum(name in fails[d] for d in own) - len(removed),
                      sum(fails[d] == {name} for d in own), sum(labels.get(d, (0, 0))[0] == 1 for d in removed),
                      sum(labels.get(d, (0, 0))[1] == 1 for d in removed), sum(len(r) for _, _, n, _, r in steps if n == name)))
    return rows


def test_orders_match_plain_count(spark):
    texts = [*ODD, prose(1, 150), prose(1, 150), prose(2, 150) + " #", prose(3, 99), prose(4, 200, "ABcd"), "word " * 30000, "word " * 30000, "A B\x0bC"]
    langs = ["en", None, "", "fr"]
    docs = [(3 * k % 47, t, langs[k % 4]) for k, t in enumerate(texts)]
    labels = {d: (k % 2, (k // 2) % 2) for k, (d, _, _) in enumerate(docs) if k % 5}
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "'mine' as mask", "'mine' as good", "0 as digest")
    marks = spark.createDataFrame([(d, *v) for d, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.failure_masks(df, marks), "ABCDE").collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(r) for r in found} == plain_audit(docs, labels)


def test_empty_table_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_masks(frame(spark, []), none), "ABCDE").isEmpty()
    masks = filter_audit.failure_masks(frame(spark, [(1, "a"), (1, "a"), (None, "a")]), none).collect()
    assert sorted((r["mask"], r["documents"]) for r in masks) == [(1, 1), (17, 2)]


def test_swaps_visit_every_order():
    order, seen = list("ABCDE"), {"ABCDE"}
    for place in filter_audit.neighbour_swaps(5):
        order[place], order[place + 1] = order[place + 1], order[place]
        seen.add("".join(order))
    assert len(seen) == 120
