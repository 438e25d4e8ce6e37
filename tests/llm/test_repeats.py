"""Repeated passages and byte strings against brute force."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa

from blotter.llm import repeats, sentences, spans, suffixes
from llm.rows import DOCS, ODD, frame, prose


def by_brute_force(texts: dict[int, str | None], length: int = 100) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        drop = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                drop[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        runs = sum(1 for i, d in enumerate(drop) if d and not (i and drop[i - 1]))
        out[doc_id] = (sum(drop), runs, bytes(c for c, d in zip(data, drop) if not d))
    return out


def test_repeated_bytes_match_brute_force(spark):
    shared, other = prose(1, 60), prose(2, 40)
    texts = [shared, other + shared[30:200] + other, "é" * 150, shared[:99], shared[:100], "ab" * 200, prose(3, 30) + shared, shared, *ODD,
             shared[5:180] + "é" * 80 + shared[40:300]]
    found = suffixes.without_repeated_bytes(frame(spark, texts, extra="kept ranges bucket"))
    expected = by_brute_force(dict(enumerate(texts)))
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == expected


def test_merge_keeps_order_and_common_prefixes():
    rng = random.Random(4)
    common = lambda a, b: len(os.path.commonprefix([a, b]))
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 7))) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(1, 6))]
        order, prefixes = suffixes.merge([(r, [0, *map(common, r, r[1:])]) for r in runs])
        left = [iter(r) for r in runs]
        merged = [next(left[k]) for k in order]
        assert merged == sorted(sum(runs, []))
        assert prefixes == [0, *map(common, merged, merged[1:])][: len(merged)]


def test_shared_passage_stays_in_the_first_document(spark):
    passage = prose(5, 63).strip()
    texts = [prose(6, 27) + "\n" + passage + "\n" + prose(7, 27), prose(8, 27) + "\n" + passage + "\n" + prose(9, 27), prose(10, 45), *ODD]
    found = {r.doc_id: r for r in sentences.without_repeated_passages(frame(spark, texts, extra="ranges n_removed")).collect()}
    assert found[0].text == texts[0] and found[2].text == texts[2]
    assert found[1].n_removed == 7 and passage[:40] not in found[1].text and passage[-40:] not in found[1].text
    assert found[1].text.startswith(prose(8, 27).strip()) and found[1].text.endswith(prose(9, 27))
    assert [found[3 + k].text for k in range(len(ODD))] == [t or "" for t in ODD]


def test_long_stretches_are_removed_whatever_their_sentences(spark):
    def unbroken(seed: int, words: int) -> str:
        return prose(seed, words).replace(".", "").replace("  ", " ").strip()

    single = unbroken(20, 101) + "."
    # Ends of two sentences around a short whole one, and a part of one sentence.
    across = unbroken(21, 20) + ". " + unbroken(22, 12) + ". " + unbroken(23, 20)
    inside = unbroken(24, 55)
    short = unbroken(25, 49)
    texts = [single]
    for k in (30, 40):
        texts += [f"{unbroken(k + n, 9)} {part} {unbroken(k + n + 4, 9)}." for n, part in enumerate((across, inside, short))]
    texts += [single, unbroken(50, 5) + ". " + single + " " + unbroken(51, 5) + "."]
    found = {r.doc_id: r for r in sentences.without_repeated_passages(frame(spark, texts)).collect()}
    assert [found[k].text for k in range(4)] == texts[:4]
    assert [found[k].text for k in (4, 5)] == [f"{unbroken(40 + n, 9)} {unbroken(44 + n, 9)}." for n in (0, 1)]
    assert found[6].text == texts[6]
    assert (found[7].text, found[7].n_removed) == ("", 1)
    assert (found[8].text, found[8].n_removed) == (unbroken(50, 5) + ". " + unbroken(51, 5) + ".", 1)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert sentences.without_repeated_passages(empty).collect() == []
    assert suffixes.without_repeated_bytes(empty).collect() == []


def test_digest_of_kept_bytes(spark):
    found = suffixes.without_repeated_bytes(frame(spark, ["plain text"])).first()
    assert hashlib.sha256(bytes(found.kept)).hexdigest() == hashlib.sha256(b"plain text").hexdigest()


def test_anchors_spread_evenly_over_buckets():
    letters = np.random.default_rng(3).integers(97, 123, 400_000, dtype=np.uint8)
    (chunk,) = spans.chunks(pa.array([letters.tobytes().decode()]))
    keys, rows, starts, ends = suffixes._seeds(chunk)
    dealt = repeats._deal(repeats.Spans(keys, rows, starts, ends), 8, True).to_pylist()
    sizes = [len(row["keys"]) // 8 for row in dealt if row["keys"]]
    assert len(sizes) == 8 and sum(sizes) == len(keys)
    assert max(sizes) < 1.2 * min(sizes)
