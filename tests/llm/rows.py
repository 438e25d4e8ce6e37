"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    """Made-up sentences that depend on the seed alone."""
    rng = random.Random(seed)
    out = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)]
    return " ".join(w + (". " if k % 9 == 8 else "") for k, w in enumerate(out))


def frame(spark, texts: list, extra: str = ""):
    """Documents numbered from 0, or given as (doc_id, text)."""
    rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
    rows = [(d, t, "xx", "s", len(t or "")) for d, t in rows]
    df = spark.createDataFrame(rows, DOCS)
    if extra:
        from pyspark.sql import functions as F

        df = df.withColumns({c: F.lit("mine") for c in extra.split()})
    return df


#: Null, empty, blank, wordless and very short texts, and one with characters of all lengths.
ODD = [None, "", " ", "***", "a", "é 中 😀 x", "\n\n.\n"]
