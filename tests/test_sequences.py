"""Ordered scans against plain Python, with one dominant key split by day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from blotter.operators.sequences import PART, dealt_by_day, fill_forward, with_previous


def made_up_rows(n=3000, seed=3):
    # Made-up keyed rows: key "hot" holds about a third of them.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randrange(40)}"
        rows.append((key, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(100000)), i, rnd.choice(["a", "b", None])))
    return rows


@pytest.fixture(params=["true", "false"], ids=["reuse", "no-reuse"])
def dealt(spark, request):
    """The rows, with the dominant key dealt by day and a column that the scans do not use."""
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    df = spark.createDataFrame(made_up_rows(), "k string, t timestamp_ntz, id int, v string").withColumn("extra", F.rand(1))
    yield dealt_by_day(df, "k", "t", most=500)
    spark.conf.unset("spark.sql.exchange.reuse")


def test_with_previous_matches_sorted_python(dealt):
    got = {r.id: (r.prev_id, r.prev_v) for r in with_previous(dealt, "k", ["t", "id"], ["id", "v"]).collect()}
    want, last = {}, {}
    for k, t, i, v in sorted(made_up_rows(), key=lambda r: (r[0], r[1], r[2])):
        want[i] = last.get(k, (None, None))
        last[k] = (i, v)
    assert got == want


def test_fill_forward_matches_sorted_python(dealt):
    got = {r.id: r.filled for r in fill_forward(dealt, "k", ["t", "id"], F.col("v"), "filled").collect()}
    want, last = {}, {}
    for k, t, i, v in sorted(made_up_rows(), key=lambda r: (r[0], r[1], r[2])):
        if v is not None:
            last[k] = v
        want[i] = last.get(k)
    assert got == want


def test_only_the_dominant_key_is_split(dealt):
    parts = {r.k: r.n for r in dealt.groupBy("k").agg(F.count_distinct(PART).alias("n")).collect()}
    assert parts.pop("hot") > 50
    assert set(parts.values()) == {0}
