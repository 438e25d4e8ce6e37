"""Revised counts, open cases, shifted levels and location names against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from rows import raw_frame

from blotter.operators import changepoints, location_names, outcomes, revisions
from blotter.plans import analyses, refresh

CODES = "crm_cd int, crm_cd_desc string, category string, tier int"


def made_up_landings(count: int, seed: int) -> list[dict]:
    """Made-up landed rows: few report numbers, so that each lands several times, with gaps and ties."""
    rng = random.Random(seed)
    return [dict(
        dr_no=rng.choice([None, *map(str, range(count // 4))]), batch_id=(batch := rng.randint(1, 30)),
        fetched_at=dt.datetime(2021, 1, 1) + dt.timedelta(days=15.5 * batch),
        date_occ=rng.choice([None, "2020-11-03", "2021-02-01T00:00:00.000", "2021-05-09", "2021-02-30"]), time_occ=rng.choice([None, "5", "1200"]),
        date_rptd=rng.choice([None, "2021-01-05T00:00:00.000", "2021-06-01", "x"]), status=rng.choice(["IC", " ar", "AJ", None]),
        crm_cd=rng.choice(["110", "9", None]), crm_cd_desc=rng.choice(["theft", None, "FRAUD  x"]),
    ) for _ in range(count)]


def latest(rows: list[dict], spark) -> dict:
    from blotter.operators.current import latest_versions

    return {r.dr_no: r for r in latest_versions(raw_frame(spark, rows)).collect()}


def test_as_of_chooses_the_versions_once(spark):
    plan = revisions.monthly_trend_as_of(raw_frame(spark, made_up_landings(20, 2)))._jdf.queryExecution().executedPlan()
    assert plan.toString().count("SortMergeJoin") == 1


def test_as_of_reaches_the_last_news_even_if_it_has_no_day(spark):
    # Made-up landings: the last new version has no day or no time, and a later month only repeats it.
    def landing(dr_no, month, **fields):
        return dict(dr_no=dr_no, batch_id=month, fetched_at=dt.datetime(2021, month, 5), **fields)

    dated = dict(date_occ="2021-01-02", time_occ="900")
    for undated in (dict(time_occ="900"), dict(date_occ="2021-01-02"), dict(date_occ="2021-02-30", time_occ="900")):
        rows = [landing("a", 1, **dated), landing("b", 4, **undated), landing("b", 6, **undated), landing("a", 7, **dated)]
        got = sorted(tuple(r) for r in revisions.monthly_trend_as_of(raw_frame(spark, rows)).collect())
        assert got == [(dt.date(2021, m, 1), 2021, 1, 1, int(m == 2)) for m in (2, 3, 4, 5)]


def test_as_of_ends_with_the_current_records(spark, sf001):
    got = analyses.monthly_trend_as_of(spark, sf001).toPandas()
    last = got[got.as_of == got.as_of.max()]
    current = refresh.cleaning.clean_incidents(refresh.current_records(spark, sf001)).toPandas().dropna(subset=["year"])
    assert {(r.year, r.month): r.crime_count for r in last.itertuples()} == current.groupby(["year", "month"]).size().to_dict()


def test_time_to_arrest_curve(spark):
    rows = made_up_landings(200, 2)
    codes = spark.createDataFrame([(110, "Homicide", "VIOLENT", 1), (120, "Theft", "PROPERTY", 2)], CODES)
    got = {(r.category, r.days): (r.at_risk, r.arrests, pytest.approx(r.open_share)) for r in
           outcomes.time_to_arrest_curve(raw_frame(spark, rows), codes).collect()}
    cases, end = defaultdict(list), max(r["fetched_at"] for r in rows)
    for number, r in latest(rows, spark).items():
        if r.date_rptd in (None, "x"):
            continue
        arrests = [x["fetched_at"] for x in rows if x["dr_no"] == number and (x["status"] or "").strip().upper() in ("AR", "AJ")]
        days = (min(arrests, default=end).date() - dt.date.fromisoformat(r.date_rptd[:10])).days
        category = "VIOLENT" if r.crm_cd == "110" else "PROPERTY" if r.crm_cd_desc == "theft" else None
        cases[category].append((max(0, days), bool(arrests)))
    want = {}
    for category, own in cases.items():
        share = 1.0
        for day in sorted({d for d, arrested in own if arrested}):
            at_risk, arrests = sum(d >= day for d, _ in own), sum(d == day and a for d, a in own)
            share *= 1 - arrests / at_risk
            want[category, day] = (at_risk, arrests, share)
    assert got == want and None in cases


def _cost(counts, cuts) -> float:
    parts = [counts[a:b] for a, b in zip([0, *cuts], [*cuts, len(counts)])]
    return 2 * np.log(len(counts)) * len(cuts) - sum(sum(p) * np.log(sum(p) / len(p)) for p in parts if sum(p))


def test_best_split_costs_least():
    rng = np.random.default_rng(3)
    for trial in range(60):
        counts = rng.poisson(np.repeat(rng.choice([0, 2, 9, 30], 3), rng.integers(1, 5, 3))).tolist()
        least = min(_cost(counts, cuts) for k in range(len(counts)) for cuts in combinations(range(1, len(counts)), k))
        assert _cost(counts, changepoints.best_split(np.array(counts))) == pytest.approx(least, abs=1e-9)


def test_changepoints_fill_empty_months(spark):
    # Made-up counts: three busy months, three empty ones that the table leaves out, then one incident.
    rows = [dict(dr_no="1", time_occ="1", area_name=" north", date_occ=d) for d, n in
            [("2020-11-05", 40), ("2020-12-05", 40), ("2021-01-05", 40), ("2021-05-01", 1), ("bad", 3)] for _ in range(n)]
    rows += [dict(dr_no="2", time_occ="1", date_occ="2020-01-01")]
    cleaned = refresh.cleaning.clean_incidents(raw_frame(spark, rows))
    assert [tuple(r) for r in changepoints.count_changepoints(cleaned).collect()] == [("NORTH", 2021, 2, 40.0, 0.25)]


def _one_slip(a: str, b: str) -> bool:
    """Whether one character was inserted, removed or replaced, or two neighbours swapped."""
    if a == b or min(len(a), len(b)) < 4 or any(c in "0123456789" for c in a + b):
        return False
    signs = set(a + b)
    slips = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for c in signs for k in (0, 1)}
    return b in slips | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}


def test_misspelled_locations(spark):
    rng = random.Random(4)
    # Made-up streets; few letters, so that many are one slip apart.
    words = ["".join(rng.choices("aéB", k=rng.randint(3, 6))) for _ in range(60)] + ["main1", "main2"]
    places = [f"{rng.choice(['12', '13', 'N'])}  {rng.choice(words)} {rng.choice(['st', 'road', 'raod'])} " for _ in range(900)] + [None, "", "abcd"]
    rows = [dict(dr_no=str(k), location=p) for k, p in enumerate(places)]
    got = {r.location: (r.incidents, r.likely_location, r.likely_incidents) for r in location_names.misspelled_locations(raw_frame(spark, rows)).collect()}
    counts = Counter(" ".join(p.upper().split()) for p in places if p)
    want = {}
    for place, n in counts.items():
        found = []
        for other, more in counts.items():
            differ = [(a, b) for a, b in zip(place.split(), other.split()) if a != b]
            if more > n and len(place.split()) == len(other.split()) and len(differ) == 1 and _one_slip(*differ[0]):
                found.append((-more, other.encode()))
        if found:
            want[place] = (n, min(found)[1].decode(), -min(found)[0])
    assert got == want and len(want) > 50


def test_location_sketches(spark, sf001):
    found = analyses.location_sketches(spark, sf001).toPandas()
    rows = refresh.current_records(spark, sf001).selectExpr("*", "location as place")
    cleaned = refresh.cleaning.clean_incidents(rows, keep=["place"]).toPandas().dropna(subset=["year", "place"])
    months = defaultdict(lambda: defaultdict(set))
    for r in cleaned.itertuples():
        name = " ".join(r.place.replace(" ", " ").replace("\t", " ").split(" ")).upper()
        if name := " ".join(w for w in name.split(" ") if w):
            months[r.area_name][dt.date(int(r.year), int(r.month), 1)].add(name)
    assert len(found) == sum(len(m) * (len(m) + 1) // 2 for m in months.values())
    for r in found.sample(400, random_state=1).itertuples():
        own = months[r.area_name]
        exact = len(set().union(*(s for m, s in own.items() if r.first_month <= m <= r.last_month)))
        assert abs(r.distinct_locations - exact) <= 0.05 * exact
