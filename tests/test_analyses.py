"""Analyses without reference SQL, checked against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rows import raw_frame

from blotter.functions import mo_code_set, normalize_label, normalize_location, occurrence_timestamp
from blotter.operators import locations
from blotter.operators.current import latest_versions
from blotter.plans import analyses, refresh


@pytest.fixture(scope="module")
def cleaned_pd(spark, sf001):
    return refresh.cleaned_rows(spark, sf001, keep=["date_rptd"]).toPandas()


@pytest.fixture(scope="module")
def current_pd(spark, sf001):
    cur = refresh.current_records(spark, sf001)
    ts = occurrence_timestamp(F.col("date_occ"), F.col("time_occ"))
    return cur.select(
        "*",
        normalize_location(F.col("location")).alias("loc"),
        ts.alias("ts"),
        normalize_label(F.col("crm_cd_desc")).alias("desc"),
        mo_code_set(F.col("mocodes")).alias("codes"),
    ).toPandas()


def test_rolling_12_month_counts(spark, sf001, cleaned_pd):
    got = analyses.rolling_12_month_counts(spark, sf001).toPandas().sort_values(["year", "month"])
    df = cleaned_pd.dropna(subset=["year"])
    idx = (df.year * 12 + df.month - 1).astype(int)
    counts = idx.value_counts()
    months = list(range(idx.min(), idx.max() + 1))
    want = [counts.get(m, 0) for m in months]
    assert list(got.crime_count) == want
    assert list(got.rolling_12) == [sum(want[max(0, i - 11): i + 1]) for i in range(len(months))]
    assert list(got.months_covered) == [min(12, i + 1) for i in range(len(months))]


def test_day_of_month_profile(spark, sf001, cleaned_pd):
    got = analyses.day_of_month_profile(spark, sf001).toPandas().set_index("day_of_month")
    ts = pd.to_datetime(cleaned_pd.datetime_occurrence.dropna())
    assert list(got.index.sort_values()) == list(range(1, 32))
    months = {(t.year, t.month): t.days_in_month for t in ts}
    for d in range(1, 32):
        assert got.loc[d, "crime_count"] == (ts.dt.day == d).sum()
        assert got.loc[d, "months_with_day"] == sum(1 for n in months.values() if n >= d)


def test_daily_count_anomalies(spark, sf001, cleaned_pd):
    got = {(r.area_name, r.day): r.crime_count for r in analyses.daily_count_anomalies(spark, sf001).collect()}
    df = cleaned_pd.dropna(subset=["datetime_occurrence", "area_name"])
    want = {}
    for area, g in df.groupby("area_name"):
        days = pd.to_datetime(g.datetime_occurrence).dt.normalize()
        counts = days.value_counts()
        span = pd.date_range(days.min(), days.max(), freq="D")
        series = [int(counts.get(d, 0)) for d in span]
        for i in range(28, len(span)):
            prior = series[i - 28: i]
            mean = sum(prior) / 28
            std = math.sqrt(sum((x - mean) ** 2 for x in prior) / 28)
            if series[i] > mean + 3 * std + 1e-9:
                want[(area, span[i].date())] = series[i]
    assert got == want, (set(got.items()) ^ set(want.items()))


def test_report_delay_percentiles_are_exact(spark, sf001, cleaned_pd):
    got = {r.area_name: r for r in analyses.report_delay_by_area(spark, sf001).collect()}
    df = cleaned_pd.copy()
    rpt = pd.to_datetime(df.date_rptd.str.split("T").str[0], format="%Y-%m-%d", errors="coerce")
    occ = pd.to_datetime(df.datetime_occurrence).dt.normalize()
    df["delay"] = (rpt - occ).dt.days
    for area, g in df.dropna(subset=["delay"]).groupby("area_name", dropna=False):
        d = sorted(int(x) for x in g.delay)
        n = len(d)
        def q(p):
            return next(v for i, v in enumerate(d) if (i + 1) >= p * n - 1e-9)
        r = got[None if (isinstance(area, float) and math.isnan(area)) else area]
        assert (r.reports, r.min_days, r.max_days, r.median_days, r.p90_days) == (n, d[0], d[-1], q(0.5), q(0.9))
        assert abs(r.mean_days - sum(d) / n) < 1e-9


def test_approximations_within_bounds(spark, sf001, cleaned_pd, current_pd):
    quant = analyses.approx_report_delay_quantiles(spark, sf001).collect()
    exact = {r.area_name: r for r in analyses.report_delay_by_area(spark, sf001).collect()}
    for r in quant:
        assert r.reports == exact[r.area_name].reports
    ages = analyses.approx_victim_age_quantiles(spark, sf001).collect()
    for r in ages:
        assert len(r.deciles) == 9 and r.deciles == sorted(r.deciles)
    locs = {(r.area_name, r.year): r.distinct_locations for r in analyses.approx_distinct_locations(spark, sf001).collect()}
    df = current_pd.dropna(subset=["loc", "ts"]).copy()
    df["area"] = df.area_name.map(lambda v: None if v is None else v.upper().strip(" "))
    df["year"] = pd.to_datetime(df.ts).dt.year
    df["area"] = df["area"].fillna("(none)")
    for (area, year), g in df.groupby(["area", "year"]):
        n = g["loc"].nunique()
        assert abs(locs[(None if area == "(none)" else area, int(year))] - n) <= 0.05 * n


def test_heavy_hitters(spark, sf001, current_pd):
    got = {(r.year, r.mo_cd): r.est_records for r in analyses.approx_heavy_hitter_mocodes(spark, sf001).collect()}
    df = current_pd[current_pd.codes.map(len) > 0].dropna(subset=["ts"]).copy()
    df["year"] = pd.to_datetime(df.ts).dt.year
    for year, g in df.groupby("year"):
        n = len(g)
        held = Counter(c for codes in g.codes for c in codes)
        for code, k in held.items():
            if k >= 0.02 * n:
                assert abs(got[(year, code)] - k) <= 0.005 * n
            if k < 0.01 * n:
                assert (year, code) not in got


def test_stratified_sample_is_reproducible_and_proportional(spark, sf001):
    a = analyses.stratified_incident_sample(spark, sf001, seed=11)
    b = analyses.stratified_incident_sample(spark, sf001, seed=11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    kept = Counter(r.area_name for r in a.collect())
    totals = Counter(r.area_name for r in refresh.cleaned_rows(spark, sf001).select("area_name").collect())
    for area, n in totals.items():
        assert abs(kept.get(area, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_mo_code_frequencies_and_pairs(spark, sf001, current_pd):
    coded = current_pd[current_pd.codes.map(len) > 0]
    single = Counter(c for codes in coded.codes for c in codes)
    freq = {r.mo_cd: r for r in analyses.mo_code_frequencies(spark, sf001).collect()}
    assert {k: v.records for k, v in freq.items()} == dict(single)
    assert all(abs(v.share - single[k] / len(coded)) < 1e-12 for k, v in freq.items())
    pairs = Counter(p for codes in coded.codes for p in combinations(sorted(codes), 2))
    got = {(r.code_a, r.code_b): r for r in analyses.mo_code_pairs(spark, sf001).collect()}
    assert {k: v.records for k, v in got.items()} == dict(pairs)
    (a, b), n_ab = pairs.most_common(1)[0]
    assert abs(got[(a, b)].jaccard - n_ab / (single[a] + single[b] - n_ab)) < 1e-12


def test_frequent_itemsets_and_rules(spark, sf001, current_pd):
    coded = [frozenset(c) for c in current_pd.codes if len(c) > 0]
    need = math.ceil(0.01 * len(coded))
    sets = {tuple(r.items): r.records for r in analyses.frequent_mo_itemsets(spark, sf001).collect()}
    singles = Counter(c for s in coded for c in s)
    pairs = Counter(p for s in coded for p in combinations(sorted(s), 2))
    assert {k: v for k, v in sets.items() if len(k) == 1} == {(c,): n for c, n in singles.items() if n >= need}
    assert {k: v for k, v in sets.items() if len(k) == 2} == {p: n for p, n in pairs.items() if n >= need}
    for items in sets:
        for sub in combinations(items, len(items) - 1):
            assert not sub or sub in sets
    for r in analyses.mo_association_rules(spark, sf001).collect():
        both = tuple(sorted([*r.antecedent, r.consequent]))
        assert abs(r.confidence - sets[both] / sets[tuple(r.antecedent)]) < 1e-12 and r.confidence >= 0.5
        assert abs(r.support - sets[both] / len(coded)) < 1e-12
        assert abs(r.lift - r.confidence / (sets[(r.consequent,)] / len(coded))) < 1e-9


def test_location_groupings(spark, sf001, current_pd):
    df = current_pd.dropna(subset=["loc"])
    repeat = {r.location: r for r in analyses.repeat_locations(spark, sf001).collect()}
    counts = df.groupby("loc").size()
    assert set(repeat) == set(counts[counts >= 10].index)
    timed = df.dropna(subset=["ts"]).sort_values(["loc", "ts", "dr_no"])
    gaps = {r.dr_no: r for r in analyses.location_gap_sequence(spark, sf001).collect()}
    want_prev, groups = {}, {}
    for loc, g in timed.groupby("loc"):
        prev, members = None, []
        for row in g.itertuples():
            if prev is not None:
                want_prev[row.dr_no] = (prev.dr_no, (row.ts - prev.ts).total_seconds() / 3600)
                if (row.ts - prev.ts).total_seconds() > 24 * 3600:
                    groups[len(groups)] = members
                    members = []
            members.append(row.dr_no)
            prev = row
        groups[len(groups)] = members
    assert {k: (v.prev_dr_no, round(v.gap_hours, 9)) for k, v in gaps.items()} == {
        k: (p, round(h, 9)) for k, (p, h) in want_prev.items()
    }
    linked = {r.dr_no: (r.group_id, r.group_size) for r in analyses.linked_incident_groups(spark, sf001).collect()}
    want_linked = {d: (min(m), len(m)) for m in groups.values() if len(m) >= 2 for d in m}
    assert linked == want_linked


def test_busy_locations_are_found_without_computing_current_records(spark, sf001, monkeypatch):
    fails = F.raise_error(F.lit("computed too early")).cast("string")
    current = refresh.current_records(spark, sf001).withColumn("location", fails)
    monkeypatch.setattr(analyses, "current_records", lambda *_: current)
    assert "gap_hours" in analyses.location_gap_sequence(spark, sf001).columns


def test_gap_sequence_with_busy_locations_counted_from_landed_rows(spark):
    # Made-up reports: one busy address in two spellings, one that is busy only among older versions, and none.
    places = ["1 Main  St", " 1 main st", "2 OAK AV", None, ""]
    rows = [dict(dr_no=str(n), location=places[n % 5], date_occ=f"2021-01-{n % 9 + 1:02d}", time_occ=str(n % 4),
                 batch_id=batch) for n in range(60) for batch in ((1, 2, 2) if n % 5 == 2 else (1,))]
    landed = raw_frame(spark, [*rows, dict(rows[0], dr_no=None), dict(rows[1], dr_no="x", date_occ=None)])
    current = latest_versions(landed)
    whole = {tuple(r) for r in locations.location_gap_sequence(current).collect()}
    assert len(whole) == 34
    for most in (20, 30):
        assert {tuple(r) for r in locations.location_gap_sequence(current, most, landed).collect()} == whole


def test_near_duplicates_compute_current_records_once(spark, sf001):
    plan = analyses.near_duplicate_reports(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 2  # the last landings and the whole rows


def test_near_duplicates_match_brute_force_with_and_without_a_busy_location(spark):
    # Made-up current records: repeated and missing report numbers, blank offences, groups of one and of many.
    rows = [dict(dr_no=[None, "7", str(n)][min(n % 7, 2)], location=["1 MAIN ST", " 1  main st ", "2 OAK AV", "3 ELM", None, ""][n % 6],
                 date_occ=["2021-01-01", "2021-02-30", None][n % 11 // 5], time_occ=str(n % 3), crm_cd_desc=["THEFT", "", " theft", None][n % 4])
            for n in range(120)] + [dict(dr_no=d, location="4 FIR", date_occ="2021-01-01", time_occ="1", crm_cd_desc="ARSON") for d in ("b", "b", None)]
    groups = defaultdict(list)
    for r in rows:
        if r["location"] and r["date_occ"] == "2021-01-01" and r["crm_cd_desc"] is not None:
            place, offence = " ".join(r["location"].upper().split()), r["crm_cd_desc"].upper().strip()
            groups[place, r["time_occ"], offence].append(r["dr_no"])
    want = Counter()
    for found in groups.values():
        known = {d for d in found if d}
        if len(known) > 1:
            want.update((d, min(known), len(found)) for d in found)
    assert want and len(want) < len(rows)
    current = raw_frame(spark, rows)
    for options in ({}, {"landed": current}, {"landed": current, "most_rows": 5}):
        assert Counter(map(tuple, locations.near_duplicate_reports(current, **options).collect())) == want


def test_near_repeat_pairs_match_all_pairs(spark, sf001, current_pd):
    got = {(r.dr_no_a, r.dr_no_b): r.distance_m for r in analyses.near_repeat_pairs(spark, sf001).collect()}
    cand = current_pd[(current_pd.desc == "RESIDENTIAL BURGLARY")].dropna(subset=["ts", "lat", "lon"])
    cand = cand[cand.lat.str.match(r"^-?[0-9]+(\.[0-9]+)?$") & cand.lon.str.match(r"^-?[0-9]+(\.[0-9]+)?$")]
    cand = cand[(cand.lat.astype(float) != 0) | (cand.lon.astype(float) != 0)]
    want = {}
    rows = list(cand.itertuples())
    for x, y in combinations(rows, 2):
        a, b = (x, y) if (x.ts, x.dr_no) < (y.ts, y.dr_no) else (y, x)
        p1, p2 = math.radians(float(a.lat)), math.radians(float(b.lat))
        dl = math.radians(float(b.lon)) - math.radians(float(a.lon))
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        dist = 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))
        hours = (b.ts - a.ts).total_seconds() / 3600
        if dist <= 200 and hours <= 336:
            want[(a.dr_no, b.dr_no)] = dist
    assert set(got) == set(want)


def _auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    order = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(order):
        j = i
        while j < len(order) and order[j][0] == order[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if order[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_models_beat_their_baselines(spark, sf001):
    scored = analyses.arrest_classifier(spark, sf001).collect()
    assert all(r.dr_no[-1] in "01" and 0.0 <= r.score <= 1.0 for r in scored)
    assert _auc([r.arrest for r in scored], [r.score for r in scored]) >= 0.60
    labelled = analyses.offense_category_from_mocodes(spark, sf001).collect()
    accuracy = sum(r.category == r.predicted for r in labelled) / len(labelled)
    majority = Counter(r.category for r in labelled).most_common(1)[0][1] / len(labelled)
    assert accuracy >= majority + 0.10


def test_forecast_shape(spark, sf001):
    fc = analyses.monthly_count_forecast(spark, sf001).collect()
    per_area = Counter(r.area_name for r in fc)
    assert per_area and set(per_area.values()) == {6}
    assert all(r.forecast >= 0 for r in fc)


def _within_rank_bounds(values, p, v):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    at_least = sum(1 for x in values if x >= v)
    return v in set(values) and at_most >= (p - 0.01) * n and at_least >= (1 - p - 0.01) * n


def test_approximate_quantiles_meet_rank_bounds(spark, sf001, cleaned_pd):
    from blotter.functions import parse_age

    ages = refresh.cleaned_rows(spark, sf001).select("vict_sex", parse_age(F.col("vict_age")).alias("age")).where(
        F.col("age") >= 1
    ).toPandas()
    for r in analyses.approx_victim_age_quantiles(spark, sf001).collect():
        values = list(ages[ages.vict_sex == r.vict_sex].age)
        assert r.ages == len(values)
        for i, v in enumerate(r.deciles):
            assert _within_rank_bounds(values, round(0.1 * (i + 1), 1), v)
    df = cleaned_pd.copy()
    rpt = pd.to_datetime(df.date_rptd.str.split("T").str[0], format="%Y-%m-%d", errors="coerce")
    df["delay"] = (rpt - pd.to_datetime(df.datetime_occurrence).dt.normalize()).dt.days
    df = df.dropna(subset=["delay"])
    df["area"] = df.area_name.fillna("(none)")
    for r in analyses.approx_report_delay_quantiles(spark, sf001).collect():
        values = [int(x) for x in df[df.area == (r.area_name if r.area_name is not None else "(none)")].delay]
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank_bounds(values, p, v)


def test_status_dwell_time_matches_python(spark, sf001):
    from blotter.sources import tables

    raw = tables.incident_reports(spark, sf001).where("dr_no IS NOT NULL AND status IS NOT NULL")
    rows = sorted({(r.dr_no, r.fetched_at, r.batch_id, r.status) for r in raw.select("dr_no", "fetched_at", "batch_id", "status").collect()})
    held = defaultdict(list)
    last = {}
    for dr, t, b, st in rows:
        prev = last.get(dr)
        if prev is None or prev[0] != st:
            if prev is not None:
                held[prev[0]].append((t - prev[1]) / dt.timedelta(days=1))
            last[dr] = (st, t)
    got = {r.status: r for r in analyses.status_dwell_time(spark, sf001).collect()}
    assert set(got) == set(held)
    for st, days in held.items():
        d = sorted(days)
        def q(p):
            return next(v for i, v in enumerate(d) if (i + 1) >= p * len(d) - 1e-9)
        assert got[st].changes == len(d)
        assert abs(got[st].median_days - q(0.5)) < 1e-6 and abs(got[st].p90_days - q(0.9)) < 1e-6
