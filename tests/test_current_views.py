"""Tables derived from the versions of each report, on small made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from rows import BASE_TIME, raw_frame

from blotter.operators import cleaning, current, dashboard, locations, trends
from blotter.sources import tables


def test_dashboard_takes_names_from_the_lists(spark):
    areas = spark.createDataFrame([(1, "West End", "North"), (2, "Harbor", "South"), (3, "Harbor", "East")],
                                  "area_code int, area_name string, bureau string")
    codes = spark.createDataFrame([(110, "THEFT", "PROPERTY", 1)], "crm_cd int, crm_cd_desc string, category string, tier int")
    when = {"date_occ": "2024-02-03T00:00:00.000", "time_occ": "930"}
    rows = [
        {"dr_no": "A", "area": "01", "area_name": "harbor", "crm_cd": "110", "lat": "34.05", "lon": "-118.2", **when},
        {"dr_no": "B", "area": "99", "area_name": " haRbor\t", "crm_cd": None, "crm_cd_desc": "theft ", "lat": "0", "lon": "0", **when},
        {"dr_no": "C", "area": None, "area_name": None, "crm_cd": "7", "crm_cd_desc": "other", **when},
        {"dr_no": "D", "area": "01", "date_occ": None, "time_occ": "930"},
    ]
    got = {r.dr_no: (r.area_code, r.area_name, r.bureau, r.crm_cd, r.category, r.lat)
           for r in dashboard.dashboard_incidents(raw_frame(spark, rows), areas, codes).collect()}
    assert got == {"A": (1, "West End", "North", 110, "PROPERTY", 34.05),
                   "B": (2, "Harbor", "South", 110, "PROPERTY", None), "C": (None,) * 6}


def test_month_estimates_match_plain_python(spark, odd):
    rows = cleaning.clean_incidents(current.latest_versions(tables.incident_reports(spark, odd)), keep=["date_rptd"])
    got = {(r.year, r.month): r for r in trends.partial_month_estimates(rows).collect()}
    dated = rows.where("datetime_occurrence IS NOT NULL").select("year", "month", F.expr(
        r"CASE WHEN split_part(date_rptd, 'T', 1) RLIKE '^\\d{4}-\\d{2}-\\d{2}$' THEN try_cast(split_part(date_rptd, 'T', 1) AS date) END").alias("d"))
    pairs = [(r.year * 12 + r.month - 1, r.d.year * 12 + r.d.month - 1) for r in dated.where("d IS NOT NULL").collect()]
    latest, months = max(r for _, r in pairs), {m for m, _ in pairs}

    def count(m, j):
        return sum(1 for a, r in pairs if a == m and max(0, r - a) <= j)

    def factor(j):
        old = [m for m in months if m + j + 1 <= latest]
        below = sum(count(m, j) for m in old)
        return sum(count(m, j + 1) for m in old) / below if below else 1.0

    factors = [factor(j) for j in range(latest - min(months) + 1)]
    assert {(m // 12, m % 12 + 1) for m in months} == set(got)
    for m in months:
        row, total = got[m // 12, m % 12 + 1], sum(a == m for a, _ in pairs)
        want = float(total)
        for f in factors[max(0, latest - m):]:
            want *= f
        assert row.reports == total and abs(row.estimated_total - want) < 1e-6 * want


def test_near_pairs_meet_across_the_date_line_and_near_a_pole(spark):
    base = {"crm_cd_desc": "Residential Burglary", "location": "1 MAIN ST", "date_occ": "2024-02-03T00:00:00.000"}
    places = {"A": ("10.0", "179.9999"), "B": ("10.0", "-179.9999"), "C": ("10.0", "179.9"),
              "P": ("89.9999", "0.0"), "Q": ("89.9999", "180.0"), "R": ("89.99", "90")}
    rows = [{"dr_no": k, "lat": la, "lon": lo, "time_occ": f"10{i}0", **base} for i, (k, (la, lo)) in enumerate(places.items())]
    got = sorted((r.dr_no_a, r.dr_no_b) for r in locations.near_repeat_pairs(raw_frame(spark, rows)).collect())
    assert got == [("A", "B"), ("P", "Q")]


def test_status_durations_are_exact_within_an_hour(spark):
    rows = []
    for i, minutes in enumerate([50, 10, 30, 20, 40, 40, 125]):
        rows += [{"dr_no": str(i), "status": "IC", "batch_id": 1},
                 {"dr_no": str(i), "status": "AA", "batch_id": 2, "fetched_at": BASE_TIME + dt.timedelta(minutes=minutes)}]
    (got,) = current.status_dwell_time(raw_frame(spark, rows)).collect()
    assert (got.status, got.changes) == ("IC", 7)
    assert round(got.median_days * 1440, 6) == 40 and round(got.p90_days * 1440, 6) == 125
    assert current.status_dwell_time(raw_frame(spark, [])).isEmpty()
