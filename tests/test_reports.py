"""Report invariants, stated row orders and physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators import reports
from blotter.plans import refresh


def test_reports_sum_to_cleaned_rows(spark, sf001):
    n = refresh.cleaned_rows(spark, sf001).count()
    for name in reports.REPORTS:
        report = getattr(refresh, name)(spark, sf001)
        assert report.agg(F.sum("crime_count")).first()[0] == n, name


def test_yearly_equals_monthly_summed(spark, sf001):
    monthly = refresh.monthly_trend(spark, sf001).groupBy("year").agg(F.sum("crime_count").alias("n"))
    yearly = {r.year: r.crime_count for r in refresh.yearly_trend(spark, sf001).collect()}
    assert {r.year: r.n for r in monthly.collect()} == yearly


def _ordered(rows, key):
    keys = [key(r) for r in rows]
    return keys == sorted(keys)


def _nulls_first(v):
    return (v is not None, v if v is not None else "")


def test_report_orders(spark, sf001):
    monthly = refresh.monthly_trend(spark, sf001).collect()
    assert monthly[0].year is None
    assert _ordered(monthly[1:], lambda r: (r.year, r.month))
    for name, key in [("counts_by_type", "crm_cd_desc"), ("counts_by_area", "area_name"), ("counts_by_weapon", "weapon_desc")]:
        rows = getattr(refresh, name)(spark, sf001).collect()
        assert _ordered(rows, lambda r: (-r.crime_count, _nulls_first(r[key]))), name
    profile = refresh.victim_profile(spark, sf001).collect()
    assert _ordered(profile, lambda r: (-r.crime_count, r.vict_sex, r.vict_descent, r.victim_age_group))


def test_weapon_blank_and_default_stay_apart(spark, sf001):
    weapons = {r.weapon_desc for r in refresh.counts_by_weapon(spark, sf001).collect()}
    assert "NO WEAPON" in weapons


def test_cleaning_plan_has_no_shuffle_and_pushes_filters(spark, sf001):
    plan = refresh.cleaned_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "IsNotNull(dr_no)" in plan and "IsNotNull(time_occ)" in plan


def test_report_scan_reads_only_its_columns(spark, sf001):
    cleaned = refresh.cleaned_rows(spark, sf001)
    plan = reports.counts_by_area(cleaned)._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "area_name" in read_schema and "location" not in read_schema and "mocodes" not in read_schema


def test_year_filter_prunes_partitions(spark, sf001):
    cleaned = refresh.clean_incidents(spark, sf001)
    plan = cleaned.where(F.col("year") == 2022)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, sf001):
    base = sorted(map(tuple, refresh.monthly_trend(spark, sf001).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, refresh.monthly_trend(spark, sf001).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def test_cleaned_table_round_trip(spark, sf001):
    cleaned = refresh.clean_incidents(spark, sf001)
    assert cleaned.columns[-3:] == ["datetime_occurrence", "year", "month"]
    assert cleaned.count() == refresh.cleaned_rows(spark, sf001).count()
    assert cleaned.where(F.col("year").isNull()).count() > 0


def test_reports_in_one_pass_equal_separate_reports(spark, odd):
    cleaned = refresh.cleaned_rows(spark, odd)
    _, cut = reports.reports_in_one_pass(cleaned)
    for name, (builder, _, _) in reports.REPORTS.items():
        assert [tuple(r) for r in cut[name].collect()] == [tuple(r) for r in builder(cleaned).collect()], name
