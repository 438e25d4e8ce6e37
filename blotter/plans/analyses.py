"""Analysis jobs over the landed tables.

Each job takes a Spark session and the folder holding the landed tables
(``incident_reports``, ``fetch_runs``, ``fetch_pages`` and the code lists) and
returns its result as a lazily planned DataFrame. Jobs over incidents start
from the cleaned rows or from the current records (latest version of each
report number); Catalyst prunes every scan to the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    approx,
    changepoints,
    cleaning,
    current,
    fetch,
    location_names,
    locations,
    mocodes,
    models,
    outcomes,
    profiles,
    quality,
    revisions,
    spatial,
    trends,
)
from ..sources import pages, tables
from .refresh import cleaned_rows, current_records


def _cleaned(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return cleaned_rows(spark, tables_dir, keep=keep)


# Landed pages and fetch runs

def fetch_incident_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every fetch run, land the delivered records as the raw snapshot, return them.

    The snapshot is JSON Lines, one delivered record per line with all of its
    keys, plus the run, page and position it came from.
    """
    from ..schema import RECORD_FIELDS
    from ..sources import storage
    from ..workspace import output_path
    from .refresh import landed_record_schema

    runs, stored = tables.fetch_runs(spark, tables_dir), tables.fetch_pages(spark, tables_dir)
    delivered = fetch.delivered_records(runs, stored)
    landing = output_path(spark, tables_dir, "raw_snapshot")
    storage.land_raw(delivered.select("run_id", "page_id", "page_offset", "position", "record"), landing)
    schema = landed_record_schema().add("page_offset", "long")
    back = storage.scan_json(spark, landing, schema)
    return back.select("run_id", "page_id", "page_offset", "position", *[f"record.{f}" for f in RECORD_FIELDS])


def parse_json_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every readable stored page, with its undeclared keys."""
    return pages.parse_json_pages(tables.fetch_pages(spark, tables_dir))


def page_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored successful responses whose body is not a JSON array of records."""
    return pages.page_parse_failures(tables.fetch_pages(spark, tables_dir))


def schema_drift_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key seen in stored records, whether declared, and its value types."""
    return pages.schema_drift_keys(tables.fetch_pages(spark, tables_dir))


def fetch_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, throttling, failures, delivered records and elapsed time per fetch run."""
    return fetch.fetch_run_summary(tables.fetch_runs(spark, tables_dir), tables.fetch_pages(spark, tables_dir))


def resume_fetch_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart offsets of fetch runs that did not complete."""
    return fetch.resume_fetch_offsets(tables.fetch_runs(spark, tables_dir), tables.fetch_pages(spark, tables_dir))


# Raw-row filters and audits

def records_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose occurrence day falls in the 2020-2024 fetch window."""
    return cleaning.filter_day_window(tables.incident_reports(spark, tables_dir))


def first_n_records(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` landed rows in a stable landing order."""
    return cleaning.first_n_records(tables.incident_reports(spark, tables_dir), n)


def duplicate_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers landed more than once and how their copies differ."""
    return current.duplicate_report_audit(tables.incident_reports(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-status changes between successive landed versions of a report."""
    return current.status_transitions(tables.incident_reports(spark, tables_dir))


def status_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long cases stay in each status before it changes."""
    return current.status_dwell_time(tables.incident_reports(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank, distinct, longest and untrimmed values of each portal column."""
    return quality.column_quality_profile(tables.incident_reports(spark, tables_dir))


def offense_code_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose offence code is missing, unknown or described differently."""
    return quality.offense_code_mismatches(
        tables.incident_reports(spark, tables_dir), tables.offense_codes(spark, tables_dir)
    )


def area_code_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose area code is missing, unknown or named differently."""
    return quality.area_code_mismatches(
        tables.incident_reports(spark, tables_dir), tables.police_areas(spark, tables_dir)
    )


# Cleaned-row analyses

def coordinate_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per area and coordinate class."""
    return quality.coordinate_validity(_cleaned(spark, tables_dir))


def late_report_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of occurrence, how many incidents were reported 30 or 365 days late."""
    return quality.late_report_share(_cleaned(spark, tables_dir, keep=["date_rptd"]))


def report_delay_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: extremes, mean, median and 90th percentile of the reporting delay."""
    return quality.report_delay_by_area(_cleaned(spark, tables_dir, keep=["date_rptd"]))


def report_latency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median and 90th-percentile reporting delay per area."""
    return quality.report_latency_trend(_cleaned(spark, tables_dir, keep=["date_rptd"]))


def approx_report_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the reporting delay per area."""
    return approx.approx_report_delay_quantiles(_cleaned(spark, tables_dir, keep=["date_rptd"]))


def approx_victim_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of victim ages of 1 or more, per victim sex."""
    return approx.approx_victim_age_quantiles(_cleaned(spark, tables_dir))


def stratified_incident_sample(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """A reproducible 1% sample of cleaned incidents, proportional in every area."""
    from ..schema import CLEANED_COLUMNS

    placed = tables.placed_incident_reports(spark, tables_dir)
    keyed = cleaning.clean_incidents(placed, keep=["file_name", "row_index"])
    return approx.stratified_sample(keyed, 0.01, seed).select(*CLEANED_COLUMNS)


def monthly_trend_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per police area and calendar month (NULL area and period included)."""
    return trends.monthly_trend_by_area(_cleaned(spark, tables_dir))


def monthly_trend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per offence category and month; unmatched descriptions are 'UNCODED'."""
    return trends.monthly_trend_by_category(_cleaned(spark, tables_dir), tables.offense_codes(spark, tables_dir))


def year_over_year_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and year: the count, the previous year's count and the change in percent."""
    return trends.year_over_year_by_area(_cleaned(spark, tables_dir))


def rolling_12_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month in the observed range: its count and the trailing 12-month total."""
    return trends.rolling_12_month_counts(_cleaned(spark, tables_dir))


def month_pivot_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per year with the twelve monthly counts side by side and the total."""
    return trends.month_pivot_by_year(_cleaned(spark, tables_dir))


def year_to_date_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and month: its count and the running total since January."""
    return trends.year_to_date_counts(_cleaned(spark, tables_dir))


def area_rank_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas ranked by count within each year (ties share a rank), with their share."""
    return trends.area_rank_per_year(_cleaned(spark, tables_dir))


def weapon_involvement_by_area_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and year, the share of incidents with a recorded weapon."""
    return trends.weapon_involvement_by_area_year(_cleaned(spark, tables_dir))


def daily_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-days whose count exceeds the mean plus ``sigmas`` deviations of the prior weeks."""
    return trends.daily_count_anomalies(_cleaned(spark, tables_dir))


def monthly_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next ``horizon`` monthly counts per area from a least-squares trend."""
    return models.monthly_count_forecast(_cleaned(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares per hour 0-23 of the recorded clock time."""
    return profiles.hour_of_day_profile(spark, _cleaned(spark, tables_dir))


def weekday_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for every weekday (1 = Monday … 7 = Sunday) and hour, zeros included."""
    return profiles.weekday_hour_matrix(spark, _cleaned(spark, tables_dir))


def day_of_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per day of month 1-31 and how many observed months have that day."""
    return profiles.day_of_month_profile(spark, _cleaned(spark, tables_dir))


def weapon_by_type_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per offence and weapon, with the weapon's share within the offence."""
    return profiles.weapon_by_type_matrix(_cleaned(spark, tables_dir))


def victim_profile_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Victim profile counts with subtotals per sex and descent, per sex, and overall."""
    return profiles.victim_profile_rollup(_cleaned(spark, tables_dir))


def victim_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per victim sex and single year of age (NULL for unreadable ages)."""
    return profiles.victim_age_histogram(_cleaned(spark, tables_dir))


def premises_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per premises type and hour, with the hour's share within the premises."""
    return profiles.premises_by_hour(_cleaned(spark, tables_dir))


def type_share_within_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per area and offence, the area's total and the offence's share of it."""
    return profiles.type_share_within_area(_cleaned(spark, tables_dir))


def top_types_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most frequent offences of each area; ties at the cut are kept."""
    return profiles.top_types_per_area(_cleaned(spark, tables_dir))


def bureau_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per bureau and month; areas missing from the list are 'UNMATCHED'."""
    return profiles.bureau_monthly_counts(_cleaned(spark, tables_dir), tables.police_areas(spark, tables_dir))


def district_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per raw reporting district and year, marking districts absent from the area list."""
    kept = _cleaned(spark, tables_dir, keep=["rpt_dist_no"])
    return profiles.district_counts(kept, tables.police_areas(spark, tables_dir))


def grid_cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents and distinct areas per 0.01-degree grid cell."""
    return spatial.grid_cell_density(_cleaned(spark, tables_dir))


def hotspot_cells_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` busiest cells of each month; ties at the cut are kept."""
    return spatial.hotspot_cells_per_month(_cleaned(spark, tables_dir))


def hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k spatial hotspots per police area: centre and number of incidents."""
    return spatial.hotspot_clusters(_cleaned(spark, tables_dir))


def area_hotspot_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and year, the k-means hotspots and how far each moved since the year before."""
    return spatial.area_hotspot_shift(_cleaned(spark, tables_dir))


# Current-record analyses

def clearance_rate_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and year, the share of current case records closed by an arrest."""
    return trends.clearance_rate_by_area(current_records(spark, tables_dir))


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct street locations per area and year of the current records."""
    return approx.approx_distinct_locations(current_records(spark, tables_dir))


def approx_heavy_hitter_mocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the codes held by at least ``min_share`` of that year's coded records."""
    return approx.heavy_hitter_mocodes(current_records(spark, tables_dir))


def repeat_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with at least ``min_incidents`` current records, their span and offences."""
    return locations.repeat_locations(current_records(spark, tables_dir))


def location_gap_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each record at a location, the hours since the previous record there."""
    landed = tables.incident_reports(spark, tables_dir)
    return locations.location_gap_sequence(current_records(spark, tables_dir), landed=landed)


def near_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different report numbers with the same location, occurrence time and offence."""
    landed = tables.incident_reports(spark, tables_dir)
    return locations.near_duplicate_reports(current_records(spark, tables_dir), landed=landed)


def linked_incident_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of records at one location linked by occurrences at most ``max_hours`` apart."""
    return locations.linked_incident_groups(current_records(spark, tables_dir))


def near_repeat_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of ``offence`` records within ``max_metres`` and ``max_hours`` of each other."""
    return locations.near_repeat_pairs(current_records(spark, tables_dir))


def mo_code_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current records hold each code, and their share of coded records."""
    return mocodes.mo_code_frequencies(current_records(spark, tables_dir), tables.mo_codes(spark, tables_dir))


def mo_code_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records holding each pair of distinct codes, and the pair's Jaccard index."""
    return mocodes.mo_code_pairs(current_records(spark, tables_dir))


def frequent_mo_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code sets held together by at least ceil(min_support * N) coded records."""
    return mocodes.frequent_mo_itemsets(current_records(spark, tables_dir))


def mo_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules antecedent → one code with confidence at least ``min_confidence``."""
    return mocodes.mo_association_rules(current_records(spark, tables_dir))


def arrest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a case ends in an arrest, learned from its other fields."""
    return models.arrest_classifier(current_records(spark, tables_dir))


def offense_category_from_mocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence category predicted from modus-operandi codes, premises and weapon."""
    return models.offense_category_from_mocodes(
        current_records(spark, tables_dir), tables.offense_codes(spark, tables_dir)
    )


# Late reports

def partial_month_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated final count of each month, from how late earlier months' reports came."""
    current_rows = cleaning.clean_incidents(current_records(spark, tables_dir), keep=["date_rptd"])
    return trends.partial_month_estimates(current_rows)


# Revisions, outcomes and shifts

def monthly_trend_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts as they stood at the end of every landing month, and how each was revised."""
    return revisions.monthly_trend_as_of(tables.incident_reports(spark, tables_dir))


def time_to_arrest_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offence category, the share of cases still without an arrest by days since the report."""
    return outcomes.time_to_arrest_curve(tables.incident_reports(spark, tables_dir), tables.offense_codes(spark, tables_dir))


def count_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which an area's level of incidents shifted lastingly."""
    return changepoints.count_changepoints(_cleaned(spark, tables_dir))


def misspelled_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations that are probably misspellings of a more frequent one."""
    return location_names.misspelled_locations(current_records(spark, tables_dir))


def location_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store monthly sketches of the locations of each area, and answer every span of months from them."""
    from ..workspace import output_path

    path = output_path(spark, tables_dir, "location_sketches")
    location_names.monthly_location_sketches(current_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return location_names.locations_of_spans(spark.read.parquet(path))
