"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names (``incident_reports``, ``police_areas``, ...). The test
suite runs them in DuckDB and compares the result with the Spark job, so the
same semantics are written twice, independently, in two engines.
"""

from __future__ import annotations

# Cleaned incident rows: required fields present, labels upper-cased and
# stripped of outer spaces, defaults filled, occurrence time read exactly.
CLEANED_ROWS_CTE = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(occ_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}[0-9]{2}$')
         THEN try_strptime(occ_text, '%Y-%m-%d %H%M') END AS occ_ts
  FROM (
    SELECT *, split_part(date_occ, 'T', 1) || ' ' || lpad(time_occ, 4, '0') AS occ_text
    FROM incident_reports
    WHERE dr_no IS NOT NULL AND date_occ IS NOT NULL AND time_occ IS NOT NULL
  ) AS joined
),
cleaned AS (
  SELECT
    dr_no, date_occ, time_occ,
    trim(upper(area_name), ' ') AS area_name,
    trim(upper(crm_cd_desc), ' ') AS crm_cd_desc,
    vict_age,
    coalesce(trim(upper(vict_sex), ' '), 'UNKNOWN') AS vict_sex,
    coalesce(trim(upper(vict_descent), ' '), 'UNKNOWN') AS vict_descent,
    coalesce(trim(upper(weapon_desc), ' '), 'NO WEAPON') AS weapon_desc,
    trim(upper(status_desc), ' ') AS status_desc,
    coalesce(trim(upper(premis_desc), ' '), 'UNKNOWN') AS premis_desc,
    lat, lon,
    occ_ts AS datetime_occurrence,
    CAST(year(occ_ts) AS INTEGER) AS year,
    CAST(month(occ_ts) AS INTEGER) AS month,
    rpt_dist_no, date_rptd, batch_id, fetched_at
  FROM parsed
)
"""

CLEAN_INCIDENTS_SQL = CLEANED_ROWS_CTE + """
SELECT dr_no, date_occ, time_occ, area_name, crm_cd_desc, vict_age, vict_sex, vict_descent,
       weapon_desc, status_desc, premis_desc, lat, lon, datetime_occurrence, year, month
FROM cleaned
"""

MONTHLY_TREND_SQL = CLEANED_ROWS_CTE + """
SELECT year, month, count(*) AS crime_count FROM cleaned GROUP BY year, month
ORDER BY year NULLS FIRST, month NULLS FIRST
"""

YEARLY_TREND_SQL = CLEANED_ROWS_CTE + """
SELECT year, count(*) AS crime_count FROM cleaned GROUP BY year ORDER BY year NULLS FIRST
"""

COUNTS_BY_TYPE_SQL = CLEANED_ROWS_CTE + """
SELECT crm_cd_desc, count(*) AS crime_count FROM cleaned GROUP BY crm_cd_desc
ORDER BY crime_count DESC, crm_cd_desc NULLS FIRST
"""

COUNTS_BY_AREA_SQL = CLEANED_ROWS_CTE + """
SELECT area_name, count(*) AS crime_count FROM cleaned GROUP BY area_name
ORDER BY crime_count DESC, area_name NULLS FIRST
"""

COUNTS_BY_WEAPON_SQL = CLEANED_ROWS_CTE + """
SELECT weapon_desc, count(*) AS crime_count FROM cleaned GROUP BY weapon_desc
ORDER BY crime_count DESC, weapon_desc NULLS FIRST
"""

# Victim age: signed whole part of a plain decimal number, else unknown.
AGE_EXPR = r"""TRY_CAST(CASE WHEN regexp_matches(vict_age, '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
     THEN regexp_extract(vict_age, '^ *([+-]?[0-9]+)', 1) END AS INTEGER)"""

AGE_GROUP_EXPR = f"""CASE
    WHEN {AGE_EXPR} < 13 THEN 'Child (0-12)'
    WHEN {AGE_EXPR} < 18 THEN 'Teen (13-17)'
    WHEN {AGE_EXPR} < 25 THEN 'Young Adult (18-24)'
    WHEN {AGE_EXPR} < 45 THEN 'Adult (25-44)'
    WHEN {AGE_EXPR} < 65 THEN 'Middle Aged (45-64)'
    WHEN {AGE_EXPR} >= 65 THEN 'Senior (65+)'
    ELSE 'UNKNOWN' END"""

VICTIM_PROFILE_SQL = CLEANED_ROWS_CTE + f"""
SELECT vict_sex, vict_descent, {AGE_GROUP_EXPR} AS victim_age_group, count(*) AS crime_count
FROM cleaned GROUP BY ALL
ORDER BY crime_count DESC, vict_sex, vict_descent, victim_age_group
"""

VICTIM_AGE_HISTOGRAM_SQL = CLEANED_ROWS_CTE + f"""
SELECT vict_sex, {AGE_EXPR} AS age, count(*) AS crime_count FROM cleaned GROUP BY ALL
"""

RECORDS_IN_WINDOW_SQL = """
SELECT * FROM incident_reports WHERE date_occ >= '2020-01-01' AND date_occ < '2025-01-01'
"""

QUARANTINE_INVALID_RECORDS_SQL = r"""
SELECT dr_no, date_occ, time_occ, batch_id, fetched_at, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN dr_no IS NULL THEN 'missing_dr_no' END,
      CASE WHEN date_occ IS NULL THEN 'missing_date_occ' END,
      CASE WHEN time_occ IS NULL THEN 'missing_time_occ' END,
      CASE WHEN dr_no IS NOT NULL AND date_occ IS NOT NULL AND time_occ IS NOT NULL
            AND (NOT regexp_matches(occ_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}[0-9]{2}$')
                 OR try_strptime(occ_text, '%Y-%m-%d %H%M') IS NULL)
           THEN 'bad_occurrence_time' END], lambda r: r IS NOT NULL) AS reasons
  FROM (SELECT *, split_part(date_occ, 'T', 1) || ' ' || lpad(time_occ, 4, '0') AS occ_text
        FROM incident_reports) AS t
) AS q WHERE len(reasons) > 0
"""

MONTHLY_TREND_BY_AREA_SQL = CLEANED_ROWS_CTE + """
SELECT area_name, year, month, count(*) AS crime_count FROM cleaned GROUP BY ALL
"""

MONTHLY_TREND_BY_CATEGORY_SQL = CLEANED_ROWS_CTE + """
, cats AS (SELECT crm_cd_desc, min(category) AS category FROM offense_codes GROUP BY crm_cd_desc)
SELECT coalesce(c.category, 'UNCODED') AS category, year, month, count(*) AS crime_count
FROM cleaned LEFT JOIN cats AS c USING (crm_cd_desc)
WHERE year IS NOT NULL GROUP BY ALL
"""

YEAR_OVER_YEAR_BY_AREA_SQL = CLEANED_ROWS_CTE + """
, counts AS (SELECT area_name, year, count(*) AS crime_count FROM cleaned WHERE year IS NOT NULL GROUP BY ALL)
SELECT a.area_name, a.year, a.crime_count, p.crime_count AS prev_count,
       100.0 * (a.crime_count - p.crime_count) / p.crime_count AS change_pct
FROM counts AS a LEFT JOIN counts AS p
  ON a.area_name IS NOT DISTINCT FROM p.area_name AND p.year = a.year - 1
"""

MONTH_PIVOT_BY_YEAR_SQL = CLEANED_ROWS_CTE + """
SELECT year,
  count(*) FILTER (WHERE month = 1) AS m01, count(*) FILTER (WHERE month = 2) AS m02,
  count(*) FILTER (WHERE month = 3) AS m03, count(*) FILTER (WHERE month = 4) AS m04,
  count(*) FILTER (WHERE month = 5) AS m05, count(*) FILTER (WHERE month = 6) AS m06,
  count(*) FILTER (WHERE month = 7) AS m07, count(*) FILTER (WHERE month = 8) AS m08,
  count(*) FILTER (WHERE month = 9) AS m09, count(*) FILTER (WHERE month = 10) AS m10,
  count(*) FILTER (WHERE month = 11) AS m11, count(*) FILTER (WHERE month = 12) AS m12,
  count(*) AS total
FROM cleaned WHERE year IS NOT NULL GROUP BY year
"""

YEAR_TO_DATE_COUNTS_SQL = CLEANED_ROWS_CTE + """
, counts AS (SELECT area_name, year, month, count(*) AS crime_count FROM cleaned WHERE year IS NOT NULL GROUP BY ALL)
SELECT *, sum(crime_count) OVER (PARTITION BY area_name, year ORDER BY month) AS ytd_count FROM counts
"""

AREA_RANK_PER_YEAR_SQL = CLEANED_ROWS_CTE + """
, counts AS (SELECT year, area_name, count(*) AS crime_count FROM cleaned WHERE year IS NOT NULL GROUP BY ALL)
SELECT year, area_name, crime_count,
  CAST(rank() OVER (PARTITION BY year ORDER BY crime_count DESC) AS INTEGER) AS area_rank,
  crime_count / sum(crime_count) OVER (PARTITION BY year) AS share
FROM counts
"""

WEAPON_INVOLVEMENT_BY_AREA_YEAR_SQL = CLEANED_ROWS_CTE + """
SELECT area_name, year, count(*) AS crime_count,
  count(*) FILTER (WHERE weapon_desc NOT IN ('NO WEAPON', '')) AS with_weapon,
  with_weapon / crime_count AS weapon_share
FROM cleaned WHERE year IS NOT NULL GROUP BY ALL
"""

TYPE_SHARE_WITHIN_AREA_SQL = CLEANED_ROWS_CTE + """
, counts AS (SELECT area_name, crm_cd_desc, count(*) AS crime_count FROM cleaned GROUP BY ALL)
SELECT *, sum(crime_count) OVER (PARTITION BY area_name) AS area_total,
       crime_count / sum(crime_count) OVER (PARTITION BY area_name) AS share
FROM counts
"""

TOP_TYPES_PER_AREA_SQL = CLEANED_ROWS_CTE + """
, counts AS (SELECT area_name, crm_cd_desc, count(*) AS crime_count FROM cleaned GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY area_name ORDER BY crime_count DESC) AS INTEGER) AS type_rank
  FROM counts) AS r
WHERE type_rank <= 5
"""

WEAPON_BY_TYPE_MATRIX_SQL = CLEANED_ROWS_CTE + """
, counts AS (SELECT crm_cd_desc, weapon_desc, count(*) AS crime_count FROM cleaned GROUP BY ALL)
SELECT *, crime_count / sum(crime_count) OVER (PARTITION BY crm_cd_desc) AS weapon_share FROM counts
"""

PREMISES_BY_HOUR_SQL = CLEANED_ROWS_CTE + """
, counts AS (
  SELECT premis_desc, CAST(hour(datetime_occurrence) AS INTEGER) AS hour, count(*) AS crime_count
  FROM cleaned WHERE datetime_occurrence IS NOT NULL GROUP BY ALL)
SELECT *, crime_count / sum(crime_count) OVER (PARTITION BY premis_desc) AS share_of_premises FROM counts
"""

HOUR_OF_DAY_PROFILE_SQL = CLEANED_ROWS_CTE + """
, hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
counts AS (SELECT CAST(hour(datetime_occurrence) AS INTEGER) AS hour, count(*) AS n
           FROM cleaned WHERE datetime_occurrence IS NOT NULL GROUP BY ALL)
SELECT h.hour, coalesce(c.n, 0) AS crime_count, coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () AS share
FROM hours AS h LEFT JOIN counts AS c USING (hour)
"""

WEEKDAY_HOUR_MATRIX_SQL = CLEANED_ROWS_CTE + """
, cells AS (SELECT CAST(d.range AS INTEGER) AS weekday, CAST(h.range AS INTEGER) AS hour
            FROM range(1, 8) AS d, range(24) AS h),
counts AS (SELECT CAST(isodow(datetime_occurrence) AS INTEGER) AS weekday,
                  CAST(hour(datetime_occurrence) AS INTEGER) AS hour, count(*) AS n
           FROM cleaned WHERE datetime_occurrence IS NOT NULL GROUP BY ALL)
SELECT weekday, hour, coalesce(n, 0) AS crime_count FROM cells LEFT JOIN counts USING (weekday, hour)
"""

BUREAU_MONTHLY_COUNTS_SQL = CLEANED_ROWS_CTE + """
, names AS (SELECT upper(area_name) AS area_name, min(bureau) AS bureau FROM police_areas GROUP BY 1)
SELECT coalesce(n.bureau, 'UNMATCHED') AS bureau, year, month, count(*) AS crime_count
FROM cleaned LEFT JOIN names AS n USING (area_name) GROUP BY ALL
"""

DUPLICATE_REPORT_AUDIT_SQL = """
SELECT dr_no, count(*) AS rows, count(DISTINCT batch_id) AS batches,
  count(DISTINCT (date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc,
                  mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd,
                  weapon_desc, status, status_desc, location, cross_street, lat, lon)) AS versions,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  count(DISTINCT status) >= 2 AS status_changed
FROM incident_reports WHERE dr_no IS NOT NULL GROUP BY dr_no HAVING count(*) >= 2
"""

UPSERT_LATEST_INCIDENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY dr_no) AS versions,
    row_number() OVER (PARTITION BY dr_no ORDER BY fetched_at DESC, batch_id DESC,
      date_rptd NULLS FIRST, date_occ NULLS FIRST, time_occ NULLS FIRST, area NULLS FIRST,
      area_name NULLS FIRST, rpt_dist_no NULLS FIRST, crm_cd NULLS FIRST, crm_cd_desc NULLS FIRST,
      mocodes NULLS FIRST, vict_age NULLS FIRST, vict_sex NULLS FIRST, vict_descent NULLS FIRST,
      premis_cd NULLS FIRST, premis_desc NULLS FIRST, weapon_used_cd NULLS FIRST, weapon_desc NULLS FIRST,
      status NULLS FIRST, status_desc NULLS FIRST, location NULLS FIRST, cross_street NULLS FIRST,
      lat NULLS FIRST, lon NULLS FIRST) AS rn
  FROM incident_reports WHERE dr_no IS NOT NULL
) AS ranked WHERE rn = 1
"""

STATUS_TRANSITIONS_SQL = """
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT dr_no) AS reports FROM (
  SELECT dr_no, status AS to_status,
         lag(status) OVER (PARTITION BY dr_no ORDER BY fetched_at, batch_id, status) AS from_status
  FROM incident_reports WHERE dr_no IS NOT NULL AND status IS NOT NULL
) AS steps WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY ALL
"""

# Current records with the cleaned-style columns several analyses use.
CURRENT_ROWS_CTE = "WITH cur AS (" + UPSERT_LATEST_INCIDENTS_SQL + r"""),
cur_x AS (
  SELECT *,
    nullif(upper(trim(regexp_replace(location, '[ \t\xa0]+', ' ', 'g'), ' ')), '') AS loc,
    trim(upper(crm_cd_desc), ' ') AS desc_clean,
    trim(upper(area_name), ' ') AS area_clean,
    CASE WHEN regexp_matches(split_part(date_occ, 'T', 1) || ' ' || lpad(time_occ, 4, '0'),
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{4}$')
         THEN try_strptime(split_part(date_occ, 'T', 1) || ' ' || lpad(time_occ, 4, '0'), '%Y-%m-%d %H%M')
    END AS ts
  FROM cur
)
"""

NEAR_DUPLICATE_REPORTS_SQL = CURRENT_ROWS_CTE + """
, keyed AS (SELECT dr_no, loc, ts, desc_clean FROM cur_x
            WHERE loc IS NOT NULL AND ts IS NOT NULL AND desc_clean IS NOT NULL),
groups AS (SELECT loc, ts, desc_clean, min(dr_no) AS group_id, count(*) AS group_size
           FROM keyed GROUP BY ALL HAVING count(DISTINCT dr_no) >= 2)
SELECT dr_no, group_id, group_size FROM keyed JOIN groups USING (loc, ts, desc_clean)
"""

REPEAT_LOCATIONS_SQL = CURRENT_ROWS_CTE + """
SELECT loc AS location, count(*) AS incidents, count(DISTINCT desc_clean) AS offenses,
       min(ts) AS first_occurrence, max(ts) AS last_occurrence
FROM cur_x WHERE loc IS NOT NULL GROUP BY loc HAVING count(*) >= 10
"""

CLEARANCE_RATE_BY_AREA_SQL = CURRENT_ROWS_CTE + """
SELECT area_clean AS area_name, CAST(year(ts) AS INTEGER) AS year, count(*) AS records,
       count(*) FILTER (WHERE upper(trim(status, ' ')) IN ('AR', 'AJ')) AS arrests,
       arrests / records AS arrest_rate
FROM cur_x WHERE date_occ IS NOT NULL AND time_occ IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

# Coordinates: readable decimal text, classed in a fixed order of checks.
COORD_CLASS_EXPR = r"""CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'missing'
    WHEN NOT regexp_matches(lat, '^-?[0-9]+(\.[0-9]+)?$') OR NOT regexp_matches(lon, '^-?[0-9]+(\.[0-9]+)?$')
      THEN 'malformed'
    WHEN CAST(lat AS DECIMAL(38, 18)) = 0 AND CAST(lon AS DECIMAL(38, 18)) = 0 THEN 'zero'
    WHEN abs(CAST(lat AS DECIMAL(38, 18))) > 90 OR abs(CAST(lon AS DECIMAL(38, 18))) > 180 THEN 'out_of_range'
    ELSE 'valid' END"""

COORDINATE_VALIDITY_SQL = CLEANED_ROWS_CTE + f"""
SELECT area_name, {COORD_CLASS_EXPR} AS coord_class, count(*) AS rows FROM cleaned GROUP BY ALL
"""

GRID_CELL_DENSITY_SQL = CLEANED_ROWS_CTE + f"""
SELECT CAST(floor(CAST(lat AS DECIMAL(38, 18)) * 100) AS INTEGER) AS cell_lat,
       CAST(floor(CAST(lon AS DECIMAL(38, 18)) * 100) AS INTEGER) AS cell_lon,
       count(*) AS crime_count, CAST(count(DISTINCT area_name) AS INTEGER) AS areas
FROM cleaned WHERE {COORD_CLASS_EXPR} = 'valid' GROUP BY ALL
"""

HOTSPOT_CELLS_PER_MONTH_SQL = CLEANED_ROWS_CTE + f"""
, cells AS (
  SELECT year, month, CAST(floor(CAST(lat AS DECIMAL(38, 18)) * 100) AS INTEGER) AS cell_lat,
         CAST(floor(CAST(lon AS DECIMAL(38, 18)) * 100) AS INTEGER) AS cell_lon, count(*) AS crime_count
  FROM cleaned WHERE {COORD_CLASS_EXPR} = 'valid' AND year IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY crime_count DESC) AS INTEGER) AS cell_rank
  FROM cells) AS r
WHERE cell_rank <= 10
"""

MO_CODE_FREQUENCIES_SQL = CURRENT_ROWS_CTE + """
, codes AS (
  SELECT dr_no, list_distinct(list_transform(
           list_filter(string_split_regex(coalesce(mocodes, ''), ' +'), lambda t: regexp_matches(t, '^[0-9]{1,4}$')),
           lambda t: CAST(t AS INTEGER))) AS codes
  FROM cur_x),
coded AS (SELECT * FROM codes WHERE len(codes) > 0),
counts AS (SELECT mo_cd, count(*) AS records FROM (SELECT unnest(codes) AS mo_cd FROM coded) AS u GROUP BY mo_cd)
SELECT c.mo_cd, m.mo_desc, c.records, c.records / (SELECT count(*) FROM coded) AS share
FROM counts AS c LEFT JOIN mo_codes AS m USING (mo_cd)
"""

OFFENSE_CODE_MISMATCHES_SQL = """
SELECT crm_cd, crm_cd_desc, reason, count(*) AS rows FROM (
  SELECT r.crm_cd, trim(upper(r.crm_cd_desc), ' ') AS crm_cd_desc,
    CASE WHEN NOT coalesce(regexp_matches(r.crm_cd, '^[0-9]{1,9}$'), false) THEN 'missing_code'
         WHEN o.crm_cd IS NULL THEN 'unknown_code'
         WHEN r.crm_cd_desc IS NULL OR trim(upper(r.crm_cd_desc), ' ') <> o.crm_cd_desc THEN 'description_differs'
    END AS reason
  FROM incident_reports AS r
  LEFT JOIN offense_codes AS o
    ON CASE WHEN regexp_matches(r.crm_cd, '^[0-9]{1,9}$') THEN CAST(r.crm_cd AS INTEGER) END = o.crm_cd
) AS t WHERE reason IS NOT NULL GROUP BY ALL
"""

AREA_CODE_MISMATCHES_SQL = """
SELECT area, area_name, reason, count(*) AS rows FROM (
  SELECT r.area, trim(upper(r.area_name), ' ') AS area_name,
    CASE WHEN NOT coalesce(regexp_matches(r.area, '^[0-9]{1,9}$'), false) THEN 'missing_code'
         WHEN p.area_code IS NULL THEN 'unknown_code'
         WHEN r.area_name IS NULL OR trim(upper(r.area_name), ' ') <> upper(p.area_name) THEN 'name_differs'
    END AS reason
  FROM incident_reports AS r
  LEFT JOIN police_areas AS p
    ON CASE WHEN regexp_matches(r.area, '^[0-9]{1,9}$') THEN CAST(r.area AS INTEGER) END = p.area_code
) AS t WHERE reason IS NOT NULL GROUP BY ALL
"""

COLUMN_QUALITY_PROFILE_SQL = r"""
WITH portal AS (SELECT * EXCLUDE (batch_id, fetched_at) FROM incident_reports)
SELECT column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE value IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(value, '^[ \t\xa0]*$')) AS blank_count,
  count(DISTINCT value) AS distinct_count,
  CAST(max(length(value)) AS INTEGER) AS max_chars,
  count(*) FILTER (WHERE starts_with(value, ' ') OR ends_with(value, ' ')) AS untrimmed_count
FROM portal UNPIVOT INCLUDE NULLS (value FOR column_name IN (
  dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, mocodes,
  vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status,
  status_desc, location, cross_street, lat, lon))
GROUP BY column_name
"""

VICTIM_PROFILE_ROLLUP_SQL = CLEANED_ROWS_CTE + f"""
SELECT vict_sex, vict_descent, victim_age_group,
       CAST(3 - bit_count(CAST(GROUPING(vict_sex, vict_descent, victim_age_group) AS INTEGER)) AS INTEGER) AS level,
       count(*) AS crime_count
FROM (SELECT vict_sex, vict_descent, {AGE_GROUP_EXPR} AS victim_age_group FROM cleaned) AS v
GROUP BY ROLLUP (vict_sex, vict_descent, victim_age_group)
"""

DELAYED_ROWS_CTE = CLEANED_ROWS_CTE + r"""
, delayed AS (
  SELECT *,
    CAST(CASE WHEN regexp_matches(split_part(date_rptd, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(split_part(date_rptd, 'T', 1), '%Y-%m-%d') END AS DATE)
      - CAST(datetime_occurrence AS DATE) AS delay_days
  FROM cleaned)
"""

LATE_REPORT_SHARE_SQL = DELAYED_ROWS_CTE + """
SELECT year, month, count(*) AS rows, count(delay_days) AS with_delay,
  count(*) FILTER (WHERE delay_days >= 30) AS late_30, count(*) FILTER (WHERE delay_days >= 365) AS late_365,
  count(*) FILTER (WHERE delay_days < 0) AS negative,
  CASE WHEN with_delay > 0 THEN late_30 / with_delay END AS late_30_share
FROM delayed WHERE year IS NOT NULL GROUP BY ALL
"""

REPORT_DELAY_BY_AREA_SQL = DELAYED_ROWS_CTE + """
SELECT area_name, count(*) AS reports, CAST(min(delay_days) AS INTEGER) AS min_days,
  CAST(max(delay_days) AS INTEGER) AS max_days, avg(delay_days) AS mean_days,
  CAST(quantile_disc(delay_days, 0.5) AS INTEGER) AS median_days,
  CAST(quantile_disc(delay_days, 0.9) AS INTEGER) AS p90_days
FROM delayed WHERE delay_days IS NOT NULL GROUP BY ALL
"""

REPORT_LATENCY_TREND_SQL = DELAYED_ROWS_CTE + """
SELECT area_name, year, month, count(*) AS reports,
  CAST(quantile_disc(delay_days, 0.5) AS INTEGER) AS median_days,
  CAST(quantile_disc(delay_days, 0.9) AS INTEGER) AS p90_days
FROM delayed WHERE delay_days IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""

ROLLING_12_MONTH_COUNTS_SQL = CLEANED_ROWS_CTE + """
, counts AS (SELECT year * 12 + month - 1 AS idx, count(*) AS n FROM cleaned WHERE year IS NOT NULL GROUP BY ALL),
months AS (SELECT range AS idx FROM range((SELECT min(idx) FROM counts), (SELECT max(idx) FROM counts) + 1)),
filled AS (SELECT m.idx, coalesce(c.n, 0) AS crime_count FROM months AS m LEFT JOIN counts AS c USING (idx))
SELECT CAST(idx // 12 AS INTEGER) AS year, CAST(idx % 12 + 1 AS INTEGER) AS month, crime_count,
  sum(crime_count) OVER (ORDER BY idx ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12,
  CAST(least(12, idx - (SELECT min(idx) FROM counts) + 1) AS INTEGER) AS months_covered
FROM filled
"""

FIRST_N_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY fetched_at, batch_id, dr_no NULLS FIRST, date_rptd NULLS FIRST,
    date_occ NULLS FIRST, time_occ NULLS FIRST, area NULLS FIRST, area_name NULLS FIRST,
    rpt_dist_no NULLS FIRST, crm_cd NULLS FIRST, crm_cd_desc NULLS FIRST, mocodes NULLS FIRST,
    vict_age NULLS FIRST, vict_sex NULLS FIRST, vict_descent NULLS FIRST, premis_cd NULLS FIRST,
    premis_desc NULLS FIRST, weapon_used_cd NULLS FIRST, weapon_desc NULLS FIRST, status NULLS FIRST,
    status_desc NULLS FIRST, location NULLS FIRST, cross_street NULLS FIRST, lat NULLS FIRST,
    lon NULLS FIRST) AS position, *
FROM incident_reports
ORDER BY position LIMIT 1000
"""

# Every reference query, by the name of the job it checks.
REFERENCE_SQL = {
    "clean_incidents": CLEAN_INCIDENTS_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "yearly_trend": YEARLY_TREND_SQL,
    "counts_by_type": COUNTS_BY_TYPE_SQL,
    "counts_by_area": COUNTS_BY_AREA_SQL,
    "counts_by_weapon": COUNTS_BY_WEAPON_SQL,
    "victim_profile": VICTIM_PROFILE_SQL,
    "victim_age_histogram": VICTIM_AGE_HISTOGRAM_SQL,
    "records_in_window": RECORDS_IN_WINDOW_SQL,
    "quarantine_invalid_records": QUARANTINE_INVALID_RECORDS_SQL,
    "monthly_trend_by_area": MONTHLY_TREND_BY_AREA_SQL,
    "monthly_trend_by_category": MONTHLY_TREND_BY_CATEGORY_SQL,
    "year_over_year_by_area": YEAR_OVER_YEAR_BY_AREA_SQL,
    "month_pivot_by_year": MONTH_PIVOT_BY_YEAR_SQL,
    "year_to_date_counts": YEAR_TO_DATE_COUNTS_SQL,
    "area_rank_per_year": AREA_RANK_PER_YEAR_SQL,
    "weapon_involvement_by_area_year": WEAPON_INVOLVEMENT_BY_AREA_YEAR_SQL,
    "type_share_within_area": TYPE_SHARE_WITHIN_AREA_SQL,
    "top_types_per_area": TOP_TYPES_PER_AREA_SQL,
    "weapon_by_type_matrix": WEAPON_BY_TYPE_MATRIX_SQL,
    "premises_by_hour": PREMISES_BY_HOUR_SQL,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE_SQL,
    "weekday_hour_matrix": WEEKDAY_HOUR_MATRIX_SQL,
    "bureau_monthly_counts": BUREAU_MONTHLY_COUNTS_SQL,
    "duplicate_report_audit": DUPLICATE_REPORT_AUDIT_SQL,
    "upsert_latest_incidents": UPSERT_LATEST_INCIDENTS_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "near_duplicate_reports": NEAR_DUPLICATE_REPORTS_SQL,
    "repeat_locations": REPEAT_LOCATIONS_SQL,
    "clearance_rate_by_area": CLEARANCE_RATE_BY_AREA_SQL,
    "coordinate_validity": COORDINATE_VALIDITY_SQL,
    "grid_cell_density": GRID_CELL_DENSITY_SQL,
    "hotspot_cells_per_month": HOTSPOT_CELLS_PER_MONTH_SQL,
    "mo_code_frequencies": MO_CODE_FREQUENCIES_SQL,
    "offense_code_mismatches": OFFENSE_CODE_MISMATCHES_SQL,
    "area_code_mismatches": AREA_CODE_MISMATCHES_SQL,
    "column_quality_profile": COLUMN_QUALITY_PROFILE_SQL,
    "victim_profile_rollup": VICTIM_PROFILE_ROLLUP_SQL,
    "late_report_share": LATE_REPORT_SHARE_SQL,
    "report_delay_by_area": REPORT_DELAY_BY_AREA_SQL,
    "rolling_12_month_counts": ROLLING_12_MONTH_COUNTS_SQL,
    "report_latency_trend": REPORT_LATENCY_TREND_SQL,
    "first_n_records": FIRST_N_RECORDS_SQL,
}
