"""Column names, declared schemas and fixed labels of the incident tables.

Every reader in the library declares its schema instead of inferring it, so an
empty landing or a field that is absent from every record still yields the
same columns and types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 23 text columns that the open-data portal serves, in table order.
PORTAL_COLUMNS = [
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name",
    "rpt_dist_no", "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex",
    "vict_descent", "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc",
    "status", "status_desc", "location", "cross_street", "lat", "lon",
]

# Columns added when a fetch batch lands rows.
LANDING_COLUMNS = ["batch_id", "fetched_at"]

RAW_COLUMNS = PORTAL_COLUMNS + LANDING_COLUMNS

RAW_SCHEMA = StructType(
    [StructField(c, StringType()) for c in PORTAL_COLUMNS]
    + [StructField("batch_id", LongType()), StructField("fetched_at", TimestampNTZType())]
)

# The 13 fields the cleaning step keeps, in output order.
RECORD_FIELDS = [
    "dr_no", "date_occ", "time_occ", "area_name", "crm_cd_desc", "vict_age",
    "vict_sex", "vict_descent", "weapon_desc", "status_desc", "premis_desc",
    "lat", "lon",
]

RECORD_SCHEMA = StructType([StructField(c, StringType()) for c in RECORD_FIELDS])

# Fields a row must carry to be kept by cleaning.
REQUIRED_FIELDS = ["dr_no", "date_occ", "time_occ"]

# Label columns that cleaning upper-cases and trims.
LABEL_COLUMNS = [
    "area_name", "crm_cd_desc", "vict_sex", "vict_descent", "weapon_desc",
    "status_desc", "premis_desc",
]

# Values that replace NULL after cleaning, per column.
LABEL_DEFAULTS = {
    "vict_sex": "UNKNOWN",
    "vict_descent": "UNKNOWN",
    "weapon_desc": "NO WEAPON",
    "premis_desc": "UNKNOWN",
}

CLEANED_COLUMNS = RECORD_FIELDS + ["datetime_occurrence", "year", "month"]

CLEANED_SCHEMA = StructType(
    list(RECORD_SCHEMA.fields)
    + [
        StructField("datetime_occurrence", TimestampNTZType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

# Victim age bands: (exclusive upper bound, label), checked in order; ages of
# 65 or more are seniors and an unreadable age is unknown.
AGE_BANDS = [
    (13, "Child (0-12)"),
    (18, "Teen (13-17)"),
    (25, "Young Adult (18-24)"),
    (45, "Adult (25-44)"),
    (65, "Middle Aged (45-64)"),
]
SENIOR_BAND = "Senior (65+)"
UNKNOWN_BAND = "UNKNOWN"

# Status codes that mean the case was closed by an arrest (adult, juvenile).
ARREST_STATUSES = ["AR", "AJ"]

# Occurrence window the portal fetch asks for, both days included.
FETCH_WINDOW = ("2020-01-01", "2024-12-31")

FETCH_RUNS_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("started_at", TimestampNTZType()),
    StructField("finished_at", TimestampNTZType()),
    StructField("page_limit", IntegerType()),
    StructField("window_from", StringType()),
    StructField("window_to", StringType()),
    StructField("max_rows", LongType()),
    StructField("resumes_run_id", LongType()),
    StructField("start_offset", LongType()),
    StructField("outcome", StringType()),
])

FETCH_PAGES_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("run_id", LongType()),
    StructField("page_offset", LongType()),
    StructField("page_limit", IntegerType()),
    StructField("requested_at", TimestampNTZType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("where_clause", StringType()),
])

PORTAL_RESPONSES_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("dataset_id", LongType()),
    StructField("page_no", LongType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])

POLICE_AREAS_SCHEMA = StructType([
    StructField("area_code", IntegerType()),
    StructField("area_name", StringType()),
    StructField("bureau", StringType()),
    StructField("reporting_districts", ArrayType(StringType())),
])

OFFENSE_CODES_SCHEMA = StructType([
    StructField("crm_cd", IntegerType()),
    StructField("crm_cd_desc", StringType()),
    StructField("category", StringType()),
    StructField("tier", IntegerType()),
])

MO_CODES_SCHEMA = StructType([
    StructField("mo_cd", IntegerType()),
    StructField("mo_desc", StringType()),
])

TABLE_SCHEMAS = {
    "incident_reports": RAW_SCHEMA,
    "fetch_runs": FETCH_RUNS_SCHEMA,
    "fetch_pages": FETCH_PAGES_SCHEMA,
    "portal_responses": PORTAL_RESPONSES_SCHEMA,
    "police_areas": POLICE_AREAS_SCHEMA,
    "offense_codes": OFFENSE_CODES_SCHEMA,
    "mo_codes": MO_CODES_SCHEMA,
}

REPORT_SCHEMAS = {
    "monthly_trend": "year int, month int, crime_count bigint",
    "yearly_trend": "year int, crime_count bigint",
    "counts_by_type": "crm_cd_desc string, crime_count bigint",
    "counts_by_area": "area_name string, crime_count bigint",
    "victim_profile": (
        "vict_sex string, vict_descent string, victim_age_group string, crime_count bigint"
    ),
    "counts_by_weapon": "weapon_desc string, crime_count bigint",
}


def extended(schema: StructType, *fields: tuple[str, str]) -> StructType:
    """A copy of ``schema`` with (name, type) fields appended; ``schema`` is unchanged."""
    out = StructType(list(schema.fields))
    for name, kind in fields:
        out = out.add(name, kind)
    return out
