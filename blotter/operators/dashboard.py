"""The dashboards' detail table: current reports with standard names from the code lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import coordinate_class, digits_as_int, normalize_location, victim_age_group
from . import cleaning
from .joins import small_side


def with_entry(rows: DataFrame, code: Column, name: Column, codes: DataFrame, code_column: str, name_column: str) -> DataFrame:
    """Add ``entry``: the list's entry for the code or, without one, the lowest code with the same name.

    Names are compared in upper case with runs of white space as one space.
    """
    entry = F.struct(code_column, *[c for c in codes.columns if c != code_column])
    entries = codes.where(F.col(code_column).isNotNull())
    by_code = entries.groupBy(F.col(code_column).alias("_code")).agg(F.min(entry).alias("_by_code"))
    by_name = entries.groupBy(normalize_location(F.col(name_column)).alias("_name")).agg(F.min(entry).alias("_by_name"))
    matched = rows.withColumn("_code", code).withColumn("_name", normalize_location(name)).join(
        small_side(by_code), "_code", "left").join(small_side(by_name), "_name", "left")
    return matched.withColumn("entry", F.coalesce("_by_code", "_by_name")).drop("_code", "_name", "_by_code", "_by_name")


def dashboard_incidents(current: DataFrame, areas: DataFrame, offenses: DataFrame) -> DataFrame:
    """One row per current report that has a day and a time of occurrence.

    Area, bureau and offence are those of the code lists, whatever the case and spacing of the raw names; NULL where
    neither the code nor the name is listed.
    """
    raw = current.withColumns({"raw_area": F.col("area_name"), "raw_offense": F.col("crm_cd_desc")})
    rows = cleaning.clean_incidents(raw, keep=["area", "crm_cd", "raw_area", "raw_offense"]).drop("area_name", "crm_cd_desc")
    rows = with_entry(rows, digits_as_int(F.col("area")), F.col("raw_area"),
                   areas.select("area_code", "area_name", "bureau"), "area_code", "area_name").withColumnRenamed("entry", "a")
    rows = with_entry(rows, digits_as_int(F.col("crm_cd")), F.col("raw_offense"),
                   offenses.select("crm_cd", "crm_cd_desc", "category", "tier"), "crm_cd", "crm_cd_desc")
    valid = coordinate_class(F.col("lat"), F.col("lon")) == "valid"
    return rows.select(
        "dr_no", "datetime_occurrence", "year", "month", "a.area_code", "a.area_name", "a.bureau",
        "entry.crm_cd", "entry.crm_cd_desc", "entry.category", "entry.tier",
        "vict_sex", "vict_descent", victim_age_group(F.col("vict_age")).alias("victim_age_group"),
        "weapon_desc", "premis_desc", "status_desc",
        F.when(valid, F.col("lat").try_cast("double")).alias("lat"), F.when(valid, F.col("lon").try_cast("double")).alias("lon"),
    )
