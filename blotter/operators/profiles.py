"""Breakdowns of cleaned incidents: by hour, weekday, day of month, premises,
weapon, victim, and by code lists (bureaus, reporting districts).

Fixed axes (24 hours, 168 weekday-hours, 31 days) are generated with
``spark.range`` and left-joined to the counts so empty cells show as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import parse_age
from .joins import small_side
from .reports import COUNT, VICTIM_KEYS, count_by, with_age_group


def _timed(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("datetime_occurrence").isNotNull())


def hour_of_day_profile(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    """Counts and shares per hour 0-23 of the recorded clock time."""
    counts = count_by(_timed(cleaned).withColumn("hour", F.hour("datetime_occurrence")), ["hour"])
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    filled = hours.join(counts, "hour", "left").withColumn(COUNT, F.coalesce(COUNT, F.lit(0).cast("long")))
    total = F.sum(COUNT).over(Window.partitionBy(F.lit(0)))
    return filled.select("hour", COUNT, (F.col(COUNT) / total).alias("share"))


def weekday_hour_matrix(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    """Counts for every weekday (1 = Monday … 7 = Sunday) and hour, zeros included."""
    ts = F.col("datetime_occurrence")
    counts = count_by(
        _timed(cleaned).select((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour")),
        ["weekday", "hour"],
    )
    cells = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        F.pmod(F.col("id"), F.lit(24)).cast("int").alias("hour"),
    )
    return cells.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce(COUNT, F.lit(0).cast("long")).alias(COUNT)
    )


def day_of_month_profile(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    """Counts per day of month 1-31 and how many observed months have that day."""
    timed = _timed(cleaned)
    ts = F.col("datetime_occurrence")
    counts = count_by(timed.select(F.dayofmonth(ts).alias("day_of_month")), ["day_of_month"])
    months = timed.select(F.year(ts).alias("y"), F.month(ts).alias("m"), F.dayofmonth(F.last_day(ts)).alias("len")).distinct()
    having_day = months.select(F.explode(F.sequence(F.lit(1), F.col("len"))).alias("day_of_month")).groupBy(
        "day_of_month"
    ).agg(F.count(F.lit(1)).cast("int").alias("months_with_day"))
    days = spark.range(1, 32).select(F.col("id").cast("int").alias("day_of_month"))
    return (
        days.join(counts, "day_of_month", "left")
        .join(having_day, "day_of_month", "left")
        .select(
            "day_of_month",
            F.coalesce(COUNT, F.lit(0).cast("long")).alias(COUNT),
            F.coalesce("months_with_day", F.lit(0)).alias("months_with_day"),
        )
    )


def share_within(counts: DataFrame, group: list[str], name: str) -> DataFrame:
    """Add ``name`` = count / total count of the rows sharing ``group``."""
    return counts.withColumn(name, F.col(COUNT) / F.sum(COUNT).over(Window.partitionBy(*group)))


def weapon_by_type_matrix(cleaned: DataFrame) -> DataFrame:
    """Counts per offence and weapon, with the weapon's share within the offence."""
    return share_within(count_by(cleaned, ["crm_cd_desc", "weapon_desc"]), ["crm_cd_desc"], "weapon_share")


def premises_by_hour(cleaned: DataFrame) -> DataFrame:
    """Counts per premises type and hour, with the hour's share within the premises."""
    rows = _timed(cleaned).withColumn("hour", F.hour("datetime_occurrence"))
    return share_within(count_by(rows, ["premis_desc", "hour"]), ["premis_desc"], "share_of_premises")


def type_share_within_area(cleaned: DataFrame) -> DataFrame:
    """Counts per area and offence, the area's total and the offence's share of it."""
    counts = count_by(cleaned, ["area_name", "crm_cd_desc"])
    return counts.withColumn("area_total", F.sum(COUNT).over(Window.partitionBy("area_name")).cast("long")).withColumn(
        "share", F.col(COUNT) / F.col("area_total")
    )


def top_types_per_area(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent offences of each area; ties at the cut are kept."""
    counts = count_by(cleaned, ["area_name", "crm_cd_desc"])
    ranked = counts.withColumn(
        "type_rank", F.rank().over(Window.partitionBy("area_name").orderBy(F.col(COUNT).desc())).cast("int")
    )
    return ranked.where(F.col("type_rank") <= k)


def victim_profile_rollup(cleaned: DataFrame) -> DataFrame:
    """Victim profile counts with subtotals per sex and descent, per sex, and overall."""
    rolled = with_age_group(cleaned).rollup(*VICTIM_KEYS).agg(
        F.count(F.lit(1)).alias(COUNT), F.grouping_id().alias("gid")
    )
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    return rolled.select(*VICTIM_KEYS, level.alias("level"), COUNT)


def victim_age_histogram(cleaned: DataFrame) -> DataFrame:
    """Counts per victim sex and single year of age (NULL for unreadable ages)."""
    return count_by(cleaned.withColumn("age", parse_age(F.col("vict_age"))), ["vict_sex", "age"])


def bureau_monthly_counts(cleaned: DataFrame, areas: DataFrame) -> DataFrame:
    """Counts per bureau and month; areas missing from the list are 'UNMATCHED'."""
    names = areas.groupBy(F.upper("area_name").alias("area_name")).agg(F.min("bureau").alias("bureau"))
    rows = cleaned.join(small_side(names), "area_name", "left").withColumn(
        "bureau", F.coalesce("bureau", F.lit("UNMATCHED"))
    )
    return count_by(rows, ["bureau", "year", "month"])


def district_counts(kept_raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Counts per raw reporting district and year, marking districts absent from the list."""
    listed = areas.select(F.explode("reporting_districts").alias("rpt_dist_no")).distinct().withColumn(
        "listed", F.lit(True)
    )
    counts = count_by(kept_raw, ["rpt_dist_no", "year"])
    return counts.join(small_side(listed), "rpt_dist_no", "left").select(
        "rpt_dist_no", "year", COUNT, F.coalesce("listed", F.lit(False)).alias("listed")
    )
