"""Data-quality audits of the landed rows: column profiles, code mismatches,
coordinate validity and reporting delays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import coordinate_class, delay_days, digits_as_int, normalize_label
from ..schema import PORTAL_COLUMNS
from .joins import small_side

# Blank text: nothing but spaces, tabs and no-break spaces.
BLANK = "^[ \t\u00a0]*\\z"


def column_quality_profile(raw: DataFrame, columns=PORTAL_COLUMNS) -> DataFrame:
    """Missing, blank, distinct, longest and untrimmed values of every column.

    The table is unpivoted to (column, value) and reduced to one row per
    distinct pair before the per-column totals, so exact distinct counts come
    from one partially aggregated shuffle instead of one pass per column.
    """
    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    n = F.col("n")
    zero = F.lit(0).cast("long")
    return per_value.groupBy("column_name").agg(
        F.sum(n).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), zero).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(v.rlike(BLANK), n)), zero).cast("long").alias("blank_count"),
        F.count(v).alias("distinct_count"),
        F.max(F.char_length(v)).cast("int").alias("max_chars"),
        F.coalesce(F.sum(F.when(v.startswith(" ") | v.endswith(" "), n)), zero).cast("long").alias(
            "untrimmed_count"
        ),
    )


def _code_mismatches(
    raw: DataFrame, code_col: str, name_col: str, ref: DataFrame, ref_code: str, ref_name: str, differs: str
) -> DataFrame:
    code = digits_as_int(F.col(code_col))
    name = normalize_label(F.col(name_col))
    rows = raw.select(
        F.col(code_col).alias("raw_code"), name.alias("norm_name"), code.alias("code")
    )
    lookup = ref.select(F.col(ref_code).alias("code"), F.col(ref_name).alias("ref_name"), F.lit(True).alias("known"))
    joined = rows.join(small_side(lookup), "code", "left")
    reason = (
        F.when(F.col("code").isNull(), "missing_code")
        .when(F.col("known").isNull(), "unknown_code")
        .when(F.col("norm_name").isNull() | (F.col("norm_name") != F.col("ref_name")), differs)
    )
    return (
        joined.select("raw_code", "norm_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("raw_code", "norm_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def offense_code_mismatches(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Counts of rows whose offence code is missing, unknown or has another description."""
    out = _code_mismatches(raw, "crm_cd", "crm_cd_desc", codes, "crm_cd", "crm_cd_desc", "description_differs")
    return out.select(
        F.col("raw_code").alias("crm_cd"), F.col("norm_name").alias("crm_cd_desc"), "reason", "rows"
    )


def area_code_mismatches(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Counts of rows whose area code is missing, unknown or has another name."""
    ref = areas.select("area_code", F.upper("area_name").alias("ref_upper"))
    out = _code_mismatches(raw, "area", "area_name", ref, "area_code", "ref_upper", "name_differs")
    return out.select(F.col("raw_code").alias("area"), F.col("norm_name").alias("area_name"), "reason", "rows")


def coordinate_validity(cleaned: DataFrame) -> DataFrame:
    """Rows per area and coordinate class."""
    rows = cleaned.select("area_name", coordinate_class(F.col("lat"), F.col("lon")).alias("coord_class"))
    return rows.groupBy("area_name", "coord_class").agg(F.count(F.lit(1)).alias("rows"))


def with_delay(cleaned_with_rptd: DataFrame) -> DataFrame:
    """Cleaned rows with ``delay_days`` from the occurrence day to the reported day."""
    return cleaned_with_rptd.withColumn(
        "delay_days", delay_days(F.col("date_rptd"), F.col("datetime_occurrence"))
    )


def late_report_share(cleaned_with_rptd: DataFrame) -> DataFrame:
    """Per month of occurrence, how many incidents were reported 30 or 365 days late."""
    d = F.col("delay_days")
    return (
        with_delay(cleaned_with_rptd)
        .where(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(d).alias("with_delay"),
            F.count_if(d >= 30).alias("late_30"),
            F.count_if(d >= 365).alias("late_365"),
            F.count_if(d < 0).alias("negative"),
        )
        .withColumn(
            "late_30_share",
            F.when(F.col("with_delay") > 0, F.col("late_30") / F.col("with_delay")),
        )
    )


def report_delay_by_area(cleaned_with_rptd: DataFrame) -> DataFrame:
    """Per area: extremes, mean, median and 90th percentile of the reporting delay.

    The percentiles are exact (the least delay with at least p of the delays at
    or below it); Spark keeps a value → count map per area, whose size is the
    number of distinct delays, not of incidents.
    """
    delays = with_delay(cleaned_with_rptd).where(F.col("delay_days").isNotNull())
    return delays.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("delay_days").cast("int").alias("min_days"),
        F.max("delay_days").cast("int").alias("max_days"),
        F.avg("delay_days").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_days)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delay_days)").cast("int").alias("p90_days"),
    )


def report_latency_trend(cleaned_with_rptd: DataFrame) -> DataFrame:
    """Per area and month of occurrence: delays recorded and their median and 90th percentile.

    Shows whether incidents are reported later over time. The percentiles are
    exact, as in :func:`report_delay_by_area`.
    """
    delays = with_delay(cleaned_with_rptd).where(F.col("delay_days").isNotNull() & F.col("year").isNotNull())
    return delays.groupBy("area_name", "year", "month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_days)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY delay_days)").cast("int").alias("p90_days"),
    )
