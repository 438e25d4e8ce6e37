"""Trends over time: per area, per category, rolling, year over year, anomalies.

Each trend first reduces the cleaned rows to counts per key and period with a
partially aggregated ``groupBy``; windows and joins then run over those counts,
whose size is bounded by areas × months (or days), not by incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_arrest, normalize_label, occurrence_timestamp, report_day
from .joins import small_side
from .reports import COUNT, count_by


def monthly_trend_by_area(cleaned: DataFrame) -> DataFrame:
    """Incidents per police area and calendar month (NULL area and period included)."""
    return count_by(cleaned, ["area_name", "year", "month"])


def offense_categories(codes: DataFrame) -> DataFrame:
    """Offence description → category; the least category when several codes share one."""
    return codes.groupBy("crm_cd_desc").agg(F.min("category").alias("category"))


def monthly_trend_by_category(cleaned: DataFrame, codes: DataFrame) -> DataFrame:
    """Incidents per offence category and month; unmatched descriptions are 'UNCODED'."""
    cats = small_side(offense_categories(codes))
    rows = cleaned.where(F.col("year").isNotNull()).join(cats, "crm_cd_desc", "left")
    rows = rows.withColumn("category", F.coalesce("category", F.lit("UNCODED")))
    return count_by(rows, ["category", "year", "month"])


def year_over_year_by_area(cleaned: DataFrame) -> DataFrame:
    """Per area and year: the count, the previous year's count and the change in percent."""
    counts = count_by(cleaned.where(F.col("year").isNotNull()), ["area_name", "year"])
    prev = counts.select(
        F.col("area_name").alias("p_area"), (F.col("year") + 1).alias("p_year"),
        F.col(COUNT).alias("prev_count"),
    )
    joined = counts.join(
        prev, F.col("area_name").eqNullSafe(F.col("p_area")) & (F.col("year") == F.col("p_year")), "left"
    )
    return joined.select(
        "area_name", "year", COUNT, "prev_count",
        (F.lit(100.0) * (F.col(COUNT) - F.col("prev_count")) / F.col("prev_count")).alias("change_pct"),
    )


def _month_index(year, month):
    return year * 12 + (month - 1)


def rolling_12_month_counts(cleaned: DataFrame) -> DataFrame:
    """Per calendar month in the observed range: its count and the trailing 12-month total."""
    counts = count_by(cleaned.where(F.col("year").isNotNull()), ["year", "month"]).withColumn(
        "idx", _month_index(F.col("year"), F.col("month"))
    )
    bounds = counts.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    months = bounds.select("lo", F.explode(F.sequence("lo", "hi")).alias("idx"))
    filled = months.join(counts.select("idx", COUNT), "idx", "left").withColumn(
        COUNT, F.coalesce(F.col(COUNT), F.lit(0).cast("long"))
    )
    trailing = Window.orderBy("idx").rowsBetween(-11, 0)
    return filled.select(
        (F.floor(F.col("idx") / 12)).cast("int").alias("year"),
        (F.pmod(F.col("idx"), F.lit(12)) + 1).cast("int").alias("month"),
        COUNT,
        F.sum(COUNT).over(trailing).cast("long").alias("rolling_12"),
        F.least(F.lit(12), F.col("idx") - F.col("lo") + 1).cast("int").alias("months_covered"),
    )


def month_pivot_by_year(cleaned: DataFrame) -> DataFrame:
    """One row per year with the twelve monthly counts side by side and the total."""
    months = list(range(1, 13))
    pivot = (
        cleaned.where(F.col("year").isNotNull())
        .groupBy("year")
        .pivot("month", months)
        .agg(F.count(F.lit(1)))
    )
    cols = [F.coalesce(F.col(str(m)), F.lit(0)).cast("long").alias(f"m{m:02d}") for m in months]
    out = pivot.select("year", *cols)
    total = sum((F.col(f"m{m:02d}") for m in months[1:]), F.col("m01"))
    return out.withColumn("total", total.cast("long"))


def year_to_date_counts(cleaned: DataFrame) -> DataFrame:
    """Per area and month: its count and the running total since January."""
    counts = count_by(cleaned.where(F.col("year").isNotNull()), ["area_name", "year", "month"])
    ytd = Window.partitionBy("area_name", "year").orderBy("month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("ytd_count", F.sum(COUNT).over(ytd).cast("long"))


def area_rank_per_year(cleaned: DataFrame) -> DataFrame:
    """Areas ranked by count within each year (ties share a rank), with their share."""
    counts = count_by(cleaned.where(F.col("year").isNotNull()), ["year", "area_name"])
    by_year = Window.partitionBy("year")
    return counts.select(
        "year", "area_name", COUNT,
        F.rank().over(by_year.orderBy(F.col(COUNT).desc())).cast("int").alias("area_rank"),
        (F.col(COUNT) / F.sum(COUNT).over(by_year)).alias("share"),
    )


def has_weapon(weapon_desc) -> F.Column:
    return ~weapon_desc.isin("NO WEAPON", "")


def weapon_involvement_by_area_year(cleaned: DataFrame) -> DataFrame:
    """Per area and year, the share of incidents with a recorded weapon."""
    return (
        cleaned.where(F.col("year").isNotNull())
        .groupBy("area_name", "year")
        .agg(
            F.count(F.lit(1)).alias(COUNT),
            F.count_if(has_weapon(F.col("weapon_desc"))).alias("with_weapon"),
        )
        .withColumn("weapon_share", F.col("with_weapon") / F.col(COUNT))
    )


def daily_count_anomalies(cleaned: DataFrame, trailing_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Area-days whose count exceeds the mean plus ``sigmas`` deviations of the prior weeks.

    Days without incidents count as 0 between an area's first and last day.
    A day is judged only when the ``trailing_days`` before it lie in that range.
    """
    rows = cleaned.where(F.col("datetime_occurrence").isNotNull() & F.col("area_name").isNotNull())
    daily = rows.groupBy("area_name", F.to_date("datetime_occurrence").alias("day")).agg(
        F.count(F.lit(1)).alias(COUNT)
    )
    spans = daily.groupBy("area_name").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = spans.select("area_name", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, ["area_name", "day"], "left").withColumn(
        COUNT, F.coalesce(F.col(COUNT), F.lit(0).cast("long"))
    )
    prior = Window.partitionBy("area_name").orderBy("day").rowsBetween(-trailing_days, -1)
    n = trailing_days
    stats = filled.select(
        "area_name", "day", COUNT,
        F.avg(COUNT).over(prior).alias("trailing_mean"),
        F.stddev_pop(COUNT).over(prior).alias("trailing_std"),
        F.count(F.lit(1)).over(prior).alias("n_prior"),
        F.sum(COUNT).over(prior).alias("s"),
        F.sum(F.col(COUNT) * F.col(COUNT)).over(prior).alias("q"),
    )
    # count > mean + k * std, decided exactly on integer sums:
    # n * count - S > 0 and (n * count - S)^2 > k^2 * (n * Q - S^2).
    excess = F.lit(n) * F.col(COUNT) - F.col("s")
    k2 = F.lit(int(sigmas * sigmas)) if float(sigmas * sigmas).is_integer() else F.lit(sigmas * sigmas)
    spread = F.lit(n) * F.col("q") - F.col("s") * F.col("s")
    return stats.where(
        (F.col("n_prior") == n) & (excess > 0) & (excess * excess > k2 * spread)
    ).drop("n_prior", "s", "q")


def clearance_rate_by_area(current: DataFrame) -> DataFrame:
    """Per area and year, the share of current case records closed by an arrest."""
    ts = occurrence_timestamp(F.col("date_occ"), F.col("time_occ"))
    rows = current.where(F.col("date_occ").isNotNull() & F.col("time_occ").isNotNull()).select(
        normalize_label(F.col("area_name")).alias("area_name"),
        F.year(ts).alias("year"),
        is_arrest(F.col("status")).alias("arrest"),
    )
    return (
        rows.where(F.col("year").isNotNull())
        .groupBy("area_name", "year")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("arrest").alias("arrests"))
        .withColumn("arrest_rate", F.col("arrests") / F.col("records"))
    )


def partial_month_estimates(current_with_rptd: DataFrame) -> DataFrame:
    """Incidents each month will have once late reports are in.

    How a month grows from j to j + 1 months after its end is taken from all earlier months
    that are at least that old; a month still open is multiplied by the growth it has yet to see.
    Columns: year, month, reports, months_open, estimated_total and completeness.
    """
    reported = report_day(F.col("date_rptd"))
    rows = current_with_rptd.where(F.col("datetime_occurrence").isNotNull() & reported.isNotNull()).select(
        (F.col("year") * 12 + F.col("month") - 1).alias("m"), (F.year(reported) * 12 + F.month(reported) - 1).alias("r"))
    # From here on there is one row per pair of calendar months.
    counts = rows.groupBy("m", "r").agg(F.count(F.lit(1)).alias("n"))
    latest = F.max("r").over(Window.partitionBy())
    counts = counts.select(
        "m", "n", F.greatest(F.col("r") - F.col("m"), F.lit(0)).alias("lag"), (latest - F.col("m")).alias("age"))

    # A month of some age counts at every lag from that of its reports to the one before its age.
    def at(first: Column, name: str) -> Column:
        return F.when(first < F.col("age"), F.array(
            F.struct(first.alias("j"), F.col("n").alias("n"), F.lit(name).alias("side")),
            F.struct(F.col("age").alias("j"), (-F.col("n")).alias("n"), F.lit(name).alias("side"))))

    none = F.array().cast("array<struct<j:int,n:bigint,side:string>>")
    steps = counts.select(F.explode(F.concat(
        F.coalesce(at(F.col("lag"), "before"), none),
        F.coalesce(at(F.greatest(F.col("lag") - 1, F.lit(0)), "after"), none))).alias("s")).groupBy("s.j").agg(
        F.sum(F.when(F.col("s.side") == "before", F.col("s.n"))).alias("before"),
        F.sum(F.when(F.col("s.side") == "after", F.col("s.n"))).alias("after"))
    every = counts.agg(F.max("age").alias("last")).select(F.explode(F.sequence(F.lit(0), F.greatest("last", F.lit(0)))).alias("j"))
    upto = Window.orderBy("j").rowsBetween(Window.unboundedPreceding, 0)
    growth = every.join(steps, "j", "left").select(
        "j", F.coalesce(F.sum("before").over(upto), F.lit(0)).alias("before"), F.sum("after").over(upto).alias("after"),
    ).withColumn("factor", F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0))
    onward = Window.orderBy("j").rowsBetween(0, Window.unboundedFollowing)
    growth = growth.select(F.col("j").alias("months_open"), F.product("factor").over(onward).alias("growth"))
    months = counts.groupBy("m").agg(
        F.sum("n").cast("long").alias("reports"), F.greatest(F.first("age"), F.lit(0)).alias("months_open"))
    total = F.col("reports") * F.coalesce("growth", F.lit(1.0))
    return months.join(growth, "months_open", "left").select(
        F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"),
        "reports", F.col("months_open").cast("int").alias("months_open"),
        total.alias("estimated_total"), (F.col("reports") / total).alias("completeness"))
