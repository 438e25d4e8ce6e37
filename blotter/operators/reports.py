"""The grouped counts the dashboards read.

Every report is ``count(*)`` per key, named ``crime_count``. A NULL key forms
its own group and nothing is filtered, so each report sums to the cleaned row
count. Spark runs each as a partial aggregate on the map side and a final one
after the shuffle, so a dominant key (such as ``NO WEAPON``) reaches the final
stage as one partial count per task, not as its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import victim_age_group

COUNT = "crime_count"


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per distinct key combination, as ``crime_count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


def sort_by_count(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Largest count first; ties by the keys ascending, NULL first."""
    return report.orderBy(F.col(COUNT).desc(), *[F.col(k).asc_nulls_first() for k in keys])


def sort_chronological(report: DataFrame, keys: Sequence[str] = ("year", "month")) -> DataFrame:
    """Ascending by the period keys; the NULL period first."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Incidents per calendar month of occurrence, in chronological order."""
    return sort_chronological(count_by(cleaned, ["year", "month"]), ["year", "month"])


def yearly_trend(cleaned: DataFrame) -> DataFrame:
    """Incidents per year of occurrence, in chronological order."""
    return sort_chronological(count_by(cleaned, ["year"]), ["year"])


def counts_by_type(cleaned: DataFrame) -> DataFrame:
    """Incidents per offence description, largest first."""
    return sort_by_count(count_by(cleaned, ["crm_cd_desc"]), ["crm_cd_desc"])


def counts_by_area(cleaned: DataFrame) -> DataFrame:
    """Incidents per police area name, largest first."""
    return sort_by_count(count_by(cleaned, ["area_name"]), ["area_name"])


def counts_by_weapon(cleaned: DataFrame) -> DataFrame:
    """Incidents per weapon description (``NO WEAPON`` included), largest first."""
    return sort_by_count(count_by(cleaned, ["weapon_desc"]), ["weapon_desc"])


VICTIM_KEYS = ["vict_sex", "vict_descent", "victim_age_group"]


def with_age_group(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("victim_age_group", victim_age_group(F.col("vict_age")))


def victim_profile(cleaned: DataFrame) -> DataFrame:
    """Incidents per observed victim sex, descent and age band, largest first."""
    return sort_by_count(count_by(with_age_group(cleaned), VICTIM_KEYS), VICTIM_KEYS)


# Report name → (builder, order keys and whether the order is chronological).
REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str], bool]] = {
    "monthly_trend": (monthly_trend, ["year", "month"], True),
    "yearly_trend": (yearly_trend, ["year"], True),
    "counts_by_type": (counts_by_type, ["crm_cd_desc"], False),
    "counts_by_area": (counts_by_area, ["area_name"], False),
    "victim_profile": (victim_profile, VICTIM_KEYS, False),
    "counts_by_weapon": (counts_by_weapon, ["weapon_desc"], False),
}

# The five reports published to database tables.
PUBLISHED_REPORTS = ["monthly_trend", "counts_by_type", "counts_by_area", "victim_profile", "counts_by_weapon"]


def report_order(name: str, report: DataFrame) -> DataFrame:
    """Re-apply a report's stated row order (for example after reading it back)."""
    _, keys, chronological = REPORTS[name]
    return sort_chronological(report, keys) if chronological else sort_by_count(report, keys)


def reports_in_one_pass(cleaned: DataFrame, names=None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Several named reports from one scan and one shuffle, using grouping sets.

    Returns the combined aggregate (one row per group of every report, tagged
    with ``grouping_id``) and, per name, the report cut from it in its stated
    order. The combined aggregate holds only groups, so callers may persist it
    while they store the reports.
    """
    names = list(names or REPORTS)
    keys = {
        "monthly_trend": ["year", "month"], "yearly_trend": ["year"],
        "counts_by_type": ["crm_cd_desc"], "counts_by_area": ["area_name"],
        "victim_profile": VICTIM_KEYS, "counts_by_weapon": ["weapon_desc"],
    }
    all_keys = list(dict.fromkeys(k for n in names for k in keys[n]))
    rows = with_age_group(cleaned) if "victim_profile" in names else cleaned
    combined = rows.groupingSets([keys[n] for n in names], *all_keys).agg(
        F.count(F.lit(1)).alias(COUNT), F.grouping_id().alias("gid")
    )

    def gid(cols):
        # grouping_id sets bit (n - 1 - i) for every key i left out of the set.
        return sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in cols)

    cut = {}
    for n in names:
        part = combined.where(F.col("gid") == gid(keys[n])).select(*keys[n], COUNT)
        cut[n] = report_order(n, part)
    return combined, cut
