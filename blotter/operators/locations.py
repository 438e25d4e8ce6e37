"""Street-location analyses of the current records.

A location is the address text with white-space runs collapsed, trimmed and
upper-cased. Groupings by location use aggregates (partially combined before
the shuffle) and joins back to the records, or a window where groups are known
to be small; sequences within a location use the ordered scans of
:mod:`blotter.operators.sequences`, which split a very busy address by day, so
it does not fall on a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    clock_micros,
    coordinate_class,
    haversine_m,
    hours_between,
    normalize_label,
    normalize_location,
    occurrence_timestamp,
)
from ..functions.geo import EARTH_RADIUS_M
from .sequences import MOST_ROWS, busy_keys, dealt_by_day, fill_forward, with_previous


def located(current: DataFrame) -> DataFrame:
    """Current records with normalised location, cleaned labels and occurrence time."""
    ts = occurrence_timestamp(F.col("date_occ"), F.col("time_occ"))
    return current.select(
        "dr_no",
        normalize_location(F.col("location")).alias("location"),
        normalize_label(F.col("crm_cd_desc")).alias("crm_cd_desc"),
        normalize_label(F.col("area_name")).alias("area_name"),
        ts.alias("datetime_occurrence"),
        "lat", "lon",
    )


def addresses(landed: DataFrame) -> DataFrame:
    """The normalised location of every landed row that has one, from that column alone."""
    return landed.select(normalize_location(F.col("location")).alias("location")).where(F.col("location").isNotNull())


def repeat_locations(current: DataFrame, min_incidents: int = 10) -> DataFrame:
    """Locations with at least ``min_incidents`` current records, their span and offences."""
    rows = located(current).where(F.col("location").isNotNull())
    return (
        rows.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_distinct("crm_cd_desc").alias("offenses"),
            F.min("datetime_occurrence").alias("first_occurrence"),
            F.max("datetime_occurrence").alias("last_occurrence"),
        )
        .where(F.col("incidents") >= min_incidents)
    )


def location_gap_sequence(
    current: DataFrame, most_rows: int = MOST_ROWS, landed: DataFrame | None = None
) -> DataFrame:
    """For each record at a location, the hours since the previous record there.

    ``landed`` are the rows that the current records were chosen from. Very busy locations are
    then found from their addresses alone, and the current records are computed only once.
    """
    rows = located(current).where(
        F.col("location").isNotNull() & F.col("datetime_occurrence").isNotNull()
    ).select("location", "dr_no", "datetime_occurrence")
    counted = None if landed is None else addresses(landed)
    dealt = dealt_by_day(rows, "location", "datetime_occurrence", most_rows, counted=counted)
    seq = with_previous(dealt, "location", ["datetime_occurrence", "dr_no"], ["dr_no", "datetime_occurrence"])
    return seq.where(F.col("prev_dr_no").isNotNull()).select(
        "location", "dr_no", "datetime_occurrence", "prev_dr_no",
        hours_between(F.col("datetime_occurrence"), F.col("prev_datetime_occurrence")).alias("gap_hours"),
    )


def near_duplicate_reports(
    current: DataFrame, most_rows: int = MOST_ROWS, landed: DataFrame | None = None
) -> DataFrame:
    """Different report numbers with the same location, occurrence time and offence.

    ``landed`` are the rows that the current records were chosen from. If no location has more than
    ``most_rows`` of them, no group has either, and each group is described by the task that holds its
    rows: the current records are computed and moved once. Otherwise groups are counted with partial
    results and joined back, so that a huge group does not have to fit one task.
    """
    keys = ["location", "datetime_occurrence", "crm_cd_desc"]
    rows = located(current).where(
        F.col("location").isNotNull() & F.col("datetime_occurrence").isNotNull() & F.col("crm_cd_desc").isNotNull()
    ).select("dr_no", *keys)
    of_group = {"group_id": F.min("dr_no"), "last_id": F.max("dr_no"), "group_size": F.count(F.lit(1))}
    several = F.col("group_id") != F.col("last_id")
    if landed is not None and busy_keys(addresses(landed), "location", most_rows).isEmpty():
        group = Window.partitionBy(*keys)
        found = rows.withColumns({name: value.over(group) for name, value in of_group.items()}).where(several)
    else:
        groups = rows.groupBy(*keys).agg(*[value.alias(name) for name, value in of_group.items()]).where(several)
        found = rows.join(groups, keys)
    return found.select("dr_no", "group_id", "group_size")


def linked_incident_groups(current: DataFrame, max_hours: float = 24.0, most_rows: int = MOST_ROWS) -> DataFrame:
    """Groups of records at one location linked by occurrences at most ``max_hours`` apart.

    Within a location, records sorted by time are linked exactly when
    consecutive ones are at most ``max_hours`` apart (a gap wider than that
    separates everything before it from everything after it), so the
    transitive groups are the runs between wide gaps.
    """
    rows = located(current).where(F.col("location").isNotNull() & F.col("datetime_occurrence").isNotNull()).select(
        "dr_no", "location", "datetime_occurrence"
    )
    order = ["datetime_occurrence", "dr_no"]
    dealt = dealt_by_day(rows, "location", "datetime_occurrence", most_rows)
    seq = with_previous(dealt, "location", order, ["datetime_occurrence"])
    gap = hours_between(F.col("datetime_occurrence"), F.col("prev_datetime_occurrence"))
    starts = F.col("prev_datetime_occurrence").isNull() | (gap > max_hours)
    runs = fill_forward(
        seq, "location", order, F.when(starts, F.struct("datetime_occurrence", "dr_no")), "run"
    )
    grouped = runs.groupBy("location", "run").agg(
        F.min("dr_no").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return runs.join(grouped, ["location", "run"]).select("dr_no", "group_id", "group_size")


def near_repeat_pairs(
    current: DataFrame,
    offence: str = "RESIDENTIAL BURGLARY",
    max_metres: float = 200.0,
    max_hours: float = 336.0,
) -> DataFrame:
    """Pairs of ``offence`` records within ``max_metres`` and ``max_hours`` of each other.

    Candidates are binned into latitude bands and time buckets at least as wide
    as the limits, and each band's circle into equal longitude cells at least as
    wide as ``max_metres`` anywhere near the band, so cells meet again at
    longitude 180. Each record is matched with records of its own and
    neighbouring bins that are not in an earlier time bucket, then exact distance
    and time filter the pairs; no all-pairs product is formed. A bin far busier than
    others is split by adaptive execution's handling of skewed joins.
    """
    band_deg = math.degrees(max_metres / EARTH_RADIUS_M) * 1.05
    rows = (
        located(current)
        .where(
            (F.col("crm_cd_desc") == offence)
            & F.col("datetime_occurrence").isNotNull()
            & (coordinate_class(F.col("lat"), F.col("lon")) == "valid")
        )
        .select(
            "dr_no", "datetime_occurrence",
            F.col("lat").cast("double").alias("la"), F.col("lon").cast("double").alias("lo"),
        )
        .withColumn("band", F.floor(F.col("la") / band_deg))
        .withColumn("hour", clock_micros(F.col("datetime_occurrence")) / F.lit(3_600_000_000.0))
        .withColumn("tb", F.floor(F.col("hour") / max_hours))
    )

    def cells(band):
        # Cells around the circle; near a pole the distance may span all longitudes, which makes one cell.
        edge = F.radians(F.least(F.lit(90.0), (F.abs(band) + 2) * F.lit(band_deg)))
        half = F.lit(math.sin(max_metres / EARTH_RADIUS_M / 2)) / F.greatest(F.cos(edge), F.lit(1e-12))
        return F.greatest(F.lit(1), F.floor(F.lit(math.pi / 1.05) / F.asin(F.least(F.lit(1.0), half)))).cast("long")

    def cell(band):
        return F.floor((F.col("lo") + 180) / 360 * cells(band)) % cells(band)

    home = rows.withColumn("lc", cell(F.col("band")))
    probes = (
        rows.withColumn("t_band", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: F.col("band") + i)))
        .withColumn("cells", cells(F.col("t_band")))
        .withColumn("own", cell(F.col("t_band")))
        .withColumn("lc", F.explode(F.array_distinct(F.array(
            *[F.pmod(F.col("own") + i, F.col("cells")) for i in (-1, 0, 1)]))))
        .withColumn("t_tb", F.explode(F.array(F.col("tb"), F.col("tb") + 1)))
        .select(
            F.col("dr_no").alias("dr_no_a"), F.col("datetime_occurrence").alias("t_a"),
            F.col("la").alias("la_a"), F.col("lo").alias("lo_a"), F.col("hour").alias("h_a"),
            F.col("t_band").alias("band"), "lc", F.col("t_tb").alias("tb"),
        )
    )
    other = home.select(
        F.col("dr_no").alias("dr_no_b"), F.col("datetime_occurrence").alias("t_b"),
        F.col("la").alias("la_b"), F.col("lo").alias("lo_b"), F.col("hour").alias("h_b"),
        "band", "lc", "tb",
    )
    pairs = probes.join(other, ["band", "lc", "tb"])
    a_first = (F.col("t_a") < F.col("t_b")) | ((F.col("t_a") == F.col("t_b")) & (F.col("dr_no_a") < F.col("dr_no_b")))
    dist = haversine_m(F.col("la_a"), F.col("lo_a"), F.col("la_b"), F.col("lo_b"))
    hours = F.col("h_b") - F.col("h_a")
    return (
        pairs.where(a_first)
        .select("dr_no_a", "dr_no_b", dist.alias("distance_m"), hours.alias("hours_apart"))
        .where((F.col("distance_m") <= max_metres) & (F.col("hours_apart") <= max_hours))
    )
