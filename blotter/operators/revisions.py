"""Past states of the records: monthly counts as they stood at the end of each landing month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import PORTAL_COLUMNS
from . import cleaning
from .current import current_of
from .reports import COUNT


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def first_of_month(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1))


def monthly_trend_as_of(raw: DataFrame) -> DataFrame:
    """Counts per month of occurrence at the start of every month after a landing: as_of, year, month, crime_count, change.

    At each of those days a report counts once, by the version that was current then. Only the last
    version landed in each month can be, so a report brings one row per month with landings. What a
    report adds to and takes from the counts is added up first; running totals then give every state.
    """
    # A NULL counts as a value of its own, as the hash would pass over it.
    values = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\0")) for c in PORTAL_COLUMNS])
    landed = raw.where(F.col("dr_no").isNotNull()).withColumns(
        {"hash": values, "landed": month_number(F.col("fetched_at"))})
    # "only" is the one value that landed in the month, NULL if there were several.
    low, high = F.min("hash"), F.max("hash")
    landed = current_of(landed, ["dr_no", "landed"], only=F.when(low == high, low))
    states = landed.select("v.*", "landed", "only").withColumn("hash", values)
    # Cleaning drops records without a day or time. With an empty day they stay, without a year, as they may be news too.
    day = F.when(F.col("time_occ").isNotNull(), F.col("date_occ"))
    filled = states.withColumns({"date_occ": F.coalesce(day, F.lit("")), "time_occ": F.coalesce("time_occ", F.lit(""))})
    dated = cleaning.clean_incidents(filled, keep=["landed", "only", "hash"])
    order = Window.partitionBy("dr_no").orderBy("landed")
    # Months that only repeat what had landed before bring no new state at the end.
    repeated = F.coalesce(F.lag("hash").over(order) == F.col("only"), F.lit(False))
    held = dated.withColumns({"until": F.lead("landed").over(order), "news": F.when(~repeated, F.col("landed") + 1)})
    changes = held.select("year", "month", "news", F.explode(F.array(
        F.struct((F.col("landed") + 1).alias("at"), F.lit(1).alias("n")),
        F.struct((F.col("until") + 1).alias("at"), F.lit(-1).alias("n")))).alias("c")).where(F.col("c.at").isNotNull())
    steps = changes.groupBy("year", "month", "c.at").agg(F.sum("c.n").alias("change"), F.max("news").alias("news"))
    # One task sees all steps here: at most one for each month of occurrence and month of landing.
    steps = steps.withColumn("last", F.max("news").over(Window.partitionBy())).where(
        F.col("year").isNotNull() & (F.col("at") <= F.col("last")))
    so_far = Window.partitionBy("year", "month").orderBy("at")
    totals = steps.withColumns({
        COUNT: F.sum("change").over(so_far), "end": F.coalesce(F.lead("at").over(so_far) - 1, F.col("last"))})
    # A count holds until the next step, with no change in the months between.
    monthly = totals.where(F.col(COUNT) > 0).withColumn("as_of", F.explode(F.sequence("at", "end")))
    return monthly.select(
        first_of_month(F.col("as_of")).alias("as_of"), "year", "month", COUNT,
        F.when(F.col("as_of") == F.col("at"), F.col("change")).otherwise(0).alias("change"))
