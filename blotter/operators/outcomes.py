"""How long cases stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import digits_as_int, is_arrest, report_day
from .current import current_of
from .dashboard import with_entry


def time_to_arrest_curve(raw: DataFrame, offenses: DataFrame) -> DataFrame:
    """Per offence category, the share of cases without an arrest by days since the report.

    A case without an arrest was watched until the last landing of all and counts among those at risk up to
    then, so recent cases don't lower the share (a product-limit estimate). One row per category and number
    of days after which an arrest was made: category, days, at_risk, arrests and open_share.
    """
    cases = current_of(
        raw.where(F.col("dr_no").isNotNull()), ["dr_no"],
        arrested=F.min(F.when(is_arrest(F.col("status")), F.col("fetched_at"))))
    cases = cases.select("v.crm_cd", "v.crm_cd_desc", report_day(F.col("v.date_rptd")).alias("reported"), "arrested").where(
        F.col("reported").isNotNull())
    named = with_entry(cases, digits_as_int(F.col("crm_cd")), F.col("crm_cd_desc"),
                       offenses.select("crm_cd", "crm_cd_desc", "category", "tier"), "crm_cd", "crm_cd_desc")
    watched = named.join(F.broadcast(raw.agg(F.max("fetched_at").alias("last"))))
    days = F.greatest(F.lit(0), F.datediff(F.to_date(F.coalesce("arrested", "last")), "reported"))
    counts = watched.groupBy("entry.category", days.alias("days")).agg(
        F.count(F.lit(1)).alias("cases"), F.count("arrested").alias("arrests"))
    onward = Window.partitionBy("category").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("cases").over(onward)).where(F.col("arrests") > 0)
    so_far = Window.partitionBy("category").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("category", "days", "at_risk", "arrests", F.product(1 - F.col("arrests") / F.col("at_risk")).over(so_far).alias("open_share"))
