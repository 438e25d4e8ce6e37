"""Street locations as names: misspellings, and how many different ones a period had."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import normalize_location
from . import cleaning

LEAST_LETTERS = 4


def _swapped(a: Column, b: Column) -> Column:
    """Whether two words of one length differ by two neighbouring characters that changed places."""
    def swap(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))

    return (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swap(i) == b)


def misspelled_locations(current: DataFrame) -> DataFrame:
    """Locations that differ from a more frequent one by a slip in one word: location, incidents, likely_location, likely_incidents.

    A slip is a character too many, too few, wrong or swapped with its neighbour, in a word of at least
    four characters without digits. Words that differ by one slip become equal when each loses the right
    character or none, so only locations that share such a shortened form are compared. Few can share one,
    however many locations there are.
    """
    counted = current.select(normalize_location(F.col("location")).alias("location")).where(F.col("location").isNotNull()).groupBy(
        "location").agg(F.count(F.lit(1)).alias("incidents"))
    words = counted.select("location", "incidents", F.split("location", " ").alias("words"))
    open_words = words.select("location", "incidents", "words", F.posexplode("words").alias("at", "word")).where(
        (F.length("word") >= LEAST_LETTERS) & ~F.col("word").rlike("[0-9]"))
    # The other words in order, with a gap that no word can fill.
    rest = F.concat_ws(" ", F.transform("words", lambda w, i: F.when(i == F.col("at"), F.lit("")).otherwise(w)))
    shorter = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.concat(
        F.substring(F.col("word"), F.lit(1), i - 1), F.substring(F.col("word"), i + 1, F.length("word"))))
    forms = open_words.select("location", "incidents", "word", rest.alias("rest"),
                              F.explode(F.array_distinct(F.array_append(shorter, F.col("word")))).alias("form"))
    other = forms.select("rest", "form", F.col("location").alias("likely"), F.col("incidents").alias("more"), F.col("word").alias("right"))
    pairs = forms.join(other, ["rest", "form"]).where((F.col("more") > F.col("incidents")) & (
        (F.levenshtein("word", "right") == 1) | _swapped(F.col("word"), F.col("right"))))
    best = pairs.groupBy("location", "incidents").agg(F.min(F.struct((-F.col("more")).alias("less"), "likely")).alias("b"))
    return best.select("location", "incidents", F.col("b.likely").alias("likely_location"), (-F.col("b.less")).alias("likely_incidents"))


#: 2^14 registers err by less than one percent as a rule and take at most 16 KB.
SKETCH_SIZE = 14


def monthly_location_sketches(current: DataFrame) -> DataFrame:
    """One sketch of the distinct locations of each area_name, year and month."""
    rows = current.withColumn("place", normalize_location(F.col("location")))
    cleaned = cleaning.clean_incidents(rows, keep=["place"]).where(F.col("place").isNotNull() & F.col("year").isNotNull())
    return cleaned.groupBy("area_name", "year", "month").agg(F.hll_sketch_agg("place", F.lit(SKETCH_SIZE)).alias("sketch"))


def locations_of_spans(sketches: DataFrame) -> DataFrame:
    """Estimated distinct locations of every span between two months of an area: area_name, first_month, last_month,
    distinct_locations. Sketches are merged month by month; the records are not read."""
    months = sketches.select("area_name", F.make_date("year", "month", F.lit(1)).alias("month"), "sketch")
    firsts = months.select(F.col("area_name").alias("area"), F.col("month").alias("first_month"))
    spans = months.join(firsts, F.col("area_name").eqNullSafe(F.col("area")) & (F.col("first_month") <= F.col("month")))
    so_far = Window.partitionBy("area_name", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("sketch").over(so_far)
    return spans.select("area_name", "first_month", F.col("month").alias("last_month"),
                        F.hll_sketch_estimate(merged).cast("double").alias("distinct_locations"))
