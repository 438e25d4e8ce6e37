"""Connected groups of linked items, for any number and shape of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import ensure_checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """`id` and `root` (the smallest id of its group) of every linked item but the roots themselves.

    `links` holds pairs `a`, `b`. Each round hangs every item under its lowest neighbour, links that
    neighbour to the item's others and shortens chains, so the rounds grow with the logarithm of the
    longest chain. Rounds are checkpointed: they survive lost executors and keep plans short.
    """
    ensure_checkpoint_dir(links.sparkSession)
    hung = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id > root").distinct().checkpoint()
    while True:
        lowest = hung.groupBy("id").agg(F.min("root").alias("low"), F.count("*").alias("n"))
        above = lowest.select(F.col("id").alias("root"), F.col("low").alias("higher"))
        state = lowest.join(above.select(F.col("root").alias("low")), "low", "left_semi").limit(1).count()
        if not state and lowest.where("n > 1").isEmpty():
            return hung
        others = hung.join(lowest, "id").where("root > low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        both = lowest.select("id", F.col("low").alias("root")).union(others)
        hung = both.join(above, "root", "left").select("id", F.coalesce("higher", "root").alias("root")).distinct().checkpoint()
