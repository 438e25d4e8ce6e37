"""Modus-operandi code analyses: frequencies, co-occurring pairs, frequent
itemsets and association rules.

Codes per record come from :func:`blotter.functions.mo_code_set`. A record holds
a handful of codes, so per-record pairs are bounded by its own code list.
Frequent itemsets use Spark ML's parallel FP-growth, which is exact for the
given minimum support.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import mo_code_set
from ..workspace import ensure_checkpoint_dir
from .joins import small_side


def coded_records(current: DataFrame) -> DataFrame:
    """dr_no and the code set of every current record."""
    return current.select("dr_no", mo_code_set(F.col("mocodes")).alias("codes"))


def mo_code_frequencies(current: DataFrame, descriptions: DataFrame) -> DataFrame:
    """How many current records hold each code, and their share of coded records."""
    records = coded_records(current).where(F.size("codes") > 0)
    coded = records.count()
    counts = records.select(F.explode("codes").alias("mo_cd")).groupBy("mo_cd").agg(
        F.count(F.lit(1)).alias("records")
    )
    desc = small_side(descriptions.select("mo_cd", "mo_desc"))
    return (
        counts.join(desc, "mo_cd", "left")
        .select("mo_cd", "mo_desc", "records", (F.col("records") / F.lit(float(coded))).alias("share"))
    )


def mo_code_pairs(current: DataFrame) -> DataFrame:
    """Records holding each pair of distinct codes, and the pair's Jaccard index."""
    records = coded_records(current).where(F.size("codes") > 1)
    pairs = records.select(
        F.explode(
            F.flatten(
                F.transform(
                    "codes",
                    lambda a: F.transform(
                        F.filter("codes", lambda b: b > a),
                        lambda b: F.struct(a.alias("code_a"), b.alias("code_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.code_a", "p.code_b")
    together = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("records"))
    singles = coded_records(current).select(F.explode("codes").alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("n")
    )
    a = singles.select(F.col("code").alias("code_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("code").alias("code_b"), F.col("n").alias("n_b"))
    return together.join(a, "code_a").join(b, "code_b").select(
        "code_a", "code_b", "records",
        (F.col("records") / (F.col("n_a") + F.col("n_b") - F.col("records"))).alias("jaccard"),
    )


def frequent_itemsets_model(current: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5):
    """Fit FP-growth on the code sets of current records with at least one code.

    Returns (model, number of coded records).
    """
    from pyspark.ml.fpm import FPGrowth

    ensure_checkpoint_dir(current.sparkSession)
    records = coded_records(current).where(F.size("codes") > 0).select("codes").checkpoint(eager=True)
    n = records.count()
    model = FPGrowth(itemsCol="codes", minSupport=min_support, minConfidence=min_confidence).fit(records)
    return model, n


def frequent_mo_itemsets(current: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Code sets held together by at least ceil(min_support * N) coded records."""
    model, n = frequent_itemsets_model(current, min_support)
    need = math.ceil(min_support * n)
    return model.freqItemsets.where(F.col("freq") >= need).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("records"),
    )


def mo_association_rules(current: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Rules antecedent → one code with confidence at least ``min_confidence``."""
    model, n = frequent_itemsets_model(current, min_support, min_confidence)
    need = math.ceil(min_support * n)
    sets = model.freqItemsets.where(F.col("freq") >= need).select(
        F.array_sort("items").alias("items"), F.col("freq")
    )
    # Rules from the itemsets: drop one code at a time from each set of 2 or more.
    rules = sets.where(F.size("items") >= 2).select(
        F.col("items").alias("both"), F.col("freq").alias("n_both"),
        F.explode("items").alias("consequent"),
    ).withColumn("antecedent", F.array_remove("both", F.col("consequent")))
    ante = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_ante"))
    cons = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("n_cons")
    )
    total = F.lit(float(n))
    return (
        rules.join(ante, "antecedent").join(cons, "consequent")
        .withColumn("confidence", F.col("n_both") / F.col("n_ante"))
        .where(F.col("confidence") >= min_confidence)
        .select(
            "antecedent", "consequent",
            (F.col("n_both") / total).alias("support"),
            "confidence",
            (F.col("confidence") / (F.col("n_cons") / total)).alias("lift"),
        )
    )
