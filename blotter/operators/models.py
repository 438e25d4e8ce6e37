"""Learned models over current records, trained and scored with Spark ML.

Training runs as distributed Spark ML estimators (gradient aggregation across
executors); nothing is collected on the driver. Records whose ``dr_no`` ends
in 0 or 1 are held out for scoring; the rest train.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import age_band, is_arrest, mo_code_set, normalize_label, occurrence_timestamp, parse_age
from ..workspace import ensure_checkpoint_dir
from .joins import small_side
from .trends import offense_categories


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` saved to the shared checkpoint folder, so the several passes of
    a fit read it back instead of recomputing the current records each time."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def held_out(dr_no) -> F.Column:
    """Records kept for scoring: report numbers ending in 0 or 1."""
    return F.substring(dr_no, -1, 1).isin("0", "1")


def _category(c, default: str) -> F.Column:
    """Cleaned label as a model category; blank text gets a name of its own."""
    value = F.coalesce(normalize_label(c), F.lit(default))
    return F.when(value == "", F.lit("(blank)")).otherwise(value)


def record_features(current: DataFrame) -> DataFrame:
    """Categorical and numeric fields used as model inputs, one row per record."""
    ts = occurrence_timestamp(F.col("date_occ"), F.col("time_occ"))
    age = parse_age(F.col("vict_age"))
    return current.select(
        "dr_no", "status", "mocodes",
        _category(F.col("area_name"), "(none)").alias("area"),
        normalize_label(F.col("crm_cd_desc")).alias("crm_cd_desc"),
        _category(F.col("crm_cd_desc"), "(none)").alias("offence"),
        _category(F.col("premis_desc"), "UNKNOWN").alias("premis_desc"),
        _category(F.col("weapon_desc"), "NO WEAPON").alias("weapon_desc"),
        _category(F.col("vict_sex"), "UNKNOWN").alias("vict_sex"),
        _category(F.col("vict_descent"), "UNKNOWN").alias("vict_descent"),
        age_band(age).alias("age_band"),
        F.coalesce(F.hour(ts), F.lit(-1)).cast("string").alias("hour"),
        F.coalesce(F.year(ts), F.lit(-1)).cast("string").alias("year"),
        F.transform(mo_code_set(F.col("mocodes")), lambda c: c.cast("string")).alias("codes"),
    )


def _categorical_stages(columns: list[str]):
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    idx = [f"{c}_idx" for c in columns]
    vec = [f"{c}_vec" for c in columns]
    return (
        [StringIndexer(inputCols=columns, outputCols=idx, handleInvalid="keep"),
         OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep")],
        vec,
    )


def arrest_classifier(current: DataFrame) -> DataFrame:
    """Chance that a case ends in an arrest, learned from its other fields.

    A logistic regression over one-hot area, offence, premises, weapon,
    victim fields, hour and year, plus the modus-operandi codes. Returns
    dr_no, the true label and the score of every held-out record.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = cut_lineage(
        record_features(current).where(F.col("status").isNotNull()).withColumn(
            "label", is_arrest(F.col("status")).cast("double")
        )
    )
    cats = ["area", "offence", "premis_desc", "weapon_desc", "vict_sex", "vict_descent",
            "age_band", "hour", "year"]
    stages, vecs = _categorical_stages(cats)
    codes = CountVectorizer(inputCol="codes", outputCol="codes_vec", binary=True, minDF=5.0)
    assemble = VectorAssembler(inputCols=vecs + ["codes_vec"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[*stages, codes, assemble, lr]).fit(rows.where(~held_out(F.col("dr_no"))))
    scored = model.transform(rows.where(held_out(F.col("dr_no"))))
    return scored.select(
        "dr_no",
        (F.col("label") == 1.0).alias("arrest"),
        vector_to_array("probability")[1].alias("score"),
    )


def offense_category_from_mocodes(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Offence category predicted from modus-operandi codes, premises and weapon.

    A multinomial logistic regression over the record's code set and one-hot
    premises and weapon. Returns dr_no, the true category and the predicted
    one for every held-out record whose description is in the code list.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer, VectorAssembler

    cats = small_side(offense_categories(codes))
    rows = cut_lineage(record_features(current).join(cats, "crm_cd_desc"))
    label = StringIndexer(inputCol="category", outputCol="label")
    stages, vecs = _categorical_stages(["premis_desc", "weapon_desc"])
    code_vec = CountVectorizer(inputCol="codes", outputCol="codes_vec", binary=True, minDF=2.0)
    assemble = VectorAssembler(inputCols=vecs + ["codes_vec"], outputCol="features")
    lr = LogisticRegression(maxIter=60, regParam=0.001, family="multinomial")
    pipeline = Pipeline(stages=[label, *stages, code_vec, assemble, lr])
    model = pipeline.fit(rows.where(~held_out(F.col("dr_no"))))
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = to_text.transform(model.transform(rows.where(held_out(F.col("dr_no")))))
    return scored.select("dr_no", "category", "predicted")


def monthly_count_forecast(cleaned: DataFrame, horizon: int = 6) -> DataFrame:
    """Next ``horizon`` monthly counts per area from a least-squares trend.

    Each area's months from its first up to the latest month observed
    anywhere (empty months as 0) fit a line by ordinary least squares, computed
    from per-area sums; the forecast is that line, floored at 0, plus the mean
    seasonal deviation of the same calendar month over the area's history.
    """
    rows = cleaned.where(F.col("year").isNotNull() & F.col("area_name").isNotNull())
    idx = F.col("year") * 12 + F.col("month") - 1
    counts = cut_lineage(rows.groupBy("area_name", idx.alias("t")).agg(F.count(F.lit(1)).alias("y")))
    last_t = counts.agg(F.max("t")).first()[0]
    if last_t is None:
        return cleaned.sparkSession.createDataFrame(
            [], "area_name string, year int, month int, forecast double"
        )
    spans = counts.groupBy("area_name").agg(F.min("t").alias("first_t")).withColumn("last_t", F.lit(last_t))
    months = spans.select(
        "area_name", "last_t",
        F.explode(F.sequence("first_t", "last_t")).alias("t"),
    )
    filled = months.join(counts, ["area_name", "t"], "left").withColumn("y", F.coalesce("y", F.lit(0)).cast("double"))
    fit = filled.groupBy("area_name", "last_t").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    resid = filled.join(fit.select("area_name", "slope", "intercept"), "area_name").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))
    )
    seasonal = resid.groupBy("area_name", F.pmod(F.col("t"), F.lit(12)).alias("moy")).agg(F.avg("r").alias("season"))
    ahead = fit.select(
        "area_name", "slope", "intercept",
        F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"),
    ).withColumn("moy", F.pmod(F.col("t"), F.lit(12)))
    return ahead.join(seasonal, ["area_name", "moy"], "left").select(
        "area_name",
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int").alias("month"),
        F.greatest(
            F.lit(0.0),
            F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce("season", F.lit(0.0)),
        ).alias("forecast"),
    )
