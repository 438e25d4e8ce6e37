"""From raw documents to training tokens, one stage after another.

Each stage takes the session, the documents its predecessor kept and the folder of the other tables,
and returns the documents it keeps, with their columns; the last returns what it wrote. Between
stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decontaminate, jaccard, mixing, quality, tokens
from blotter.llm.corpus import fresh_path, read_corpus


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels, gives the highest grade."""
    model = quality.fit_on_labels(read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.one_of_each(docs, fresh_path(spark, sf_dir, "similar"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.clean_documents(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mixture; those of scarce sources may come twice."""
    return mixing.mix_corpus(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as packed token ids on disk, described by what is read back."""
    path = fresh_path(spark, sf_dir, "pipeline-tokens")
    tokens.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return tokens.read_documents(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_corpus(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, sf_dir, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
