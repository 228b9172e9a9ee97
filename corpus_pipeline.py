"""Prepare the documents table for training: five stages, each written and read again.

Each stage takes ``(spark, docs, sf_dir)``: the session, the rows that the stage before it
kept, and the folder with the other tables. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryline.llm import benchmark_overlap, bpe, language, near_duplicates, personal_data
from dryline.llm.storage import written
from dryline.llm.text import bound_batches, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and set ``lang`` to the language read from the text.

    Documents in a script that no labelled language uses stay, with the ``lang`` they came with.
    """
    bound_batches(spark)
    found = language.identify_languages(docs, language.fit_language_model(docs))
    lang = F.when(F.col("familiar") >= 0.5, F.col("lang_pred")).otherwise(F.col("lang"))
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", lang).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    bound_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return benchmark_overlap.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in the place of personal data and secrets; ``n_chars`` follows the text."""
    bound_batches(spark)
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, ready for training."""
    bound_batches(spark)
    coded = bpe.encode(docs)
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents under ``sf_dir`` that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
