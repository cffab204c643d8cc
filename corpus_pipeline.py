"""Cleaning a text corpus for training, from raw documents to tokens.

Each stage takes what the one before it has kept. All but the last return the columns of the
documents; the last returns the tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.batches import read_table
from statmart.llm.decontamination import mark_contaminated
from statmart.llm.language_id import NO_LANGUAGE, fit_profiles, predict_languages
from statmart.llm.near_duplicates import drop_near_duplicates
from statmart.llm.secret_scan import redact_secrets
from statmart.llm.subwords import default_model, encode_documents
from statmart.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: NULL and empty texts, and those without letters.

    The languages are learned from all labelled documents. Where none is, any text with a letter stays.
    """
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    every = [F.col(f"`{name}`") for name in docs.columns]
    return predict_languages(docs.select(F.struct(*every).alias("row"), "text"), profiles, ["row"]).where(F.col("lang_pred") != NO_LANGUAGE).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away items of the benchmark."""
    every = [F.col(f"`{name}`") for name in docs.columns]
    marked = mark_contaminated(docs.select(F.struct(*every).alias("row"), "text"), read_table(spark, sf_dir, "benchmark"), ["row"])
    return marked.where(~F.col("contaminated")).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document, and the text that they decode to."""
    return encode_documents(docs, default_model(), ["doc_id"])


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written to the shared folder before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
