"""Turns a folder of documents into packed training sequences.

Low-quality documents go first, then near copies, then passages that earlier
documents hold; personal data is replaced, and what is left is packed. Each
stage's result is stored and is the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import line_quality, near_duplicates, packing, pseudonyms, repeated_spans
from txnrisk.session import work_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the folder's labels does not reject."""
    field = line_quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return line_quality.keep_good(docs, field)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    others = near_duplicates.near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; one that is nothing else stays, with an empty text."""
    return repeated_spans.without_repeats(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with pseudonyms for personal data, by the key in PSEUDONYM_KEY or, without it, a key for trials."""
    return pseudonyms.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY", pseudonyms.TRIAL_KEY))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; results lie in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_root(spark, folder, f"corpus/{name}")
        stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
