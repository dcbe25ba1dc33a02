"""Turn a folder's documents into tokenised training text.

Toxic documents go, then exact and near duplicates; the sources are mixed to
their target weights and the mix is encoded.  Each stage's result is written to
the shared checkpoint folder before the next one reads it, so a lost executor
costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payerflow.llm import bpe, exact_duplicates, mixing, near_duplicates, toxicity
from payerflow.llm.queries import labels_to_learn_from
from payerflow.plans.session import store_and_reread


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model learned from the folder's labels calls toxic."""
    weights = toxicity.learn_toxicity(docs, labels_to_learn_from(spark, folder))
    return toxicity.drop_toxic(docs, weights)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those whose texts differ in white space at most."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take as much of each source as its weight asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix to token ids and check that they decode to the same text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact duplicates", drop_exact_duplicates),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store_and_reread(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
